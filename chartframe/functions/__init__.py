"""Column-level functions: label casting, text cleaning, spec parsing, model calls."""
