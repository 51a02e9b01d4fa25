"""Operators that prepare language-model training data from large document tables."""
