"""chartframe: chart-ready data from large tables, built on Spark DataFrames.

Every operator takes and returns DataFrames and composes with ``df.transform``.
Jobs named after the data products (``region_category_totals``,
``parse_chart_specs``, ...) take ``(spark, data_dir)``, read the Parquet tables
in ``data_dir`` and return a lazy DataFrame; the caller runs one action.
"""

__version__ = "0.1.0"
