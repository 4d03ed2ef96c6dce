"""Predefined queries over a folder containing the standard tables as ``NAME.parquet``.

Each query takes ``(spark, sf_dir)``. Queries whose jobs write output use a new scratch folder under
``spark.checkpoint.dir``. Where the result can be expressed in SQL, a ``*_SQL`` constant next to the function
holds the equivalent DuckDB query, and the tests compare the two results.
"""
