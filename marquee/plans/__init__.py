"""The jobs: each is a function of ``(spark, base_dir, **parameters)`` returning a DataFrame.

``base_dir`` is the folder holding the source tables, one Parquet table per name.
"""
