"""Ready-made jobs over a folder of the standard tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``.  ``tables_dir``
holds one Parquet file per table (``topic_records.parquet``,
``line_files.parquet``, ``people.parquet``, ...).
"""
