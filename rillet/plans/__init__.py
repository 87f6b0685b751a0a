"""Named jobs: each binds operators to the event tables found in a folder.

Every job is a function ``(spark, base_dir, **parameters) -> DataFrame`` where
``base_dir`` holds one ``<table>.parquet`` per table.
"""
