"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``store_days``, ``store_info``, ``future_days`` and
``fold_plan`` as Parquet. Jobs that persist results write below the session's
``spark.checkpoint.dir`` and return the table read back.
"""
