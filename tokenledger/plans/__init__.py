"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

The folder holds ``gateway_log.parquet``, ``gateway_log_json.parquet`` and
``prompt_catalog.parquet``.
"""
