"""Reading stored tables and replacing catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tokenledger import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<name>.parquet`` from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_gateway_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gateway_log")


def read_prompt_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prompt_catalog")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gateway_log_json")


def read_model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_prices")


def scan_log_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by its storage path, exactly as stored.

    A path that holds no table fails in Spark's reader (path not found, or no
    schema to infer from an empty folder).
    """
    return spark.read.format(fmt).load(path)


def logs_from_records(spark: SparkSession, records: list[dict] | None) -> DataFrame:
    """A typed request-log table from in-memory records (dicts keyed by column name).

    Meant for tests and small fixtures. Fields are bound by name; absent
    optional fields are NULL. No records (None or an empty list) is a ValueError.
    """
    if not records:
        raise ValueError("records must be a non-empty list of dicts")
    names = schemas.REQUEST_LOG.fieldNames()
    rows = [tuple(r.get(n) for n in names) for r in records]
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in schemas.REQUEST_LOG.fields])
    df = spark.createDataFrame(rows, loose)
    columns = []
    for f in schemas.REQUEST_LOG.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"required column {f.name} is NULL")).cast(f.dataType))
        columns.append(c.alias(f.name))
    return df.select(*columns)


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Register stored files under a qualified ``catalog.schema.table`` name.

    A name that is already taken is reused only when it is an external table
    over the same path; otherwise this is an error, and nothing is dropped.
    """
    catalog, namespace, _ = split_table_name(name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{namespace}")
    if spark.catalog.tableExists(name):
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if details.get("Type") == "EXTERNAL" and details.get("Location", "").rstrip("/").endswith(path.rstrip("/")):
            return name
        raise ValueError(f"table {name} already exists and is not an external table over {path}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return name


def split_table_name(name: str) -> tuple[str, str, str]:
    parts = name.split(".")
    if len(parts) != 3:
        raise ValueError(f"expected catalog.schema.table, got {name!r}")
    return parts[0], parts[1], parts[2]


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the raw log registered as ``catalog.schema.table`` and keep the seven job columns.

    An unknown name fails with Spark's TABLE_OR_VIEW_NOT_FOUND.
    """
    split_table_name(name)
    return spark.table(name).select(*[f"data_{c}" for c in schemas.RAW_BUSINESS_COLUMNS])


def ensure_namespace(spark: SparkSession, table_name: str) -> None:
    """Create the namespace of a qualified table name if it is absent."""
    parts = table_name.split(".")
    if len(parts) >= 2:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the schema's columns by name, in schema order.

    Binding by name means a frame whose columns come in another order still
    lands each value under its own column.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, table_name: str, fmt: str = "parquet") -> DataFrame:
    """Replace a catalog table's data and schema with ``df``, then return the table.

    The namespace is created if absent. An empty ``df`` still replaces the table,
    which then exists with the frame's schema and no rows.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table_name)
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(table_name)
    return spark.table(table_name)


def create_bucketed_table(rows: DataFrame, table_name: str, partition: str, key: str, buckets: int, fmt: str = "parquet") -> None:
    """Replace a table with ``rows``, partitioned by ``partition`` and bucketed by ``key``, so that joins on ``key`` need not shuffle it.

    Rows that come in ``buckets`` partitions by ``key`` give one file per partition value and bucket.
    """
    ensure_namespace(rows.sparkSession, table_name)
    writer = rows.write.format(fmt).mode("overwrite").partitionBy(partition)
    if fmt != "delta":  # which has no buckets
        writer = writer.bucketBy(buckets, key)
    writer.saveAsTable(table_name)


def overwrite_partitions(rows: DataFrame, table_name: str) -> None:
    """Put ``rows`` in place of the partitions that they belong to; they may be read from the same table.

    Spark writes them beside the table first and moves them there at the end.
    """
    spark = rows.sparkSession
    # insertInto takes the overwrite mode from the session; it is set for this write only.
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.select(*spark.table(table_name).columns).write.mode("overwrite").insertInto(table_name)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def verify_saved_table(spark: SparkSession, table_name: str) -> DataFrame:
    """One row per column of a saved table: position, name, Spark type and the table's row count."""
    table = spark.table(table_name)
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)],
        "position INT, column_name STRING, data_type STRING")
    row_count = table.agg(F.count(F.lit(1)).alias("row_count"))
    return columns.crossJoin(row_count)
