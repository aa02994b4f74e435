"""Readers and writers of the three zones.

* Raw zone: CSV with a header, every field text, partitioned by
  ``ingest_year``/``ingest_month`` (the filing month). Landing a batch replaces
  only the months the batch holds (dynamic partition overwrite).
* Curated zone: Parquet partitioned by ``year``/``month``, replaced whole.
* Refined zone: small unpartitioned Parquet tables, written sorted and
  replaced whole.

Before a partitioned write, rows are rebalanced by their partition keys: with
adaptive execution Spark packs small months into one task and splits a busy
month over several, so one hot month is not written by a single task and quiet
months do not produce many tiny files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.schemas import (
    CURATED_COLUMNS,
    CURATED_PARTITION_KEYS,
    CURATED_SCHEMA,
    RAW_COLUMNS,
    RAW_PARTITION_KEYS,
    RAW_SCHEMA,
)

# CSV dialect of the raw zone: doubled quotes, outer spaces kept, values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# Upper bound on rows per written file, so no file (and no multi-line CSV split) grows unbounded.
MAX_RECORDS_PER_FILE = 500_000


def _rebalanced(df: DataFrame, keys: list[str]) -> DataFrame:
    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Start from the session's shuffle parallelism; adaptive execution splits
    # skewed months further and packs small ones.
    return df.hint("rebalance", parallelism, *keys)


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV extract with a header and the seven extract columns in order."""
    from zonelake.schemas import EXTRACT_COLUMNS

    df.select(*EXTRACT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_extract_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV extract; every column is text unless a schema says otherwise."""
    from pyspark.sql import types as T

    from zonelake.schemas import EXTRACT_COLUMNS

    schema = schema or T.StructType([T.StructField(c, T.StringType(), True) for c in EXTRACT_COLUMNS])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def land_raw(df: DataFrame, path: str, replace_months_only: bool = True) -> None:
    """Write rows into the raw zone, one folder per ``(ingest_year, ingest_month)`` text pair.

    With ``replace_months_only`` each month present in ``df`` is replaced and
    every other month stays as it is; otherwise the whole zone is replaced.
    Empty texts are written as empty fields, which read back as NULL.
    """
    _write_raw(df, path, "overwrite", "dynamic" if replace_months_only else "static")


def append_raw(df: DataFrame, path: str) -> None:
    """Add rows to the months of the raw zone in files of their own; nothing is replaced."""
    _write_raw(df, path, "append", "dynamic")


def _write_raw(df: DataFrame, path: str, mode: str, overwrite: str) -> None:
    rows = df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])
    writer = _rebalanced(rows, RAW_PARTITION_KEYS).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", overwrite)
    writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).options(**CSV_OPTIONS).partitionBy(*RAW_PARTITION_KEYS).csv(path)


def scan_raw(spark: SparkSession, path: str, with_meta: bool = False) -> DataFrame:
    """Scan the raw zone; partition keys come back as text, so ``02`` stays ``02``."""
    df = spark.read.schema(RAW_SCHEMA).options(**CSV_OPTIONS).csv(path)
    if with_meta:
        return df.select(
            *RAW_COLUMNS,
            F.struct(
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_size").alias("file_size"),
                F.col("_metadata.file_modification_time").alias("file_modification_time"),
            ).alias("file_meta"),
        )
    return df.select(*RAW_COLUMNS)


def write_curated(df: DataFrame, path: str) -> None:
    """Replace the curated zone with Parquet partitioned by ``year`` and ``month``."""
    (
        _rebalanced(df.select(*CURATED_COLUMNS), CURATED_PARTITION_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*CURATED_PARTITION_KEYS)
        .parquet(path)
    )


def scan_curated(spark: SparkSession, path: str) -> DataFrame:
    """Scan the curated zone; a filter on ``year`` or ``month`` skips whole partitions."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def write_table(df: DataFrame, path: str, partition_keys: list[str] | None = None, settled: bool = False) -> None:
    """Replace a Parquet table, partitioned if keys are given.

    Rows are shuffled so that each partition gets few files, unless they are
    ``settled``: read from files that hold one partition each.
    """
    if partition_keys:
        writer = (df if settled else _rebalanced(df, partition_keys)).write.partitionBy(*partition_keys)
    else:
        writer = df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
