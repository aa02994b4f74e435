"""Access to the stored input tables of a lake folder (one Parquet table per name)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from zonelake.schemas import RAW_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_raw_filings(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw zone: nine text columns and the landed file of each row."""
    return read_table(spark, root, "raw_filings").select(*RAW_COLUMNS, "file_meta")


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored Parquet table as a file stream.

    A table stored as a folder of files streams file by file; a table stored
    as a single file streams from its folder with a name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if not single_file:
        return reader.parquet(path)
    folder, base = posixpath.split(path)
    return reader.option("pathGlobFilter", base).parquet(folder)
