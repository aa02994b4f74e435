"""Catalog registration and discovery of zone tables.

Tables are external: dropping or re-registering one never touches its files.
A zone's tables are named with the zone prefix plus the folder name, so the
raw ``filings`` folder and the curated ``filings`` folder do not clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelake.sources.access import permitted_query
from zonelake.sources.zones import CSV_OPTIONS


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str,
    schema: T.StructType,
    partition_keys: list[str] | None = None,
    options: dict[str, str] | None = None,
    recover: bool = True,
) -> str:
    """(Re)register an external table over ``path`` and, with ``recover``, load all stored partitions."""
    partition_keys = partition_keys or []
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    opts = dict(options or {})
    opts["path"] = path
    option_sql = ", ".join(f"{_quote(k)} '{str(v).replace(chr(39), chr(92) + chr(39))}'" for k, v in opts.items())
    partition_sql = f" PARTITIONED BY ({', '.join(_quote(k) for k in partition_keys)})" if partition_keys else ""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING {fmt} OPTIONS ({option_sql}){partition_sql}")
    if partition_keys and recover:
        spark.catalog.recoverPartitions(name)
    return name


def register_partitions(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str,
    schema: T.StructType,
    partition_keys: list[str],
    folders: dict[tuple, str],
    options: dict[str, str] | None = None,
) -> str:
    """(Re)register an external table whose partitions lie in several folders.

    ``folders`` gives, for each partition's key values, the folder that holds it under its ``key=value`` names.
    """
    register_table(spark, name, path, fmt, schema, partition_keys, options, recover=False)
    added = []
    for values, folder in sorted(folders.items()):
        spec = ", ".join(f"{_quote(k)} = '{v}'" for k, v in zip(partition_keys, values, strict=True))
        where = "/".join(f"{k}={v}" for k, v in zip(partition_keys, values, strict=True))
        added.append(f"PARTITION ({spec}) LOCATION '{folder}/{where}'")
    if added:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD {' '.join(added)}")
    return name


def discover_schema(spark: SparkSession, path: str, fmt: str, options: dict[str, str] | None = None) -> T.StructType:
    """Columns and partition keys found from stored files (partition keys last).

    CSV columns are all text: the raw zone keeps identifiers with their leading
    zeros, so no type is guessed from the values.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "csv":
        found = reader.option("inferSchema", "false").csv(path).schema
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in found.fields])
    # Files written later may have more columns than the first.
    return reader.option("mergeSchema", "true").format(fmt).load(path).schema


def partition_keys_of(spark: SparkSession, path: str, fmt: str, options: dict[str, str] | None = None) -> list[str]:
    """Names of the ``key=value`` folder levels between ``path`` and its data files."""
    reader = spark.read.options(**(options or {})).format(fmt)
    if fmt == "csv":
        reader = reader.option("inferSchema", "false")
    files = reader.load(path).inputFiles()
    if not files:
        return []
    root = path.rstrip("/").split("://")[-1].lstrip("/")
    first = files[0].split("://")[-1].lstrip("/")
    relative = first[len(root):].strip("/") if first.startswith(root) else first
    return [segment.split("=", 1)[0] for segment in relative.split("/")[:-1] if "=" in segment]


def discover_table(
    spark: SparkSession, name: str, path: str, fmt: str, options: dict[str, str] | None = None
) -> T.StructType:
    """Infer a table's columns and partitions from its files and register it as ``name``."""
    schema = discover_schema(spark, path, fmt, options)
    keys = partition_keys_of(spark, path, fmt, options)
    if fmt == "csv":
        schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    register_table(spark, name, path, fmt, schema, keys, options)
    return schema


def table_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each named table: position, SQL type and partition flag."""
    rows = []
    for name in names:
        partition = {c.name for c in spark.catalog.listColumns(name) if c.isPartition}
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString().upper(), f.name in partition))
    schema = "table_name string, column_name string, position int, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def partitions_of(spark: SparkSession, name: str) -> list[str]:
    """Partition specs (``k=v/k=v``) the catalog holds for a table."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()]


def refresh_table(spark: SparkSession, name: str, path: str, fmt: str, options: dict[str, str] | None = None) -> DataFrame:
    """Rediscover a registered table from its files.

    New columns are added and new partitions loaded; partitions whose folders
    disappeared are only reported, not dropped. Returns one row per change:
    ``change`` is ``added_column``, ``added_partition`` or ``missing_partition``.
    """
    before_cols = [c.name for c in spark.catalog.listColumns(name)]
    before_parts = set(partitions_of(spark, name)) if any(c.isPartition for c in spark.catalog.listColumns(name)) else set()
    found = discover_schema(spark, path, fmt, {**(options or {}), "mergeSchema": "true"})
    keys = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    added = [f for f in found.fields if f.name not in before_cols and f.name not in keys]
    if added:
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
    if keys:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    after_parts = set(partitions_of(spark, name)) if keys else set()
    stored = set()
    if keys:
        # Partition folders that still hold files, from the file listing alone.
        root = path.rstrip("/").split("://")[-1]
        for f in spark.read.options(**(options or {})).format(fmt).load(path).inputFiles():
            relative = f.split("://")[-1].split(root, 1)[-1].strip("/")
            parts = [seg for seg in relative.split("/")[:-1] if "=" in seg]
            stored.add("/".join(parts))
    rows = [(name, "added_column", f.name) for f in added]
    rows += [(name, "added_partition", p) for p in sorted(after_parts - before_parts)]
    rows += [(name, "missing_partition", p) for p in sorted(after_parts - stored)]
    return spark.createDataFrame(rows, "table_name string, change string, detail string")


# Outer spaces, line breaks and quotes survive, and empty text stays apart from NULL.
EXPORT_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N"}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns, found by position because names may repeat."""
    names = [f"c{i}" for i in range(len(df.columns))]
    changed = [change(F.col(n)) if isinstance(f.dataType, T.StringType) else F.col(n) for n, f in zip(names, df.schema.fields, strict=True)]
    return df.toDF(*names).select(*changed).toDF(*df.columns)


def export_query(spark: SparkSession, sql: str, path: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL, store the result as CSV with a header, and return it read back.

    NULL is stored as ``\\N``; a text that begins with a backslash gets another
    one, so that the text ``\\N`` stays apart. With ``views`` (one role's
    column-restricted tables) the statement must be a query that reads these and
    nothing else; otherwise ``PermissionError`` is raised before anything runs.
    """
    result = spark.sql(sql) if views is None else permitted_query(spark, sql, views)
    _texts(result, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)
    stored = spark.read.schema(result.schema).options(**EXPORT_OPTIONS).csv(path)
    return _texts(stored, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
