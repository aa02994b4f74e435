"""Column-level access: resolving grants, role views and per-role copies.

Access is denied by default. A role sees a table only through a grant with
permission exactly ``SELECT``; no other permission implies it. Its visible
columns are the union of its grants' include-lists (NULL means every column),
ignoring names the table lacks, plus the table's partition keys, in table
order. Views built here expose only those columns, so a query through the view
cannot select or filter on a hidden column. Views are not a security boundary
on their own (anyone with the session can read the files); the published
per-role copies are, once storage permissions protect the folders
``copies/*/<role>``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelake.schemas import ZONE_TABLES
from zonelake.session import finished
from zonelake.sources.zones import write_table

SELECT = "SELECT"
#: One row for each published copy.
_PUBLICATION = "publication int, role string, table_name string, path string, schema string, rows bigint, columns int"


def table_columns_frame(spark: SparkSession, tables: dict | None = None) -> DataFrame:
    """The table definitions as rows: ``table_name, column_name, position, is_partition``."""
    tables = tables or ZONE_TABLES
    rows = [
        (table, column, position, is_partition)
        for table, columns in tables.items()
        for position, (column, is_partition) in enumerate(columns, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, is_partition boolean")


def access_matrix(grants: DataFrame, table_columns: DataFrame) -> DataFrame:
    """One row per distinct (role, table) in the grants: ``can_select`` and ``visible_columns``."""
    pairs = grants.select("role", "table_name").distinct()
    selects = grants.where(F.col("permission") == SELECT)
    scope = selects.groupBy("role", "table_name").agg(
        F.max(F.col("columns").isNull().cast("int")).cast("boolean").alias("all_columns")
    )
    granted = (
        selects.where(F.col("columns").isNotNull())
        .select("role", "table_name", F.explode("columns").alias("column_name"))
        .distinct()
        .withColumn("granted", F.lit(True))
    )
    visible = (
        scope.join(table_columns, "table_name")
        .join(granted, ["role", "table_name", "column_name"], "left")
        .where(F.col("all_columns") | F.col("is_partition") | F.col("granted").isNotNull())
        .groupBy("role", "table_name")
        .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("_cols"))
        .select("role", "table_name", F.transform("_cols", lambda c: c["column_name"]).alias("_visible"))
    )
    empty = F.array().cast("array<string>")
    return (
        pairs.join(scope.select("role", "table_name", F.lit(True).alias("_sel")), ["role", "table_name"], "left")
        .join(visible, ["role", "table_name"], "left")
        .select(
            "role",
            "table_name",
            F.coalesce("_sel", F.lit(False)).alias("can_select"),
            F.when(F.col("_sel").isNotNull(), F.coalesce("_visible", empty)).otherwise(empty).alias("visible_columns"),
        )
    )


def visible_columns(matrix: DataFrame, role: str, table: str) -> list[str]:
    """The columns a role may read from a table; raises when the role holds no SELECT grant.

    The grant table is tiny (one row per role and table), so its row for this
    pair is fetched to the driver to build the projection.
    """
    found = (
        matrix.where((F.col("role") == role) & (F.col("table_name") == table))
        .select("can_select", "visible_columns")
        .collect()
    )
    if not found or not found[0]["can_select"]:
        raise PermissionError(f"role {role!r} holds no SELECT grant on {table!r}")
    return list(found[0]["visible_columns"])


def role_view_name(role: str, table: str) -> str:
    return f"{table}__{role}"


def role_view(spark: SparkSession, table_df: DataFrame, matrix: DataFrame, role: str, table: str) -> DataFrame:
    """Register and return the view of ``table`` a role may read.

    The view's plan ends at the projection, so hidden columns do not exist for
    anything resolved through it.
    """
    columns = visible_columns(matrix, role, table)
    name = role_view_name(role, table)
    table_df.select(*columns).createOrReplaceTempView(name)
    return spark.table(name)


def publishable(matrix: DataFrame) -> list[tuple[str, str, list[str]]]:
    """(role, table, columns) for every pair holding SELECT; small enough to drive the publishing loop."""
    rows = matrix.where(F.col("can_select")).select("role", "table_name", "visible_columns").collect()
    return [(r["role"], r["table_name"], list(r["visible_columns"])) for r in rows]


def _publications(spark: SparkSession, root: str) -> DataFrame:
    """The record of publications under ``root``; empty before the first."""
    path = f"{root}/publications"
    return spark.read.schema(_PUBLICATION).parquet(path) if finished(spark, path) else spark.createDataFrame([], _PUBLICATION)


def publish_role_tables(
    spark: SparkSession, tables: dict[str, DataFrame], matrix: DataFrame, root: str, settled: Collection[str] = ()
) -> DataFrame:
    """Write each granted table, projected to the role's columns, as a new publication under ``root``.

    Roles without SELECT get nothing. Every publication has a folder of its own, with a folder for each role in it, and
    readers switch to it once all its copies are written and recorded: a copy whose grant was revoked is then no longer
    served, and a run that failed changes nothing. Publish to one ``root`` from one job at a time. Copies keep the
    partitions of their table, so that a role's query for one month reads only that month; tables named in ``settled``
    come from files that hold one partition each, and are copied without a shuffle. Returns one row per published copy
    with its row and column counts; rows are counted while the copy is written.
    """
    number = (_publications(spark, root).agg(F.max("publication")).first()[0] or 0) + 1
    folder, published = f"{root}/copies/{number}-{uuid.uuid4().hex[:12]}", []
    for role, table, columns in publishable(matrix):
        if table not in tables:
            continue
        target = f"{folder}/{role}/{table}"
        counter = Observation(f"publish_{role}_{table}")
        keys = [name for name, is_partition in ZONE_TABLES.get(table, []) if is_partition and name in columns]
        rows = tables[table].select(*columns).observe(counter, F.count(F.lit(1)).alias("rows"))
        # A table needs a column besides its partition keys.
        write_table(rows, target, keys if len(keys) < len(columns) else None, settled=table in settled)
        published.append((number, role, table, target, rows.schema.json(), int(counter.get["rows"]), len(columns)))
    # A publication without copies has a record too, or the one before it would stay in force.
    record = spark.createDataFrame(published or [(number, *[None] * 6)], _PUBLICATION)
    record.coalesce(1).write.mode("append").parquet(f"{root}/publications")
    return record.where("role is not null").select("role", "table_name", "rows", "columns")


def read_published(spark: SparkSession, root: str, role: str, table: str) -> DataFrame:
    """The role's copy of ``table`` in the latest publication; a ``PermissionError`` if that has none."""
    known = _publications(spark, root)
    latest = known.join(known.agg(F.max("publication").alias("publication")), "publication")
    copy = latest.where((F.col("role") == role) & (F.col("table_name") == table)).first()
    if copy is None:
        raise PermissionError(f"{table} is not published for {role}")
    return spark.read.schema(StructType.fromJson(json.loads(copy["schema"]))).parquet(copy["path"])


# DuckDB statement resolving the grants against the zone table definitions.
def _table_columns_values() -> str:
    rows = []
    for table, columns in ZONE_TABLES.items():
        for position, (column, is_partition) in enumerate(columns, start=1):
            rows.append(f"('{table}', '{column}', {position}, {'true' if is_partition else 'false'})")
    return ",\n  ".join(rows)


ROLE_ACCESS_MATRIX_SQL = f"""
WITH tc(table_name, column_name, position, is_partition) AS (VALUES
  {_table_columns_values()}
),
pairs AS (SELECT DISTINCT role, table_name FROM grants),
sel AS (SELECT role, table_name, bool_or(columns IS NULL) AS all_columns FROM grants WHERE permission = 'SELECT'
        GROUP BY role, table_name),
granted AS (SELECT DISTINCT role, table_name, unnest(columns) AS column_name FROM grants
            WHERE permission = 'SELECT' AND columns IS NOT NULL),
vis AS (
  SELECT s.role, s.table_name, list(tc.column_name ORDER BY tc.position) AS cols
  FROM sel s JOIN tc ON tc.table_name = s.table_name
  WHERE s.all_columns OR tc.is_partition
     OR EXISTS (SELECT 1 FROM granted g WHERE g.role = s.role AND g.table_name = s.table_name AND g.column_name = tc.column_name)
  GROUP BY s.role, s.table_name
)
SELECT p.role, p.table_name, s.role IS NOT NULL AS can_select,
       CASE WHEN s.role IS NOT NULL THEN coalesce(v.cols, []) ELSE [] END AS visible_columns
FROM pairs p
LEFT JOIN sel s ON s.role = p.role AND s.table_name = p.table_name
LEFT JOIN vis v ON v.role = p.role AND v.table_name = p.table_name
"""


def _role_view_analyst_sql() -> str:
    from zonelake.operators.curate import with_curated

    return with_curated(
        "SELECT company, company_standardised, form_type, filing_date, filing_year, primary_document, year, month "
        "FROM curated"
    )


ROLE_VIEW_ANALYST_SQL = _role_view_analyst_sql()


def _publish_sql() -> str:
    from zonelake.operators.curate import CURATED_ROWS_SQL

    return f"""WITH m AS ({ROLE_ACCESS_MATRIX_SQL}),
curated AS ({CURATED_ROWS_SQL}),
counts(table_name, rows) AS (
  SELECT 'filings', count(*) FROM raw_filings
  UNION ALL SELECT 'curated_filings', count(*) FROM curated
  UNION ALL SELECT 'refined_filings_by_company_year', count(*) FROM (SELECT DISTINCT company_standardised, filing_year FROM curated)
  UNION ALL SELECT 'refined_filings_by_year', count(*) FROM (SELECT DISTINCT filing_year FROM curated)
)
SELECT m.role, m.table_name, c.rows, CAST(len(m.visible_columns) AS INTEGER) AS columns
FROM m JOIN counts c ON c.table_name = m.table_name WHERE m.can_select"""


PUBLISH_ROLE_TABLES_SQL = _publish_sql()
