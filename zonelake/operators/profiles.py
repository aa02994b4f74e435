"""Profiles of every column of the zone tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.operators.curate import with_curated
from zonelake.operators.governance import table_columns_frame
from zonelake.operators.reports import FILINGS_BY_COMPANY_YEAR_SQL, FILINGS_BY_YEAR_SQL
from zonelake.schemas import CURATED_TABLE, RAW_TABLE, REFINED_COMPANY_YEAR_TABLE, REFINED_YEAR_TABLE, ZONE_TABLES

_NUMBERS = ("int", "bigint")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, range and most frequent value of each column of the named zone tables.

    Each table is read once: its rows become one count for each column and
    value, combined before they are shuffled, and all figures follow from these
    counts. Values are text; numbers keep their order by value. A column of an
    empty table has a row too.
    """

    def counts(name: str, rows: DataFrame) -> DataFrame:
        values = rows.select(*(F.col(c).cast("string").alias(c) for c in rows.columns)).unpivot([], rows.columns, "column_name", "value")
        numbers = [c for c, kind in rows.dtypes if kind in _NUMBERS]
        number = F.when(F.col("column_name").isin(numbers), F.col("value").try_cast("bigint"))
        counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        return counted.select(F.lit(name).alias("table_name"), "column_name", "n", F.when(F.col("value").isNotNull(), F.struct(number.alias("number"), "value")).alias("v"))

    found = reduce(DataFrame.unionByName, (counts(name, rows) for name, rows in tables.items()))
    top = F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("n")).alias("n"), "v")))
    figures = found.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.count("v").alias("distinct_values"),
        F.min("v")["value"].alias("min_value"),
        F.max("v")["value"].alias("max_value"),
        top.alias("top"),
    )
    columns = table_columns_frame(found.sparkSession).where(F.col("table_name").isin(list(tables))).select("table_name", "column_name")

    def whole(name: str):
        return F.coalesce(name, F.lit(0)).cast("long")

    return columns.join(figures, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *(whole(c).alias(c) for c in ("rows", "nulls", "distinct_values")),
        "min_value", "max_value", F.col("top.v.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_rows"),
    )


def _profile_sql() -> str:
    sources = {
        RAW_TABLE: "SELECT * FROM raw_filings",
        CURATED_TABLE: with_curated("SELECT * FROM curated"),
        REFINED_COMPANY_YEAR_TABLE: FILINGS_BY_COMPANY_YEAR_SQL,
        REFINED_YEAR_TABLE: FILINGS_BY_YEAR_SQL,
    }
    tables = ",\n".join(f"t_{name} AS MATERIALIZED ({sql})" for name, sql in sources.items())
    columns = "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values,
  CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value,
  (SELECT CAST({c} AS VARCHAR) FROM t_{table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
  coalesce((SELECT count(*) FROM t_{table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0) AS top_rows
FROM t_{table}"""
        for table, names in ZONE_TABLES.items()
        for c, _ in names
    )
    return f"WITH {tables}\n{columns}"


PROFILE_ZONES_SQL = _profile_sql()
