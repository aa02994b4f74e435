"""Checks on the landed raw zone: partition tallies, late landings, repeated
accession numbers, company-name spellings and filings made by agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.dates import epoch_day, parse_iso_date, utc_epoch_day
from zonelake.functions.identifiers import accession_filer, strip_leading_zeros
from zonelake.functions.text import name_key_col
from zonelake.operators.curate import CURATED_ROWS_SQL

# A row is late when it landed more than this many days after its filing date.
LATE_AFTER_DAYS = 31


def partition_counts(raw_with_meta: DataFrame) -> DataFrame:
    """Rows and landed files per raw partition; "2" and "02" are different partitions."""
    return raw_with_meta.groupBy("ingest_year", "ingest_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("file_meta.file_path")).alias("files"),
    )


PARTITION_COUNTS_SQL = """
SELECT ingest_year, ingest_month, count(*) AS rows, count(DISTINCT file_meta.file_path) AS files
FROM raw_filings GROUP BY ingest_year, ingest_month
"""


def reconcile_zones(raw: DataFrame, curated_counts: DataFrame) -> DataFrame:
    """Raw against curated rows per month; a month missing on one side counts zero there."""
    raw_counts = raw.groupBy(
        F.col("ingest_year").try_cast("int").alias("year"),
        F.col("ingest_month").try_cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("raw_rows"))
    cur = curated_counts.select("year", "month", F.col("rows").alias("curated_rows"))
    joined = raw_counts.join(cur, ["year", "month"], "full_outer")
    return joined.select(
        "year",
        "month",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("curated_rows", F.lit(0)).cast("long").alias("curated_rows"),
    ).withColumn("matches", F.col("raw_rows") == F.col("curated_rows"))


def late_landings(raw_with_meta: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per raw partition: rows, rows that landed late, and the largest delay in days."""
    filed = parse_iso_date("filing_date")
    delay = utc_epoch_day(F.col("file_meta.file_modification_time")) - epoch_day(filed)
    return (
        raw_with_meta.select("ingest_year", "ingest_month", delay.alias("delay"))
        .groupBy("ingest_year", "ingest_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


LATE_LANDINGS_SQL = """
WITH r AS (
  SELECT ingest_year, ingest_month,
         CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(filing_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS d,
         CAST(floor(epoch(file_meta.file_modification_time) / 86400) AS BIGINT) AS mday
  FROM raw_filings
)
SELECT ingest_year, ingest_month, count(*) AS rows,
       CAST(count(*) FILTER (WHERE mday - (d - DATE '1970-01-01') > 31) AS BIGINT) AS late_rows,
       CAST(max(mday - (d - DATE '1970-01-01')) AS INTEGER) AS max_delay_days
FROM r GROUP BY ingest_year, ingest_month
"""


def duplicate_accessions(raw_with_meta: DataFrame) -> DataFrame:
    """Accession numbers on two or more raw rows, with how many companies and files carry them.

    Rows are first counted per accession number (combined on the map side) and
    only numbers seen at least twice go on; the two distinct counts, which make
    Spark expand every row it aggregates, then run over the rows of those
    numbers alone, a small share of the zone.
    """
    rows = raw_with_meta.where(F.col("accession_number").isNotNull()).select(
        "accession_number", "company", F.col("file_meta.file_path").alias("file_path")
    )
    repeated = (
        rows.groupBy("accession_number")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )
    details = (
        rows.join(repeated.select("accession_number"), "accession_number", "left_semi")
        .groupBy("accession_number")
        .agg(F.count_distinct("company").alias("companies"), F.count_distinct("file_path").alias("files"))
    )
    return repeated.join(details, "accession_number").select("accession_number", "rows", "companies", "files")


DUPLICATE_ACCESSIONS_SQL = """
SELECT accession_number, count(*) AS rows, count(DISTINCT company) AS companies,
       count(DISTINCT file_meta.file_path) AS files
FROM raw_filings WHERE accession_number IS NOT NULL
GROUP BY accession_number HAVING count(*) >= 2
"""


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Name keys (NFC, trimmed, lower-cased) with two or more exact spellings.

    Rows are first counted per exact spelling, so the Unicode key is computed
    once per distinct name instead of once per row.
    """
    spellings = raw.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.select(name_key_col("company").alias("name_key"), "company", "n")
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def filer_agent_share(raw: DataFrame) -> DataFrame:
    """Per submitting filer: filings it made for another company, and how many companies."""
    acc = F.col("accession_number")
    filer = accession_filer(acc)
    rows = raw.where(acc.contains("-") & F.col("cik").isNotNull()).select(
        filer.alias("filer"), strip_leading_zeros("cik").alias("company_id")
    )
    return (
        rows.where(strip_leading_zeros("filer") != F.col("company_id"))
        .groupBy("filer")
        .agg(F.count(F.lit(1)).alias("filings"), F.count_distinct("company_id").alias("companies"))
    )


def _strip_sql(expr: str) -> str:
    return f"(CASE WHEN ltrim({expr}, '0') = '' AND {expr} <> '' THEN '0' ELSE ltrim({expr}, '0') END)"


FILER_AGENT_SHARE_SQL = f"""
SELECT filer, count(*) AS filings, count(DISTINCT company_id) AS companies FROM (
  SELECT split_part(accession_number, '-', 1) AS filer, {_strip_sql('cik')} AS company_id
  FROM raw_filings WHERE contains(accession_number, '-') AND cik IS NOT NULL
) WHERE {_strip_sql('filer')} <> company_id
GROUP BY filer
"""


RECONCILE_ZONES_SQL = f"""
WITH curated AS ({CURATED_ROWS_SQL}),
r AS (SELECT TRY_CAST(ingest_year AS INTEGER) AS year, TRY_CAST(ingest_month AS INTEGER) AS month, count(*) AS raw_rows
      FROM raw_filings GROUP BY 1, 2),
c AS (SELECT year, month, count(*) AS curated_rows FROM curated GROUP BY year, month)
SELECT coalesce(r.year, c.year) AS year, coalesce(r.month, c.month) AS month,
       coalesce(r.raw_rows, 0) AS raw_rows, coalesce(c.curated_rows, 0) AS curated_rows,
       coalesce(r.raw_rows, 0) = coalesce(c.curated_rows, 0) AS matches
FROM r FULL OUTER JOIN c ON r.year = c.year AND r.month = c.month
"""


COMPANY_NAME_VARIANTS_SQL = """
SELECT name_key, count(DISTINCT company) AS spellings, count(*) AS rows FROM (
  SELECT company, lower(trim(nfc_normalize(company))) AS name_key FROM raw_filings WHERE company IS NOT NULL
) GROUP BY name_key HAVING count(DISTINCT company) >= 2
"""


def filings_by_filer_agent_month(raw: DataFrame) -> DataFrame:
    """Per calendar month of the filing date: filings, and how many an agent submitted for the company."""
    by_agent = strip_leading_zeros(accession_filer("accession_number")) != strip_leading_zeros("cik")
    rows = raw.where(F.col("accession_number").contains("-") & F.col("cik").isNotNull())
    rows = rows.select(parse_iso_date("filing_date").alias("date"), by_agent.alias("by_agent")).where("date is not null")
    counts = rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("filings"), F.count_if("by_agent").alias("agent_filed")
    )
    return counts.withColumn("agent_share", F.col("agent_filed") / F.col("filings"))


FILINGS_BY_FILER_AGENT_MONTH_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS filings,
       count(*) FILTER (WHERE {_strip_sql('filer')} <> {_strip_sql('cik')}) AS agent_filed, agent_filed / count(*) AS agent_share
FROM (
  SELECT split_part(accession_number, '-', 1) AS filer, cik, CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) AS d
  FROM raw_filings
  WHERE contains(accession_number, '-') AND cik IS NOT NULL
    AND regexp_full_match(filing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr(filing_date, 1, 4) <> '0000'
) WHERE d IS NOT NULL GROUP BY ALL
"""
