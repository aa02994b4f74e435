"""Putting the raw zone in order: one row per record, repaired rows, and what a landing would remove."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_iso_date, parse_loose_date
from zonelake.functions.identifiers import strip_leading_zeros
from zonelake.operators.curate import REASON_BAD_DATE, REASON_MISSING_COMPANY, curated_rows_sql
from zonelake.operators.ingest import INGEST_SUBMISSIONS_SQL
from zonelake.schemas import EXTRACT_COLUMNS, RAW_PARTITION_KEYS


def consolidate_raw(raw_with_meta: DataFrame) -> DataFrame:
    """One row per distinct record, with its copies, the files that hold it and when it first and last landed.

    Rows are combined per record and file first, and before they are shuffled, so
    a record that repeats very often reaches a task as one row from each other task.
    """
    file = [F.col(f"file_meta.{c}").alias(c) for c in ("file_path", "file_modification_time")]
    per_file = raw_with_meta.select(*EXTRACT_COLUMNS, *file).groupBy(*EXTRACT_COLUMNS, "file_path").agg(
        F.count("*").alias("copies"), F.min("file_modification_time").alias("first"), F.max("file_modification_time").alias("last")
    )
    return per_file.groupBy(*EXTRACT_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.count("file_path").alias("files"), F.min("first").alias("first_landed"), F.max("last").alias("last_landed")
    )


CONSOLIDATE_RAW_SQL = """
SELECT company, cik, form_type, filing_date, accession_number, primary_document, filing_year, count(*) AS copies,
       count(DISTINCT file_meta.file_path) AS files, min(file_meta.file_modification_time) AS first_landed,
       max(file_meta.file_modification_time) AS last_landed
FROM raw_filings GROUP BY ALL
"""


def landing_losses(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Per month that landing ``batch`` would replace: old and new rows, and the filings and companies that would be gone.

    A filing is lost if no row of the raw zone would carry its accession number
    any more, a company if the month would have no row with its identifier.
    """
    month = RAW_PARTITION_KEYS
    new = batch.groupBy(*month).agg(F.count("*").alias("batch_rows"))
    replaced = raw.join(new, month, "left_semi")
    old = replaced.groupBy(*month).agg(F.count("*").alias("old_rows"))

    staying = raw.join(new, month, "left_anti").select("accession_number").unionByName(batch.select("accession_number"))
    filings = replaced.where("accession_number <> ''").select(*month, "accession_number").distinct()
    filings = filings.join(staying, "accession_number", "left_anti").groupBy(*month).agg(F.count("*").alias("lost_filings"))

    def companies(rows: DataFrame) -> DataFrame:
        return rows.where("cik <> ''").select(*month, strip_leading_zeros("cik").alias("company_id")).distinct()

    gone = companies(replaced).join(companies(batch), [*month, "company_id"], "left_anti").groupBy(*month).agg(F.count("*").alias("lost_companies"))
    found = new.join(old, month, "left").join(filings, month, "left").join(gone, month, "left")
    return found.select(*month, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_rows", "batch_rows", "lost_filings", "lost_companies")))


_BARE_CIK = "CASE WHEN ltrim(cik, '0') = '' THEN '0' ELSE ltrim(cik, '0') END"
LANDING_LOSSES_SQL = f"""
WITH batch AS ({INGEST_SUBMISSIONS_SQL}),
months AS (SELECT ingest_year, ingest_month, count(*) AS batch_rows FROM batch GROUP BY ALL),
old AS (SELECT * FROM raw_filings r WHERE (ingest_year, ingest_month) IN (SELECT (ingest_year, ingest_month) FROM months)),
staying AS (SELECT accession_number FROM batch UNION ALL SELECT accession_number FROM raw_filings
            WHERE (ingest_year, ingest_month) NOT IN (SELECT (ingest_year, ingest_month) FROM months))
SELECT m.ingest_year, m.ingest_month,
       (SELECT count(*) FROM old o WHERE o.ingest_year = m.ingest_year AND o.ingest_month = m.ingest_month) AS old_rows, m.batch_rows,
       (SELECT count(DISTINCT accession_number) FROM old o WHERE o.ingest_year = m.ingest_year AND o.ingest_month = m.ingest_month
          AND accession_number <> '' AND accession_number NOT IN (SELECT accession_number FROM staying WHERE accession_number IS NOT NULL)) AS lost_filings,
       (SELECT count(*) FROM (
          SELECT {_BARE_CIK} AS c FROM old o WHERE o.ingest_year = m.ingest_year AND o.ingest_month = m.ingest_month AND cik <> ''
          EXCEPT SELECT {_BARE_CIK} FROM batch b WHERE b.ingest_year = m.ingest_year AND b.ingest_month = m.ingest_month)) AS lost_companies
FROM months m
"""


def repair_rejects(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """The raw rows that curation drops, repaired where possible, with the ``reason`` why a row is still dropped, else null.

    A missing company is looked up in the registry by identifier (the first rank
    wins), and a date without zero padding is padded. Repeats stay.
    """
    rejected = raw.where(F.col("company").isNull() | parse_iso_date("filing_date").isNull())
    first = registry.groupBy(strip_leading_zeros("cik").alias("company_id")).agg(F.min(F.struct("company_rank", "company"))["company"].alias("registered"))
    found = rejected.withColumn("company_id", strip_leading_zeros("cik")).join(first, "company_id", "left")
    dates = F.coalesce(F.date_format(parse_loose_date("filing_date"), "yyyy-MM-dd"), "filing_date")
    fixed = found.withColumns({"company": F.coalesce("company", "registered"), "filing_date": dates}).select(*raw.columns)
    reason = F.when(F.col("company").isNull(), REASON_MISSING_COMPANY).when(parse_iso_date("filing_date").isNull(), REASON_BAD_DATE)
    return fixed.withColumn("reason", reason)


REPAIR_REJECTS_SQL = f"""
WITH first AS (
  SELECT CASE WHEN ltrim(cik, '0') = '' THEN '0' ELSE ltrim(cik, '0') END AS company_id, arg_min(company, company_rank) AS registered
  FROM registry GROUP BY ALL
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(filing_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND substr(filing_date, 1, 4) <> '0000'
                 THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS loose
  FROM raw_filings
),
repaired AS (
  SELECT coalesce(r.company, f.registered) AS company, r.cik, r.form_type, strftime(r.loose, '%Y-%m-%d') AS filing_date,
         r.accession_number, r.primary_document, r.filing_year
  FROM dated r LEFT JOIN first f ON f.company_id = CASE WHEN ltrim(r.cik, '0') = '' AND r.cik <> '' THEN '0' ELSE ltrim(r.cik, '0') END
  WHERE r.company IS NULL OR r.loose IS NULL OR length(r.filing_date) <> 10
)
{curated_rows_sql("repaired")}
"""
