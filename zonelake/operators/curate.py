"""Curation: raw text rows to typed, masked, standardised rows.

The raw zone keeps every field as text. Curation parses the filing date
strictly, drops rows without a company or a real date, hashes the identifier,
maps company names to tickers and derives the year and month partition keys.
Every step is a narrow transform except the ticker lookup, which Spark plans as
a broadcast join when the mapping's measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_iso_date, parse_plain_int
from zonelake.functions.identifiers import mask_digest
from zonelake.schemas import CURATED_COLUMNS, RAW_COLUMNS, RAW_PARTITION_KEYS

REASON_MISSING_COMPANY = "missing company"
REASON_BAD_DATE = "unparseable date"


def standardise_company(df: DataFrame, ticker_map: DataFrame, source: str = "company") -> DataFrame:
    """Add ``company_standardised``: the ticker of an exactly matching name, else the name."""
    tickers = ticker_map.select(F.col("company").alias("_map_company"), F.col("ticker").alias("_ticker"))
    joined = df.join(tickers, df[source] == tickers["_map_company"], "left")
    return joined.withColumn("company_standardised", F.coalesce("_ticker", source)).drop("_map_company", "_ticker")


def standardised_rows(raw: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """The rows that curation keeps, typed and standardised, with the identifier still in clear."""
    parsed = raw.select(
        "company",
        "cik",
        "form_type",
        "accession_number",
        "primary_document",
        "filing_year",
        parse_iso_date("filing_date").alias("_date"),
    ).where(F.col("company").isNotNull() & F.col("_date").isNotNull())
    standardised = standardise_company(parsed, ticker_map)
    return standardised.select(
        "company",
        "company_standardised",
        "form_type",
        F.col("_date").alias("filing_date"),
        parse_plain_int("filing_year").alias("filing_year"),
        "primary_document",
        "accession_number",
        "cik",
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
    )


def curate_rows(raw: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """The curated rows of raw text rows, one per kept row, repeats included."""
    return standardised_rows(raw, ticker_map).withColumn("cik_masked", mask_digest("cik")).select(*CURATED_COLUMNS)


def curated_changes(raw: DataFrame, batch: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """The curated rows that landing ``batch`` in the raw zone adds and removes, with ``change`` and ``copies``.

    Landing replaces the months of the batch, so only these are curated: rows
    count up for the batch and down for what it replaces, and what remains is
    the difference. Rows that come back unchanged cancel out.
    """
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS]
    batch = batch.select(*texts)
    replaced = raw.select(*texts).join(batch.select(*RAW_PARTITION_KEYS).distinct(), RAW_PARTITION_KEYS, "left_semi")
    both = curate_rows(batch, ticker_map).withColumn("n", F.lit(1)).unionByName(curate_rows(replaced, ticker_map).withColumn("n", F.lit(-1)))
    counted = both.groupBy(*CURATED_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    change = F.when(F.col("n") > 0, "insert").otherwise("delete")
    return counted.select(*CURATED_COLUMNS, change.alias("change"), F.abs("n").alias("copies"))


def curated_rejects(raw_with_meta: DataFrame) -> DataFrame:
    """Raw rows the curation drops, with the reason and the landed file they came from."""
    reason = F.when(F.col("company").isNull(), F.lit(REASON_MISSING_COMPANY)).when(
        parse_iso_date("filing_date").isNull(), F.lit(REASON_BAD_DATE)
    )
    return (
        raw_with_meta.select(
            "company",
            "cik",
            "filing_date",
            "accession_number",
            F.col("file_meta.file_path").alias("file_path"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def mask_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with the identifier replaced by its digest."""
    return registry.select("company_rank", "company", mask_digest("cik").alias("cik_masked"))


def curated_rows_sql(source: str = "raw_filings") -> str:
    """DuckDB statement giving the curated rows of ``source`` and ``ticker_map``."""
    return _CURATED_ROWS_TEMPLATE.replace("FROM raw_filings", f"FROM {source}")


_CURATED_ROWS_TEMPLATE = """
SELECT r.company,
       coalesce(t.ticker, r.company) AS company_standardised,
       r.form_type,
       r.d AS filing_date,
       CASE WHEN regexp_full_match(r.filing_year, '-?[0-9]+') THEN TRY_CAST(r.filing_year AS INTEGER) END AS filing_year,
       r.primary_document,
       r.accession_number,
       CASE WHEN r.cik IS NULL THEN NULL
            WHEN ltrim(r.cik, '0') = '' AND r.cik <> '' THEN sha256('0')
            ELSE sha256(ltrim(r.cik, '0')) END AS cik_masked,
       CAST(year(r.d) AS INTEGER) AS year,
       CAST(month(r.d) AS INTEGER) AS month
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(filing_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS d
  FROM raw_filings
) r
LEFT JOIN ticker_map t ON r.company = t.company
WHERE r.company IS NOT NULL AND r.d IS NOT NULL
"""

# Reports embed the curated rows of ``raw_filings`` as a common table expression named ``curated``.
CURATED_ROWS_SQL = curated_rows_sql("raw_filings")


def with_curated(select_sql: str) -> str:
    """A DuckDB statement that reads the curated rows as ``curated``."""
    body = select_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH curated AS ({CURATED_ROWS_SQL}),\n{body[5:]}"
    return f"WITH curated AS ({CURATED_ROWS_SQL})\n{body}"


CURATED_REJECTS_SQL = """
SELECT company, cik, filing_date, accession_number, file_meta.file_path AS file_path,
       CASE WHEN company IS NULL THEN 'missing company' ELSE 'unparseable date' END AS reason
FROM raw_filings
WHERE company IS NULL
   OR NOT (coalesce(regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
           AND substr(filing_date, 1, 4) <> '0000'
           AND try_strptime(filing_date, '%Y-%m-%d') IS NOT NULL)
"""

MASK_REGISTRY_SQL = """
SELECT company_rank, company,
       CASE WHEN cik IS NULL THEN NULL
            WHEN ltrim(cik, '0') = '' AND cik <> '' THEN sha256('0')
            ELSE sha256(ltrim(cik, '0')) END AS cik_masked
FROM registry
"""

CURATED_FILINGS_SQL = with_curated("SELECT * FROM curated")
