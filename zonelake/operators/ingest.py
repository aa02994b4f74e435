"""Ingest: submission documents to validated, deduplicated annual-report rows.

The order of the steps matters and follows the source order of each company:
unnest every block with its position, keep the exact annual-report form, keep
the first ten per company, validate, and give each accession number to its
first valid holder in registry order. Positions (``company_rank, page_no,
pos``) are explicit columns from the first explode on, so no step depends on
the order rows happen to arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_loose_date
from zonelake.schemas import ANNUAL_REPORT_FORM, FILINGS_PER_COMPANY, RAW_COLUMNS
from zonelake.sources.documents import (
    PAGE,
    ROOT,
    STATUS_MALFORMED,
    STATUS_MISSING,
    STATUS_OK,
    parse_documents,
    parse_roots,
    root_file_name,
)

VALID = "valid"
PAGE_FOUND = "found"
PAGE_UNNAMED = "unnamed"
PAGE_UNLISTED = "unlisted"

ENTRY_COLUMNS = ["company_rank", "page_no", "pos", "form", "filing_date", "accession_number", "primary_document"]


def _roots(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == ROOT)


def _pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == PAGE)


def registered_roots_parsed(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each registry row with its parsed root: ``status`` is ``missing`` when there is none."""
    reg = registry.select("company_rank", "company", "cik", root_file_name(F.col("cik")).alias("file_name"))
    roots = _roots(parsed).select("file_name", "status", "name", "listed", "entries")
    joined = reg.join(roots, "file_name", "left")
    return joined.select(
        "company_rank",
        "company",
        "cik",
        "file_name",
        F.coalesce("status", F.lit(STATUS_MISSING)).alias("status"),
        "listed",
        "entries",
    )


def listed_pages(usable_roots: DataFrame) -> DataFrame:
    """One row per element of ``filings.files`` of usable roots: 1-based ``page_no`` and name."""
    return usable_roots.select(
        "company_rank",
        "company",
        "cik",
        F.posexplode("listed").alias("_i", "page_name"),
    ).select(
        "company_rank",
        "company",
        "cik",
        (F.col("_i") + 1).cast("int").alias("page_no"),
        "page_name",
    )


def _usable(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    # Unusable roots carry NULL ``listed`` and ``entries``, so they explode to nothing.
    return registered_roots_parsed(registry, parsed)


def resolve_pages_parsed(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Status of every listed page (found, missing, malformed, unnamed) and of unlisted stored pages."""
    listed = listed_pages(_usable(registry, parsed))
    pages = _pages(parsed).select(F.col("file_name").alias("page_name"), F.col("status").alias("_page_status"))
    resolved = listed.join(pages, "page_name", "left").select(
        "company_rank",
        "page_no",
        "page_name",
        F.when(F.col("page_name").isNull(), F.lit(PAGE_UNNAMED))
        .when(F.col("_page_status").isNull(), F.lit(STATUS_MISSING))
        .when(F.col("_page_status") == STATUS_OK, F.lit(PAGE_FOUND))
        .otherwise(F.lit(STATUS_MALFORMED))  # an empty page is no JSON object either
        .alias("status"),
    )
    listed_names = listed.where(F.col("page_name").isNotNull()).select("page_name").distinct()
    unlisted = (
        _pages(parsed)
        .select(F.col("file_name").alias("page_name"))
        .join(listed_names, "page_name", "left_anti")
        .select(
            F.lit(None).cast("long").alias("company_rank"),
            F.lit(None).cast("int").alias("page_no"),
            "page_name",
            F.lit(PAGE_UNLISTED).alias("status"),
        )
    )
    return resolved.unionByName(unlisted)


def resolve_pages(registry: DataFrame, submissions: DataFrame, history_pages: DataFrame) -> DataFrame:
    return resolve_pages_parsed(registry, parse_documents(submissions, history_pages))


def unnest_parsed(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every filing entry of registered companies' usable roots and listed pages.

    Columns: ``company_rank, company, cik, page_no, pos, form, filing_date,
    accession_number, primary_document``. Page 0 is the recent block.
    """
    usable = _usable(registry, parsed)
    recent = usable.select(
        "company_rank", "company", "cik", F.lit(0).alias("page_no"), F.explode("entries").alias("e")
    )
    pages = _pages(parsed).where(F.col("entries").isNotNull()).select(
        F.col("file_name").alias("page_name"), "entries"
    )
    older = (
        listed_pages(usable)
        .join(pages, "page_name")
        .select("company_rank", "company", "cik", "page_no", F.explode("entries").alias("e"))
    )
    return recent.unionByName(older).select(
        "company_rank",
        "company",
        "cik",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("e.pos").cast("int").alias("pos"),
        F.col("e.form").alias("form"),
        F.col("e.filing_date").alias("filing_date"),
        F.col("e.accession_number").alias("accession_number"),
        F.col("e.primary_document").alias("primary_document"),
    )


def unnest_entries(registry: DataFrame, submissions: DataFrame, history_pages: DataFrame) -> DataFrame:
    """``unnest_parsed`` over stored documents."""
    return unnest_parsed(registry, parse_documents(submissions, history_pages))


def cap_per_company(entries: DataFrame, n: int = FILINGS_PER_COMPANY, form: str = ANNUAL_REPORT_FORM) -> DataFrame:
    """The first ``n`` entries of the exact form per company, in source order, before validation.

    ``rank`` is the 1-based place. Spark applies the limit inside each map
    partition before the shuffle, so a company with a huge history sends at
    most ``n`` rows per partition.
    """
    w = Window.partitionBy("company_rank").orderBy("page_no", "pos")
    return (
        entries.where(F.col("form") == form)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def _empty(c) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def validation_reason() -> F.Column:
    """The first rule an entry breaks, or ``valid``; values are quoted exactly."""
    reason = None
    for field, column in [
        ("company", "company"),
        ("cik", "cik"),
        ("form_type", "form"),
        ("filing_date", "filing_date"),
        ("accession_number", "accession_number"),
    ]:
        message = F.lit(f"Missing or empty field: {field}")
        reason = F.when(_empty(column), message) if reason is None else reason.when(_empty(column), message)
    return (
        reason.when(
            parse_loose_date("filing_date").isNull(),
            F.concat(F.lit("Invalid date format: "), F.col("filing_date")),
        )
        .when(
            ~F.col("accession_number").contains("-"),
            F.concat(F.lit("Malformed accession number: "), F.col("accession_number")),
        )
        .otherwise(F.lit(VALID))
    )


def validate_filings(capped: DataFrame) -> DataFrame:
    """Capped entries with their validation ``reason``."""
    return capped.withColumn("reason", validation_reason())


def _position() -> F.Column:
    return F.struct("company_rank", "page_no", "pos")


def classify_entries(validated: DataFrame) -> DataFrame:
    """Validated entries with ``outcome``: rejected, duplicate or saved, and the winner's position.

    The winner of each accession number is the smallest position among valid
    entries, found with an ordinary aggregate (partial results are combined on
    the map side). Only valid entries take part in the join.
    """
    valid = validated.where(F.col("reason") == VALID)
    winners = valid.groupBy("accession_number").agg(F.min(_position()).alias("_winner"))
    judged = valid.join(winners, "accession_number").withColumn(
        "outcome", F.when(_position() == F.col("_winner"), F.lit("saved")).otherwise(F.lit("duplicate"))
    )
    rejected = (
        validated.where(F.col("reason") != VALID)
        .withColumn("_winner", F.lit(None).cast(judged.schema["_winner"].dataType))
        .withColumn("outcome", F.lit("rejected"))
    )
    return judged.unionByName(rejected)


def dedupe_losers(classified: DataFrame) -> DataFrame:
    """Valid entries dropped because an earlier holder claimed their accession number."""
    return classified.where(F.col("outcome") == "duplicate").select(
        "company_rank",
        "page_no",
        "pos",
        "accession_number",
        F.col("_winner.company_rank").alias("kept_company_rank"),
        F.col("_winner.page_no").alias("kept_page_no"),
        F.col("_winner.pos").alias("kept_pos"),
    )


def landing_rows(classified: DataFrame) -> DataFrame:
    """Saved entries as raw-zone rows: padded date, text year and landing keys."""
    parsed = parse_loose_date("filing_date")
    return classified.where(F.col("outcome") == "saved").select(
        "company",
        "cik",
        F.col("form").alias("form_type"),
        F.date_format(parsed, "yyyy-MM-dd").alias("filing_date"),
        "accession_number",
        F.when(F.col("primary_document") != "", F.col("primary_document")).alias("primary_document"),
        F.substring("filing_date", 1, 4).alias("filing_year"),
        F.date_format(parsed, "yyyy").alias("ingest_year"),
        F.date_format(parsed, "MM").alias("ingest_month"),
    )


def extract_rows(classified: DataFrame) -> DataFrame:
    """Saved entries with the documents' own values, for the extract; an empty text is null."""
    columns = {"company": "company", "cik": "cik", "form_type": "form", "filing_date": "filing_date", "accession_number": "accession_number", "primary_document": "primary_document"}
    texts = [F.nullif(F.col(source), F.lit("")).alias(name) for name, source in columns.items()]
    return classified.where(F.col("outcome") == "saved").select(*texts, F.substring("filing_date", 1, 4).alias("filing_year"))


def ingest_summary(registry: DataFrame, classified: DataFrame) -> DataFrame:
    """Per registry row: annual reports fetched, rejected, dropped as duplicates and saved."""
    counts = classified.groupBy("company_rank").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
        F.count_if(F.col("outcome") == "saved").alias("saved"),
    )
    zero = F.lit(0).cast("long")
    return registry.select("company_rank", "company").join(counts, "company_rank", "left").select(
        "company_rank",
        "company",
        *[F.coalesce(c, zero).alias(c) for c in ["fetched", "rejected", "duplicates", "saved"]],
    )


def split_corrupt_parsed(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Expected roots and listed pages that are missing, empty or malformed."""
    roots = registered_roots_parsed(registry, parsed)
    bad_roots = roots.where(F.col("status") != STATUS_OK).select(
        "file_name", F.lit("root").alias("kind"), F.col("status").alias("problem")
    )
    expected_pages = (
        listed_pages(roots)
        .where(F.col("page_name").isNotNull())
        .select(F.col("page_name").alias("file_name"))
        .distinct()
    )
    bad_pages = (
        expected_pages.join(_pages(parsed).select("file_name", "status"), "file_name", "left")
        .select("file_name", F.coalesce("status", F.lit(STATUS_MISSING)).alias("problem"))
        .where(F.col("problem") != STATUS_OK)
        .select("file_name", F.lit("page").alias("kind"), "problem")
    )
    return bad_roots.unionByName(bad_pages)


def split_corrupt_documents(registry: DataFrame, submissions: DataFrame, history_pages: DataFrame) -> DataFrame:
    return split_corrupt_parsed(registry, parse_documents(submissions, history_pages))


def read_submissions(submissions: DataFrame) -> DataFrame:
    """Identity and block sizes of every usable submission document."""
    roots = parse_roots(submissions).where(F.col("status") == STATUS_OK)
    return roots.select(
        "file_name",
        F.substring("file_name", 4, 10).alias("cik"),
        F.col("doc.name").alias("name"),
        F.coalesce(F.array_size("doc.filings.recent.form"), F.lit(0)).cast("int").alias("recent_forms"),
        F.coalesce(F.array_size("doc.filings.files"), F.lit(0)).cast("int").alias("listed_pages"),
    )


def registry_coverage_parsed(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per registry row: document status, listed and found pages, entries and annual reports."""
    roots = registered_roots_parsed(registry, parsed)
    base = roots.select(
        "company_rank",
        "company",
        F.col("status").alias("document"),
        F.when(F.col("status") == STATUS_OK, F.coalesce(F.array_size("listed"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("listed_pages"),
    )
    found = (
        resolve_pages_parsed(registry, parsed)
        .where(F.col("status") == PAGE_FOUND)
        .groupBy("company_rank")
        .agg(F.count(F.lit(1)).cast("int").alias("found_pages"))
    )
    entries = (
        unnest_parsed(registry, parsed)
        .groupBy("company_rank")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("form") == ANNUAL_REPORT_FORM).alias("annual_reports"),
        )
    )
    return (
        base.join(found, "company_rank", "left")
        .join(entries, "company_rank", "left")
        .select(
            "company_rank",
            "company",
            "document",
            "listed_pages",
            F.coalesce("found_pages", F.lit(0)).cast("int").alias("found_pages"),
            F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
            F.coalesce("annual_reports", F.lit(0)).cast("long").alias("annual_reports"),
        )
    )


def registry_coverage(registry: DataFrame, submissions: DataFrame, history_pages: DataFrame) -> DataFrame:
    return registry_coverage_parsed(registry, parse_documents(submissions, history_pages))


def classify_parsed(registry: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed files to classified entries: unnest, cap, validate, dedupe."""
    return classify_entries(validate_filings(cap_per_company(unnest_parsed(registry, parsed))))


# DuckDB statements stating the ingest results with DuckDB's own JSON functions.
_LOOSE_DATE_SQL = """(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND substr({c}, 1, 4) <> '0000'
   AND try_strptime(split_part({c}, '-', 1) || '-' || lpad(split_part({c}, '-', 2), 2, '0') || '-' || lpad(split_part({c}, '-', 3), 2, '0'), '%Y-%m-%d') IS NOT NULL)"""


def _loose_date_ok(c: str) -> str:
    return _LOOSE_DATE_SQL.format(c=c)


ENTRIES_CTE_SQL = """
roots AS (
  SELECT r.company_rank, r.company, r.cik, s.text
  FROM registry r JOIN submissions s ON s.file_name = 'CIK' || r.cik || '.json'
  WHERE CASE WHEN length(s.text) > 0 AND json_valid(s.text)
             THEN json_type(s.text) = 'OBJECT' AND coalesce(json_type(s.text, '$.filings'), 'NULL') IN ('OBJECT', 'NULL')
             ELSE false END
),
listed AS (
  SELECT company_rank, company, cik, CAST(i + 1 AS INTEGER) AS page_no,
         json_extract_string(text, '$.filings.files[' || i || '].name') AS page_name
  FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(text, '$.filings.files'), 0) AS BIGINT))) AS i FROM roots)
),
page_docs AS (
  SELECT file_name, text, CASE WHEN length(text) > 0 AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS usable
  FROM history_pages
),
blocks AS (
  SELECT company_rank, company, cik, 0 AS page_no, json_extract(text, '$.filings.recent') AS b FROM roots
  UNION ALL
  SELECT l.company_rank, l.company, l.cik, l.page_no, CAST(p.text AS JSON) AS b
  FROM listed l JOIN page_docs p ON p.file_name = l.page_name WHERE p.usable
),
entries AS (
  SELECT company_rank, company, cik, CAST(page_no AS INTEGER) AS page_no, CAST(i AS INTEGER) AS pos,
         json_extract_string(b, '$.form[' || i || ']') AS form,
         coalesce(json_extract_string(b, '$.filingDate[' || i || ']'), '') AS filing_date,
         coalesce(json_extract_string(b, '$.accessionNumber[' || i || ']'), '') AS accession_number,
         coalesce(json_extract_string(b, '$.primaryDocument[' || i || ']'), '') AS primary_document
  FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(b, '$.form'), 0) AS BIGINT))) AS i FROM blocks WHERE b IS NOT NULL)
),
capped AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY company_rank ORDER BY page_no, pos) AS INTEGER) AS rank
    FROM entries WHERE form = '10-K'
  ) WHERE rank <= 10
),
validated AS (
  SELECT *, CASE
    WHEN company IS NULL OR company = '' THEN 'Missing or empty field: company'
    WHEN cik IS NULL OR cik = '' THEN 'Missing or empty field: cik'
    WHEN form IS NULL OR form = '' THEN 'Missing or empty field: form_type'
    WHEN filing_date = '' THEN 'Missing or empty field: filing_date'
    WHEN accession_number = '' THEN 'Missing or empty field: accession_number'
    WHEN NOT """ + _loose_date_ok("filing_date") + """ THEN 'Invalid date format: ' || filing_date
    WHEN NOT contains(accession_number, '-') THEN 'Malformed accession number: ' || accession_number
    ELSE 'valid' END AS reason
  FROM capped
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY company_rank, page_no, pos) AS claim,
         first_value(company_rank) OVER (PARTITION BY accession_number ORDER BY company_rank, page_no, pos) AS kept_company_rank,
         first_value(page_no) OVER (PARTITION BY accession_number ORDER BY company_rank, page_no, pos) AS kept_page_no,
         first_value(pos) OVER (PARTITION BY accession_number ORDER BY company_rank, page_no, pos) AS kept_pos
  FROM validated WHERE reason = 'valid'
)
"""


def _with_entries(select_sql: str) -> str:
    return f"WITH {ENTRIES_CTE_SQL}\n{select_sql}"


UNNEST_FILINGS_SQL = _with_entries(
    "SELECT company_rank, page_no, pos, form, filing_date, accession_number, primary_document FROM entries"
)
CAP_PER_COMPANY_SQL = _with_entries(
    "SELECT company_rank, page_no, pos, rank, filing_date, accession_number, primary_document FROM capped"
)
VALIDATE_FILINGS_SQL = _with_entries(
    "SELECT company_rank, page_no, pos, filing_date, accession_number, reason FROM validated"
)
DEDUPE_FILINGS_SQL = _with_entries(
    """SELECT company_rank, page_no, pos, accession_number, kept_company_rank, kept_page_no, kept_pos
FROM ranked WHERE claim > 1"""
)
INGEST_SUBMISSIONS_SQL = _with_entries(
    """SELECT company, cik, form AS form_type,
       strftime(CAST(strptime(split_part(filing_date, '-', 1) || '-' || lpad(split_part(filing_date, '-', 2), 2, '0') || '-'
                || lpad(split_part(filing_date, '-', 3), 2, '0'), '%Y-%m-%d') AS DATE), '%Y-%m-%d') AS filing_date,
       accession_number, nullif(primary_document, '') AS primary_document, substr(filing_date, 1, 4) AS filing_year,
       split_part(filing_date, '-', 1) AS ingest_year, lpad(split_part(filing_date, '-', 2), 2, '0') AS ingest_month
FROM ranked WHERE claim = 1"""
)
FILING_EXTRACT_SQL = _with_entries(
    """SELECT nullif(company, '') AS company, cik, form AS form_type, filing_date, accession_number,
       nullif(primary_document, '') AS primary_document, substr(filing_date, 1, 4) AS filing_year
FROM ranked WHERE claim = 1"""
)
INGEST_SUMMARY_SQL = _with_entries(
    """SELECT g.company_rank, g.company,
       CAST(count(v.company_rank) AS BIGINT) AS fetched,
       CAST(count(*) FILTER (WHERE v.reason <> 'valid') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE k.claim > 1) AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE k.claim = 1) AS BIGINT) AS saved
FROM registry g
LEFT JOIN validated v ON v.company_rank = g.company_rank
LEFT JOIN ranked k ON k.company_rank = v.company_rank AND k.page_no = v.page_no AND k.pos = v.pos
GROUP BY g.company_rank, g.company"""
)
READ_SUBMISSIONS_SQL = """
SELECT file_name, substr(file_name, 4, 10) AS cik, json_extract_string(text, '$.name') AS name,
       CAST(coalesce(json_array_length(text, '$.filings.recent.form'), 0) AS INTEGER) AS recent_forms,
       CAST(coalesce(json_array_length(text, '$.filings.files'), 0) AS INTEGER) AS listed_pages
FROM submissions
WHERE CASE WHEN length(text) > 0 AND json_valid(text)
           THEN json_type(text) = 'OBJECT' AND coalesce(json_type(text, '$.filings'), 'NULL') IN ('OBJECT', 'NULL')
           ELSE false END
"""
SPLIT_CORRUPT_DOCUMENTS_SQL = _with_entries(
    """SELECT file_name, 'root' AS kind,
       CASE WHEN text IS NULL THEN 'missing' WHEN length(text) = 0 THEN 'empty' ELSE 'malformed' END AS problem
FROM (SELECT 'CIK' || g.cik || '.json' AS file_name, s.text FROM registry g
      LEFT JOIN submissions s ON s.file_name = 'CIK' || g.cik || '.json')
WHERE CASE WHEN text IS NULL OR length(text) = 0 OR NOT json_valid(text) THEN true
           ELSE json_type(text) <> 'OBJECT' OR coalesce(json_type(text, '$.filings'), 'NULL') NOT IN ('OBJECT', 'NULL') END
UNION ALL
SELECT DISTINCT l.page_name AS file_name, 'page' AS kind,
       CASE WHEN p.file_name IS NULL THEN 'missing' WHEN length(p.text) = 0 THEN 'empty' ELSE 'malformed' END AS problem
FROM listed l LEFT JOIN page_docs p ON p.file_name = l.page_name
WHERE l.page_name IS NOT NULL AND (p.file_name IS NULL OR NOT p.usable)"""
)
RESOLVE_PAGES_SQL = _with_entries(
    """SELECT l.company_rank, l.page_no, l.page_name,
       CASE WHEN l.page_name IS NULL THEN 'unnamed' WHEN p.file_name IS NULL THEN 'missing'
            WHEN p.usable THEN 'found' ELSE 'malformed' END AS status
FROM listed l LEFT JOIN page_docs p ON p.file_name = l.page_name
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), file_name, 'unlisted' FROM history_pages
WHERE file_name NOT IN (SELECT page_name FROM listed WHERE page_name IS NOT NULL)"""
)
REGISTRY_COVERAGE_SQL = _with_entries(
    """SELECT g.company_rank, g.company,
       CASE WHEN s.file_name IS NULL THEN 'missing' WHEN length(s.text) = 0 THEN 'empty'
            WHEN r.company_rank IS NULL THEN 'malformed' ELSE 'ok' END AS document,
       CAST(CASE WHEN r.company_rank IS NULL THEN 0 ELSE coalesce(json_array_length(r.text, '$.filings.files'), 0) END AS INTEGER) AS listed_pages,
       CAST(coalesce((SELECT count(*) FROM listed l JOIN page_docs p ON p.file_name = l.page_name
                      WHERE l.company_rank = g.company_rank AND p.usable), 0) AS INTEGER) AS found_pages,
       CAST(coalesce((SELECT count(*) FROM entries e WHERE e.company_rank = g.company_rank), 0) AS BIGINT) AS entries,
       CAST(coalesce((SELECT count(*) FROM entries e WHERE e.company_rank = g.company_rank AND e.form = '10-K'), 0) AS BIGINT) AS annual_reports
FROM registry g
LEFT JOIN submissions s ON s.file_name = 'CIK' || g.cik || '.json'
LEFT JOIN roots r ON r.company_rank = g.company_rank"""
)

_BATCH_CTE_SQL = INGEST_SUBMISSIONS_SQL.replace(f"WITH {ENTRIES_CTE_SQL}", "").strip()

LAND_RAW_BATCH_SQL = f"""WITH {ENTRIES_CTE_SQL}, batch AS ({_BATCH_CTE_SQL})
SELECT nullif(company, '') AS company, nullif(cik, '') AS cik, nullif(form_type, '') AS form_type,
       nullif(filing_date, '') AS filing_date, nullif(accession_number, '') AS accession_number,
       nullif(primary_document, '') AS primary_document, nullif(filing_year, '') AS filing_year,
       ingest_year, ingest_month
FROM raw_filings r
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.ingest_year = r.ingest_year AND b.ingest_month = r.ingest_month)
UNION ALL
SELECT company, cik, form_type, filing_date, accession_number, primary_document, filing_year, ingest_year, ingest_month
FROM batch"""


#: The same statement without the limits of the annual-report ingest: every form, and every entry of a company.
BACKFILL_FILINGS_SQL = f"""SELECT * FROM ({INGEST_SUBMISSIONS_SQL.replace("WHERE form = '10-K'", "").replace("WHERE rank <= 10", "")})
WHERE accession_number NOT IN (SELECT accession_number FROM raw_filings WHERE accession_number IS NOT NULL)"""


def _refresh_all_sql() -> str:
    from zonelake.operators.curate import curated_rows_sql

    return f"""WITH landed AS ({LAND_RAW_BATCH_SQL}),
curated AS ({curated_rows_sql("landed")})
SELECT filing_year, count(*) AS total_filings, count(DISTINCT company_standardised) AS unique_filers
FROM curated GROUP BY filing_year"""


REFRESH_ALL_ZONES_SQL = _refresh_all_sql()


def _update_lake_sql() -> str:
    from zonelake.operators.curate import curated_rows_sql

    return f"WITH landed AS ({LAND_RAW_BATCH_SQL})\n{curated_rows_sql('landed')}"


UPDATE_LAKE_SQL = _update_lake_sql()


def _curated_changes_sql() -> str:
    from zonelake.operators.curate import curated_rows_sql

    texts = ", ".join(f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS)
    return f"""WITH landed AS ({LAND_RAW_BATCH_SQL}), clean AS (SELECT {texts} FROM raw_filings),
counted AS (SELECT * EXCLUDE (n), sum(n) AS n
            FROM (SELECT *, 1 AS n FROM ({curated_rows_sql("landed")}) UNION ALL SELECT *, -1 FROM ({curated_rows_sql("clean")})) GROUP BY ALL)
SELECT * EXCLUDE (n), CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS change, CAST(abs(n) AS BIGINT) AS copies
FROM counted WHERE n <> 0"""


CURATED_CHANGES_SQL = _curated_changes_sql()


def quarantine_summary(documents: DataFrame, rejected_entries: DataFrame) -> DataFrame:
    """Counts of quarantined documents per kind and problem, and of rejected entries per rule.

    A rejected entry's rule is its reason up to the colon, so that offending
    values do not split the counts; missing fields count by field.
    """
    docs = documents.groupBy(F.concat(F.lit("document:"), F.col("kind")).alias("source"), "problem").agg(
        F.count(F.lit(1)).alias("count")
    )
    entries = rejected_entries.groupBy(
        F.lit("entry").alias("source"), F.when(F.col("reason").startswith("Missing"), F.col("reason")).otherwise(F.substring_index("reason", ":", 1)).alias("problem")
    ).agg(F.count(F.lit(1)).alias("count"))
    return docs.unionByName(entries)
