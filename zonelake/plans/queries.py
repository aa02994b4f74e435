"""Named queries over the stored input tables.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
table per name (``raw_filings``, ``ticker_map``, ``registry``, ...). Reports
over curated rows use the curation plan directly, so Catalyst prunes each
report down to the raw columns it needs; jobs that must store or register
tables write under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.operators import curate as cur
from zonelake.operators import entities, governance, ingest, master, profiles, quality, repairs, reports, scanning, tokens
from zonelake.plans import jobs, recurring
from zonelake.plans.lake import Lake
from zonelake.schemas import (
    CURATED_TABLE,
    RAW_COLUMNS,
    RAW_TABLE,
    REFINED_COMPANY_YEAR_TABLE,
    REFINED_YEAR_TABLE,
)
from zonelake.session import lasting_dir, run_dir, shared_dir
from zonelake.sources import catalog, zones
from zonelake.sources.documents import parse_documents
from zonelake.sources.tables import read_raw_filings, read_table, stream_table
from zonelake.streaming import jobs as streaming_jobs

# The company whose history the history report shows by default: the largest filer.
DEFAULT_HISTORY_COMPANY = "MCF"


def curated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of the stored raw zone, as the curate job would write them."""
    raw = read_table(spark, tables_dir, "raw_filings")
    return cur.curate_rows(raw, read_table(spark, tables_dir, "ticker_map"))


# Curated-zone reports.


def filings_by_company_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per standardised company and filing year, with first and most recent dates."""
    return reports.filings_by_company_year(curated_rows(spark, tables_dir))


def filings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings and distinct standardised filers per filing year."""
    return reports.filings_by_year(curated_rows(spark, tables_dir))


def filing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: filings, companies, earliest and latest dates."""
    return reports.filing_summary(curated_rows(spark, tables_dir))


def company_form_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings and distinct forms per company and calendar year, newest first."""
    return reports.company_form_counts(curated_rows(spark, tables_dir))


def curated_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year and month partition."""
    return reports.curated_partition_counts(curated_rows(spark, tables_dir))


def approx_unique_filers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact filings and a sketch estimate of distinct filers per year."""
    return reports.approx_unique_filers_by_year(curated_rows(spark, tables_dir))


def approx_company_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of filings per company per year."""
    company_year = reports.filings_by_company_year(curated_rows(spark, tables_dir))
    return reports.approx_company_volume_quantiles(company_year)


def top_filers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest companies of each calendar year."""
    return reports.top_filers_by_year(curated_rows(spark, tables_dir))


def amendments_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual reports against their amendments per company."""
    return reports.amendments_per_company(curated_rows(spark, tables_dir))


def new_filers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies active and filing for the first time, per year."""
    return reports.new_filers_by_year(curated_rows(spark, tables_dir))


def company_filing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One company's filings, newest first."""
    return reports.company_filing_history(curated_rows(spark, tables_dir), DEFAULT_HISTORY_COMPANY)


def latest_annual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's latest annual report."""
    return reports.latest_annual_report(curated_rows(spark, tables_dir))


def form_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per year and form with each form's share."""
    return reports.form_mix_by_year(curated_rows(spark, tables_dir))


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings and annual reports per month of the year."""
    return reports.monthly_seasonality(curated_rows(spark, tables_dir))


def annual_report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years without an annual report between a company's first and last."""
    return reports.annual_report_gaps(curated_rows(spark, tables_dir))


def unmapped_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names no ticker mapping covers, with volume."""
    return reports.unmapped_companies(curated_rows(spark, tables_dir), read_table(spark, tables_dir, "ticker_map"))


def filing_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings whose carried year disagrees with the date's year."""
    return reports.filing_year_mismatch(curated_rows(spark, tables_dir))


def identifier_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings whose accession number reveals the masked identifier."""
    return reports.identifier_leak_check(curated_rows(spark, tables_dir))


def reidentify_masked_ciks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests that hashing the registry's identifiers reverses."""
    return reports.reidentify_masked_ciks(curated_rows(spark, tables_dir), read_table(spark, tables_dir, "registry"))


def mask_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry identifiers replaced by their digests."""
    return cur.mask_registry(read_table(spark, tables_dir, "registry"))


def curated_rejects_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the curation drops, as a plan (the job version stores them)."""
    return cur.curated_rejects(read_raw_filings(spark, tables_dir))


# Raw-zone checks.


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and landed files per raw partition."""
    return quality.partition_counts(read_raw_filings(spark, tables_dir))


def reconcile_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw against curated rows per month, with a match flag."""
    raw = read_table(spark, tables_dir, "raw_filings")
    curated_counts = reports.curated_partition_counts(curated_rows(spark, tables_dir))
    return quality.reconcile_zones(raw, curated_counts)


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that landed long after their filing date, per partition."""
    return quality.late_landings(read_raw_filings(spark, tables_dir))


def duplicate_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accession numbers on several rows, with companies and files."""
    return quality.duplicate_accessions(read_raw_filings(spark, tables_dir))


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys with several exact spellings."""
    return quality.company_name_variants(read_table(spark, tables_dir, "raw_filings"))


def filer_agent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings submitted by a filer other than the company."""
    return quality.filer_agent_share(read_table(spark, tables_dir, "raw_filings"))


# Ingest of submission documents.


def _documents(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "registry"),
        read_table(spark, tables_dir, "submissions"),
        read_table(spark, tables_dir, "history_pages"),
    )


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry, submissions, pages = _documents(spark, tables_dir)
    return ingest.classify_parsed(registry, parse_documents(submissions, pages))


def unnest_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per filing entry of registered companies, with its page and position."""
    return ingest.unnest_entries(*_documents(spark, tables_dir)).select(*ingest.ENTRY_COLUMNS)


def cap_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's first ten annual reports in source order, before validation."""
    capped = ingest.cap_per_company(ingest.unnest_entries(*_documents(spark, tables_dir)))
    return capped.select("company_rank", "page_no", "pos", "rank", "filing_date", "accession_number", "primary_document")


def validate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation outcome of each capped report: valid or the first rule broken."""
    capped = ingest.cap_per_company(ingest.unnest_entries(*_documents(spark, tables_dir)))
    return ingest.validate_filings(capped).select(
        "company_rank", "page_no", "pos", "filing_date", "accession_number", "reason"
    )


def dedupe_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports dropped because an earlier holder claimed the accession number."""
    return ingest.dedupe_losers(_classified(spark, tables_dir))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: reports fetched, rejected, dropped as duplicates and saved."""
    return ingest.ingest_summary(read_table(spark, tables_dir, "registry"), _classified(spark, tables_dir))


def ingest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual-report rows the ingest lands, as a plan."""
    return ingest.landing_rows(_classified(spark, tables_dir))


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity of each usable submission document and the sizes of its recent block and page list."""
    return ingest.read_submissions(read_table(spark, tables_dir, "submissions"))


def split_corrupt_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected roots and listed pages that are missing, empty or unreadable."""
    return ingest.split_corrupt_documents(*_documents(spark, tables_dir))


def resolve_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every listed history page (found, missing, malformed, unnamed) and of stored pages nobody lists."""
    return ingest.resolve_pages(*_documents(spark, tables_dir))


def registry_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered company: document status, listed and found pages, entries and annual reports."""
    return ingest.registry_coverage(*_documents(spark, tables_dir))


# Jobs that store and register zone tables. Each run writes under its own
# folder in the session's shared folder and returns what it stored, read back.

# Partition the month-slice report reads by default.
DEFAULT_SLICE_YEAR = 2024
DEFAULT_SLICE_MONTH = 2

# An analyst's report, run by the export job against the catalog tables.
DEFAULT_EXPORT_SQL = (
    "SELECT year, company_standardised, count(*) AS filings, count(DISTINCT form_type) AS form_types "
    "FROM curated_filings GROUP BY year, company_standardised"
)


def _paths(spark: SparkSession, name: str) -> jobs.ZonePaths:
    return jobs.ZonePaths(run_dir(spark, name))


def _curate_stored(spark: SparkSession, tables_dir: str, name: str) -> tuple[jobs.ZonePaths, jobs.StageCount]:
    paths = _paths(spark, name)
    raw = read_table(spark, tables_dir, "raw_filings")
    count = jobs.curate_job(
        spark, raw, read_table(spark, tables_dir, "ticker_map"), paths
    )
    return paths, count


def curate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated zone, written partitioned and registered."""
    paths, _ = _curate_stored(spark, tables_dir, "curate_filings")
    return zones.scan_curated(spark, paths.curated)


def curated_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows curation drops, with the reason and landed file."""
    paths = _paths(spark, "curated_rejects")
    target = f"{paths.quarantine}/curate_rejects"
    jobs.write_rejects(read_raw_filings(spark, tables_dir), target)
    return spark.read.parquet(target)


def curated_month_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One year and month of the curated zone, read through partition pruning."""
    paths, _ = _curate_stored(spark, tables_dir, "curated_month_slice")
    curated = zones.scan_curated(spark, paths.curated)
    return curated.where((F.col("year") == DEFAULT_SLICE_YEAR) & (F.col("month") == DEFAULT_SLICE_MONTH))


def refine_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company-year rollup, written sorted beside the yearly rollup."""
    paths = _paths(spark, "refine_filings")
    jobs.refine_job(spark, curated_rows(spark, tables_dir), paths)
    return jobs.read_refined_company_year(spark, paths)


def refined_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored yearly rollup, in filing-year order."""
    paths = _paths(spark, "refined_year_report")
    jobs.refine_job(spark, curated_rows(spark, tables_dir), paths)
    return jobs.read_refined_year(spark, paths).orderBy(F.col("filing_year").asc_nulls_first())


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and written by the curate and refine stages."""
    paths, curate_count = _curate_stored(spark, tables_dir, "stage_counts")
    counts = [curate_count] + jobs.refine_job(spark, zones.scan_curated(spark, paths.curated), paths)
    return spark.createDataFrame(
        [(c.stage, c.rows_in, c.rows_out) for c in counts], "stage string, rows_in bigint, rows_out bigint"
    )


def ingest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved reports, landed in the raw zone by filing month."""
    paths = _paths(spark, "ingest_submissions")
    jobs.ingest_job(spark, *_documents(spark, tables_dir), paths)
    return zones.scan_raw(spark, paths.raw)


def land_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone after landing an ingest batch, replacing only its months."""
    paths = _paths(spark, "land_raw_batch")
    jobs.stage_raw_zone(spark, read_table(spark, tables_dir, "raw_filings"), paths)
    jobs.land_batch(spark, ingest_rows(spark, tables_dir), paths)
    return zones.scan_raw(spark, paths.raw)


def refresh_all_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, land, curate and refine in order; the stored yearly rollup."""
    paths = _paths(spark, "refresh_all_zones")
    jobs.stage_raw_zone(spark, read_table(spark, tables_dir, "raw_filings"), paths)
    jobs.refresh_all(spark, *_documents(spark, tables_dir), read_table(spark, tables_dir, "ticker_map"), paths)
    return jobs.read_refined_year(spark, paths)


def _build_zones(spark: SparkSession, tables_dir: str, name: str) -> jobs.ZonePaths:
    paths, _ = _curate_stored(spark, tables_dir, name)
    zones.land_raw(
        read_table(spark, tables_dir, "raw_filings"), paths.raw, replace_months_only=False,
    )
    jobs.refine_job(spark, zones.scan_curated(spark, paths.curated), paths)
    return paths


def discover_zone_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and partition keys of the registered zone tables."""
    paths = _build_zones(spark, tables_dir, "discover_zone_tables")
    names = []
    for prefix, folder, path, fmt, options in [
        ("", "filings", paths.raw, "csv", zones.CSV_OPTIONS),
        ("curated_", "filings", paths.curated, "parquet", None),
        ("refined_", "filings_by_company_year", paths.refined_company_year, "parquet", None),
        ("refined_", "filings_by_year", paths.refined_year, "parquet", None),
    ]:
        catalog.discover_table(spark, prefix + folder, path, fmt, options)
        names.append(prefix + folder)
    return catalog.table_columns(spark, names)


def export_query_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and register the zones, then run the analyst's report through the analyst's views."""
    paths = _build_zones(spark, tables_dir, "export_query_results")
    stored = {
        CURATED_TABLE: zones.scan_curated(spark, paths.curated),
        REFINED_COMPANY_YEAR_TABLE: jobs.read_refined_company_year(spark, paths),
        REFINED_YEAR_TABLE: jobs.read_refined_year(spark, paths),
    }
    views = {
        table: stored[table].select(*columns)
        for role, table, columns in governance.publishable(_matrix(spark, tables_dir))
        if role == ANALYST and table in stored
    }
    return catalog.export_query(spark, DEFAULT_EXPORT_SQL, f"{paths.root}/query-results/export", views)


# Governance.

ANALYST = "analyst"
DIRECTOR = "director"


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return governance.access_matrix(read_table(spark, tables_dir, "grants"), governance.table_columns_frame(spark))


def role_access_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role and table: whether it may read, and which columns."""
    return _matrix(spark, tables_dir)


def role_view_analyst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated zone through the analyst's view; identifier columns do not exist in it."""
    return governance.role_view(spark, curated_rows(spark, tables_dir), _matrix(spark, tables_dir), ANALYST, CURATED_TABLE)


def role_view_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated zone through the director's view, with every column."""
    return governance.role_view(
        spark, curated_rows(spark, tables_dir), _matrix(spark, tables_dir), DIRECTOR, CURATED_TABLE
    )


def preview_role_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the analyst's view."""
    return role_view_analyst(spark, tables_dir).limit(10)


def publish_role_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each per-role copy written."""
    paths, _ = _curate_stored(spark, tables_dir, "publish_role_tables")
    jobs.refine_job(spark, zones.scan_curated(spark, paths.curated), paths)
    tables = {
        RAW_TABLE: read_table(spark, tables_dir, "raw_filings").select(*RAW_COLUMNS),
        CURATED_TABLE: zones.scan_curated(spark, paths.curated),
        REFINED_COMPANY_YEAR_TABLE: jobs.read_refined_company_year(spark, paths),
        REFINED_YEAR_TABLE: jobs.read_refined_year(spark, paths),
    }
    return governance.publish_role_tables(spark, tables, _matrix(spark, tables_dir), f"{paths.root}/published", {CURATED_TABLE})


# Sensitive-data scanning and findings.


def scan_raw_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One identifier finding per landed raw file with hits."""
    return scanning.scan_sensitive(read_raw_filings(spark, tables_dir))


def scan_new_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan unseen file versions, store the findings, then append those versions to the ledger.

    The ledger given with the tables is copied to this run's folder first, so
    the job can append to it.
    """
    paths = _paths(spark, "scan_new_objects")
    ledger_path = f"{paths.root}/scan_ledger"
    findings_path = f"{paths.root}/findings"
    zones.write_table(read_table(spark, tables_dir, "scan_ledger"), ledger_path)
    new_rows = scanning.unseen_rows(read_raw_filings(spark, tables_dir), spark.read.parquet(ledger_path))
    zones.write_table(scanning.scan_sensitive(new_rows), findings_path)
    scanning.ledger_entries(new_rows, F.current_timestamp()).write.mode("append").parquet(ledger_path)
    return spark.read.parquet(findings_path)


def suppress_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finding with its archived flag."""
    marked = scanning.suppress_findings(
        read_table(spark, tables_dir, "findings"), read_table(spark, tables_dir, "suppression_rules")
    )
    return marked.select("finding_id", "location", "file_path", "finding_type", "hits", "archived")


def findings_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active findings per zone and type."""
    marked = scanning.suppress_findings(
        read_table(spark, tables_dir, "findings"), read_table(spark, tables_dir, "suppression_rules")
    )
    return scanning.findings_by_type(marked)


def resolve_company_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers linked into entities by shared names."""
    return entities.resolve_company_entities(read_table(spark, tables_dir, "raw_filings"))


# Streaming jobs, run over the stored tables read as file streams until every
# available file has been processed.


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, "raw_filings").schema
    return stream_table(spark, tables_dir, "raw_filings", schema)


def curate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated zone built by a resumable stream over landed rows."""
    paths = _paths(spark, "curate_stream")
    query = streaming_jobs.start_curate_stream(
        _raw_stream(spark, tables_dir), read_table(spark, tables_dir, "ticker_map"), paths.curated, f"{paths.root}/_checkpoint"
    )
    query.awaitTermination()
    return zones.scan_curated(spark, paths.curated)


def running_filings_by_year_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly filings and filers kept current by a resumable stream."""
    paths = _paths(spark, "running_filings_by_year_stream")
    result = f"{paths.root}/filings_by_year"
    query = streaming_jobs.start_running_filings_by_year(
        _raw_stream(spark, tables_dir), read_table(spark, tables_dir, "ticker_map"), result, f"{paths.root}/_checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(result)


def scan_sensitive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same findings kept by a resumable stream."""
    paths = _paths(spark, "scan_sensitive_stream")
    result = f"{paths.root}/findings"
    query = streaming_jobs.start_scan_stream(_raw_stream(spark, tables_dir), result, f"{paths.root}/_checkpoint")
    query.awaitTermination()
    return streaming_jobs.read_scan_findings(spark, result)


def ingest_submissions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ingest run as a stream of arriving files, resumable."""
    paths = _paths(spark, "ingest_submissions_stream")
    schema = "file_name string, text string"
    query = streaming_jobs.start_ingest_stream(
        spark,
        stream_table(spark, tables_dir, "submissions", schema),
        stream_table(spark, tables_dir, "history_pages", schema),
        read_table(spark, tables_dir, "registry"),
        paths.root,
        f"{paths.root}/_checkpoint",
    )
    query.awaitTermination()
    return zones.scan_raw(spark, paths.raw)


# Added audits.


def curated_identifier_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the curated zone, then scan its Parquet files for clear identifiers."""
    paths, _ = _curate_stored(spark, tables_dir, "curated_identifier_scan")
    stored = spark.read.parquet(paths.curated)
    return scanning.scan_stored_files(
        stored, scanning.CURATED_TEXT_COLUMNS, scanning.CURATED_LOCATION, paths.curated
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest, then count what it quarantined and rejected, read back from storage."""
    paths = _paths(spark, "quarantine_summary")
    jobs.ingest_job(spark, *_documents(spark, tables_dir), paths)
    return ingest.quarantine_summary(
        spark.read.parquet(f"{paths.quarantine}/documents"), spark.read.parquet(f"{paths.quarantine}/rejected_entries")
    )


# Jobs whose results last: later runs over the same tables go on from what earlier ones stored.


def update_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table of the lasting lake, after the ingest batch has landed in it."""
    raw, ticker_map = (read_table(spark, tables_dir, name) for name in ("raw_filings", "ticker_map"))
    lake = Lake(spark, lasting_dir(spark, "lake", raw))
    lake.start(raw, ticker_map)
    lake.update(*_documents(spark, tables_dir), ticker_map)
    lake.register()
    return spark.table(CURATED_TABLE)


def run_sensitive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole findings log, with archived flags, after a scan of the raw files not seen before."""
    log = recurring.ScanLog(spark, lasting_dir(spark, "scans", read_table(spark, tables_dir, "findings")))
    log.start(read_table(spark, tables_dir, "findings"), read_table(spark, tables_dir, "scan_ledger"))
    log.scan(read_raw_filings(spark, tables_dir))
    marked = scanning.suppress_findings(log.findings(), read_table(spark, tables_dir, "suppression_rules"))
    return marked.select("location", "file_path", "finding_type", "hits", "archived")


def saved_queries_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each role gets from each saved report: its permitted result, stored, or a denial."""
    paths, _ = _curate_stored(spark, tables_dir, "saved_queries_by_role")
    jobs.refine_job(spark, zones.scan_curated(spark, paths.curated), paths)
    tables = {
        RAW_TABLE: read_table(spark, tables_dir, "raw_filings").select(*RAW_COLUMNS),
        CURATED_TABLE: zones.scan_curated(spark, paths.curated),
        REFINED_COMPANY_YEAR_TABLE: jobs.read_refined_company_year(spark, paths),
        REFINED_YEAR_TABLE: jobs.read_refined_year(spark, paths),
    }
    return recurring.run_saved_queries(spark, tables, _matrix(spark, tables_dir), f"{paths.root}/query-results")


# Putting the raw zone in order.


def backfill_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid filings of any form that the documents list and the raw zone lacked, now appended to it."""
    paths = _paths(spark, "backfill_filings")
    jobs.stage_raw_zone(spark, read_table(spark, tables_dir, "raw_filings"), paths)
    return jobs.backfill_job(spark, *_documents(spark, tables_dir), paths)


def landing_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month that the ingest batch would replace, the filings and companies that would disappear."""
    # The batch is read several times; its documents are parsed once.
    path = f"{_paths(spark, 'landing_losses').root}/batch"
    zones.write_table(ingest_rows(spark, tables_dir), path)
    return repairs.landing_losses(read_table(spark, tables_dir, "raw_filings"), spark.read.parquet(path))


def consolidate_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw record, stored apart from the raw zone."""
    path = f"{_paths(spark, 'consolidate_raw_zone').root}/consolidated/filings"
    zones.write_table(repairs.consolidate_raw(read_raw_filings(spark, tables_dir)), path)
    return spark.read.parquet(path)


def repair_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows recovered from those that curation drops; the others stay in quarantine with their reason."""
    raw, registry, ticker_map = (read_table(spark, tables_dir, name) for name in ("raw_filings", "registry", "ticker_map"))
    target = f"{_paths(spark, 'repair_rejects').quarantine}/repaired"
    zones.write_table(repairs.repair_rejects(raw.select(*RAW_COLUMNS), registry), target)
    return cur.curate_rows(spark.read.parquet(target).where("reason is null"), ticker_map)


def company_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names each company filed under, with the dates each was valid."""
    return entities.company_name_history(read_table(spark, tables_dir, "raw_filings"))


def filings_by_filer_agent_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per calendar month and the share that agents submitted."""
    return quality.filings_by_filer_agent_month(read_table(spark, tables_dir, "raw_filings"))


# Tables for people and systems outside the lake.


def write_filing_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted annual reports with the documents' own values, written as a CSV extract and read back."""
    path = f"{_paths(spark, 'write_filing_extract').root}/extract"
    zones.write_extract_csv(ingest.extract_rows(_classified(spark, tables_dir)), path)
    return zones.read_extract_csv(spark, path)


def build_filing_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One settled record per filing; raw rows that name no filing are stored beside them."""
    raw, paths = read_table(spark, tables_dir, "raw_filings").select(*RAW_COLUMNS), _paths(spark, "build_filing_master")
    zones.write_table(raw.where(~master.names_filing()), f"{paths.quarantine}/without_filing")
    zones.write_table(master.filing_master(raw), f"{paths.root}/master/filings")
    return spark.read.parquet(f"{paths.root}/master/filings")


def extend_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with every company that has a readable document."""
    return master.extended_registry(read_table(spark, tables_dir, "registry"), read_table(spark, tables_dir, "submissions"))


def curated_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated rows that the ingest batch would add and remove, stored as a feed; no zone changes."""
    root = _paths(spark, "curated_change_feed").root
    zones.write_table(ingest_rows(spark, tables_dir), f"{root}/batch")
    raw, ticker_map = (read_table(spark, tables_dir, name) for name in ("raw_filings", "ticker_map"))
    zones.write_table(cur.curated_changes(raw, spark.read.parquet(f"{root}/batch"), ticker_map), f"{root}/feed")
    return spark.read.parquet(f"{root}/feed")


def profile_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures on every column of the raw, curated and refined tables."""
    paths, _ = _curate_stored(spark, tables_dir, "profile_zones")
    jobs.refine_job(spark, zones.scan_curated(spark, paths.curated), paths)
    return profiles.profile_tables(
        {
            RAW_TABLE: read_table(spark, tables_dir, "raw_filings").select(*RAW_COLUMNS),
            CURATED_TABLE: zones.scan_curated(spark, paths.curated),
            REFINED_COMPANY_YEAR_TABLE: jobs.read_refined_company_year(spark, paths),
            REFINED_YEAR_TABLE: jobs.read_refined_year(spark, paths),
        }
    )


def triage_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings merged into incidents that are open, resolved or archived."""
    return scanning.triage_findings(*(read_table(spark, tables_dir, name) for name in ("findings", "suppression_rules", "scan_ledger")))


def publish_tokenised_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated filings with lasting tokens for identifiers and accession numbers; the key is kept apart from them."""
    key = tokens.token_key(spark, f"{shared_dir(spark)}/zonelake/secrets/token-key")
    path = f"{_paths(spark, 'publish_tokenised_filings').root}/published/filings"
    raw, ticker_map = (read_table(spark, tables_dir, name) for name in ("raw_filings", "ticker_map"))
    zones.write_table(tokens.tokenised_filings(raw, ticker_map, key), path)
    return spark.read.parquet(path)
