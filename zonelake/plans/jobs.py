"""End-to-end jobs: ingest, curate, refine, and the whole chain.

Each job reads its inputs, writes its zone, registers the result in the catalog
and reports how many rows it read and wrote. Writes replace whole tables or
whole months, so rerunning a job after a failure leaves the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonelake.operators import curate as cur
from zonelake.operators import ingest, reports
from zonelake.schemas import (
    COMPANY_YEAR_SCHEMA,
    CURATED_PARTITION_KEYS,
    CURATED_SCHEMA,
    CURATED_TABLE,
    RAW_PARTITION_KEYS,
    RAW_SCHEMA,
    RAW_TABLE,
    REFINED_COMPANY_YEAR_TABLE,
    REFINED_YEAR_TABLE,
    YEAR_SCHEMA,
)
from zonelake.session import ensure_checkpoint_dir
from zonelake.sources import zones
from zonelake.sources.catalog import register_table
from zonelake.sources.documents import parse_documents


@dataclass
class StageCount:
    stage: str
    rows_in: int
    rows_out: int


@dataclass
class ZonePaths:
    """Folders of one lake: raw, curated and refined zones, and the side tables."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/filings"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated/filings"

    @property
    def refined_company_year(self) -> str:
        return f"{self.root}/refined/filings_by_company_year"

    @property
    def refined_year(self) -> str:
        return f"{self.root}/refined/filings_by_year"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def logs(self) -> str:
        return f"{self.root}/logs"


def _count(obs: Observation) -> int:
    return int(obs.get["rows"])


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def log_counts(spark: SparkSession, paths: ZonePaths, counts: list[StageCount]) -> None:
    """Append stage counts, with the time they were taken, to ``logs/stage_counts``."""
    rows = [(c.stage, c.rows_in, c.rows_out) for c in counts]
    spark.createDataFrame(rows, "stage string, rows_in bigint, rows_out bigint").withColumn(
        "logged_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{paths.logs}/stage_counts")


def register_raw(spark: SparkSession, paths: ZonePaths) -> None:
    register_table(spark, RAW_TABLE, paths.raw, "csv", RAW_SCHEMA, RAW_PARTITION_KEYS, zones.CSV_OPTIONS)


def ingest_job(
    spark: SparkSession,
    registry: DataFrame,
    submissions: DataFrame,
    history_pages: DataFrame,
    paths: ZonePaths,
) -> StageCount:
    """Parse documents, land the saved annual reports into the raw zone by month.

    Bad documents go to ``quarantine/documents``, rejected entries with their
    reason to ``quarantine/rejected_entries``, and the per-company counts to
    ``logs/ingest_summary``. Documents are parsed once and the parsed files
    are checkpointed to the shared folder; the classified entries, which feed
    four outputs, are checkpointed too.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_documents(submissions, history_pages).checkpoint()
    classified = ingest.classify_parsed(registry, parsed).checkpoint()
    zones.write_table(ingest.split_corrupt_parsed(registry, parsed), f"{paths.quarantine}/documents")
    zones.write_table(
        classified.where(F.col("outcome") == "rejected").select(
            "company_rank", "page_no", "pos", "filing_date", "accession_number", "reason"
        ),
        f"{paths.quarantine}/rejected_entries",
    )
    zones.write_table(ingest.ingest_summary(registry, classified), f"{paths.logs}/ingest_summary")
    fetched = classified.count()
    landed, obs = _observed(ingest.landing_rows(classified), "ingest_out")
    zones.land_raw(landed, paths.raw, replace_months_only=True)
    register_raw(spark, paths)
    count = StageCount("ingest", fetched, _count(obs))
    log_counts(spark, paths, [count])
    return count


def backfill_job(
    spark: SparkSession, registry: DataFrame, submissions: DataFrame, history_pages: DataFrame, paths: ZonePaths
) -> DataFrame:
    """Append to the raw zone every valid filing of the documents that it lacks, of any form, and return the added rows.

    Existing files stay as they are. The rows are stored before they are
    appended; a filing that an earlier run added, even one that failed half-way,
    is in the raw zone and not added again. Bad documents go to
    ``quarantine/documents`` and invalid entries to ``quarantine/rejected_entries``.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_documents(submissions, history_pages).checkpoint()
    entries = ingest.classify_entries(ingest.validate_filings(ingest.unnest_parsed(registry, parsed))).checkpoint()
    zones.write_table(ingest.split_corrupt_parsed(registry, parsed), f"{paths.quarantine}/documents")
    rejected = entries.where(F.col("outcome") == "rejected")
    zones.write_table(rejected.select(*ingest.ENTRY_COLUMNS, "reason"), f"{paths.quarantine}/rejected_entries")
    landed = zones.scan_raw(spark, paths.raw).select("accession_number")
    missing = ingest.landing_rows(entries).join(landed, "accession_number", "left_anti").select(*RAW_SCHEMA.names)
    zones.write_table(missing, f"{paths.root}/backfill")
    added = spark.read.schema(RAW_SCHEMA).parquet(f"{paths.root}/backfill")
    zones.append_raw(added, paths.raw)
    register_raw(spark, paths)
    return added


def stage_raw_zone(spark: SparkSession, raw: DataFrame, paths: ZonePaths) -> None:
    """Write existing raw rows as the raw zone, replacing it whole, and register it."""
    zones.land_raw(raw, paths.raw, replace_months_only=False)
    register_raw(spark, paths)


def land_batch(spark: SparkSession, batch: DataFrame, paths: ZonePaths) -> None:
    """Land a batch into the raw zone, replacing only the months it contains."""
    zones.land_raw(batch, paths.raw, replace_months_only=True)
    register_raw(spark, paths)


def curate_job(
    spark: SparkSession, raw: DataFrame, ticker_map: DataFrame, paths: ZonePaths
) -> StageCount:
    """Curate raw rows into the curated zone, replace it whole, register it and log its counts."""
    observed_raw, obs_in = _observed(raw, "curate_in")
    curated, obs_out = _observed(cur.curate_rows(observed_raw, ticker_map), "curate_out")
    zones.write_curated(curated, paths.curated)
    register_table(spark, CURATED_TABLE, paths.curated, "parquet", CURATED_SCHEMA, CURATED_PARTITION_KEYS)
    count = StageCount("curate", _count(obs_in), _count(obs_out))
    log_counts(spark, paths, [count])
    return count


def write_rejects(raw_with_meta: DataFrame, path: str) -> None:
    """Store the raw rows curation drops, with reasons, outside the curated zone."""
    zones.write_table(cur.curated_rejects(raw_with_meta), path)


def refine_job(spark: SparkSession, curated: DataFrame, paths: ZonePaths) -> list[StageCount]:
    """Build both rollups, write each sorted, replace and register both.

    Curated rows are read once: the yearly rollup sums the stored company-year rollup.
    """
    # Observations sit after the sort: the sort's sampling pass re-reads the
    # rollup, and a metric below it would count those rows twice.
    observed, obs_in = _observed(curated, "refine_in")
    by_company_year, obs_cy = _observed(
        reports.filings_by_company_year(observed).orderBy("company_standardised", "filing_year"),
        "refine_company_year_out",
    )
    zones.write_table(by_company_year, paths.refined_company_year)
    rows_in = _count(obs_in)
    totals = reports.year_totals(read_refined_company_year(spark, paths))
    by_year, obs_y = _observed(totals.orderBy("filing_year"), "refine_year_out")
    zones.write_table(by_year, paths.refined_year)
    register_table(spark, REFINED_COMPANY_YEAR_TABLE, paths.refined_company_year, "parquet", COMPANY_YEAR_SCHEMA)
    register_table(spark, REFINED_YEAR_TABLE, paths.refined_year, "parquet", YEAR_SCHEMA)
    counts = [
        StageCount("refine_company_year", rows_in, _count(obs_cy)),
        StageCount("refine_year", rows_in, _count(obs_y)),
    ]
    log_counts(spark, paths, counts)
    return counts


def read_refined_year(spark: SparkSession, paths: ZonePaths) -> DataFrame:
    return spark.read.schema(YEAR_SCHEMA).parquet(paths.refined_year)


def read_refined_company_year(spark: SparkSession, paths: ZonePaths) -> DataFrame:
    return spark.read.schema(COMPANY_YEAR_SCHEMA).parquet(paths.refined_company_year)


def refresh_all(
    spark: SparkSession,
    registry: DataFrame,
    submissions: DataFrame,
    history_pages: DataFrame,
    ticker_map: DataFrame,
    paths: ZonePaths,
) -> list[StageCount]:
    """Run the chain once: ingest and land, curate from stored raw, refine from stored curated.

    Each stage reads what the previous stage stored and registered, so empty
    text fields reach curation as NULL, exactly as later readers see them.
    """
    counts = [ingest_job(spark, registry, submissions, history_pages, paths)]
    counts.append(curate_job(spark, zones.scan_raw(spark, paths.raw), ticker_map, paths))
    counts.extend(refine_job(spark, zones.scan_curated(spark, paths.curated), paths))
    return counts
