"""Streaming jobs over landed rows and arriving documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake.operators import curate as cur
from zonelake.operators import ingest, scanning
from zonelake.schemas import CURATED_PARTITION_KEYS
from zonelake.sources import zones
from zonelake.sources.documents import ENTRY_TYPE, parse_documents, root_file_name


#: Tasks that write one month's rows of a batch.
WRITERS_PER_MONTH = 8


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_curate_stream(
    raw_stream: DataFrame,
    ticker_map: DataFrame,
    curated_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Curate raw rows as they arrive and append them to the partitioned curated zone.

    Curation is row by row (the ticker lookup is a stream-static join), so no
    state is kept; the Parquet file sink commits each batch once, so a restart
    never writes a batch twice.
    """
    parallelism = raw_stream.sparkSession.sparkContext.defaultParallelism
    # A month's rows go to a few tasks by accession number, so that a busy month is shared out
    # and a quiet one still gives few files.
    share = F.pmod(F.xxhash64("accession_number"), F.lit(WRITERS_PER_MONTH))
    curated = cur.curate_rows(raw_stream, ticker_map).repartition(parallelism, *CURATED_PARTITION_KEYS, share)
    writer = (
        curated.writeStream.format("parquet")
        .option("path", curated_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*CURATED_PARTITION_KEYS)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def start_running_filings_by_year(
    raw_stream: DataFrame,
    ticker_map: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep filings and distinct filers per filing year up to date as raw rows arrive.

    The state store holds one count per (filing year, company), which the
    checkpoint preserves across restarts; after each batch the per-year table
    is rebuilt from that state and replaces the result table.
    """
    curated = cur.curate_rows(raw_stream, ticker_map)
    pairs = curated.groupBy("filing_year", "company_standardised").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("filing_year").agg(
            F.sum("rows").cast("long").alias("total_filings"),
            F.count(F.lit(1)).alias("unique_filers"),
        )
        totals.write.mode("overwrite").parquet(result_path)

    writer = pairs.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_scan_stream(
    raw_stream: DataFrame,
    findings_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Scan raw rows for identifiers as files land; ``read_scan_findings`` returns one finding per file.

    Each batch stores the findings of its own rows in a folder of its own, which
    a replayed batch replaces. No state is kept, so a batch costs what arrived
    with it, however many files came before.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        scanning.findings_per_file(batch).write.mode("overwrite").parquet(f"{findings_path}/batch_id={batch_id}")

    hits = scanning.row_findings(raw_stream)
    writer = hits.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_scan_findings(spark: SparkSession, findings_path: str) -> DataFrame:
    """One finding per file, also where a file's rows arrived over several batches."""
    return scanning.findings_per_file(spark.read.parquet(findings_path).select("file_path", "hits"))


# Buckets of the stored parsed files, by the identifier in the file name.
PARSED_BUCKETS = 64


def _owner_bucket(file_name) -> F.Column:
    return F.pmod(F.xxhash64(F.substring(file_name, 4, 10)), F.lit(PARSED_BUCKETS)).cast("int")


def _latest(stored: DataFrame, fields: list[str]) -> DataFrame:
    """The newest stored version of each file, with the given fields."""
    return (
        stored.groupBy("kind", "file_name")
        .agg(F.max_by(F.struct(*fields), "batch_id").alias("_f"))
        .select("kind", "file_name", *[F.col(f"_f.{c}").alias(c) for c in fields])
    )


def start_ingest_stream(
    spark: SparkSession,
    submissions_stream: DataFrame,
    pages_stream: DataFrame,
    registry: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Run the annual-report ingest as documents and pages arrive.

    Which ten entries a company keeps depends on all of its documents, and a
    page may arrive before or after its root; which company holds an accession
    number depends on every company's kept entries. Each batch therefore:

    1. parses only the files that arrived and stores them under
       ``root/parsed/bucket=<k>/batch_id=<id>`` (a replayed batch rewrites its
       own folders), the bucket coming from the identifier in the file name;
    2. finds the affected companies: those whose root arrived, and those whose
       stored root lists a page that arrived;
    3. re-caps and re-validates only those companies, reading only the buckets
       that hold their files;
    4. merges the result into the capped state (at most ten rows per company),
       kept in two alternating slots so a replayed batch rebuilds from an
       intact previous slot;
    5. picks accession winners over the capped state and replaces the raw zone
       (bounded by ten rows per company) and the quarantine table.

    After the last batch the raw zone equals the batch ingest of all files,
    whatever the order or grouping of arrivals.
    """
    from zonelake.plans.jobs import ZonePaths

    paths = ZonePaths(root)
    parsed_root = f"{root}/parsed"
    state_root = f"{root}/capped_state"
    reg = registry.select("company_rank", "company", "cik", root_file_name(F.col("cik")).alias("file_name"))

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = parse_documents(
            batch.where(F.col("kind") == "root").select("file_name", "text"),
            batch.where(F.col("kind") == "page").select("file_name", "text"),
        ).withColumn("bucket", _owner_bucket(F.col("file_name")))
        arrived = arrived.withColumn("batch_id", F.lit(batch_id))
        # A first batch of empty files stores nothing that a schema could be read from.
        parsed_schema = arrived.schema
        (
            arrived.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(parsed_root)
        )
        stored = spark.read.schema(parsed_schema).parquet(parsed_root)
        arrived = stored.where(F.col("batch_id") == batch_id)
        listings = _latest(stored.where(F.col("kind") == "root"), ["status", "listed"])

        arrived_names = arrived.select("kind", "file_name")
        roots_arrived = reg.join(arrived_names.where(F.col("kind") == "root"), "file_name", "left_semi")
        listers = (
            reg.join(listings, "file_name")
            .select("company_rank", F.explode("listed").alias("page_name"))
            .join(
                arrived_names.where(F.col("kind") == "page").select(F.col("file_name").alias("page_name")),
                "page_name",
                "left_semi",
            )
        )
        affected = roots_arrived.select("company_rank").union(listers.select("company_rank")).distinct()
        affected_reg = registry.join(affected, "company_rank", "left_semi")
        affected_roots = reg.join(affected, "company_rank", "left_semi")
        needed = (
            affected_roots.select("file_name")
            .union(affected_roots.join(listings, "file_name").select(F.explode("listed").alias("file_name")))
            .where(F.col("file_name").isNotNull())
            .distinct()
        )
        # At most PARSED_BUCKETS values, so they can drive partition pruning.
        buckets = [r[0] for r in needed.select(_owner_bucket(F.col("file_name"))).distinct().collect()]
        subset = stored.where(F.col("bucket").isin(buckets)).join(needed, "file_name", "left_semi")
        fields = [c for c in stored.columns if c not in ("kind", "file_name", "batch_id", "bucket")]
        recapped = ingest.validate_filings(
            ingest.cap_per_company(ingest.unnest_parsed(affected_reg, _latest(subset, fields)))
        )

        previous_slot = f"{state_root}/slot={(batch_id - 1) % 2}"
        if batch_id > 0:
            previous = spark.read.parquet(previous_slot)
        else:
            previous = spark.createDataFrame([], recapped.schema)
        state = previous.join(affected, "company_rank", "left_anti").unionByName(recapped)
        slot = f"{state_root}/slot={batch_id % 2}"
        state.write.mode("overwrite").parquet(slot)
        capped = spark.read.parquet(slot)

        classified = ingest.classify_entries(capped)
        statuses = _latest(stored, ["status", "name", "listed"]).withColumn(
            "entries", F.lit(None).cast(ENTRY_TYPE)
        )
        zones.write_table(ingest.split_corrupt_parsed(registry, statuses), f"{paths.quarantine}/documents")
        zones.land_raw(ingest.landing_rows(classified), paths.raw, replace_months_only=False)

    arrivals = submissions_stream.select(F.lit("root").alias("kind"), "file_name", "text").unionByName(
        pages_stream.select(F.lit("page").alias("kind"), "file_name", "text")
    )
    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
