"""Zone round trips, overwrite modes, discovery, and stream restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from zonelake.operators import curate as cur
from zonelake.plans import jobs
from zonelake.plans import queries as q
from zonelake.schemas import CURATED_SCHEMA
from zonelake.sources import catalog, zones
from zonelake.streaming import jobs as streaming


def _raw(spark, rows):
    return spark.createDataFrame(
        rows,
        "company string, cik string, form_type string, filing_date string, accession_number string, "
        "primary_document string, filing_year string, ingest_year string, ingest_month string",
    )


def test_csv_round_trip_keeps_text_and_blanks_to_null(spark):
    root = tempfile.mkdtemp(prefix="zl-test-")
    # Made-up company name with quotes, a comma and outer spaces.
    name = ' Example "Quoted", Bank '
    zones.land_raw(_raw(spark, [(name, "0000000042", "10-K", "2024-02-05", "a-1", "", "2024", "2024", "02")]), root)
    row = zones.scan_raw(spark, root).collect()[0]
    assert row.company == name
    assert row.cik == "0000000042"
    assert row.primary_document is None
    assert (row.ingest_year, row.ingest_month) == ("2024", "02")


def test_landing_replaces_only_batch_months(spark):
    root = tempfile.mkdtemp(prefix="zl-test-")
    feb = ("A", "1", "10-K", "2024-02-05", "a-1", None, "2024", "2024", "02")
    mar = ("B", "2", "10-K", "2024-03-05", "a-2", None, "2024", "2024", "03")
    new_feb = ("C", "3", "10-K", "2024-02-07", "a-3", None, "2024", "2024", "02")
    zones.land_raw(_raw(spark, [feb, mar]), root, replace_months_only=False)
    zones.land_raw(_raw(spark, [new_feb]), root, replace_months_only=True)
    assert sorted(r.company for r in zones.scan_raw(spark, root).collect()) == ["B", "C"]


def test_curated_write_replaces_whole_table(spark):
    root = tempfile.mkdtemp(prefix="zl-test-")
    tickers = spark.createDataFrame([], "company string, ticker string")
    both = _raw(
        spark,
        [("A", "1", "10-K", "2024-02-05", "a-1", None, "2024", "2024", "02"),
         ("B", "2", "10-K", "2024-03-05", "a-2", None, "2024", "2024", "03")],
    )
    zones.write_curated(cur.curate_rows(both, tickers), root)
    zones.write_curated(cur.curate_rows(both.where(F.col("company") == "A"), tickers), root)
    rows = zones.scan_curated(spark, root).collect()
    assert [(r.company, r.month) for r in rows] == [("A", 2)]


def test_discovery_and_refresh_pick_up_new_columns_and_partitions(spark):
    root = tempfile.mkdtemp(prefix="zl-test-") + "/table"
    spark.createDataFrame([(1, 2024, 2)], "v int, year int, month int").write.partitionBy("year", "month").parquet(root)
    catalog.discover_table(spark, "zl_probe", root, "parquet")
    assert spark.table("zl_probe").count() == 1
    spark.createDataFrame([(2, "x", 2024, 3)], "v int, extra string, year int, month int").write.mode("append").partitionBy(
        "year", "month"
    ).parquet(root)
    changes = {(r.change, r.detail) for r in catalog.refresh_table(spark, "zl_probe", root, "parquet").collect()}
    assert ("added_column", "extra") in changes
    assert ("added_partition", "year=2024/month=3") in changes
    assert spark.table("zl_probe").count() == 2
    assert "extra" in spark.table("zl_probe").columns


def test_discovered_zone_tables_have_expected_columns(spark, data_root):
    rows = q.discover_zone_tables(spark, f"{data_root}/sf0.001").collect()
    cols = {(r.table_name, r.column_name): (r.position, r.data_type, r.is_partition) for r in rows}
    assert cols[("filings", "cik")] == (2, "STRING", False)
    assert cols[("filings", "ingest_month")] == (9, "STRING", True)
    assert cols[("curated_filings", "filing_date")] == (4, "DATE", False)
    assert cols[("curated_filings", "month")] == (10, "INT", True)
    assert cols[("refined_filings_by_year", "unique_filers")] == (3, "BIGINT", False)
    assert len(rows) == 9 + 10 + 5 + 3


def _split_raw_files(spark, tables_dir, parts=4):
    """Write the raw table as several files so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="zl-stream-")
    raw = q.read_table(spark, tables_dir, "raw_filings")
    bucket = F.pmod(F.xxhash64(F.col("file_meta.file_path")), F.lit(parts))
    for i in range(parts):
        raw.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    return folder, raw.schema


def _stream(spark, folder, schema, part):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part={part}")


def test_curate_stream_survives_restart(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="zl-landing-")
    out = tempfile.mkdtemp(prefix="zl-out-")
    source, schema = _split_raw_files(spark, tables_dir)
    tickers = q.read_table(spark, tables_dir, "ticker_map")
    # First run sees two of the four files; the second run resumes from the checkpoint with all four.
    import shutil

    for i in range(2):
        shutil.copytree(f"{source}/part={i}", f"{landing}/part={i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    streaming.start_curate_stream(stream.parquet(landing), tickers, f"{out}/curated", f"{out}/ckpt").awaitTermination()
    for i in range(2, 4):
        shutil.copytree(f"{source}/part={i}", f"{landing}/part={i}")
    streaming.start_curate_stream(stream.parquet(landing), tickers, f"{out}/curated", f"{out}/ckpt").awaitTermination()
    got = as_multiset(zones.scan_curated(spark, f"{out}/curated").collect())
    assert got == as_multiset(q.curated_rows(spark, tables_dir).collect())


def test_curate_stream_shares_out_a_busy_month(spark, data_root):
    tables_dir, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="zl-out-")
    # Every row is moved to one day, so that a single month holds the whole batch.
    raw = q.read_table(spark, tables_dir, "raw_filings").withColumn("filing_date", F.lit("2024-03-05"))
    raw.write.parquet(f"{out}/landing")
    stream = spark.readStream.schema(raw.schema).parquet(f"{out}/landing")
    tickers = q.read_table(spark, tables_dir, "ticker_map")
    streaming.start_curate_stream(stream, tickers, f"{out}/curated", f"{out}/ckpt").awaitTermination()
    written = zones.scan_curated(spark, f"{out}/curated")
    assert written.select("year", "month").distinct().count() == 1
    assert written.select(F.input_file_name()).distinct().count() > 2


def test_scan_and_totals_streams_survive_restart(spark, data_root):
    import shutil

    tables_dir = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="zl-landing-")
    out = tempfile.mkdtemp(prefix="zl-out-")
    source, schema = _split_raw_files(spark, tables_dir)
    tickers = q.read_table(spark, tables_dir, "ticker_map")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    for step in [(0, 1), (1, 4)]:
        for i in range(*step):
            shutil.copytree(f"{source}/part={i}", f"{landing}/part={i}")
        streaming.start_scan_stream(stream.parquet(landing), f"{out}/findings", f"{out}/ckpt_scan").awaitTermination()
        streaming.start_running_filings_by_year(
            stream.parquet(landing), tickers, f"{out}/totals", f"{out}/ckpt_totals"
        ).awaitTermination()
    assert as_multiset(streaming.read_scan_findings(spark, f"{out}/findings").collect()) == as_multiset(
        q.scan_raw_sensitive(spark, tables_dir).collect()
    )
    assert as_multiset(spark.read.parquet(f"{out}/totals").collect()) == as_multiset(
        q.filings_by_year(spark, tables_dir).collect()
    )


def test_ingest_stream_matches_batch_whatever_the_arrival_order(spark, data_root):
    import os
    import shutil

    tables_dir = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="zl-ingest-")
    subs = q.read_table(spark, tables_dir, "submissions")
    pages = q.read_table(spark, tables_dir, "history_pages")
    parts = 4
    for name, df in [("subs", subs), ("pages", pages)]:
        for i in range(parts):
            df.where(F.pmod(F.xxhash64("file_name"), F.lit(parts)) == i).coalesce(1).write.parquet(
                f"{work}/src_{name}/b{i}"
            )
    schema = "file_name string, text string"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    registry = q.read_table(spark, tables_dir, "registry")
    for d in ["pages", "subs"]:
        os.makedirs(f"{work}/{d}", exist_ok=True)
    # Three runs of the stream, restarted from its checkpoint: pages before some
    # of their roots, roots before some of their pages.
    for subs_parts, page_parts in [([], [0, 1]), ([0, 1], [2]), ([2, 3], [3])]:
        for i in page_parts:
            shutil.copytree(f"{work}/src_pages/b{i}", f"{work}/pages/b{i}")
        for i in subs_parts:
            shutil.copytree(f"{work}/src_subs/b{i}", f"{work}/subs/b{i}")
        streaming.start_ingest_stream(
            spark, reader.parquet(f"{work}/subs"), reader.parquet(f"{work}/pages"), registry, f"{work}/lake",
            f"{work}/ckpt",
        ).awaitTermination()
    got = as_multiset(zones.scan_raw(spark, f"{work}/lake/raw").collect())
    batch_dir = tempfile.mkdtemp(prefix="zl-batch-")
    jobs.ingest_job(spark, registry, subs, pages, jobs.ZonePaths(batch_dir))
    assert got == as_multiset(zones.scan_raw(spark, f"{batch_dir}/raw/filings").collect())
    quarantined = spark.read.parquet(f"{work}/lake/quarantine/documents").collect()
    expected_bad = spark.read.parquet(f"{batch_dir}/quarantine/documents").collect()
    assert as_multiset(quarantined) == as_multiset(expected_bad)


def test_curated_schema_is_declared():
    assert [f.name for f in CURATED_SCHEMA.fields][-2:] == ["year", "month"]


def test_export_runs_through_role_views_and_cleans_up(spark):
    import pytest
    from pyspark.errors import AnalysisException

    root = tempfile.mkdtemp(prefix="zl-export-")
    # Made-up curated rows; the digest is a placeholder value.
    curated = spark.createDataFrame(
        [("Example Bank", "EB", 2024, "f" * 64), ("Other Bank", "OB", 2024, "e" * 64)],
        "company string, company_standardised string, year int, cik_masked string",
    )
    views = {"zl_export_probe": curated.select("company_standardised", "year")}
    out = catalog.export_query(
        spark, "SELECT year, count(*) AS filings FROM zl_export_probe GROUP BY year", f"{root}/a", views
    )
    assert [tuple(r) for r in out.collect()] == [(2024, 2)]
    with pytest.raises(AnalysisException):
        catalog.export_query(spark, "SELECT cik_masked FROM zl_export_probe", f"{root}/b", views)
    assert not any(t.name == "zl_export_probe" for t in spark.catalog.listTables())


def test_role_copies_keep_the_months_of_their_table(spark):
    import pytest

    from zonelake.operators import governance

    root = tempfile.mkdtemp(prefix="zl-roles-")
    # Made-up rows and grants: one role may read a name, another only the partition keys.
    rows = spark.createDataFrame([("Example Bank", 2024, 2), ("Other Bank", 2024, 3)], "company string, year int, month int")
    matrix = spark.createDataFrame(
        [("reader", "curated_filings", True, ["company", "year", "month"]), ("counter", "curated_filings", True, ["year", "month"])],
        "role string, table_name string, can_select boolean, visible_columns array<string>",
    )
    out = governance.publish_role_tables(spark, {"curated_filings": rows}, matrix, root)
    assert as_multiset(out.collect()) == as_multiset([("reader", "curated_filings", 2, 3), ("counter", "curated_filings", 2, 2)])
    copy = governance.read_published(spark, root, "reader", "curated_filings").where("month = 2")
    assert len(copy.select("_metadata.file_path").distinct().collect()) == 1
    assert "/year=2024/month=2/" in copy.select("_metadata.file_path").first()[0]
    counted = governance.read_published(spark, root, "counter", "curated_filings")
    assert as_multiset(counted.collect()) == [(2024, 2), (2024, 3)]

    # A revoked role loses its copy with the next publication; the last role's, too.
    governance.publish_role_tables(spark, {"curated_filings": rows}, matrix.where("role = 'reader'"), root, {"curated_filings"})
    assert governance.read_published(spark, root, "reader", "curated_filings").count() == 2
    with pytest.raises(PermissionError):
        governance.read_published(spark, root, "counter", "curated_filings")
    assert governance.publish_role_tables(spark, {"curated_filings": rows}, matrix.limit(0), root).count() == 0
    with pytest.raises(PermissionError):
        governance.read_published(spark, root, "reader", "curated_filings")


def test_year_totals_equal_a_count_over_all_rows(spark):
    from zonelake.operators import reports

    # Made-up rows, with a missing year and a missing company.
    rows = spark.createDataFrame(
        [("A", 2023, None), ("A", 2023, None), ("B", 2023, None), (None, 2023, None), ("B", None, None)],
        "company_standardised string, filing_year int, filing_date date",
    )
    expected = reports.filings_by_year(rows)
    found = reports.year_totals(reports.filings_by_company_year(rows))
    assert found.dtypes == expected.dtypes
    assert as_multiset(found.collect()) == as_multiset(expected.collect()) == as_multiset([(2023, 4, 2), (None, 1, 1)])


def test_jobs_log_their_stage_counts(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    paths = jobs.ZonePaths(tempfile.mkdtemp(prefix="zl-logs-"))
    raw = q.read_table(spark, tables_dir, "raw_filings")
    curate_count = jobs.curate_job(spark, raw, q.read_table(spark, tables_dir, "ticker_map"), paths)
    refine_counts = jobs.refine_job(spark, zones.scan_curated(spark, paths.curated), paths)
    logged = {r.stage: (r.rows_in, r.rows_out) for r in spark.read.parquet(f"{paths.logs}/stage_counts").collect()}
    assert logged["curate"] == (raw.count(), q.curated_rows(spark, tables_dir).count())
    assert logged == {c.stage: (c.rows_in, c.rows_out) for c in [curate_count] + refine_counts}
