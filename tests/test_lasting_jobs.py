"""Jobs that go on from what earlier runs stored: nothing is lost, repeated or seen without permission."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from zonelake.functions.detector import FINDING_TYPE
from zonelake.operators.curate import curate_rows
from zonelake.plans import jobs
from zonelake.plans.lake import Lake
from zonelake.plans.recurring import ScanLog, run_saved_queries
from zonelake.schemas import CURATED_TABLE, RAW_SCHEMA, RAW_TABLE, RAW_WITH_META_SCHEMA, REFINED_YEAR_TABLE
from zonelake.sources import catalog, zones
from zonelake.sources.access import permitted_query
from zonelake.sources.documents import parse_pages, parse_roots
from zonelake.streaming.jobs import start_ingest_stream

PAGES = "file_name string, text string"


def submission(cik, filings):
    """A made-up submission document; ``filings`` holds (form, date, accession number)."""
    forms, dates, numbers = zip(*filings, strict=True)
    recent = {"form": forms, "filingDate": dates, "accessionNumber": numbers, "primaryDocument": ["a.htm"] * len(forms)}
    return f"CIK{cik}.json", json.dumps({"name": "x", "filings": {"recent": recent, "files": []}})


@pytest.fixture
def inputs(spark):
    # Made-up companies and filings. The second raw row lies in a month that isn't its filing date's.
    registry = spark.createDataFrame([(1, "One", "0000000001"), (2, "Two", "0000000002")], "company_rank long, company string, cik string")
    documents = [submission("0000000001", [("10-K", "2020-2-5", "1-20-1"), ("8-K", "2020-03-01", "1-20-2"), ("10-K", "nope", "1-20-3")]), ("CIK0000000002.json", "{")]
    raw = [
        ("One", "1", "10-K", "2020-02-01", "1-20-9", None, "2020", "2020", "02"),
        ("Two", "2", "10-K", "2019-12-31", "2-19-1", "", "2019", "2020", "02"),
        ("Two", "2", "10-K", "2019-12-30", "2-19-2", "b.htm", "2019", "2019", "12"),
        ("Two", "2", "10-K", "2018-05-01", "2-18-1", "b.htm", "2018", "2018", "05"),
    ]
    return {
        "registry": registry, "submissions": spark.createDataFrame(documents, PAGES), "history_pages": spark.createDataFrame([], PAGES),
        "raw": spark.createDataFrame(raw, RAW_SCHEMA), "ticker_map": spark.createDataFrame([("One", "ONE")], "company string, ticker string"),
    }


def test_the_lake_equals_a_rebuild_and_survives_a_failure(spark, inputs, tmp_path, monkeypatch):
    raw, ticker_map = inputs.pop("raw"), inputs["ticker_map"]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.start(raw, ticker_map)
    first = {(e["zone"], e["year"], e["month"]): e["run"] for e in lake.entries()}
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "refine_job", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lake.update(**inputs)
    assert {(e["zone"], e["year"], e["month"]): e["run"] for e in lake.entries()} == first
    assert lake.update(**inputs)
    lake.register()

    paths = jobs.ZonePaths(str(tmp_path / "rebuilt"))
    jobs.stage_raw_zone(spark, raw, paths)
    jobs.ingest_job(spark, *(inputs[x] for x in ("registry", "submissions", "history_pages")), paths)
    expected = Counter(map(tuple, curate_rows(zones.scan_raw(spark, paths.raw), ticker_map).collect()))
    lake.register()
    assert Counter(map(tuple, spark.table(CURATED_TABLE).collect())) == expected
    assert spark.table(RAW_TABLE).count() == 3
    assert sorted(r["filing_year"] for r in spark.table(REFINED_YEAR_TABLE).collect()) == [2018, 2019, 2020]

    # The replaced raw month fed two curated months; the third is still the first run's.
    runs = {(e["year"], e["month"]): e["run"] for e in lake.entries() if e["zone"] == "curated"}
    assert runs[2018, 5] == first["curated", 2018, 5]
    assert runs[2020, 2] == runs[2019, 12] != runs[2018, 5]
    before = lake.entries()
    assert not lake.update(**inputs) and lake.entries() == before


def test_a_second_backfill_adds_nothing(spark, inputs, tmp_path):
    paths = jobs.ZonePaths(str(tmp_path))
    jobs.stage_raw_zone(spark, inputs["raw"], paths)
    files = set(spark.read.text(paths.raw).inputFiles())
    documents = [inputs[x] for x in ("registry", "submissions", "history_pages")]
    added = jobs.backfill_job(spark, *documents, paths).collect()
    assert sorted((r["form_type"], r["filing_date"], r["ingest_month"]) for r in added) == [("10-K", "2020-02-05", "02"), ("8-K", "2020-03-01", "03")]
    assert zones.scan_raw(spark, paths.raw).count() == 6 and files < set(spark.read.text(paths.raw).inputFiles())
    assert [r["reason"] for r in spark.read.parquet(f"{paths.quarantine}/rejected_entries").collect()] == ["Invalid date format: nope"]
    assert [r["problem"] for r in spark.read.parquet(f"{paths.quarantine}/documents").collect()] == ["malformed"]
    again = jobs.backfill_job(spark, *documents, paths)
    assert again.count() == 0 and zones.scan_raw(spark, paths.raw).count() == 6


def test_scans_go_on_from_the_ledger(spark, tmp_path):
    import datetime

    day = datetime.datetime(2025, 1, 1)

    def rows(*files):
        # Made-up rows: the company's name holds the keyword and a number, or doesn't.
        return spark.createDataFrame([(f"cik {i}" if hit else "plain", None, *[None] * 5, "2020", "01", (path, size, day)) for i, (path, size, hit) in enumerate(files)], RAW_WITH_META_SCHEMA)

    findings = spark.createDataFrame([("f1", day, "raw", "a", FINDING_TYPE, 3, "Low")], "finding_id string, found_at timestamp, location string, file_path string, finding_type string, hits long, severity string")
    ledger = spark.createDataFrame([("a", 1, day, day)], "file_path string, file_size long, file_modification_time timestamp, scanned_at timestamp")
    log = ScanLog(spark, str(tmp_path))

    def state():
        return sorted((r["file_path"], r["hits"]) for r in log.findings().collect()), sorted((r["file_path"], r["file_size"]) for r in log.ledger().collect())

    log.start(findings, ledger)
    for _ in range(2):
        log.scan(rows(("a", 1, True), ("b", 1, True), ("b", 1, True), ("c", 1, False)))
        assert state() == ([("a", 3), ("b", 2)], [("a", 1), ("b", 1), ("c", 1)])
    log.start(findings.limit(0), ledger.limit(0))
    log.scan(rows(("a", 2, True), ("c", 1, False)))
    assert state() == ([("a", 1), ("a", 3), ("b", 2)], [("a", 1), ("a", 2), ("b", 1), ("c", 1)])
    assert len({r["finding_id"] for r in log.findings().collect()}) == 3


def test_statements_reach_only_granted_views(spark, tmp_path):
    spark.range(3).selectExpr("id AS a", "id AS secret").write.mode("overwrite").option("path", str(tmp_path / "hidden")).saveAsTable("zl_hidden")
    views = {"shown": spark.table("zl_hidden").select("a")}
    denied = [
        "WITH zl_hidden AS (SELECT * FROM zl_hidden) SELECT * FROM zl_hidden", "SELECT * FROM IDENTIFIER('zl_hidden')", "DESCRIBE TABLE zl_hidden",
        "DROP TABLE zl_hidden", "SELECT * FROM spark_catalog.default.zl_hidden", "SELECT a FROM shown WHERE a IN (SELECT secret FROM zl_hidden)",
        "SELECT (SELECT max(secret) FROM zl_hidden) FROM shown", "INSERT INTO zl_hidden SELECT 1, 2", f"SELECT * FROM parquet.`{tmp_path}/hidden`",
    ]
    for sql in denied:
        with pytest.raises(PermissionError) as refusal:
            permitted_query(spark, sql, views)
        assert "secret" not in str(refusal.value)
    for sql in ("SELECT s.secret FROM shown s", "SELECT a FROM shown ORDER BY secret", "SELECT reflect('java.lang.System', 'nanoTime') FROM shown"):
        with pytest.raises(AnalysisException):
            permitted_query(spark, sql, views)
    assert permitted_query(spark, "WITH x AS (SELECT * FROM shown) SELECT a, count(*) FROM x JOIN range(2) GROUP BY a", views).count() == 3
    assert spark.table("zl_hidden").count() == 3 and not spark.catalog.tableExists("shown")

    matrix = spark.createDataFrame([("r/1", "t", True, ["a"]), ("r2", "t", False, []), ("r3", "t", True, [])], "role string, table_name string, can_select boolean, visible_columns array<string>")
    queries = {"all": "SELECT * FROM t", "hidden": "SELECT a FROM t WHERE secret = 1"}
    rows = run_saved_queries(spark, {"t": spark.table("zl_hidden")}, matrix, str(tmp_path / "out"), queries).collect()
    assert {(r["role"], r["statement"]): (r["columns"], r["rows"]) for r in rows if r["outcome"] == "ok"} == {("r/1", "all"): (1, 3)}
    assert len(rows) == 6
    spark.sql("DROP TABLE zl_hidden")


def test_exports_keep_texts_that_look_like_null(spark, tmp_path):
    values = ["\\N", "\\", "\\\\N", "a\\N", None, ""]
    shown = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = catalog.export_query(spark, "SELECT i, v FROM shown", str(tmp_path / "out"), {"shown": shown})
    assert [r["v"] for r in found.orderBy("i").collect()] == values


def test_text_after_a_document_is_malformed(spark):
    texts = ["{}", ' {"filings":{}} \n', '{"filings":{}}] junk', '{"filings":{}}} junk', "{} {}", "{},{}", '{},"b":1', "{}]", "{}}"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], PAGES)
    for parse in (parse_roots, parse_pages):
        assert [r["status"] for r in parse(df).orderBy("file_name").collect()] == ["ok"] * 2 + ["malformed"] * 7


def test_a_stream_can_start_with_empty_files(spark, inputs, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([], PAGES).write.parquet(source)

    def run():
        arriving = spark.readStream.schema(PAGES).parquet(source)
        pages = spark.readStream.schema(PAGES).option("pathGlobFilter", "none*").parquet(source)
        start_ingest_stream(spark, arriving, pages, inputs["registry"], str(tmp_path / "lake"), str(tmp_path / "state")).awaitTermination()

    run()
    inputs["submissions"].write.mode("append").parquet(source)
    run()
    assert [r["accession_number"] for r in zones.scan_raw(spark, jobs.ZonePaths(str(tmp_path / "lake")).raw).collect()] == ["1-20-1"]
