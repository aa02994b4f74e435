"""Hand-written rows for the rules that are easy to get wrong.

All company names, identifiers and documents below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from zonelake.functions.detector import row_hits
from zonelake.functions.identifiers import mask_digest
from zonelake.operators import curate as cur
from zonelake.operators import governance, ingest, scanning

DIGEST_42 = "73475cb40a568e8da8a045ced110137e159f890ac4da883b6b17dc651b3a8049"


def block(forms, dates=None, accessions=None, documents=None):
    b = {"form": forms}
    if dates is not None:
        b["filingDate"] = dates
    if accessions is not None:
        b["accessionNumber"] = accessions
    if documents is not None:
        b["primaryDocument"] = documents
    return b


def root(recent=None, files=None):
    filings = {}
    if recent is not None:
        filings["recent"] = recent
    if files is not None:
        filings["files"] = [{"name": f} for f in files]
    return json.dumps({"name": "Example Bank", "filings": filings})


def frames(spark, registry_rows, roots, pages=()):
    registry = spark.createDataFrame(registry_rows, "company_rank bigint, company string, cik string")
    submissions = spark.createDataFrame(list(roots), "file_name string, text string")
    history = spark.createDataFrame(list(pages), "file_name string, text string")
    return registry, submissions, history


def classified(registry, submissions, history):
    entries = ingest.unnest_entries(registry, submissions, history)
    return ingest.classify_entries(ingest.validate_filings(ingest.cap_per_company(entries)))


def annual(n, start=1, cik="0000000042"):
    dates = [f"2020-01-{i:02d}" for i in range(start, start + n)]
    return dates, [f"{cik}-20-{i:06d}" for i in range(start, start + n)]


def test_cap_comes_before_validation(spark):
    dates, accs = annual(12)
    dates[2] = ""
    reg, subs, hist = frames(
        spark, [(0, "Example Bank", "0000000042")], [("CIK0000000042.json", root(block(["10-K"] * 12, dates, accs)))]
    )
    summary = ingest.ingest_summary(reg, classified(reg, subs, hist)).collect()[0]
    assert (summary.fetched, summary.rejected, summary.duplicates, summary.saved) == (10, 1, 0, 9)


def test_pages_follow_recent_block_in_listed_order(spark):
    dates, accs = annual(8)
    pdates, paccs = annual(5, start=9)
    reg, subs, hist = frames(
        spark,
        [(0, "Example Bank", "0000000042")],
        [("CIK0000000042.json", root(block(["10-K"] * 8, dates, accs), files=["p1.json"]))],
        [
            ("p1.json", json.dumps(block(["10-K"] * 5, pdates, paccs))),
            ("unlisted.json", json.dumps(block(["10-K"], ["2019-01-01"], ["x-1"]))),
        ],
    )
    capped = ingest.cap_per_company(ingest.unnest_entries(reg, subs, hist)).orderBy("rank").collect()
    assert [(r.page_no, r.pos) for r in capped] == [(0, i) for i in range(8)] + [(1, 0), (1, 1)]


def test_only_exact_form_uses_a_slot(spark):
    reg, subs, hist = frames(
        spark,
        [(0, "Example Bank", "0000000042")],
        [("CIK0000000042.json", root(block(["10-K", "10-K/A", "10-k", "10-Q"], ["2020-01-01"] * 4, ["a-1"] * 4)))],
    )
    capped = ingest.cap_per_company(ingest.unnest_entries(reg, subs, hist)).collect()
    assert [(r.pos, r.rank) for r in capped] == [(0, 1)]


def test_form_array_sets_row_count_and_short_arrays_pad(spark):
    reg, subs, hist = frames(
        spark,
        [(0, "Example Bank", "0000000042")],
        [("CIK0000000042.json", root(block(["10-K", "10-K"], ["2024-02-05"], ["a-1", "a-2", "a-3"])))],
    )
    rows = ingest.unnest_entries(reg, subs, hist).orderBy("pos").collect()
    assert len(rows) == 2
    assert [r.primary_document for r in rows] == ["", ""]
    assert rows[1].filing_date == ""


@pytest.mark.parametrize(
    "company,date,accession,reason",
    [
        ("", "nope", "a-1", "Missing or empty field: company"),
        (" ", "2024-02-05", "-", "valid"),
        ("Example Bank", "2024-2-5", "a-1", "valid"),
        ("Example Bank", "2024-02-30", "a-1", "Invalid date format: 2024-02-30"),
        ("Example Bank", "0000-01-01", "a-1", "Invalid date format: 0000-01-01"),
        ("Example Bank", "+12024-02-05", "a-1", "Invalid date format: +12024-02-05"),
        ("Example Bank", "24-02-05", "a-1", "Invalid date format: 24-02-05"),
        ("Example Bank", "2024-02-05 10:00", "a-1", "Invalid date format: 2024-02-05 10:00"),
        ("Example Bank", "20190205", "a-1", "Invalid date format: 20190205"),
        ("Example Bank", "2024-02-05", "123", "Malformed accession number: 123"),
    ],
)
def test_validation_reports_first_failure(spark, company, date, accession, reason):
    df = spark.createDataFrame(
        [(company, "0000000042", "10-K", date, accession)],
        "company string, cik string, form string, filing_date string, accession_number string",
    )
    assert ingest.validate_filings(df).collect()[0].reason == reason


def test_padded_landing_date(spark):
    reg, subs, hist = frames(
        spark, [(0, "Example Bank", "0000000042")], [("CIK0000000042.json", root(block(["10-K"], ["2024-2-5"], ["a-1"])))]
    )
    row = ingest.landing_rows(classified(reg, subs, hist)).collect()[0]
    assert (row.filing_date, row.filing_year, row.ingest_year, row.ingest_month) == ("2024-02-05", "2024", "2024", "02")
    assert row.primary_document is None


@pytest.mark.parametrize("first_date,kept_rank,duplicates,rejected", [("2024-02-05", 0, 1, 0), ("bad", 1, 0, 1)])
def test_dedupe_earlier_company_wins_and_invalid_never_claims(spark, first_date, kept_rank, duplicates, rejected):
    reg, subs, hist = frames(
        spark,
        [(0, "First Bank", "0000000001"), (1, "Second Bank", "0000000002")],
        [
            ("CIK0000000001.json", root(block(["10-K"], [first_date], ["0000000001-24-000001"]))),
            ("CIK0000000002.json", root(block(["10-K"], ["2024-02-06"], ["0000000001-24-000001"]))),
        ],
    )
    c = classified(reg, subs, hist)
    saved = ingest.landing_rows(c).collect()
    assert [r.company for r in saved] == [["First Bank", "Second Bank"][kept_rank]]
    totals = ingest.ingest_summary(reg, c).agg(F.sum("duplicates"), F.sum("rejected")).collect()[0]
    assert (totals[0], totals[1]) == (duplicates, rejected)


def test_corrupt_documents_are_reported_and_others_continue(spark):
    good = root(block(["10-K"], ["2024-02-05"], ["a-1"]), files=["p1.json", "p2.json"])
    reg, subs, hist = frames(
        spark,
        [(i, f"Bank {i}", f"{i:010d}") for i in range(1, 10)],
        [
            (f"{'CIK%010d.json' % 1}", "{}"),
            (f"{'CIK%010d.json' % 2}", '{"filings":null}'),
            (f"{'CIK%010d.json' % 3}", '{"filings":'),
            (f"{'CIK%010d.json' % 4}", "[]"),
            (f"{'CIK%010d.json' % 5}", '{"filings":5}'),
            (f"{'CIK%010d.json' % 6}", ""),
            (f"{'CIK%010d.json' % 8}", good),
        ],
        [("p1.json", "{not json"), ("p2.json", json.dumps(block(["10-K"], ["2023-02-05"], ["a-2"])))],
    )
    bad = {(r.file_name, r.kind, r.problem) for r in ingest.split_corrupt_documents(reg, subs, hist).collect()}
    assert bad == {
        ("CIK0000000003.json", "root", "malformed"),
        ("CIK0000000004.json", "root", "malformed"),
        ("CIK0000000005.json", "root", "malformed"),
        ("CIK0000000006.json", "root", "empty"),
        ("CIK0000000007.json", "root", "missing"),
        ("CIK0000000009.json", "root", "missing"),
        ("p1.json", "page", "malformed"),
    }
    entries = ingest.unnest_entries(reg, subs, hist).collect()
    assert sorted((r.company_rank, r.page_no) for r in entries) == [(8, 0), (8, 2)]


def test_digest_ignores_leading_zeros(spark):
    df = spark.createDataFrame([("0000000042",), ("42",), (None,), ("0000",)], "cik string")
    digests = [r[0] for r in df.select(mask_digest("cik")).collect()]
    assert digests[:2] == [DIGEST_42, DIGEST_42]
    assert digests[2] is None
    assert digests[3] == spark.range(1).select(mask_digest(F.lit("0"))).collect()[0][0]
    assert spark.range(1).select(mask_digest(F.lit(42))).collect()[0][0] == DIGEST_42


def _raw(spark, rows):
    return spark.createDataFrame(
        rows,
        "company string, cik string, form_type string, filing_date string, accession_number string, "
        "primary_document string, filing_year string, ingest_year string, ingest_month string",
    )


def test_curation_drops_bad_dates_under_ansi_and_maps_exact_names(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    tickers = spark.createDataFrame([("Citigroup", "C")], "company string, ticker string")
    raw = _raw(
        spark,
        [
            ("Citigroup", "42", "10-K", "2024-02-05", "a-1", None, "2023", "2024", "02"),
            ("citigroup", "42", "10-K", "2024-02-05", "a-2", None, "x", "2024", "02"),
            ("Citigroup ", None, "10-K", "2024-02-05", "a-3", None, None, "2024", "02"),
            ("Citigroup", "42", "10-K", "nope", "a-4", None, None, "2024", "02"),
            ("Citigroup", "42", "10-K", None, "a-5", None, None, "2024", "02"),
            (None, "42", "10-K", "2024-02-05", "a-6", None, None, "2024", "02"),
        ],
    )
    rows = cur.curate_rows(raw, tickers).orderBy("accession_number").collect()
    assert [r.company_standardised for r in rows] == ["C", "citigroup", "Citigroup "]
    assert [r.filing_year for r in rows] == [2023, None, None]
    assert (rows[0].year, rows[0].month) == (2024, 2)
    assert rows[2].cik_masked is None
    assert rows[0].cik_masked == DIGEST_42
    assert "cik" not in rows[0].asDict()


def test_rejects_plus_curated_equal_raw(spark, data_root):
    from zonelake.plans import queries as q

    tables_dir = f"{data_root}/odd"
    raw = q.read_table(spark, tables_dir, "raw_filings").count()
    curated = q.curated_rows(spark, tables_dir).count()
    rejects = q.curated_rejects_rows(spark, tables_dir).count()
    assert curated + rejects == raw


@pytest.mark.parametrize(
    "text,hits",
    [
        ("CIK 42", 1),
        ("cik" + " " * 48 + "42", 1),
        ("cik\n42", 1),
        ("42 cik", 0),
        ("cik" + " " * 49 + "42", 0),
        ("cik 12345678901", 0),
        ("Central Index Key: 0000000042", 1),
        ("cik ab42", 0),
        ("cik é42", 0),
        ("CIK de la Société 42", 1),
        ("cik_42", 0),
    ],
)
def test_detector_distance_rule(spark, text, hits):
    df = spark.createDataFrame([(text,)], "note string")
    assert df.select(row_hits(["note"])).collect()[0][0] == hits


def test_detector_counts_every_run_in_an_identifier_column(spark):
    df = spark.createDataFrame([("0000000042",), ("42 and 7",), ("00000000042",)], "cik string")
    assert [r[0] for r in df.select(row_hits(["cik"])).collect()] == [1, 2, 0]


def test_analyst_view_hides_identifiers(spark):
    grants = spark.createDataFrame(
        [
            ("analyst", "curated_filings", "SELECT", ["company", "form_type", "not_a_column"]),
            ("analyst", "filings", "DESCRIBE", None),
            ("director", "curated_filings", "SELECT", None),
        ],
        "role string, table_name string, permission string, columns array<string>",
    )
    matrix = governance.access_matrix(grants, governance.table_columns_frame(spark))
    curated = spark.createDataFrame(
        [("Example Bank", "EB", "10-K", None, 2024, "a.htm", "a-1", DIGEST_42, 2024, 2)],
        "company string, company_standardised string, form_type string, filing_date date, filing_year int, "
        "primary_document string, accession_number string, cik_masked string, year int, month int",
    )
    view = governance.role_view(spark, curated, matrix, "analyst", "curated_filings")
    assert view.columns == ["company", "form_type", "year", "month"]
    with pytest.raises(AnalysisException):
        view.where(F.col("cik_masked") == DIGEST_42).collect()
    with pytest.raises(AnalysisException):
        spark.sql("SELECT accession_number FROM curated_filings__analyst").collect()
    with pytest.raises(PermissionError):
        governance.role_view(spark, curated, matrix, "analyst", "filings")
    director = governance.role_view(spark, curated, matrix, "director", "curated_filings")
    assert len(director.columns) == 10


def test_suppression_is_exact_and_keeps_rows(spark):
    findings = spark.createDataFrame(
        [("f1", "curated", "a", "identifier:cik_number", 3), ("f2", "Curated", "b", "identifier:cik_number", 1),
         ("f3", "raw", None, "policy:encryption_disabled", None)],
        "finding_id string, location string, file_path string, finding_type string, hits bigint",
    )
    rules = spark.createDataFrame(
        [("curated", "identifier:cik_number"), ("curated", "identifier:cik_number"), ("raw", None)],
        "location string, finding_type string",
    )
    out = {r.finding_id: r.archived for r in scanning.suppress_findings(findings, rules).collect()}
    assert out == {"f1": True, "f2": False, "f3": False}


def test_identifier_padding_keeps_long_identifiers_whole(spark):
    from zonelake.functions.identifiers import pad_cik

    df = spark.createDataFrame([("42",), ("0000000042",), ("12345678901",), ("12a",)], "cik string")
    assert [r[0] for r in df.select(pad_cik("cik")).collect()] == ["0000000042", "0000000042", "12345678901", None]
