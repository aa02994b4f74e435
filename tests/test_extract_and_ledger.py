"""Extract CSV round trip and the scan ledger across repeated scans.

Company names and identifiers are made up for the tests.
"""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from zonelake.operators import scanning
from zonelake.schemas import EXTRACT_COLUMNS, RAW_WITH_META_SCHEMA
from zonelake.sources import zones


def test_extract_csv_round_trip_keeps_leading_zeros_and_order(spark):
    path = tempfile.mkdtemp(prefix="zl-extract-") + "/extract"
    rows = [("Example, \"Bank\"", "0000000042", "10-K", "2024-02-05", "0000000042-24-000001", "a.htm", "2024")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    zones.write_extract_csv(df.select(*reversed(EXTRACT_COLUMNS)), path)
    back = zones.read_extract_csv(spark, path)
    assert back.columns == EXTRACT_COLUMNS
    assert [tuple(r) for r in back.collect()] == rows


def _landed(spark, files):
    rows = []
    for path, size, mtime, cik in files:
        rows.append(("Example Bank", cik, "10-K", "2024-02-05", f"{cik}-24-000001", None, "2024", "2024", "02",
                     (path, size, mtime)))
    return spark.createDataFrame(rows, RAW_WITH_META_SCHEMA)


def test_second_scan_finds_nothing_and_a_rewritten_file_is_scanned_again(spark):
    ledger_path = tempfile.mkdtemp(prefix="zl-ledger-") + "/ledger"
    t0 = datetime.datetime(2024, 3, 1, 12, 0, 0)
    first = _landed(spark, [("a.csv", 10, t0, "0000000001"), ("b.csv", 20, t0, "0000000002")])
    spark.createDataFrame([], "file_path string, file_size bigint, file_modification_time timestamp, scanned_at timestamp") \
        .write.parquet(ledger_path)

    def scan(raw):
        new_rows = scanning.unseen_rows(raw, spark.read.parquet(ledger_path)).cache()
        found = {r.file_path: r.hits for r in scanning.scan_sensitive(new_rows).collect()}
        scanning.ledger_entries(new_rows, F.current_timestamp()).write.mode("append").parquet(ledger_path)
        new_rows.unpersist()
        return found

    assert scan(first) == {"a.csv": 1, "b.csv": 1}
    assert scan(first) == {}
    rewritten = _landed(spark, [("a.csv", 10, t0, "0000000001"), ("b.csv", 25, t0 + datetime.timedelta(days=1), "0000000002")])
    assert scan(rewritten) == {"b.csv": 1}


def test_added_audits_agree_with_their_parts(spark, data_root):
    from collections import Counter

    from zonelake.plans import queries as q

    tables_dir = f"{data_root}/odd"
    summary = {(r.source, r.problem): r["count"] for r in q.quarantine_summary(spark, tables_dir).collect()}
    bad = Counter((f"document:{r.kind}", r.problem) for r in q.split_corrupt_documents(spark, tables_dir).collect())
    reasons = Counter(
        ("entry", r.reason if r.reason.startswith("Missing") else r.reason.split(":")[0]) for r in q.validate_filings(spark, tables_dir).collect() if r.reason != "valid"
    )
    assert summary == {**bad, **reasons}
    findings = q.curated_identifier_scan(spark, tables_dir).collect()
    leaking = sum(r.leaking for r in q.identifier_leak_check(spark, tables_dir).collect())
    assert sum(r.hits for r in findings) >= leaking > 0
    assert all(r.location == "curated" and r.hits > 0 and "/" in r.file_path for r in findings)
    assert all(r.file_path.startswith("year=") for r in findings)


def test_stored_file_scan_catches_a_planted_identifier(spark):
    root = tempfile.mkdtemp(prefix="zl-curated-") + "/filings"
    # Made-up rows: the first leaks an identifier next to its keyword.
    spark.createDataFrame(
        [("Example Bank CIK 42", "EB", 2024, 2), ("Other Bank", "OB", 2024, 3)],
        "company string, company_standardised string, year int, month int",
    ).write.partitionBy("year", "month").parquet(root)
    found = scanning.scan_stored_files(spark.read.parquet(root), ["company", "company_standardised"], "curated", root)
    rows = found.collect()
    assert len(rows) == 1 and rows[0].hits == 1
    assert rows[0].file_path.startswith("year=2024/month=2/")


def test_stored_file_scan_counts_identifiers_in_accession_numbers(spark):
    from zonelake.functions.identifiers import mask_digest

    root = tempfile.mkdtemp(prefix="zl-curated-") + "/filings"
    # Made-up rows: the first accession number starts with the masked identifier, the others do not.
    rows = [("0000000042-24-000001", "42"), ("0000000007-24-000001", "42"), ("42", "42"), (None, "42"), ("0000000042-24-000002", None)]
    rows = spark.createDataFrame(rows, "accession_number string, cik string")
    rows.select("accession_number", mask_digest("cik").alias("cik_masked")).coalesce(1).write.parquet(root)
    found = scanning.scan_stored_files(spark.read.parquet(root), ["accession_number", "cik_masked"], "curated", root)
    assert [r.hits for r in found.collect()] == [1]


def test_document_files_read_whole_and_parse(spark):
    import json
    import os

    from zonelake.operators import ingest
    from zonelake.sources.documents import read_document_files

    folder = tempfile.mkdtemp(prefix="zl-docs-")
    # Made-up documents: one spread over several lines, one truncated, one empty.
    doc = {"name": "Example Bank", "filings": {"recent": {"form": ["10-K"], "filingDate": ["2024-02-05"],
                                                          "accessionNumber": ["0000000042-24-000001"]}}}
    with open(os.path.join(folder, "CIK0000000042.json"), "w") as f:
        f.write(json.dumps(doc, indent=2))
    with open(os.path.join(folder, "CIK0000000043.json"), "w") as f:
        f.write('{"filings": {')
    open(os.path.join(folder, "CIK0000000044.json"), "w").close()
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a document")
    docs = read_document_files(spark, folder)
    assert sorted(r.file_name for r in docs.collect()) == ["CIK0000000042.json", "CIK0000000043.json"]
    registry = spark.createDataFrame(
        [(0, "Example Bank", "0000000042"), (1, "Other Bank", "0000000043"), (2, "Third Bank", "0000000044")],
        "company_rank bigint, company string, cik string",
    )
    pages = spark.createDataFrame([], "file_name string, text string")
    bad = {(r.file_name, r.problem) for r in ingest.split_corrupt_documents(registry, docs, pages).collect()}
    assert bad == {("CIK0000000043.json", "malformed"), ("CIK0000000044.json", "missing")}
    entries = ingest.unnest_entries(registry, docs, pages).collect()
    assert [(r.company_rank, r.accession_number) for r in entries] == [(0, "0000000042-24-000001")]
