"""Unusual documents, long chains of names and exported values. All rows are made up for these tests."""

from __future__ import annotations

import pytest

from zonelake.operators.components import connected_components
from zonelake.operators.entities import resolve_company_entities
from zonelake.operators.ingest import quarantine_summary
from zonelake.plans import queries as q
from zonelake.sources import catalog
from zonelake.sources.documents import parse_documents

BLOCK = '{"accessionNumber":["a"],"filingDate":["2020-01-01"],"form":["10-K"],"primaryDocument":["d"]}'


def test_documents_must_hold_one_object(spark):
    texts = {
        "ok": '{"filings":{}}',
        "spaced": ' {"filings":{}} \n',
        "trailing": '{"filings":{}} junk',
        "two": '{"filings":{}} {"filings":{}}',
        "quotes": "{'filings':{}}",
        "list": "[]",
        "pages": '{"filings":{"files":[{"name":"p1"},"p2",7,null,{"name":"p3"},{}]}}',
    }
    roots = spark.createDataFrame(list(texts.items()), "file_name string, text string")
    pages = spark.createDataFrame([("p1", BLOCK), ("p2", BLOCK + "x"), ("p3", "")], "file_name string, text string")
    rows = {r["file_name"]: r for r in parse_documents(roots, pages).collect()}
    assert {k for k in texts if rows[k]["status"] == "ok"} == {"ok", "spaced", "pages"}
    assert rows["pages"]["listed"] == ["p1", None, None, None, "p3", None]
    assert [rows[k]["status"] for k in ("p1", "p2", "p3")] == ["ok", "malformed", "empty"]


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 900), (None, 5)], "a long, b long")
    frame, made = type(edges), []
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: made.append(1) or plain(self, *a))
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(201), 0), 900: 900} and len(made) < 20


def test_entities_ignore_identifiers_with_a_line_break(spark):
    raw = spark.createDataFrame([("A", "1"), ("a ", "2"), ("B", "2"), ("B", "3\n"), ("C", "4")], "company string, cik string")
    rows = sorted(tuple(r) for r in resolve_company_entities(raw).collect())
    assert rows == [("0000000001", "0000000001", 2), ("0000000002", "0000000001", 2), ("0000000004", "0000000004", 1)]


def test_exported_values_survive(spark, tmp_path):
    values = [" Foo ", "Foo", "", None, 'a "quoted" one', "two\nlines", "comma, here", "back\\slash"]
    view = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = catalog.export_query(spark, "WITH x AS (SELECT * FROM shown) SELECT * FROM x", str(tmp_path / "out"), {"shown": view})
    assert [r["v"] for r in found.orderBy("i").collect()] == values


@pytest.mark.parametrize("sql", ["SELECT * FROM hidden", "SELECT * FROM default.shown", "SELECT (SELECT max(i) FROM hidden) FROM shown", "SELECT * FROM parquet.`/tmp`"])
def test_exports_refuse_what_is_not_granted(spark, tmp_path, sql):
    with pytest.raises(PermissionError, match="not granted"):
        catalog.export_query(spark, sql, str(tmp_path / "out"), {"shown": spark.range(1).toDF("i")})


def test_missing_fields_count_by_field(spark):
    documents = spark.createDataFrame([], "kind string, problem string")
    reasons = ["Missing or empty field: cik", "Missing or empty field: company", "Invalid date: x", "Invalid date: y"]
    found = quarantine_summary(documents, spark.createDataFrame([(r,) for r in reasons], "reason string")).collect()
    assert {r["problem"]: r["count"] for r in found} == {reasons[0]: 1, reasons[1]: 1, "Invalid date": 2}


def test_a_role_previews_ten_rows_of_its_columns(spark, data_root):
    rows = q.preview_role_view(spark, f"{data_root}/sf0.001")
    assert rows.count() == 10 and rows.columns == q.role_view_analyst(spark, f"{data_root}/sf0.001").columns
