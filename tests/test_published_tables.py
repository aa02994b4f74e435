"""Tables for use outside the lake: tokens, settled filings, incidents, the extract and the growing registry."""

from __future__ import annotations

import hashlib
import hmac
import json

from zonelake.operators.curate import curated_changes
from zonelake.operators.master import extended_registry, filing_master
from zonelake.operators.tokens import token_key, tokenised_filings
from zonelake.schemas import RAW_SCHEMA
from zonelake.sources import zones


def raw_rows(spark, rows):
    return spark.createDataFrame([(company, cik, "10-K", day, number, "a.htm", day[:4], day[:4], day[5:7]) for company, cik, day, number in rows], RAW_SCHEMA)


def test_tokens_are_keyed_digests_that_last(spark, tmp_path):
    # Made-up companies and accession numbers.
    ticker_map = spark.createDataFrame([("One", "ONE")], "company string, ticker string")
    rows = [("One", "0042", "2020-01-02", "n1"), ("One", "42", "2020-01-02", "n1"), ("Two", "000", "2020-01-02", None), ("Two", None, "2020-01-02", "42")]
    path = str(tmp_path / "key")
    published = tokenised_filings(raw_rows(spark, rows), ticker_map, token_key(spark, path))
    found = [(r["cik_token"], r["accession_token"]) for r in published.collect()]
    key = bytes(b ^ 0x36 for b in spark.read.parquet(path).first()["inner_pad"])

    def token(text):
        return hmac.new(key, text.encode(), hashlib.sha256).hexdigest()

    expected = [(token("cik:42"), token("accession:n1"))] * 2 + [(token("cik:0"), None), (None, token("accession:42"))]
    assert sorted(found, key=str) == sorted(expected, key=str)
    later = tokenised_filings(raw_rows(spark, rows[:1] + [("New", "7", "2021-01-02", "n9")]), ticker_map, token_key(spark, path))
    assert expected[0] in {(r["cik_token"], r["accession_token"]) for r in later.collect()}
    plan = published._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and "cik_masked" not in published.columns


def test_both_spellings_of_an_accession_number_are_one_filing(spark):
    rows = [("A", "1", "2020-01-02", "0000000001-20-000001"), ("B", "0000000002", "2020-01-03", "000000000120000001"), ("C", "x", "2020-02-30", "0000000001-20-000001")]
    rows += [("D", "4", "2020-01-02", "0000000001-20-000001\n"), ("D", "4", "2020-01-02", "1-20-1"), ("D", "4", "2020-01-02", None)]
    (found,) = filing_master(raw_rows(spark, rows)).collect()
    assert (found["accession_number"], found["ciks"], found["copies"]) == ("0000000001-20-000001", ["0000000001", "0000000002"], 3)
    assert str(found["filing_date"]) == "2020-01-02" and filing_master(raw_rows(spark, rows[3:])).count() == 0


def test_a_registry_extended_twice_stays_the_same(spark):
    # Made-up documents: only the first two name a new company.
    names = {"0000000009": "Nine", "0000000003": "Drei ä", "0000000001": "Known", "0000000004": "", "0000000005": 5, "0000000006": None}
    texts = [(f"CIK{cik}.json", json.dumps({"name": name, "filings": {}})) for cik, name in names.items()]
    texts += [("CIK0000000007.json", '{"name": "cut'), ("CIK8.json", '{"name": "x"}'), (None, None), texts[0]]
    documents = spark.createDataFrame(texts, "file_name string, text string")
    registry = spark.createDataFrame([(4, "Known", "1")], "company_rank long, company string, cik string")
    once = extended_registry(registry, documents)
    assert sorted(map(tuple, once.collect())) == [(4, "Known", "1"), (5, "Drei ä", "0000000003"), (6, "Nine", "0000000009")]
    assert sorted(extended_registry(once, documents).collect()) == sorted(once.collect())
    assert {r["company_rank"] for r in extended_registry(registry.limit(0), documents).collect()} == {1, 2, 3}


def test_changes_lead_from_the_old_rows_to_the_new(spark):
    ticker_map = spark.createDataFrame([], "company string, ticker string")
    raw = raw_rows(spark, [("A", "1", "2020-01-02", "n1"), ("A", "1", "2020-01-02", "n1"), ("B", "2", "2020-01-05", "n2"), ("C", "3", "2020-02-05", "n3")])
    batch = raw_rows(spark, [("A", "1", "2020-01-02", "n1"), ("B", "2", "2020-01-06", "n2")])
    found = {(r["company"], r["change"], r["filing_date"].day, r["copies"]) for r in curated_changes(raw, batch, ticker_map).collect()}
    assert found == {("A", "delete", 2, 1), ("B", "delete", 5, 1), ("B", "insert", 6, 1)}
    assert curated_changes(batch, batch, ticker_map).count() == 0


def test_the_extract_keeps_every_text(spark, tmp_path):
    # Made-up names with all that a CSV file could spoil.
    names = ['a, "b"', "back\\slash\\", "two\nlines", "carriage\r\nreturn", "  outer  ", "é ü 水", '"', "\\N", "#x", "'", "null"]
    rows = [(name, f"{i:010}", "10-K", "2019-2-5", f"n{i}", None, "2019") for i, name in enumerate(names)]
    columns = "company string, cik string, form_type string, filing_date string, accession_number string, primary_document string, filing_year string"
    for _ in range(2):
        zones.write_extract_csv(spark.createDataFrame(rows, columns), str(tmp_path / "extract"))
        assert sorted(map(tuple, zones.read_extract_csv(spark, str(tmp_path / "extract")).collect()), key=str) == sorted(rows, key=str)
