"""Plan shape (pruning, pushdown, no Python on hot paths), estimates, brute-force checks."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict

from zonelake.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_slice_reads_one_partition(spark, data_root):
    plan = _plan(q.curated_month_slice(spark, f"{data_root}/sf0.001"))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "(year#" in plan and "= 2024)" in plan


def test_reports_prune_raw_columns_and_stay_in_jvm(spark, data_root):
    df = q.filings_by_year(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "primary_document" not in read_schema and "file_meta" not in read_schema
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cap_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(q.cap_per_company(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_approximate_distinct_within_bounds(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    approx = {r.filing_year: r for r in q.approx_unique_filers_by_year(spark, tables_dir).collect()}
    exact = {r.filing_year: r for r in q.filings_by_year(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for year, e in exact.items():
        a = approx[year]
        assert a.total_filings == e.total_filings
        if e.unique_filers <= 20:
            assert a.approx_unique_filers == e.unique_filers
        else:
            assert abs(a.approx_unique_filers - e.unique_filers) <= 0.05 * e.unique_filers


def test_approximate_quantiles_within_rank_tolerance(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    groups = defaultdict(list)
    for r in q.filings_by_company_year(spark, tables_dir).collect():
        groups[r.filing_year].append(r.total_filings)
    for r in q.approx_company_volume_quantiles(spark, tables_dir).collect():
        values = sorted(groups[r.filing_year])
        n = len(values)
        assert r.companies == n
        slack = max(1, math.floor(0.01 * n))
        for quantile, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(quantile * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _python_hits(value, column):
    if value is None:
        return 0
    runs = [m for m in re.finditer(r"\b[0-9]{1,10}\b", value)]
    if "cik" in column.lower() or "central index key" in column.lower():
        return len(runs)
    lowered = value.lower()
    ends = [m.end() for kw in ("cik", "central index key") for m in re.finditer(re.escape(kw), lowered)]
    return sum(1 for m in runs if any(1 <= m.end() - e <= 50 for e in ends))


def test_scan_matches_brute_force(spark, data_root):
    tables_dir = f"{data_root}/odd"
    columns = ["company", "cik", "form_type", "filing_date", "accession_number", "primary_document",
               "filing_year", "ingest_year", "ingest_month"]
    expected = defaultdict(int)
    for r in q.read_raw_filings(spark, tables_dir).collect():
        expected[r.file_meta.file_path] += sum(_python_hits(r[c], c) for c in columns)
    got = {r.file_path: r.hits for r in q.scan_raw_sensitive(spark, tables_dir).collect()}
    assert got == {p: h for p, h in expected.items() if h > 0}


def test_name_variants_match_brute_force(spark, data_root):
    tables_dir = f"{data_root}/odd"
    spellings, rows = defaultdict(set), defaultdict(int)
    for r in q.read_table(spark, tables_dir, "raw_filings").select("company").collect():
        if r.company is None:
            continue
        key = unicodedata.normalize("NFC", r.company).strip().lower()
        spellings[key].add(r.company)
        rows[key] += 1
    expected = {k: (len(s), rows[k]) for k, s in spellings.items() if len(s) >= 2}
    got = {r.name_key: (r.spellings, r.rows) for r in q.company_name_variants(spark, tables_dir).collect()}
    assert got == expected


def test_entities_match_union_find(spark, data_root):
    tables_dir = f"{data_root}/odd"
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for r in q.read_table(spark, tables_dir, "raw_filings").select("company", "cik").collect():
        if r.company is None or r.cik is None or not r.cik.isdigit():
            continue
        cik = r.cik.rjust(10, "0")
        parent.setdefault(cik, cik)
        by_key[unicodedata.normalize("NFC", r.company).strip().lower()].add(cik)
    for members in by_key.values():
        first, *rest = sorted(members)
        for other in rest:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for cik in parent:
        comps[find(cik)].append(cik)
    expected = {c: (min(m), len(m)) for m in comps.values() for c in m}
    got = {r.cik: (r.entity_id, r.entity_size) for r in q.resolve_company_entities(spark, tables_dir).collect()}
    assert got == expected


def test_scan_new_objects_skips_ledger_versions(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    ledger = q.read_table(spark, tables_dir, "scan_ledger").collect()
    seen = {(r.file_path, r.file_size, r.file_modification_time) for r in ledger}
    raw = q.read_raw_filings(spark, tables_dir).collect()
    new_paths = {r.file_meta.file_path for r in raw
                 if (r.file_meta.file_path, r.file_meta.file_size, r.file_meta.file_modification_time) not in seen}
    all_findings = {r.file_path: r.hits for r in q.scan_raw_sensitive(spark, tables_dir).collect()}
    got = {r.file_path: r.hits for r in q.scan_new_objects(spark, tables_dir).collect()}
    assert got == {p: h for p, h in all_findings.items() if p in new_paths}
