"""Randomised ingest inputs against a plain-Python statement of the rules.

Every registry row, document and page below is generated and made up for the
test; the generator plants unequal arrays, null elements, near-miss forms,
bad dates, shared accession numbers and corrupt or missing files.
"""

from __future__ import annotations

import datetime
import json
import random
import re

import pytest

from zonelake.operators import ingest

FORMS = ["10-K", "10-K", "10-K", "10-k", " 10-K", "10-K/A", "10-Q", "8-K", None]
DATES = ["2024-02-05", "2023-03-01", "2019-2-5", "2019-02-30", "", "0000-01-01", "+12024-02-05",
         "2024-02-05 10:00", "20190205", "2020-12-31", "1999-1-1", None]
LOOSE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def loose_date(text):
    if text is None or not LOOSE.match(text) or text[:4] == "0000":
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def make_block(rng, shared):
    n = rng.randint(0, 14)
    forms = [rng.choice(FORMS) for _ in range(n)]
    dates = [rng.choice(DATES) for _ in range(n)]
    accs = [rng.choice(shared) if rng.random() < 0.3 else rng.choice(["", "123", f"0000000{rng.randint(0, 99):03d}-2{rng.randint(0, 4)}-{rng.randint(0, 999999):06d}"]) for _ in range(n)]
    docs = [rng.choice(["a.htm", "", None]) for _ in range(n)]
    block = {"form": forms, "filingDate": dates[: rng.randint(0, n)] if rng.random() < 0.3 else dates,
             "accessionNumber": accs[: rng.randint(0, n)] if rng.random() < 0.2 else accs}
    if rng.random() < 0.8:
        block["primaryDocument"] = docs
    return block


def generate(seed):
    rng = random.Random(seed)
    shared = [f"0000000{i:03d}-24-{i:06d}" for i in range(6)]
    registry, roots, pages = [], [], []
    for rank in range(30):
        cik = f"{rank + 1:010d}"
        registry.append((rank, f"Company {rank}", cik))
        kind = rng.random()
        name = f"CIK{cik}.json"
        if kind < 0.05:
            continue
        if kind < 0.12:
            roots.append((name, rng.choice(["", "[]", '{"filings":', '{"filings":5}', "{}", '{"filings":null}'])))
            continue
        files = []
        for p in range(rng.randint(0, 3)):
            page = f"CIK{cik}-submissions-{p:03d}.json"
            files.append({"name": page} if rng.random() < 0.9 else {})
            roll = rng.random()
            if roll < 0.7:
                pages.append((page, json.dumps(make_block(rng, shared))))
            elif roll < 0.8:
                pages.append((page, '{"form": ['))
        roots.append((name, json.dumps({"name": f"Company {rank}", "filings": {"recent": make_block(rng, shared), "files": files}})))
    pages.append(("CIK9999999999-submissions-001.json", json.dumps(make_block(rng, shared))))
    return registry, roots, pages


def expected(registry, roots, pages):
    root_text = dict(roots)
    page_text = dict(pages)

    def obj(text):
        try:
            value = json.loads(text)
        except (ValueError, TypeError):
            return None
        return value if isinstance(value, dict) else None

    def entries(block):
        if not isinstance(block, dict) or not isinstance(block.get("form"), list):
            return []
        out = []
        for i, form in enumerate(block["form"]):
            def at(key):
                arr = block.get(key)
                if isinstance(arr, list) and i < len(arr) and arr[i] is not None:
                    return arr[i]
                return ""
            out.append((i, form, at("filingDate"), at("accessionNumber"), at("primaryDocument")))
        return out

    rows = []
    for rank, company, cik in registry:
        doc = obj(root_text.get(f"CIK{cik}.json"))
        if doc is None or not (doc.get("filings") is None or isinstance(doc.get("filings"), dict)):
            continue
        filings = doc.get("filings") or {}
        rows += [(rank, company, cik, 0) + e for e in entries(filings.get("recent"))]
        for k, item in enumerate(filings.get("files") or [], start=1):
            name = item.get("name") if isinstance(item, dict) else None
            page = obj(page_text.get(name)) if name is not None else None
            if page is not None:
                rows += [(rank, company, cik, k) + e for e in entries(page)]
    capped = {}
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[4])):
        if r[5] == "10-K" and len(capped.setdefault(r[0], [])) < 10:
            capped[r[0]].append(r)
    summary = {rank: [0, 0, 0, 0] for rank, _, _ in registry}
    valid = []
    for rank, items in capped.items():
        for r in items:
            summary[rank][0] += 1
            _, company, cik, _, _, form, date, acc, _ = r
            empty = any(v in ("", None) for v in (company, cik, form, date, acc))
            if empty or loose_date(date) is None or "-" not in acc:
                summary[rank][1] += 1
            else:
                valid.append(r)
    landed, seen = [], set()
    for r in sorted(valid, key=lambda r: (r[0], r[3], r[4])):
        if r[7] in seen:
            summary[r[0]][2] += 1
            continue
        seen.add(r[7])
        summary[r[0]][3] += 1
        d = loose_date(r[6])
        landed.append((r[1], r[2], "10-K", d.isoformat(), r[7], r[8] or None, r[6][:4], f"{d.year:04d}", f"{d.month:02d}"))
    return sorted(landed), {k: tuple(v) for k, v in summary.items()}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_ingest_matches_plain_python(spark, seed):
    registry_rows, roots, pages = generate(seed)
    registry = spark.createDataFrame(registry_rows, "company_rank bigint, company string, cik string")
    submissions = spark.createDataFrame(roots, "file_name string, text string")
    history = spark.createDataFrame(pages, "file_name string, text string")
    classified = ingest.classify_entries(
        ingest.validate_filings(ingest.cap_per_company(ingest.unnest_entries(registry, submissions, history)))
    )
    landed = sorted(tuple(r) for r in ingest.landing_rows(classified).collect())
    summary = {
        r.company_rank: (r.fetched, r.rejected, r.duplicates, r.saved)
        for r in ingest.ingest_summary(registry, classified).collect()
    }
    want_landed, want_summary = expected(registry_rows, roots, pages)
    totals = [sum(v[i] for v in want_summary.values()) for i in range(4)]
    assert all(t > 0 for t in totals), "the generated input should fetch, reject, drop and save entries"
    assert landed == want_landed
    assert summary == want_summary


@pytest.mark.parametrize("seed", [5, 6])
def test_streamed_ingest_matches_plain_python(spark, seed):
    import os
    import shutil
    import tempfile

    from zonelake.sources import zones
    from zonelake.streaming import jobs as streaming

    registry_rows, roots, pages = generate(seed)
    rng = random.Random(seed)
    work = tempfile.mkdtemp(prefix="zl-random-stream-")
    files = [("subs", r) for r in roots] + [("pages", p) for p in pages]
    rng.shuffle(files)
    chunks = [files[i::4] for i in range(4)]
    for n, chunk in enumerate(chunks):
        for kind in ("subs", "pages"):
            rows = [row for k, row in chunk if k == kind]
            if rows:
                spark.createDataFrame(rows, "file_name string, text string").coalesce(1).write.parquet(
                    f"{work}/src_{kind}/c{n}"
                )
    for kind in ("subs", "pages"):
        os.makedirs(f"{work}/{kind}", exist_ok=True)
    registry = spark.createDataFrame(registry_rows, "company_rank bigint, company string, cik string")
    reader = spark.readStream.schema("file_name string, text string").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    )
    for run in [range(0, 2), range(2, 4)]:
        for n in run:
            for kind in ("subs", "pages"):
                if os.path.exists(f"{work}/src_{kind}/c{n}"):
                    shutil.copytree(f"{work}/src_{kind}/c{n}", f"{work}/{kind}/c{n}")
        streaming.start_ingest_stream(
            spark, reader.parquet(f"{work}/subs"), reader.parquet(f"{work}/pages"), registry, f"{work}/lake",
            f"{work}/ckpt",
        ).awaitTermination()
    landed = sorted(tuple(r) for r in zones.scan_raw(spark, f"{work}/lake/raw").collect())
    want_landed, _ = expected(registry_rows, roots, pages)
    assert landed == want_landed
