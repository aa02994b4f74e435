"""The corpus pipeline from documents to packed sequences, with planted rows that its stages must remove."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_shared_lines, keep_one_of_each_group
from zonelake.llm.storage import stored
from zonelake.llm.text_groups import similar_texts


def test_stages_remove_planted_documents_and_pack_the_rest(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    first = docs.where("lang = 'en' and n_chars > 500").orderBy("doc_id").first()
    item = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    # Made up for the test: no text, a copy of a document, and a document that holds a benchmark item.
    empty, copy, leak = 10**9, 10**9 + 1, 10**9 + 2
    planted = [(empty, None), (copy, first["text"]), (leak, f"Here is what we were asked yesterday. {item} Nobody knew the answer.")]
    rows = spark.createDataFrame([{**first.asDict(), "doc_id": k, "text": t} for k, t in planted], docs.schema)
    found = docs.unionByName(rows)
    for name, stage in STAGES[:-1]:
        found = stored(stage(spark, found, tables), name)
        assert found.columns == docs.columns
    kept = {r["doc_id"] for r in found.select("doc_id").collect()}
    assert not kept & {empty, copy, leak}
    assert found.count() == len(kept) > docs.count() / 2
    pieces = STAGES[-1][1](spark, found, tables)
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r["doc_id"] for r in totals} == kept and all(r["packed"] == r["tokens"] for r in totals)


def test_one_whole_copy_of_a_repeated_document_stays(spark):
    # Made up for the test: a text with 30 exact copies, one with 30 near copies, and 12 different texts; all share a footer.
    footer = "All rights reserved by the town library"

    def text(name, lines=12):
        return "\n".join([*(" ".join(f"{name}{i}x{j}" for j in range(9)) for i in range(lines)), footer])

    rows = [(i, text("same")) for i in range(30)]
    rows += [(100 + i, text("near") + f"\nedited {i}") for i in range(30)]
    rows += [(200 + i, text(f"other{i}n")) for i in range(12)]
    docs = stored(spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long"), "copied")
    found = stored(drop_shared_lines(spark, docs, ""), "lines")
    kept = {r["doc_id"]: r["text"] for r in keep_one_of_each_group(spark, found, "").collect()}
    assert kept == {k: t.replace(f"\n{footer}", "") for k, t in rows if k in (0, 100) or k >= 200}


def test_missing_and_shared_ids_lose_no_text(spark):
    # Made up for the test: documents without an id, and different texts under one id.
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcde"}
    rows = [(None, "a"), (None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "d"), (3, "c"), (None, "e"), (9, "e")]
    docs = spark.createDataFrame([(k, texts[t], "en", "web", 1) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = keep_one_of_each_group(spark, stored(docs, "ids"), "").collect()
    assert {(r["doc_id"], r["text"][0]) for r in found} == {(None, "a"), (None, "b"), (3, "c"), (7, "d"), (9, "e")} and len(found) == 5


def test_stages_take_empty_tables_and_clashing_columns(spark, data_root):
    # Made up for the test: columns with the names that the stages add for themselves.
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 60")
    names = ["row", "lang_pred", "score", "n_lines", "n_dropped", "document", "component_id"]
    docs = stored(docs.select("*", *(F.concat(F.lit(f"{x} "), "doc_id").alias(x) for x in names)), "clashing")
    for _, stage in STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns and stage(spark, docs.limit(0), tables).count() == 0
        rows = found.collect()
        assert rows and all(r[x] == f"{x} {r['doc_id']}" for r in rows for x in names)


def test_the_line_stage_runs_without_python(spark, data_root, capsys):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    drop_shared_lines(spark, docs, "").explain()
    similar_texts(docs, "doc_id").explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and not any(x in plan for x in ("InArrow", "EvalPython", "InPandas"))
