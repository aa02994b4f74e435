"""Language, quality, licence and contamination operators: held-out accuracy and small made-up cases."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from zonelake.llm import queries as q
from zonelake.llm.contamination import align, contaminated_passages
from zonelake.llm.language import _forward, _long_word_chance, _pieces_of, identify_languages, learn_languages
from zonelake.llm.license_texts import LICENSE_TEXTS, full_license_texts
from zonelake.llm.licenses import find_licenses, scan_licenses, template_bigrams
from zonelake.llm.near_duplicates import registers, ruled_out
from zonelake.llm.quality import fit_discriminant, quality_score
from zonelake.llm.text_arrays import Words


def test_languages_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text")
    rows = q.predict_document_languages(spark, tables).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 150 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    # Made-up training texts in two languages.
    rows = [("en", "the house and the garden with the tree"), ("de", "das haus und der garten mit dem baum"), (None, "ignored")]
    vocabulary = q.tokenizer_file("piece_bpe_32k.model")
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"), vocabulary)
    asked = [(None,), ("",), ("123 !?",), ("the tree",), ("der baum",), ("the" * 50_000,), ("日本",)]
    found = identify_languages(spark.createDataFrame(asked, "text string").selectExpr("text", "'clash' as score"), model).collect()
    assert [r["lang_pred"] for r in found[:6]] == ["und", "und", "und", "en", "de", "en"]
    assert found[6]["lang_pred"] in ("en", "de") and [r["score"] for r in found[:3]] == [0, 0, 0]
    assert identify_languages(spark.createDataFrame([], "text string"), model).count() == 0
    for rows in ([], [(None, "a")]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        found = identify_languages(docs, learn_languages(docs, vocabulary)).collect()
        assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0)] * len(rows)


def test_long_words_sum_all_segmentations_and_never_vanish(spark):
    vocabulary = q.tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([("en", "banana bandana and the"), ("de", "das band und an der")], "lang string, text string")
    model = learn_languages(docs, vocabulary)
    pieces = _pieces_of(vocabulary)
    for word in ("a", "▁bandana", "▁" + "bananadas" * 3):
        chars = np.array([word], f"U{len(word)}").view(np.uint32).reshape(1, -1)
        whole = np.log(_forward(list(pieces.in_words(chars)), len(word), 1, model.table)[-1, 0])
        np.testing.assert_allclose(_long_word_chance(pieces, word, model.table), whole)
    # A word longer than what is looked up at a time: its probability follows from the plain recurrence with exact logarithms.
    word = "▁" + "bandanaxщ水" * 500
    chances, known = np.vstack([model.table, np.zeros(2)]), pieces.before(np.array([word], f"U{len(word)}").view(np.uint32).astype(np.uint64))
    logs = [np.zeros(2)]
    for end in range(1, len(word) + 1):
        with np.errstate(divide="ignore"):
            logs.append(np.logaddexp.reduce([logs[end - n] + np.log(chances[known[end - 1, n - 1]]) for n in range(1, min(12, end) + 1)]))
    np.testing.assert_allclose(_long_word_chance(pieces, word, model.table), logs[-1])
    asked = spark.createDataFrame([("水的沸点在海平面上是多少摄氏度" * 40,), ("щ" * 40,)], "text string")
    assert all(r["lang_pred"] in ("en", "de") and 0 < r["score"] <= 1 for r in identify_languages(asked, model).collect())


def test_a_filter_on_the_language_labels_each_text_once(spark, capsys):
    model = learn_languages(spark.createDataFrame([("en", "the tree")], "lang string, text string"), q.tokenizer_file("piece_bpe_32k.model"))
    found = identify_languages(spark.createDataFrame([("the tree",)], "text string"), model)
    found.where("lang_pred <> 'und' and score > 0.5").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_a_word_counts_all_its_segmentations(spark):
    model = learn_languages(spark.createDataFrame([("en", "banana bandana"), ("xx", "an ban")], "lang string, text string"), q.tokenizer_file("piece_bpe_32k.model"))
    from sentencepiece import SentencePieceProcessor

    from zonelake.llm.language import _blocks

    pieces, vocabulary = _pieces_of(model.model_file), SentencePieceProcessor(model_file=model.model_file)
    known = {pieces._hash(vocabulary.id_to_piece(i)): vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())}
    chance = {known[int(h)]: model.table[i] for i, h in enumerate(pieces.hashes)}

    def total(word):
        return np.ones(2) if not word else sum(chance[word[:i]] * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in chance)

    (chars, _), = _blocks(["banana"])
    np.testing.assert_allclose(_forward(list(pieces.in_words(chars)), 7, 1, model.table)[-1, 0], total("▁banana"))


def test_quality_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = q.score_document_quality(spark, tables).join(labels, "doc_id").where("held_out and quality is not null").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    ahead = np.mean([np.mean([g > b for b in bad]) + np.mean([g == b for b in bad]) / 2 for g in good])
    assert len(rows) > 500 and ahead > 0.9
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_discriminant_of_few_or_no_labels(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 1), (2.0, 2.0, 1), (9.0, 2.0, 0), (5.0, 5.0, None), (5.0, 5.0, 7)], "a double, b double, y int")
    scores = [r[0] for r in rows.select(quality_score(fit_discriminant(rows, ["a", "b"], "y"))).collect()]
    assert scores[0] > 0.5 > scores[2] and all(0 <= x <= 1 for x in scores)
    assert {r[0] for r in rows.select(quality_score(fit_discriminant(rows.where("y is null"), ["a", "b"], "y"))).collect()} == {0.5}


def test_every_license_text_is_found_inside_other_text():
    known = template_bigrams(LICENSE_TEXTS)
    before, after = "some words of the code and the people " * 9, " of the end in the text" * 9
    texts = [f"{before}\n{text.upper()}\n{after}" for _, text in LICENSE_TEXTS]
    found = find_licenses(pa.array(texts), known, 0.8)
    assert [x[0].license_id for x in found] == [name for name, _ in LICENSE_TEXTS]
    assert all(x[0].score > 0.99 for x in found) and all(len(x) == 1 for x in found)


def test_related_licenses_get_their_own_names():
    known = template_bigrams(LICENSE_TEXTS + full_license_texts())
    notice = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [
        ("AGPL-3.0-or-later", "This program " + notice.format("Affero General", "3")),
        ("LGPL-2.1-or-later", "This library " + notice.format("Lesser General", "2.1")),
        ("GPL-3.0-or-later", "This file " + notice.format("General", "3")),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
        *LICENSE_TEXTS,
        *full_license_texts(),
    ]
    found = find_licenses(pa.array([f"Some words before. {text} Some words after." for _, text in texts]), known, 0.8)
    assert [x[0].license_id if x else None for x in found] == [name for name, _ in texts]


def test_a_passage_before_a_better_one_is_found():
    text = "This work is licensed under a Creative Commons Attribution 4.0 International License."
    edited = text.replace("work", "book")
    for texts in ([edited, text], [text, edited], [edited, text, edited]):
        found = find_licenses(pa.array([" ".join(texts)]), template_bigrams([("CC-BY-4.0", text)]), 0.8)[0]
        assert len(found) == len(texts) and found[0].score == 1


def test_license_scores_match_brute_force():
    words = "released under the mit license now under the old license released by the mit".split()
    draw, known = np.random.default_rng(2), template_bigrams([("MIT", "Released under the MIT License.")])
    bigrams = {("released", "under"), ("under", "the"), ("the", "mit"), ("mit", "license")}
    for _ in range(300):
        own = [words[i] for i in draw.integers(0, len(words), 14)]
        pairs = list(zip(own, own[1:], strict=False))
        # A passage of this template has at most nine bigrams to reach 0.6.
        spans = [pairs[i:j] for i in range(13) for j in range(i + 1, min(i + 9, 13) + 1)]
        best = max(2 * len(bigrams & set(x)) / (4 + len(bigrams & set(x)) + sum(b not in bigrams for b in x)) for x in spans)
        found = find_licenses(pa.array([" ".join(own)]), known, 0.6)[0]
        assert (max(x.score for x in found) if found else 0) == pytest.approx(best if best >= 0.6 else 0)


def test_licenses_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "word"), (4, "Released under the MIT License."), (4, "Released under the MIT License."), (None, "Licensed under CC BY 4.0.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score")).collect()
    assert [(r["key"], r["license_id"]) for r in found] == [(1, None), (2, None), (3, None), (4, "MIT"), (4, "MIT"), (None, "CC-BY-4.0")]


def plain_alignment(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1))
    for i in range(len(a)):
        for j in range(len(b)):
            fit = table[i, j] + (1.0 if a[i] == b[j] else -0.5)
            table[i + 1, j + 1] = max(0, fit, table[i, j + 1] - 0.5, table[i + 1, j] - 0.5)
    return table.max()


def test_alignment_matches_the_plain_recurrence():
    draw = np.random.default_rng(4)
    left = [draw.integers(2, 8, draw.integers(1, 30)).astype(np.uint64) for _ in range(60)]
    right = [draw.integers(2, 8, draw.integers(1, 20)).astype(np.uint64) for _ in range(60)]
    assert align(left, right)[0].tolist() == [plain_alignment(a, b) for a, b in zip(left, right, strict=True)]


def test_edited_benchmark_items_are_found(spark):
    # Made-up items and documents; every ninth word of the edited copy is another.
    item = [f"word{i}" for i in range(40)]
    edited = ["other" if i % 9 == 5 else w for i, w in enumerate(item)]
    filler = [f"text{i % 17}" for i in range(300)]
    docs = [(1, " ".join(filler + item + filler)), (2, " ".join(filler + edited).upper()), (3, " ".join(filler)), (4, None), (5, ""), (6, " ".join(item[:8] + filler)), (None, " ".join(item)), (1, " ".join(filler + item + filler))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))], "item_id long, text string")
    found = contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["key"], r["item_id"]): r["end_word"] for r in found} == {(1, 7): 340, (2, 7): 340}
    assert len(found) == 2 and contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), items.where("item_id = 0")).count() == 0


def test_registers_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(6)
    shared, left, right = (draw.integers(0, 1 << 52, n, np.uint64) for n in (850, 75, 75))
    sets = [np.concatenate([shared, left]), np.concatenate([shared, right]), draw.integers(0, 1 << 52, 900, np.uint64)]
    found = registers(Words(np.concatenate(sets), np.cumsum([0, *map(len, sets)])), 1200)
    assert abs((found[0] == found[1]).mean() - 0.85) < 0.04 and (found[0] == found[2]).mean() < 0.06
    assert ruled_out(found[0], 925, found[1:], np.array([925, 900]), 0.85).tolist() == [False, True]


def test_contamination_by_unspaced_and_short_items(spark):
    # Made-up benchmark items and documents.
    items = [(1, "水的沸点在海平面上是多少摄氏度？"), (2, "日本で一番高い山は何ですか"), (3, "เมืองหลวงของประเทศไทยคืออะไร"), (4, "Name seven rivers!"), (5, "最高峰"), (6, "...")]
    docs = [
        (1, "昨天老师问：水的沸点在海平面上是多少摄氏度？没有人回答。"),
        (2, "昨天老师问，水的沸点在平原上是多少摄氏度。"),
        (3, "質問です。日本で一番高い山は、何ですか。"),
        (4, "ครูถามว่าเมืองหลวงของประเทศไทยคืออะไรเมื่อวานนี้"),
        (5, "First, name seven\nrivers. Again: name seven rivers, please."),
        (6, "Name seven long rivers; rivers seven name."),
        (7, "世界最高峰在哪里"),
        (8, "今天天气很好，我们去公园散步。..."),
        (None, "name seven rivers"),
    ]
    found = contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["key"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (7, 5)} and len(found) == 6
    best = {r["key"]: (r["score"], r["end_word"]) for r in found}
    assert best[1] == (1, 20) and best[5] == (1, 8) and best[7] == (1, 5) and 0.5 < best[2][0] < 1
