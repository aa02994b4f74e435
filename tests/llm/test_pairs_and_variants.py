"""Operators on pairs of documents, words and vectors against plain-Python statements of their results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.test_corpus_operators import ODD_TEXTS, brute_components, no_documents, odd_documents, tables, texts
from zonelake.llm import jaccard_join
from zonelake.llm import queries as q
from zonelake.llm.hard_negatives import Anchors, BoxTree, hard_negatives, packing_order
from zonelake.llm.jaccard_join import BAND_BITS, COUNTERS, jaccard_components, largest_difference, signatures, size_bands, spare_segments
from zonelake.llm.links import linked_components
from zonelake.llm.spelling import long_words, spelling_variants
from zonelake.llm.text_arrays import Words


def brute_labels(links):
    label = {x: x for pair in links for x in pair}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("last_links", [0, 20, 10_000])
@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_linked_components(spark, shape, last_links):
    draw = np.random.default_rng(2)
    links = {"chain": [(i, i + 1) for i in range(60)], "star": [(200, i) for i in range(90)], "random": draw.integers(0, 120, (70, 2)).tolist()}[shape]
    links = [(int(a), int(b)) for a, b in links if a != b]
    df = spark.createDataFrame([*links, (5000, 5000), (None, 1)], "a long, b long")
    assert {r["node"]: r["component"] for r in linked_components(df, "a", "b", last_links).collect()} == brute_labels(links)


def test_similar_documents_match_brute_force(spark, tables, texts):
    rows = q.join_similar_documents(spark, tables).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_components(texts, 5, 80)


def test_similar_documents_of_odd_rows_and_large_groups(spark):
    expected = brute_components(dict(enumerate(ODD_TEXTS)), 5, 80)
    assert {r["key"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(odd_documents(spark)).collect()} == expected
    assert jaccard_components(no_documents(spark)).count() == 0
    # Made-up texts: edited copies of one text, some too different from the others, and short texts around a shared passage.
    draw, group = np.random.default_rng(7), {}
    base, passage = [f"w{i}" for i in range(150)], " ".join(f"p{i}" for i in range(30))
    for i in range(300):
        own = list(base)
        for at in draw.integers(0, 150, draw.integers(0, 9)):
            own[at] = f"n{draw.integers(50)}"
        group[i] = " ".join(own)
        group[1000 + i] = passage + "".join(f" s{draw.integers(9)}" for _ in range(draw.integers(0, 12)))
        group[2000 + i] = " ".join(f"t{draw.integers(3)}" for _ in range(draw.integers(1, 14)))
    found = jaccard_components(spark.createDataFrame(list(group.items()), "doc_id long, text string")).collect()
    assert {r["key"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(group, 5, 80)


def test_a_shared_key_names_one_document(spark):
    # Made-up texts: key 2 has a copy of text 1 and a near copy of text 3; one row has no key.
    one, three = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(1, one), (2, one), (2, three + " more"), (3, three), (None, three), (4, "alone")]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["key"], r["component_id"]) for r in found) == {(1, 1): 1, (2, 1): 2, (3, 1): 1, (None, None): 1, (4, 4): 1}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_a_signature(percent):
    draw = np.random.default_rng(percent)
    rarity = draw.integers(0, 256, COUNTERS).astype(np.uint8)
    for size in [*range(2, 40), 300, 5000]:
        whole = np.unique(draw.integers(0, 1 << 52, size, np.uint64))
        for _ in range(5):
            cut = draw.permutation(whole)
            gone, new = draw.integers(0, size // 4 + 1, 2)
            other = np.unique(np.concatenate([cut[gone:], draw.integers(0, 1 << 52, new, np.uint64)]))
            shared = len(np.intersect1d(whole, other))
            if 100 * shared >= percent * (len(whole) + len(other) - shared) and (len(whole) != len(other) or shared < len(whole)):
                at, found = signatures(Words(np.concatenate([whole, other]), np.array([0, len(whole), len(whole) + len(other)])), rarity, percent)
                both = set(found[at == 0].tolist()) & set(found[at == 1].tolist())
                bands, smaller = list(size_bands(size, percent)), min(len(whole), len(other))
                band = next(i for i, (low, high) in enumerate(bands) if low <= smaller <= high)
                most = largest_difference(bands[band][1], bands[band][1] * 100 // percent, percent)
                assert sum(x % (1 << BAND_BITS) == band for x in both) > spare_segments(most)


def test_only_texts_that_may_be_similar_are_compared(spark, monkeypatch):
    compared = []

    def recorded(name):
        work = getattr(jaccard_join, name)

        def run(found, *others):
            compared.append(found.count())
            return work(found, *others)

        monkeypatch.setattr(jaccard_join, name, run)

    recorded("confirmed_links")
    recorded("links_in_crowds")
    # Made-up texts: pairs, and one group of 50, that share a long passage but have too many words of their own to be similar.
    texts = {i: " ".join([f"p{i // 2}x{j}" for j in range(155)] + [f"o{i}x{j}" for j in range(45)]) for i in range(40)}
    texts |= {100 + i: " ".join([f"q{j}" for j in range(155)] + [f"o{100 + i}x{j}" for j in range(45)]) for i in range(50)}
    found = jaccard_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["key"]: r["component_id"] for r in found} == {i: i for i in texts}
    assert compared == [0, 0, 0]


def test_parity_marks_rule_out_no_similar_sets():
    draw, ruled_out = np.random.default_rng(5), 0
    for size in [1, 5, 60, 64, 65, 130, 1000, 5000]:
        whole = np.unique(draw.integers(0, 1 << 52, size, np.uint64))
        others = [np.unique(np.append(whole[gone:], draw.integers(0, 1 << 52, gone, np.uint64))) for gone in range(0, size, size // 20 + 1)]
        for other in others:
            sets = Words(np.append(whole, other), np.array([0, len(whole), len(whole) + len(other)]))
            near = jaccard_join.may_be_similar(jaccard_join.parity_marks(sets).to_pylist(), np.diff(sets.offsets), np.arange(2), 80)
            shared = len(np.intersect1d(whole, other))
            if 100 * shared >= 80 * (len(whole) + len(other) - shared):
                assert near.all()
            ruled_out += not near.any()
    assert ruled_out > 60


def brute_variants(words, least, repeats, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least and c >= repeats}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(own, key=lambda x: (-n[x], x)) for w, own in near.items() if own}
    form = {w: x for w, x in form.items() if n[x] >= ratio * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    # Made-up words of few letters, so that many are one edit apart, with repeated letters, accents and chains of forms.
    draw = np.random.default_rng(4)
    words = [None, "", "short"] * 5
    for _ in range(250):
        words += ["".join(draw.choice(list("abé"), draw.integers(5, 9)))] * int(2 ** draw.integers(0, 9))
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    for block in (4000, 10):
        monkeypatch.setattr("zonelake.llm.spelling.BLOCK_WORDS", block)
        rows = spelling_variants(df, least=6, ratio=2).collect()
        expected = brute_variants(words, 6, 2, 2)
        assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == expected
        assert len(rows) == len(expected) and any(v[1] not in (w, v[0]) for w, v in expected.items())
    assert spelling_variants(df.where("n = 2")).count() == 0


def test_long_words_keep_accents_as_they_are(spark):
    rows = long_words(odd_documents(spark).unionByName(spark.createDataFrame([(99, "Élan ÉCLATANTE x1 Straßen-BAHNEN ×÷abcdefg")], "doc_id long, text string"), allowMissingColumns=True), 7)
    assert sorted(r["word"] for r in rows.where("key = 99").collect()) == sorted(["Éclatante", "straßen", "×÷abcdefg"])
    assert long_words(no_documents(spark), 7).count() == 0


def brute_negatives(anchors, rows, positives, negatives):
    rows = [(k, np.floor(256 * np.array(v)), x) for k, v, x in rows]
    for a in anchors:
        vector, label = next((v, x) for k, v, x in rows if k == a)
        scored = sorted((-int(v @ vector), k, x == label) for k, v, x in rows if k != a and len(v) == len(vector))
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            hard = [(n, k) for n, k, same in scored if not same and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            yield from ((a, p, i, k, -s, -n) for i, (n, k) in enumerate(hard, 1))


def test_hard_negatives_match_brute_force(spark):
    # Made-up vectors with few different values, so that many scores are equal, and one vector on a third of all rows.
    draw = np.random.default_rng(11)
    rows = [(i, draw.integers(-2, 4, 5).tolist() if i % 3 else [2, 1, 0, 3, 1], f"l{draw.integers(3)}") for i in range(400)]
    odd = [(None, [1.0] * 5, "l1"), (900, None, "l1"), (901, [1.0, None, 1.0, 1.0, 1.0], "l1"), (902, [float("nan")] * 5, "l1"), (903, [1.0] * 5, None), (904, [], "l1"), (905, [1.0, 2.0], "l1")]
    df = spark.createDataFrame([(k, v and [None if x is None else float(x) for x in v], x, 0) for k, v, x in rows + odd], "vec_id long, embedding array<float>, label string, rank int")
    found = [tuple(r) for r in hard_negatives(df.where("vec_id % 20 = 0"), df, 4, 3).collect()]
    assert sorted(found) == sorted(brute_negatives(range(0, 400, 20), rows, 4, 3))
    assert hard_negatives(df.where("vec_id = -1"), df).count() == 0


def test_boxes_prune_without_losing_rows():
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 4)).round(1)
    order = packing_order(vectors)
    assert sorted(order) == list(range(3000))
    tree = BoxTree(order, np.zeros(3000, int), vectors[order])
    query = np.array([[1.0, -2.0, 0.5, 0.0]])
    intervals = [(least[0], most[0]) for least, most in tree.intervals(query)]
    scores = vectors @ query[0]
    for (least, most), size in zip(intervals, (64, 512, 4096), strict=True):
        for i in range(len(least)):
            own = scores[order[i * size : (i + 1) * size]]
            assert least[i] <= own.min() + 1e-9 and own.max() <= most[i] + 1e-9
    wanted = sorted((-s, i) for i, s in enumerate(scores) if s <= 2)[:7]
    assert [i for _, i in tree.best(-1, 0, query[0], intervals, True, -9.0, 2.0, 7)] == [i for _, i in wanted]


def test_hard_negatives_broadcast_no_vectors(spark, monkeypatch):
    from zonelake.llm import hard_negatives as module

    plans, stored = [], module.stored

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(module, "stored", recorded)
    df = spark.createDataFrame([(i, [float(i % 7), 1.0], i % 3) for i in range(60)], "vec_id long, embedding array<float>, label long")
    found = hard_negatives(df.where("vec_id % 20 = 0"), df)
    assert found.count() and len(plans) > 3
    assert not [x for x in [*plans, found._jdf.queryExecution().executedPlan().toString()] if "Broadcast" in x]


def test_anchors_carry_their_best_rows_from_tree_to_tree():
    draw = np.random.default_rng(5)
    vectors, labels, ids = draw.integers(-9, 9, (900, 4)).astype(float), draw.integers(0, 3, 900), np.arange(900)
    own, low, high = np.array([0, 0, 1, 2]), np.array([20.0, 5.0, -np.inf, 9.0]), np.array([60.0, 30.0, np.inf, 8.0])
    for same in (True, False):
        anchors = Anchors(ids[:3], labels[:3], vectors[:3], own, low, high, same, 4)
        for rows in np.array_split(ids, 5):
            anchors.meet(rows, labels[rows], vectors[rows])
        found = list(zip(*(x.tolist() for x in anchors.results()), strict=True))
        expected = []
        for window, a in enumerate(own.tolist()):
            scores = vectors @ vectors[a]
            fits = [i for i in ids.tolist() if i != a and (labels[i] == labels[a]) == same and low[window] <= scores[i] <= high[window]]
            expected += [(window, i, scores[i]) for i in sorted(fits, key=lambda i: (-scores[i], i))[:4]]
        assert found == expected
