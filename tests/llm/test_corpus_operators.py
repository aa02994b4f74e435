"""Corpus operators against plain-Python statements of their results, on stored tables and small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zonelake.llm import queries as q
from zonelake.llm.line_runs import LineRuns, drop_common_lines
from zonelake.llm.near_duplicates import near_duplicates
from zonelake.llm.packing import cutting_patterns, pack_pieces
from zonelake.llm.sharding import communication_matrix, shuffle_into_shards
from zonelake.llm.storage import stored
from zonelake.llm.token_files import BLOCK_IDS, pack_planes, read_token_files, unpack_planes, write_token_files
from zonelake.llm.vector_search import paired_blocks, top_products

#: Made up for these tests: nulls, empty and white texts, repeats, odd spaces, long words and text outside ASCII.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "a  b", "a   b c", " a\n \n b ", "Same text here\nSame text here", "Same text here\nSame text here",
    "x" * 5000, "ÀÉ ß  　z", "tab\t\tthen  \r\n", "end  ", "it's we'll <|endoftext|> 123 $$$!!!", "\0 nul \0", "日本語のテキスト です", "🙂 🙂🙂",
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def odd_documents(spark):
    rows = [(i, t, None, "clash") for i, t in enumerate(ODD_TEXTS)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string"), "odd")


def no_documents(spark):
    return stored(spark.createDataFrame([], "doc_id long, text string, lang string, n_lines string"), "none")


def words_of(text):
    table = str.maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    return [w.translate(table) for w in text.split(" ") if w]


def shingle_set(text, size):
    own = words_of(text)
    return {tuple(own[i : i + size]) for i in range(max(len(own) - size + 1, 1))} if own else set()


def brute_components(texts, size, percent):
    sets = {k: shingle_set(t, size) for k, t in texts.items()}
    holders, root = defaultdict(list), {k: k for k in texts}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for k, own in sets.items():
        shared = Counter(o for s in own for o in holders[s])
        for o, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[o]) - n):
                a, b = sorted((find(k), find(o)))
                root[b] = a
        for s in own:
            holders[s].append(k)
    return {k: (len(sets[k]), find(k)) for k in texts}


def test_near_duplicates_match_brute_force(spark, tables, texts):
    rows = q.group_near_duplicates(spark, tables).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_components(texts, 3, 85)
    assert len(rows) == len(texts) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_of_odd_rows_and_a_large_group(spark):
    rows = near_duplicates(odd_documents(spark)).collect()
    assert {r["key"]: r["component_id"] for r in rows} == {k: c for k, (_, c) in brute_components(dict(enumerate(ODD_TEXTS)), 5, 80).items()}
    assert near_duplicates(no_documents(spark)).count() == 0
    # Made-up copies of one text with a few words changed each, some of them too many.
    draw = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    group = {}
    for i in range(400):
        own = list(base)
        for at in draw.integers(0, 120, draw.integers(0, 6)):
            own[at] = f"n{draw.integers(50)}"
        group[i] = " ".join(own)
    found = near_duplicates(spark.createDataFrame(list(group.items()), "doc_id long, text string"), 3, 85).collect()
    assert {r["key"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(group, 3, 85)


def brute_lines(texts, least):
    strip, docs = " \t\n\x0b\x0c\r", Counter()
    lower = str.maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    keys = {k: [x.strip(strip).translate(lower) for x in (t or "").split("\n")] for k, t in texts.items()}
    for own in keys.values():
        docs.update(set(own))
    out = {}
    for k, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x, y in zip(lines, keys[k], strict=True) if not y or docs[y] < least]
        out[k] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_common_lines_match_brute_force(spark, tables, texts):
    rows = q.drop_repeated_lines(spark, tables).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows} == brute_lines(texts, 10)


def test_line_runs_merge_levels_and_odd_rows(spark):
    docs, runs = odd_documents(spark), LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(docs.where(F.col("doc_id") % 5 == i))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    rows = drop_common_lines(docs.withColumn("row_a", F.lit("clash")), runs, 2).collect()
    expected = brute_lines(dict(enumerate(ODD_TEXTS)), 2)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], hashlib.sha256(r["text"].encode()).hexdigest()) for r in rows} == expected
    assert {r["row_a"] for r in rows} == {"clash"}
    assert drop_common_lines(no_documents(spark), LineRuns(spark), 2).count() == 0


def encoded(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(q.tokenizer_file(name))
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_exact_ids(spark, tables, texts):
    rows = sorted(q.write_document_tokens(spark, tables).collect())
    ids, start = encoded("byte_bpe_50k.json", texts), 0
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for r in rows:
        own = ids[r["doc_id"]] + [2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), checksum(own))
        start += len(own)


def test_token_files_of_odd_rows(spark, tmp_path):
    ids = encoded("byte_bpe_50k.json", dict(enumerate(ODD_TEXTS)))
    write_token_files(odd_documents(spark), str(tmp_path / "odd"), q.tokenizer_file("byte_bpe_50k.json"), 2)
    rows = read_token_files(spark, str(tmp_path / "odd")).collect()
    assert {r["key"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows} == {k: [*v, 2] for k, v in ids.items()}
    write_token_files(no_documents(spark), str(tmp_path / "none"), q.tokenizer_file("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", [0, 1, BLOCK_IDS, 2 * BLOCK_IDS + 3])
def test_planes_round_trip(size):
    ids = np.random.default_rng(1).integers(0, 1 << 32, size, np.uint64).astype("<u4")
    assert (unpack_planes(*pack_planes(ids)) == ids).all()


def check_packing(rows, ids, room):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for k, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids[k])
            assert r["ids_crc32"] == checksum(ids[k][at : at + r["length"]])
            at += r["length"]
        assert at == len(ids[k])
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= room
    return sum(map(len, ids.values())) / len(sequences) / room


def test_packing_keeps_every_id(spark, tables, texts):
    ids = {k: [*v, 1] for k, v in encoded("word_bpe_49k.json", texts).items()}
    assert check_packing(q.pack_all_documents(spark, tables).collect(), ids, 2048) > 0.95


def test_packing_of_odd_rows(spark):
    ids = {k: [*v, 1] for k, v in encoded("word_bpe_49k.json", dict(enumerate(ODD_TEXTS))).items()}
    check_packing(q.packed_documents(odd_documents(spark)).collect(), ids, 2048)
    assert q.packed_documents(no_documents(spark)).count() == 0
    same = stored(spark.createDataFrame([(7, "x")] * 9, "length long, sequence_id string"), "same")
    assert sorted(Counter(r["sequence_id"] for r in pack_pieces(same, 16).collect()).values()) == [1, 2, 2, 2, 2]


def test_patterns_meet_demand_near_the_bound():
    draw = np.random.default_rng(3)
    demand = {s: int(draw.integers(0, 3000)) for s in range(1, 65)}
    plan, made = cutting_patterns(demand, 64), Counter()
    for times, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        for s, n in pattern.items():
            made[s] += times * n
    assert made == Counter({s: n for s, n in demand.items() if n})
    # Best fit, longest piece first, is a good plan; the linear program's is at least as good.
    free = Counter()
    for s in sorted(demand, reverse=True):
        for _ in range(demand[s]):
            room = next((r for r in range(s, 65) if free[r]), 64)
            free[room] -= room < 64 or free[64] > 0
            free[room - s] += 1
    assert sum(times for times, _ in plan) <= sum(free.values()) * 1.001


def test_shards_are_exact_and_uniform(spark, tables, texts):
    rows = q.shard_documents(spark, tables).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(slots) == set(range(40)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_sharding_of_odd_rows_and_the_matrix(spark):
    rows = shuffle_into_shards(odd_documents(spark), 3).collect()
    assert sorted(Counter(r["shard"] for r in rows).values()) == [6, 6, 6] and len(rows) == len(ODD_TEXTS)
    assert shuffle_into_shards(no_documents(spark), 3).count() == 0
    draws = [communication_matrix({0: 30, 1: 10, 2: 20}, 4, seed) for seed in range(400)]
    assert all(x[0][-1] == 30 and x[1][-1] == 10 and x[2][-1] == 20 for x in draws)
    assert abs(np.mean([x[0][0] for x in draws]) - 7.5) < 0.3


def test_vector_search_matches_brute_force(spark, tables):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    rows = {k: np.floor(256 * np.array(v, float)) for k, v in rows.items() if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = defaultdict(list)
    for r in sorted(q.search_similar_vectors(spark, tables).collect()):
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    asked = [k for k in rows if k % 50 == 0]
    assert set(found) == set(asked)
    for k in asked:
        best = sorted((-int(rows[k] @ v), o) for o, v in rows.items() if o != k and len(v) == len(rows[k]))[:5]
        assert found[k] == [(i + 1, o, -s) for i, (s, o) in enumerate(best)]


def test_vector_search_of_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0]), (None, [1.0, 1.0]), (7, []), (8, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_products(df.where("vec_id = 0"), df, 2).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 65536), (0, 2, 2, 65536)]
    assert top_products(df.where("vec_id = 99"), df, 2).count() == 0


def test_vector_blocks_meet_once_and_in_many_tasks(spark):
    queries, rows = (spark.range(n).selectExpr("if(id < 0, 1, 2) as dims", "cast(cast(id as string) as binary) as ids", "x'00' as vectors") for n in (3, 40))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        met = paired_blocks(queries, rows).select("ids", "q_ids", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(met) == len({(bytes(r.ids), bytes(r.q_ids)) for r in met}) == 120
    shares = Counter(r.task for r in met)
    assert len(shares) >= 5 and max(shares.values()) <= 60


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together_and_remembered(monkeypatch, name):
    from zonelake.llm.encoding import TextEncoder

    encoder, sent = TextEncoder(q.tokenizer_file(name)), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: sent.extend(texts) or whole(texts))
    # Made-up words, half of them with a line feed inside.
    words = [f"w{i}x" if i % 2 else f"w{i}.\nNext{i}é" for i in range(2000)]
    text = "first " + " ".join(words)
    expected = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
    assert encoder.encode(pa.array([text, None])) == [expected, b""]
    assert len(sent) < 50
    sent.clear()
    assert encoder.encode(pa.array([text])) == [expected] and sent == ["first"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_are_not_encoded_again_beside_other_punctuation(monkeypatch, name):
    from zonelake.llm.encoding import TextEncoder

    encoder, learnt = TextEncoder(q.tokenizer_file(name)), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: learnt.extend(pieces) or learn(pieces))
    encoder.encode(pa.array(["So we met, Straße. Then;\nThen"]))
    assert learnt
    learnt.clear()
    text = "So Straße, we. met; we,\nThen Straße; met."
    expected = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
    assert encoder.encode(pa.array([text])) == [expected] and learnt == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_of_odd_characters_are_encoded_as_the_tokenizer_does(name):
    from zonelake.llm.encoding import TextEncoder

    encoder, draw = TextEncoder(q.tokenizer_file(name)), random.Random(7)
    # Made-up texts: white space of every kind, letters that change when normalised, contractions and an added token.
    parts = [*"ab1.,#'$ \n\t\r\x1c\x00\x85\xa0\u2003\u3000", *"éßİðėЖσΣ中한½×÷’“\u0301\u0307", " ", "  ", "'s", "'LL", "Word", " word", "23", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(5000)]
    expected = [np.array(encoder.tokenizer.encode(x, add_special_tokens=False).ids, np.uint32).tobytes() for x in texts]
    assert encoder.encode(pa.array(texts).slice(3)) == expected[3:]
