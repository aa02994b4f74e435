"""Named corpus jobs over the stored tables, each a function of ``(spark, tables_dir)``.

Tokenizer and vocabulary files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.contamination import contaminated_passages
from zonelake.llm.jaccard_join import jaccard_components
from zonelake.llm.language import identify_languages, learn_languages
from zonelake.llm.licenses import scan_licenses
from zonelake.llm.line_runs import LineRuns, arrival_batches, drop_common_lines
from zonelake.llm.near_duplicates import near_duplicates
from zonelake.llm.packing import pack_pieces, tokenised_pieces
from zonelake.llm.quality import document_statistics, fit_discriminant, quality_score
from zonelake.llm.sharding import shuffle_into_shards
from zonelake.llm.storage import stored
from zonelake.llm.token_files import read_token_files, write_token_files
from zonelake.llm.vector_search import top_products
from zonelake.session import run_dir
from zonelake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
COMMON_LINE_DOCS = 10


def tokenizer_file(name: str) -> str:
    """Path of a file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def find_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts found in each document."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("key", "doc_id")


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's likeliest language, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out()), tokenizer_file("piece_bpe_32k.model"))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token files."""
    path = run_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = read_token_files(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 hundredths of their three-word shingles."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    found = contaminated_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("key", "doc_id")


def without_common_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines that ten or more of the given documents hold; documents join the runs in three batches."""
    runs = LineRuns(docs.sparkSession)
    for batch in arrival_batches(docs, 3):
        runs.add(batch)
    return drop_common_lines(docs, runs, COMMON_LINE_DOCS)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of each document's text without lines that many documents share."""
    found = without_common_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of good quality, learnt from labelled documents that are not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    statistics = document_statistics(F.col("text"))
    rows = stored(docs.select("doc_id", *(v.cast("double").alias(k) for k, v in statistics.items())), "statistics")
    labelled = rows.where(~held_out()).join(labels.select("doc_id", "quality"), "doc_id")
    model = fit_discriminant(labelled, list(statistics), "quality")
    scored = rows.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def search_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the largest inner products for every fiftieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings")
    return top_products(rows.where("vec_id % 50 = 0"), rows, 5)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document after a uniform shuffle into 40 shards of equal row counts."""
    found = shuffle_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 40)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return found.select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of the given documents with their sequences of up to 2,048 tokens, and a checksum of their ids."""
    pieces = tokenised_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, room=SEQUENCE_TOKENS)
    # The ids stay in the stored pieces; only what places them is shuffled.
    placed = pack_pieces(pieces.select("key", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), SEQUENCE_TOKENS)
    return placed.withColumnRenamed("key", "doc_id")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents."""
    return packed_documents(read_table(spark, tables_dir, "documents"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80 hundredths of their five-word shingles."""
    return jaccard_components(read_table(spark, tables_dir, "documents"), shingle_words=5, percent=80).withColumnRenamed("key", "doc_id")
