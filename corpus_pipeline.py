"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is stored
and read again as the next stage's documents; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.contamination import contaminated_passages
from zonelake.llm.language import UNDETERMINED, identify_languages, learn_languages
from zonelake.llm.line_runs import common_among_texts, drop_common_lines, row_mark
from zonelake.llm.near_duplicates import near_duplicates
from zonelake.llm.queries import COMMON_LINE_DOCS, packed_documents, tokenizer_file
from zonelake.llm.storage import free_name, stored
from zonelake.sources.tables import read_table

#: A document stays if one language is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language; the label of the others is the one found.

    If no document has a label, no language can be learnt, and all documents stay as they are.
    """
    model = learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs
    found = identify_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") > LEAST_LANGUAGE_SCORE)
    return found.where(clear).select(F.col("document").withField("lang", F.col("lang_pred")).alias("document")).select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many different documents share; a document that loses all its text goes.

    Exact and near copies of a document count as one here. Otherwise a text with
    many copies would lose all its lines in each of them, and no copy would be left.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    found = drop_common_lines(rows, common_among_texts(docs, COMMON_LINE_DOCS), COMMON_LINE_DOCS).where("n_dropped = 0 or text <> ''")
    document = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return found.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Rows are told apart by their whole content: different texts that share an id
    both stay, and a document without an id stays unless it repeats another.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, row_mark(docs))
    groups = near_duplicates(rows, key=row).select(F.col("key").alias(row), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))).alias("first")
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first).select(F.col("first.row").alias(row))
    return rows.join(kept, row).dropDuplicates([row]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one, with or without an id of their own."""
    row = free_name(docs, "row")
    rows = docs.withColumn(row, row_mark(docs))
    found = contaminated_passages(rows, read_table(spark, tables_dir, "benchmark"), key=row)
    return rows.join(found.select(F.col("key").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
