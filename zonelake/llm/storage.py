"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.session import run_dir

#: Texts that a Python worker receives at a time. Spark's default of 10,000 long texts takes too much memory.
BATCH_TEXTS = 1000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Bytes of a batch, whatever its number of rows.
BATCH_BYTES = 8 << 20
_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Stored blocks of vectors that a task reads at a time. Spark's default of 4096 rows would be whole files of them.
READ_BLOCKS = 8
_READ_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back.

    Later steps read only the columns they need from it, and a lost executor
    costs no more than the tasks that read it.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_TEXTS`` rows where it is larger."""
    if not 0 < int(spark.conf.get(_BATCH_KEY)) <= BATCH_TEXTS:
        spark.conf.set(_BATCH_KEY, BATCH_TEXTS)


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the bytes of each batch that Python workers receive from jobs run inside the ``with`` block."""
    with _setting(spark, _BYTES_KEY, BATCH_BYTES):
        yield


@contextmanager
def few_blocks(spark: SparkSession) -> Iterator[None]:
    """Like ``small_batches``, for jobs that also read stored rows of a megabyte or more each."""
    with small_batches(spark), _setting(spark, _READ_KEY, READ_BLOCKS):
        yield


def text_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The columns ``key`` and ``text`` under these names, as an integer and a string, for Python workers."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))


def returning_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which the Python worker gives freed memory back to its machine.

    Spark keeps workers for later tasks, where what earlier ones freed would
    otherwise still count against the executor.
    """

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run
