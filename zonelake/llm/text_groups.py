"""Groups of texts that are mostly the same, found with built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.links import linked_components
from zonelake.llm.storage import stored

SHINGLE_WORDS = 5
#: Of texts that share 80 hundredths of their shingles, 97 in 100 agree on all smallest hashes of a band; at 30 hundredths, 13.
BANDS, BAND_ROWS = 5, 3


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bands(text: Column) -> Column:
    """A hash for each band of the text's smallest shingle hashes."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda x: x != "")

    def shingles(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(found, i, SHINGLE_WORDS), " ")))

    def smallest(hashes: Column) -> Column:
        least = [[F.array_min(F.transform(hashes, lambda x, s=b * BAND_ROWS + r: F.xxhash64(x, F.lit(s)))) for r in range(BAND_ROWS)] for b in range(BANDS)]
        return F.array(*(F.xxhash64(F.lit(b), *rows) for b, rows in enumerate(least)))

    return _named(_named(words, shingles), smallest)


def similar_texts(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Return ``key`` and ``group``, the smallest key of a text's group, for texts that are like another.

    Texts belong together if they agree on a band, directly or through others.
    This is an estimate: use it to count texts, not to drop them. Rows with
    equal keys are taken as copies. Texts without words are one group.
    """
    bands = stored(docs.select(F.col(key).alias("key"), F.explode(_bands(F.coalesce(text, F.lit("")))).alias("band")), "bands")
    heads = bands.groupBy("band").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head <> last")
    found = linked_components(bands.join(heads, "band").select("key", "head"), "key", "head", last_links=0)
    return found.select(F.col("node").alias(key), F.col("component").alias("group"))
