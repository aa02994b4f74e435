"""Tokens that stand for identifiers and reveal them to nobody without the key."""

from __future__ import annotations

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.identifiers import strip_leading_zeros
from zonelake.operators.curate import standardised_rows
from zonelake.schemas import CURATED_COLUMNS
from zonelake.session import finished

_BLOCK = 64


def token_key(spark: SparkSession, path: str) -> DataFrame:
    """The key stored at ``path``, made on first use: one row with the two padded forms that HMAC-SHA256 needs.

    It stays a table, so that query plans and event logs never show it. Protect
    its folder: whoever reads it can find identifiers by trying them all.
    """
    if not finished(spark, path):
        key = secrets.token_bytes(32).ljust(_BLOCK, b"\0")
        pads = [bytearray(b ^ x for b in key) for x in (0x36, 0x5C)]
        try:
            spark.createDataFrame([(1, *pads)], "key_no int, inner_pad binary, outer_pad binary").coalesce(1).write.parquet(path)
        except AnalysisException:
            if not finished(spark, path):  # otherwise another run has just made it
                raise
    return spark.read.schema("key_no int, inner_pad binary, outer_pad binary").parquet(path)


def _token(kind: str, value: Column) -> Column:
    """HMAC-SHA256 of a text under the key beside it; kinds of identifiers never share a token."""
    message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    inner = F.unhex(F.sha2(F.concat("inner_pad", message), 256))
    return F.sha2(F.concat("outer_pad", inner), 256)


def tokenised_filings(raw: DataFrame, ticker_map: DataFrame, key: DataFrame) -> DataFrame:
    """Curated rows with tokens in place of the masked identifier and the accession number.

    Padded and unpadded identifiers share a token; a null has none. The key is
    one row, which every task gets.
    """
    rows = standardised_rows(raw, ticker_map).withColumn("key_no", F.lit(1)).join(F.broadcast(key), "key_no")
    kept = [c for c in CURATED_COLUMNS if c not in ("cik_masked", "accession_number")]
    tokens = [_token("cik", strip_leading_zeros("cik")).alias("cik_token"), _token("accession", F.col("accession_number")).alias("accession_token")]
    return rows.select(*kept, *tokens)
