"""Entity resolution: identifiers linked by shared company names.

Two identifiers are linked when raw rows give them the same name key (NFC form,
trimmed, lower-cased); entities are the connected components of that relation,
chains included. The graph has one edge for each distinct pair of an identifier
and a name, far fewer than filing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_iso_date
from zonelake.functions.identifiers import pad_cik
from zonelake.functions.text import name_key_col
from zonelake.operators.components import connected_components


def identifier_name_edges(raw: DataFrame) -> DataFrame:
    """Distinct ``(cik, name_key)`` pairs; ciks are digits only, padded to ten."""
    pairs = (
        raw.where(F.col("company").isNotNull() & F.col("cik").rlike(r"^[0-9]+\z"))
        .select("company", pad_cik("cik").alias("cik"))
        .distinct()
    )
    keys = pairs.select("company").distinct().select("company", name_key_col("company").alias("name_key"))
    return pairs.join(keys, "company").select("cik", "name_key").distinct()


def resolve_company_entities(raw: DataFrame) -> DataFrame:
    """One row per identifier: its entity (smallest member) and the entity's size."""
    edges = identifier_name_edges(raw)
    # A name ties its identifiers to the smallest of them: one link each, not one for each pair.
    heads = edges.groupBy("name_key").agg(F.min("cik").alias("head"))
    links = edges.join(heads, "name_key").select("cik", "head")
    components = connected_components(links, "cik", "head").toDF("cik", "entity_id")
    sizes = components.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    return components.join(sizes, "entity_id").select("cik", "entity_id", "entity_size")


RESOLVE_COMPANY_ENTITIES_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END AS cik,
         lower(trim(nfc_normalize(company))) AS name_key
  FROM raw_filings WHERE company IS NOT NULL AND regexp_full_match(cik, '[0-9]+')
),
reach(cik, other) AS (
  SELECT DISTINCT cik, cik FROM pairs
  UNION
  SELECT r.cik, p2.cik FROM reach r JOIN pairs p1 ON p1.cik = r.other JOIN pairs p2 ON p2.name_key = p1.name_key
)
SELECT cik, min(other) AS entity_id, count(DISTINCT other) AS entity_size FROM reach GROUP BY cik
"""


def company_name_history(raw: DataFrame) -> DataFrame:
    """The names each identifier filed under, as versions with the dates each was valid.

    The name on a date is the name key of most rows of that date; ties go to the
    smallest. Equal names on consecutive dates are one version, which lasts until
    the day before the next; the last one is open. Rows are counted per identifier,
    date and spelling first, so a company with very many filings brings the windows
    one row a date.
    """
    named = raw.select("company", pad_cik("cik").alias("cik"), parse_iso_date("filing_date").alias("date"))
    counts = named.where("company is not null and cik is not null and date is not null").groupBy("cik", "date", "company").agg(F.count("*").alias("n"))
    keys = counts.select("company").distinct().select("company", name_key_col("company").alias("name_key")).where("name_key <> ''")
    days = counts.join(keys, "company").groupBy("cik", "date", "name_key").agg(F.sum("n").alias("n"))
    days = days.groupBy("cik", "date").agg(F.min(F.struct((-F.col("n")).alias("order"), "name_key"))["name_key"].alias("name_key"))
    in_order = Window.partitionBy("cik").orderBy("date")
    changes = days.withColumn("before", F.lag("name_key").over(in_order)).where("before is null or before <> name_key")
    return changes.select(
        "cik", F.row_number().over(in_order).alias("version"), "name_key", F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(in_order), 1).alias("valid_to"),
    )


COMPANY_NAME_HISTORY_SQL = """
WITH r AS (
  SELECT CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END AS cik, lower(trim(nfc_normalize(company))) AS name_key,
         CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) AS d
  FROM raw_filings
  WHERE trim(company) <> '' AND regexp_full_match(cik, '[0-9]+')
    AND regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(filing_date, 1, 4) <> '0000'
),
n AS (SELECT cik, d, name_key, count(*) AS n FROM r WHERE d IS NOT NULL GROUP BY ALL),
days AS (SELECT cik, d, name_key FROM n QUALIFY row_number() OVER (PARTITION BY cik, d ORDER BY n DESC, name_key) = 1),
changes AS (SELECT * FROM days QUALIFY lag(name_key) OVER (PARTITION BY cik ORDER BY d) IS DISTINCT FROM name_key)
SELECT cik, CAST(row_number() OVER w AS INTEGER) AS version, name_key, d AS valid_from, CAST(lead(d) OVER w - 1 AS DATE) AS valid_to
FROM changes WINDOW w AS (PARTITION BY cik ORDER BY d)
"""
