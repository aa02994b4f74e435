"""One settled record per filing, and the companies that documents add to the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_iso_date
from zonelake.functions.identifiers import pad_cik, strip_leading_zeros
from zonelake.sources.documents import STATUS_OK, parse_roots

#: An accession number with its hyphens, or its 18 digits alone.
FILING_NUMBER = r"^([0-9]{10}-[0-9]{2}-[0-9]{6}|[0-9]{18})\z"


def names_filing(accession: str = "accession_number"):
    """Whether the text is an accession number in either spelling."""
    return F.coalesce(F.col(accession).rlike(FILING_NUMBER), F.lit(False))


def filing_master(raw: DataFrame) -> DataFrame:
    """One row per filing, with the values that most of its raw copies have and all its registrants.

    Ties go to the smallest form type and the earliest date. Only texts that name
    a real day and identifiers of one to ten digits count. All values are settled
    in one grouping, whose counts are combined before they are shuffled.
    """
    digits = F.replace("accession_number", F.lit("-"), F.lit(""))
    hyphenated = F.concat_ws("-", F.substring(digits, 1, 10), F.substring(digits, 11, 2), F.substring(digits, 13, 6))
    cik = F.when(F.length("cik") <= 10, pad_cik("cik"))
    rows = raw.where(names_filing()).select(hyphenated.alias("accession_number"), "form_type", parse_iso_date("filing_date").alias("filing_date"), cik.alias("cik"))
    return rows.groupBy("accession_number").agg(
        F.mode("form_type", True).alias("form_type"),
        F.mode("filing_date", True).alias("filing_date"),
        F.sort_array(F.collect_set("cik")).alias("ciks"),
        F.count("*").alias("copies"),
    )


FILING_MASTER_SQL = """
WITH named AS (
  SELECT replace(accession_number, '-', '') AS digits, form_type,
         CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(filing_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(cik, '[0-9]{1,10}') THEN lpad(cik, 10, '0') END AS cik
  FROM raw_filings WHERE regexp_full_match(accession_number, '[0-9]{10}-[0-9]{2}-[0-9]{6}|[0-9]{18}')
),
forms AS (SELECT digits, form_type FROM named WHERE form_type IS NOT NULL GROUP BY digits, form_type
          QUALIFY row_number() OVER (PARTITION BY digits ORDER BY count(*) DESC, form_type) = 1),
days AS (SELECT digits, day FROM named WHERE day IS NOT NULL GROUP BY digits, day
         QUALIFY row_number() OVER (PARTITION BY digits ORDER BY count(*) DESC, day) = 1),
filings AS (SELECT digits, count(*) AS copies, coalesce(list(DISTINCT cik ORDER BY cik) FILTER (WHERE cik IS NOT NULL), []) AS ciks
            FROM named GROUP BY digits)
SELECT substr(digits, 1, 10) || '-' || substr(digits, 11, 2) || '-' || substr(digits, 13) AS accession_number,
       form_type, day AS filing_date, ciks, copies
FROM filings LEFT JOIN forms USING (digits) LEFT JOIN days USING (digits)
"""


def extended_registry(registry: DataFrame, submissions: DataFrame) -> DataFrame:
    """The registry with a new row for each company that has a readable document but is not registered.

    Existing rows never change. New companies get the ranks after the largest,
    by ascending identifier. They are numbered within blocks of identifiers that
    share six digits; only the blocks' totals, at most a million, are added up
    in one task. Of several documents of one company, the smallest name counts.
    """
    columns = ["company_rank", "company", "cik"]
    named = submissions.where(F.col("file_name").rlike(r"^CIK[0-9]{10}\.json\z")).withColumn("cik", F.substring("file_name", 4, 10))
    known = registry.select(strip_leading_zeros("cik").alias("_known")).distinct()
    named = named.join(known, strip_leading_zeros("cik") == F.col("_known"), "left_anti")
    # A name that is a number or an object reads as text too, so its type is looked up in the document.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("text"), "$.name", "variant"))
    texts = named.where(F.coalesce(kind, F.lit("STRING")) == "STRING").select("file_name", "text")
    found = parse_roots(texts).where((F.col("status") == STATUS_OK) & (F.col("doc.name") != ""))
    new = found.groupBy(F.substring("file_name", 4, 10).alias("cik")).agg(F.min("doc.name").alias("company")).withColumn("block", F.substring("cik", 1, 6))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = new.groupBy("block").agg(F.count("*").alias("companies"))
    blocks = blocks.select("block", F.coalesce(F.sum("companies").over(earlier), F.lit(0)).alias("before"))
    last = registry.agg(F.coalesce(F.max("company_rank"), F.lit(0))).first()[0]
    place = F.row_number().over(Window.partitionBy("block").orderBy("cik"))
    ranked = new.join(blocks, "block").withColumn("company_rank", (F.lit(last) + F.col("before") + place).cast("long"))
    return registry.select(*columns).unionByName(ranked.select(*columns))


EXTENDED_REGISTRY_SQL = """
WITH usable AS (
  SELECT substr(file_name, 4, 10) AS cik, json_extract_string(text, '$.name') AS company
  FROM submissions
  WHERE regexp_full_match(file_name, 'CIK[0-9]{10}[.]json')
    AND CASE WHEN length(text) > 0 AND json_valid(text)
             THEN json_type(text) = 'OBJECT' AND coalesce(json_type(text, '$.filings'), 'NULL') IN ('OBJECT', 'NULL')
                  AND json_type(text, '$.name') = 'VARCHAR' AND json_extract_string(text, '$.name') <> ''
             ELSE false END
),
new AS (
  SELECT cik, min(company) AS company FROM usable u
  WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE ltrim(r.cik, '0') = ltrim(u.cik, '0')) GROUP BY cik
)
SELECT company_rank, company, cik FROM registry
UNION ALL
SELECT (SELECT coalesce(max(company_rank), 0) FROM registry) + row_number() OVER (ORDER BY cik), company, cik FROM new
"""
