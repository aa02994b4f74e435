"""Sensitive-identifier scanning of landed files, and the findings log.

The scan evaluates the detector on every text value of a row inside the JVM
(one regular-expression count per column), sums hits per row, and aggregates
per landed file. Partial sums are combined on the map side, so a file holding a
large share of the rows still produces one small record per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.detector import FINDING_TYPE, row_hits
from zonelake.functions.identifiers import reveals_identifier
from zonelake.schemas import RAW_COLUMNS

RAW_LOCATION = "raw"
FILE_VERSION = ["file_path", "file_size", "file_modification_time"]


def row_findings(raw_with_meta: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``file_path, hits`` per raw row, over the given text columns (default: the nine raw columns)."""
    columns = columns or RAW_COLUMNS
    return raw_with_meta.select(F.col("file_meta.file_path").alias("file_path"), row_hits(columns).alias("hits"))


def findings_per_file(row_hits_df: DataFrame, location: str = RAW_LOCATION) -> DataFrame:
    """One finding per file with at least one hit."""
    return (
        row_hits_df.groupBy("file_path")
        .agg(F.sum("hits").cast("long").alias("hits"))
        .where(F.col("hits") > 0)
        .select("file_path", F.lit(location).alias("location"), F.lit(FINDING_TYPE).alias("finding_type"), "hits")
    )


def scan_sensitive(raw_with_meta: DataFrame, location: str = RAW_LOCATION) -> DataFrame:
    """Findings of the identifier detector over every landed file."""
    return findings_per_file(row_findings(raw_with_meta), location)


def file_versions(raw_with_meta: DataFrame) -> DataFrame:
    """Distinct landed file versions: path, size and modification time."""
    return raw_with_meta.select(*[F.col(f"file_meta.{c}").alias(c) for c in FILE_VERSION]).distinct()


def unseen_rows(raw_with_meta: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of file versions the ledger has not recorded; a changed size or time is new again.

    The ledger is reduced to distinct versions first, so repeated ledger rows
    never multiply anything, and entries for files that no longer exist match
    nothing.
    """
    seen = ledger.select(*FILE_VERSION).distinct()
    keyed = raw_with_meta.select("*", *[F.col(f"file_meta.{c}").alias(f"_v_{c}") for c in FILE_VERSION])
    cond = [keyed[f"_v_{c}"] == seen[c] for c in FILE_VERSION]
    return keyed.join(seen, cond, "left_anti").drop(*[f"_v_{c}" for c in FILE_VERSION])


def ledger_entries(rows: DataFrame, scanned_at) -> DataFrame:
    """Ledger rows recording the file versions of ``rows`` as scanned at ``scanned_at``."""
    return file_versions(rows).withColumn("scanned_at", scanned_at)


def scan_unseen_versions(raw_with_meta: DataFrame, ledger: DataFrame) -> DataFrame:
    """Scan the files with a version that ``ledger`` lacks: ``file_path, hits`` and the ``versions`` scanned.

    New versions are found from the files' metadata first; the detector then
    reads the rows of these alone. A file without hits has a row too.
    """
    new = file_versions(raw_with_meta).join(ledger, FILE_VERSION, "left_anti")
    rows = raw_with_meta.select(*RAW_COLUMNS, *[F.col(f"file_meta.{c}").alias(c) for c in FILE_VERSION]).join(new, FILE_VERSION, "left_semi")
    return rows.groupBy("file_path").agg(
        F.sum(row_hits(RAW_COLUMNS)).cast("long").alias("hits"), F.collect_set(F.struct(*FILE_VERSION[1:])).alias("versions")
    )


def suppress_findings(findings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every finding, all its columns kept, with ``archived``: true when a rule matches its location and type exactly.

    Rules are made distinct before the join, so a repeated rule never repeats
    a finding; NULL on either side matches nothing.
    """
    distinct_rules = (
        rules.where(F.col("location").isNotNull() & F.col("finding_type").isNotNull())
        .select(F.col("location").alias("_rl"), F.col("finding_type").alias("_rt"))
        .distinct()
        .withColumn("_rule", F.lit(True))
    )
    joined = findings.join(
        distinct_rules,
        (findings["location"] == distinct_rules["_rl"]) & (findings["finding_type"] == distinct_rules["_rt"]),
        "left",
    )
    return joined.select(*[findings[c] for c in findings.columns], F.col("_rule").isNotNull().alias("archived"))


def findings_by_type(suppressed: DataFrame) -> DataFrame:
    """Active findings per zone and type: reports, distinct objects, total hits, last seen."""
    return (
        suppressed.where(~F.col("archived"))
        .groupBy("location", "finding_type")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("file_path").alias("objects"),
            F.sum("hits").cast("long").alias("hits"),
            F.max("found_at").alias("last_found"),
        )
    )


def triage_findings(findings: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """One incident for all findings of a type in a file, with its latest severity and its status.

    An incident is ``archived`` if a suppression rule matches it. It is
    ``resolved`` if it reports identifiers in the raw zone and the file was
    scanned again later, because that scan would have reported them again.
    Any other is ``open``.
    """
    latest = F.max(F.struct("found_at", "finding_id", "severity", "hits")).alias("latest")
    incidents = findings.groupBy("location", "file_path", "finding_type").agg(
        F.count("*").alias("reports"), F.min("found_at").alias("first_found"), F.max("found_at").alias("last_found"), latest
    )
    scans = ledger.groupBy(F.col("file_path").alias("_scanned")).agg(F.max("scanned_at").alias("_last_scan"))
    marked = suppress_findings(incidents, rules).join(scans, F.col("file_path") == F.col("_scanned"), "left")
    gone = (F.col("location") == RAW_LOCATION) & F.col("finding_type").startswith("identifier:") & (F.col("_last_scan") > F.col("last_found"))
    status = F.when(F.col("archived"), "archived").when(gone, "resolved").otherwise("open")
    return marked.select(
        "location", "file_path", "finding_type", status.alias("status"), "latest.severity", "latest.hits", "reports", "first_found", "last_found"
    )


TRIAGE_FINDINGS_SQL = """
WITH incidents AS (
  SELECT location, file_path, finding_type, count(*) AS reports, min(found_at) AS first_found, max(found_at) AS last_found,
         max({'at': found_at, 'id': finding_id, 'severity': severity, 'hits': hits}) AS latest
  FROM findings GROUP BY ALL
)
SELECT location, file_path, finding_type,
       CASE WHEN EXISTS (SELECT 1 FROM suppression_rules r WHERE r.location = i.location AND r.finding_type = i.finding_type) THEN 'archived'
            WHEN location = 'raw' AND starts_with(finding_type, 'identifier:')
                 AND EXISTS (SELECT 1 FROM scan_ledger s WHERE s.file_path = i.file_path AND s.scanned_at > i.last_found) THEN 'resolved'
            ELSE 'open' END AS status,
       latest.severity AS severity, latest.hits AS hits, reports, first_found, last_found
FROM incidents i
"""

SUPPRESS_FINDINGS_SQL = """
SELECT f.finding_id, f.location, f.file_path, f.finding_type, f.hits,
       EXISTS (SELECT 1 FROM suppression_rules r WHERE r.location = f.location AND r.finding_type = f.finding_type) AS archived
FROM findings f
"""

FINDINGS_BY_TYPE_SQL = """
SELECT location, finding_type, count(*) AS reports, count(DISTINCT file_path) AS objects,
       CAST(sum(hits) AS BIGINT) AS hits, max(found_at) AS last_found
FROM findings f
WHERE NOT EXISTS (SELECT 1 FROM suppression_rules r WHERE r.location = f.location AND r.finding_type = f.finding_type)
GROUP BY location, finding_type
"""


CURATED_LOCATION = "curated"
# Text columns of the curated zone the detector reads.
CURATED_TEXT_COLUMNS = ["company", "company_standardised", "form_type", "primary_document", "accession_number", "cik_masked"]


def scan_stored_files(stored: DataFrame, columns: list[str], location: str, zone_root: str) -> DataFrame:
    """Findings per stored file of a zone, the file named relative to the zone's folder.

    ``stored`` must come straight from a file scan, so that ``_metadata`` is
    reachable; only the named text columns are read. Where these hold both an
    accession number and a masked identifier, an accession number that starts
    with the identifier counts as a hit too.
    """
    root = zone_root.rstrip("/").split("://")[-1]
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?" + _literal_regex(root) + "/", "")
    hits = row_hits(columns)
    if {"accession_number", "cik_masked"} <= set(columns):
        hits = hits + reveals_identifier("accession_number", "cik_masked").cast("long")
    rows = stored.select(relative.alias("file_path"), hits.alias("hits"))
    return findings_per_file(rows, location)


def _literal_regex(text: str) -> str:
    import re

    return re.escape(text)
