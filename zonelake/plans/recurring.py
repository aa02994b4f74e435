"""Jobs that run again and again over a growing lake: the identifier scan and the saved reports of each role."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.detector import FINDING_TYPE
from zonelake.operators import governance, scanning
from zonelake.operators.curate import CURATED_ROWS_SQL
from zonelake.session import finished
from zonelake.sources import zones
from zonelake.sources.access import permitted_query

NEW_FINDING_SEVERITY = "Medium"


class ScanLog:
    """Findings and the ledger of scanned file versions under ``root``, kept from run to run.

    A scanned file is one stored row with its versions and hits. It adds to the
    ledger and, with hits, to the findings, so neither can get ahead of the other.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(self, findings: DataFrame, ledger: DataFrame) -> None:
        """Take over an existing log and ledger, unless that has been done before."""
        for name, rows in (("findings", findings), ("ledger", ledger.select(*scanning.FILE_VERSION, "scanned_at"))):
            if not finished(self.spark, f"{self.root}/first_{name}"):
                zones.write_table(rows, f"{self.root}/first_{name}")

    def _scans(self) -> DataFrame | None:
        path = f"{self.root}/scans"
        return self.spark.read.parquet(path) if finished(self.spark, path) else None

    def ledger(self) -> DataFrame:
        """Every file version scanned so far."""
        first, scans = self.spark.read.parquet(f"{self.root}/first_ledger"), self._scans()
        if scans is None:
            return first
        return first.unionByName(scans.select("file_path", F.explode("versions").alias("v"), "scanned_at").select("file_path", "v.*", "scanned_at"))

    def findings(self) -> DataFrame:
        """Every finding so far."""
        first, scans = self.spark.read.parquet(f"{self.root}/first_findings"), self._scans()
        return first if scans is None else first.unionByName(scans.where("hits > 0").select(*first.columns))

    def scan(self, raw_with_meta: DataFrame) -> None:
        """Scan the file versions that the ledger lacks, and store the outcome in one write."""
        found = scanning.scan_unseen_versions(raw_with_meta, self.ledger())
        found.select(
            # The same file version always has the same id, whatever attempt wrote it.
            F.sha2(F.to_json(F.struct("file_path", F.array_sort("versions"))), 256).alias("finding_id"),
            F.current_timestamp().alias("found_at"), F.lit(scanning.RAW_LOCATION).alias("location"), "file_path",
            F.lit(FINDING_TYPE).alias("finding_type"), "hits", F.lit(NEW_FINDING_SEVERITY).alias("severity"),
            "versions", F.current_timestamp().alias("scanned_at"),
        ).write.mode("append").parquet(f"{self.root}/scans")


#: Reports that every role can ask for, by name. What a role gets depends on its grants.
SAVED_QUERIES = {
    "overview": "SELECT count(*) AS total_filings, count(DISTINCT company_standardised) AS unique_companies, "
    "min(filing_date) AS earliest_filing, max(filing_date) AS latest_filing FROM curated_filings",
    "company_forms": "SELECT company_standardised, year, count(*) AS filing_count, count(DISTINCT form_type) AS form_types "
    "FROM curated_filings GROUP BY company_standardised, year ORDER BY year DESC, company_standardised",
    "preview": "SELECT * FROM curated_filings LIMIT 10",
    "yearly": "SELECT * FROM refined_filings_by_year",
    "by_accession": "SELECT company FROM curated_filings WHERE accession_number IS NOT NULL",
}


def run_saved_queries(spark: SparkSession, tables: dict[str, DataFrame], matrix: DataFrame, root: str, queries: dict[str, str] | None = None) -> DataFrame:
    """Run each saved query as each role and store what it may see under ``root/<role>/<query>``.

    Returns ``role, statement, outcome`` (``ok`` or ``denied``) and the result's
    numbers of ``columns`` and ``rows``, null if denied. A query that uses a table
    or column hidden from the role is denied as a whole.
    """
    roles = [r["role"] for r in matrix.select("role").distinct().collect()]
    views: dict[str, dict[str, DataFrame]] = {role: {} for role in roles}
    for role, table, columns in governance.publishable(matrix):
        if table in tables and columns:
            views[role][table] = tables[table].select(*columns)
    outcomes = []
    for role in roles:
        for name, sql in (queries or SAVED_QUERIES).items():
            try:
                result = permitted_query(spark, sql, views[role])
            except (PermissionError, AnalysisException):
                outcomes.append((role, name, "denied", None, None))
                continue
            path = f"{root}/{quote(role, safe='')}/{name}"
            result.write.mode("overwrite").parquet(path)
            outcomes.append((role, name, "ok", len(result.columns), spark.read.schema(result.schema).parquet(path).count()))
    return spark.createDataFrame(outcomes, "role string, statement string, outcome string, columns int, rows long")


SAVED_QUERIES_BY_ROLE_SQL = f"""
WITH m AS ({governance.ROLE_ACCESS_MATRIX_SQL}),
curated AS ({CURATED_ROWS_SQL}),
statements(statement, table_name, needed, columns, rows) AS (
  SELECT 'overview', 'curated_filings', ['company_standardised', 'filing_date'], 4, 1
  UNION ALL SELECT 'company_forms', 'curated_filings', ['company_standardised', 'year', 'form_type'], 4,
    (SELECT count(*) FROM (SELECT DISTINCT company_standardised, year FROM curated))
  UNION ALL SELECT 'preview', 'curated_filings', [], NULL, (SELECT least(count(*), 10) FROM curated)
  UNION ALL SELECT 'yearly', 'refined_filings_by_year', [], NULL, (SELECT count(*) FROM (SELECT DISTINCT filing_year FROM curated))
  UNION ALL SELECT 'by_accession', 'curated_filings', ['company', 'accession_number'], 1, (SELECT count(accession_number) FROM curated)
),
judged AS (
  SELECT r.role, s.*, m.visible_columns, coalesce(m.can_select AND len(m.visible_columns) > 0 AND list_has_all(m.visible_columns, s.needed), false) AS ok
  FROM (SELECT DISTINCT role FROM grants) r CROSS JOIN statements s LEFT JOIN m ON m.role = r.role AND m.table_name = s.table_name
)
SELECT role, statement, CASE WHEN ok THEN 'ok' ELSE 'denied' END AS outcome,
       CAST(CASE WHEN ok THEN coalesce(columns, len(visible_columns)) END AS INTEGER) AS columns, CASE WHEN ok THEN rows END AS rows
FROM judged
"""
