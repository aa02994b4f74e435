"""Reports and rollups over curated rows.

Each report is a function of a curated DataFrame, so it runs equally on the
stored curated zone or on a curation plan that has not been written yet. Groups
are formed with hash aggregation, which combines partial results on the map
side; per-group choices ("latest", "winner") use a minimum over a struct, an
ordinary aggregate, so a company holding a large share of the rows never lands
whole in one task. Each report has a DuckDB statement that states what it
returns, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.identifiers import mask_digest, reveals_identifier
from zonelake.operators.curate import with_curated
from zonelake.schemas import AMENDMENT_FORM, ANNUAL_REPORT_FORM


def filings_by_company_year(curated: DataFrame) -> DataFrame:
    """Filings per standardised company and carried filing year, with first and last dates."""
    return curated.groupBy("company_standardised", "filing_year").agg(
        F.count(F.lit(1)).alias("total_filings"),
        F.min("filing_date").alias("first_filing"),
        F.max("filing_date").alias("most_recent_filing"),
    )


FILINGS_BY_COMPANY_YEAR_SQL = with_curated(
    """SELECT company_standardised, filing_year, count(*) AS total_filings,
       min(filing_date) AS first_filing, max(filing_date) AS most_recent_filing
FROM curated GROUP BY company_standardised, filing_year"""
)


def filings_by_year(curated: DataFrame) -> DataFrame:
    """Filings and distinct standardised filers per carried filing year."""
    return curated.groupBy("filing_year").agg(
        F.count(F.lit(1)).alias("total_filings"),
        F.count_distinct("company_standardised").alias("unique_filers"),
    )


def year_totals(company_year: DataFrame) -> DataFrame:
    """The result of ``filings_by_year``, from the far smaller rows of ``filings_by_company_year``."""
    return company_year.groupBy("filing_year").agg(
        F.sum("total_filings").alias("total_filings"),
        F.count("company_standardised").alias("unique_filers"),
    )


FILINGS_BY_YEAR_SQL = with_curated(
    """SELECT filing_year, count(*) AS total_filings, count(DISTINCT company_standardised) AS unique_filers
FROM curated GROUP BY filing_year"""
)


def filing_summary(curated: DataFrame) -> DataFrame:
    """One row: filings, distinct companies, earliest and latest filing date."""
    return curated.agg(
        F.count(F.lit(1)).alias("total_filings"),
        F.count_distinct("company_standardised").alias("unique_companies"),
        F.min("filing_date").alias("earliest_filing"),
        F.max("filing_date").alias("latest_filing"),
    )


FILING_SUMMARY_SQL = with_curated(
    """SELECT count(*) AS total_filings, count(DISTINCT company_standardised) AS unique_companies,
       min(filing_date) AS earliest_filing, max(filing_date) AS latest_filing
FROM curated"""
)


def company_form_counts(curated: DataFrame) -> DataFrame:
    """Filings and distinct form types per company and calendar year, newest year first."""
    return (
        curated.groupBy("company_standardised", "year")
        .agg(F.count(F.lit(1)).alias("filing_count"), F.count_distinct("form_type").alias("form_types"))
        .orderBy(F.col("year").desc(), F.col("company_standardised").asc())
    )


COMPANY_FORM_COUNTS_SQL = with_curated(
    """SELECT company_standardised, year, count(*) AS filing_count, count(DISTINCT form_type) AS form_types
FROM curated GROUP BY company_standardised, year
ORDER BY year DESC, company_standardised ASC"""
)


def curated_partition_counts(curated: DataFrame) -> DataFrame:
    """Curated rows per year and month partition."""
    return curated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


CURATED_PARTITION_COUNTS_SQL = with_curated(
    "SELECT year, month, count(*) AS rows FROM curated GROUP BY year, month"
)


# Sketch precision of the approximate distinct count: 2^14 registers, about
# 0.8% relative error, while small sets are counted exactly.
HLL_LG_CONFIG_K = 14


def approx_unique_filers_by_year(curated: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Exact filings and an HLL estimate of distinct standardised filers per filing year.

    The sketch is mergeable, so partial sketches are built on the map side and
    only one small sketch per year and partition is shuffled.
    """
    return curated.groupBy("filing_year").agg(
        F.count(F.lit(1)).alias("total_filings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("company_standardised", lg_config_k)).alias("approx_unique_filers"),
    )


# Rank accuracy of the approximate percentiles: rank error at most 1/10000 of a group.
PERCENTILE_ACCURACY = 10000


def approx_company_volume_quantiles(company_year: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per filing year: companies and approximate p50, p90, p99 of filings per company."""
    pct = F.percentile_approx("total_filings", [0.5, 0.9, 0.99], accuracy)
    return (
        company_year.groupBy("filing_year")
        .agg(F.count(F.lit(1)).alias("companies"), pct.alias("_p"))
        .select(
            "filing_year",
            "companies",
            F.col("_p")[0].cast("long").alias("p50"),
            F.col("_p")[1].cast("long").alias("p90"),
            F.col("_p")[2].cast("long").alias("p99"),
        )
    )


def top_filers_by_year(curated: DataFrame, k: int = 10) -> DataFrame:
    """The k standardised companies with the most filings in each calendar year.

    Counting happens first, so the ranking window sees one row per company and
    year; Spark trims each partition to k rows per year before the shuffle.
    """
    counts = curated.groupBy("year", "company_standardised").agg(F.count(F.lit(1)).alias("filings"))
    w = Window.partitionBy("year").orderBy(F.col("filings").desc(), F.col("company_standardised").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "company_standardised", "filings")
    )


TOP_FILERS_BY_YEAR_SQL = with_curated(
    """SELECT year, rank, company_standardised, filings FROM (
  SELECT year, company_standardised, filings,
         CAST(row_number() OVER (PARTITION BY year ORDER BY filings DESC, company_standardised ASC) AS INTEGER) AS rank
  FROM (SELECT year, company_standardised, count(*) AS filings FROM curated GROUP BY year, company_standardised)
) WHERE rank <= 10"""
)


def amendments_per_company(curated: DataFrame) -> DataFrame:
    """Annual reports against their amendments, per standardised company."""
    form = F.col("form_type")
    return (
        curated.where(form.isin(ANNUAL_REPORT_FORM, AMENDMENT_FORM))
        .groupBy("company_standardised")
        .agg(
            F.count_if(form == ANNUAL_REPORT_FORM).alias("annual_reports"),
            F.count_if(form == AMENDMENT_FORM).alias("amendments"),
        )
        .withColumn(
            "amendment_rate",
            F.when(F.col("annual_reports") > 0, F.col("amendments") / F.col("annual_reports")).cast("double"),
        )
    )


AMENDMENTS_PER_COMPANY_SQL = with_curated(
    """SELECT company_standardised,
       CAST(count(*) FILTER (WHERE form_type = '10-K') AS BIGINT) AS annual_reports,
       CAST(count(*) FILTER (WHERE form_type = '10-K/A') AS BIGINT) AS amendments,
       CASE WHEN count(*) FILTER (WHERE form_type = '10-K') > 0
            THEN count(*) FILTER (WHERE form_type = '10-K/A') / count(*) FILTER (WHERE form_type = '10-K') END AS amendment_rate
FROM curated WHERE form_type IN ('10-K', '10-K/A') GROUP BY company_standardised"""
)


def new_filers_by_year(curated: DataFrame) -> DataFrame:
    """Per calendar year: companies active at all, and companies filing for the first time."""
    pairs = curated.select("company_standardised", "year").distinct()
    active = pairs.groupBy("year").agg(F.count(F.lit(1)).alias("active_filers"))
    first = (
        pairs.groupBy("company_standardised")
        .agg(F.min("year").alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("new_filers"))
    )
    return active.join(first, "year", "left").select(
        "year", "active_filers", F.coalesce("new_filers", F.lit(0)).cast("long").alias("new_filers")
    )


NEW_FILERS_BY_YEAR_SQL = with_curated(
    """SELECT a.year, a.active_filers, coalesce(n.new_filers, 0) AS new_filers
FROM (SELECT year, count(DISTINCT company_standardised) AS active_filers FROM curated GROUP BY year) a
LEFT JOIN (SELECT first_year AS year, count(*) AS new_filers
           FROM (SELECT company_standardised, min(year) AS first_year FROM curated GROUP BY company_standardised)
           GROUP BY first_year) n
ON a.year = n.year"""
)


def company_filing_history(curated: DataFrame, company_standardised: str) -> DataFrame:
    """Every curated filing of one standardised company, newest first."""
    return (
        curated.where(F.col("company_standardised") == F.lit(company_standardised))
        .select("filing_date", "form_type", "accession_number", "primary_document", "filing_year")
        .orderBy(F.col("filing_date").desc(), F.col("accession_number").asc_nulls_last())
    )


def company_filing_history_sql(company_standardised: str) -> str:
    literal = company_standardised.replace("'", "''")
    return with_curated(
        f"""SELECT filing_date, form_type, accession_number, primary_document, filing_year
FROM curated WHERE company_standardised = '{literal}'
ORDER BY filing_date DESC, accession_number ASC NULLS LAST"""
    )


def latest_annual_report(curated: DataFrame) -> DataFrame:
    """The latest annual report per standardised company; ties go to the smallest accession number."""
    order_key = F.struct(
        (-F.datediff("filing_date", F.lit("1970-01-01").cast("date"))).alias("neg_day"),
        F.col("accession_number").isNull().alias("acc_null"),
        F.col("accession_number").alias("acc"),
        F.col("primary_document").alias("doc"),
        F.col("filing_date").alias("date"),
    )
    return (
        curated.where(F.col("form_type") == ANNUAL_REPORT_FORM)
        .groupBy("company_standardised")
        .agg(F.min(order_key).alias("_best"))
        .select(
            "company_standardised",
            F.col("_best.date").alias("filing_date"),
            F.col("_best.acc").alias("accession_number"),
            F.col("_best.doc").alias("primary_document"),
        )
    )


LATEST_ANNUAL_REPORT_SQL = with_curated(
    """SELECT company_standardised, filing_date, accession_number, primary_document FROM (
  SELECT *, row_number() OVER (PARTITION BY company_standardised
                               ORDER BY filing_date DESC, accession_number ASC NULLS LAST, primary_document ASC NULLS FIRST) AS rn
  FROM curated WHERE form_type = '10-K'
) WHERE rn = 1"""
)


def form_mix_by_year(curated: DataFrame) -> DataFrame:
    """Filings per calendar year and exact form type, with the type's share of the year."""
    counts = curated.groupBy("year", "form_type").agg(F.count(F.lit(1)).alias("filings"))
    year_total = F.sum("filings").over(Window.partitionBy("year"))
    return counts.withColumn("share", (F.col("filings") / year_total).cast("double"))


FORM_MIX_BY_YEAR_SQL = with_curated(
    """SELECT year, form_type, filings, filings / sum(filings) OVER (PARTITION BY year) AS share
FROM (SELECT year, form_type, count(*) AS filings FROM curated GROUP BY year, form_type)"""
)


def monthly_seasonality(curated: DataFrame) -> DataFrame:
    """Filings and annual reports per month of the year, across all years."""
    counts = curated.groupBy("month").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(F.col("form_type") == ANNUAL_REPORT_FORM).alias("annual_reports"),
    )
    # At most twelve rows remain, so a window over all of them is cheap.
    total = F.sum("annual_reports").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn(
        "annual_share", F.when(total > 0, F.col("annual_reports") / total).otherwise(F.lit(0.0)).cast("double")
    )


MONTHLY_SEASONALITY_SQL = with_curated(
    """SELECT month, filings, annual_reports,
       CASE WHEN sum(annual_reports) OVER () > 0 THEN annual_reports / sum(annual_reports) OVER () ELSE 0.0 END AS annual_share
FROM (SELECT month, count(*) AS filings, CAST(count(*) FILTER (WHERE form_type = '10-K') AS BIGINT) AS annual_reports
      FROM curated GROUP BY month)"""
)


def annual_report_gaps(curated: DataFrame) -> DataFrame:
    """Years between a company's first and last annual report years with no annual report."""
    years = (
        curated.where(F.col("form_type") == ANNUAL_REPORT_FORM)
        .select("company_standardised", "year")
        .distinct()
    )
    spans = (
        years.groupBy("company_standardised")
        .agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
        .where(F.col("hi") - F.col("lo") >= 2)
    )
    candidates = spans.select(
        "company_standardised",
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("missing_year"),
    )
    present = years.withColumnRenamed("year", "missing_year")
    return candidates.join(present, ["company_standardised", "missing_year"], "left_anti").select(
        "company_standardised", F.col("missing_year").cast("int")
    )


ANNUAL_REPORT_GAPS_SQL = with_curated(
    """WITH y AS (SELECT DISTINCT company_standardised, year FROM curated WHERE form_type = '10-K'),
s AS (SELECT company_standardised, min(year) AS lo, max(year) AS hi FROM y GROUP BY company_standardised)
SELECT s.company_standardised, CAST(g.missing_year AS INTEGER) AS missing_year
FROM s, range(s.lo + 1, s.hi) g(missing_year)
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.company_standardised = s.company_standardised AND y.year = g.missing_year)"""
)


def unmapped_companies(curated: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Curated company names no ticker mapping covers, with their volume and last filing."""
    per_company = curated.groupBy("company").agg(
        F.count(F.lit(1)).alias("filings"), F.max("filing_date").alias("last_filing")
    )
    return per_company.join(ticker_map.select("company"), "company", "left_anti")


UNMAPPED_COMPANIES_SQL = with_curated(
    """SELECT company, count(*) AS filings, max(filing_date) AS last_filing
FROM curated WHERE company NOT IN (SELECT company FROM ticker_map) GROUP BY company"""
)


def filing_year_mismatch(curated: DataFrame) -> DataFrame:
    """Curated filings whose carried filing year is missing or differs from the date's year."""
    return (
        curated.where(F.col("filing_year").isNull() | (F.col("filing_year") != F.col("year")))
        .groupBy("year", "filing_year")
        .agg(F.count(F.lit(1)).alias("filings"))
    )


FILING_YEAR_MISMATCH_SQL = with_curated(
    """SELECT year, filing_year, count(*) AS filings FROM curated
WHERE filing_year IS NULL OR filing_year <> year GROUP BY year, filing_year"""
)


def identifier_leak_check(curated: DataFrame) -> DataFrame:
    """Per company: curated rows, and rows whose accession number reveals the masked identifier."""
    return curated.groupBy("company_standardised").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(reveals_identifier("accession_number", "cik_masked")).alias("leaking"),
    )


IDENTIFIER_LEAK_CHECK_SQL = with_curated(
    """SELECT company_standardised, count(*) AS filings,
       CAST(count(*) FILTER (WHERE coalesce(contains(accession_number, '-')
            AND (CASE WHEN ltrim(split_part(accession_number, '-', 1), '0') = '' AND split_part(accession_number, '-', 1) <> ''
                      THEN sha256('0') ELSE sha256(ltrim(split_part(accession_number, '-', 1), '0')) END) = cik_masked, false)) AS BIGINT) AS leaking
FROM curated GROUP BY company_standardised"""
)


def reidentify_masked_ciks(curated: DataFrame, registry: DataFrame) -> DataFrame:
    """Curated digests that hashing the registry's identifiers reverses.

    Curated rows are counted per digest first, so the join sees one row per
    distinct digest rather than one per filing.
    """
    per_digest = (
        curated.where(F.col("cik_masked").isNotNull())
        .groupBy("cik_masked")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = (
        registry.select(mask_digest("cik").alias("cik_masked"), F.struct("company_rank", "cik").alias("_r"))
        .groupBy("cik_masked")
        .agg(F.min("_r").alias("_r"))
    )
    return per_digest.join(known, "cik_masked").select(
        "cik_masked", F.col("_r.cik").alias("cik"), F.col("_r.company_rank").alias("company_rank"), "rows"
    )


REIDENTIFY_MASKED_CIKS_SQL = with_curated(
    """SELECT c.cik_masked, k.cik, k.company_rank, c.rows
FROM (SELECT cik_masked, count(*) AS rows FROM curated WHERE cik_masked IS NOT NULL GROUP BY cik_masked) c
JOIN (SELECT digest, arg_min(cik, company_rank) AS cik, min(company_rank) AS company_rank FROM (
        SELECT CASE WHEN ltrim(cik, '0') = '' AND cik <> '' THEN sha256('0') ELSE sha256(ltrim(cik, '0')) END AS digest,
               cik, company_rank FROM registry) GROUP BY digest) k
ON c.cik_masked = k.digest"""
)



CURATED_MONTH_SLICE_SQL = with_curated("SELECT * FROM curated WHERE year = 2024 AND month = 2")

REFINED_YEAR_REPORT_SQL = with_curated(
    """SELECT filing_year, count(*) AS total_filings, count(DISTINCT company_standardised) AS unique_filers
FROM curated GROUP BY filing_year ORDER BY filing_year ASC NULLS FIRST"""
)

STAGE_COUNTS_SQL = with_curated(
    """SELECT 'curate' AS stage, (SELECT count(*) FROM raw_filings) AS rows_in, (SELECT count(*) FROM curated) AS rows_out
UNION ALL
SELECT 'refine_company_year', (SELECT count(*) FROM curated),
       (SELECT count(*) FROM (SELECT DISTINCT company_standardised, filing_year FROM curated))
UNION ALL
SELECT 'refine_year', (SELECT count(*) FROM curated), (SELECT count(*) FROM (SELECT DISTINCT filing_year FROM curated))"""
)
