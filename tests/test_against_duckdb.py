"""Each query against a DuckDB statement stating its result, on two data folders.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is the
smallest regular scale.
"""

from __future__ import annotations

import pytest

from tests.conftest import as_multiset, duck_for
from zonelake.operators import curate, entities, governance, ingest, master, profiles, quality, repairs, reports, scanning
from zonelake.plans import queries as q
from zonelake.plans import recurring

CASES = [
    (q.filings_by_company_year, reports.FILINGS_BY_COMPANY_YEAR_SQL),
    (q.filings_by_year, reports.FILINGS_BY_YEAR_SQL),
    (q.filing_summary, reports.FILING_SUMMARY_SQL),
    (q.company_form_counts, reports.COMPANY_FORM_COUNTS_SQL),
    (q.curated_partition_counts, reports.CURATED_PARTITION_COUNTS_SQL),
    (q.top_filers_by_year, reports.TOP_FILERS_BY_YEAR_SQL),
    (q.amendments_per_company, reports.AMENDMENTS_PER_COMPANY_SQL),
    (q.new_filers_by_year, reports.NEW_FILERS_BY_YEAR_SQL),
    (q.company_filing_history, reports.company_filing_history_sql(q.DEFAULT_HISTORY_COMPANY)),
    (q.latest_annual_report, reports.LATEST_ANNUAL_REPORT_SQL),
    (q.form_mix_by_year, reports.FORM_MIX_BY_YEAR_SQL),
    (q.monthly_seasonality, reports.MONTHLY_SEASONALITY_SQL),
    (q.annual_report_gaps, reports.ANNUAL_REPORT_GAPS_SQL),
    (q.unmapped_companies, reports.UNMAPPED_COMPANIES_SQL),
    (q.filing_year_mismatch, reports.FILING_YEAR_MISMATCH_SQL),
    (q.identifier_leak_check, reports.IDENTIFIER_LEAK_CHECK_SQL),
    (q.reidentify_masked_ciks, reports.REIDENTIFY_MASKED_CIKS_SQL),
    (q.mask_identifier, curate.MASK_REGISTRY_SQL),
    (q.partition_counts, quality.PARTITION_COUNTS_SQL),
    (q.reconcile_zones, quality.RECONCILE_ZONES_SQL),
    (q.late_landings, quality.LATE_LANDINGS_SQL),
    (q.duplicate_accessions, quality.DUPLICATE_ACCESSIONS_SQL),
    (q.filer_agent_share, quality.FILER_AGENT_SHARE_SQL),
    (q.company_name_variants, quality.COMPANY_NAME_VARIANTS_SQL),
    (q.unnest_filings, ingest.UNNEST_FILINGS_SQL),
    (q.cap_per_company, ingest.CAP_PER_COMPANY_SQL),
    (q.validate_filings, ingest.VALIDATE_FILINGS_SQL),
    (q.dedupe_filings, ingest.DEDUPE_FILINGS_SQL),
    (q.ingest_summary, ingest.INGEST_SUMMARY_SQL),
    (q.read_submissions, ingest.READ_SUBMISSIONS_SQL),
    (q.split_corrupt_documents, ingest.SPLIT_CORRUPT_DOCUMENTS_SQL),
    (q.resolve_pages, ingest.RESOLVE_PAGES_SQL),
    (q.registry_coverage, ingest.REGISTRY_COVERAGE_SQL),
    (q.curate_filings, curate.CURATED_FILINGS_SQL),
    (q.curated_rejects, curate.CURATED_REJECTS_SQL),
    (q.curated_month_slice, reports.CURATED_MONTH_SLICE_SQL),
    (q.refine_filings, reports.FILINGS_BY_COMPANY_YEAR_SQL),
    (q.refined_year_report, reports.REFINED_YEAR_REPORT_SQL),
    (q.stage_counts, reports.STAGE_COUNTS_SQL),
    (q.ingest_submissions, ingest.INGEST_SUBMISSIONS_SQL),
    (q.land_raw_batch, ingest.LAND_RAW_BATCH_SQL),
    (q.refresh_all_zones, ingest.REFRESH_ALL_ZONES_SQL),
    (q.role_access_matrix, governance.ROLE_ACCESS_MATRIX_SQL),
    (q.role_view_analyst, governance.ROLE_VIEW_ANALYST_SQL),
    (q.role_view_director, curate.CURATED_FILINGS_SQL),
    (q.publish_role_tables, governance.PUBLISH_ROLE_TABLES_SQL),
    (q.suppress_findings, scanning.SUPPRESS_FINDINGS_SQL),
    (q.findings_by_type, scanning.FINDINGS_BY_TYPE_SQL),
    (q.resolve_company_entities, entities.RESOLVE_COMPANY_ENTITIES_SQL),
    (q.curate_stream, curate.CURATED_FILINGS_SQL),
    (q.running_filings_by_year_stream, reports.FILINGS_BY_YEAR_SQL),
    (q.ingest_submissions_stream, ingest.INGEST_SUBMISSIONS_SQL),
    (q.update_lake, ingest.UPDATE_LAKE_SQL),
    (q.saved_queries_by_role, recurring.SAVED_QUERIES_BY_ROLE_SQL),
    (q.backfill_filings, ingest.BACKFILL_FILINGS_SQL),
    (q.landing_losses, repairs.LANDING_LOSSES_SQL),
    (q.consolidate_raw_zone, repairs.CONSOLIDATE_RAW_SQL),
    (q.repair_rejects, repairs.REPAIR_REJECTS_SQL),
    (q.company_name_history, entities.COMPANY_NAME_HISTORY_SQL),
    (q.filings_by_filer_agent_month, quality.FILINGS_BY_FILER_AGENT_MONTH_SQL),
    (q.write_filing_extract, ingest.FILING_EXTRACT_SQL),
    (q.build_filing_master, master.FILING_MASTER_SQL),
    (q.extend_registry, master.EXTENDED_REGISTRY_SQL),
    (q.curated_change_feed, ingest.CURATED_CHANGES_SQL),
    (q.profile_zones, profiles.PROFILE_ZONES_SQL),
    (q.triage_findings, scanning.TRIAGE_FINDINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_statement(spark, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    got = as_multiset(query(spark, tables_dir).collect())
    expected = as_multiset(duck_for(tables_dir).execute(sql).fetchall())
    assert got == expected


def test_ordered_reports_keep_their_order(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    rows = q.company_form_counts(spark, tables_dir).collect()
    keys = [(-r["year"], r["company_standardised"]) for r in rows]
    assert keys == sorted(keys)
    history = [r["filing_date"] for r in q.company_filing_history(spark, tables_dir).collect()]
    assert history == sorted(history, reverse=True)
    years = [r["filing_year"] for r in q.refined_year_report(spark, tables_dir).collect()]
    assert years[0] is None or None not in years
    assert [y for y in years if y is not None] == sorted(y for y in years if y is not None)
