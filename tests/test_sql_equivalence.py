"""Each job's result equals the SQL statement of its result, run by DuckDB on the same
tables, on the small scale factor and on the table copy with odd rows."""

import pytest

from lendwise.plans import audits, catalog, checks, cleaning, reports

from .compare import assert_same_rows, duck

CASES = [
    ("null_token_scan", cleaning.null_token_scan, cleaning.NULL_TOKEN_SCAN_SQL, False),
    ("clean_loans", cleaning.clean_loans, cleaning.CLEAN_LOANS_SQL, False),
    ("clean_customers", cleaning.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL, False),
    ("clean_loan_with_region", cleaning.clean_loan_with_region, cleaning.CLEAN_LOAN_WITH_REGION_SQL, False),
    ("clean_state_region", cleaning.clean_state_region, cleaning.CLEAN_STATE_REGION_SQL, False),
    ("repair_customer_ids", cleaning.repair_customer_ids, cleaning.REPAIR_CUSTOMER_IDS_SQL, False),
    ("dedupe_loan_rows", cleaning.dedupe_loan_rows, cleaning.DEDUPE_LOAN_ROWS_SQL, False),
    ("latest_loans", cleaning.latest_loans, cleaning.LATEST_LOANS_SQL, False),
    ("loan_status_changes", cleaning.loan_status_changes, cleaning.LOAN_STATUS_CHANGES_SQL, False),
    ("classify_loans", reports.classify_loans, reports.CLASSIFY_LOANS_SQL, False),
    ("loans_with_customers", reports.loans_with_customers, reports.LOANS_WITH_CUSTOMERS_SQL, False),
    ("approval_rate_by_segment", reports.approval_rate_by_segment, reports.APPROVAL_RATE_BY_SEGMENT_SQL, False),
    ("performance_by_segment", reports.performance_by_segment, reports.PERFORMANCE_BY_SEGMENT_SQL, False),
    ("regional_loan_trends", reports.regional_loan_trends, reports.REGIONAL_LOAN_TRENDS_SQL, False),
    ("regional_loan_trends_fan_out", reports.regional_loan_trends_fan_out, reports.REGIONAL_LOAN_TRENDS_FAN_OUT_SQL, False),
    ("regional_trends_by_subregion", reports.regional_trends_by_subregion, reports.REGIONAL_TRENDS_BY_SUBREGION_SQL, False),
    ("regional_trends_report", reports.regional_trends_report, reports.REGIONAL_TRENDS_REPORT_SQL, True),
    ("regional_trends_report_fan_out", reports.regional_trends_report_fan_out, reports.REGIONAL_TRENDS_REPORT_FAN_OUT_SQL, True),
    ("loan_purpose_trends", reports.loan_purpose_trends, reports.LOAN_PURPOSE_TRENDS_SQL, False),
    ("default_rate_by_purpose_year", reports.default_rate_by_purpose_year, reports.DEFAULT_RATE_BY_PURPOSE_YEAR_SQL, False),
    ("file_arrival_summary", audits.file_arrival_summary, audits.FILE_ARRIVAL_SUMMARY_SQL, False),
    ("yearly_count_reconciliation", audits.yearly_count_reconciliation, audits.YEARLY_COUNT_RECONCILIATION_SQL, False),
    ("orphan_loans", audits.orphan_loans, audits.ORPHAN_LOANS_SQL, False),
    ("hot_borrower_concentration", audits.hot_borrower_concentration, audits.HOT_BORROWER_CONCENTRATION_SQL, True),
    ("purpose_lookup_coverage", audits.purpose_lookup_coverage, audits.PURPOSE_LOOKUP_COVERAGE_SQL, False),
    ("state_lookup_integrity", audits.state_lookup_integrity, audits.STATE_LOOKUP_INTEGRITY_SQL, False),
    ("unparsable_numeric_values", audits.unparsable_numeric_values, audits.UNPARSABLE_NUMERIC_VALUES_SQL, False),
    ("customer_id_collisions", audits.customer_id_collisions, audits.CUSTOMER_ID_COLLISIONS_SQL, False),
    ("check_not_null", checks.check_not_null, checks.CHECK_NOT_NULL_SQL, False),
    ("check_unique", checks.check_unique, checks.CHECK_UNIQUE_SQL, False),
    ("check_range", checks.check_range, checks.CHECK_RANGE_SQL, False),
    ("check_pattern", checks.check_pattern, checks.CHECK_PATTERN_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, folder, name, job, sql, ordered):
    assert_same_rows(job(spark, folder), duck(folder), sql, ordered=ordered)


CATALOG_CASES = [
    ("column_profile", catalog.column_profile, catalog.COLUMN_PROFILE_SQL),
    ("infer_column_types", catalog.infer_column_types, catalog.INFER_COLUMN_TYPES_SQL),
    ("learn_validation_rules", catalog.learn_validation_rules, catalog.LEARN_VALIDATION_RULES_SQL),
    ("schema_drift_report", catalog.schema_drift_report, catalog.SCHEMA_DRIFT_REPORT_SQL),
    ("dataset_columns_lookup", catalog.dataset_columns_lookup, catalog.DATASET_COLUMNS_LOOKUP_SQL),
    ("catalog_raw_datasets", catalog.catalog_raw_datasets, catalog.CATALOG_RAW_DATASETS_SQL),
    ("validate_raw_datasets", checks.validate_raw_datasets, checks.VALIDATE_RAW_DATASETS_SQL),
    ("validation_summary", checks.validation_summary, checks.VALIDATION_SUMMARY_SQL),
    ("write_validation_history", checks.write_validation_history, checks.WRITE_VALIDATION_HISTORY_SQL),
    ("learn_and_store_rules", catalog.learn_and_store_rules, catalog.LEARN_AND_STORE_RULES_SQL),
    ("replace_table_roundtrip", cleaning.replace_table_roundtrip, cleaning.REPLACE_TABLE_ROUNDTRIP_SQL),
    ("clean_raw_datasets", cleaning.clean_raw_datasets, cleaning.CLEAN_RAW_DATASETS_SQL),
    ("publish_marts", reports.publish_marts, reports.PUBLISH_MARTS_SQL),
]


def test_stored_rules_match_their_sql_as_json(spark, folder):
    import json

    def parsed(rows):
        return sorted((r[0], r[1], r[2], r[3], r[4], json.dumps(json.loads(r[5])) if r[5] else None) for r in rows)

    got = parsed(catalog.store_rules_in_catalog(spark, folder).collect())
    want = parsed(duck(folder).execute(catalog.STORE_RULES_IN_CATALOG_SQL).fetchall())
    assert got == want


@pytest.mark.parametrize("name,job,sql", CATALOG_CASES, ids=[c[0] for c in CATALOG_CASES])
def test_catalog_job_matches_its_sql(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)
