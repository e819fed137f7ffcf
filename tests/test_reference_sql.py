"""Queries whose result the tables fix exactly, against their DuckDB statements."""

import os

import pytest

from ledgerlake import jobs
from ledgerlake.operators import repair, reports
from ledgerlake.plans import models
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = [
    ("annual_income", jobs.annual_income, models.ANNUAL_INCOME_SQL),
    ("annual_balance", jobs.annual_balance, models.ANNUAL_BALANCE_SQL),
    ("annual_cash_flow", jobs.annual_cash_flow, models.ANNUAL_CASH_FLOW_SQL),
    ("annual_summaries", jobs.annual_summaries, models.ANNUAL_SUMMARIES_SQL),
    ("stage_companies", jobs.stage_companies, models.STAGE_COMPANIES_SQL),
    ("sector_annual_totals", jobs.sector_annual_totals, models.SECTOR_ANNUAL_TOTALS_SQL),
    ("late_arrival_report", jobs.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_response_report", jobs.duplicate_response_report, reports.DUPLICATE_RESPONSE_REPORT_SQL),
    ("orphan_statements", jobs.orphan_statements, reports.ORPHAN_STATEMENTS_SQL),
    ("ttm_reconciliation", jobs.ttm_reconciliation, reports.TTM_RECONCILIATION_SQL),
    ("quarterly_coverage_gaps", jobs.quarterly_coverage_gaps, reports.QUARTERLY_COVERAGE_GAPS_SQL),
    ("backfill_reported_currency", jobs.backfill_reported_currency, repair.BACKFILL_REPORTED_CURRENCY_SQL),
    ("lookup_company_key", jobs.lookup_company_key, repair.LOOKUP_COMPANY_KEY_SQL),
    ("quarterly_metrics_long", jobs.quarterly_metrics_long, jobs.QUARTERLY_METRICS_LONG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    result = job(spark, base)
    expected = duck_views(base).execute(sql)
    columns = [d[0] for d in expected.description]
    assert columns == result.columns
    assert_same_rows(result.collect(), expected.fetchall(), columns)
