"""Changes of the annual summary, replayed reports and the audit of statements, on landed responses."""

import datetime as dt
import json
import os
import tempfile

from ledgerlake import schemas as S
from ledgerlake.operators.reports import solvency_trend, statement_consistency_audit
from ledgerlake.operators.screening import parse_responses
from ledgerlake.plans import loads as L
from ledgerlake.plans import models as M
from ledgerlake.plans import pipeline as P
from ledgerlake.sources import read_landed_responses
from ledgerlake.sources.warehouse import Warehouse

T0 = dt.datetime(2025, 1, 6, 2, 0)


def _response(n, endpoint, reports, hours=0):
    # Made-up statement bodies for the test.
    body = json.dumps({"symbol": "AAA", "annualReports": [], "quarterlyReports": reports})
    at = T0 + dt.timedelta(hours=hours)
    return (n, endpoint, "aaa", "run-1", at, at, 200, body)


def test_changes_turn_the_old_summary_into_the_new_one(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    wh = Warehouse(spark, base, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def summary():
        return {tuple(r[:2]): tuple(r[2:]) for r in M.annual_summaries(*[wh.raw(s.name, s.schema) for s in S.RAW_TABLES.values()]).collect()}

    before = summary()
    changes = P.annual_summary_changes(wh, read_landed_responses(spark, base), "run", T0).collect()
    after = summary()
    for r in changes:
        key, old = (r[0], r[1]), before.get((r[0], r[1]))
        assert r["change"] == ("new" if old is None else "changed") and old != after[key]
        assert tuple(r[4::2]) == (old or (None,) * 4)
        before[key] = tuple(r[3::2])
    assert before == after and {r["change"] for r in changes} >= {"new"}
    assert P.annual_summary_changes(wh, read_landed_responses(spark, base), "again", T0).count() == 0


def test_misspelt_periods_are_replayed_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, root)
    reports = [("2024-6-30", "1"), ("20240930", "2"), ("2024-02-30", "3"), (" 2024-12-31", "4"), ("2024-12-31", "5"), ("2024-06-30 ", "6")]
    rows = [_response(1, "INCOME_STATEMENT", [{"fiscalDateEnding": d, "totalRevenue": v} for d, v in reports])]
    responses = spark.createDataFrame(rows, S.LANDED_RESPONSES)
    got = P.replay_quarantined_reports(wh, responses, "run", T0)
    assert {(r["fiscaldateending"], r["metric_name"], int(r["metric_value"])) for r in got.collect()} == {
        ("2024-06-30", "totalrevenue", 1), ("2024-09-30", "totalrevenue", 2),
    }
    assert P.replay_quarantined_reports(wh, responses, "second", T0).count() == 0
    assert wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema).count() == 3
    assert L.read_quarantine(wh).filter("record_id LIKE '%02-30'").count() > 0


def test_statements_are_aligned_where_any_lacks_a_quarter(spark):
    balance = {"totalAssets": "100", "totalLiabilities": "60", "totalShareholderEquity": "30"}
    rows = [
        _response(1, "BALANCE_SHEET", [{"fiscalDateEnding": "2024-03-31", "totalAssets": "1"}]),
        _response(2, "BALANCE_SHEET", [
            {"fiscalDateEnding": "2024-03-31", **balance}, {"fiscalDateEnding": "2024-03-31", "totalAssets": "7"},
            {"fiscalDateEnding": "2024-6-30", **balance}, {"fiscalDateEnding": "2024-09-30", "totalAssets": "None"},
        ], hours=1),
        _response(3, "INCOME_STATEMENT", [{"fiscalDateEnding": "2024-03-31", "netIncome": None}, {"fiscalDateEnding": "2024-03-31", "netIncome": "9"}]),
        _response(4, "CASH_FLOW", [{"fiscalDateEnding": "2024-12-31", "netIncome": "5"}, {"fiscalDateEnding": "2024-03-31", "netIncome": "4"}]),
    ]
    parsed = parse_responses(spark.createDataFrame(rows, S.LANDED_RESPONSES))
    got = {str(r[1]): [None if v is None else int(v) for v in r[2:]] for r in statement_consistency_audit(parsed).collect()}
    assert got == {
        "2024-03-31": [100, 60, 30, 10, None, 4, None],
        "2024-09-30": [None] * 7,
        "2024-12-31": [None, None, None, None, None, 5, None],
    }


def test_metric_names_that_clean_alike_give_one_row(spark):
    report = {"fiscalDateEnding": "2024-12-31", "net Income": "None", "net_income": "2", "Net_Income": "3", "ebit": "4"}
    body = json.dumps({"symbol": "AAA", "annualReports": [report], "quarterlyReports": [{"fiscalDateEnding": "2024-12-31"}]})
    row = (1, "INCOME_STATEMENT", "AAA", "run-1", T0, T0, 200, body)
    parsed = parse_responses(spark.createDataFrame([row], S.LANDED_RESPONSES), annual=True)
    got = sorted((r["metric_name"], int(r["metric_value"])) for r in M.financial_reports_annual(parsed, T0).collect())
    assert got == [("ebit", 4), ("net_income", 2)]


def test_solvency_trend_counts_falling_quarters(spark):
    def trend(*quarters):
        reports = [{"fiscalDateEnding": d, "totalShareholderEquity": e, "totalAssets": a} for d, e, a in quarters]
        rows = [_response(1, "BALANCE_SHEET", reports)]
        got = solvency_trend(parse_responses(spark.createDataFrame(rows, S.LANDED_RESPONSES))).collect()
        return [(str(r[1]), *[None if v is None else round(v, 6) for v in r[2:]]) for r in got]

    year = [("2024-12-31", "10", "100"), ("2024-09-30", "20", "100"), ("2024-06-30", "30", "100"), ("2024-03-31", "25", "100")]
    assert trend(*year, ("2023-12-31", "40", "100")) == [("2024-12-31", 0.1, -0.3, 2)]
    assert trend(("2025-03-31", None, "5"), ("2024-12-30", "15", "100"), *year) == [("2024-12-30", 0.15, None, 2)]
    assert trend(year[0], year[2], year[3]) == [("2024-12-31", 0.1, None, 0)]
    assert trend(("2024-12-31", "3", "30"), ("2024-09-30", "6", "30")) == [("2024-12-31", 0.1, None, 1)]
    assert trend(("2024-12-31", "3", "0"), ("2024-2-30", "6", "30")) == []
