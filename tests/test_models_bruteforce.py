"""Curated tables, indicators, repairs and JSON rewrites against plain-Python versions."""

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs, schemas as S
from ledgerlake.operators import repair
from tests.test_documents_bruteforce import clean, coerce, landed, parse_object, real_date, status

WS = re.compile(r"^[\s\u0085   -     　]+|[\s\u0085   -     　]+$")


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def test_financial_reports_annual(spark, base):
    types = {"INCOME_STATEMENT": "income_statement", "BALANCE_SHEET": "balance_sheet", "CASH_FLOW": "cash_flow"}
    chosen = {}
    for r in landed(base):
        if r["endpoint"] not in types or status(r) != "ok":
            continue
        d = dict(parse_object(r["body"]))
        sym = d.get("symbol")
        if sym is None or sym.strip() == "":
            continue
        for i, rep in enumerate(d.get("annualReports") or []):
            e = dict(rep)
            if not real_date(e.get("fiscalDateEnding")):
                continue
            key = (sym, e["fiscalDateEnding"], types[r["endpoint"]])
            order = (r["fetched_at"], r["response_id"], i)
            if key not in chosen or order < chosen[key][0]:
                chosen[key] = (order, e)
    expected = {}
    for (sym, fde, rt), (_, e) in chosen.items():
        cur = e.get("reportedCurrency")
        cur = None if cur in ("None", "-") else cur
        for k, v in e.items():
            if k in ("fiscalDateEnding", "reportedCurrency"):
                continue
            value = coerce(v)
            if value is not None:
                expected[(sym, fde, rt, clean(k))] = (cur, value)
    got = {
        (r["symbol"], r["fiscal_date_ending"].isoformat(), r["report_type"], r["metric_name"]): (
            r["reported_currency"], r["metric_value"]
        )
        for r in jobs.financial_reports_annual(spark, base).collect()
    }
    assert got == expected


def test_economic_indicators(spark, base):
    latest = {}
    for r in table(base, "macro_series"):
        if r["series"] not in ("CPI", "INFLATION", "RETAIL_SALES") or not real_date(r["obs_date"]):
            continue
        key = (r["series"], r["obs_date"])
        if key not in latest or (r["fetched_at"], r["value"] or "") > (latest[key][0], latest[key][1] or ""):
            latest[key] = (r["fetched_at"], r["value"])
    rows = collections.defaultdict(lambda: [None, None, None])
    pos = {"CPI": 0, "INFLATION": 1, "RETAIL_SALES": 2}
    for (series, d), (_, v) in latest.items():
        rows[d][pos[series]] = coerce(v)
    expected = {d: tuple(v) for d, v in rows.items()}
    got = {
        r["indicator_date"].isoformat(): (r["cpi_value"], r["inflation_value"], r["retail_sales_value"])
        for r in jobs.economic_indicators(spark, base).collect()
    }
    assert got == expected


def test_dim_date(spark, base):
    dates = [
        dt.date.fromisoformat(r["fiscaldateending"])
        for name in ("income_statement", "balance_sheet", "cash_flow")
        for r in table(base, name)
        if real_date(r["fiscaldateending"])
    ]
    lo, hi = min(dates), max(dates)
    got = sorted((r["date_key"], r["year"], r["quarter"], r["month"], r["day"]) for r in jobs.dim_date(spark, base).collect())
    assert len(got) == (hi - lo).days + 1
    assert got[0][0] == lo and got[-1][0] == hi
    for d, y, q, m, day in got:
        assert (y, q, m, day) == (d.year, (d.month - 1) // 3 + 1, d.month, d.day)


def test_curated_and_dim_companies(spark, base):
    limits = S.CURATED_COMPANIES.max_lengths
    fits = {
        r["symbol"]
        for r in table(base, "company_overview")
        if all(r[c] is None or len(r[c]) <= n for c, n in limits.items() if c in r)
    }
    curated = jobs.curated_companies(spark, base).collect()
    assert {r["symbol"] for r in curated} == fits
    dim = jobs.dim_companies(spark, base).collect()
    assert {r["company_symbol"] for r in dim} == fits


def test_trim_and_blank(spark, base):
    rows = {r["symbol"]: r for r in table(base, "company_overview")}
    cols = S.PROFILE_TEXT_COLUMNS[1:]
    for r in jobs.trim_strings(spark, base).collect():
        for c in cols:
            raw = rows[r["symbol"]][c]
            assert r[c] == (None if raw is None else WS.sub("", raw))
    for r in jobs.blank_to_null(spark, base).collect():
        for c in cols:
            raw = rows[r["symbol"]][c]
            assert r[c] == (None if raw is None or WS.sub("", raw) == "" else raw)


def test_trim_and_blank_on_odd_whitespace(spark):
    # Made-up profile text for the test, with tabs, no-break and ideographic spaces.
    df = spark.createDataFrame(
        [("A", "  Bank\tof X 　", "   "), ("B", None, "")], "symbol string, name string, sector string"
    )
    trimmed = {r["symbol"]: (r["name"], r["sector"]) for r in repair.trim_strings(df, ["symbol"]).collect()}
    assert trimmed == {"A": ("Bank\tof X", ""), "B": (None, "")}
    blanked = {r["symbol"]: (r["name"], r["sector"]) for r in repair.blank_to_null(df, ["symbol"]).collect()}
    assert blanked == {"A": ("  Bank\tof X 　", None), "B": (None, None)}


def test_rewrite_json_keys(spark, base):
    def rewrite(body):
        if body is None:
            return None, False
        try:
            d = json.loads(body)
        except ValueError:
            return body, False
        if not isinstance(d, dict):
            return body, False
        out = dict(d)
        for src, dst in (("52WeekHigh", "WeekHigh52"), ("52WeekLow", "WeekLow52")):
            if src in out:
                out[dst] = out.pop(src)
        out.pop("Description", None)
        out.setdefault("AssetType", "Common Stock")
        return out, out != d

    overview = {r["response_id"]: r["body"] for r in landed(base) if r["endpoint"] == "OVERVIEW"}
    overview_df = spark.createDataFrame(list(overview.items()), "response_id bigint, body string")
    got = {
        r["response_id"]: (r["body"], r["changed"])
        for r in repair.rewrite_json_keys(
            overview_df, "body", {"52WeekHigh": "WeekHigh52", "52WeekLow": "WeekLow52"}, ["Description"],
            {"AssetType": "Common Stock"},
        ).collect()
    }
    assert set(got) == set(overview)
    for rid, body in overview.items():
        want, changed = rewrite(body)
        text, flag = got[rid]
        assert flag == changed
        assert (json.loads(text) if isinstance(want, dict) else text) == want


def test_quarantine_rows_and_summary(spark, base):
    q = jobs.quarantine_rows(spark, base).collect()
    assert len({r["quarantine_id"] for r in q}) == len(q)
    assert {r["table_name"] for r in q} <= {"company_overview", "income_statement", "balance_sheet", "cash_flow"}
    for r in q:
        content = json.loads(r["data_content"])
        assert r["reason"] and "symbol" in content
    summary = {(r["table_name"], r["reason"]): r["n_rows"] for r in jobs.quarantine_summary(spark, base).collect()}
    assert sum(summary.values()) == len(q)
