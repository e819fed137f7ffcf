"""Stable-id laws and the annual fact table's indicator means."""

import collections
import os

import pyarrow.parquet as pq

from ledgerlake import jobs
from tests.test_documents_bruteforce import coerce, real_date


def test_stable_ids(spark, data_root):
    base = os.path.join(data_root, "odd")
    a = {r.response_id: r.row_id for r in jobs.assign_stable_ids(spark, base, "run-a").collect()}
    again = {r.response_id: r.row_id for r in jobs.assign_stable_ids(spark, base, "run-a").collect()}
    b = {r.response_id: r.row_id for r in jobs.assign_stable_ids(spark, base, "run-b").collect()}
    ids = {r["response_id"] for r in pq.read_table(os.path.join(base, "api_responses.parquet")).to_pylist()}
    assert set(a) == ids and len(set(a.values())) == len(a)
    assert a == again
    assert all(a[k] != b[k] for k in a)


def test_fact_indicator_means(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    latest = {}
    for r in pq.read_table(os.path.join(base, "macro_series.parquet")).to_pylist():
        if r["series"] in ("CPI", "INFLATION", "RETAIL_SALES") and real_date(r["obs_date"]):
            key = (r["series"], r["obs_date"])
            if key not in latest or (r["fetched_at"], r["value"] or "") > (latest[key][0], latest[key][1] or ""):
                latest[key] = (r["fetched_at"], r["value"])
    per_year = collections.defaultdict(list)
    for (series, d), (_, v) in latest.items():
        value = coerce(v)
        if value is not None:
            per_year[(series, int(d[:4]))].append(float(value))
    fact = jobs.fact_financial_metrics_annual(spark, base).collect()
    summary = {(r.company_symbol, r.fiscal_year) for r in jobs.annual_summaries(spark, base).collect()}
    assert {(r.company_symbol, r.fiscal_year) for r in fact} == summary
    for r in fact:
        for series, got in (("CPI", r.avg_cpi), ("INFLATION", r.avg_inflation), ("RETAIL_SALES", r.avg_retail_sales)):
            vals = per_year.get((series, r.fiscal_year))
            if not vals:
                assert got is None
            else:
                assert abs(got - sum(vals) / len(vals)) <= 1e-9 * max(1.0, abs(got))
