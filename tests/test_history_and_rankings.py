"""Report versions, fiscal years, peer ranks, catalog and refetch list against plain-Python versions."""

import calendar
import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake import schemas as S
from ledgerlake.operators.catalog import describe_columns
from ledgerlake.operators.history import report_versions
from ledgerlake.operators.reports import refetch_list
from ledgerlake.plans import models as M

T0 = dt.datetime(2025, 3, 1)


def test_versions_follow_every_change_and_no_repeat(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("ab"), T0 + dt.timedelta(hours=6 * rng.randint(0, 60)), n, rng.choice(["x", None]), rng.choice([1, 1, 1, 2, None]))
        for n in range(250)
    ]
    got = report_versions(
        spark.createDataFrame(rows, "k string, at timestamp_ntz, id int, text string, value int").repartition(3),
        ["k"], ["text", "value"], at="at", ties=[F.col("id")],
    )
    expected = []
    for key in "ab":
        last = {at: (text, value) for k, at, _, text, value in sorted(rows, key=lambda r: r[2]) if k == key}
        starts = []
        for at in sorted(last):
            if not starts or starts[-1][1] != last[at]:
                starts.append((at, last[at]))
        ends = [at for at, _ in starts[1:]] + [None]
        expected += [(key, n, at, end, *v) for n, ((at, v), end) in enumerate(zip(starts, ends, strict=True), 1)]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_history_ends_with_the_latest_report(spark, data_root):
    history = jobs.income_statement_history(spark, os.path.join(data_root, "odd"))
    keys = ["symbol", "fiscal_date_ending"]
    current = history.groupBy(*keys).agg(F.count_if(F.col("valid_to").isNull()).alias("n"), F.min("version").alias("v"))
    assert current.filter("n <> 1 OR v <> 1").count() == 0 and current.count() > 0


def test_fiscal_years_end_in_the_companys_month(spark):
    months = {"A": " september ", "B": None, "C": "Sept", "D": "February"}
    companies = spark.createDataFrame(list(months.items()), "symbol string, fiscalyearend string")
    rng = random.Random(1)
    quarters = [
        (s, f"{rng.randint(2020, 2024)}-{m:02d}-28", rng.randint(1, 99)) for s in months for m in range(1, 13) for _ in range(3)
    ] + [("A", "2021-6-30", 5), ("Z", "2021-06-30", 5)]
    income = spark.createDataFrame(quarters, "symbol string, fiscaldateending string, totalrevenue int").select(
        "*", F.lit(None).cast("decimal(28,6)").alias("netincome")
    )
    balance = income.select("symbol", "fiscaldateending", F.col("totalrevenue").alias("totalassets")).unionByName(
        spark.createDataFrame([("A", "1999-06-30", 7)], "symbol string, fiscaldateending string, totalassets int")
    )
    cash = income.limit(0).select("symbol", "fiscaldateending", F.col("netincome").alias("operatingcashflow"))
    expected = defaultdict(list)
    for symbol, day, value in quarters[:-2]:
        year, month = int(day[:4]), int(day[5:7])
        last = {"A": 9, "D": 2}.get(symbol, 12)
        expected[symbol, year + (month > last)].append(value)
    got = {(r[0], r[1]): r for r in M.annual_summaries_by_year_end(companies, income, balance, cash).collect()}
    assert got.keys() == expected.keys()
    for (symbol, year), values in expected.items():
        row, last = got[symbol, year], {"A": 9, "D": 2}.get(symbol, 12)
        assert row["fiscal_year_end"] == dt.date(year, last, calendar.monthrange(year, last)[1])
        assert row["annual_revenue"] == sum(values) and row["annual_net_income"] is None
        assert row["avg_total_assets"] == pytest.approx(sum(values) / len(values))


def test_december_companies_have_the_same_figures_as_by_calendar_year(spark, data_root):
    tables = [jobs.raw_table(spark, os.path.join(data_root, "sf0.1"), name) for name in S.RAW_TABLES]
    tables[0] = tables[0].withColumn("fiscalyearend", F.lit("December"))
    by_year_end = M.annual_summaries_by_year_end(*tables).drop("fiscal_year_end")
    changes = M.summary_changes(M.annual_summaries(*tables), by_year_end)
    assert changes.count() == 0 and by_year_end.count() == M.annual_summaries(*tables).count()


def test_peers_with_equal_ratios_share_a_rank(spark):
    rng = random.Random(3)
    dim = [(f"C{i}", rng.choice(["bank", "bank", "bank", None])) for i in range(60)]
    fact = [
        (s, y, rng.choice([None, 0, 10, 20, 50]), rng.choice([None, -5, 0, 5, 10]), rng.choice([None, 100.0, 400.0]))
        for s, _ in dim for y in range(2020, 2024) if rng.random() < 0.8
    ]
    got = M.sector_peer_ranking(
        spark.createDataFrame(fact + [("none", 2020, 1, 1, 1.0)], "company_symbol string, fiscal_year int, total_revenue int, net_income int, total_assets double"),
        spark.createDataFrame(dim, "company_symbol string, company_sector string"),
    ).collect()
    revenue, sector = {(s, y): r for s, y, r, _, _ in fact}, dict(dim)
    ratio = lambda a, b: a / b if a is not None and b is not None and b > 0 else None
    ratios = {}
    for s, y, r, n, a in fact:
        growth = ratio(r, revenue.get((s, y - 1)))
        ratios[s, y] = (ratio(n, r), ratio(n, a), None if growth is None else growth - 1)
    assert len(got) == len(fact)
    for row in got:
        s, y = row["company_symbol"], row["fiscal_year"]
        peers = [v for (s2, y2), v in ratios.items() if y2 == y and sector[s2] == sector[s]]
        assert row["n_peers"] == len(peers)
        for k, name in enumerate(["net_margin", "return_on_assets", "revenue_growth"]):
            own = ratios[s, y][k]
            assert row[name] == own
            assert row[f"{name}_rank"] == (None if own is None else 1 + sum(p[k] is not None and p[k] > own for p in peers))


def test_columns_are_described_exactly(spark, data_root):
    table = jobs.raw_table(spark, os.path.join(data_root, "odd"), "company_overview").withColumn("d", F.lit(1.5))
    rows = table.collect()
    for r in describe_columns(table, "t", ["_load_timestamp"]).collect():
        values = [row[r["column_name"]] for row in rows]
        present = [v for v in values if v is not None]
        is_text = r["data_type"] == "string"
        assert (r["n_rows"], r["n_nulls"]) == (len(rows), len(rows) - len(present))
        assert r["n_distinct"] == (None if r["data_type"] == "double" else len(set(present)))
        assert r["n_blank"] == (sum(not v.strip() for v in present) if is_text else None)
        assert r["max_length"] == (max(map(len, present), default=None) if is_text else None)
    empty = describe_columns(table.limit(0), "t").collect()
    assert len(empty) == len(table.columns) and {(r["n_rows"], r["n_nulls"]) for r in empty} == {(0, 0)}


def test_refetch_list_counts_failures_since_the_last_success(spark):
    rng = random.Random(8)
    good = '{"symbol": "A", "quarterlyReports": [{"fiscalDateEnding": "2024-03-31"}]}'  # made up for the test
    rows = []
    for n in range(300):
        endpoint, ok = rng.choice(S.STATEMENT_ENDPOINTS), rng.random() < 0.3
        at = T0 + dt.timedelta(hours=rng.randint(0, 40))
        rows.append((n, endpoint, rng.choice([" a", "B", "c", "D", *"efghijkl"]), "run", at, at, 200 if ok else 503, good if ok else None))
    got = {tuple(r[:2]): tuple(r[2:]) for r in refetch_list(spark.createDataFrame(rows + rows[:9], S.LANDED_RESPONSES)).collect()}
    expected = {}
    for symbol in {r[2].strip().upper() for r in rows}:
        for endpoint in S.ENDPOINTS:
            own = sorted((r[4], r[0], r[6]) for r in rows if r[1] == endpoint and r[2].strip().upper() == symbol)
            last_ok = max((r for r in own if r[2] == 200), default=None)
            if not own:
                expected[endpoint, symbol] = ("never_requested", None, None, 0)
            elif own[-1][2] != 200:
                failed = [r for r in own if last_ok is None or r > last_ok]
                expected[endpoint, symbol] = ("http_error", own[-1][0], last_ok and last_ok[0], len(failed))
    assert got == expected
