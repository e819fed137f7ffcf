"""Merged load partitions, the origin of annual figures and master records of filers."""

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake import schemas as S
from ledgerlake.plans import pipeline as P
from ledgerlake.plans.loads import read_quarantine
from ledgerlake.sources import read_landed_responses
from ledgerlake.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 6, 1, 2, 0)


def _tables(wh):
    return {s.name: sorted(map(repr, wh.raw(s.name, s.load_schema).collect())) for s in S.RAW_TABLES.values()}


def _files(df):
    return df.select(F.input_file_name()).distinct().count()


def test_compaction_keeps_every_row_and_is_done_once(spark, data_root):
    base = os.path.join(data_root, "odd")
    wh = Warehouse(spark, base, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    responses = read_landed_responses(spark, base)
    P.load_history(wh, responses, "history", T0)
    one_run = Warehouse(spark, base, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    P.load_raw_tables(one_run, responses, "once", T0)
    before = _tables(wh)
    assert before == _tables(one_run)
    reader = wh.appended("income_statement", S.INCOME_STATEMENT.schema)
    files, rows = _files(reader), reader.count()
    merged = P.compact_raw_tables(wh)
    assert merged["income_statement"] == ["history-0", "history-1", "history-2"]
    assert _tables(wh) == before and reader.count() == rows
    assert _files(wh.appended("income_statement", S.INCOME_STATEMENT.schema)) < files
    assert not any(P.compact_raw_tables(wh).values())
    P.load_raw_tables(wh, responses, "again", T0)
    assert _tables(wh) == before
    for spec in S.RAW_TABLES.values():
        assert wh.publish_appended(spec).count() == len(before[spec.name])


def _warehouse_with_runs(spark, runs):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, root)
    for run in runs:
        _append(wh, run)
    return wh


def _append(wh, run):
    row = wh.spark.createDataFrame([(run,)], "symbol string")
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.CASH_FLOW.load_schema.fields[1:]]
    wh.append_run(S.CASH_FLOW.name, row.select("symbol", *columns), run)


def _symbols(wh):
    return sorted(r[0] for r in wh.raw(S.CASH_FLOW.name, S.CASH_FLOW.schema).collect())


def test_unfinished_and_overlapping_merges_double_nothing(spark, monkeypatch):
    wh = _warehouse_with_runs(spark, ["a", "b"])
    with monkeypatch.context() as patch:
        # Stops after the merged files are written and before the log names them.
        patch.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            wh.compact(S.CASH_FLOW)
    assert _symbols(wh) == ["a", "b"] and wh.merged_runs(S.CASH_FLOW.name) == []
    with monkeypatch.context() as patch:
        # Two merges at the same time: neither sees the other's line in the log.
        patch.setattr(Warehouse, "merged_runs", lambda *_: [])
        wh.compact(S.CASH_FLOW)
        _append(wh, "c")
        wh.compact(S.CASH_FLOW)
    assert _symbols(wh) == ["a", "b", "c"]
    _append(wh, "d")
    wh.compact(S.CASH_FLOW)
    _append(wh, "e")
    assert _symbols(wh) == ["a", "b", "c", "d", "e"]
    assert [r[0] for r in wh.run_rows(S.CASH_FLOW.name, S.CASH_FLOW.schema, "a").collect()] == ["a"]
    assert wh.appended(S.CASH_FLOW.name, S.CASH_FLOW.schema, exclude_run="a").count() == 4


def test_compaction_of_a_table_without_loads(spark):
    assert _warehouse_with_runs(spark, []).compact(S.CASH_FLOW) == []
    assert _warehouse_with_runs(spark, ["a"]).compact(S.CASH_FLOW) == []


def test_withdrawn_run_leaves_the_tables_as_if_it_never_came(spark):
    def response(n, batch, periods):
        # Made-up statement bodies for the test.
        reports = [{"fiscalDateEnding": p, "totalRevenue": str(n)} for p in periods]
        body = json.dumps({"symbol": "AAA", "annualReports": [], "quarterlyReports": reports})
        at = T0 + dt.timedelta(hours=n)
        return (n, S.ENDPOINT_INCOME, "AAA", batch, at, at, 200, body)

    q1, q2, q3 = "2025-03-31", "2025-06-30", "2025-09-30"
    rows = [response(1, "faulty", [q1, q2]), response(2, "good", [q2, q3]), response(3, None, [q2])]
    responses = spark.createDataFrame(rows, S.LANDED_RESPONSES)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, root)

    def income():
        table = wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.load_schema)
        return {(r["fiscaldateending"], r["response_id"], r["batch_id"]) for r in table.collect()}

    P.load_raw_tables(wh, responses, "first", T0)
    assert income() == {(q1, 1, "faulty"), (q2, 1, "faulty"), (q3, 2, "good")}
    assert P.most_loaded_batch(wh) == "faulty"
    changes = P.withdraw_ingestion_run(wh, responses, "faulty", "withdrawal", T0).collect()
    table = S.INCOME_STATEMENT.name
    assert sorted(map(tuple, changes)) == [(table, "AAA", q1, "removed", 1, None), (table, "AAA", q2, "replaced", 1, 2)]
    assert income() == {(q2, 2, "good"), (q3, 2, "good")}
    assert wh.publish_appended(S.INCOME_STATEMENT).count() == 2
    assert wh.compact(S.INCOME_STATEMENT) == ["first", "withdrawal"]
    assert wh.publish_appended(S.INCOME_STATEMENT).count() == 2
    assert P.withdraw_ingestion_run(wh, responses, "faulty", "second", T0).count() == 0
    assert income() == {(q2, 2, "good"), (q3, 2, "good")}


def test_withdrawal_loads_only_documents_of_companies_that_lost_rows(spark):
    def response(n, endpoint, symbol, batch, periods=()):
        # Made-up bodies for the test.
        reports = [{"fiscalDateEnding": p, "totalRevenue": str(n)} for p in periods]
        body = {"symbol": symbol, "quarterlyReports": reports} if periods else {"Symbol": symbol, "Name": str(n)}
        at = T0 + dt.timedelta(hours=n)
        return (n, endpoint, symbol, batch, at, at, 200, json.dumps(body))

    rows = [
        response(1, S.ENDPOINT_INCOME, "AAA", "faulty", ["2025-03-31"]),
        response(2, S.ENDPOINT_INCOME, "AAA", "good", ["2025-03-31"]),
        response(3, S.ENDPOINT_INCOME, "BBB", "good", ["2025-03-31", "not a date"]),
        response(4, S.ENDPOINT_OVERVIEW, "CCC", "faulty"),
        response(5, S.ENDPOINT_OVERVIEW, "CCC", "good"),
        response(6, S.ENDPOINT_OVERVIEW, "D" * 51, "good"),
    ]
    responses = spark.createDataFrame(rows, S.LANDED_RESPONSES)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, root)
    P.load_raw_tables(wh, responses, "first", T0)
    wh.withdraw("faulty")  # as by a withdrawal that stopped before its loads
    P.withdraw_ingestion_run(wh, responses, "faulty", "withdrawal", T0)
    for spec, expected in ((S.INCOME_STATEMENT, {("AAA", 2), ("BBB", 3)}), (S.COMPANY_OVERVIEW, {("CCC", 5)})):
        assert {(r["symbol"], r["response_id"]) for r in wh.raw(spec.name, spec.load_schema).collect()} == expected
    # The others' faulty reports were rejected by the first load, and are not read again.
    quarantined = [r["table_name"] for r in read_quarantine(wh).collect()]
    assert sorted(quarantined) == [S.COMPANY_OVERVIEW.name, S.INCOME_STATEMENT.name]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lineage_adds_up_to_the_summary(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    wh = Warehouse(spark, base, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    responses = read_landed_responses(spark, base)
    values = defaultdict(list)
    lineage = P.annual_figure_lineage(wh, responses, "run", T0).collect()
    for r in lineage:
        values[r["company_symbol"], r["fiscal_year"], r["figure"]].append(r["quarter_value"])
    figures = {}
    for row in spark.table("analytics.annual_summaries").collect():
        for figure in row.asDict().keys() - {"company_symbol", "fiscal_year"}:
            if row[figure] is not None:
                figures[row["company_symbol"], row["fiscal_year"], figure] = row[figure]
    assert figures.keys() == values.keys()
    for key, quarters in values.items():
        total = sum(quarters) / (len(quarters) if key[2] == "avg_total_assets" else 1)
        assert float(figures[key]) == pytest.approx(float(total))
    runs = {r["response_id"]: (r["batch_id"], r["fetched_at"]) for r in responses.collect()}
    assert all((r["batch_id"], r["fetched_at"]) == runs.get(r["response_id"], (None, None)) for r in lineage)
    stored = {tuple(r) for r in wh.snapshot("income_statement").select("symbol", "fiscaldateending").collect()}
    for r in lineage:
        if r["figure"] == "annual_revenue":
            assert (r["response_id"] is None) == ((r["company_symbol"], str(r["fiscal_date_ending"])) in stored)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_master_records_match_a_plain_reading(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    group = {r["symbol"]: r["group_id"] for r in jobs.company_identity_groups(spark, base).collect()}
    asked = {r["response_id"]: r["requested_symbol"] for r in read_landed_responses(spark, base).collect()}
    profiles = defaultdict(list)
    for r in jobs.raw_table(spark, base, "company_overview").collect():
        if r["symbol"] is not None:
            # Older than any fetch; of the stored rows, the lowest symbol is the newest.
            profiles[group[r["symbol"].strip().upper()]].append(((1, r["symbol"].encode()), r))
    for r in jobs.flatten_profiles(spark, base).collect():
        if asked[r["response_id"]] is not None:
            age = (0, -(r["fetched_at"] - dt.datetime(1970, 1, 1)).total_seconds(), -r["response_id"])
            profiles[group[asked[r["response_id"]].strip().upper()]].append((age, r))
    got = {r["group_id"]: r for r in jobs.company_master_records(spark, base).collect()}
    assert got.keys() == profiles.keys()
    fields = ["name", "cik", "exchange", "currency", "country", "sector", "industry", "fiscalyearend"]
    for g, rows in profiles.items():
        assert got[g]["symbols"] == sorted((s for s in group if group[s] == g), key=str.encode)
        disputed = []
        for f in fields:
            values = [r[f].strip() for _, r in sorted(rows, key=lambda x: x[0]) if (r[f] or "").strip()]
            assert got[g][f] == (values[0] if values else None)
            disputed += [f] if len({v.lower() for v in values}) > 1 else []
        assert got[g]["disputed_fields"] == disputed
