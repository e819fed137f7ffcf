"""Load laws (rerun, restart, conservation) and quality-check edge cases."""

import datetime as dt
import json
import os
import tempfile


from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.operators import quality as Q
from ledgerlake.plans import loads as L
from ledgerlake.sources.warehouse import Warehouse

T0 = dt.datetime(2025, 1, 6, 2, 0, 0)


def _income_doc(symbol, reports):
    # Made-up statement bodies for the test.
    return json.dumps({"symbol": symbol, "annualReports": [], "quarterlyReports": reports})


def _responses(spark):
    rows = [
        (1, "INCOME_STATEMENT", "AAA", "run-1", T0, T0, 200,
         _income_doc("AAA", [{"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD", "totalRevenue": "10"},
                             {"fiscalDateEnding": "2024-02-30", "reportedCurrency": "USD", "totalRevenue": "5"}])),
        (2, "INCOME_STATEMENT", "AAA", "run-2", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1), 200,
         _income_doc("AAA", [{"fiscalDateEnding": "2024-06-30", "reportedCurrency": "USD", "totalRevenue": "7"},
                             {"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD", "totalRevenue": "11"}])),
        (2, "INCOME_STATEMENT", "AAA", "run-2", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1), 200,
         _income_doc("AAA", [{"fiscalDateEnding": "2024-06-30", "reportedCurrency": "USD", "totalRevenue": "7"},
                             {"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD", "totalRevenue": "11"}])),
        (3, "INCOME_STATEMENT", "BBB", "run-2", T0, T0, 200,
         _income_doc(None, [{"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD-RESTATED"}])),
        (4, "INCOME_STATEMENT", "CCC", "run-2", T0, T0, 200, '{"Information": "slow down"}'),
        (5, "INCOME_STATEMENT", "CCC", "run-2", T0, T0, 503, None),
    ]
    return spark.createDataFrame(rows, S.LANDED_RESPONSES)


def _warehouse(spark, stored_rows):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(stored_rows, S.INCOME_STATEMENT.schema).write.parquet(
        os.path.join(root, "income_statement.parquet")
    )
    return Warehouse(spark, root, root)


def _stored_row(symbol, period, revenue):
    row = [symbol, period, "USD"] + [None] * len(S.INCOME_MEASURES) + [T0]
    row[3 + S.INCOME_MEASURES.index("totalrevenue")] = revenue
    return tuple(row)


def _table(wh):
    return {
        (r["symbol"], r["fiscaldateending"]): r["totalrevenue"]
        for r in wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema).collect()
    }


def test_keyed_append_keeps_stored_rows_and_first_candidate(spark):
    import decimal

    wh = _warehouse(spark, [_stored_row("AAA", "2023-12-31", decimal.Decimal(1))])
    load = L.statement_load(wh, _responses(spark), "INCOME_STATEMENT", "r1", T0)
    appended = {(r["symbol"], r["fiscaldateending"]) for r in load.run().collect()}
    assert appended == {("AAA", "2024-03-31"), ("AAA", "2024-06-30")}
    table = _table(wh)
    assert table[("AAA", "2024-03-31")] == 10  # the earlier fetch wins
    assert table[("AAA", "2023-12-31")] == 1
    reasons = {r["record_id"]: r["reason"] for r in L.read_quarantine(wh).collect()}
    assert reasons == {"AAA|2024-02-30": "date_invalid", "|2024-03-31": "symbol_missing,currency_too_long"}


def test_rerun_and_restart_change_nothing(spark):
    wh = _warehouse(spark, [])
    responses = _responses(spark)
    first = L.statement_load(wh, responses, "INCOME_STATEMENT", "r1", T0)
    first.quarantine()
    L.statement_load(wh, responses, "INCOME_STATEMENT", "r1", T0).run()
    once = _table(wh)
    L.statement_load(wh, responses, "INCOME_STATEMENT", "r1", T0).run()
    assert _table(wh) == once
    assert L.read_quarantine(wh).count() == 2
    rerun = L.statement_load(wh, responses, "INCOME_STATEMENT", "r2", T0).run()
    assert rerun.count() == 0


def test_restart_after_an_unrecorded_write(spark):
    wh = _warehouse(spark, [])
    responses = _responses(spark)
    done = L.statement_load(wh, responses, "INCOME_STATEMENT", "r1", T0)
    parsed = L.parse_responses(responses.filter("endpoint = 'INCOME_STATEMENT'"))
    cands = L.statement_candidates(parsed, "INCOME_STATEMENT")
    # The partition is written but the step's marker is not: the restart writes it again.
    partial = L.accepted_rows(cands, wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema))
    wh.append_run(S.INCOME_STATEMENT.name, partial.withColumn("_load_timestamp", F.lit(T0)), "r1")
    done.run()
    table = wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema)
    assert table.count() == table.select("symbol", "fiscaldateending").distinct().count() == 2


def test_candidates_are_accepted_rejected_or_conflicting(spark):
    wh = _warehouse(spark, [])
    parsed = L.parse_responses(_responses(spark))
    cands = L.statement_candidates(parsed, "INCOME_STATEMENT")
    stored = wh.raw(S.INCOME_STATEMENT.name, S.INCOME_STATEMENT.schema)
    n = cands.rows.dropDuplicates(cands.ids).count()
    assert n == (
        L.accepted_rows(cands, stored).count()
        + L.rejected_rows(cands).count()
        + L.key_conflicts(cands, stored).count()
    )


def _check(spark, values, chk, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return Q.single_check(df, chk).first()


def test_unique_counts_every_member_of_a_repeat(spark):
    r = _check(spark, ["A", "A", "B", None, None], Q.unique("c"))
    assert (r.element_count, r.missing_count, r.unexpected_count, r.success) == (5, 2, 2, False)


def test_between_bounds_are_inclusive(spark):
    r = _check(spark, [0, 10**15, -1], Q.between("c", 0, 10**15), "bigint")
    assert r.unexpected_count == 1


def test_mostly_threshold(spark):
    good = [1] * 19 + [-1]
    assert _check(spark, good + [None, None], Q.between("c", 0, None, mostly=0.95), "int").success
    assert not _check(spark, [1] * 18 + [-1, -1], Q.between("c", 0, None, mostly=0.95), "int").success


def test_empty_table_and_absent_column(spark):
    empty = spark.createDataFrame([], "c string")
    res = {r.check_index: r for r in Q.run_checks(empty, [Q.not_null("c"), Q.in_set("missing", ["x"])], "s").collect()}
    assert res[1].success and res[1].element_count == 0
    assert not res[2].success and res[2].element_count is None
    assert not res[0].success


def test_suite_currency_rules_differ(spark):
    co = spark.createDataFrame([("AAA", "CAD")], "symbol string, currency string")
    raw = Q.run_checks(co, [Q.in_set("currency", ["USD", "EUR", "GBP"], 0.99)], "raw").filter("check_index = 1")
    staged = Q.run_checks(co, [Q.in_set("currency", ["USD", "EUR", "CAD", "JPY"])], "staged").filter("check_index = 1")
    assert not raw.first().success and staged.first().success


def test_record_validation_results_json(spark):
    results = Q.run_checks(spark.createDataFrame([("A",)], "symbol string"), [Q.not_null("symbol")], "s")
    row = Q.validation_log_rows(results, None, "run", T0).first()
    assert row.batch_id == "unknown_batch" and row.success
    assert json.loads(row.results)[0]["check_index"] == 1
    assert row.validation_id == Q.validation_log_rows(results, None, "run", T0).first().validation_id
