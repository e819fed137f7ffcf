"""Annual summary edge cases on small made-up statement rows."""

import decimal

from ledgerlake import schemas as S
from ledgerlake.plans import models as M


def _rows(spark, spec, rows, cols):
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name) for f in spec.schema.fields))
    return spark.createDataFrame(full, spec.schema)


def D(x):
    return None if x is None else decimal.Decimal(x)


def test_annual_summary_edge_cases(spark):
    companies = _rows(spark, S.COMPANY_OVERVIEW, [("AAA",), ("BBB",), ("NOINC",)], ["symbol"])
    income = _rows(
        spark,
        S.INCOME_STATEMENT,
        [
            ("AAA", "2023-03-31", "USD", D(10), D(1)),
            ("AAA", "2023-06-30", "CAD", None, None),
            ("AAA", "2023-09-30", "usd", D(5), None),
            ("AAA", "2022-03-31", "USD", None, None),
            ("AAA", "2023-02-30", "USD", D(1000), None),
            ("AAA", "2023-6-30", "USD", D(1000), None),
            ("BBB", "2023-10-31", "USD", D(7), D(2)),
            ("BBB", "2024-01-31", "USD", D(8), D(3)),
            ("ORPHAN", "2023-03-31", "USD", D(99), D(9)),
        ],
        ["symbol", "fiscaldateending", "reportedcurrency", "totalrevenue", "netincome"],
    )
    balance = _rows(
        spark,
        S.BALANCE_SHEET,
        [("AAA", "2023-03-31", D(100)), ("AAA", "2023-06-30", None), ("AAA", "2023-09-30", D(200)),
         ("NOINC", "2023-03-31", D(5)), ("AAA", "2019-03-31", D(1))],
        ["symbol", "fiscaldateending", "totalassets"],
    )
    cash = _rows(spark, S.CASH_FLOW, [("BBB", "2024-01-31", D(4))], ["symbol", "fiscaldateending", "operatingcashflow"])
    got = {
        (r.company_symbol, r.fiscal_year): (r.annual_revenue, r.annual_net_income, r.avg_total_assets, r.annual_operating_cash_flow)
        for r in M.annual_summaries(companies, income, balance, cash).collect()
    }
    assert got == {
        ("AAA", 2022): (None, None, None, None),
        ("AAA", 2023): (D(15), D(1), 150.0, None),
        ("BBB", 2023): (D(7), D(2), None, None),
        ("BBB", 2024): (D(8), D(3), None, D(4)),
    }


def test_summary_is_sorted(spark):
    companies = _rows(spark, S.COMPANY_OVERVIEW, [("B",), ("A",)], ["symbol"])
    income = _rows(
        spark, S.INCOME_STATEMENT,
        [("B", "2021-03-31", D(1)), ("A", "2022-03-31", D(1)), ("A", "2020-03-31", D(1))],
        ["symbol", "fiscaldateending", "totalrevenue"],
    )
    empty_b = spark.createDataFrame([], S.BALANCE_SHEET.schema)
    empty_c = spark.createDataFrame([], S.CASH_FLOW.schema)
    keys = [(r.company_symbol, r.fiscal_year) for r in M.annual_summaries(companies, income, empty_b, empty_c).collect()]
    assert keys == [("A", 2020), ("A", 2022), ("B", 2021)]
