"""Report typing when field spellings vary inside one document."""

import datetime as dt
import decimal
import json

from ledgerlake import schemas as S
from ledgerlake.operators import documents as D
from ledgerlake.operators.screening import parse_responses

T0 = dt.datetime(2025, 3, 1, 2, 0, 0)


def _doc(reports):
    # Made-up income statement body for the test.
    return json.dumps({"symbol": "AAA", "quarterlyReports": reports, "annualReports": []})


def test_spellings_that_vary_between_reports(spark):
    rows = [
        (1, "INCOME_STATEMENT", "AAA", "b", T0, T0, 200, _doc([
            {"fiscalDateEnding": "2024-03-31", "totalRevenue": "10", "Net Income": "1"},
            {"FiscalDateEnding": "2023-12-31", "TotalRevenue": " 12 ", "netincome": "None"},
        ])),
        (2, "INCOME_STATEMENT", "AAA", "b", T0, T0, 200, _doc([
            {"fiscalDateEnding": "2024-03-31", "totalRevenue": "10", "TotalRevenue": "11"},
        ])),
        (3, "INCOME_STATEMENT", "AAA", "b", T0, T0, 200, _doc([
            {"fiscalDateEnding": "2024-06-30", "totalRevenue": "1e3", "reportedCurrency": "-"},
        ])),
    ]
    responses = spark.createDataFrame(rows, S.LANDED_RESPONSES)
    typed = D.typed_statement_reports(parse_responses(responses), "INCOME_STATEMENT").collect()
    got = {(r.response_id, r.report_index): (r.fiscaldateending, r.totalrevenue, r.netincome, r.reportedcurrency) for r in typed}
    assert got == {
        (1, 0): ("2024-03-31", decimal.Decimal(10), None, None),
        (1, 1): ("2023-12-31", decimal.Decimal(12), None, None),
        (3, 0): ("2024-06-30", decimal.Decimal(1000), None, None),
    }
