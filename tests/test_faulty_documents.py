"""Documents with faulty parts: what is sound in them must survive. All bodies are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake import schemas as S
from ledgerlake.functions import json_path_or_default
from ledgerlake.functions.values import coerce_decimal, parse_object
from ledgerlake.operators import documents as D
from ledgerlake.operators import repair as R
from ledgerlake.operators import screening as SC
from ledgerlake.operators.components import connected_components
from ledgerlake.plans import loads as L
from ledgerlake.plans import pipeline as P
from ledgerlake.sources.warehouse import Warehouse

REPORT = {"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD", "totalRevenue": "5"}


def responses(spark, bodies, endpoint=S.ENDPOINT_INCOME):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, endpoint, "AAA", "run", at, at, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, S.LANDED_RESPONSES)


@pytest.mark.parametrize("odd", [None, "x", 7, ["y"]])
def test_one_odd_report_does_not_lose_the_others(spark, odd):
    body = json.dumps({"symbol": "AAA", "annualReports": [odd, REPORT], "quarterlyReports": [REPORT, odd]})
    parsed = SC.parse_responses(responses(spark, [body]), annual=True)
    exploded = D.explode_quarterly_reports(parsed).orderBy("report_index").collect()
    assert [(r["report_index"], r["fiscal_date_ending"], r["n_fields"]) for r in exploded] == [(0, "2024-03-31", 3), (1, None, 0)]
    typed = D.typed_income_reports(parsed).orderBy("report_index").collect()
    assert [(r["fiscaldateending"], r["totalrevenue"]) for r in typed] == [("2024-03-31", 5), (None, None)]
    names = {r["raw_name"]: r["n_documents"] for r in D.sanitize_field_names(parsed).collect()}
    assert names == {"fiscalDateEnding": 1, "reportedCurrency": 1, "totalRevenue": 1}


def test_only_one_json_object_counts_as_a_document(spark):
    bodies = ['{"a":"1"}', '{"a":"1"}{"b":"2"}', '{"a":"1"},{}', '{"a":"1"} x}', "[{}]", ' {"a":"1"}\n', None, "{}"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_object(F.col("body"))).collect()
    assert [r[0] for r in rows] == [{"a": "1"}, None, None, None, None, {"a": "1"}, None, {}]


def test_paths_are_searched_in_single_objects_even_with_repeated_keys(spark):
    good = '{"k":"1","k":"2","q":[{"d":"2024-03-31"}]}'
    bodies = [good, '{"q":[{"d":"2024-03-31"}]}{"b":1}', '{"q":[{"d":7}]}', '{"q":[]}', None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in rows.select(json_path_or_default(F.col("body"), "$.q[0].d", "unknown")).collect()]
    assert got == ["2024-03-31", "unknown", "unknown", "unknown", "unknown"]


def test_key_rewrites_leave_invalid_bodies_and_serve_repeated_keys(spark):
    two = '{"Description":"x"}{"B":1}'
    rows = spark.createDataFrame([(1, two), (2, '{"A":1,"A":2,"Description":"x"}'), (3, None)], "id int, body string")
    got = {r["id"]: r for r in R.rewrite_json_keys(rows, "body", drop=["Description"]).collect()}
    assert (got[1]["body"], got[1]["changed"]) == (two, False)
    assert (json.loads(got[2]["body"]), got[2]["changed"]) == ({"A": 2}, True)
    assert got[3]["body"] is None


def test_zero_with_any_exponent_and_wide_spaces_are_numbers(spark):
    rows = spark.createDataFrame([("0e99",), (" 1.5 ",), ("1e99",), ("-0.0E50",)], "t string")
    assert [r[0] for r in rows.select(coerce_decimal(F.col("t"))).collect()] == [0, 1.5, None, 0]


def test_quarantine_keeps_the_date_as_it_came(spark):
    body = json.dumps({"Symbol": "AAA", "DividendDate": "2024-02-30"})
    parsed = SC.parse_responses(responses(spark, [body], S.ENDPOINT_OVERVIEW))
    rows = L.quarantine_records(L.profile_candidates(parsed), "run", dt.datetime(2025, 1, 1)).collect()
    assert [(json.loads(r["data_content"])["dividenddate"], r["reason"]) for r in rows] == [("2024-02-30", "date_invalid")]


def test_jobs_read_what_loads_have_appended(spark, tmp_path):
    body = json.dumps({"symbol": "AAA", "annualReports": [], "quarterlyReports": [REPORT]})
    profile = json.dumps({"Symbol": "AAA", "Name": "A"})
    landed = responses(spark, [body]).unionByName(responses(spark, [profile], S.ENDPOINT_OVERVIEW))
    landed.write.parquet(str(tmp_path / "api_responses.parquet"))
    warehouse = Warehouse(spark, str(tmp_path), str(tmp_path))
    result = P.full_refresh(warehouse, landed, "run", dt.datetime(2025, 1, 1))
    expected = [tuple(r) for r in result.summary.collect()]
    assert len(expected) == 1
    assert [tuple(r) for r in jobs.annual_summaries(spark, str(tmp_path)).collect()] == expected
    assert result.validation.count() == 3
    health = jobs.load_health_report(spark, str(tmp_path)).toPandas()
    assert health.filter(like="accept").to_numpy().sum() == 0


def test_column_checks_look_at_the_stored_files(spark, tmp_path):
    spark.createDataFrame([("AAA",)], "symbol string").write.parquet(str(tmp_path / "company_overview.parquet"))
    rows = jobs.suite_company_overview(spark, str(tmp_path)).collect()
    found = {(r["check_name"], r["column_name"]): r["success"] for r in rows}
    assert found["column_exists", "symbol"] and not found["column_exists", "marketcapitalization"]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100)] + [(500, 500), (700, 600)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(101), 0), 500: 500, 600: 600, 700: 600}
