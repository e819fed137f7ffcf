"""JSON-based queries against a plain-Python reading of the same landed responses."""

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs
from ledgerlake.schemas import INCOME_MEASURES

STATEMENTS = {"INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW"}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(body):
    if body is None:
        return None
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: p, parse_constant=_reject_constant)
    except ValueError:
        return None
    return pairs if isinstance(pairs, list) else None


def status(row):
    if row["http_status"] != 200:
        return "http_error"
    pairs = parse_object(row["body"])
    if pairs is None:
        return "malformed"
    keys = [k for k, _ in pairs]
    if "Error Message" in keys:
        return "error"
    if "Information" in keys:
        return "information"
    if not keys:
        return "empty"
    if row["endpoint"] in STATEMENTS:
        q = dict(pairs).get("quarterlyReports")
        if not isinstance(q, list) or not q:
            return "no_reports"
    return "ok"


def coerce(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not NUMBER.fullmatch(t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
    return None if abs(v) >= 10**22 else v


def clean(name):
    out = name.replace(" ", "_").replace(".", "").lower()
    return "_" + out if out[:1].isdigit() else out


def real_date(text):
    if text is None or not DATE.fullmatch(text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def landed(base):
    rows = pq.read_table(os.path.join(base, "api_responses.parquet")).to_pylist()
    return list({r["response_id"]: r for r in rows}.values())


def income_candidates(base):
    out = []
    for r in landed(base):
        if r["endpoint"] != "INCOME_STATEMENT" or status(r) != "ok":
            continue
        doc = dict(parse_object(r["body"]))
        reports = doc["quarterlyReports"]
        if any(len({clean(k) for k, _ in rep}) < len(rep) for rep in reports):
            continue
        sym = doc.get("symbol")
        sym = None if sym in ("None", "-") else sym
        for i, rep in enumerate(reports):
            m = {clean(k): v for k, v in rep}
            fde = m.get("fiscaldateending")
            cur = m.get("reportedcurrency")
            out.append(
                dict(
                    response_id=r["response_id"], report_index=i, fetched_at=r["fetched_at"], symbol=sym,
                    fiscaldateending=None if fde in ("None", "-") else fde,
                    reportedcurrency=None if cur in ("None", "-") else cur,
                    **{k: coerce(m.get(k)) for k in INCOME_MEASURES},
                )
            )
    return out


def reasons(c):
    out = []
    s = c["symbol"]
    if s is None or s.strip() == "":
        out.append("symbol_missing")
    if s is not None and len(s) > 50:
        out.append("symbol_too_long")
    if not real_date(c["fiscaldateending"]):
        out.append("date_invalid")
    if c["reportedcurrency"] is not None and len(c["reportedcurrency"]) > 10:
        out.append("currency_too_long")
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_screen_payloads(spark, base):
    expected = {r["response_id"]: status(r) for r in landed(base)}
    got = {r["response_id"]: r["status"] for r in jobs.screen_payloads(spark, base).collect()}
    assert got == expected


def test_coerce_numeric(spark, base):
    got = {r["raw_text"]: r["value"] for r in jobs.coerce_numeric(spark, base).collect()}
    assert got, "no measure texts"
    for text, value in got.items():
        assert value == coerce(text), text


def test_enforce_constraints(spark, base):
    expected = {(c["response_id"], c["report_index"]): reasons(c) for c in income_candidates(base) if reasons(c)}
    got = {(r["response_id"], r["report_index"]): list(r["reasons"]) for r in jobs.enforce_constraints(spark, base).collect()}
    assert got == expected


def test_load_income_statement(spark, base):
    stored = {
        (r["symbol"], r["fiscaldateending"])
        for r in pq.read_table(os.path.join(base, "income_statement.parquet")).to_pylist()
    }
    first = {}
    for c in sorted(income_candidates(base), key=lambda c: (c["fetched_at"], c["response_id"], c["report_index"])):
        if reasons(c):
            continue
        key = (c["symbol"], c["fiscaldateending"])
        if key not in stored and key not in first:
            first[key] = (c["reportedcurrency"], c["totalrevenue"], c["netincome"])
    got = {
        (r["symbol"], r["fiscaldateending"]): (r["reportedcurrency"], r["totalrevenue"], r["netincome"])
        for r in jobs.load_income_statement(spark, base).collect()
    }
    assert got == first


def test_typed_income_reports(spark, base):
    expected = {
        (c["response_id"], c["report_index"]): tuple(
            [c["symbol"], c["fiscaldateending"], c["reportedcurrency"]] + [c[k] for k in INCOME_MEASURES]
        )
        for c in income_candidates(base)
    }
    rows = jobs.typed_income_reports(spark, base).collect()
    got = {
        (r["response_id"], r["report_index"]): tuple(
            [r["symbol"], r["fiscaldateending"], r["reportedcurrency"]] + [r[k] for k in INCOME_MEASURES]
        )
        for r in rows
    }
    assert len(rows) == len(got)
    assert got == expected
