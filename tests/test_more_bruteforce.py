"""More queries over landed responses against a plain-Python reading."""

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs, schemas as S
from tests.test_documents_bruteforce import clean, coerce, income_candidates, landed, parse_object, real_date, status

DOC_FIELDS = dict(zip([clean(f) for f in S.PROFILE_DOCUMENT_FIELDS], S.PROFILE_DOCUMENT_FIELDS))


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def norm(sym):
    return None if sym is None else sym.strip().upper()


def ok_docs(base, endpoints):
    for r in landed(base):
        if r["endpoint"] in endpoints and status(r) == "ok":
            yield r, parse_object(r["body"])


def pairs_to_dict(pairs):
    return {k: v for k, v in pairs}


def test_flatten_profiles(spark, base):
    expected = {}
    for r, pairs in ok_docs(base, {"OVERVIEW"}):
        if len({clean(k) for k, _ in pairs}) < len(pairs):
            continue
        m = {clean(k): v for k, v in pairs}
        expected[r["response_id"]] = tuple(
            None if m.get(c) in ("None", "-") else m.get(c) for c in S.PROFILE_COLUMNS
        )
    got = {
        r["response_id"]: tuple(r[c] for c in S.PROFILE_COLUMNS) for r in jobs.flatten_profiles(spark, base).collect()
    }
    assert got == expected


def test_null_sentinels(spark, base):
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for r, pairs in ok_docs(base, {"OVERVIEW"}):
        if len({clean(k) for k, _ in pairs}) < len(pairs):
            continue
        m = {clean(k): v for k, v in pairs}
        for c in S.PROFILE_COLUMNS:
            v = m.get(c)
            counts[c][0] += v is not None
            counts[c][1] += v == "None"
            counts[c][2] += v == "-"
    got = {r["field"]: [r["n_present"], r["n_none"], r["n_dash"]] for r in jobs.null_sentinels(spark, base).collect()}
    assert got == {c: counts[c] for c in S.PROFILE_COLUMNS}


def test_sanitize_field_names(spark, base):
    docs = collections.defaultdict(set)
    collides = collections.defaultdict(bool)
    for r, pairs in ok_docs(base, {"OVERVIEW"} | set(S.STATEMENT_ENDPOINTS)):
        if r["endpoint"] == "OVERVIEW":
            objects = [pairs]
        else:
            d = pairs_to_dict(pairs)
            objects = [o for arr in (d.get("annualReports"), d.get("quarterlyReports")) if isinstance(arr, list) for o in arr]
        for obj in objects:
            cleaned = collections.Counter(clean(k) for k, _ in obj)
            for k, _ in obj:
                key = (r["endpoint"], k)
                docs[key].add(r["response_id"])
                collides[key] |= cleaned[clean(k)] > 1
    expected = {k: (clean(k[1]), len(v), collides[k]) for k, v in docs.items()}
    got = {
        (r["endpoint"], r["raw_name"]): (r["clean_name"], r["n_documents"], r["collides"])
        for r in jobs.sanitize_field_names(spark, base).collect()
    }
    assert got == expected
    for r in got.values():
        assert clean(r[0]) == r[0]


def test_explode_quarterly_reports(spark, base):
    expected = {}
    for r, pairs in ok_docs(base, set(S.STATEMENT_ENDPOINTS)):
        d = pairs_to_dict(pairs)
        for i, rep in enumerate(d["quarterlyReports"]):
            e = pairs_to_dict(rep)
            expected[(r["response_id"], i)] = (
                r["endpoint"], d.get("symbol"), e.get("fiscalDateEnding"), e.get("reportedCurrency"), len(rep)
            )
    got = {
        (r["response_id"], r["report_index"]): (
            r["endpoint"], r["symbol"], r["fiscal_date_ending"], r["reported_currency"], r["n_fields"]
        )
        for r in jobs.explode_quarterly_reports(spark, base).collect()
    }
    assert got == expected


def test_payload_status_report(spark, base):
    groups = collections.defaultdict(lambda: (set(), set()))
    for r in landed(base):
        ids, syms = groups[(r["batch_id"], r["endpoint"], status(r))]
        ids.add(r["response_id"])
        if r["requested_symbol"] is not None:
            syms.add(norm(r["requested_symbol"]))
    expected = {k: (len(a), len(b)) for k, (a, b) in groups.items()}
    got = {
        (r["batch_id"], r["endpoint"], r["status"]): (r["n_responses"], r["n_symbols"])
        for r in jobs.payload_status_report(spark, base).collect()
    }
    assert got == expected


def test_dedupe_latest_response(spark, base):
    best, counts = {}, collections.Counter()
    for r in landed(base):
        if status(r) != "ok":
            continue
        key = (r["endpoint"], norm(r["requested_symbol"]))
        counts[key] += 1
        if key not in best or (r["fetched_at"], r["response_id"]) > best[key]:
            best[key] = (r["fetched_at"], r["response_id"])
    expected = {k: (v[1], v[0], counts[k]) for k, v in best.items()}
    got = {
        (r["endpoint"], r["symbol"]): (r["response_id"], r["fetched_at"], r["n_responses"])
        for r in jobs.dedupe_latest_response(spark, base).collect()
    }
    assert got == expected


def test_reject_existing_keys(spark, base):
    from tests.test_documents_bruteforce import reasons

    stored = {
        (r["symbol"], r["fiscaldateending"])
        for r in pq.read_table(os.path.join(base, "income_statement.parquet")).to_pylist()
    }
    seen, expected = set(), {}
    for c in sorted(income_candidates(base), key=lambda c: (c["fetched_at"], c["response_id"], c["report_index"])):
        if reasons(c):
            continue
        key = (c["symbol"], c["fiscaldateending"])
        if key in stored:
            expected[(c["response_id"], c["report_index"])] = "stored"
        elif key in seen:
            expected[(c["response_id"], c["report_index"])] = "earlier_in_batch"
        seen.add(key)
    got = {(r["response_id"], r["report_index"]): r["reason"] for r in jobs.reject_existing_keys(spark, base).collect()}
    assert got == expected


def test_load_company_overview(spark, base):
    stored = {r["symbol"] for r in pq.read_table(os.path.join(base, "company_overview.parquet")).to_pylist()}
    limits = S.COMPANY_OVERVIEW.max_lengths
    cands = []
    for r, pairs in ok_docs(base, {"OVERVIEW"}):
        if len({clean(k) for k, _ in pairs}) < len(pairs):
            continue
        m = {clean(k): v for k, v in pairs}
        row = {c: (None if m.get(c) in ("None", "-") else m.get(c)) for c in S.PROFILE_COLUMNS}
        sym = row["symbol"]
        bad = sym is None or sym.strip() == ""
        bad |= any(row[c] is not None and len(row[c]) > n for c, n in limits.items())
        bad |= any(row[c] is not None and not real_date(row[c]) for c in S.PROFILE_DATE_COLUMNS)
        if not bad:
            cands.append((r["fetched_at"], r["response_id"], row))
    expected = {}
    for _, _, row in sorted(cands, key=lambda t: (t[0], t[1])):
        if row["symbol"] not in stored and row["symbol"] not in expected:
            expected[row["symbol"]] = (row["name"], coerce(row["marketcapitalization"]), row["dividenddate"])
    got = {
        r["symbol"]: (r["name"], r["marketcapitalization"], None if r["dividenddate"] is None else r["dividenddate"].isoformat())
        for r in jobs.load_company_overview(spark, base).collect()
    }
    assert got == expected


def test_json_path_or_default(spark, base):
    expected = {}
    for r in landed(base):
        if r["endpoint"] not in S.STATEMENT_ENDPOINTS:
            continue
        value = "unknown_period"
        try:
            d = json.loads(r["body"]) if r["body"] is not None else None
            v = d["quarterlyReports"][0]["fiscalDateEnding"]
            if isinstance(v, str):
                value = v
        except (ValueError, KeyError, IndexError, TypeError):
            pass
        expected[r["response_id"]] = value
    got = {r["response_id"]: r["latest_period"] for r in jobs.json_path_or_default_job(spark, base).collect()}
    assert got == expected


def test_profile_field_drift(spark, base):
    seen = collections.defaultdict(list)
    n = 0
    for r, pairs in ok_docs(base, {"OVERVIEW"}):
        n += 1
        for k in {k for k, _ in pairs}:
            seen[k].append(r["fetched_at"])
    expected = {k: (len(v), len(v) / n, min(v), max(v), k in S.PROFILE_DOCUMENT_FIELDS) for k, v in seen.items()}
    got = {
        r["raw_key"]: (r["n_documents"], r["share"], r["first_seen"], r["last_seen"], r["expected"])
        for r in jobs.profile_field_drift(spark, base).collect()
    }
    assert got == expected


def test_restatement_audit(spark, base):
    groups = collections.defaultdict(list)
    for r, pairs in ok_docs(base, {"INCOME_STATEMENT"}):
        d = pairs_to_dict(pairs)
        reports = d["quarterlyReports"]
        if any(len({clean(k) for k, _ in rep}) < len(rep) for rep in reports):
            continue
        sym = d.get("symbol")
        sym = None if sym in ("None", "-") else sym
        for i, rep in enumerate(reports):
            m = {clean(k): v for k, v in rep}
            fde = m.get("fiscaldateending")
            if sym is None or fde in ("None", "-") or not real_date(fde):
                continue
            for metric in S.INCOME_MEASURES:
                v = coerce(m.get(metric))
                if v is not None:
                    groups[(sym, fde, metric)].append((r["fetched_at"], r["response_id"], i, v))
    expected = {}
    for key, vals in groups.items():
        if len({v[3] for v in vals}) < 2:
            continue
        first = min(vals, key=lambda v: (v[0], v[1], v[2]))
        latest = max(vals, key=lambda v: (v[0], v[1], -v[2]))
        expected[key] = (
            len({v[3] for v in vals}), len({v[1] for v in vals}), first[3], latest[3],
            min(v[0] for v in vals), max(v[0] for v in vals),
        )
    got = {
        (r["symbol"], r["fiscal_date_ending"].isoformat(), r["metric_name"]): (
            r["n_values"], r["n_responses"], r["first_value"], r["latest_value"], r["first_fetched_at"],
            r["latest_fetched_at"],
        )
        for r in jobs.restatement_audit(spark, base).collect()
    }
    assert got == expected


def test_annual_vs_quarterly_reconciliation(spark, base):
    latest = {}
    for r in landed(base):
        if r["endpoint"] == "INCOME_STATEMENT" and status(r) == "ok":
            key = norm(r["requested_symbol"])
            if key not in latest or (r["fetched_at"], r["response_id"]) > (latest[key]["fetched_at"], latest[key]["response_id"]):
                latest[key] = r
    expected = {}
    for sym, r in latest.items():
        d = pairs_to_dict(parse_object(r["body"]))
        quarters = []
        for q in d.get("quarterlyReports") or []:
            q = pairs_to_dict(q)
            if real_date(q.get("fiscalDateEnding")):
                quarters.append((dt.date.fromisoformat(q["fiscalDateEnding"]), coerce(q.get("totalRevenue"))))
        for a in d.get("annualReports") or []:
            a = pairs_to_dict(a)
            if not real_date(a.get("fiscalDateEnding")):
                continue
            e = dt.date.fromisoformat(a["fiscalDateEnding"])
            try:
                start = e.replace(year=e.year - 1)
            except ValueError:
                start = e.replace(year=e.year - 1, day=28)
            inside = [rev for q, rev in quarters if start < q <= e]
            revs = [x for x in inside if x is not None]
            qsum = sum(revs) if revs else None
            annual = coerce(a.get("totalRevenue"))
            diff = None if annual is None or qsum is None else annual - qsum
            expected[(sym, e)] = (annual, qsum, len(inside), diff)
    got = {
        (r["symbol"], r["fiscal_date_ending"]): (r["annual_revenue"], r["quarters_revenue"], r["n_quarters"], r["difference"])
        for r in jobs.annual_vs_quarterly_reconciliation(spark, base).collect()
    }
    assert got == expected


def test_company_identity_groups(spark, base):
    nodes, edges = set(), []
    for r in pq.read_table(os.path.join(base, "company_overview.parquet")).to_pylist():
        if r["symbol"] is not None:
            nodes.add(norm(r["symbol"]))
    profiles = [(r["symbol"], r["cik"]) for r in pq.read_table(os.path.join(base, "company_overview.parquet")).to_pylist()]
    for r in landed(base):
        if r["requested_symbol"] is not None:
            nodes.add(norm(r["requested_symbol"]))
    for r, pairs in ok_docs(base, {"OVERVIEW"}):
        d = pairs_to_dict(pairs)
        body_sym = d.get("Symbol")
        if body_sym is not None:
            nodes.add(norm(body_sym))
            if r["requested_symbol"] is not None:
                edges.append((norm(r["requested_symbol"]), norm(body_sym)))
        if len({clean(k) for k, _ in pairs}) == len(pairs):
            m = {clean(k): v for k, v in pairs}
            profiles.append((None if m.get("symbol") in ("None", "-") else m.get("symbol"),
                             None if m.get("cik") in ("None", "-") else m.get("cik")))
    by_cik = collections.defaultdict(set)
    for sym, cik in profiles:
        if sym is not None and cik is not None and cik.strip():
            by_cik[cik.strip()].add(norm(sym))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a, b in edges:
        union(a, b)
    for syms in by_cik.values():
        syms = sorted(syms)
        for s in syms[1:]:
            union(syms[0], s)
    members = collections.defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        gid = min(group, key=lambda s: s.encode())
        for n in group:
            expected[n] = (gid, len(group))
    got = {r["symbol"]: (r["group_id"], r["group_size"]) for r in jobs.company_identity_groups(spark, base).collect()}
    assert got == expected


def test_approx_queries_within_bounds(spark, base):
    exact = collections.defaultdict(set)
    delays = collections.defaultdict(list)
    for r in landed(base):
        exact[(r["batch_id"], r["endpoint"])].add(norm(r["requested_symbol"]))
        delays[r["endpoint"]].append(math.floor((r["landed_at"] - r["fetched_at"]).total_seconds()))
    for r in jobs.approx_distinct_symbols(spark, base).collect():
        n = len({s for s in exact[(r["batch_id"], r["endpoint"])] if s is not None})
        assert (r["approx_symbols"] == n) if n < 100 else abs(r["approx_symbols"] - n) <= 0.05 * n
    for r in jobs.approx_latency_quantiles(spark, base).collect():
        d = sorted(delays[r["endpoint"]])
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = math.ceil(q * len(d))
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * len(d) + 1e-9


def test_streaming_loads_equal_landing_order_batch(spark, base):
    stream = {(r["symbol"], r["fiscaldateending"]) for r in jobs.stream_load_income_statement(spark, base).collect()}
    batch = {(r["symbol"], r["fiscaldateending"]) for r in jobs.load_income_statement(spark, base).collect()}
    assert stream == batch
    counts = collections.Counter()
    for r in landed(base):
        counts[(r["fetched_at"].replace(minute=0, second=0, microsecond=0), r["endpoint"], status(r))] += 1
    got = {
        (r["window_start"], r["endpoint"], r["status"]): r["n_responses"]
        for r in jobs.stream_response_status_counts(spark, base).collect()
    }
    assert got == dict(counts)


def test_streaming_profile_load_adds_the_same_symbols(spark, base):
    stream = {r["symbol"] for r in jobs.stream_load_company_overview(spark, base).collect()}
    batch = {r["symbol"] for r in jobs.load_company_overview(spark, base).collect()}
    assert stream == batch
