"""The load-health counts add up and match the income load."""

import os

import pyarrow.parquet as pq

from ledgerlake import jobs
from tests.test_documents_bruteforce import income_candidates, reasons


def test_load_health_report(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        rows = {r.table_name: r for r in jobs.load_health_report(spark, base).collect()}
        assert set(rows) == {"company_overview", "income_statement", "balance_sheet", "cash_flow"}
        for r in rows.values():
            assert r.n_candidates == r.n_accepted + r.n_rejected + r.n_stored_conflicts + r.n_batch_conflicts
        cands = income_candidates(base)
        stored = {
            (x["symbol"], x["fiscaldateending"])
            for x in pq.read_table(os.path.join(base, "income_statement.parquet")).to_pylist()
        }
        inc = rows["income_statement"]
        assert inc.n_candidates == len(cands)
        assert inc.n_rejected == sum(1 for c in cands if reasons(c))
        valid = [c for c in cands if not reasons(c)]
        assert inc.n_stored_conflicts == sum(1 for c in valid if (c["symbol"], c["fiscaldateending"]) in stored)
        new_keys = {(c["symbol"], c["fiscaldateending"]) for c in valid} - stored
        assert inc.n_accepted == len(new_keys)
