"""Periodic runs against a search of every stretch and period."""

import random

import numpy as np

from ledgerlake.llm.periodic_runs import collapse_runs, periodic_runs


def runs_by_trying(words):
    """Extend every period from every place; keep stretches of at least six words and four smallest periods."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
            while start and start + period < n and words[start - 1] == words[start - 1 + period]:
                start += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_hand(words):
    dropped = {i for start, length, period in runs_by_trying(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_words(rng):
    """Made-up words, some of them in repeated and nested stretches."""
    words = []
    for _ in range(rng.randint(1, 5)):
        piece = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(1, 7)
        words += (piece + rng.choices("abcd", k=rng.randint(0, 3))) * rng.choice([1, 1, 2, 5])
    return words


def test_runs_equal_trying_every_stretch():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        numbers = np.unique(words, return_inverse=True)[1]
        assert periodic_runs(numbers) == runs_by_trying(words), words


def test_collapse_keeps_one_period_of_each_run(spark, docs, rows):
    rng = random.Random(6)
    made_up = [" ".join(made_up_words(rng)) for _ in range(60)]
    made_up += ["x " * 30_000, "no  yes no\n" * 9, " ".join(str(i % 5000) for i in range(25_000)), None, "", "\t\n"]
    more = spark.createDataFrame([(10_000 + i, text) for i, text in enumerate(made_up)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in collapse_runs(docs.select("doc_id", "text").union(more)).collect()}
    assert len(got) == len(rows) + len(made_up)
    for doc_id, text in [*((r[0], r[1]) for r in rows), *((10_000 + i, text) for i, text in enumerate(made_up))]:
        words = [word.decode() for word in (text or "").encode().split()]
        assert got[doc_id]["n_words"] == len(words)
        if len(words) < 5000:
            assert [tuple(run) for run in got[doc_id]["runs"]] == runs_by_trying(words)
            assert got[doc_id]["text"] == collapsed_by_hand(words)
    assert got[10_060]["text"] == "x" and [tuple(r) for r in got[10_060]["runs"]] == [(0, 30_000, 1)]
    assert [tuple(r) for r in got[10_062]["runs"]] == [(0, 25_000, 5000)]


def test_collapse_of_nothing(nothing):
    assert collapse_runs(nothing).count() == 0
