"""Periodic runs: stretches of text in which the same words come again and again.

The words of a run equal those one period before them. So the texts that begin at a
run's start and one period later agree up to the run's end and no further, and the
words to the left of both differ: the two places are a maximal pair. Maximal pairs are
enumerated on the tree of LCP intervals, bottom-up:

1. The places of a document are sorted by the words that follow, by doubling: places
   ranked by their next 1, 2, 4, ... words are ranked again by pairs of ranks.
2. The ranks of all steps give the number of words that neighbours share (LCP).
3. Neighbours that share enough words form intervals, those with longer shared texts
   inside those with shorter ones. An interval joins the lists of places below it. Places
   from two lists share exactly the interval's words. Each place has a class, the word to
   its left, and only a pair of different classes is maximal.

A maximal pair whose distance is at most a third of the words shared is a run without any
further extension. Places that repeat so densely follow each other at the run's period,
so each place needs comparing with its neighbours in the other list only.

Documents in which no five words come twice are settled before any of this.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
# The pair of a run of at least six words and four periods shares so many words.
LEAST_SHARED = 5
SLICE_BYTES = 2_000_000


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of every key among the distinct keys, from 0."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def repeating_texts(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The numbers of the texts that hold some five words twice.

    ``words`` has the word numbers of all texts one after another, and ``text`` the text of each.
    """
    if len(words) < LEAST_WORDS:
        return np.empty(0, np.int64)
    base, n_texts = np.int64(words.max() + 1), np.int64(text[-1] + 1)
    twos = _ranks(words[:-1] * base + words[1:])
    fours = _ranks(twos[:-2] * np.int64(len(words)) + twos[2:])
    fives = (fours[:-1] * base + words[4:]) * n_texts + text[4:]
    fives = np.sort(fives[text[:-4] == text[4:]])
    return np.unique(fives[1:][fives[1:] == fives[:-1]] % n_texts)


def sorted_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text sorted by the words that follow, and how many words each shares with the one before."""
    n, step = len(words), 1
    levels = [_ranks(words).astype(np.int32)]
    while levels[-1].max() < n - 1:
        ranks = levels[-1].astype(np.int64)
        later = np.zeros(n, np.int64)  # the end of the text comes before any word
        later[: n - step] = ranks[step:] + 1
        levels.append(_ranks(ranks * np.int64(n + 1) + later).astype(np.int32))
        step *= 2
    order = np.argsort(levels[-1])
    left, right = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        within = np.flatnonzero(np.maximum(a, b) < n)
        equal = within[levels[level][a[within]] == levels[level][b[within]]]
        shared[equal] += 2**level
    return order, np.append(0, shared)


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text, given its words as numbers: ``(start, length, period)`` in order.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` times its smallest period,
    and no word beside it goes on with that period.
    """
    if len(words) < LEAST_WORDS:
        return []
    places, depths = sorted_places(words)
    left_word = [-1, *words[:-1].tolist()]
    periods: dict[tuple[int, int], int] = {}

    def note(first: int, second: int, shared: int) -> None:
        period = second - first
        if (LEAST_REPEATS - 1) * period <= shared and left_word[first] != left_word[second]:
            run = (first, second + shared - first)
            # The same stretch also has the multiples of its period.
            if run[1] >= LEAST_WORDS and period < periods.get(run, len(words)):
                periods[run] = period

    def join(some: list[int], others: list[int], shared: int) -> list[int]:
        if len(some) < len(others):
            some, others = others, some
        for place in others:
            at = bisect_left(some, place)
            if at:
                note(some[at - 1], place, shared)
            if at < len(some):
                note(place, some[at], shared)
        for place in others:
            insort(some, place)
        return some

    # Places in intervals that share enough words; a 0 at the end closes the last interval.
    depths[depths < LEAST_SHARED] = 0
    inside = np.flatnonzero((depths > 0) | np.append(depths[1:] > 0, False))
    following = np.append(depths, 0)[inside + 1].tolist()
    waiting: list[tuple[int, list[int]]] = []  # intervals not yet complete: words shared, places so far
    for place, depth in zip(places[inside].tolist(), following, strict=True):
        members = [place]
        while waiting and waiting[-1][0] >= depth:
            shared, before = waiting.pop()
            members = join(before, members, shared)
            if shared == depth:
                break
        if depth:
            waiting.append((depth, members))
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its periodic runs, and its text with each run cut down to one period.

    ``docs`` has ``doc_id, text``. Returns ``doc_id``, ``text`` (the words kept, joined by
    single spaces), ``n_words`` (before) and ``runs``, an array of ``start, length, period``
    counted in words from 0. Words are separated by ASCII white space.

    A word goes if any run holds it after that run's first period. Null, empty and blank
    texts have no words and give an empty text. Repeated rows get a row each. A text of any
    length is treated whole, in memory of about 100 bytes a word.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].str.len().cumsum() // SLICE_BYTES
            for _, rows in batch.groupby(part.to_numpy(), sort=False):
                split = [text.split() for text in rows["text"]]
                numbers: dict[bytes, int] = {}
                words = np.array([numbers.setdefault(word, len(numbers)) for text in split for word in text], np.int64)
                counts = np.array([len(text) for text in split])
                ends = np.cumsum(counts)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
                for i in repeating_texts(words, np.repeat(np.arange(len(split)), counts)):
                    runs[i] = periodic_runs(words[ends[i] - counts[i] : ends[i]])
                    if runs[i]:
                        keep = np.ones(counts[i], bool)
                        for start, length, period in runs[i]:
                            keep[start + period : start + length] = False
                        split[i] = [split[i][k] for k in np.flatnonzero(keep)]
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "text": [b" ".join(text) for text in split],
                        "n_words": counts,
                        "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in x] for x in runs],
                    }
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    collapsed = texts.mapInPandas(
        collapse, "doc_id long, text binary, n_words long, runs array<struct<start: long, length: long, period: long>>"
    )
    return collapsed.withColumn("text", F.col("text").cast("string"))
