"""Near-duplicate groups and repeated strings against brute force."""

import random
import re
import time
from ledgerlake.llm.repeated_spans import remove_repeats


def shingles(text):
    small = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", small)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(sets, similarity=75):
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def without_repeats(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if (window := data[i : i + length]) in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return result


def test_repeats_equal_brute_force(docs, rows):
    for length in (100, 30):
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs, length).collect()}
        assert got == without_repeats([r[:2] for r in rows], length)


def test_repeats_without_rows_or_ids(spark, nothing):
    assert remove_repeats(nothing).count() == 0
    rows = spark.createDataFrame([(None, "ab" * 100)], "doc_id long, text string")
    assert [tuple(r) for r in remove_repeats(rows).collect()] == [(None, 200, 0, 0, bytearray(b"ab" * 100))]
