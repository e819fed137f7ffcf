"""Removal of repeated byte strings by bucket-pointer refinement.

Every byte that is covered by a string of ``LENGTH`` bytes which also starts earlier
in the corpus is removed. Suffixes are sorted into buckets by a short string at an
anchor, and only as far as needed:

1. Each window of ``LENGTH`` bytes has an anchor, the place in it with the smallest
   hash of ``GRAM`` bytes. Equal windows have equal anchors, so the string at the
   anchor is the window's first bucket. Neighbouring windows share an anchor and form
   a segment. A bucket with one segment holds nothing repeated and is done.
2. Buckets are refined by the bytes at the later offsets of a segment. If an equal
   segment starts earlier, all of its windows are repeated.
3. What is left, mostly the edges of copied passages, is refined once more, by the
   windows themselves.

Every batch of documents settles what it can by itself and sends only its first
segment or window of a kind, so a passage that a third of the corpus shares is sent
once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.packing import deal, document_key, pack, unpack
from ledgerlake.llm.staging import read_corpus_table, stage
from ledgerlake.llm.words import mix

LENGTH = 100
GRAM = 20
_STEP = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(100).integers(0, 2**64, 256, np.uint64)
_BATCH_BYTES = 2**22
# Slices are smaller than shuffle partitions, as each is held in a worker's memory several times over.
_SLICES_OF_PARTITION = 2


class StringHashes:
    """Hashes of any substring of some bytes, from sums of byte codes times powers of a number."""

    def __init__(self, data: np.ndarray):
        self._up = _powers(_STEP, len(data) + 1)
        self._down = _powers(pow(_STEP, -1, 2**64), len(data) + 1)
        codes = _BYTE_CODES[data]
        codes *= self._up[:-1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes, out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each place on, as far as they reach."""
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n else np.empty(0, np.uint64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def segments(hashes: StringHashes, size: int, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: first start, last start, and the hash at the anchor."""
    if size < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = hashes.every(min(GRAM, length))
    smallest = _sliding(np.minimum, grams, length - min(GRAM, length) + 1)
    # The next window has another anchor if its smallest hash differs, or if this one's anchor is its own first place.
    leaves = (smallest[1:] != smallest[:-1]) | (smallest[:-1] == grams[: len(smallest) - 1])
    first = np.flatnonzero(np.append(True, leaves))
    return first, np.append(first[1:], len(smallest)) - 1, smallest[first]


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows in groups of bounded size, in order of their ids, with the bytes of their texts."""
    for batch in batches:
        batch = batch.sort_values("doc_id", kind="stable")
        coded = [np.frombuffer(text.encode(), np.uint8) for text in batch["text"]]
        part = np.cumsum([len(x) for x in coded]) // _BATCH_BYTES
        for k in np.unique(part):
            a, b = np.searchsorted(part, [k, k + 1])
            yield batch.iloc[a:b], coded[a:b]


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys`` that keeps equal rows as they stand, and whether each row in it is the first of its kind."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, new


_SPANS = "slice int, repeated boolean, doc_id binary, first binary, size binary"


def _spans(slices: int, doc_id: np.ndarray, first: np.ndarray, size: np.ndarray, repeated: np.ndarray) -> pd.DataFrame:
    """Runs of window starts, dealt out by document."""
    parts = [pd.DataFrame({name.split()[0]: [] for name in _SPANS.split(", ")})]
    for kind in (True, False):
        own = repeated == kind
        columns = {"doc_id": doc_id[own], "first": first[own], "size": size[own]}
        parts += [part.assign(repeated=kind) for part in deal(slices, document_key(doc_id[own]), **columns)]
    return pd.concat(parts[1:] or parts)


def _texts_by_document(docs: DataFrame, slices: int) -> DataFrame:
    """Texts dealt out by document and compressed together: ``slice, doc_id, bytes, text``."""

    def deal_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in _documents(batches):
            ids = rows["doc_id"].to_numpy(np.int64)
            part = document_key(ids) % np.uint64(slices)
            for k in np.unique(part):
                own = np.flatnonzero(part == k)
                sizes = np.array([len(texts[i]) for i in own], np.int64)
                text = np.concatenate([texts[i] for i in own])
                yield pd.DataFrame({"slice": [k], "ids": [pack(ids[own])], "sizes": [pack(sizes)], "text": [pack(text)]})

    return docs.mapInPandas(deal_texts, "slice int, ids binary, sizes binary, text binary")


def _with_spans(texts: pd.DataFrame, spans: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each document of a slice in order of ids, with its bytes and the first starts and sizes of its spans."""
    span_id, first, size = (unpack(spans[name], kind) for name, kind in (("doc_id", np.int64), ("first", np.int32), ("size", np.int32)))
    order = np.lexsort((first, span_id))
    span_id, first, size = span_id[order], first[order].astype(np.int64), size[order].astype(np.int64)
    found = []
    for row in texts.itertuples():
        ids, sizes, data = unpack([row.ids], np.int64), unpack([row.sizes], np.int64), unpack([row.text], np.uint8)
        found += zip(ids.tolist(), np.split(data, np.cumsum(sizes)[:-1]), strict=True)
    for doc_id, data in sorted(found, key=lambda x: x[0]):
        a, b = np.searchsorted(span_id, [doc_id, doc_id + 1])
        yield doc_id, data, first[a:b], size[a:b]


def _segment_ranges(docs: DataFrame, slices: int, length: int) -> DataFrame:
    """Runs of window starts that are repeated, or that have to be compared window by window."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in _documents(batches):
            found = []
            for doc_id, data in zip(rows["doc_id"], texts, strict=True):
                hashes = StringHashes(data)
                first, last, bucket = segments(hashes, len(data), length)
                found.append((np.full(len(first), doc_id), first, last, bucket, hashes.between(first, last + length)))
            doc_id, first, last, bucket, whole = map(np.concatenate, zip(*found, strict=True))
            order, new = _first_of_each(bucket, whole)
            again = order[~new]
            order = order[new]
            alone = np.append(bucket[order][1:] != bucket[order][:-1], True) & np.append(True, bucket[order][1:] != bucket[order][:-1])
            mixed = order[~alone]
            leader = order[np.append(True, bucket[order][1:] != bucket[order][:-1])[: len(order)]]
            settled = np.concatenate([again, mixed])
            # A bucket with different segments in this batch is sent with size 0: its segments are compared by window.
            size = (last - first + 1).astype(np.int32)
            held = {
                "held_id": doc_id[settled].astype(np.int64), "held_first": first[settled].astype(np.int32),
                "held_size": size[settled], "held_repeated": np.arange(len(settled)) < len(again),
            }
            yield from deal(
                slices, bucket[leader], held, bucket=bucket[leader] & np.uint64(2**40 - 1), whole=whole[leader],
                doc_id=doc_id[leader].astype(np.int64), first=first[leader].astype(np.int32),
                size=np.where(np.isin(leader, mixed), 0, size[leader]).astype(np.int32),
            )

    def refine(batch: pd.DataFrame) -> pd.DataFrame:
        kinds = {"bucket": np.uint64, "whole": np.uint64, "doc_id": np.int64, "first": np.int32, "size": np.int32}
        bucket, whole, doc_id, first, size = (unpack(batch[name], kind) for name, kind in kinds.items())
        order = np.lexsort((first, doc_id, whole, bucket))
        bucket, whole, doc_id, first, size = (x[order] for x in (bucket, whole, doc_id, first, size))
        begins = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
        group = np.cumsum(begins) - 1
        again = np.append(False, (whole[1:] == whole[:-1]) & ~begins[1:])[: len(bucket)]
        different = np.bincount(group, ~again)[group] > 1
        # An equal segment may be among those that a batch kept to itself.
        unknown = np.bincount(group, size == 0)[group] > 0
        repeated = again & ~unknown
        kept = (size > 0) & (repeated | different | (unknown & (np.bincount(group)[group] > 1)))
        kinds = {"held_id": np.int64, "held_first": np.int32, "held_size": np.int32, "held_repeated": bool}
        held = [unpack(batch[name], kind) for name, kind in kinds.items()]
        new = [x[kept] for x in (doc_id, first, size, repeated)]
        return _spans(slices, *map(np.concatenate, zip(new, held, strict=True)))

    columns = "bucket whole doc_id first size held_id held_first held_size held_repeated".split()
    sent = docs.mapInPandas(send, "slice int, " + ", ".join(f"{name} binary" for name in columns))
    return sent.groupBy("slice").applyInPandas(refine, _SPANS)


def _window_ranges(texts: DataFrame, unclear: DataFrame, slices: int, length: int) -> DataFrame:
    """Of the windows that start in ``unclear`` spans, those that start earlier in another place of them."""

    def send(texts: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        if len(spans):
            for doc_id, data, first, size in _with_spans(texts, spans):
                if len(first):
                    starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                    found.append((np.full(len(starts), doc_id), starts, StringHashes(data).between(starts, starts + length)))
        doc_id, start, window = map(np.concatenate, zip(*found, strict=True))
        order, new = _first_of_each(window)
        again, leader = order[~new], order[new]
        held = {"held_id": doc_id[again], "held_start": start[again].astype(np.int32)}
        parts = deal(
            slices, window[leader], held, window=window[leader] & np.uint64(2**56 - 1), doc_id=doc_id[leader],
            start=start[leader].astype(np.int32),
        )
        return next(parts, pd.DataFrame({name: [] for name in columns}))

    def refine(batch: pd.DataFrame) -> pd.DataFrame:
        kinds = {"window": np.uint64, "doc_id": np.int64, "start": np.int32}
        window, doc_id, start = (unpack(batch[name], kind) for name, kind in kinds.items())
        order = np.lexsort((start, doc_id, window))
        again = order[np.append(False, window[order][1:] == window[order][:-1])[: len(order)]]
        doc_id = np.append(doc_id[again], unpack(batch["held_id"], np.int64))
        start = np.append(start[again], unpack(batch["held_start"], np.int32))
        return _spans(slices, doc_id, start, np.ones(len(start), np.int32), np.ones(len(start), bool))

    columns = "slice window doc_id start held_id held_start".split()
    sent = (
        texts.groupBy("slice").cogroup(unclear.groupBy("slice"))
        .applyInPandas(send, "slice int, " + ", ".join(f"{name} binary" for name in columns[1:]))
    )
    return sent.groupBy("slice").applyInPandas(refine, _SPANS)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of repeated strings.

    ``docs`` has ``doc_id, text``. Returns ``doc_id, n_bytes, n_removed, n_spans`` (the
    removed runs) and ``kept`` (the remaining bytes; a cut may split a character). The
    first occurrence is the one in the document with the smallest id, or further in
    front in the same one; it stays. Null texts are empty. Ids should be unique: rows
    that repeat an id are taken as one place and lose what any of them repeats. Rows
    without an id are returned whole.
    """

    def cut(texts: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, data, first, size in _with_spans(texts, spans):
            change = np.zeros(len(data) + 1, np.int64)
            inside = first + size - 1 + length <= len(data)
            np.add.at(change, first[inside], 1)
            np.add.at(change, (first + size - 1 + length)[inside], -1)
            gone = np.cumsum(change)[: len(data)] > 0
            runs = gone & ~np.append(False, gone[:-1])[: len(gone)]
            rows.append((doc_id, len(data), int(gone.sum()), int(runs.sum()), data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    slices = _SLICES_OF_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = rows.filter("doc_id IS NOT NULL")
    texts = _texts_by_document(placed, slices)
    by_segment = stage(_segment_ranges(placed, slices, length), "segment-spans")
    by_window = _window_ranges(texts, by_segment.filter("NOT repeated"), slices, length)
    repeats = by_segment.filter("repeated").unionByName(by_window)
    kept = texts.groupBy("slice").cogroup(repeats.groupBy("slice")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    text = F.col("text").cast("binary")
    nothing = F.lit(0).cast("long")
    others = rows.filter("doc_id IS NULL").select(
        "doc_id", F.length(text).cast("long").alias("n_bytes"), nothing.alias("n_removed"), nothing.alias("n_spans"), text.alias("kept")
    )
    return kept.unionByName(others)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed of each document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    kept = remove_repeats(read_corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
