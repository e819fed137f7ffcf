"""Columns of numbers packed as compressed bytes, to send many small values in few rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerlake.llm.words import mix


def pack(column: np.ndarray) -> bytes:
    """A column as compressed bytes: first the lowest byte of every number, then the next, and so on."""
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(len(column), column.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: Iterable[bytes], kind: type) -> np.ndarray:
    """The columns packed by ``pack``, one after another."""
    width = np.dtype(kind).itemsize
    columns = [np.empty(0, kind)]
    for data in packed:
        planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
        columns.append(np.frombuffer(planes, np.uint8).reshape(width, len(planes) // width).T.copy().view(kind).ravel())
    return np.concatenate(columns)


def deal(
    slices: int, key: np.ndarray, held: dict[str, np.ndarray] | None = None, **columns: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Columns dealt out by ``key`` and packed: one row for each slice. The first row also takes all of ``held``."""
    part = key % np.uint64(slices)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(slices + 1))
    found = np.flatnonzero(np.diff(bounds))
    if not len(found):
        return
    rows: dict[str, object] = {"slice": found}
    for name, column in columns.items():
        dealt = column[order]
        rows[name] = [pack(dealt[bounds[k] : bounds[k + 1]]) for k in found]
    for name, column in (held or {}).items():
        rows[name] = [pack(column)] + [pack(column[:0])] * (len(found) - 1)
    yield pd.DataFrame(rows)


def document_key(doc_id: np.ndarray) -> np.ndarray:
    """A key that deals documents out evenly."""
    return mix(doc_id.astype(np.int64).view(np.uint64))
