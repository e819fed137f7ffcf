"""Hashing the words of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
# A fixed random 64-bit number for every byte value.
_BYTE_CODES = np.random.default_rng(2024).integers(0, 2**64, 256, np.uint64)


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` one after another, and where each text begins (and the last ends)."""
    coded = [text.encode() for text in texts]
    bounds = np.zeros(len(coded) + 1, np.int64)
    np.cumsum([len(x) for x in coded], out=bounds[1:])
    return np.frombuffer(b"".join(coded), np.uint8), bounds


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span ``data[start:end]``; spans are ordered, apart and not empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    np.multiply.accumulate(powers, out=powers)
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    within = np.arange(total) - np.repeat(first, lengths)
    inside = data if total == len(data) else data[within + np.repeat(starts, lengths)]
    codes = _BYTE_CODES[inside]
    codes *= powers[within]
    return mix(np.add.reduceat(codes, first))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SMALL = np.arange(256, dtype=np.uint8) + np.where(np.isin(np.arange(256), range(0x41, 0x5B)), 32, 0).astype(np.uint8)


def shingle_codes(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct runs of ``words`` words of every text.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer words has its whole sequence as one run, and one without words has none.
    Returns the sorted hashes of all texts one after another, and their counts.
    """
    data, bounds = joined_bytes([text + "\n" for text in texts])
    data = _SMALL[data]
    space = _SPACES[data]
    begins = np.flatnonzero(~space & np.append(True, space[:-1]))
    ends = np.flatnonzero(space & np.append(False, ~space[:-1]))
    codes = span_hashes(data, begins, ends)
    first = np.searchsorted(begins, bounds)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(texts)), counts)
    runs = np.zeros(len(codes), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(codes))  # words from here to the text's end
    for k in range(words):
        inside = left > k
        runs[inside] = mix(runs[inside] + codes[np.flatnonzero(inside) + k] + np.uint64(k + 1))
    # Keep runs of full length, and the first run of shorter texts.
    full = (left >= words) | ((counts < words)[text] & (left == counts[text]))
    runs, text = runs[full], text[full]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])) if len(runs) else np.empty(0, bool)
    return runs[new], np.bincount(text[new], minlength=len(texts))
