"""Quality classifier: a small convolutional network over bytes, in numpy.

A text is read as UTF-8 bytes in overlapping chunks that cover all of it. Learned
filters slide over the byte embeddings of a chunk, and the largest response of
each filter is kept. A small layer turns these into hidden features, their mean
over all chunks stands for the document, and a logistic unit gives one probability.

The network is trained on the driver with a bounded sample of labelled documents
and sent to the executors, which score every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table

CHUNK = 512
ADVANCE = 384
STEP = 4  # bytes between two places where the filters are applied
REACH = 3  # a filter covers REACH * STEP bytes
BYTE_SIZE, FILTERS, HIDDEN = 8, 32, 16
THRESHOLD = 0.3
TRAINING_DOCUMENTS = 3000
TRAINING_STEPS = 1200
FOLDS = 5


def chunk_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into chunks: a row of ``CHUNK`` bytes each, and the number of chunks of every text.

    Chunks begin every ``ADVANCE`` bytes, and the last one ends with its text.
    Texts shorter than a chunk are filled up with zero bytes.
    """
    coded = [(text or "").encode() for text in texts]
    starts = []
    base = 0
    for i, data in enumerate(coded):
        if len(data) < CHUNK:
            coded[i] = data = data.ljust(CHUNK, b"\0")
        first = np.append(np.arange(0, len(data) - CHUNK, ADVANCE), len(data) - CHUNK)
        starts.append(base + first)
        base += len(data)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(coded), np.uint8), CHUNK)
    return windows[np.concatenate(starts)], np.array([len(x) for x in starts])


class ByteNetwork:
    """The network's weights, its forward pass and its training."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = REACH * STEP * BYTE_SIZE
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, BYTE_SIZE)),
            "filters": rng.normal(0, width**-0.5, (width, FILTERS)),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": rng.normal(0, HIDDEN**-0.5, HIDDEN),
            "out_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _patches(self, chunks: np.ndarray) -> np.ndarray:
        """Byte embeddings under each filter position: (chunks, positions, REACH * STEP * BYTE_SIZE)."""
        row = self.weights["bytes"][chunks].reshape(len(chunks), CHUNK // STEP, STEP * BYTE_SIZE)
        places = CHUNK // STEP - REACH + 1
        return np.concatenate([row[:, i : i + places] for i in range(REACH)], axis=2)

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        patches = self._patches(chunks)
        return (patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]).reshape(*patches.shape[:2], -1).max(1)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text to be of good quality."""
        w = self.weights
        chunks, counts = chunk_bytes(texts)
        pooled = np.concatenate([self._pooled(chunks[i : i + 256]) for i in range(0, len(chunks), 256)])
        hidden = np.tanh(pooled @ w["hidden"] + w["hidden_bias"])
        means = np.add.reduceat(hidden, np.cumsum(counts) - counts) / counts[:, None]
        return 1 / (1 + np.exp(-(means @ w["out"] + w["out_bias"]).astype(float)))

    def _gradients(self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict:
        w = self.weights
        patches = self._patches(chunks)
        responses = (patches.reshape(-1, patches.shape[2]) @ w["filters"]).reshape(*patches.shape[:2], -1)
        best = responses.argmax(1)
        pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0]
        hidden = np.tanh(pooled @ w["hidden"] + w["hidden_bias"])
        doc = np.repeat(np.arange(len(counts)), counts)
        means = np.add.reduceat(hidden, np.cumsum(counts) - counts) / counts[:, None]
        guess = 1 / (1 + np.exp(-(means @ w["out"] + w["out_bias"])))
        error = ((guess - labels) * importance / len(labels)).astype(np.float32)
        to_hidden = (error / counts)[doc, None] * w["out"] * (1 - hidden**2)
        to_pooled = to_hidden @ w["hidden"].T
        chosen = patches[np.arange(len(chunks))[:, None], best]  # (chunks, FILTERS, width)
        to_patches = to_pooled[:, :, None] * w["filters"].T
        at = best[:, :, None] * STEP + np.arange(REACH * STEP)
        to_bytes = np.zeros((256, BYTE_SIZE), np.float32)
        under = np.take_along_axis(chunks, at.reshape(len(chunks), -1), 1).ravel()
        for k, column in enumerate(to_patches.reshape(-1, BYTE_SIZE).T):
            to_bytes[:, k] = np.bincount(under, column, 256)
        return {
            "bytes": to_bytes,
            "filters": np.einsum("nf,nfw->wf", to_pooled, chosen, optimize=True),
            "hidden": pooled.T @ to_hidden,
            "hidden_bias": to_hidden.sum(0),
            "out": means.T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray,
        steps: int = TRAINING_STEPS, batch: int = 32, rate: float = 0.004, seed: int = 0,
    ) -> ByteNetwork:
        """Train on documents cut by ``chunk_bytes`` with Adam; both classes weigh the same in all.

        Without documents, every text scores 0.5.
        """
        if not len(labels):
            self.weights["out"][:] = 0
            return self
        labels = np.asarray(labels, np.float32)
        share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        first = np.cumsum(counts) - counts
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        while step < steps:
            order = rng.permutation(len(labels))
            for at in range(0, min(len(order), (steps - step) * batch), batch):
                docs, step = order[at : at + batch], step + 1
                rows = np.concatenate([np.arange(first[d], first[d] + counts[d]) for d in docs])
                now = rate * (1 - step / steps) + rate / 50
                for k, g in self._gradients(chunks[rows], counts[docs], labels[docs], importance[docs]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def is_held_out(doc_id) -> F.Column:
    """Whether a document is kept out of training: the fold 0 of its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Train a network on labelled documents that are not held out.

    ``labels`` has ``doc_id, quality``. At most ``documents`` labels are used, the
    first by a hash of their ids. The driver receives their whole texts: at 3 KB a text,
    12 MB by default. Null labels are passed over.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"], strict=True):
                chunks, _ = chunk_bytes([text])
                yield pd.DataFrame({"quality": [quality], "chunks": [chunks.tobytes()]})

    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter(
        F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id"))
    )
    by_hash = ["_draw", "doc_id", "quality"]
    sample = usable.withColumn("_draw", F.xxhash64("doc_id")).orderBy(*by_hash).limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by ``documents``
    cut_texts = texts.select("doc_id", "quality", "text").mapInPandas(cut, "quality int, chunks binary")
    rows = cut_texts.orderBy(F.xxhash64("chunks"), "chunks").limit(documents).collect()
    chunks = np.frombuffer(b"".join([row["chunks"] for row in rows]), np.uint8).reshape(-1, CHUNK)
    counts = np.array([len(row["chunks"]) // CHUNK for row in rows], int)
    return ByteNetwork().fit(chunks, counts, np.array([row["quality"] for row in rows]))


def quality_score(network: ByteNetwork, text) -> F.Column:
    """The network's probability that a text is of good quality; a null text scores like an empty one."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([network.scores(texts[i : i + 500]) for i in range(0, len(texts), 500)] or [[]]))

    return F.pandas_udf(score, "double")(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with the columns as they are."""
    return docs.filter(quality_score(train_quality(docs, labels), F.col("text")) >= threshold)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    Repeated rows are scored each. ``predicted`` is 1 from a score of 0.3 on.
    """
    docs = read_corpus_table(spark, folder, "documents")
    network = train_quality(docs, read_corpus_table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality_score(network, F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
