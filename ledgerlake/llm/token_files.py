"""Token-id files: flat unsigned integers plus 64-bit document offsets.

Documents are range-partitioned and sorted by id, so the files follow each other
in ascending id order. Every partition writes one pair of files:

``<partition>.ids``
    the token ids of its documents one after another, as little-endian unsigned
    integers of 16 bits (32 bits for vocabularies beyond 65,536 entries);
``<partition>.offsets``
    two little-endian signed 64-bit integers for each document: its id and the
    position in the ids file where it ends.

The written files are listed in a small table with one row per partition. A
partition's base, the number of ids before it, is a prefix sum over that table.
"""

from __future__ import annotations

import os
import string
import sys
import uuid
import weakref
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import new_folder, read_corpus_table, stage

END_ID = 2
CACHED_PIECES = 300_000
CACHED_LENGTH = 40  # longer pieces are not remembered, which bounds the memory
NULL_ID = -(2**63)
# Byte-level vocabularies write each byte as a printable character: itself, or
# else the next one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: chr(0x100 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_FILES = "part int, width int, n_docs long, n_ids long"


class _WideSpace(Exception):
    """White space follows a space, so the text can't be cut there."""


class _Pieces(dict):
    """The ids of pieces that begin with ``lead``, by what comes after it; new ones are found when looked up."""

    def __init__(self, encoder: PieceEncoder, lead: str):
        super().__init__()
        # A weak reference, so that an encoder's memory is free as soon as its task ends.
        self._encoder, self._lead = weakref.proxy(encoder), lead

    def __missing__(self, run: str) -> bytes:
        encoder = self._encoder
        if run.isalpha():  # one run, which the tokenizer need not split
            ids = encoder.run_ids(self._lead + run)
        elif self._lead and (not run or run[0].isspace()):
            raise _WideSpace
        else:
            before, line_end, after = run.partition("\n")
            stem = run.rstrip(string.punctuation)
            if before and after and not (before[-1].isspace() or after[0].isspace()):
                return self[before] + encoder.bare[line_end] + encoder.bare[after]
            if stem != run and stem[-1:].isalpha():
                ids = self[stem] + encoder.bare[run[len(stem) :]]
            else:
                ids = encoder.whole(self._lead + run)
        if len(run) <= CACHED_LENGTH:
            self[run] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of them once.

    Such a tokenizer splits text into runs of letters, digits, marks or white
    space before it looks for tokens, a run taking along one space before it.
    Cutting a text where such runs meet leaves its ids as they are. Words, the
    marks behind them and line breaks repeat, so the ids of short pieces are
    remembered, up to ``CACHED_PIECES`` of them.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.typecode = "H" if self._tokenizer.get_vocab_size() <= 2**16 else "I"
        self.width = array(self.typecode).itemsize
        self.bare, self._spaced = _Pieces(self, ""), _Pieces(self, " ")

    def run_ids(self, run: str) -> bytes:
        """The ids of letters with or without a space before them."""
        letters = run.replace(" ", BYTE_LETTERS[0x20])
        if not run.isascii():
            letters = run.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array(self.typecode, [token.id for token in self._model.tokenize(letters)]).tobytes()

    def whole(self, text: str) -> bytes:
        """The ids of a text that is not cut."""
        return array(self.typecode, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned integers of ``width`` bytes in this machine's order."""
        if len(self.bare) + len(self._spaced) > CACHED_PIECES:
            self.bare.clear()
            self._spaced.clear()
        # Texts with white space after a space or with tokens added to the vocabulary are not cut.
        if any(x in text for x in self._added):
            return self.whole(text)
        first, *rest = text.split(" ")
        try:
            return self.bare[first] + b"".join(map(self._spaced.__getitem__, rest))
        except _WideSpace:
            return self.whole(text)


def _slices(rows: pd.DataFrame, characters: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows of about so many characters."""
    part = rows["text"].str.len().cumsum() // characters
    for _, some in rows.groupby(part.to_numpy(), sort=False):
        yield some


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; local files are memory-mapped when read."""
    system, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) into token-id files in ``folder``.

    ``folder`` is a new folder that driver and executors share. Returns the table
    of files: ``part, width, n_docs, n_ids, base``. Every document ends with
    ``end_id``; a null or empty text is that id alone. Null ids come first and are
    stored as the smallest 64-bit integer; rows with equal ids are ordered by text.
    A task that is run again replaces its own files as a whole.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part = TaskContext.get().partitionId()
        encoder = None
        system, path = _open_folder(folder)
        attempt = uuid.uuid4().hex
        names = {kind: (f"{path}/{part:08d}.{kind}.{attempt}", f"{path}/{part:08d}.{kind}") for kind in ("ids", "offsets")}
        n_docs = n_ids = 0
        streams = {}
        for batch in batches:
            if encoder is None:
                encoder = PieceEncoder(tokenizer_path)
                system.create_dir(path, recursive=True)
                streams = {kind: system.open_output_stream(name[0]) for kind, name in names.items()}
            for rows in _slices(batch):
                coded = [encoder.encode(text) for text in rows["text"]]
                ends = n_ids + np.cumsum([len(ids) // encoder.width + 1 for ids in coded])
                end = end_id.to_bytes(encoder.width, sys.byteorder)
                streams["ids"].write(b"".join([ids + end for ids in coded]))
                streams["offsets"].write(np.column_stack([rows["doc_id"], ends]).astype("<i8").tobytes())
                n_docs, n_ids = n_docs + len(rows), int(ends[-1])
        if n_docs:
            for kind, (temporary, final) in names.items():
                streams[kind].close()
                system.move(temporary, final)
            yield pd.DataFrame({"part": [part], "width": [encoder.width], "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stage(ordered.mapInPandas(write, _FILES), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read token-id files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open_folder(folder)
        for batch in batches:
            for file in batch.itertuples():
                with (
                    system.open_input_file(f"{path}/{file.part:08d}.ids") as ids,
                    system.open_input_file(f"{path}/{file.part:08d}.offsets") as offsets,
                ):
                    begin = 0
                    for at in range(0, file.n_docs, 1000):
                        n = min(1000, file.n_docs - at)
                        index = np.frombuffer(offsets.read_at(16 * n, 16 * at), "<i8").reshape(n, 2)
                        starts = np.concatenate([[begin], index[:-1, 1]])
                        begin = int(index[-1, 1])
                        sums = [
                            zlib.crc32(
                                np.frombuffer(ids.read_at(int(b - a) * file.width, int(a) * file.width), f"<u{file.width}")
                                .astype("<u4")
                            )
                            for a, b in zip(starts, index[:, 1], strict=True)
                        ]
                        yield pd.DataFrame(
                            {
                                "doc_id": index[:, 0],
                                "start": file.base + starts,
                                "n_tokens": index[:, 1] - starts,
                                "ids_crc32": sums,
                            }
                        )

    # The list is small, but the files are not: spread them over as many tasks as a shuffle has.
    listed = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    read_back = listed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_back.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID)))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` to token-id files in a new folder of the shared folder and read them back."""
    folder = new_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_path, folder), folder)


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in token-id files.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_corpus_table(spark, folder, "documents"), path)
