"""From raw documents to training tokens: clean, de-duplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the side tables
``labels`` and ``benchmark``, and works on all documents that the one before it
kept. All but the last return documents with their columns as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.corpus_quality import keep_good_documents
from ledgerlake.llm.decontamination import drop_leaking_documents
from ledgerlake.llm.near_duplicates import keep_one_of_each_group
from ledgerlake.llm.source_mix import mix_sources, take_copies
from ledgerlake.llm.staging import read_corpus_table, stage
from ledgerlake.llm.token_files import encode_documents


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_corpus_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark questions, also with other values."""
    return drop_leaking_documents(docs, read_corpus_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; copies are rows of their own."""
    return take_copies(mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token-id files and return each document's place in them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder first."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
