"""Source mixing, token files and the quality classifier."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.corpus_quality import keep_good_documents, quality_report
from ledgerlake.llm.source_mix import mix_sources, take_copies
from ledgerlake.llm.token_files import encode_documents


def targets_by_filling(sizes, weights=(5, 2, 1)):
    """Share 150 % of all words by weight, again and again, until no source exceeds twice its size."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_sources = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        above = [s for s in open_sources if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_mix_reaches_its_targets_with_whole_documents(docs, rows):
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    by_source = {s: sum(n for d, n in sizes.items() if source[d] == s) for s in set(source.values())}
    targets = targets_by_filling(by_source)
    mixed = mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows)
    for s, target in targets.items():
        own = [r for r in got if r["source"] == s]
        assert {round(r["mix_target"], 6) for r in own} == {round(target, 6)}
        taken = sum(sizes[r["doc_id"]] * r["mix_copies"] for r in own)
        assert abs(taken - target) <= max(sizes[r["doc_id"]] for r in own) / 2
    assert {r["mix_copies"] for r in got} <= {0, 1, 2}
    again = {r["doc_id"]: r["mix_copies"] for r in mix_sources(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["mix_copies"] for r in got}
    copies = take_copies(mixed)
    assert copies.columns == docs.columns and copies.count() == sum(again.values())


def test_mix_of_nothing(nothing):
    assert mix_sources(nothing).count() == 0


def test_token_files_give_back_every_text(docs, rows, spark, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["  lead", "a  b \n c", "it's <|endoftext|> here", "x.\nY,z!!   w", "tail ", "a  b", "1 2,3 “q”"]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    got = sorted(tuple(r) for r in encode_documents(docs.select("doc_id", "text").union(more), path).collect())
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted([r[:2] for r in rows] + [(10_000 + i, t) for i, t in enumerate(odd)]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    assert encode_documents(nothing, path).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_quality_on_held_out_labels(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_report(spark, folder)
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) >= 0.9
    assert np.mean([r["predicted"] for r in rows if r["quality"] == 1]) >= 0.98


def test_quality_without_labels_keeps_all(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert keep_good_documents(nothing, labels).count() == 0
