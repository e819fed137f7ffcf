"""Resharding: the fewest bytes moved, even sizes, gapless slots and unchanged rows."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.resharding import even_capacities, plan_transfers, reshard


def test_transfers_fill_the_shards_and_move_the_fewest_bytes():
    rng = random.Random(2)
    for _ in range(300):
        sizes = {i: rng.choice([0, 5, rng.randint(1, 1000)]) for i in rng.sample(range(-1, 12), rng.randint(1, 9))}
        capacities = even_capacities(sum(sizes.values()) + rng.choice([0, 0, 40]), rng.randint(1, 10))
        plan = plan_transfers(sizes, capacities)
        for old, size in sizes.items():
            assert sum(amount for source, _, amount in plan if source == old) == size
        for new, room in enumerate(capacities):
            assert sum(amount for _, target, amount in plan if target == new) <= room
        moved = sum(amount for source, target, amount in plan if source != target)
        # No plan keeps more in a shard than it holds or may hold.
        kept = sum(min(size, capacities[old]) for old, size in sizes.items() if 0 <= old < len(capacities))
        assert moved == sum(sizes.values()) - kept


def test_transfers_need_room():
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, [4, 5])


@pytest.mark.parametrize("shards", [3, 8])
def test_rows_move_to_even_shards(spark, docs, rows, shards):
    made_up = spark.range(20_000).select(
        (F.col("id") + 10_000).alias("doc_id"), F.repeat(F.lit("é "), (F.col("id") % 50).cast("int")).alias("text")
    )
    every = docs.withColumn("slot", F.lit("clash")).unionByName(made_up, allowMissingColumns=True)
    held = every.withColumn("shard", F.when(F.col("doc_id") % 7 != 0, F.least(F.col("doc_id") % 6, F.lit(2))))
    got = reshard(held, shards)
    assert set(got.columns) == set(held.columns)
    got = got.collect()
    kept = [c for c in docs.columns]
    assert sorted(map(repr, (tuple(r[c] for c in kept) for r in got))) == sorted(
        map(repr, (tuple(r) for r in every.select(kept).collect()))
    )
    size = [0] * shards
    for shard in range(shards):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        size[shard] = sum(len((r["text"] or "").encode()) + 1 for r in own)
    assert max(size) - min(size) <= 0.02 * sum(size) / shards + max(len(r[1] or "") for r in rows) * 2


def test_even_shards_stay_as_they_are(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"), (F.col("id") % 4).alias("shard"))
    got = reshard(docs, 4)
    assert got.filter(F.col("doc_id") % 4 != F.col("shard")).count() == 0
    assert not any("/shards-" in path for path in got.inputFiles())
    assert got.groupBy("shard").agg(F.max("slot").alias("m"), F.count_distinct("slot").alias("n")).filter("m <> 999 OR n <> 1000").count() == 0


def test_resharding_nothing(nothing):
    assert reshard(nothing.withColumn("shard", F.lit(0)), 8).count() == 0
