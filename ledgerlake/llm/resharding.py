"""Resharding by minimum-cost flow: new shard sizes with the fewest bytes moved.

Old shards have what they hold to give, and new shards have room up to their capacities.
Bytes that stay in their shard cost nothing, and every other byte costs one, so the
cheapest flow from old to new shards moves as little as possible. The flow says how many
bytes go from which shard to which.

Rows are dealt out by a hash into small blocks within their shard, and whole blocks make
up each transfer. Only shards that give or take blocks are written anew.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import new_folder, stage

BLOCKS = 512  # blocks of a shard at least, so that sizes meet their capacities closely
BLOCK_BYTES = 2**26
FILE_BYTES = 2**26


def even_capacities(total: int, shards: int) -> list[int]:
    """Capacities of ``shards`` shards that hold ``total`` bytes, at most one byte apart."""
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def plan_transfers(sizes: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """The cheapest way to fill new shards from old ones: ``(old shard, new shard, bytes)``.

    Shards are known by their numbers, and the capacities must hold everything.

    Paths of the least cost are filled one after another. All moves go through one hub,
    so the network has a few edges for each shard instead of one for each pair.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards have no room for all bytes")
    # An edge and its way back are neighbours in the list: from, to, room left, cost.
    edges: list[list] = []
    leaving: dict[object, list[int]] = {}

    def connect(start: object, end: object, room: int, cost: int) -> None:
        for edge in ([start, end, room, cost], [end, start, 0, -cost]):
            leaving.setdefault(edge[0], []).append(len(edges))
            edges.append(edge)

    for old, size in sizes.items():
        connect("all", ("old", old), size, 0)
        connect(("old", old), "hub", size, 1)
        if 0 <= old < len(capacities):
            connect(("old", old), ("new", old), size, 0)
    for new, room in enumerate(capacities):
        connect("hub", ("new", new), room, 0)
        connect(("new", new), "full", room, 0)
    while True:
        costs, reached_by, waiting = {"all": 0}, {}, deque(["all"])
        while waiting:
            node = waiting.popleft()
            for at in leaving.get(node, ()):
                _, end, room, cost = edges[at]
                if room and costs[node] + cost < costs.get(end, float("inf")):
                    costs[end], reached_by[end] = costs[node] + cost, at
                    waiting.append(end)
        if "full" not in costs:
            break
        path, node = [], "full"
        while node != "all":
            path.append(reached_by[node])
            node = edges[path[-1]][0]
        amount = min(edges[at][2] for at in path)
        for at in path:
            edges[at][2] -= amount
            edges[at ^ 1][2] += amount
    flows = [(edge[0], edge[1], back[2]) for edge, back in zip(edges[::2], edges[1::2], strict=True) if back[2]]
    kept = [(start[1], end[1], amount) for start, end, amount in flows if start[0] == "old" and end != "hub"]
    given = [[start[1], amount] for start, end, amount in flows if end == "hub"]
    taken = [[end[1], amount] for start, end, amount in flows if start == "hub"]
    moved = []
    while given:  # what reaches the hub leaves it
        amount = min(given[-1][1], taken[-1][1])
        moved.append((given[-1][0], taken[-1][0], amount))
        for side in (given, taken):
            side[-1][1] -= amount
            if not side[-1][1]:
                side.pop()
    return kept + moved


def row_bytes(text) -> F.Column:
    """What a row counts for: the UTF-8 bytes of its text, and one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """Move the rows of ``docs`` into shards ``0`` to ``shards - 1`` of nearly equal bytes.

    ``docs`` has ``doc_id, text`` and ``shard``, the number of the shard that holds a row
    now. Returns its columns with the new ``shard``, and ``slot``, the row's place in it,
    without gaps from 0. Shards that change are written to a new folder of the shared
    folder, one subfolder each; the others are read where they are.

    A size is off its capacity by half a block (a 512th of an old shard, or less) or one
    long text. Null texts count one byte, null shards are moved like those that no
    longer exist, and rows that repeat are rows of their own. A column ``slot`` is replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    old = F.coalesce(F.col("shard").cast("int"), F.lit(-1))
    sized = stage(docs.select(old.alias("old"), draw.alias("draw"), row_bytes(F.col("text")).alias("size")), "row-sizes")
    sizes = {row["old"]: row["size"] for row in sized.groupBy("old").agg(F.sum("size").alias("size")).collect()}
    transfers = plan_transfers(sizes, even_capacities(sum(sizes.values()), shards))
    # Within an old shard, the first bytes go to one new shard, the next to another, and so on.
    routes, filled = [], dict.fromkeys(sizes, 0)
    for source, target, amount in transfers:
        filled[source] += amount
        routes.append((source, max(BLOCKS, sizes[source] // BLOCK_BYTES), filled[source], target))
    by_shard = (
        spark.createDataFrame(routes, "old int, blocks long, upto long, shard int")
        .groupBy("old", "blocks").agg(F.array_sort(F.collect_list(F.struct("upto", "shard"))).alias("routes"))
    )
    by_shard = stage(by_shard, "shard-routes")
    block = F.pmod("draw", "blocks").alias("block")
    blocks = sized.join(by_shard, "old").groupBy("old", "routes", block).agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    in_shard = Window.partitionBy("old").orderBy("block")
    middle = F.sum("size").over(in_shard) - F.col("size") / 2
    placed = blocks.withColumn("middle", middle).withColumn(
        "shard", F.filter("routes", lambda route: F.col("middle") <= route["upto"])[0]["shard"]
    )
    before = Window.partitionBy("shard").orderBy("old", "block").rowsBetween(Window.unboundedPreceding, -1)
    plan = stage(
        placed.select(
            "old", "block", "shard",
            F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("first_slot"),
            (F.col("shard") + shards * F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / FILE_BYTES)).cast("int").alias("file"),
        ),
        "block-places",
    )
    changed = plan.filter("old <> shard").select(F.explode(F.array("old", "shard")).alias("shard")).distinct()
    changed = {row["shard"] for row in changed.collect()}

    rows = docs.select(F.struct(*columns, F.xxhash64("text").alias("_text_key")).alias("row"), old.alias("old"), draw.alias("draw"))
    rows = rows.join(by_shard.select("old", "blocks"), "old").select("row", "old", block).join(plan, ["old", "block"])
    in_block = Window.partitionBy("shard", "file", "old", "block").orderBy("row.doc_id", "row._text_key")
    # Each file is written by a task of its own.
    files = shards * (2 + sum(sizes.values()) // shards // FILE_BYTES)
    rows = rows.repartitionById(files, F.col("file")).select(
        *[F.col(f"row.`{c}`") for c in columns],
        "shard",
        (F.col("first_slot") + F.row_number().over(in_block) - 1).alias("slot"),
    )
    folder = new_folder(spark, "shards")
    rows.filter(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(rows.columns)
    unchanged = set(range(shards)) - changed
    return written.unionByName(rows.filter(F.col("shard").isin(unchanged))) if unchanged else written
