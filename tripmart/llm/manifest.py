"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

The rows of a group (say, a language), in key order, are the leaves of a tree
in which every :data:`FANOUT` neighbours share a parent.  The groups' own
roots share the dataset's root.  A row's proof lists its siblings from leaf to
root, so anybody with the root can check that row alone.

The tree is computed by time-forward processing.  Nodes carry labels ordered so
that children come before their parent, and a priority queue ordered by label
hands every node its children's digests just when the node is due.  A second
sweep, in reverse order, hands proof suffixes from the root down to the
leaves.  A task sweeps one block of at most :data:`BLOCK` neighbouring nodes.
What travels between blocks goes through stored tables, one per block height,
so no task and no queue grows with the dataset, and a lost executor costs only
the blocks it was sweeping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.sinks import store_aside

#: Children of one parent.
FANOUT = 8
#: Levels that one task folds at a time, and the nodes under one block's top.
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
DIGEST_CHARS = 64
#: One sibling step of a proof: digests of the siblings in order, and how many of them come before the node.
PROOF_TYPE = "array<struct<before: int, siblings: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.int32()), ("siblings", pa.string())]))


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as ``byte count:value``, or ``-`` for NULL, so no two rows read alike."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to; it equals the dataset's root only for an unchanged row."""

    def up(digest: Column, step: Column) -> Column:
        cut = step["before"] * DIGEST_CHARS
        rest = F.length(step["siblings"]) - cut
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), cut), digest,
                               F.substring(step["siblings"], cut + 1, rest)), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from leaf to root."""
    return F.sha2(F.array_join(proof["siblings"], ""), 256)


def _joined(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """Levels that one block folds in a group of so many nodes: up to the single top, or the block's height."""
    levels = 0
    while nodes > 1 and levels < BLOCK_LEVELS:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


class BlockTree:
    """The tree above the neighbouring nodes of one block, swept through priority queues.

    A node's label is ``(level, place)``, with the given nodes at level 0.
    """

    def __init__(self, digests: Sequence[str], levels: int):
        self.levels = levels
        self.top = digests[0]
        self.families: dict[tuple[int, int], list[str]] = {}
        queue: list[tuple[tuple[int, int], int, str]] = []
        if levels:
            for place, digest in enumerate(digests):
                heappush(queue, ((1, place // FANOUT), place, digest))
        while queue:
            label = level, place = queue[0][0]
            family = []
            while queue and queue[0][0] == label:
                family.append(heappop(queue)[2])
            self.families[label] = family
            self.top = _joined(family)
            if level < levels:
                heappush(queue, ((level + 1, place // FANOUT), place, self.top))

    def proofs(self, above_top: tuple) -> Iterator[tuple]:
        """Each given node's proof, in order: its siblings here, then the proof of the block's top."""
        queue = [((-self.levels, 0), above_top)]
        while queue:
            (depth, place), above = heappop(queue)
            if depth == 0:
                yield above
                continue
            family = self.families[-depth, place]
            for i in range(len(family)):
                siblings = "".join(family[:i] + family[i + 1:])
                step = {"before": i, "siblings": siblings}
                heappush(queue, ((depth + 1, place * FANOUT + i), (step, *above)))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with each row's ``place`` in its group by ``key`` and the group's size ``n``.

    Rows are range-partitioned and stored in order.  Counts per partition then
    tell where each partition's rows begin, so no group is ever sorted in one task.
    """
    order = [F.col("grp").asc(), F.col("key").asc_nulls_first(), F.col("digest").asc(), F.col("arrival").asc()]
    in_order = (leaves.withColumn("arrival", F.monotonically_increasing_id())
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .drop("arrival").withColumn("run", F.monotonically_increasing_id())
                .withColumn("part", F.shiftright("run", 33)))
    stored = store_aside(in_order, "manifest-leaves")
    parts = stored.groupBy("grp", "part").agg(F.min("run").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("grp")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("grp", "part", F.sum("rows").over(group).alias("n"),
                          (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (stored.join(store_aside(begins, "manifest-places"), ["grp", "part"])
            .withColumn("place", F.col("run") + F.col("shift")).drop("run", "part", "shift"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _swept_up(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of those, and so on up to one top per group."""

    def sweep(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        n = block["n"][0].as_py()
        tree = BlockTree(block["digest"].to_pylist(), levels_above(n))
        return pa.table({"grp": block["grp"][:1], "place": block["block"][:1],
                         "n": pa.array([-(-n // BLOCK)], pa.int64()), "digest": [tree.top]})

    heights = [nodes]
    while True:
        below = _in_blocks(heights[-1].select("grp", "place", "n", "digest"))
        tops = store_aside(below.groupBy("grp", "block").applyInArrow(
            sweep, "grp string, place bigint, n bigint, digest string"), "manifest-tops")
        heights.append(tops)
        if (tops.agg(F.max("n")).first()[0] or 1) == 1:
            return heights


def _swept_down(heights: list[DataFrame], above: DataFrame, carried: str) -> DataFrame:
    """Proofs of the lowest nodes; ``above`` has ``grp, subroot, proof`` for each group's top.

    ``carried`` is the schema of the lowest nodes' own columns to keep.
    """

    def sweep_into(names: list[str]):
        def sweep(block: pa.Table, above: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            levels = levels_above(block["n"][0].as_py()) if len(block) else 0
            tops = above["proof"].to_pylist()
            proofs = list(BlockTree(block["digest"].to_pylist(), levels).proofs(tuple(tops[0]))) if len(block) else []
            columns = {name: block[name] for name in names}
            columns["subroot"] = pa.array(above["subroot"].to_pylist()[:1] * len(block), pa.string())
            columns["proof"] = pa.array([list(p) for p in proofs], _PROOF_ARROW)
            return pa.table(columns)

        return sweep

    above = above.withColumn("place", F.lit(0).cast("bigint"))
    for height in range(len(heights) - 2, -1, -1):
        schema = "grp string, place bigint" if height else carried
        names = [column.split()[0] for column in schema.split(", ")]
        blocks = _in_blocks(heights[height]).groupBy("grp", "block")
        above = (blocks.cogroup(above.withColumnRenamed("place", "block").groupBy("grp", "block"))
                 .applyInArrow(sweep_into(names), f"{schema}, subroot string, proof {PROOF_TYPE}"))
    return above


def dataset_proofs(rows: DataFrame, key: Column, group: Column, digest: Column,
                   claimed: Column | None = None) -> DataFrame:
    """``(key, grp, leaf, claimed, subroot, root, proof)`` of every row.

    ``digest`` is the row's own digest (see :func:`row_digest`); ``claimed``, if
    given, is another text kept beside it, such as the digest of a received
    copy that is to be checked against the proof.  Groups are
    ordered bytewise, with NULL as a group of its own before the others; rows
    are ordered by key, NULL first, and rows of equal keys by digest.  While
    several nodes remain in a group, each run of :data:`FANOUT` becomes one, also a
    last run of fewer.  The group's last node is ``subroot``; the subroots
    become ``root`` likewise.  Repeated rows stay leaves of their own.  An empty
    table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))
    kind = rows.select(key.alias("key")).schema["key"].dataType.simpleString()
    claimed = F.lit(None).cast("string") if claimed is None else claimed
    # Range partitioning looks at its input twice; stored digests spare it a second reading of the rows.
    leaves = store_aside(rows.select(key.alias("key"), named.alias("grp"), digest.alias("digest"),
                                     claimed.alias("claimed")), "manifest-digests")
    groups = _swept_up(_placed(leaves))
    subroots = _placed(groups[-1].select(F.col("grp").alias("key"), F.lit("").alias("grp"), "digest"))
    dataset = _swept_up(subroots)
    top = dataset[-1].first()
    nothing = F.array().cast(PROOF_TYPE)
    above = _swept_down(dataset, dataset[-1].select("grp", F.col("digest").alias("subroot"), nothing.alias("proof")),
                        "key string, digest string")
    above = above.select(F.col("key").alias("grp"), F.col("digest").alias("subroot"), "proof")
    proofs = _swept_down(groups, store_aside(above, "manifest-groups"), f"key {kind}, grp string, digest string, claimed string")
    return proofs.select("key", F.when(F.col("grp") != "-", F.substring("grp", 2, 2 ** 31 - 1)).alias("grp"),
                         F.col("digest").alias("leaf"), "claimed", "subroot",
                         F.lit(top["digest"] if top else None).cast("string").alias("root"), "proof")
