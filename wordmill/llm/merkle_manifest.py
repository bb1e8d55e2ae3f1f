"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

The rows of each group are the leaves of one tree, and the roots of all groups those of a
last one. Nodes are labelled by level and place, and are worked through in that order: a
priority queue holds the digests that children send to their parents until the parents' turn
comes. A sweep in the opposite order then sends each node's proof down to its children.
Trees are cut into blocks of a fixed height. Between blocks the messages travel through
stored tables, sorted by the receiving block, so the queue of a task stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.shared_tables import SharedTables

RUN = 3  # children of a node
HEIGHT = 7  # levels of a block, which thus has at most 3**7 leaves
STEPS = "array<string>"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields: each is its UTF-8 length, a colon and its text, or - for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: int) -> int:
    """How often ``nodes`` nodes are joined in runs until one is left."""
    count = 0
    while nodes > 1:
        nodes = -(-nodes // RUN)
        count += 1
    return count


def digests_upwards(leaves: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest ``height`` levels above ``leaves``, and what each node's children sent it."""
    if not height:
        return leaves[0], {}
    queue = [(1, i // RUN, i % RUN, leaf) for i, leaf in enumerate(leaves)]  # sorted, so it is a heap
    received: dict[tuple[int, int], list[str]] = {}
    while True:
        level, place = queue[0][:2]
        parts = []
        while queue and queue[0][0] == level and queue[0][1] == place:
            parts.append(heappop(queue)[3])
        received[level, place] = parts
        own = digest(parts)
        if level == height:
            return own, received
        heappush(queue, (level + 1, place // RUN, place % RUN, own))


def proofs_downwards(received: dict[tuple[int, int], list[str]], height: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf in order, the siblings before and after it on every level of the block."""
    queue = [(-height, 0, None)]
    while queue:
        level, place, above = heappop(queue)
        if not level:
            steps = []
            while above:
                step, above = above
                steps.append(step)
            yield steps
            continue
        parts = received[-level, place]
        for i in range(len(parts)):
            heappush(queue, (level + 1, place * RUN + i, (("".join(parts[:i]), "".join(parts[i + 1 :])), above)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of a task, one block after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        trees, blocks = batch.column("tree").to_pylist(), batch.column("block").to_pylist()
        begin = 0
        for i in range(batch.num_rows):
            same = (trees[i], blocks[i]) == ((trees[i - 1], blocks[i - 1]) if i else last) if i or held else True
            if not same:
                yield pa.Table.from_batches([*held, batch.slice(begin, i - begin)])
                held, begin = [], i
        if batch.num_rows:
            held.append(batch.slice(begin))
            last = trees[-1], blocks[-1]
    if held:
        yield pa.Table.from_batches(held)


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def parents(nodes: DataFrame) -> DataFrame:
    """The (tree, place, nodes, digest) on top of each block of such rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            total = block.column("nodes")[0].as_py()
            top, _ = digests_upwards(block.column("digest").to_pylist(), min(HEIGHT, levels(total)))
            row = {"tree": [block.column("tree")[0].as_py()], "place": [block.column("block")[0].as_py()], "nodes": [-(-total // RUN**HEIGHT)], "digest": [top]}
            yield pa.RecordBatch.from_pydict(row)

    rows = nodes.select("tree", F.floor(F.col("place") / RUN**HEIGHT).alias("block"), "place", "nodes", "digest")
    return _by_block(rows).mapInArrow(run, "tree string, place long, nodes long, digest string")


def children(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their steps to the root, given those of the blocks they are in.

    ``above`` has (tree, place, before, after, top). Its rows are sorted in front of the nodes
    of their block; ``top``, the digest of the whole tree, is handed on to every node.
    """
    kept = [c for c in nodes.columns if c != "tree"]
    schema = ", ".join(["tree string", *(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in kept), f"before {STEPS}, after {STEPS}, top string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            first, rows = block.slice(0, 1).to_pylist()[0], block.slice(1)
            height = min(HEIGHT, levels(rows.column("nodes")[0].as_py()))
            _, received = digests_upwards(rows.column("digest").to_pylist(), height)
            proofs = list(proofs_downwards(received, height))
            for name, side in (("before", 0), ("after", 1)):
                steps = pa.array([[step[side] for step in proof] + first[name] for proof in proofs], pa.list_(pa.string()))
                rows = rows.set_column(rows.schema.get_field_index(name), name, steps)
            rows = rows.set_column(rows.schema.get_field_index("top"), "top", pa.array([first["top"]] * rows.num_rows, pa.string()))
            yield from rows.select(["tree", *kept, "before", "after", "top"]).to_batches()

    messages = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "before", "after", "top")
    rows = nodes.withColumn("block", F.floor(F.col("place") / RUN**HEIGHT))
    return _by_block(rows.unionByName(messages, allowMissingColumns=True)).mapInArrow(run, schema)


class Forest:
    """Trees over stored leaves: digests on the way up, proofs on the way down."""

    def __init__(self, tables: SharedTables, name: str, leaves: DataFrame):
        """``leaves`` has (tree, place, nodes, digest, ...): places count from 0 in each tree
        of ``nodes`` leaves."""
        self.stages = [leaves]
        while not self.stages[-1].where("nodes > 1").isEmpty():
            self.stages.append(tables.store(f"{name}{len(self.stages)}", parents(self.stages[-1])))
        self.roots = self.stages[-1].select("tree", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with (before, after, top); ``above`` has these for the root of each tree."""
        found = above.withColumn("place", F.lit(0).cast("long"))
        for stage in reversed(self.stages[:-1]):
            found = children(stage, found)
        if len(self.stages) == 1:  # every tree is a single leaf
            found = self.stages[0].join(above, "tree")
        return found


def placed(tables: SharedTables, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, and the tree's ``nodes``.

    Rows are dealt out in ranges of that order, so a very large tree lies in many tasks.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_rows = tables.store("sorted", sorted_rows.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    pieces = sorted_rows.groupBy("tree", part).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("nodes"))
    found = sorted_rows.withColumn("part", part).join(pieces, ["tree", "part"])
    return found.withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with (subroot, root, proof): the digests of the group and of everything, and
    the siblings that lead from the leaf to the root.

    Leaves of a group are taken by ascending id, those without an id first, ties by digest.
    Three neighbours at a time are joined, the last run of a level having fewer, even one,
    until one node is left. Roots of groups are joined alike, the null group first and others
    in the order of their UTF-8 bytes. Each step of ``proof`` has the siblings ``before`` and
    ``after`` the node; one without siblings is hashed alone. Repeated rows are leaves of
    their own. Other columns come through, and an empty table gives no rows.
    """
    tables = SharedTables(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*leaves.columns).alias("given"))
    rows = placed(tables, tables.store("digests", rows), ["id", "digest"]).drop("id")
    groups = Forest(tables, "groups", tables.store("leaves", rows))

    tops = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    whole = Forest(tables, "whole", tables.store("tops", placed(SharedTables(leaves.sparkSession), tops, ["group"])))
    none = F.array().cast(STEPS)
    steps = whole.proofs(whole.roots.select("tree", none.alias("before"), none.alias("after"), F.col("digest").alias("top")))
    steps = tables.store("steps", steps.select(F.col("group").alias("tree"), "before", "after", F.concat("digest", "top").alias("top")))

    found = groups.proofs(steps)
    return found.select(
        *[F.col("given")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "proof")],
        F.left("top", F.lit(64)).alias("subroot"),
        F.right("top", F.lit(64)).alias("root"),
        F.arrays_zip("before", "after").alias("proof"),
    )


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root and left to right."""
    proof = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it differs if the leaf was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
