"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, ordered by a key. Every ``RUN``
neighbours become the digest of their digests, until one is left. The groups'
digests are the leaves of a last tree, whose digest is the root.

The trees are worked out by time-forward processing. Nodes have labels in an order
that puts children before parents, and a priority queue ordered by label carries
each digest to the node above. A sweep in reversed order then hands every node's
proof down to its children, which put their siblings before it. Spark's shuffle
brings ``BLOCK`` neighbours to a task as one block, and the blocks' digests are
the leaves of the next round. No task or driver therefore ever holds a whole tree,
and a group with many rows is spread over as many tasks.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from macroseries.session import materialise

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS
BLOCK_BITS = BLOCK.bit_length() - 1
# In a proof, the place of the digest that it is for, and what parts its levels.
OWN, ABOVE = "*", "/"


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its length in bytes, ``:`` and itself."""
    def entry(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(entry, columns)), 256)


def digest(text: str) -> str:
    """SHA-256 of a text in UTF-8, as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def fold(leaf: Column, proof: Column) -> Column:
    """Root digest that a leaf leads to by a proof.

    A proof has one part per level, from the leaf up: the digests of the run that
    the node belongs to, with ``*`` in place of its own.
    """
    levels = F.filter(F.split(proof, ABOVE), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda below, level: F.sha2(F.replace(level, F.lit(OWN), below), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof alone, joined."""
    return F.replace(F.replace(proof, F.lit(OWN), F.lit("")), F.lit(ABOVE), F.lit(""))


def sweep_up(leaves: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Digest of a block after ``levels`` levels, and what each inner node received."""
    queue = [(1, place // RUN, place, leaf) for place, leaf in enumerate(leaves)] if levels else []
    received: dict[tuple[int, int], list[str]] = {}
    top = leaves[0]
    while queue:
        level, node = label = queue[0][:2]
        children = received[label] = []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        top = digest("".join(children))
        if level < levels:
            heappush(queue, (level + 1, node // RUN, node, top))
    return top, received


def sweep_down(received: dict[tuple[int, int], list[str]], above: str, count: int) -> list[str]:
    """Proof of each of a block's ``count`` leaves, given that of the block itself."""
    proofs = {next(reversed(received), (0, 0)): above}
    for (level, node), children in reversed(received.items()):
        rest = proofs.pop((level, node))
        rest = ABOVE + rest if rest else ""
        for i in range(len(children)):
            siblings = "".join(children[:i]) + OWN + "".join(children[i + 1:])
            proofs[level - 1, node * RUN + i] = siblings + rest
    return [proofs[0, i] for i in range(count)]


def _levels(total: int) -> int:
    """Levels that a block of a tree with ``total`` leaves has."""
    levels = 0
    while RUN ** levels < min(total, BLOCK):
        levels += 1
    return levels


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``total``.

    Rows are sorted over all tasks by range, so places follow from the number of a
    tree's rows in the tasks before.
    """
    rows = materialise(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    trees = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", "first", F.sum("n").over(trees).alias("total"),
        F.coalesce(F.sum("n").over(trees.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"))
    return (rows.join(runs, ["tree", "task"])
            .withColumn("place", F.col("row") - F.col("first") + F.col("before"))
            .drop("row", "task", "first", "before"))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of all trees, their blocks, the blocks of these, up to one node per tree."""
    def top(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        nodes, total = block.sort_by("place")["digest"].to_pylist(), block["total"][0].as_py()
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [-(-total // BLOCK)],
                         "digest": [sweep_up(nodes, _levels(total))[0]]})

    rounds = [leaves]
    most = leaves.agg(F.max("total")).first()[0] or 1
    while most > 1:
        blocks = rounds[-1].select("tree", "place", "total", "digest").groupBy("tree", F.shiftright("place", BLOCK_BITS))
        rounds.append(materialise(
            blocks.applyInArrow(top, "tree string, place long, total long, digest string"), "tree-blocks"))
        most = -(-most // BLOCK)
    return rounds


def _descend(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Give each node its ``proof``, and the ``subroot`` and ``root`` of the block above."""
    def deliver(key: tuple[pa.Scalar, ...], block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        received = sweep_up(block["digest"].to_pylist(), _levels(block["total"][0].as_py()))[1]
        above = parent.to_pylist()[0]
        block = block.append_column("subroot", pa.array([above["subroot"]] * len(block), pa.string()))
        block = block.append_column("root", pa.array([above["root"]] * len(block), pa.string()))
        return block.append_column("proof", pa.array(
            sweep_down(received, above["proof"], len(block)), pa.string()))

    schema = StructType([*nodes.schema, *(StructField(name, StringType()) for name in ("subroot", "root", "proof"))])
    return (nodes.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block"))
            .cogroup(parents.select("tree", "place", "subroot", "root", "proof").groupBy("tree", "place"))
            .applyInArrow(deliver, schema))


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    Groups are ordered by name, bytewise, and the rows of a group by ``order`` and
    then by the digest ``leaf``; nulls come first, and rows without a group are one
    of their own. ``subroot`` is the digest of a row's group, and ``proof`` is what
    ``fold`` takes. Equal rows are leaves of their own. No rows give no rows.
    Columns already named as the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    named = rows.select(F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit("")).alias("tree"),
                        F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("values"))
    inner = _climb(_numbered(named, ["key", "digest"]))
    groups = inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    outer = _climb(_numbered(groups, ["group"]))
    above = outer[-1].select("tree", "place", F.col("digest").alias("root"),
                             F.lit("").alias("subroot"), F.lit("").alias("proof"))
    for nodes in reversed(outer[:-1]):
        above = materialise(_descend(nodes, above), "tree-proofs")
    if len(outer) == 1:
        above = outer[0].withColumns({"root": F.col("digest"), "proof": F.lit("")})
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"),
                         F.col("digest").alias("subroot"), "root", "proof")
    for nodes in reversed(inner[1:-1]):
        above = materialise(_descend(nodes, above), "tree-proofs")
    found = _descend(inner[0], above) if len(inner) > 1 else inner[0].join(above.drop("place"), "tree")
    return found.select("values.*", "subroot", "root", "proof")
