"""A Merkle manifest of a table: one root hash for all rows, and a short proof for each of them.

Rows are leaves. Within a group of rows, eight neighbours at a time become a node, named by the
hash of theirs, until one node is left; the groups' last nodes form one more tree in the same way.
Whoever holds a row and its proof, the hashes of its siblings on the way up, can recompute the root.

Proofs come from pointer jumping. Each node starts with a pointer to its parent and the siblings
on that step. Then all pointers are joined with the pointers of the nodes they lead to, which
doubles their reach, until all end at the root: a table of any size takes a handful of joins.
The leaves of a node share its proof, so only nodes take part, an eighth of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import staged

FANOUT = 8
#: monotonically_increasing_id keeps the partition above these bits.
POSITION_BITS = 33


def row_hash(*columns: Column) -> Column:
    """Hash of a row's values, each written as its length in bytes, a colon and its text; a null is a hyphen."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_hash(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of each row within its ``tree``, and ``size``, the rows of that tree.

    Rows are spread by ranges of (tree, order), so a tree of any size is numbered by many tasks.
    """
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    ranged = staged(ranged)
    part = F.shiftright("at", POSITION_BITS)
    parts = ranged.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    starts = parts.select(
        "of", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    found = ranged.join(starts, (F.col("tree") == F.col("of")) & (part == F.col("part")))
    return found.select(*rows.columns, (F.col("at") + F.col("shift")).alias("pos"), "size")


def joined_nodes(nodes: DataFrame, payload: list[str], level: int) -> DataFrame:
    """One node for every eight neighbours of each tree; it holds them as ``members``.

    The node above a tree's only leaf takes over its hash.
    """
    members = F.array_sort(F.collect_list(F.struct("pos", "hash", *payload))).alias("members")
    groups = nodes.groupBy("tree", "size", F.floor(F.col("pos") / FANOUT).alias("at")).agg(members)
    above = F.when(F.col("size") == 1, F.col("members")[0]["hash"]).otherwise(node_hash(F.col("members.hash")))
    name = F.concat(F.lit(f"{level}:"), F.col("at").cast("string"), F.lit(":"), F.col("tree"))
    size = F.ceil(F.col("size") / FANOUT).alias("size")
    alone = (F.col("size") == 1).alias("alone")
    return groups.select("tree", F.col("at").alias("pos"), size, name.alias("id"), above.alias("hash"), "members", alone)


def siblings(members: Column, pos: Column) -> Column:
    """The hashes beside a member, joined on either side."""
    side = lambda keep: F.array_join(F.transform(F.filter(members, keep), lambda m: m["hash"]), "")
    return F.struct(side(lambda m: m["pos"] < pos).alias("left"), side(lambda m: m["pos"] > pos).alias("right"))


def steps_up(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Join nodes until each tree has one: the steps from every node to its parent, the last nodes, the next level."""
    steps, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "id", "hash"))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return steps, reduce(DataFrame.unionAll, tops), level
        above = staged(joined_nodes(nodes, ["id"], level))
        member = above.select(F.col("id").alias("up"), "members", F.explode("members").alias("member"))
        steps.append(member.select("member.id", "up", F.lit(level).alias("level"), F.array(siblings(F.col("members"), F.col("member.pos"))).alias("proof")))
        nodes, level = above, level + 1


def proofs_of_nodes(nodes: DataFrame) -> DataFrame:
    """id, subroot, root and proof of every node; the proof leads from the node to the root."""
    steps, subroots, level = steps_up(nodes, 1)
    subroots = staged(subroots)
    trees = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "id", "hash"), ["name"])
    upper, root, level = steps_up(trees, level)
    columns = ["id", "up", "level", "proof"]
    last = root.select("id", F.lit(None).cast("string").alias("up"), F.lit(level).alias("level"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("proof"), F.col("hash").alias("root"))
    pointers = [s.select(*columns, F.lit(None).cast("string").alias("root")) for s in [*steps, *upper]]
    named = subroots.select(F.col("id").alias("of"), F.col("hash").alias("subroot"))
    state = reduce(DataFrame.unionAll, pointers, last).join(named, F.col("id") == F.col("of"), "left").drop("of")
    reach = 1
    while True:
        state = staged(state)
        if state.where("up is not null").isEmpty():
            return state.select("id", "subroot", "root", "proof")
        # Up to 8 ** reach nodes share a target, but no node below level ``reach`` is one: as targets get hotter, so few are left that they are broadcast
        targets = state.where(F.col("level") > reach).select(
            F.col("id").alias("to"), F.col("up").alias("next"), F.col("proof").alias("more"), F.col("root").alias("top"), F.col("subroot").alias("sub")
        )
        moved = state.where("up is not null").join(targets, F.col("up") == F.col("to"))
        jumped = moved.select("id", F.col("next").alias("up"), "level", F.concat("proof", "more").alias("proof"), F.col("top").alias("root"), F.coalesce("subroot", "sub").alias("subroot"))
        state = state.where("up is null").select(jumped.columns).unionAll(jumped)
        reach *= 2


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add subroot, root and proof to every row.

    ``leaf`` names the column of row hashes. Rows with an equal ``group`` form a tree, in
    ascending ``order`` (nulls first, ties by hash); the groups' subroots follow each other by
    group, a null first and texts by their bytes. The proof lists, step by step from the row to
    the root, the joined hashes ``left`` and ``right`` of it. All columns of ``rows`` are kept;
    repeated rows are leaves of their own. A table without rows has no root and gives no rows.
    Hand over only the columns that are needed, as they travel with the hashes.
    """
    others = [c for c in rows.columns if c != leaf]
    payload = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("hash"), payload), ["place", "hash"])
    runs = staged(joined_nodes(leaves, ["row"], 0))
    paths = proofs_of_nodes(runs.drop("members")).withColumnRenamed("id", "of")
    found = runs.join(paths, F.col("id") == F.col("of")).select("*", F.explode("members").alias("member"))
    own = F.array(siblings(F.col("members"), F.col("member.pos")))
    proof = F.when(F.col("alone"), F.col("proof")).otherwise(F.concat(own, "proof"))
    kept = [(F.col("member.hash") if c == leaf else F.col("member.row")[c]).alias(c) for c in rows.columns]
    return found.select(*kept, F.col("subroot").alias("subroot"), F.col("root").alias("root"), proof.alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash for all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
