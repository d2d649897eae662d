"""Merkle manifest of a table: one root hash for all rows, and a path from each row to it.

Rows are numbered within their group in a fixed order.  Up to eight consecutive nodes
become one parent: conditional aggregates spread them into eight slot columns, and the
hash of the slots in order is the parent.  The single nodes that remain, one for each
group, are the leaves of a last tree of the same kind.  On the way back down, a node's
siblings are its parent's slots without its own.

Who holds the root can check any single row with its path, without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.operators.joins import bounded_broadcast
from vigia.operators.stored import saved

#: Consecutive nodes that share a parent.
FANOUT = 8

_SLOTS = [f"slot{k}" for k in range(FANOUT)]


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of some columns in order: each as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return _hash(F.concat(*parts))


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along a path; it equals the true root only if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, level: _hash(F.concat(level["before"], node, level["after"])))


def path_hash(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings on a path, from the leaf's up to the root's."""
    return _hash(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``group``, from 0, and the group's ``size``.

    Rows are dealt by ranges of group and order, so that a group of any size is spread
    over many tasks.  Ids that rise within a sorted range, and the number of rows in the
    ranges before it, give the place without a window over a whole group.
    """
    ranged = (rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
              .withColumn("range", F.spark_partition_id()).withColumn("rising", F.monotonically_increasing_id()))
    ranged = saved(ranged)
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("group", "range").agg(F.min("rising").alias("first"), F.count("*").alias("rows"))
              .withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .withColumn("size", F.sum("rows").over(Window.partitionBy("group"))).drop("rows"))
    return (ranged.join(bounded_broadcast(saved(ranges)), ["group", "range"])
            .withColumn("place", F.col("rising") - F.col("first") + F.col("offset"))
            .drop("range", "rising", "first", "offset"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row for each run of nodes: its children side by side in slots, and their common hash."""
    children = F.struct(*[c for c in nodes.columns if c not in ("group", "place", "size")])
    slots = [F.any_value(F.when(F.col("place") % FANOUT == k, children), True).alias(name)
             for k, name in enumerate(_SLOTS)]
    hashes = [F.coalesce(F.col(s)["node"], F.lit("")) for s in _SLOTS]
    return (nodes.groupBy("group", F.floor(F.col("place") / FANOUT).alias("place"),
                          F.ceil(F.col("size") / FANOUT).alias("size")).agg(*slots)
            .withColumn("node", _hash(F.concat(*hashes))))


def _children(parents: DataFrame) -> DataFrame:
    """The children of nodes whose ``path`` is known, each with its own path."""
    hashes = [F.coalesce(F.col(s)["node"], F.lit("")) for s in _SLOTS]
    found = [F.struct(F.lit(k).alias("slot"), F.col(s).alias("child"),
                      F.struct(F.concat(F.lit(""), *hashes[:k]).alias("before"),
                               F.concat(F.lit(""), *hashes[k + 1 :]).alias("after")).alias("level"))
             for k, s in enumerate(_SLOTS)]
    return (parents.select("group", "place", "top", "path", F.explode(F.array(*found)).alias("own"))
            .where("own.child IS NOT NULL")
            .select("group", (F.col("place") * FANOUT + F.col("own.slot")).alias("place"), "top", "own.child.*",
                    F.concat(F.array("own.level"), "path").alias("path")))


def _tree(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of parents above numbered leaves, lowest first, and the single ``node`` that each group ends in."""
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    tops = leaves.where("size = 1").select("group", "node")
    while largest > 1:
        parents = saved(_parents(nodes.where("size > 1")))
        levels.append(parents)
        nodes = parents.select("group", "place", "size", "node")
        tops = tops.union(nodes.where("size = 1").select("group", "node"))
        largest = -(-largest // FANOUT)
    return levels, tops


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with the ``path`` to the root, given that of each group's last node in ``tops``."""
    below = None
    for parents in reversed(levels):
        known = parents.where("size = 1").join(tops, "group")
        if below is not None:
            known = known.unionByName(parents.where("size > 1").join(below.drop("node"), ["group", "place"]))
        below = _children(known)
    alone = leaves.where("size = 1").join(tops, "group").drop("size")
    return alone if below is None else alone.unionByName(below)


def manifest(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, a list of the hashes before and after one's own at each level.

    ``leaf`` names the column with each row's hash.  Rows of a group follow ``order``, then
    their hash; groups follow their text bytewise, null first.  Repeated rows each count,
    and an empty table has no rows here either.  Columns of ``rows`` named like the new
    ones are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    key = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("group"), F.struct(*[F.col(c).alias(f"order{i}") for i, c in enumerate(order)])
                         .alias("order"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    leaves = saved(_numbered(leaves, ["order", "node"]).drop("order"))
    levels, tops = _tree(leaves)

    subroots = tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "node")
    subroots = saved(_numbered(subroots, ["name"]))
    upper_levels, root = _tree(subroots)
    no_levels = F.array().cast("array<struct<before:string,after:string>>")
    ends = _with_paths(subroots, upper_levels, root.select("group", F.col("node").alias("top"), no_levels.alias("path")))
    ends = saved(ends.select(F.col("name").alias("group"), F.struct(F.col("node").alias("subroot"),
                                                                   F.col("top").alias("root")).alias("top"), "path"))
    return _with_paths(leaves, levels, ends).select("row.*", "top.*", "path")
