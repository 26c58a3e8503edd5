"""Fixity audit of archive replicas by hash trees.

Every record is hashed, the hashes of records in one range of offsets are
hashed together, and so on for ranges of ranges up to one root per archive.
Replicas with equal roots are equal. Where roots differ, only the branches
that differ are followed down, to the records that are altered, missing or
added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.tables import saved

RANGE_BYTES = 1 << 16
FAN_OUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """Each record's archive, offset, identifier and digest; a null record counts as empty."""
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    return records.select("archive", "offset", "record_id", digest.alias("digest"))


def _level(children: DataFrame, order: str, width: int) -> DataFrame:
    """Nodes over ``width`` consecutive values of ``order``: at most the entries of one range meet in a node."""
    entry = F.struct(F.col(order).alias("place"), "digest")
    joined = F.concat_ws(",", F.transform(F.sort_array(F.collect_list(entry)), lambda e: F.concat_ws(":", e["place"], e["digest"])))
    node = F.floor(F.col(order) / width).alias("node")
    return children.groupBy("archive", node).agg(F.sha2(joined, 256).alias("digest"))


def hash_tree(digests: DataFrame, levels: int) -> DataFrame:
    """All nodes as (level, archive, node, digest): level 0 over offset ranges, the last one with the roots."""
    level = saved(_level(digests, "offset", RANGE_BYTES), "tree-level")
    tree = level.select(F.lit(0).alias("level"), "*")
    for k in range(1, levels):
        level = _level(level, "node", FAN_OUT)
        tree = tree.union(level.select(F.lit(k).alias("level"), "*"))
    return saved(tree, "hash-tree")


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Entries whose digest differs, or that only one side has."""
    other = right.withColumnRenamed("digest", "found")
    return left.withColumnRenamed("digest", "expected").join(other, keys, "full").filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from its master.

    Both have archive, offset (where the record begins), record_id and record;
    rows without an archive or offset are left out, as they have no place. Rows
    that repeat an archive and offset are hashed together, in order, and are
    reported only if one side has other content there.

    Returns archive, offset, record_id, status (altered, missing or added) and
    the digests expected and found.
    """
    sides = [saved(record_digests(x.dropna(subset=["archive", "offset"])), "record-digests") for x in (master, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 1
    while last // (RANGE_BYTES * FAN_OUT ** (levels - 1)):
        levels += 1
    trees = [hash_tree(side, levels) for side in sides]
    suspect = None
    for k in range(levels - 1, -1, -1):
        nodes = [tree.filter(F.col("level") == k).drop("level") for tree in trees]
        if suspect is not None:
            parent = [F.col("archive"), F.floor(F.col("node") / FAN_OUT)]
            nodes = [_inside(n, suspect, parent) for n in nodes]
        suspect = _differing(*nodes, ["archive", "node"]).select("archive", "node")
    place = [F.col("archive"), F.floor(F.col("offset") / RANGE_BYTES)]
    # Repeated rows of one place become one entry.
    entry = [F.min("record_id").alias("record_id"), F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest")]
    near = [_inside(side, suspect, place).groupBy("archive", "offset").agg(*entry) for side in sides]
    found = _differing(near[0], near[1].withColumnRenamed("record_id", "other_id"), ["archive", "offset"])
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("altered")
    return found.select("archive", "offset", F.coalesce("record_id", "other_id").alias("record_id"), status.alias("status"), "expected", "found")


def _inside(entries: DataFrame, nodes: DataFrame, place: list) -> DataFrame:
    """Entries whose place is one of the nodes."""
    wanted = nodes.select(F.struct("archive", "node").alias("_place"))
    own = F.struct(place[0].alias("archive"), place[1].alias("node"))
    return entries.withColumn("_own", own).join(wanted, F.col("_own") == F.col("_place"), "leftsemi").drop("_own")
