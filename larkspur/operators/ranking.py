"""Ranking, top-k and position operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import written

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# The per-task offsets table is broadcast up to this many rows (counted); a
# larger one, from very many keys, is joined without broadcasting.
OFFSETS_BROADCAST_LIMIT = 1_000_000


def top_ties(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest in their group, every tie kept.

    Null keys and values are dropped first. ``rank() == 1`` lets Spark put a
    partial group limit in front of the shuffle, so each map task only sends
    its local leaders and a hot group does not move all its rows.
    """
    by = list(by)
    kept = df.where(F.col(value).isNotNull())
    for k in by:
        kept = kept.where(F.col(k).isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return kept.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_best_row(df: DataFrame, by: Sequence[str], order: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """Exactly one row per group: the one that sorts first by ``order``.

    ``order`` holds ascending expressions (negate for a maximum). Implemented
    with ``min_by`` so the work is a partial aggregation, not a sort.
    """
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    return df.groupBy(*by).agg(F.min_by(payload, key).alias("_best")).select(*by, "_best.*")


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    key: str | None = None,
    name: str = "position",
) -> DataFrame:
    """0-based position of each row in ``order``, restarting for each value of ``key``.

    Suited to no key or to a few very large groups, where a window per group
    would put each whole group into one task. Rows are range-partitioned and
    sorted by (key, order); each task numbers its rows, a small table of row
    counts per (key, task) gives every task its starting offset, and the
    position is offset plus local index. ``order`` must be total (break every
    tie) so a re-run after a lost task numbers rows the same way. The offsets
    table has at most one row per key and task; it is broadcast when its
    counted size allows.
    """
    sort_cols = ([F.col(key).asc()] if key else []) + list(order)
    # The numbered rows are checkpointed so the per-task counts and the rows
    # they are joined back to see the same task numbering (adaptive execution
    # may coalesce the sorted partitions differently in two evaluations).
    numbered = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    group_cols = ([key] if key else []) + ["_part"]
    counts = numbered.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    before = Window.partitionBy(*([key] if key else [])).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not key:
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.checkpoint(eager=True)
    small = offsets.count() <= OFFSETS_BROADCAST_LIMIT
    # A null key is a group of its own, so the key is matched null-safely.
    renamed = offsets.select(*[F.col(c).alias(f"_o{c}") for c in group_cols], "_first_local", "_offset")
    cond = [numbered[c].eqNullSafe(renamed[f"_o{c}"]) for c in group_cols]
    out = numbered.join(F.broadcast(renamed) if small else renamed, on=cond)
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first_local")).cast("long"))
    return out.drop("_mid", "_part", "_local", "_first_local", "_offset", *[f"_o{c}" for c in group_cols])


def running_totals(counts: DataFrame, by: Sequence[str], value: str, weight: str, name: str = "before") -> DataFrame:
    """Adds the sum of ``weight`` over all smaller values of the same ``by`` columns (0 for the smallest).

    Each (``by``, ``value``) comes once. Rows are cut into blocks along (by,
    value), of which one task sorts each, and saved. A block starts from the
    totals of the blocks before it, so a group of any size spreads over many
    tasks. Null keys form a group of their own.
    """
    by = list(by)
    blocks = written(counts.repartitionByRange(*by, value).withColumn("_block", F.spark_partition_id()), "blocks")
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy(*by, "_block").agg(F.sum(weight).alias("_total"))
    starts = starts.select(
        F.struct(*by, "_block").alias("_of"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")
    )
    smaller = Window.partitionBy(*by, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = blocks.withColumn("_within", F.coalesce(F.sum(weight).over(smaller), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col("_of")[c]) for c in [*by, "_block"]]
    return within.join(starts, same).select(*counts.columns, (F.col("_start") + F.col("_within")).alias(name))


# Longest series (rows per key, counted first) paired with its following rows
# by one window task; longer series are numbered by a range-partitioned sort.
NEIGHBOUR_WINDOW_LIMIT = 5_000_000


def longest_group(df: DataFrame, key: str) -> int:
    """Rows in the largest group of ``key`` (0 for no rows), from a partial aggregation."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0


def with_next(
    df: DataFrame,
    key: str,
    order: str,
    cols: Sequence[str],
    prefix: str = "_next_",
    limit: int = NEIGHBOUR_WINDOW_LIMIT,
    longest: int | None = None,
) -> DataFrame:
    """Adds the following row's ``cols`` (by ``order`` within ``key``) as ``<prefix><col>``; null on the last row.

    ``order`` must not repeat within a key. When no key holds more than
    ``limit`` rows a lead window per key does it; otherwise rows are numbered
    with :func:`ordered_positions` and each is joined to its successor on
    (key, position + 1), an equi-join spread over many tasks, so a key
    holding most of the rows never lands in one task. ``longest`` is a known
    upper bound on the rows of any key; without it the rows are counted.
    """
    cols = list(cols)
    if longest is None:
        longest = longest_group(df, key)
    if longest <= limit:
        w = Window.partitionBy(key).orderBy(order)
        return df.select("*", *[F.lead(c).over(w).alias(prefix + c) for c in cols])
    numbered = ordered_positions(df, [F.col(order)], key=key, name="_pos")
    successor = numbered.select(
        F.col(key).alias("_nk"), (F.col("_pos") - 1).alias("_np"), *[F.col(c).alias(prefix + c) for c in cols]
    )
    joined = numbered.join(
        successor, numbered[key].eqNullSafe(successor["_nk"]) & (numbered["_pos"] == successor["_np"]), "left"
    )
    return joined.drop("_pos", "_nk", "_np")
