"""Grouped summaries that several jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def unpivot_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Long table (keys..., measure, value) from one column per measure."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


# Largest group whose exact quartiles use Spark's percentile aggregate, which
# keeps a count per distinct value of the group in one task; larger groups
# take the quartiles from a range-partitioned sort instead.
EXACT_PERCENTILE_GROUP_LIMIT = 5_000_000


def describe_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], group_limit: int = EXACT_PERCENTILE_GROUP_LIMIT
) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per key and measure.

    Quartiles use exact linear interpolation at position p(n-1). The counts
    and moments are one partial aggregation. When no group holds more than
    ``group_limit`` values (bounded by rows per key, counted first) the quartiles come
    from the percentile aggregate; otherwise from
    :func:`quantiles_by_position`, which spreads every group over many tasks.
    """
    keys = list(keys)
    long = unpivot_measures(df.select(*keys, *measures), keys, measures)
    v = F.col("value")
    group = [*keys, "measure"]
    # A group holds at most as many values as its key has rows.
    largest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).agg(F.max("_rows")).first()[0] or 0
    if largest <= group_limit:
        return long.groupBy(*group).agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.percentile(v, 0.25).alias("q25"),
            F.percentile(v, 0.5).alias("q50"),
            F.percentile(v, 0.75).alias("q75"),
            F.max(v).alias("max"),
        )
    moments = long.groupBy(*group).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = quantiles_by_position(long, group, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    joined = moments.join(quartiles, on=[moments[c].eqNullSafe(quartiles[c]) for c in group], how="left")
    return joined.select(*[moments[c] for c in group], "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def quantiles_by_position(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles per group, without holding any group in one task.

    Values are numbered within their group by a range-partitioned sort; for
    each probability p the values at positions floor(p(n-1)) and
    ceil(p(n-1)) are picked out (a few rows per group) and interpolated.
    Groups with no non-null value get nulls.
    """
    from larkspur.operators.ranking import ordered_positions

    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_g", F.struct(*[F.col(k) for k in keys]))
    numbered = ordered_positions(vals, [F.col("_v")], key="_g", name="_pos")
    sizes = vals.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    marks = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        marks += [F.floor(h).cast("long").alias(f"_lo_{name}"), F.ceil(h).cast("long").alias(f"_hi_{name}"),
                  (h - F.floor(h)).alias(f"_fr_{name}")]
    sizes = sizes.select("_g", *marks)
    picked = numbered.join(sizes, on="_g")
    wanted = None
    for name in probs:
        hit = (F.col("_pos") == F.col(f"_lo_{name}")) | (F.col("_pos") == F.col(f"_hi_{name}"))
        wanted = hit if wanted is None else wanted | hit
    picked = picked.where(wanted)
    aggs = []
    for name in probs:
        lo = F.max(F.when(F.col("_pos") == F.col(f"_lo_{name}"), F.col("_v")))
        hi = F.max(F.when(F.col("_pos") == F.col(f"_hi_{name}"), F.col("_v")))
        fr = F.first(f"_fr_{name}")
        aggs.append(F.when(fr == 0, lo).otherwise((1 - fr) * lo + fr * hi).alias(name))
    out = picked.groupBy("_g").agg(*aggs)
    return out.select(*[F.col(f"_g.{k}").alias(k) for k in keys], *probs.keys())


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Quartiles per key and measure from a mergeable quantile sketch.

    The rank error is at most n / accuracy, and the sketch is combined map-side,
    so memory per group stays bounded however large the group grows. A small
    group gets the value of the nearest rank.
    """
    long = unpivot_measures(df.select(*keys, *measures), keys, measures)
    v = F.col("value")
    q = F.percentile_approx(v, [0.5, 0.75], accuracy)
    # The sketch rounds ranks up; the lower quartile is the upper one of the negated values.
    low = -F.percentile_approx(-v, 0.75, accuracy)
    return (
        long.groupBy(*keys, "measure")
        .agg(F.count(v).alias("n"), low.alias("q25"), q.alias("_q"))
        .select(
            *keys,
            "measure",
            "n",
            "q25",
            F.col("_q")[0].alias("q50"),
            F.col("_q")[1].alias("q75"),
        )
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins from the smallest to the largest value.

    The last bin also holds the maximum; a zero range is widened by 0.5 on
    each side. Every bin is returned, empty ones with count 0.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (
        vals.crossJoin(F.broadcast(bounds))
        .select(F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    out = grid.join(binned, on="bin", how="left")
    w = (F.col("hi") - F.col("lo")) / bins
    return out.select(
        "bin",
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def shares_with_empty_levels(
    df: DataFrame, row: str, category_levels: Sequence[tuple[str, int]], category: str, order_name: str
) -> DataFrame:
    """Count and percentage share of each category within each row value, empty categories as 0."""
    spark: SparkSession = df.sparkSession
    counts = df.groupBy(row, category).agg(F.count(F.lit(1)).alias("n"))
    levels = spark.createDataFrame(list(category_levels), f"{category} string, {order_name} int")
    rows = counts.select(row).distinct()
    grid = rows.crossJoin(F.broadcast(levels))
    full = grid.join(counts, on=[row, category], how="left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy(row))
    return full.withColumn("share", 100.0 * F.col("n") / total)
