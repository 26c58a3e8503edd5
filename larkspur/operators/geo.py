"""Great-circle distance and nearest-site joins."""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.expressions import EARTH_RADIUS_M, haversine_m
from larkspur.session import written

# Cubic cells halve this many times; the last are about 25 m wide.
DEPTH = 19
# Sites of a cell are compared one by one when there are no more than this.
FEW_SITES = 16


def _unit_vector(lat, lon):
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    carry: list[str],
    lat: str = "latitude",
    lon: str = "longitude",
    site_lat: str = "latitude",
    site_lon: str = "longitude",
) -> DataFrame:
    """For each distinct (lat, lon) of ``points``, the nearest site by great-circle distance.

    Ties at equal distance go to the smallest ``site_id``. Returns
    (lat, lon, site_id, distance_m, carry...). Points and sites with a null
    coordinate are left out.

    Sites lie in cubic cells of 3-D unit vectors, each divided into eight
    smaller ones until few sites are left in it. Every point descends from the
    whole sphere into the cells that can hold its nearest site: those whose
    sites' bounding box begins no farther away than the nearest box ends. So a
    point meets a few cells of each size, however densely sites are crowded.
    Of sites at one place only the first is compared.
    """
    coords = points.select(F.col(lat).alias("_plat"), F.col(lon).alias("_plon")).where(
        F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
    ).distinct()
    s = sites.select(
        F.col(site_id).alias("_sid"),
        F.col(site_lat).alias("_slat"),
        F.col(site_lon).alias("_slon"),
        *[F.col(c).alias(f"_c_{c}") for c in carry],
    ).where(F.col("_slat").isNotNull() & F.col("_slon").isNotNull())
    rest = F.struct("_sid", *[f"_c_{c}" for c in carry])
    s = s.groupBy("_slat", "_slon").agg(F.min_by(rest, "_sid").alias("_s")).select("_slat", "_slon", "_s.*")
    sx, sy, sz = _unit_vector("_slat", "_slon")
    px, py, pz = _unit_vector("_plat", "_plon")
    s = written(s.select("*", sx.alias("_sx"), sy.alias("_sy"), sz.alias("_sz")), "sites")

    def cell(level: int):
        """One number for the level and the place of a site's cell."""
        key = F.lit(level).cast("long")
        for axis in ("_sx", "_sy", "_sz"):
            step = F.least(F.floor((F.col(axis) + 1) * 2.0 ** (DEPTH - 1)), F.lit(2**DEPTH - 1))
            key = F.shiftleft(key, DEPTH) + F.shiftright(step, DEPTH - level)
        return key

    # Small tables too are spread over all cores, as every point meets many cells.
    tasks = coords.sparkSession.sparkContext.defaultParallelism
    point = ["_plat", "_plon", "_px", "_py", "_pz"]
    pending = coords.select("*", px.alias("_px"), py.alias("_py"), pz.alias("_pz"), F.lit(0).cast("long").alias("_in"))
    pending = written(pending.repartition(tasks, "_plat", "_plon"), "points")
    found = []
    level = 0
    while level == 0 or (level < DEPTH and not pending.isEmpty()):
        level += 1
        boxes = s.groupBy(cell(level - 1).alias("_in"), cell(level).alias("_cell")).agg(
            F.count("*").alias("_n"), *[f(f"_s{x}").alias(f"_{x}{f.__name__}") for x in "xyz" for f in (F.min, F.max)]
        )
        begins = ends = F.lit(0.0)
        for x in "xyz":
            before, after = F.col(f"_{x}min") - F.col(f"_p{x}"), F.col(f"_p{x}") - F.col(f"_{x}max")
            begins += F.pow(F.greatest(before, after, F.lit(0.0)), 2)
            ends += F.pow(F.greatest(-before, -after), 2)
        met = pending.join(boxes, "_in").select(*point, "_cell", "_n", F.sqrt(begins).alias("_begins"), F.sqrt(ends).alias("_ends"))
        nearest_end = F.min("_ends").over(Window.partitionBy("_plat", "_plon"))
        # The margin is far above rounding errors, so sites at equal distance are all kept.
        near = met.withColumn("_nearest_end", nearest_end).where(F.col("_begins") <= F.col("_nearest_end") + 1e-9)
        near = written(near.select(*point, F.col("_cell").alias("_in"), "_n"), "cells")
        found.append(near if level == DEPTH else near.where(F.col("_n") <= FEW_SITES))
        pending = near.where(F.col("_n") > FEW_SITES).drop("_n")

    cells = functools.reduce(DataFrame.union, found).select("_plat", "_plon", F.col("_in").alias("_cell"))
    placed = s.select("_sid", "_slat", "_slon", *[f"_c_{c}" for c in carry], F.explode(F.array(*map(cell, range(1, level + 1)))).alias("_cell"))
    distance = haversine_m("_plat", "_plon", "_slat", "_slon")
    best = (
        cells.join(placed, "_cell")
        .withColumn("_d", distance)
        .groupBy("_plat", "_plon")
        .agg(F.min_by(F.struct("_sid", "_d", *[f"_c_{c}" for c in carry]), F.struct("_d", "_sid")).alias("_b"))
    )
    return best.select(
        F.col("_plat").alias(lat),
        F.col("_plon").alias(lon),
        F.col("_b._sid").alias(site_id),
        F.col("_b._d").alias("distance_m"),
        *[F.col(f"_b._c_{c}").alias(c) for c in carry],
    )


def sites_within(sites: DataFrame, site_id: str, metres: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Pairs (site, other, cell) of different sites at most ``metres`` apart, each pair in both orders.

    ``cell`` is the cell of ``site`` in a grid of 3-D unit vectors, so sites of
    one cell lie close together. Cells are as wide as the distance: a site is
    compared with those in its own and the 26 adjacent cells. Sites without
    coordinates have no pairs.
    """
    edge = 2 * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2)) * (1 + 1e-9)
    cell = F.array(*[F.floor(axis / edge) for axis in _unit_vector(lat, lon)])
    placed = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    placed = placed.select(F.col(site_id).alias("site"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), cell.alias("cell"))
    shifts = F.array(*[F.array(*map(F.lit, shift)) for shift in itertools.product((-1, 0, 1), repeat=3)])
    around = placed.select(F.struct("site", "lat", "lon").alias("other"), "cell", F.explode(shifts).alias("shift"))
    around = around.select("other", F.zip_with("cell", "shift", lambda c, step: c + step).alias("cell"))
    close = haversine_m("lat", "lon", "other.lat", "other.lon") <= metres
    return placed.join(around, "cell").where((F.col("site") != F.col("other.site")) & close).select("site", F.col("other.site").alias("other"), "cell")
