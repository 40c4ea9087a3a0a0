"""Operators over where lineages are sighted: misplaced records, range sizes, shifts and shared places."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cladewise.functions.lineage import all_present
from cladewise.operators.records import RECORD_ID, is_absence
from cladewise.operators.skew import skew_join
from cladewise.schema import LINEAGE_RANKS

EARTH_KM = 6371.0
LAT, LON = "decimallatitude", "decimallongitude"


def is_placed(zero: bool = True) -> Column:
    """True for valid coordinates; without ``zero``, not for (0, 0), which often stands for unknown."""
    lat, lon = F.col(LAT), F.col(LON)
    placed = lat.between(-90, 90) & lon.between(-180, 180)
    return placed if zero else placed & ~((lat == 0) & (lon == 0))


def on_sphere() -> list[Column]:
    """The place as x, y and z in km from the centre of the earth, without seams at the date line or the poles."""
    lat, lon = F.radians(LAT), F.radians(LON)
    return [
        (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_KM * F.sin(lat)).alias("z"),
    ]


def arc_km(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """The great-circle distance of two places given as x, y and z; precise for near and opposite ones."""
    length = lambda sign: F.sqrt(sum(((p + sign * q) * (p + sign * q) for p, q in zip(a, b, strict=True)), F.lit(0.0)))
    return 2 * EARTH_KM * F.atan2(length(-1), length(1))


def cells_to_search(reach: float):
    """A UDF over the occupied cells of a lineage, given as counts and bounds of x, y and z.

    For each record alone in its cell it finds the cells that may hold the nearest other record, and
    leaves it out if one of them lies within ``reach`` as a whole.
    """
    chord = 2 * EARTH_KM * math.sin(reach / (2 * EARTH_KM))

    @F.pandas_udf("array<struct<own:int,near:array<int>>>")
    def search(n: pd.Series, *bounds: pd.Series) -> pd.Series:
        def lone_records(counts: np.ndarray, *edges: np.ndarray) -> list[dict]:
            low, high, found = np.stack(edges[:3], axis=1), np.stack(edges[3:], axis=1), []
            for own in np.flatnonzero(counts == 1):
                place = low[own]
                least = np.linalg.norm(np.maximum(0, np.maximum(low - place, place - high)), axis=1)
                most = np.linalg.norm(np.maximum(np.abs(place - low), np.abs(place - high)), axis=1)
                least[own] = most[own] = np.inf
                if most.min() > chord - 1e-6:
                    found.append({"own": int(own), "near": np.flatnonzero(least <= most.min() + 1e-6).tolist()})
            return found

        return pd.Series([lone_records(*row) for row in zip(n, *bounds, strict=True)], dtype=object)

    return search


def spatial_outliers(
    occurrences: DataFrame, reach_km: float = 1000.0, min_records: int = 7, ranks: Sequence[str] = LINEAGE_RANKS
) -> DataFrame:
    """Records farther than ``reach_km`` from every other record of their lineage, with that distance.

    Judged are lineages with ``min_records`` placed records or more. Space is cut into cubes in which
    no two places lie ``reach_km`` apart, so only a record alone in its cube can be an outlier. A
    lineage, however common, occupies a few thousand cubes at most (3,000 for 1,000 km). Their bounds tell
    which cubes can hold the nearest other record of a lone one, and only those are searched.

    Columns: the record id, the ranks and ``nearest_km``.
    """
    if not 0 < reach_km <= 10000:
        raise ValueError("reach_km must be at most 10,000 km")
    cube = F.struct(*[F.floor(F.col(axis) / (reach_km / 2)).cast("int").alias(axis) for axis in "xyz"])
    placed = occurrences.filter(all_present(ranks) & is_placed() & ~is_absence()).select(RECORD_ID, *ranks, *on_sphere())
    bounds = [f(axis).alias(f"{name}_{axis}") for name, f in (("low", F.min), ("high", F.max)) for axis in "xyz"]
    names = [f"{name}_{axis}" for name in ("low", "high") for axis in "xyz"]
    cells = placed.distinct().groupBy(*ranks, cube.alias("cube")).agg(F.count(F.lit(1)).alias("n"), F.min(RECORD_ID).alias("record"), *bounds)
    lineages = (
        cells.groupBy(*ranks)
        .agg(F.sum("n").alias("records"), F.collect_list(F.struct("cube", "n", "record", *names)).alias("cells"))
        .filter(F.col("records") >= min_records)
    )
    search = cells_to_search(reach_km)(*[F.col("cells")[name] for name in ("n", *names)])
    lone = lineages.select(*ranks, "cells", F.explode(search).alias("at")).select(
        *ranks, F.get("cells", F.col("at.own")).alias("own"), F.transform("at.near", lambda i: F.get("cells", i)["cube"]).alias("near")
    )
    searched = lone.select(*ranks, "own", F.explode("near").alias("cube"))
    own = [F.col(f"own.low_{axis}") for axis in "xyz"]
    met = skew_join(placed.withColumn("cube", cube), searched, [*ranks, "cube"])
    nearest = met.groupBy(F.col("own.record").alias(RECORD_ID), *ranks).agg(F.min(arc_km(own, [F.col(axis) for axis in "xyz"])).alias("nearest_km"))
    return nearest.filter(F.col("nearest_km") > reach_km)


def corners(points: np.ndarray) -> np.ndarray:
    """The corners of the smallest convex polygon around the points, counter-clockwise."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points

    def half(ordered: list[list[float]]) -> list[list[float]]:
        chain: list[list[float]] = []
        for x, y in ordered:
            while len(chain) > 1 and (chain[-1][0] - chain[-2][0]) * (y - chain[-2][1]) <= (chain[-1][1] - chain[-2][1]) * (x - chain[-2][0]):
                chain.pop()
            chain.append([x, y])
        return chain[:-1]

    ordered = points.tolist()
    return np.array(half(ordered) + half(ordered[::-1]))


def species_ranges(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS) -> DataFrame:
    """How large each lineage's range is, on a flat equal-area map that ends at the date line.

    ``extent_km2`` is the area of the smallest convex polygon around all places, ``occupied_km2`` that
    of the two-kilometre squares with a place. Only the corners of a polygon matter to a larger one, so
    each batch of records shrinks to its corners before the shuffle, and these shrink again in parts
    before they meet.

    Columns: the ranks, ``sightings``, ``extent_km2`` and ``occupied_km2``.
    """
    x, y = EARTH_KM * F.radians(LON), EARTH_KM * F.sin(F.radians(LAT))
    placed = occurrences.filter(all_present(ranks) & is_placed(zero=False) & ~is_absence()).select(RECORD_ID, *ranks, x.alias("x"), y.alias("y"))
    squares = placed.distinct().groupBy(*ranks, F.floor(F.col("x") / 2), F.floor(F.col("y") / 2)).agg(F.count(F.lit(1)).alias("n"))
    sizes = squares.groupBy(*ranks).agg(F.sum("n").alias("sightings"), (4 * F.count(F.lit(1))).alias("occupied_km2"))

    def shrink(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch[["x", "y"]].to_numpy()
            for _, at in batch.groupby(list(ranks), sort=False).indices.items():
                if len(at) > 8:
                    kept = corners(points[at])
                    points[at[: len(kept)]] = kept
                    points[at[len(kept) :]] = np.nan
            batch[["x", "y"]] = points
            yield batch[~np.isnan(points[:, 0])]

    @F.pandas_udf("array<struct<x:double,y:double>>")
    def met(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([[{"x": a, "y": b} for a, b in corners(np.column_stack(pair)).tolist()] for pair in zip(xs, ys, strict=True)], dtype=object)

    @F.pandas_udf(T.DoubleType())
    def area(xs: pd.Series, ys: pd.Series) -> pd.Series:
        def polygon(*pair: np.ndarray) -> float:
            a, b = (corners(np.column_stack(pair)) - [pair[0][0], pair[1][0]]).T
            return 0.5 * abs(float(np.dot(a, np.roll(b, -1)) - np.dot(b, np.roll(a, -1))))

        return pd.Series([polygon(*pair) for pair in zip(xs, ys, strict=True)], dtype="float64")

    points = placed.select(*ranks, "x", "y")
    listed = F.collect_list(F.struct("x", "y")).alias("p")
    parts = points.mapInPandas(shrink, points.schema).withColumn("part", F.pmod(F.xxhash64("x", "y"), F.lit(256)))
    parts = parts.groupBy(*ranks, "part").agg(listed).select(*ranks, F.inline(F.when(F.size("p") > 8, met("p.x", "p.y")).otherwise(F.col("p"))))
    extents = parts.groupBy(*ranks).agg(listed).select(*ranks, area("p.x", "p.y").alias("km2"))
    return sizes.join(extents, list(ranks)).select(*ranks, "sightings", F.when(F.col("km2") >= 0.01, F.col("km2")).otherwise(0.0).alias("extent_km2"), "occupied_km2")


def latitude_shifts(occurrences: DataFrame, ranks: Sequence[str] = LINEAGE_RANKS, accuracy: int = 1000) -> DataFrame:
    """The southern edge, middle and northern edge of each lineage's sightings by decade.

    The 5%, 50% and 95% points come from quantile summaries of bounded size, which Spark merges across
    tasks. A point is off by one part in ``accuracy`` of the sightings at most. ``shift`` is how far the
    middle moved since the lineage's previous decade with sightings.

    Columns: the ranks, ``decade``, ``sightings``, ``south``, ``middle``, ``north`` and ``shift``.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    seen = occurrences.filter(all_present([*ranks, "year"]) & is_placed(zero=False) & ~is_absence()).select(RECORD_ID, *ranks, decade, LAT)
    edges = F.percentile_approx(LAT, [0.05, 0.5, 0.95], accuracy)
    decades = seen.distinct().groupBy(*ranks, "decade").agg(F.count(F.lit(1)).alias("sightings"), edges.alias("_edges"))
    named = decades.select(*ranks, "decade", "sightings", *[F.get("_edges", F.lit(i)).alias(n) for i, n in enumerate(("south", "middle", "north"))])
    return named.withColumn("shift", F.col("middle") - F.lag("middle").over(Window.partitionBy(*ranks).orderBy("decade")))
