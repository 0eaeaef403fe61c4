"""Nearest-centre assignment, cluster centres and Lloyd iteration, clustered per group.

Centres are model-sized (k per group) and kept as a small DataFrame; every pass is planned
from the stored points plus the stored centres of the previous pass, so lineage does not
grow with the number of passes and a lost executor only repeats the current pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstat.operators.order_stats import exact_quantiles
from sparkstat.operators.sampling import draw, first_k_by
from sparkstat.session import materialize

CenterFn = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def mean_center(points: DataFrame, keys: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """Coordinate-wise mean of each cluster."""
    return points.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in coords])


def median_center(points: DataFrame, keys: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """Coordinate-wise exact median (mean of the two middle values for an even count)."""
    keys = list(keys)
    long = points.select(*keys, *coords).unpivot(keys, list(coords), "_coord", "_value")
    med = exact_quantiles(long, keys + ["_coord"], "_value", [0.5], ["_med"])
    return med.groupBy(*keys).pivot("_coord", list(coords)).agg(F.first("_med"))


def aggregate_center(stat: Callable[[Column], Column]) -> CenterFn:
    """Turn an aggregate-column function (e.g. ``lambda c: (F.min(c) + F.max(c)) / 2``) into a centre statistic."""

    def center(points: DataFrame, keys: Sequence[str], coords: Sequence[str]) -> DataFrame:
        return points.groupBy(*keys).agg(*[stat(F.col(c)).alias(c) for c in coords])

    return center


def _centre_arrays(centres: DataFrame, group: Sequence[str], coords: Sequence[str]) -> DataFrame:
    centre = F.struct(F.col("cluster"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(coords)])
    return centres.groupBy(*group).agg(F.sort_array(F.collect_list(centre)).alias("_centres"))


def assign_nearest(points: DataFrame, arrays: DataFrame, group: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """Add ``cluster`` and ``dist2``: the centre of the same group with least squared distance.

    ``arrays`` has one row per group, with its k centres in ``_centres``. They are joined to the
    points and searched with a native array expression. Ties go to the lowest cluster index.
    """

    def dist(c):
        return sum(((F.col(p) - c[f"_c{i}"]) * (F.col(p) - c[f"_c{i}"]) for i, p in enumerate(coords)), F.lit(0.0))

    best = F.array_min(F.transform("_centres", lambda c: F.struct(dist(c).alias("d"), c["cluster"].alias("k"))))
    return points.join(arrays, list(group)).withColumn("_best", best).select(
        *points.columns, F.col("_best.k").alias("cluster"), F.col("_best.d").alias("dist2"))


def assign_fixed(points: DataFrame, centres: Sequence[Sequence[float]], coords: Sequence[str]) -> DataFrame:
    """Nearest of a fixed list of centres (index = position), as an unrolled expression."""
    cands = []
    for idx, c in enumerate(centres):
        d = sum(((F.col(p) - F.lit(float(v))) * (F.col(p) - F.lit(float(v))) for p, v in zip(coords, c)), F.lit(0.0))
        cands.append(F.struct(d.alias("d"), F.lit(idx).alias("k")))
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.k").alias("cluster"), F.col("_best.d").alias("dist2")
    )


def initial_centres(points: DataFrame, group: Sequence[str], coords: Sequence[str], k: int, seed: int) -> DataFrame:
    """k distinct coordinate tuples per group, drawn without replacement by seeded hash."""
    group = list(group)
    distinct = points.select(*group, *coords).distinct()
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in coords])
    distinct = distinct.withColumn("_h", draw(seed, key, *[F.col(g) for g in group]))
    picked = first_k_by(distinct, group, ["_h", *coords], k, "cluster")
    return picked.select(*group, "cluster", *coords)


def _started(centres: DataFrame, group: list[str], coords: list[str], k: int, passes: int) -> DataFrame:
    """Groups that begin with the given centres after ``passes`` passes; those with fewer than ``k`` are left out."""
    return _centre_arrays(centres, group, coords).where(F.size("_centres") == k).select(
        *group, "_centres", F.lit(None).cast("long").alias("_mark"), F.lit(0).alias("_step"),
        F.lit("moving").alias("_state"), F.lit(None).cast("int").alias("_hole"), F.lit(passes).alias("_passes"))


def _next_centres(live: DataFrame, updated: DataFrame, group: list[str], coords: list[str], tol: float) -> DataFrame:
    """Put the updated centres in place and say how each group stands.

    ``settled``: no centre moved. ``emptied``: a cluster lost all its points and keeps its centre
    for now. ``cycling``: the centres are those of an earlier pass, so no further pass would
    settle. The centres of passes 1, 2, 4, 8 and so on since the group's start are remembered by
    a hash, one at a time, so that a cycle of any length is found.
    """
    found = updated.groupBy(*group).agg(F.map_from_entries(F.collect_list(
        F.struct("cluster", F.struct(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(coords)])))).alias("_found"))
    fields = [f"_c{i}" for i in range(len(coords))]

    def moved(old: Column) -> Column:
        new = F.col("_found")[old["cluster"]]
        return F.struct(old["cluster"].alias("cluster"), *[F.coalesce(new[f], old[f]).alias(f) for f in fields])

    def far(old: Column, new: Column) -> Column:
        steps = [F.abs(new[f] - old[f]) > tol * (F.abs(old[f]) + 1.0) for f in fields]
        return reduce(Column.__or__, steps)

    stepped = live.join(found, group).select(
        *group, F.col("_centres").alias("_old"), F.transform("_centres", moved).alias("_centres"), "_mark",
        (F.col("_step") + 1).alias("_step"),
        F.get(F.array_except(F.transform("_centres", lambda c: c["cluster"]), F.map_keys("_found")), F.lit(0)).alias("_hole"),
    ).withColumn("_hash", F.xxhash64("_centres"))
    still = ~F.exists(F.zip_with("_old", "_centres", far), lambda c: c)
    state = (F.when(still & F.col("_hole").isNull(), "settled").when(F.col("_hash") == F.col("_mark"), "cycling")
             .when(F.col("_hole").isNotNull(), "emptied").otherwise("moving"))
    doubled = F.col("_step").bitwiseAND(F.col("_step") - 1) == 0
    return stepped.select(*group, "_centres", F.when(doubled, F.col("_hash")).otherwise(F.col("_mark")).alias("_mark"),
                          "_step", state.alias("_state"), "_hole")


def _refilled(emptied: DataFrame, assigned: DataFrame, group: list[str], coords: list[str]) -> DataFrame:
    """Move the centre of an emptied cluster to the point that lies farthest from its own centre."""
    point = F.struct(F.lit(0).alias("cluster"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(coords)])
    farthest = assigned.join(emptied.select(*group), group, "left_semi").groupBy(*group).agg(
        F.max(F.struct("dist2", point.alias("p")))["p"].alias("_far"))
    filled = F.transform("_centres", lambda c: F.when(
        c["cluster"] == F.col("_hole"), F.col("_far").withField("cluster", c["cluster"])).otherwise(c))
    return emptied.join(farthest, group).withColumn("_centres", filled).withColumn("_state", F.lit("moving")).drop("_far")


def lloyd(
    points: DataFrame,
    group: Sequence[str],
    coords: Sequence[str],
    k: int = 2,
    center: CenterFn = mean_center,
    max_passes: int = 1000,
    seed: int = 0,
    tol: float = 1e-12,
    start: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Lloyd clustering of each group into ``k`` clusters, none of them empty.

    Starts from k distinct random points of the group, or from ``start`` (group columns,
    ``cluster`` from 0 and coordinates), and alternates nearest-centre assignment and centre updates until no centre moves by more than ``tol`` (relative),
    or ``max_passes``. A cluster that loses all its points goes on from the point farthest
    from its own centre; of several such clusters one is refilled per pass. Medians and other
    statistics can lead back to earlier centres for ever: such a group starts again from other
    points. Groups with fewer than k distinct points put every point in cluster 0. Returns
    ``(assignments, report)``: the points with ``cluster``, and per group the final centres,
    passes and a converged flag, which is false only where ``max_passes`` ended the search.
    """
    group, coords = list(group), list(coords)
    keys = group + ["cluster"]
    pts = materialize(points)
    centres = initial_centres(pts, group, coords, k, seed) if start is None else start
    state = materialize(_started(centres, group, coords, k, 0))
    going = state.take(1)
    for p in range(1, max_passes + 1):
        if not going:
            break
        live = state.where("_state != 'settled'")
        assigned = assign_nearest(pts, live.select(*group, "_centres"), group, coords)
        stepped = _next_centres(live, center(assigned, keys, coords), group, coords, tol).withColumn("_passes", F.lit(p))
        settled = state.where("_state = 'settled'")
        state = materialize(settled.unionByName(stepped))
        standing = {r["_state"] for r in state.select("_state").distinct().collect()}
        if p < max_passes and standing & {"emptied", "cycling"}:
            again = state.where("_state = 'cycling'").select(*group)
            centres = initial_centres(pts.join(again, group, "left_semi"), group, coords, k, seed + p)
            restarted = _started(centres, group, coords, k, p)
            refilled = _refilled(state.where("_state = 'emptied'"), assigned, group, coords)
            state = materialize(state.where("_state in ('settled', 'moving')").unionByName(refilled).unionByName(restarted))
        going = standing - {"settled"}
    final = assign_nearest(pts, state.select(*group, "_centres"), group, coords).drop("dist2")
    degenerate = pts.join(state.select(*group), group, "left_anti").withColumn("cluster", F.lit(0))
    centre = F.transform("_centres", lambda c: F.struct(
        c["cluster"].alias("cluster"), *[c[f"_c{i}"].alias(name) for i, name in enumerate(coords)]))
    report = state.select(*group, centre.alias("centres"), F.col("_passes").alias("passes"),
                          (F.col("_state") == "settled").alias("converged"))
    return final.unionByName(degenerate), report
