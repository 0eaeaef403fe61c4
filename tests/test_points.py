import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstat.operators.cluster import lloyd, mean_center, median_center
from sparkstat.plans import points as P
from tests.support import assert_frames_match, duck

CASES = [
    (P.parsed_points, P.PARSED_POINTS_SQL, ["file_name", "line_no"]),
    (P.nearest_fixed_centres, P.NEAREST_FIXED_CENTRES_SQL, ["file_name", "line_no"]),
    (P.class_centres, P.CLASS_CENTRES_SQL, ["file_name", "yc"]),
    (P.sampled_start_points, P.SAMPLED_START_POINTS_SQL, ["file_name", "rank"]),
    (P.cluster_scores, P.CLUSTER_SCORES_SQL, ["file_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir), duck(data_dir, sql), keys, rel=1e-9, abs_=1e-12)


def test_points_plus_quarantine_plus_headers_equal_lines(spark, sf001):
    lines = duck(sf001, "SELECT count(*) AS n, count(*) FILTER (WHERE line_no = 1) AS h FROM point_lines")
    n_points = P.parsed_points(spark, sf001).count()
    n_bad = P.quarantined_lines(spark, sf001).count()
    assert n_points + n_bad + int(lines["h"][0]) == int(lines["n"][0])


def _check_fixed_point(assigned_pdf, stat):
    for _, grp in assigned_pdf.groupby("file_name"):
        assert grp["cluster"].nunique() == min(2, len(grp[["xs", "ys"]].drop_duplicates()))
        xy = grp[["xs", "ys"]].to_numpy()
        lab = grp["cluster"].to_numpy()
        centres = np.array([stat(xy[lab == c], axis=0) for c in sorted(set(lab))])
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        own = d[np.arange(len(lab)), lab]
        assert np.all(own <= d.min(axis=1) + 1e-9)


@pytest.mark.parametrize("center,stat", [(mean_center, np.mean), (median_center, np.median)])
def test_lloyd_result_is_a_fixed_point(spark, sf001, center, stat):
    pts = P.parsed_points(spark, sf001).select("file_name", "line_no", "xs", "ys")
    assigned, report = lloyd(pts, ["file_name"], ["xs", "ys"], k=2, center=center)
    pdf = assigned.toPandas()
    assert len(pdf) == pts.count()
    _check_fixed_point(pdf, stat)
    rep = report.toPandas()
    assert rep["converged"].all()


def test_lloyd_small_case(spark):
    rows = [("f", i, float(x), float(y)) for i, (x, y) in enumerate([(0, 0), (0, 1), (0, 5), (100, 0), (100, 1), (100, 8)])]
    pts = spark.createDataFrame(rows, "file_name string, line_no int, xs double, ys double")
    for center, expected in [(mean_center, {(0.0, 2.0), (100.0, 3.0)}), (median_center, {(0.0, 1.0), (100.0, 1.0)})]:
        _, report = lloyd(pts, ["file_name"], ["xs", "ys"], k=2, center=center)
        got = {(c["xs"], c["ys"]) for c in report.first()["centres"]}
        assert got == expected


def _points(spark, places):
    rows = [("f", i, float(x), float(y)) for i, (x, y) in enumerate(places)]
    return spark.createDataFrame(rows, "file_name string, line_no int, xs double, ys double")


def _starts(spark, places):
    rows = [("f", i, float(x), float(y)) for i, (x, y) in enumerate(places)]
    return spark.createDataFrame(rows, "file_name string, cluster int, xs double, ys double")


@pytest.mark.parametrize("center,places,start", [
    (mean_center, [(2, 2), (2, 3), (9, 7), (10, 5), (11, 3)], [(9, 7), (10, 5), (11, 3)]),
    (median_center, [(0, 9), (1, 8), (4, 10), (8, 0), (11, 0)], [(1, 8), (4, 10), (0, 9)]),
])
def test_emptied_cluster_is_refilled(spark, center, places, start):
    assigned, report = lloyd(_points(spark, places), ["file_name"], ["xs", "ys"], 3, center, start=_starts(spark, start))
    assert {r["cluster"] for r in assigned.collect()} == {0, 1, 2}
    assert report.first()["converged"]


def test_endless_cycle_starts_again(spark):
    """A lower and an upper cluster swap centres for ever under this statistic; left and right ones settle."""
    def swapping(points, keys, coords):
        height = F.when(F.max("xs") - F.min("xs") > 20, 10 - F.avg("ys")).otherwise(F.avg("ys"))
        return points.groupBy(*keys).agg(F.avg("xs").alias("xs"), height.alias("ys"))

    points, start = _points(spark, [(0, 0), (0, 10), (30, 0), (30, 10)]), _starts(spark, [(0, 0), (0, 10)])
    run = lloyd(points, ["file_name"], ["xs", "ys"], 2, swapping, max_passes=60, start=start)[1].first()
    assert run["converged"] and run["passes"] > 4
    assert {(c["xs"], c["ys"]) for c in run["centres"]} == {(0.0, 5.0), (30.0, 5.0)}
    stopped = lloyd(points, ["file_name"], ["xs", "ys"], 2, swapping, max_passes=2, start=start)[1].first()
    assert not stopped["converged"] and stopped["passes"] == 2
