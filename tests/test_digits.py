import pytest

from sparkstat.functions.impurity import entropy_of_counts
from sparkstat.operators import tree as TREE
from sparkstat.plans import digits as D
from tests.support import assert_frames_match, duck

CASES = [
    (D.labelled_digits, D.LABELLED_DIGITS_SQL, ["image_id"]),
    (D.scanner_entropy, D.SCANNER_ENTROPY_SQL, ["scanner"]),
    (D.scanner_gini, D.SCANNER_GINI_SQL, ["scanner"]),
    (D.scanner_majority, D.SCANNER_MAJORITY_SQL, ["scanner"]),
    (D.pixel_threshold_sides, D.PIXEL_THRESHOLD_SIDES_SQL, ["side"]),
    (D.fixed_count_split, D.FIXED_COUNT_SPLIT_SQL, ["image_id"]),
    (D.stratified_split, D.STRATIFIED_SPLIT_SQL, ["image_id"]),
    (D.best_root_split, D.BEST_ROOT_SPLIT_SQL, []),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir), duck(data_dir, sql), keys, rel=1e-9, abs_=1e-9)


def _line(spark, cut):
    rows = [(i, [float(i)], 1 if i >= cut else 0) for i in range(10)]
    return spark.createDataFrame(rows, "image_id long, features array<double>, label int")


def test_best_split_small_case(spark):
    d = _line(spark, 5).withColumn("node", TREE.F.lit(1).cast("long"))
    s = TREE.node_splits(d, [0, 1], entropy_of_counts).first()
    assert s["threshold"] == 4.0 and abs(s["gain"] - 1.0) < 1e-12


def test_five_row_rule_lowers_training_accuracy(spark):
    d = _line(spark, 8)
    for depth, expected in [(1, 1.0), (2, 0.8)]:
        nodes = TREE.node_table(TREE.grow(d, depth), depth)
        root = nodes.filter("node_id = 1").first()
        assert root["threshold"] == 7.0
        pred = TREE.predict(d, nodes).toPandas()
        assert (pred["predicted"] == pred["label"]).mean() == pytest.approx(expected)


def test_tree_prediction_accuracy_matches_growth(spark, sf001):
    nodes = D.fitted_tree(spark, sf001).toPandas()
    leaves = nodes[nodes["prediction"].notna()]
    scored = D.tree_scoring(spark, sf001).toPandas()
    assert len(scored) == D.labelled_digits(spark, sf001).count()
    assert leaves["n"].sum() == len(scored)
    back = D.tree_roundtrip(spark, sf001).toPandas().sort_values("node_id").reset_index(drop=True)
    assert back.equals(nodes.sort_values("node_id").reset_index(drop=True))


def test_depth_sweep_matches_separate_growth(spark, sf001):
    sweep = D.depth_sweep(spark, sf001, max_depth=4).toPandas()
    assert set(sweep["max_depth"]) == {1, 2, 3, 4}
    d = D.labelled_digits(spark, sf001)
    split = D.fixed_count_split(spark, sf001)
    train = d.join(split.filter("split = 'train'"), "image_id")
    for depth in (1, 3):
        nodes = TREE.node_table(TREE.grow(train, depth), depth)
        acc = TREE.predict(train.select("image_id", "features", "label"), nodes).toPandas()
        expected = (acc["predicted"] == acc["label"]).mean()
        got = sweep[(sweep["max_depth"] == depth) & (sweep["split"] == "train")]["accuracy"].iloc[0]
        assert got == pytest.approx(expected)
