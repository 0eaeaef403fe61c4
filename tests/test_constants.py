"""Equal values count as constant however they are spread over partitions."""

import numpy as np
from pyspark.sql import functions as F

from sparkstat.operators.density import gaussian_kde
from sparkstat.operators.features import standard_scaler_fit
from sparkstat.operators.metrics import r2_col
from sparkstat.operators.order_stats import exact_quantiles
from sparkstat.session import read_if_present


def constant(spark):
    return spark.range(100).repartition(7).select(F.lit("s").alias("series"), F.lit(7.3).alias("x"), (F.lit(7.3) + F.col("id") % 2).alias("p"))


def test_r2_of_a_constant(spark):
    assert constant(spark).agg(r2_col("x", "p")).first()[0] == 0.0
    assert constant(spark).agg(r2_col("x", "x")).first()[0] == 1.0


def test_density_of_a_constant_is_empty(spark):
    assert gaussian_kde(constant(spark), "series", "x").count() == 0


def test_constant_feature_is_divided_by_one(spark):
    assert standard_scaler_fit(constant(spark).select(F.array("x").alias("f")), "f", 1)[1] == [1.0]


def test_quantiles_over_all_magnitudes(spark):
    spread = 10.0 ** np.linspace(-300, 300, 1001)
    groups = {"up": spread, "down": -spread, "both": np.concatenate([-spread[::2], [0.0], spread[::3]]), "tiny": np.array([5e-324, 1e-323] * 9 + [1e-323])}
    rows = [(k, float(x)) for k, v in groups.items() for x in v]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", [0.5], ["m"], cap=5).toPandas().set_index("g")["m"]
    assert set(got.index) == set(groups)
    for name, values in groups.items():
        assert np.isclose(got[name], np.median(values), rtol=1e-12, atol=0)


def test_only_a_missing_table_passes_for_an_empty_one(spark, out_dir):
    assert read_if_present(spark, f"{out_dir}/nothing") is None
