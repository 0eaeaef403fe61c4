"""How far new values have moved from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.functions.numeric import is_finite
from sparkstat.operators.order_stats import totals_below


def value_shift(trained: DataFrame, rows: DataFrame, batch: str) -> DataFrame:
    """Compare each batch's values of every feature with the training values.

    ``trained`` has ``feature`` and finite ``value``; ``rows`` has these and the column ``batch``.
    Returns per batch and feature: ``n`` finite values, ``missing`` others, ``outside`` values
    beyond the training values, and ``ks``, the largest difference between the shares of both
    sides at or below any number (NULL without values on either side).

    Both shares change at values only, so the largest difference lies at a value of the batch
    or just below one. Equal values are counted first, and counts below a value come from ranges.
    """
    sides = [batch, "feature"]
    usable = F.coalesce(is_finite("value"), F.lit(False))
    sizes = rows.groupBy(*sides).agg(F.count_if(usable).alias("n"), F.count_if(~usable).alias("missing"))
    seen = rows.where(usable).groupBy(*sides, "value").agg(F.count(F.lit(1)).alias("_own"))
    known = trained.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_known"))
    ends = known.groupBy("feature").agg(F.sum("_known").alias("_all"), F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    places = known.unionByName(seen.select("feature", "value", F.lit(0).cast("long").alias("_known")))
    places = totals_below(places.groupBy("feature", "value").agg(F.sum("_known").alias("_known")), ["feature"], "value", ["_known"])

    def gap(*parts: str):
        """Difference of the shares when the given counts are on or below the line."""
        return F.abs(sum(F.col(f"_known{p}") for p in parts) / F.col("_all") - sum(F.col(f"_own{p}") for p in parts) / F.col("n"))

    compared = totals_below(seen, sides, "value", ["_own"]).join(places, ["feature", "value"]).join(ends, "feature").join(sizes, sides)
    found = compared.groupBy(*sides).agg(
        F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")), F.col("_own")).otherwise(0)).alias("outside"),
        F.max(F.greatest(gap("_below"), gap("_below", ""))).alias("ks"))
    return sizes.join(found, sides, "left").select(*sides, "n", "missing", F.coalesce("outside", F.lit(0)).cast("long").alias("outside"), "ks")
