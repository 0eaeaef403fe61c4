"""Binary multiclass decision trees grown level by level with distributed split search.

Each level runs two grouped aggregates over the rows of all open nodes at once: the range
of every (node, feature), then per (node, feature) the class counts below each of ten
evenly spaced thresholds. Only per-node results (one best split per node) reach the
driver; rows stay where they are and are routed to children by a join with the small
split table. Rules:

* thresholds t_j = a + j (b - a) / 9, j = 0..9, from the node's own min a and max b;
  a row goes below when x <= t_j; both sides must be non-empty;
* the best split has the largest impurity gain rounded to 12 places, ties to the lowest
  feature, then the lowest threshold; zero-gain splits are allowed;
* the root is depth 1; a node at the depth limit is split and both children are leaves
  with their own majority; before the limit, if either side has fewer than ``min_side``
  rows, both children are leaves with the parent's majority; pure nodes and nodes whose
  features are all constant are leaves; majorities break ties toward the smallest label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkstat.functions.impurity import entropy_of_counts
from sparkstat.session import materialize, to_pandas

Impurity = Callable[[Column], Column]
BINS = 10
NODE_SCHEMA = "node_id bigint, depth int, pixel int, threshold double, prediction int, n bigint"
MAX_TREE_NODES = 2_000_000


def class_list(rows: DataFrame, label: str = "label") -> list[int]:
    """Sorted distinct labels (a small, bounded set)."""
    return sorted(r[0] for r in rows.select(label).distinct().collect())


def _counts(label: Column, classes: Sequence[int], cond: Column | None = None) -> Column:
    return F.array(*[F.count_if((label == c) if cond is None else (cond & (label == c))) for c in classes])


def _majority(counts: Column, classes: Sequence[int]) -> Column:
    idx = F.array_position(counts, F.array_max(counts))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)


def node_splits(
    rows: DataFrame, classes: Sequence[int], impurity: Impurity = entropy_of_counts,
    node: str = "node", features: str = "features", label: str = "label",
) -> DataFrame:
    """Per node: n, class counts, majority, purity and the best split (NULL when none)."""
    lab = F.col(label)
    totals = rows.groupBy(node).agg(_counts(lab, classes).alias("_tot"))
    ex = rows.select(node, label, F.posexplode(features).alias("pixel", "_x"))
    ranges = ex.groupBy(node, "pixel").agg(F.min("_x").alias("_a"), F.max("_x").alias("_b"))
    ex = ex.join(ranges, [node, "pixel"])

    def thr(j):
        return F.col("_a") + F.lit(j) * (F.col("_b") - F.col("_a")) / (BINS - 1)

    below = ex.groupBy(node, "pixel", "_a", "_b").agg(
        *[_counts(lab, classes, F.col("_x") <= thr(j)).alias(f"_c{j}") for j in range(BINS)]
    )
    cand = below.select(
        node, "pixel", "_a", "_b",
        F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"_c{j}").alias("bc")) for j in range(BINS)])).alias("_s"),
    ).select(node, "pixel", F.col("_s.j").alias("j"), thr(F.col("_s.j")).alias("threshold"), F.col("_s.bc").alias("bc"))
    cand = cand.join(totals, node).withColumn("ac", F.zip_with("_tot", "bc", lambda t, b: t - b))
    cand = cand.withColumn("nb", _total(F.col("bc"))).withColumn("na", _total(F.col("ac"))).filter(
        (F.col("nb") > 0) & (F.col("na") > 0)
    )
    n = F.col("nb") + F.col("na")
    gain = impurity(F.col("_tot")) - (F.col("nb") * impurity(F.col("bc")) + F.col("na") * impurity(F.col("ac"))) / n
    cand = cand.withColumn("gain", gain).withColumn("_key", -F.round("gain", 12) + F.lit(0.0))
    best = cand.groupBy(node).agg(
        F.min(F.struct("_key", "pixel", "threshold", "gain", "nb", "na",
                       _majority(F.col("bc"), classes).alias("below_major"),
                       _majority(F.col("ac"), classes).alias("above_major"))).alias("best")
    )
    out = totals.join(best, node, "left")
    return out.select(
        node,
        _total(F.col("_tot")).alias("n"),
        _majority(F.col("_tot"), classes).alias("majority"),
        (F.size(F.filter("_tot", lambda c: c > 0)) <= 1).alias("pure"),
        F.col("best.pixel").cast("int").alias("pixel"),
        F.col("best.threshold").alias("threshold"),
        F.col("best.gain").alias("gain"),
        F.col("best.nb").alias("n_below"),
        F.col("best.na").alias("n_above"),
        F.col("best.below_major").alias("below_major"),
        F.col("best.above_major").alias("above_major"),
    )


def grow(
    rows: DataFrame, max_depth: int, impurity: Impurity = entropy_of_counts, min_side: int = 5,
    classes: Sequence[int] | None = None,
) -> DataFrame:
    """Grow a tree on (features, label) rows; returns the detailed node table.

    Columns: node_id, depth, leaf, pixel, threshold, gain, majority, n, n_below, n_above,
    below_major, above_major, small (a side under ``min_side``).
    """
    classes = list(classes) if classes is not None else class_list(rows)
    cur = materialize(rows.select("features", "label").withColumn("node", F.lit(1).cast("long")))
    levels = []
    for depth in range(1, max_depth + 1):
        stats = node_splits(cur, classes, impurity)
        leaf = F.col("pure") | F.col("pixel").isNull()
        small = (F.col("n_below") < min_side) | (F.col("n_above") < min_side)
        stats = materialize(stats.select(
            F.col("node").alias("node_id"), F.lit(depth).alias("depth"), leaf.alias("leaf"),
            F.when(~leaf, F.col("pixel")).alias("pixel"), F.when(~leaf, F.col("threshold")).alias("threshold"),
            F.when(~leaf, F.col("gain")).alias("gain"), "majority", "n",
            F.when(~leaf, F.col("n_below")).alias("n_below"), F.when(~leaf, F.col("n_above")).alias("n_above"),
            F.when(~leaf, F.col("below_major")).alias("below_major"),
            F.when(~leaf, F.col("above_major")).alias("above_major"),
            F.coalesce(~leaf & small, F.lit(False)).alias("small"),
        ))
        levels.append(stats)
        if depth == max_depth:
            break
        opening = stats.filter(~F.col("leaf") & ~F.col("small")).select(
            F.col("node_id").alias("node"), F.col("pixel").alias("_p"), F.col("threshold").alias("_t")
        )
        if not opening.take(1):
            break
        cur = materialize(
            cur.join(opening, "node").select(
                "features", "label",
                F.when(F.col("features")[F.col("_p")] <= F.col("_t"), F.col("node") * 2)
                .otherwise(F.col("node") * 2 + 1).alias("node"),
            )
        )
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return materialize(out)


def node_table(detail: DataFrame, max_depth: int) -> DataFrame:
    """The public node table of the tree cut at ``max_depth``.

    One row per node: node_id (root 1, children 2i below and 2i+1 above), depth, pixel and
    threshold (NULL for leaves), prediction (leaves only) and n.
    """
    d = detail.filter(F.col("depth") <= max_depth)
    own = d.select(
        "node_id", "depth",
        F.when(~F.col("leaf"), F.col("pixel")).alias("pixel"),
        F.when(~F.col("leaf"), F.col("threshold")).alias("threshold"),
        F.when(F.col("leaf"), F.col("majority")).alias("prediction"),
        "n",
    )
    closing = d.filter(~F.col("leaf") & ((F.col("depth") == max_depth) | F.col("small")))
    at_limit = F.col("depth") == max_depth
    below = closing.select(
        (F.col("node_id") * 2).alias("node_id"), (F.col("depth") + 1).alias("depth"),
        F.lit(None).cast("int").alias("pixel"), F.lit(None).cast("double").alias("threshold"),
        F.when(at_limit, F.col("below_major")).otherwise(F.col("majority")).alias("prediction"),
        F.col("n_below").alias("n"),
    )
    above = closing.select(
        (F.col("node_id") * 2 + 1).alias("node_id"), (F.col("depth") + 1).alias("depth"),
        F.lit(None).cast("int").alias("pixel"), F.lit(None).cast("double").alias("threshold"),
        F.when(at_limit, F.col("above_major")).otherwise(F.col("majority")).alias("prediction"),
        F.col("n_above").alias("n"),
    )
    return own.unionByName(below).unionByName(above).select(
        F.col("node_id").cast("long"), F.col("depth").cast("int"), F.col("pixel").cast("int"),
        F.col("threshold").cast("double"), F.col("prediction").cast("int"), F.col("n").cast("long"),
    )


def _tree_arrays(nodes: DataFrame, columns: Sequence[str]) -> dict:
    """Collect a model-sized node table into sorted NumPy arrays (size-checked)."""
    count = nodes.count()
    if count > MAX_TREE_NODES:
        raise ValueError(f"tree has {count} nodes, above the broadcast limit {MAX_TREE_NODES}")
    pdf = to_pandas(nodes.select(*columns)).sort_values("node_id")
    return {c: pdf[c].to_numpy() for c in columns}


def predict(rows: DataFrame, nodes: DataFrame, out: str = "predicted") -> DataFrame:
    """Descend each row from the root (x <= threshold goes below) to a leaf's prediction.

    The node table is model-sized; it is collected once, broadcast, and walked for a whole
    Arrow batch at a time.
    """
    spark = rows.sparkSession
    arrays = _tree_arrays(nodes, ["node_id", "pixel", "threshold", "prediction"])
    bc = spark.sparkContext.broadcast(arrays)
    in_cols = rows.columns

    def run(batches):
        t = bc.value
        ids = t["node_id"]
        pix = np.nan_to_num(t["pixel"].astype("float64"), nan=0).astype(np.int64)
        thr = t["threshold"].astype("float64")
        pred = t["prediction"].astype("float64")
        for pdf in batches:
            x = np.vstack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, 1))
            cur = np.ones(len(pdf), dtype=np.int64)
            res = np.full(len(pdf), np.nan)
            alive = np.ones(len(pdf), dtype=bool)
            while alive.any():
                i = np.searchsorted(ids, cur[alive])
                idx = np.nonzero(alive)[0]
                leaf = ~np.isnan(pred[i])
                res[idx[leaf]] = pred[i[leaf]]
                alive[idx[leaf]] = False
                go = idx[~leaf]
                j = i[~leaf]
                below = x[go, pix[j]] <= thr[j]
                cur[go] = cur[go] * 2 + np.where(below, 0, 1)
            pdf = pdf.copy()
            pdf[out] = pd.array(res, dtype="Int32") if len(res) else pd.array([], dtype="Int32")
            yield pdf

    schema = T.StructType(rows.schema.fields + [T.StructField(out, T.IntegerType(), True)])
    return rows.select(*in_cols).mapInPandas(run, schema)


def sweep_predictions(rows: DataFrame, detail: DataFrame, max_depth: int) -> DataFrame:
    """Predictions of the trees cut at every depth limit 1..max_depth, from one grown tree.

    Adds ``preds`` (array, element D-1 is the prediction under depth limit D).
    """
    spark = rows.sparkSession
    cols = ["node_id", "depth", "leaf", "pixel", "threshold", "majority", "small", "below_major", "above_major"]
    arrays = _tree_arrays(detail, cols)
    bc = spark.sparkContext.broadcast(arrays)

    def run(batches):
        t = bc.value
        ids = t["node_id"]
        leafs = t["leaf"].astype(bool)
        pix = np.nan_to_num(t["pixel"].astype("float64"), nan=0).astype(np.int64)
        thr = t["threshold"].astype("float64")
        maj = t["majority"].astype(np.int64)
        small = t["small"].astype(bool)
        bmaj = np.nan_to_num(t["below_major"].astype("float64"), nan=-1).astype(np.int64)
        amaj = np.nan_to_num(t["above_major"].astype("float64"), nan=-1).astype(np.int64)
        for pdf in batches:
            m = len(pdf)
            x = np.vstack(pdf["features"].to_numpy()) if m else np.zeros((0, 1))
            pred = np.full((m, max_depth), -1, dtype=np.int64)
            done = np.zeros((m, max_depth), dtype=bool)
            cur = np.ones(m, dtype=np.int64)
            alive = np.ones(m, dtype=bool)
            for d in range(1, max_depth + 1):
                idx = np.nonzero(alive)[0]
                if len(idx) == 0:
                    break
                i = np.searchsorted(ids, cur[idx])
                lf = leafs[i]
                for r, node in zip(idx[lf], i[lf]):
                    pred[r, ~done[r]] = maj[node]
                    done[r, :] = True
                alive[idx[lf]] = False
                sp, si = idx[~lf], i[~lf]
                below = x[sp, pix[si]] <= thr[si]
                side = np.where(below, bmaj[si], amaj[si])
                pred[sp, d - 1] = side
                done[sp, d - 1] = True
                sm = small[si]
                for r, node in zip(sp[sm], si[sm]):
                    rest = ~done[r]
                    pred[r, rest] = maj[node]
                    done[r, :] = True
                alive[sp[sm]] = False
                go, gi = sp[~sm], si[~sm]
                cur[go] = cur[go] * 2 + np.where(x[go, pix[gi]] <= thr[gi], 0, 1)
            out = pdf.drop(columns=["features"]).copy()
            out["preds"] = list(pred.astype(np.int32))
            yield out

    keep = [f for f in rows.schema.fields if f.name != "features"]
    schema = T.StructType(keep + [T.StructField("preds", T.ArrayType(T.IntegerType()), True)])
    return rows.mapInPandas(run, schema)
