"""What drives a stored classifier: its mean score when one feature has the same value everywhere.

Setting a feature changes only what it puts into the first layer.  So each
block of exams goes through that layer once per model, and every value of every feature
then needs no more than a shift of the result.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.blocks import block_sums, design_blocks
from labelscope.operators.network import Stack, _act
from labelscope.operators.ordered import running_totals
from labelscope.plans import exams
from labelscope.plans.networks import StoredModels, load_models

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERCENT_POINTS = tuple(range(10, 100, 10))
MAX_LEVELS = 10_000


def feature_points(prepared: DataFrame, quantitative: list[str], categorical: list[str]) -> dict[str, list[float]]:
    """The values that each feature is set to: all levels of a category, the percent points of a measurement.

    A percent point q is the smallest value that at least q percent of the rows don't exceed.
    """
    features = [*quantitative, *categorical]
    long = prepared.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "feature", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"))
    ranked = running_totals(counts, ["feature"], "value", ["n"])
    sizes = ranked.groupBy("feature").agg(F.sum("n").alias("size"))  # one row per feature
    before, upto = 100 * F.col("before_n"), 100 * (F.col("before_n") + F.col("n"))
    reached = F.lit(False)
    for q in PERCENT_POINTS:
        reached = reached | (before < q * F.col("size")) & (upto >= q * F.col("size"))
    found = (ranked.join(F.broadcast(sizes), "feature").where(F.col("feature").isin(list(categorical)) | reached)
             .select("feature", "value").limit(MAX_LEVELS + 1).collect())
    if len(found) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} levels; not categorical features")
    return {c: sorted(r.value for r in found if r.feature == c) for c in features}


def _scores(stack: Stack, first: np.ndarray) -> np.ndarray:
    """Scores of one model from what enters its first layer's units (units, rows)."""
    signal = _act(stack.acts[0], first)
    for weights, bias, act in zip(stack.W[1:], stack.b[1:], stack.acts[1:]):
        signal = _act(act, weights[0] @ signal + bias[0][:, None])
    return signal[0]


def mean_scores(models: StoredModels, prepared: DataFrame, points: dict[str, list[float]], key: str, label: str) -> DataFrame:
    """(model_id, feature, value, mean_score): the mean over all rows with the feature set to the value in each."""
    columns = models.design_columns
    settings = []  # feature, value, the feature's columns and what they hold
    for feature, values in points.items():
        own = [j for j, c in enumerate(columns) if feature in (c, c.rpartition("_")[0])]
        for value in values:
            settings.append((feature, value, own, np.array(
                [value if columns[j] == feature else float(float(columns[j].rpartition("_")[2]) == value) for j in own])))
    stacks = models.stacks

    def sums(block):
        out = np.zeros((len(stacks), len(settings) + 1))
        out[:, -1] = len(block.y)
        for row, stack in zip(out, stacks):
            weights = stack.W[0][0]
            first, kept = weights @ block.X.T + stack.b[0][0][:, None], {}
            for i, (feature, _, own, values) in enumerate(settings):
                if feature not in kept:
                    kept = {feature: first - weights[:, own] @ block.X[:, own].T}
                row[i] = _scores(stack, kept[feature] + (weights[:, own] @ values)[:, None]).sum()
        return out

    blocks = design_blocks(models.design(prepared, key, label), columns, label)
    try:
        found = block_sums(blocks, sums, np.add)
    finally:
        blocks.unpersist()
    rows = [] if found is None else [
        (model, feature, value, float(own[i] / own[-1]))
        for model, own in zip(models.models, found) for i, (feature, value, _, _) in enumerate(settings)]
    return prepared.sparkSession.createDataFrame(rows, "model_id long, feature string, value double, mean_score double")


def explain_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean disease probability of every stored classifier over all exams, for each value of each feature."""
    roles, prepared = exams.exam_roles(spark, data_dir), exams.prepared_exams(spark, data_dir)
    points = feature_points(prepared, list(roles.quantitative), list(roles.categorical))
    return mean_scores(load_models(spark, data_dir), prepared, points, exams.KEY, exams.LABEL)
