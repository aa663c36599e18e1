"""What each feature adds to the disease model once all others are known.

The full model is compared with one model per feature that lacks the feature's
columns, by the likelihood ratio.  All of them are fitted in the same passes over the design.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.functions.special import chi2_upper_tail
from labelscope.operators import logistic as lr
from labelscope.plans import exams
from labelscope.plans.screening import DECIMALS, SIGNIFICANCE

RANK_TOLERANCE = 1e-9


def column_rank(products: np.ndarray, mask: np.ndarray) -> int:
    """Rank of the design's columns in ``mask``, from the sums of their products."""
    own = products[np.ix_(mask, mask)]
    scale = 1 / np.sqrt(np.maximum(np.diag(own), 1e-300))
    return int(np.linalg.matrix_rank(own * np.outer(scale, scale), tol=RANK_TOLERANCE, hermitian=True))


def likelihood_ratios(blocks: lr.DesignBlocks, sources: list[str]) -> dict[str, tuple[int, float | None]]:
    """Per feature, by how much the rank and twice the log-likelihood fall without its columns.

    ``sources`` names the feature of every design column after the intercept.  The second number is None for all
    features when the full model has no finite maximum.
    """
    features = list(dict.fromkeys(sources))
    masks = [np.ones(len(sources) + 1, dtype=bool)]
    masks += [np.array([True, *(source != feature for source in sources)]) for feature in features]
    products = blocks.pass_sums(lambda block: [block.X.T @ block.X])[0]
    ranks = [column_rank(products, mask) for mask in masks]
    betas = lr.fit_newton(blocks, [(mask, ("all",)) for mask in masks])
    if betas[0] is None:
        return {feature: (ranks[0] - rank, None) for feature, rank in zip(features, ranks[1:])}

    def log_likelihoods(block):
        totals = [block.X[:, mask] @ beta for mask, beta in zip(masks, betas)]
        return [np.array([block.y @ total - np.logaddexp(0.0, total).sum() for total in totals])]

    full, *reduced = blocks.pass_sums(log_likelihoods)[0]
    return {feature: (ranks[0] - rank, 2 * float(full - own) if rank < ranks[0] else 0.0)
            for feature, rank, own in zip(features, ranks[1:], reduced)}


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio test of every exam feature within the full logistic model, corrected for their number."""
    roles = exams.exam_roles(spark, data_dir)
    encoded, encoder = exams.encode_exams(exams.prepared_exams(spark, data_dir), roles, drop_first=True)
    columns, source = exams.design_features(encoded), encoder.source_of()
    blocks = lr.DesignBlocks(encoded, columns, exams.LABEL)
    try:
        found = likelihood_ratios(blocks, [source.get(c, c) for c in columns])
    finally:
        blocks.close()
    rows = [(c, *found.get(c, (0, 0.0))) for c in roles.features]  # a feature with one level has no column
    tested = spark.createDataFrame(rows, "feature string, dof int, statistic double").withColumn(
        "p", chi2_upper_tail(F.col("statistic"), F.col("dof")))
    tested = tested.withColumn("p", F.when(F.col("statistic").isNotNull(), F.col("p")))
    corrected = F.when(F.col("p").isNotNull(), F.least(F.lit(1.0), F.col("p") * len(rows)))
    return tested.select("feature", "dof", F.bround("statistic", DECIMALS).alias("statistic"), F.bround("p", DECIMALS).alias("p"),
                         F.bround(corrected, DECIMALS).alias("p_bon"),
                         F.when(corrected < SIGNIFICANCE, "Yes").otherwise("No").alias("significant"))
