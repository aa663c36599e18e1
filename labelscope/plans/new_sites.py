"""Whether the disease model would hold at a new site: each site is scored by a model fitted on all the others.

The training rows of two sites are nearly the same, so they are kept once: every distinct record, with the number of
its site if no other site sent it.  A site's model leaves out the records that are marked with its number.
What differs between the sites, namely fill values and levels, is applied to the rows within each
pass, and all models are fitted in the same passes.

A site's model is close to one fitted on all records.  So that one is fitted first, and the sites' models start from
it: one pass gives the curvature of each there, and a few passes that only add up gradients lead to its own maximum.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators import logistic as lr
from labelscope.operators.encode import MAX_LEVELS
from labelscope.operators.metrics import classification_metrics, score_auc
from labelscope.operators.prepare import Preparation
from labelscope.plans import exams
from labelscope.roles import FeatureRoles

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARED = -1  # in place of a site's number: several sites sent the record
NO_SITE = -2  # a model that leaves out no site
MAX_STEPS = 25  # from the common maximum to a site's own; usually it takes about five
METRICS = ["tn", "fp", "fn", "tp", "acc", "sens", "spec", "roc_auc"]
MODEL = "number int, fills array<double>, intercept double, slopes array<double>, level_weights array<map<double,double>>"


def values_elsewhere(records: DataFrame, roles: FeatureRoles, n_sites: int) -> dict[int, dict]:
    """Per site number and column: the most frequent value of all other sites, and its levels there if it is categorical.

    ``records`` has one row per distinct record, with ``only`` as its site or ``SHARED``.  Values are counted once for all sites;
    a site's own count is then taken off.  A column without values elsewhere has no entry.
    """
    counts = (records.unpivot(["only"], list(roles.clinical), "feature", "value").where("value IS NOT NULL")
              .groupBy("feature", "value", "only").agg(F.count("*").alias("n")))
    own = F.map_from_entries(F.collect_list(F.struct("only", "n")))
    elsewhere = (counts.groupBy("feature", "value").agg(F.sum("n").alias("n"), own.alias("own"))
                 .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(n_sites - 1))))
                 .withColumn("n", F.col("n") - F.coalesce(F.try_element_at("own", F.col("number")), F.lit(0))).where("n > 0"))
    level = F.when(F.col("feature").isin(list(roles.categorical)), F.col("value"))
    found: dict[int, dict] = {number: {} for number in range(n_sites)}
    for r in elsewhere.groupBy("number", "feature").agg(F.max_by("value", F.struct("n", -F.col("value"))).alias("mode"),
                                                        F.collect_set(level).alias("levels")).collect():
        if len(r.levels) > MAX_LEVELS:
            raise ValueError(f"more than {MAX_LEVELS} levels in {r.feature}; not a categorical feature")
        found[r.number][r.feature] = r.mode, sorted(r.levels)
    return found


def training_rows(block, mask, rule):
    """The design and labels of one site's model, from rows with missing values and raw outcomes."""
    number, fills, outcome, quantitative, categorical = rule
    rows = slice(None) if number == NO_SITE else block.g != number
    raw = block.X[rows, 1:]
    filled = np.where(np.isnan(raw), fills, raw)
    known = np.where(np.isnan(block.y[rows]), outcome, block.y[rows])
    indicators = [filled[:, [i]] == np.array(levels) for i, levels in categorical if levels]
    return np.column_stack([np.ones(len(raw)), filled[:, quantitative], *indicators]), (known != 0).astype(float)


def alike(rules: list[tuple]) -> list[tuple[tuple, list[int]]]:
    """Rules that prepare rows in the same way: such a rule without a site, and the places of its kind in ``rules``."""
    kinds: dict[str, tuple[tuple, list[int]]] = {}
    for i, (_, fills, *rest) in enumerate(rules):
        kinds.setdefault(repr((fills.tolist(), rest)), ((NO_SITE, fills, *rest), []))[1].append(i)
    return list(kinds.values())


def fit_sites(blocks: lr.DesignBlocks, masks: list[np.ndarray], rules: list[tuple]) -> list[np.ndarray | None]:
    """The coefficients of every site's model, None where there is no finite maximum.

    A model whose steps from the common maximum don't end, or whose columns are
    collinear, is fitted from the beginning.
    """
    kinds = alike(rules)
    # One common maximum for all sites that know the same levels, with the fill values that most of them have.
    common: dict[str, tuple] = {}
    for rule, places in sorted(kinds, key=lambda kind: -len(kind[1])):
        common.setdefault(repr(rule[4]), (masks[places[0]], rule))
    starts = dict(zip(common, lr.fit_newton(blocks, list(common.values()), view=training_rows)))
    kinds = [(rule, places) for rule, places in kinds if starts[repr(rule[4])] is not None]
    betas: dict[int, np.ndarray] = {i: starts[repr(rule[4])] for rule, places in kinds for i in places}
    numbers = [rule[0] for rule in rules]

    def curvatures(block):
        out = []
        for rule, places in kinds:
            X, _ = training_rows(block, None, rule)
            p = 1 / (1 + np.exp(-(X @ betas[places[0]])))
            weighted = X * (p * (1 - p))[:, None]
            whole = X.T @ weighted
            for i in places:
                own = np.flatnonzero(block.g == numbers[i])
                out.append(whole - X[own].T @ weighted[own])
        return out

    found: dict[int, np.ndarray] = {}
    if betas:
        order = [i for _, places in kinds for i in places]
        curved = dict(zip(order, blocks.pass_sums(curvatures)))
        scales = {i: 1 / np.sqrt(np.maximum(np.diag(H), 1e-300)) for i, H in curved.items()}
        active = {i for i, H in curved.items() if lr.directions(H, scales[i], 1e-9) == len(H)}
        for _ in range(MAX_STEPS):
            snap = [(rule, own, np.column_stack([betas[i] for i in own]))
                    for rule, places in kinds if (own := [i for i in places if i in active])]
            if not snap:
                break

            def gradients(block, snap=snap):
                out = []
                for rule, own, beta in snap:
                    X, y = training_rows(block, None, rule)
                    missed = y[:, None] - 1 / (1 + np.exp(-(X @ beta)))
                    missed[block.g[:, None] == np.array([numbers[i] for i in own])] = 0
                    out.append(X.T @ missed)
                return out

            for (_, own, _), slopes in zip(snap, blocks.pass_sums(gradients)):
                for i, slope in zip(own, slopes.T):
                    step = np.linalg.solve(curved[i] * np.outer(scales[i], scales[i]), slope * scales[i]) * scales[i]
                    betas[i] = betas[i] + step
                    size, largest = np.max(np.abs(step)), max(1.0, np.max(np.abs(betas[i])))
                    if not np.isfinite(size) or largest > lr.SEPARATION_LIMIT:
                        active.discard(i)
                    elif size <= lr.TOL * largest:
                        active.discard(i)
                        found[i] = betas[i]
    rest = [i for i in range(len(rules)) if i not in found]
    found |= zip(rest, lr.fit_newton(blocks, [(masks[i], rules[i]) for i in rest], view=training_rows))
    return [found[i] for i in range(len(rules))]


def fit_elsewhere(records: DataFrame, roles: FeatureRoles, n_sites: int) -> list[tuple]:
    """A row of ``MODEL`` for every site whose model exists: the other sites have rows, and their likelihood a finite maximum."""
    place = {c: i for i, c in enumerate(roles.features)}
    quantitative = [place[c] for c in roles.quantitative]
    rules = []
    for number, known in values_elsewhere(records, roles, n_sites).items():
        if roles.outcome in known:
            # A feature without any value elsewhere counts as 0 there, and so gets no weight.
            fills = np.array([known.get(c, (0.0, []))[0] for c in roles.features])
            levels = [(place[c], known.get(c, (0.0, []))[1][1:]) for c in roles.categorical]
            rules.append((number, fills, known[roles.outcome][0], quantitative, levels))
    if not rules:
        return []
    blocks = lr.DesignBlocks(records, list(roles.features), roles.outcome, group="only")
    try:
        masks = [np.ones(1 + len(quantitative) + sum(len(levels) for _, levels in rule[4]), dtype=bool) for rule in rules]
        betas = fit_sites(blocks, masks, rules)
    finally:
        blocks.close()
    models = []
    for (number, fills, outcome, _, categorical), beta in zip(rules, betas):
        if beta is not None:
            weights = iter(beta.tolist())
            intercept, slopes = next(weights), [next(weights) for _ in quantitative]
            models.append((number, [*fills.tolist(), outcome], intercept, slopes,
                           [{level: next(weights) for level in levels} for _, levels in categorical]))
    return models


def scored_by(records: DataFrame, models: DataFrame, roles: FeatureRoles) -> DataFrame:
    """``number``, ``label`` and ``score`` of records whose site has a model; a level that it doesn't know weighs nothing."""
    filled = {c: F.coalesce(F.col(c), F.col("fills")[i]) for i, c in enumerate(roles.clinical)}
    total = F.col("intercept")
    for i, c in enumerate(roles.quantitative):
        total = total + F.col("slopes")[i] * filled[c]
    for i, c in enumerate(roles.categorical):
        total = total + F.coalesce(F.try_element_at(F.col("level_weights")[i], filled[c]), F.lit(0.0))
    # One model per site, as they come from the fit: small enough to go to every task.
    return records.join(F.broadcast(models), "number").select(
        "number", (filled[roles.outcome] != 0).cast("int").alias("label"), (1 / (1 + F.exp(-total))).alias("score"))


def validate_sites(raw: DataFrame, roles: FeatureRoles, site: str) -> DataFrame:
    """Per value of ``site``: how the model of all other sites does on the site's own records.

    Each side is deduplicated on its own, and missing values of both are filled with the modes of the training side.
    Where no model exists, only the site and the sizes of both sides are known.
    """
    spark = raw.sparkSession
    own = Preparation(raw, roles, by=[site], checkpoint=exams.CHECKPOINT_DEDUP).deduplicated
    own = own.select(site, *[F.col(c).cast("double").alias(c) for c in roles.clinical])
    names = [r[0] for r in own.select(site).distinct().orderBy(site).collect()]
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "number int, name string"))
    own = own.join(numbers, F.col(site).eqNullSafe(F.col("name"))).drop(site, "name")
    only = F.when(F.count("*") == 1, F.min("number")).otherwise(SHARED)
    records = own.groupBy(*roles.clinical).agg(only.alias("only")).persist()
    try:
        models = spark.createDataFrame(fit_elsewhere(records, roles, len(names)) if names else [], MODEL)
        single = {r.only: r["count"] for r in records.groupBy("only").count().collect()}
    finally:
        records.unpersist()
    n_train = [(i, sum(single.values()) - single.get(i, 0)) for i in range(len(names))]
    scored = scored_by(own, models, roles)
    return (numbers.join(spark.createDataFrame(n_train, "number int, n_train long"), "number")
            .join(own.groupBy("number").agg(F.count("*").alias("n_test")), "number")
            .join(classification_metrics(scored, ["number"]), "number", "left")
            .join(score_auc(scored, ["number"]).select("number", "score_auc"), "number", "left")
            .select(F.col("name").alias(site), "n_train", "n_test", *METRICS, "score_auc"))


def validate_exam_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """External validation of the disease model at every sending site."""
    raw = exams.raw_exams(spark, data_dir).withColumn(exams.SITE, exams.site_key())
    return validate_sites(raw, exams.exam_roles(spark, data_dir), exams.SITE)
