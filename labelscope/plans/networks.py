"""Stored feed-forward classifiers: score, predict, loss, gradient and further training.

A stored model is a set of rows (model_id, layer, unit, input, weight,
activation).  Layer 1 reads exam columns: a quantitative feature by name, an
indicator '<feature>_<level>' (1 when the feature equals the level) or
'bias'; later layers read 'u<k>', unit k of the layer below.  Inputs without a
row weigh 0 and stay 0 under training.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.network import DescentJob, Stack, View, score_rows
from labelscope.plans import exams
from labelscope.sources.tables import read_table

MAX_PARAM_ROWS = 5_000_000
FIT_ALPHA = 0.0001
FIT_STEPS = 5
LOGISTIC_STEPS = 20
LOSS_PENALTY = 1.0


class StoredModels:
    """Parsed parameter rows: one stack per model over a shared design column list."""

    def __init__(self, rows: list, quantitative: set, categorical: set):
        self.rows = sorted(rows, key=lambda r: (r.model_id, r.layer, r.unit, r.input))
        design = set()
        for r in self.rows:
            if r.layer == 1 and r.input != "bias":
                design.add(r.input)
        self.design_columns = sorted(design)
        self.quantitative = quantitative
        self.categorical = categorical
        self.models = sorted({r.model_id for r in self.rows})
        self.stacks = [self._stack(mid) for mid in self.models]

    def _stack(self, model_id) -> Stack:
        rows = [r for r in self.rows if r.model_id == model_id]
        layers = sorted({r.layer for r in rows})
        if layers != list(range(1, len(layers) + 1)):
            raise ValueError(f"model {model_id}: layers must be 1..L, found {layers}")
        units = {l: max(r.unit for r in rows if r.layer == l) + 1 for l in layers}
        col = {c: i for i, c in enumerate(self.design_columns)}
        W, b, mW, mb, acts = [], [], [], [], []
        for l in layers:
            n_in = len(self.design_columns) if l == 1 else units[l - 1]
            w = np.zeros((1, units[l], n_in))
            bb = np.zeros((1, units[l]))
            mw = np.zeros_like(w)
            mbb = np.zeros_like(bb)
            lacts = {r.activation for r in rows if r.layer == l}
            if len(lacts) != 1:
                raise ValueError(f"model {model_id} layer {l}: one activation per layer expected, found {lacts}")
            for r in rows:
                if r.layer != l:
                    continue
                if r.input == "bias":
                    bb[0, r.unit], mbb[0, r.unit] = r.weight, 1.0
                else:
                    j = col[r.input] if l == 1 else int(r.input[1:])
                    w[0, r.unit, j], mw[0, r.unit, j] = r.weight, 1.0
            W.append(w), b.append(bb), mW.append(mw), mb.append(mbb), acts.append(lacts.pop())
        return Stack(view=0, acts=acts, W=W, b=b, lam=np.zeros(1), alpha=np.zeros(1),
                     mask_W=mW, mask_b=mb, ids=[model_id])

    def design_expr(self, name: str):
        if name in self.quantitative:
            return F.col(name).cast("double")
        feature, _, level = name.rpartition("_")
        if feature in self.categorical:
            return F.when(F.col(feature) == F.lit(float(level)), F.lit(1.0)).otherwise(F.lit(0.0))
        raise ValueError(f"input {name!r} is neither a quantitative feature nor a level indicator")

    def design(self, prepared: DataFrame, key: str, label: str) -> DataFrame:
        """Exam rows with one double column per layer-1 input (indicators made here)."""
        return prepared.select(key, label, *[self.design_expr(c).alias(c) for c in self.design_columns])

    def param_value(self, stack: Stack, r, W=None, b=None):
        W = stack.W if W is None else W
        b = stack.b if b is None else b
        li = r.layer - 1
        if r.input == "bias":
            return float(b[li][0, r.unit])
        j = self.design_columns.index(r.input) if r.layer == 1 else int(r.input[1:])
        return float(W[li][0, r.unit, j])

    def stack_of(self, model_id) -> Stack:
        return self.stacks[self.models.index(model_id)]


def load_models(spark: SparkSession, data_dir: str, only_logistic: bool = False) -> StoredModels:
    params = read_table(spark, data_dir, "network_params")
    if only_logistic:
        # Models whose every row is layer 1 with a sigmoid: no hidden layer.
        plain = (params.groupBy("model_id")
                 .agg(F.bool_and((F.col("layer") == 1) & (F.col("activation") == "sigmoid")).alias("plain"))
                 .filter("plain").select("model_id"))
        params = params.join(plain, "model_id", "left_semi")
    n = params.count()
    if n > MAX_PARAM_ROWS:
        raise ValueError(f"{n} parameter rows is more than the driver holds as model state")
    roles = exams.exam_roles(spark, data_dir)
    return StoredModels(params.collect(), set(roles.quantitative), set(roles.categorical))


def _setup(spark, data_dir, only_logistic=False):
    models = load_models(spark, data_dir, only_logistic)
    prepared = exams.prepared_exams(spark, data_dir)
    design = models.design(prepared, exams.KEY, exams.LABEL)
    return models, design


def score_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of disease for every prepared exam under every stored model."""
    models, design = _setup(spark, data_dir)
    scored = score_rows(design, models.stacks, models.design_columns, [View()], exams.KEY)
    return scored.select(F.col("model").alias("model_id"), exams.KEY, "score")


def predict_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard prediction at 0.5 (a score of exactly 0.5 predicts 0) with the exam's label."""
    models, design = _setup(spark, data_dir)
    scored = score_rows(design, models.stacks, models.design_columns, [View()], exams.KEY, label=exams.LABEL)
    return scored.select(F.col("model").alias("model_id"), exams.KEY, F.col("label").alias(exams.LABEL), "score",
                         (F.col("score") > 0.5).cast("int").alias("predicted"))


def _one_pass(spark, data_dir, lam):
    models, design = _setup(spark, data_dir)
    for s in models.stacks:
        s.lam = np.full(1, lam)
    job = DescentJob(design, models.design_columns, exams.LABEL, [View()])
    try:
        sums = job.step_sums(models.stacks)
        m = job.counts[0]
    finally:
        job.close()
    return models, sums, m


def network_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised cross-entropy (lambda = 1) of every stored model over all prepared exams."""
    models, sums, m = _one_pass(spark, data_dir, LOSS_PENALTY)
    rows = []
    for s, (_, _, cost) in zip(models.stacks, sums):
        c = float(cost[0] / m)
        pen = float(s.penalty(m)[0])
        rows.append((s.ids[0], int(m), c, pen, c + pen))
    return spark.createDataFrame(rows, "model_id bigint, m bigint, cost double, penalty double, loss double")


def network_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the penalised loss (lambda = 1) for every stored parameter."""
    models, sums, m = _one_pass(spark, data_dir, LOSS_PENALTY)
    grads = {}
    for s, (gW, gb, _) in zip(models.stacks, sums):
        grads[s.ids[0]] = s.gradients(gW, gb, m)
    rows = [(r.model_id, r.layer, r.unit, r.input,
             models.param_value(models.stack_of(r.model_id), r, *grads[r.model_id])) for r in models.rows]
    return spark.createDataFrame(rows, "model_id bigint, layer int, unit int, input string, grad double")


def _descend(spark, data_dir, steps, only_logistic=False):
    models, design = _setup(spark, data_dir, only_logistic)
    for s in models.stacks:
        s.alpha = np.full(1, FIT_ALPHA)
        s.lam = np.zeros(1)
    job = DescentJob(design, models.design_columns, exams.LABEL, [View()])
    try:
        trace = job.fit(models.stacks, steps)
    finally:
        job.close()
    return models, trace


def fit_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model after five further full-batch steps (alpha 1e-4, no penalty)."""
    models, _ = _descend(spark, data_dir, FIT_STEPS)
    rows = [(r.model_id, r.layer, r.unit, r.input, models.param_value(models.stack_of(r.model_id), r))
            for r in models.rows]
    return spark.createDataFrame(rows, "model_id bigint, layer int, unit int, input string, weight double")


def fit_network_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cost before each of the five steps of :func:`fit_network`."""
    models, trace = _descend(spark, data_dir, FIT_STEPS)
    rows = [(models.stacks[si].ids[0], step, float(cost[0])) for step, si, cost in trace]
    return spark.createDataFrame(rows, "model_id bigint, iteration int, cost double")


def fit_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models without hidden layers trained for 20 steps; final weights and last cost."""
    models, trace = _descend(spark, data_dir, LOGISTIC_STEPS, only_logistic=True)
    last = {models.stacks[si].ids[0]: float(cost[0]) for step, si, cost in trace if step == LOGISTIC_STEPS - 1}
    rows = [(r.model_id, r.input, models.param_value(models.stack_of(r.model_id), r), last[r.model_id])
            for r in models.rows]
    return spark.createDataFrame(rows, "model_id bigint, input string, weight double, cost double")
