"""A finished disease model in use: fitted once, stored, and applied to new records.

What a site needs to score a record is small: the value that fills each missing
feature, the levels that categories are encoded by, and the coefficients.  These are published
as one version, so that a model is never scored with the levels of another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.encode import OneHotEncoder
from labelscope.operators.prepare import Preparation, mark_missing, text_columns, valid_records
from labelscope.plans import exams
from labelscope.plans.training import logistic_coefficients
from labelscope.roles import FeatureRoles
from labelscope.session import scratch_path
from labelscope.sources.published import Version, newest, publish

INTERCEPT = "intercept"
THRESHOLD = 0.5
FITTED_BEFORE = "2025-01-01 00:00:00+00:00"


@dataclass(frozen=True)
class StoredClassifier:
    """The fitted state of a logistic model over raw records."""

    modes: dict  # feature -> value that fills it, None for a feature without any value
    encoder: OneHotEncoder
    coefficients: dict  # design column -> weight; all None where no finite maximum exists

    def score(self, records: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, then ``score`` and ``predicted`` of records whose missing values are marked as NULL.

        Every value follows from the record and the stored state alone.
        """
        filled = records.select(*keep, *[F.coalesce(F.col(c), F.lit(mode).cast("double")).alias(c)
                                         for c, mode in self.modes.items()])
        features = [c for c in self.coefficients if c != INTERCEPT and c in self.modes]
        design = self.encoder.transform(filled, [*keep, *features])
        total = F.lit(self.coefficients[INTERCEPT]).cast("double")
        for name, weight in self.coefficients.items():
            if name != INTERCEPT:
                total = total + F.col(name) * F.lit(weight).cast("double")
        score = 1 / (1 + F.exp(-total))
        return design.select(*keep, score.alias("score"), (score > THRESHOLD).cast("int").alias("predicted"))


def fit_classifier(records: DataFrame, roles: FeatureRoles) -> StoredClassifier:
    """Prepare raw ``records`` and fit modes, levels and coefficients on them."""
    prep = Preparation(records, roles, checkpoint=exams.CHECKPOINT_DEDUP)
    modes = {r.feature: r.mode for r in prep.modes.collect()}
    encoded, encoder = exams.encode_exams(prep.prepared, roles, drop_first=True)
    return StoredClassifier({c: modes[c] for c in roles.features}, encoder,
                            logistic_coefficients(encoded, exams.design_features(encoded)))


def store_classifier(spark: SparkSession, root: str, model: StoredClassifier) -> Version:
    """Publish the state of ``model`` as the newest version below ``root``."""
    return publish(spark, root, {
        "modes": spark.createDataFrame(list(model.modes.items()), "feature string, mode double"),
        "levels": model.encoder.to_frame(spark),
        "coefficients": spark.createDataFrame(list(model.coefficients.items()), "feature string, coefficient double"),
    }, {"drop_first": model.encoder.drop_first, "features": list(model.modes), "categorical": list(model.encoder.levels),
        "design": list(model.coefficients)})


def load_classifier(spark: SparkSession, root: str) -> StoredClassifier:
    """The model published last below ``root``; nothing is fitted."""
    stored = newest(spark, root)
    modes = {r.feature: r.mode for r in stored.table(spark, "modes").collect()}
    weights = {r.feature: r.coefficient for r in stored.table(spark, "coefficients").collect()}
    encoder = OneHotEncoder.from_frame(stored.table(spark, "levels"), stored.details["categorical"], stored.details["drop_first"])
    return StoredClassifier({c: modes[c] for c in stored.details["features"]}, encoder,
                            {c: weights[c] for c in stored.details["design"]})


def first_records(records: DataFrame, roles: FeatureRoles, since: str) -> DataFrame:
    """Per key, the features of its first valid record, for keys that no valid record has before ``since``."""
    text = text_columns(records, roles)
    marked = mark_missing(valid_records(records, text, roles.markers), roles, text)
    first = marked.groupBy(roles.key).agg(F.min(F.struct("received_at", *roles.features)).alias("first"))
    return (first.where(F.col("first.received_at") >= F.lit(since).cast("timestamp"))
            .select(roles.key, *[F.col(f"first.{c}").alias(c) for c in roles.features]))


def score_new_exams(spark: SparkSession, data_dir: str, since: str = FITTED_BEFORE, model_dir: str | None = None) -> DataFrame:
    """Exams that first arrived on or after ``since``, scored by a model fitted on the earlier ones.

    The model is published below ``model_dir``, by default a new folder below the checkpoint root, and the
    exams are scored from what was published.
    """
    root = model_dir or scratch_path(spark, "classifier")
    roles, records = exams.exam_roles(spark, data_dir), exams.raw_exams(spark, data_dir)
    earlier = records.where(F.col("received_at") < F.lit(since).cast("timestamp"))
    store_classifier(spark, root, fit_classifier(earlier, roles))
    return load_classifier(spark, root).score(first_records(records, roles, since), [roles.key])
