"""One-hot encoding with a separate fit step.

Fitting collects the distinct levels of each categorical feature: a bounded
result (levels of coded categories, not case rows).  Applying the encoder is
one projection with a CASE expression per indicator, so it stays inside
whole-stage code generation.  The fitted levels are kept as a table so that
later scoring encodes new rows exactly as the training rows were encoded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.functions.numeric import level_suffix

MAX_LEVELS = 10_000


@dataclass(frozen=True)
class OneHotEncoder:
    """Fitted levels per categorical feature and the indicator columns they give."""

    levels: dict  # feature -> sorted tuple of levels
    drop_first: bool = False

    def columns(self, feature: str) -> list[tuple[float, str]]:
        levels = self.levels[feature]
        kept = levels[1:] if self.drop_first else levels
        return [(lv, f"{feature}_{level_suffix(lv)}") for lv in kept]

    def indicator_names(self) -> list[str]:
        return [name for f in self.levels for _, name in self.columns(f)]

    def source_of(self) -> dict:
        """Indicator column -> the feature it encodes."""
        return {name: f for f in self.levels for _, name in self.columns(f)}

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns, then the indicators by feature and ascending level.

        A missing value, or a level unseen when fitting, gives 0 in every
        indicator of its feature.
        """
        indicators = [F.when(F.col(f) == F.lit(lv), F.lit(1)).otherwise(F.lit(0)).alias(name)
                      for f in self.levels for lv, name in self.columns(f)]
        return df.select(*keep, *indicators)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The fitted state as rows (feature, level, column, kept)."""
        rows = []
        for f, levels in self.levels.items():
            kept = {lv for lv, _ in self.columns(f)}
            for lv in levels:
                rows.append((f, float(lv), f"{f}_{level_suffix(lv)}", lv in kept))
        return spark.createDataFrame(rows, "feature string, level double, column string, kept boolean")

    @staticmethod
    def from_frame(frame: DataFrame, features: list[str], drop_first: bool = False) -> "OneHotEncoder":
        rows = frame.select("feature", "level").collect()
        levels = {f: tuple(sorted(r.level for r in rows if r.feature == f)) for f in features}
        return OneHotEncoder(levels, drop_first)


def fit_one_hot(df: DataFrame, features: list[str], drop_first: bool = False) -> OneHotEncoder:
    """Learn the sorted distinct non-missing levels of each feature in one aggregation."""
    long = (df.select(*[F.col(f).cast("double").alias(f) for f in features])
            .unpivot([], list(features), "feature", "level")
            .filter(F.col("level").isNotNull())
            .distinct())
    # Levels of coded categories are few; refuse to collect an unbounded set.
    found = long.limit(MAX_LEVELS + 1).collect()
    if len(found) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} levels across {features}; not a categorical encoding")
    levels = {f: tuple(sorted(r.level for r in found if r.feature == f)) for f in features}
    return OneHotEncoder(levels, drop_first)


def one_hot(df: DataFrame, keep: list[str], features: list[str], drop_first: bool = False) -> tuple[DataFrame, OneHotEncoder]:
    """Fit on ``df`` and encode it; returns the encoded table and the encoder."""
    enc = fit_one_hot(df, features, drop_first)
    return enc.transform(df, keep), enc
