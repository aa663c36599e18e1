"""Drift of newly received exams from those that a model was fitted on.

Each month's exams are compared with the earlier ones column by column: by the share of
missing values and by the distance between the values present.  All months
are compared in one pass over the distinct values of each column, with running totals for
the columns whose values have an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.operators.ordered import running_totals
from labelscope.operators.prepare import mark_missing, text_columns, valid_records
from labelscope.plans import exams
from labelscope.plans.deployment import FITTED_BEFORE
from labelscope.roles import FeatureRoles
from labelscope.session import saved

DECIMALS = 6
MAX_MONTHS = 1_200


def utc_month(received: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(received) / 86_400).cast("int")), "month")


def first_by_month(records: DataFrame, roles: FeatureRoles, since: str) -> DataFrame:
    """Per key the values of its first valid record, with ``month`` NULL for those received before ``since``."""
    text = text_columns(records, roles)
    marked = mark_missing(valid_records(records, text, roles.markers), roles, text)
    first = marked.groupBy(roles.key).agg(F.min(F.struct("received_at", *roles.clinical)).alias("first")).select("first.*")
    return first.select(F.when(F.col("received_at") >= F.lit(since).cast("timestamp"), utc_month(F.col("received_at"))).alias("month"),
                        *[F.col(c).cast("double").alias(c) for c in roles.clinical])


def drift(cases: DataFrame, columns: list[str], categorical: list[str]) -> DataFrame:
    """(month, feature, n, missing_share, base_missing_share, distance) for every month of ``cases`` and column.

    Rows whose ``month`` is NULL are the baseline.  The distance of a categorical column is half the sum of
    the differences between the levels' shares, that of another the largest difference between the shares of values up to
    any value; NULL when either side has no value.
    """
    cases = saved(cases)
    months = [r.month for r in cases.select("month").dropna().distinct().orderBy("month").limit(MAX_MONTHS + 1).collect()]
    if len(months) > MAX_MONTHS:
        raise ValueError(f"more than {MAX_MONTHS} months; received_at holds more than dates of receipt")
    sides = ["base", *[f"m{i}" for i in range(len(months))]]
    here = [F.col("month").isNull(), *[F.col("month") == F.lit(m) for m in months]]
    counts = saved(cases.unpivot(["month"], columns, "feature", "value").groupBy("feature", "value")
                   .agg(*[F.count_if(own).alias(side) for side, own in zip(sides, here)]))
    has_value = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(side).alias(f"all_{side}") for side in sides],
        *[F.sum(F.when(has_value, F.col(side)).otherwise(0)).alias(f"with_{side}") for side in sides])
    ranked = running_totals(counts.where(has_value), ["feature"], "value", sides)

    def share(side: str, up_to: bool) -> Column:
        n = F.col(f"before_{side}") + F.col(side) if up_to else F.col(side)
        return F.try_divide(n.cast("double"), F.col(f"with_{side}").cast("double"))

    apart = []
    for side in sides[1:]:
        levels = F.sum(F.abs(share(side, False) - share("base", False))) / 2
        apart.append(F.when(F.col("feature").isin(categorical), levels)
                     .otherwise(F.max(F.abs(share(side, True) - share("base", True)))).alias(f"apart_{side}"))
    # One row per column of the table.
    distances = ranked.join(F.broadcast(totals), "feature").groupBy("feature").agg(*apart) if apart else totals.select("feature")
    found = totals.join(distances, "feature", "left")

    def missing(side: str) -> Column:
        every = F.col(f"all_{side}")
        return F.try_divide((every - F.col(f"with_{side}")).cast("double"), every.cast("double"))

    rows = [F.struct(F.lit(m).alias("month"), F.col("feature"), F.col(f"all_{side}").alias("n"), missing(side).alias("missing_share"),
                     missing("base").alias("base_missing_share"), F.bround(f"apart_{side}", DECIMALS).alias("distance"))
            for m, side in zip(months, sides[1:])]
    schema = "array<struct<month:date,feature:string,n:bigint,missing_share:double,base_missing_share:double,distance:double>>"
    return found.select(F.inline(F.array(*rows).cast(schema))).orderBy("month", "feature")


def monitor_drift(spark: SparkSession, data_dir: str, since: str = FITTED_BEFORE) -> DataFrame:
    """Every month of exams received since ``since`` against all earlier ones."""
    roles = exams.exam_roles(spark, data_dir)
    cases = first_by_month(exams.raw_exams(spark, data_dir), roles, since)
    return drift(cases, list(roles.clinical), list(roles.categorical))


def _drift_sql() -> str:
    """Reference SQL (DuckDB dialect) of :func:`monitor_drift`."""
    marked = ", ".join(exams._marked_sql(c) for c in exams.EXAM_CLINICAL)
    valid = " AND ".join(exams._valid_sql(c) for c in exams.EXAM_TEXT_COLUMNS)
    categorical = ", ".join(f"'{c}'" for c in exams.EXAM_LEVELS)
    per_column = " UNION ALL ".join(f"SELECT month, '{c}' AS feature, {c} AS value FROM first" for c in exams.EXAM_CLINICAL)
    return f"""
WITH first AS (
  SELECT CASE WHEN received_at >= TIMESTAMPTZ '{FITTED_BEFORE}' THEN CAST(date_trunc('month', received_at) AS DATE) END AS month, {marked}
  FROM heart_exams WHERE {valid}
  QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY received_at) = 1),
long AS ({per_column}),
months AS (SELECT DISTINCT month FROM first WHERE month IS NOT NULL),
sizes AS (SELECT month, feature, count(*) AS n, count(value) AS present FROM long GROUP BY ALL),
points AS (SELECT DISTINCT feature, value FROM long WHERE value IS NOT NULL),
counts AS (SELECT month, feature, value, count(*) AS k FROM long WHERE value IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT m.month, p.feature, p.value, coalesce(c.k, 0) / s.present AS s, coalesce(b.k, 0) / t.present AS b
  FROM months m CROSS JOIN points p
  JOIN sizes s ON s.month = m.month AND s.feature = p.feature JOIN sizes t ON t.month IS NULL AND t.feature = p.feature
  LEFT JOIN counts c ON c.month = m.month AND c.feature = p.feature AND c.value = p.value
  LEFT JOIN counts b ON b.month IS NULL AND b.feature = p.feature AND b.value = p.value),
summed AS (SELECT *, sum(s) OVER w AS cs, sum(b) OVER w AS cb FROM shares WINDOW w AS (PARTITION BY month, feature ORDER BY value)),
apart AS (
  SELECT month, feature, CASE WHEN feature IN ({categorical}) THEN sum(abs(s - b)) / 2 ELSE max(abs(cs - cb)) END AS d
  FROM summed GROUP BY month, feature)
SELECT s.month, s.feature, CAST(s.n AS BIGINT) AS n, (s.n - s.present) / s.n AS missing_share, (t.n - t.present) / t.n AS base_missing_share,
       round_even(d, {DECIMALS}) AS distance
FROM sizes s JOIN sizes t ON t.month IS NULL AND t.feature = s.feature LEFT JOIN apart a ON a.month = s.month AND a.feature = s.feature
WHERE s.month IS NOT NULL ORDER BY 1, 2"""


MONITOR_DRIFT_SQL = _drift_sql()
