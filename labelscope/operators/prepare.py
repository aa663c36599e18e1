"""From raw records to the clean labelled case table.

The order of the steps matters:
records are deduplicated on their clinical values while the raw outcome is
still present, modes are taken over the deduplicated rows, the outcome is
imputed before it is made binary.

Every step accepts ``by`` columns (for example a site key) so that the same
preparation can run independently within each group in one distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.functions.numeric import nan_to_null, number_text_pattern, strip_blanks
from labelscope.roles import FeatureRoles, check_roles
from labelscope.session import checkpoint_configured, scratch_path


def _text_is_valid(c: Column, marker: str) -> Column:
    t = strip_blanks(c)
    return c.isNull() | (t == F.lit(marker)) | (t == F.lit("")) | t.rlike(number_text_pattern)


def text_columns(df: DataFrame, roles: FeatureRoles) -> list[str]:
    """Clinical columns stored as raw text with a missing marker: numbers to be parsed."""
    types = dict(df.dtypes)
    return [c for c in roles.clinical if types.get(c) == "string" and c in roles.markers]


def quarantine(raw: DataFrame, columns: list[str], markers: dict, key: str,
               context: tuple[str, ...] = ("received_at", "source_file"), corrupt: str | None = None) -> DataFrame:
    """One row per raw record and text column whose value is not a number, marker or blank.

    Copies of a record give their rows again; the raw text is kept unchanged.
    ``corrupt`` names a column that holds the text of records that could not be
    parsed; such a record gives one row, with that text and no column.
    """
    flagged = [
        F.when(~_text_is_valid(F.col(c), markers.get(c, "?")),
               F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in columns
    ]
    if corrupt:
        whole = F.struct(F.lit(None).cast("string").alias("column"), F.col(corrupt).alias("value"))
        flagged = [F.when(F.col(corrupt).isNotNull(), whole)] + [F.when(F.col(corrupt).isNull(), f) for f in flagged]
    return (raw.select(key, *context, F.explode(F.filter(F.array(*flagged), lambda s: s.isNotNull())).alias("_q"))
            .select(key, *context, F.col("_q.column").alias("column"), F.col("_q.value").alias("value")))


def valid_records(raw: DataFrame, columns: list[str], markers: dict) -> DataFrame:
    """Records whose text columns all hold a number, the marker or nothing."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _text_is_valid(F.col(c), markers.get(c, "?"))
    return raw.filter(cond)


def mark_missing(df: DataFrame, roles: FeatureRoles, columns: list[str]) -> DataFrame:
    """Markers, blank text, NULL and NaN all become NULL.

    Text columns with a missing marker become doubles; floating columns turn
    NaN into NULL; other columns (integer or text categories) keep their type.
    """
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            t = strip_blanks(F.col(c))
            marker = roles.markers.get(c, "?")
            parsed = F.when((t == F.lit(marker)) | (t == F.lit("")), F.lit(None).cast("double")).otherwise(t.try_cast("double"))
            out.append(nan_to_null(parsed).alias(c))
        elif c in roles.clinical and types[c] in ("double", "float"):
            out.append(nan_to_null(F.col(c).cast("double")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


NUMERIC_TYPES = ("double", "float", "int", "bigint", "smallint", "tinyint")


def numeric_columns(df: DataFrame, columns) -> list[str]:
    types = dict(df.dtypes)
    return [c for c in columns if types.get(c) in NUMERIC_TYPES]


def content_key(columns) -> Column:
    """An id that follows from the values of ``columns`` alone: the SHA-256 of their text, as 64 hex digits."""
    # Grouping takes -0.0 and 0.0 for the same value, and so must the id.
    texts = [F.coalesce(F.when(F.col(c) == 0, "0.0").otherwise(F.col(c).cast("string")), F.lit("?")) for c in columns]
    return F.sha2(F.concat_ws("\x1f", *texts), 256)


def with_content_key(df: DataFrame, roles: FeatureRoles, by: list[str] = ()) -> DataFrame:
    return df.select(*by, content_key(roles.clinical).alias(roles.key), *roles.clinical)


def distinct_records(df: DataFrame, roles: FeatureRoles, by: list[str] = ()) -> DataFrame:
    """One row per distinct combination of the clinical values (missing equals missing).

    The key of the combination is its smallest key, or follows from the values
    where records have none; other columns are ignored.
    One shuffle on the clinical values; exact copies collapse map-side first.
    """
    by = list(by)
    if not roles.keyed:
        return with_content_key(df.select(*by, *roles.clinical).distinct(), roles, by)
    return (df.groupBy(*by, *roles.clinical)
            .agg(F.min(roles.key).alias(roles.key))
            .select(*by, roles.key, *roles.clinical))


def counted_modes(df: DataFrame, columns: list[str], by: list[str] = ()) -> DataFrame:
    """(by..., feature, mode, n_rows, n_missing): most frequent non-missing value, smallest on a tie.

    Counting runs on (feature, value) pairs after a map-side partial count, so
    a column's shuffle carries its distinct values, not its rows.
    """
    by = list(by)
    src = df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
    long = src.unpivot(by, list(columns), "feature", "value")
    counts = long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(*by, "feature")
            .agg(F.max_by(F.col("value"), F.when(F.col("value").isNotNull(),
                                                 F.struct(F.col("n"), -F.col("value")))).alias("mode"),
                 F.sum("n").alias("n_rows"),
                 F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing")))


FREQUENT_SHARE = 0.01  # the summary of a column names every value that more rows than this share have
MODES = "feature string, mode double, n_rows long, n_missing long"


def column_modes(df: DataFrame, columns: list[str], by: list[str] = ()) -> DataFrame:
    """:func:`counted_modes` without a shuffle of the distinct values, where a column has a frequent one.

    A summary of bounded size names the values that can be frequent, and only those are
    counted.  If the best of them has more than twice the share that the summary may miss, no other
    value comes near it, and those that tie with it were counted as well.  Columns without such a
    value are counted in full, as are all columns within groups.
    """
    if by or not columns:
        return counted_modes(df, columns, by)
    zero = F.lit(0.0)  # the summary tells -0.0 from 0.0
    values = df.select(*[F.when(F.col(c) == 0, zero).otherwise(F.col(c).cast("double")).alias(c) for c in columns])
    named = values.freqItems(list(columns), FREQUENT_SHARE).first()
    # A hundred candidates a column at most.  As text they reach Spark in one call, not one each.
    counted = [f"struct({i} AS place, CASE WHEN `{c}` IN ({', '.join(f'{v!r}D' for v in items if v is not None) or 'NULL'}) "
               f"THEN `{c}` END AS candidate, `{c}` IS NULL AS missing)" for i, (c, items) in enumerate(zip(columns, named))]
    counts = values.select(F.expr(f"inline(array({', '.join(counted)}))")).groupBy("place", "candidate", "missing").count().collect()
    found, rest = [], []
    for i, c in enumerate(columns):
        own = [r for r in counts if r.place == i]
        n_rows, n_missing = sum(r["count"] for r in own), sum(r["count"] for r in own if r.missing)
        best = max(((r["count"], -r.candidate) for r in own if r.candidate is not None), default=(0, 0.0))
        if best[0] > 2 * FREQUENT_SHARE * n_rows:
            found.append((c, -best[1] + 0.0, n_rows, n_missing))
        elif n_rows:
            rest.append(c)
    modes = df.sparkSession.createDataFrame(found, MODES)
    return modes.unionByName(counted_modes(df, rest)) if rest else modes


def impute_modes(df: DataFrame, modes: DataFrame, columns: list[str], by: list[str] = ()) -> DataFrame:
    """Fill missing values of ``columns`` with the mode of their group.

    Without groups this is a fit step, as in MLlib's imputer: the modes (one
    value per column, a bounded result) are collected and applied as
    literals.  With groups the wide mode row of each group is joined on the
    group key, so nothing grows on the driver with the number of groups.
    """
    by = list(by)
    wide = modes.groupBy(*by).agg(*[F.max(F.when(F.col("feature") == c, F.col("mode"))).alias(f"_mode_{c}")
                                   for c in columns])
    types = dict(df.dtypes)
    if not by:
        row = wide.first()
        fills = {c: (row[f"_mode_{c}"] if row is not None else None) for c in columns}
        return df.select(*[F.coalesce(F.col(c), F.lit(fills[c]).cast(types[c])).alias(c) if c in columns else F.col(c)
                           for c in df.columns])
    joined = df.join(wide, by, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_mode_{c}").cast(types[c])).alias(c) if c in columns
                           else F.col(c) for c in df.columns])


def binarize_label(df: DataFrame, roles: FeatureRoles, by: list[str] = (), keep_outcome: bool = False) -> DataFrame:
    """Label 0 when the outcome is 0, else 1; the label goes right after the key."""
    label = F.when(F.col(roles.outcome).isNull(), F.lit(None)).when(F.col(roles.outcome) == 0, F.lit(0)).otherwise(F.lit(1))
    cols = [*by, roles.key, label.cast("int").alias(roles.label), *roles.features]
    if keep_outcome:
        cols.append(roles.outcome)
    return df.select(*cols)


class Preparation:
    """The stages of preparing a raw record table, each a lazy DataFrame.

    ``deduplicated`` holds valid rows with missing values marked, one per
    distinct clinical combination; ``modes`` the fill value per column;
    ``imputed`` the filled rows with the raw outcome; ``prepared`` the labelled
    case table.
    """

    def __init__(self, raw: DataFrame, roles: FeatureRoles, by: list[str] = (), checkpoint: bool = False):
        check_roles(raw, roles)
        self.roles = roles
        self.by = list(by)
        self.text_columns = text_columns(raw, roles)
        valid = valid_records(raw, self.text_columns, roles.markers)
        key = [roles.key] if roles.keyed else []
        marked = mark_missing(valid.select(*self.by, *key, *roles.clinical), roles, self.text_columns)
        self.deduplicated = distinct_records(marked, roles, self.by)
        if (checkpoint or not roles.keyed) and checkpoint_configured(raw.sparkSession):
            # Fitting the modes, applying them and whatever follows all read the
            # distinct records, so those are written once, to the shared folder; as
            # Parquet, so that each reader takes only the columns it needs.  Keys made
            # from the values are longer than all the values together and aren't kept.
            # Without a shared folder the plan stays lazy.
            kept = self.deduplicated if roles.keyed else self.deduplicated.drop(roles.key)
            folder = scratch_path(raw.sparkSession, "distinct_records")
            kept.write.parquet(folder)
            kept = raw.sparkSession.read.schema(kept.schema).parquet(folder)
            self.deduplicated = kept if roles.keyed else with_content_key(kept, roles, self.by)
        # Numeric columns are filled with their mode; text categories keep their values.
        filled = numeric_columns(self.deduplicated, roles.clinical if roles.filled is None else roles.filled)
        self.modes = column_modes(self.deduplicated, filled, self.by)
        self.imputed = impute_modes(self.deduplicated, self.modes, filled, self.by)
        self.prepared = binarize_label(self.imputed, roles, self.by)


def prepare_cases(raw: DataFrame, roles: FeatureRoles, by: list[str] = ()) -> DataFrame:
    """The clean labelled case table: key, label, then the features as doubles."""
    return Preparation(raw, roles, by).prepared


def missing_summary(prep: Preparation) -> DataFrame:
    """Per clinical column: deduplicated rows, how many lack a value, and the fill value."""
    order = {c: i for i, c in enumerate(prep.roles.clinical)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return (prep.modes.select(*prep.by, "feature", F.col("n_rows").cast("long").alias("n_rows"),
                              F.col("n_missing").cast("long").alias("n_missing"), "mode")
            .orderBy(*prep.by, pos[F.col("feature")]))


def outcome_summary(prep: Preparation) -> DataFrame:
    """Rows per raw outcome value (after imputation) with the binary label it maps to."""
    roles = prep.roles
    lab = binarize_label(prep.imputed, roles, prep.by, keep_outcome=True)
    return (lab.groupBy(*prep.by, roles.outcome, roles.label)
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(*prep.by, roles.outcome))
