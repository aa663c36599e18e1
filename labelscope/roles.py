"""Column roles of a labelled case table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureRoles:
    """Names and roles of the columns of a case table.

    ``features`` lists every feature in table order; ``quantitative`` and
    ``categorical`` split them.  ``outcome`` is the raw outcome column and
    ``label`` the binary label derived from it.  ``markers`` maps a column to
    its textual missing-value marker.  ``filled`` lists the columns whose missing
    values are filled with the mode; by default all numeric ones.  Where records
    arrive without a key, ``keyed`` is false, and ``key`` names the column that
    identifies a record by its own values.
    """

    key: str
    label: str
    outcome: str
    quantitative: tuple[str, ...]
    categorical: tuple[str, ...]
    features: tuple[str, ...] = field(default=())
    markers: dict = field(default_factory=dict)
    descriptions: dict = field(default_factory=dict)
    filled: tuple[str, ...] | None = None
    keyed: bool = True

    def __post_init__(self):
        if not self.features:
            object.__setattr__(self, "features", tuple(self.quantitative) + tuple(self.categorical))
        overlap = set(self.quantitative) & set(self.categorical)
        if overlap:
            raise ValueError(f"columns with two roles: {sorted(overlap)}")
        if set(self.features) != set(self.quantitative) | set(self.categorical):
            raise ValueError("features must be exactly the quantitative and categorical columns")

    @property
    def clinical(self) -> tuple[str, ...]:
        """Features followed by the raw outcome: the columns that define a record."""
        return tuple(self.features) + (self.outcome,)


def roles_from_catalog(catalog: DataFrame, key: str = "exam_id", label: str = "disease") -> FeatureRoles:
    """Read the roles from a feature catalog table.

    The catalog has one row per column (feature, position, role, description,
    missing_marker); role is 'quantitative', 'categorical' or 'outcome'.  The
    catalog is a fixed, small table (one row per column of the case table), so
    it is collected, with a bound on its size.
    """
    limit = 10_000
    rows = (catalog.select("feature", "position", "role", "description", "missing_marker")
            .limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"feature catalog has more than {limit} rows; expected one row per column")
    rows = sorted(rows, key=lambda r: r.position)
    outcomes = [r.feature for r in rows if r.role == "outcome"]
    if len(outcomes) != 1:
        raise ValueError(f"the catalog must name exactly one outcome column, found {outcomes}")
    unknown = [r.role for r in rows if r.role not in ("quantitative", "categorical", "outcome")]
    if unknown:
        raise ValueError(f"unknown roles in the catalog: {sorted(set(unknown))}")
    features = tuple(r.feature for r in rows if r.role != "outcome")
    return FeatureRoles(
        key=key,
        label=label,
        outcome=outcomes[0],
        quantitative=tuple(r.feature for r in rows if r.role == "quantitative"),
        categorical=tuple(r.feature for r in rows if r.role == "categorical"),
        features=features,
        markers={r.feature: r.missing_marker for r in rows if r.missing_marker is not None},
        descriptions={r.feature: r.description for r in rows},
    )


def check_roles(df: DataFrame, roles: FeatureRoles) -> None:
    """Fail unless every role column exists in the table."""
    missing = [c for c in ((roles.key,) if roles.keyed else ()) + roles.clinical if c not in df.columns]
    if missing:
        raise ValueError(f"columns named by the roles are absent from the table: {missing}")


def descriptions_frame(spark, roles: FeatureRoles) -> DataFrame:
    """A (feature, description) frame built from the roles."""
    rows = [(f, roles.descriptions.get(f)) for f in roles.features]
    return spark.createDataFrame(rows, "feature string, description string")
