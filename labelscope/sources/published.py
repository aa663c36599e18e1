"""Sets of tables that readers see whole or not at all.

A version of a set is first written to a folder of its own.  Then one row in
one new file is added to the list of versions, and from that moment readers
find the version.  A job that stops halfway leaves a folder that no list names,
and nothing that was published before is ever changed or removed.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSIONS = "name string, tables array<string>, details string"


@dataclass(frozen=True)
class Version:
    """One published set: its name (names sort by time), its folder, tables and details."""

    name: str
    folder: str
    tables: tuple[str, ...]
    details: dict = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"version {self.name} has no table {name!r}, only {', '.join(self.tables)}")
        return spark.read.parquet(f"{self.folder}/{name}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], details: dict | None = None) -> Version:
    """Write ``tables`` below ``root`` as its newest version, with ``details`` that JSON can hold."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    version = Version(name, f"{root}/{name}", tuple(tables), details or {})
    for table, rows in tables.items():
        rows.write.parquet(f"{version.folder}/{table}")
    listed = spark.createDataFrame([(name, list(tables), json.dumps(version.details))], VERSIONS)
    listed.coalesce(1).write.mode("append").json(f"{root}/versions")
    return version


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All published versions below ``root``, the newest last; none for a folder without any."""
    try:
        rows = spark.read.schema(VERSIONS).json(f"{root}/versions").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Version(r.name, f"{root}/{r.name}", tuple(r.tables), json.loads(r.details)) for r in sorted(rows)]


def newest(spark: SparkSession, root: str) -> Version:
    """The version published last."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"nothing has been published below {root}")
    return found[-1]
