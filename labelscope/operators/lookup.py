"""Joining rows with what is known about their key, whatever share of the rows one key has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1_000  # a key is frequent if one in so many rows has it


def looked_up(rows: DataFrame, values: DataFrame, keys: list[str], n: str) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row per ``keys`` and in ``n`` how many rows share them.

    At most 1,000 keys can each have over a thousandth of the rows.  The values
    of those are broadcast, so no task receives all rows of a frequent key.
    Null is a key like any other.  Both inputs are read more than once.
    """
    least = (values.agg(F.sum(n)).first()[0] or 0) / FREQUENT
    renamed = values.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    frequent = F.broadcast(renamed.where(F.col(n) > least))
    others = rows.join(frequent, same, "left_anti").join(renamed.where(F.col(n) <= least), same)
    return rows.join(frequent, same).unionByName(others).drop(*[f"_key_{k}" for k in keys])
