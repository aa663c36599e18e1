"""Reproducible holdout and cross-validation splits.

Rows have an order by a seeded hash of their key, so membership depends on the
key and the seed, not on row order or partitioning.  Rows that share a key are
told apart by a hash of all their columns.  A split needs only the hashes at which it cuts
that order: counting rows by the first digits of their hash tells where a cut
lies, and a second count of the rows there, by the next digits, where
exactly.  So rows are compared with a few cuts where they are; the table is never
sorted or shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGITS = 3  # hexadecimal digits that each count goes on by
KEY_DIGITS = 15  # the first digits, which depend on the key alone
LENGTH = 31
END = "~"  # comes after all digits


def key_digits(key: str, seed: int) -> Column:
    """The first hexadecimal digits by which rows are ordered, of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))))
    return F.substring(digest, 1, KEY_DIGITS)


def all_digits(columns: list[str]) -> Column:
    """The digits of the key, then 16 of a hash of all ``columns``."""
    return F.concat("_key_hash", F.lower(F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")))


def hash_column(length: int) -> str:
    """The column that has the first ``length`` digits: without need, the other columns of a row aren't read."""
    return "_key_hash" if length <= KEY_DIGITS else "_hash"


def find_cuts(rows: DataFrame, by: list[str], wanted: dict[tuple, list[int]]) -> dict[tuple, list[tuple[str, int]]]:
    """Per group, where its order by the digits in ``_key_hash`` and ``_hash`` has to be cut to leave each wanted number of rows before the cut.

    A cut is a hash, and how many of the rows with exactly that hash still
    come before it: more than none only where equal rows are parted.
    """
    found = {(group, i): [END, 0] for group, sizes in wanted.items() for i in range(len(sizes))}
    open_cuts = {(group, i): ("", 0) for group, i in found}  # digits that are known, rows before them
    for length in range(DIGITS, LENGTH + DIGITS, DIGITS):
        if not open_cuts:
            break
        known = sorted({digits for digits, _ in open_cuts.values()})
        near = rows.where(F.substring(hash_column(length - DIGITS), 1, length - DIGITS).isin(known))
        counts: dict[tuple, list] = {}
        # At most 4,096 counts for each cut.
        for row in near.groupBy(*by, F.substring(hash_column(length), 1, length).alias("_digits")).count().collect():
            counts.setdefault(tuple(row[c] for c in by), []).append((row["_digits"], row["count"]))
        still = {}
        for (group, i), (digits, before) in open_cuts.items():
            for next_digits, n in sorted(c for c in counts.get(group, []) if c[0].startswith(digits)):
                if before + n > wanted[group][i]:
                    found[group, i] = [next_digits, wanted[group][i] - before]
                    if wanted[group][i] > before:
                        still[group, i] = next_digits, before
                    break
                before += n
        open_cuts = still
    return {group: [tuple(found[group, i]) for i in range(len(sizes))] for group, sizes in wanted.items()}


def cut_parts(df: DataFrame, key: str, seed: int, by: list[str], wanted: dict[tuple, list[int]]) -> DataFrame:
    """Add ``_part``: how many of its group's cuts a row lies behind.

    ``wanted`` has the sizes before each cut for every group, a bounded number of them.
    """
    rows = (df.withColumn("_key_hash", key_digits(key, seed)).withColumn("_hash", all_digits(df.columns))
            .withColumn("_equal", F.lit(0)))
    cuts = find_cuts(rows, by, wanted)
    torn = [text for own in cuts.values() for text, rest in own if rest]
    if torn:
        equal = Window.partitionBy(*by, "_hash").orderBy("_hash")
        rows = rows.where(~F.col("_hash").isin(torn)).unionByName(
            rows.where(F.col("_hash").isin(torn)).withColumn("_equal", F.row_number().over(equal)))
    digits = F.col(hash_column(max((len(text) for own in cuts.values() for text, _ in own), default=0)))
    part = F.lit(0)
    for group, own in cuts.items():
        behind = sum((F.when((digits > text) | digits.startswith(text) & (F.col("_equal") > rest)
                             if rest else digits >= text, 1).otherwise(0) for text, rest in own), F.lit(0))
        here = F.lit(True)
        for c, value in zip(by, group):
            here = here & F.col(c).eqNullSafe(F.lit(value))
        part = F.when(here, behind).otherwise(part)
    return rows.withColumn("_part", part).select(*df.columns, "_part")


def group_sizes(df: DataFrame, by: list[str]) -> dict[tuple, int]:
    """Rows per value of ``by``: labels or folds, of which there are few."""
    return {tuple(row[c] for c in by): row["_n"] for row in df.groupBy(*by).agg(F.count("*").alias("_n")).collect()}


def holdout_split(df: DataFrame, key: str, label: str, seed: int, test_fraction: float = 0.2,
                  stratify: bool = False) -> DataFrame:
    """Add ``dataset`` ('train' or 'test'); exactly ceil(test_fraction * n) rows are 'test'.

    With ``stratify`` the test rows of each class differ from test_fraction
    times the class size by less than one, and the total is unchanged.
    """
    by = [label] if stratify else []
    quotas = stratified_quotas(group_sizes(df, by), test_fraction)
    parts = cut_parts(df, key, seed, by, {group: [n] for group, n in quotas.items()})
    return parts.withColumn("dataset", F.when(F.col("_part") == 0, "test").otherwise("train")).drop("_part")


def stratified_quotas(sizes: dict, fraction: float) -> dict:
    """Whole test counts per class: floor or ceil of fraction * size, summing to ceil(fraction * n)."""
    exact = {c: fraction * n for c, n in sizes.items()}
    quotas = {c: math.floor(round(v, 9)) for c, v in exact.items()}
    total = math.ceil(round(fraction * sum(sizes.values()), 9))
    extra = total - sum(quotas.values())
    order = sorted((c for c in exact if exact[c] - quotas[c] > 1e-9),
                   key=lambda c: (-(exact[c] - quotas[c]), str(c)))
    for c in order[:extra]:
        quotas[c] += 1
    return quotas


def stratified_kfold(df: DataFrame, key: str, label: str, seed: int, k: int = 4) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class, fold sizes differ by at most one."""
    sizes = group_sizes(df, [label])
    parts = cut_parts(df, key, seed, [label], {group: [i * n // k for i in range(1, k)] for group, n in sizes.items()})
    return parts.withColumnRenamed("_part", "fold")
