"""Record files without keys: the prepared table, ids that follow the values, and the quarantine."""

from __future__ import annotations

import random
from dataclasses import replace

from labelscope.operators.prepare import Preparation
from labelscope.plans.record_files import import_records
from labelscope.roles import FeatureRoles

ROLES = FeatureRoles(key="id", label="ill", outcome="grade", quantitative=("age", "vessels"), categorical=("kind",),
                     features=("age", "kind", "vessels"), markers={"vessels": "?"})
# Made-up records for the test, some of them deliberately corrupted.
GOOD = ["63.0,1.0,0.0,0.0", "63.0,1.0, 0 ,0.0", "41.0,2.0,?,3.0", "41.0,2.0,,3.0", "50.0,?,2.0,?", "-0.0,1.0,1.0,1.0",
        "0.0,1.0,1.0,1.0", "70.0,2.0,0.0,0.0"]
BAD = ["63.0,1.0", "63.0,1.0,0.0,0.0,9.0", "old,1.0,0.0,0.0"]
INVALID = ["63.0,1.0,n/a,0.0"]


def _imported(spark, folder, lines, files):
    folder.mkdir()
    for i in range(files):
        (folder / f"{i}.csv").write_text("".join(f"{line}\n" for line in lines[i::files]))
    return import_records(spark, str(folder), ROLES, f"{folder}-out")


def test_rows_ids_and_quarantine(spark, tmp_path):
    found = _imported(spark, tmp_path / "a", GOOD + BAD + INVALID, 1)
    rows = {r.record_id: tuple(r)[1:] for r in found.table(spark, "prepared").collect()}
    # Modes: kind 1.0 and, of the tied values of vessels, the smallest; a missing outcome is filled with 0.
    assert sorted(rows.values()) == [(0, 50.0, 1.0, 2.0), (0, 63.0, 1.0, 0.0), (0, 70.0, 2.0, 0.0), (1, 0.0, 1.0, 1.0),
                                     (1, 41.0, 2.0, 0.0)]
    quarantined = found.table(spark, "quarantine").collect()
    assert sorted((r.column or "", r.value) for r in quarantined) == sorted([("", line) for line in BAD] + [("vessels", "n/a")])
    assert all(r.source_file.endswith("0.csv") for r in quarantined)

    lines = (GOOD + BAD + INVALID) * 3
    random.Random(1).shuffle(lines)
    again = _imported(spark, tmp_path / "b", lines, 4).table(spark, "prepared")
    assert {r.record_id: tuple(r)[1:] for r in again.collect()} == rows and again.count() == len(rows)
    fewer = _imported(spark, tmp_path / "c", GOOD[:1] + GOOD[-1:], 1).table(spark, "prepared")
    assert {r.record_id for r in fewer.collect()} <= rows.keys()


def test_records_are_made_distinct_once(spark):
    """Fill values and the prepared table both come from kept records, which aren't shuffled again."""
    # Made-up records for the test.
    raw = spark.createDataFrame([(63.0, 1.0, "0", 0.0), (63.0, 1.0, " 0 ", 0.0)], "age double, kind double, vessels string, grade double")
    prep = Preparation(raw, replace(ROLES, keyed=False))
    assert prep.prepared.count() == 1 and prep.prepared.inputFiles()
