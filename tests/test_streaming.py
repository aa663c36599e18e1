"""The intake stream survives a restart and equals the batch rule."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labelscope.sources.published import publish, versions
from labelscope.sources.tables import read_table
from labelscope.streaming import intake, upserts
from tests.oracle import assert_same_rows


def _arrivals(spark, small):
    """The exam records, and a folder with them in four arrival files."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, small, "heart_exams")
    # Arrival files in receipt order, derived from the given table.
    sliced = raw.withColumn("_slice", F.ntile(4).over(Window.orderBy("received_at", "exam_id")))
    for k in range(1, 5):
        sliced.filter(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(f"{work}/all/part{k}")
    return raw, work


def test_intake_restart_equals_batch(spark, small):
    raw, work = _arrivals(spark, small)
    os.makedirs(f"{work}/src")
    for k in (1, 2):
        os.rename(f"{work}/all/part{k}", f"{work}/src/part{k}")
    intake.run_intake_stream(spark, f"{work}/src/*", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    for k in (3, 4):
        os.rename(f"{work}/all/part{k}", f"{work}/src/part{k}")
    got = intake.run_intake_stream(spark, f"{work}/src/*", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    want = intake.first_received(raw).select(*got.columns)
    assert_same_rows(got.toPandas(), want.toPandas())
    assert [v.details for v in versions(spark, f"{work}/out")] == [{"batch_id": i} for i in range(4)]


def test_intake_holds_no_exams_in_memory(spark, small):
    """The table is all the state there is: what a batch needs doesn't grow with the exams received before."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    intake.run_intake_stream(spark, f"{small}/heart_exams.parquet*", f"{work}/out", f"{work}/ckpt")
    assert os.path.exists(f"{work}/ckpt/commits") and not os.path.exists(f"{work}/ckpt/state")


@pytest.mark.parametrize("stopped_in", ["up_to", "batch_id"])
def test_restart_while_a_version_is_written(spark, small, monkeypatch, stopped_in):
    """A job that stops while it writes a snapshot or a batch goes on without loss or repetition."""
    raw, work = _arrivals(spark, small)
    job = (f"{work}/all/*", f"{work}/out", f"{work}/ckpt", 1, 2)

    def stopping(session, root, tables, details):
        if stopped_in in details and details[stopped_in] == 1:
            for name, rows in tables.items():
                rows.limit(5).write.parquet(f"{root}/half-written/{name}")
            raise RuntimeError("stopped")
        return publish(session, root, tables, details)

    with monkeypatch.context() as patched:
        patched.setattr(upserts, "publish", stopping)
        with pytest.raises(Exception, match="stopped"):
            intake.run_intake_stream(spark, *job)
    want = intake.first_received(raw).toPandas()
    got = intake.run_intake_stream(spark, *job)
    assert_same_rows(got.select(*want.columns).toPandas(), want)
    assert [v.details.get("up_to") for v in upserts.live_versions(spark, f"{work}/out")] == [3]
    assert got.inputFiles() and all("half-written" not in f for f in got.inputFiles())
