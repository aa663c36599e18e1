"""Published tables appear whole, and earlier versions stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelscope.sources.published import newest, publish, versions


def test_versions_and_a_job_that_stops_halfway(spark, tmp_path):
    root = str(tmp_path / "set")
    assert versions(spark, root) == []
    with pytest.raises(FileNotFoundError):
        newest(spark, root)
    first = publish(spark, root, {"a": spark.range(3), "b": spark.range(1)}, {"cut": 0.5})
    with pytest.raises(Exception, match="stopped"):
        publish(spark, root, {"a": spark.range(9), "b": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))})
    assert newest(spark.newSession(), root) == first and first.details == {"cut": 0.5}
    assert first.table(spark, "a").count() == 3
    second = publish(spark, root, {"a": spark.range(5)})
    assert versions(spark, root) == [first, second]
    assert newest(spark, root).table(spark, "a").count() == 5 and first.table(spark, "a").count() == 3
    with pytest.raises(KeyError):
        second.table(spark, "b")
