"""Intermediate tables leave the shared folder once they are released."""

from __future__ import annotations

import os

from orderlens.session import release_tables, stage_table


def test_release_deletes_own_tables_only(spark):
    release_tables(spark)
    table = stage_table(spark.range(10))
    own = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    other = os.path.join(os.path.dirname(own), "other-process")
    spark.range(3).write.parquet(other)
    again = stage_table(table.where("id < 5"))
    assert again.count() == 5
    assert release_tables(spark) == 2 and release_tables(spark) == 0
    assert os.listdir(os.path.dirname(own)).count("other-process") == 1
    assert not os.path.exists(own) and spark.read.parquet(other).count() == 3
