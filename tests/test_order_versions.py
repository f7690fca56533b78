"""Orders stored with several header versions count once; quarantine writes what it splits."""

from __future__ import annotations

import os

from orderlens.plans import  quality


def test_quarantine_writes_both_parts(spark, odd_dir, scratch_dir):
    returned = quality.quarantine_order_lines(spark, odd_dir, scratch_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "clean"))
    bad = spark.read.parquet(os.path.join(scratch_dir, "quarantined"))
    stored = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet"))
    assert returned.count() == bad.count() > 0
    both = clean.unionByName(bad.select(*clean.columns))
    assert both.exceptAll(stored.select(*clean.columns)).isEmpty()
    assert both.count() == stored.count()
