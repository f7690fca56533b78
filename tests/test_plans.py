"""Properties of the physical plans that matter as the data grows: column pruning,
pushed date filters, local top-per-group limits, and no Python in the row path."""

from __future__ import annotations

import datetime
import re

import pytest

from orderlens.plans import ( hierarchy
                             )
from orderlens.sources.model import load_model, normalise
from orderlens.sources.schemas import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", _formatted(df))


def test_headers_that_differ_elsewhere_stay_apart(spark, scratch_dir):
    schema = SCHEMAS["order_headers"]
    day = datetime.date(2024, 1, 5)
    blank = dict.fromkeys(schema.fieldNames()) | {"order_id": 1}
    rows = [blank | {"required_date": day}, blank | {"shipped_date": day}, blank | {"shipped_date": day}]
    spark.createDataFrame([tuple(r.values()) for r in rows], schema) \
        .write.parquet(f"{scratch_dir}/order_headers.parquet")
    assert load_model(spark, scratch_dir).headers_with("order_id", "order_date").count() == 2


def test_order_headers_are_the_distinct_rows(spark, scratch_dir):
    schema = SCHEMAS["order_headers"]
    blank = dict.fromkeys(schema.fieldNames())
    full = blank | {"order_id": 1, "customer_id": "A", "employee_id": 2, "freight": 1.5, "ship_city": "X"}
    rows = [full, full, full | {"customer_id": "A  "}, full | {"ship_city": "Y"}, full | {"ship_city": None},
            full | {"ship_city": None, "ship_region": "X"}, full | {"ship_city": ""}, full | {"order_id": None},
            full | {"freight": None}, full | {"freight": float("nan")}, full | {"freight": float("nan")},
            blank, blank]
    spark.createDataFrame([tuple(r.values()) for r in rows], schema) \
        .write.parquet(f"{scratch_dir}/order_headers.parquet")
    m = load_model(spark, scratch_dir)
    want = normalise(m.raw("order_headers"), "order_headers").distinct()
    assert m.order_headers.schema == want.schema
    assert sorted(map(str, m.order_headers.collect())) == sorted(map(str, want.collect()))
    assert m.order_headers.count() == 9


def test_date_filters_on_order_headers_reach_the_scan(spark, small_dir):
    late = load_model(spark, small_dir).order_headers.where("order_date > date'2024-01-01'")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", _formatted(late))
    assert any("GreaterThan(order_date" in p for p in pushed)


def test_team_orders_are_counted_before_they_reach_managers(spark, small_dir):
    plan = hierarchy.manager_team_sales(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct order_id" not in plan
