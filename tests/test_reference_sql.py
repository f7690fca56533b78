"""Every analysis that states its result as SQL is compared, row for row, with DuckDB.

An analysis ``name`` in a plans module is paired with the module constant
``NAME_SQL``; DuckDB runs that text over the same raw Parquet tables.
"""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import diff, duck, duck_rows, same, spark_rows

MODULES = [f"orderlens.plans.{name}" for name in (
    "products", "countries", "categories", "periods", "staff", "logistics", "customers",
    "quality", "loading", "dump", "hierarchy", "baskets", "earnings", "prices", "refreshing",
    "loyalty", "cube", "stock", "growth")] + ["orderlens.streaming.jobs", "orderlens.streaming.alerts"]


def _pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_small(spark, small_dir, fn, sql):
    got = spark_rows(fn(spark, small_dir))
    want = duck_rows(duck(small_dir), sql)
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    got = spark_rows(fn(spark, odd_dir))
    want = duck_rows(duck(odd_dir), sql)
    assert same(got, want), diff(got, want)
