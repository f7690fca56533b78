"""Stock handed out in turn, and the causes of a change in sales, on small worked examples."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from orderlens.plans.growth import yoy_change_drivers
from orderlens.plans.stock import ALLOT_STOCK_TO_OPEN_ORDERS_SQL, allot_stock_to_open_orders
from orderlens.sources.schemas import SCHEMAS
from tests.oracle import diff, duck, duck_rows, same, spark_rows


def _store(spark, root, **tables):
    """Write rows given as dictionaries; columns left out are NULL."""
    for name, rows in tables.items():
        full = [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def _line(order, product, quantity, price=1.0):
    return dict(order_id=order, product_id=product, quantity=quantity, unit_price=price, discount=0.0)


def test_a_product_spread_over_many_parts_is_handed_out_in_turn(spark, small_dir):
    got = spark_rows(allot_stock_to_open_orders(spark, small_dir, rows_per_part=50))
    want = duck_rows(duck(small_dir), ALLOT_STOCK_TO_OPEN_ORDERS_SQL)
    assert same(got, want), diff(got, want)


def test_stock_goes_to_the_earliest_orders(spark, scratch_dir):
    _store(spark, scratch_dir,
           order_headers=[dict(order_id=1), dict(order_id=2, order_date=date(2024, 1, 2)),
                          dict(order_id=3, order_date=date(2024, 1, 1)),
                          dict(order_id=4, order_date=date(2024, 1, 1), shipped_date=date(2024, 1, 3))],
           order_lines=[_line(1, 7, 5), _line(2, 7, 5), _line(3, 7, 4), _line(3, 8, 1), _line(4, 7, 9),
                        _line(2, 8, 0), _line(3, 99, 2)],
           products=[dict(product_id=7, product_name="a", unit_in_stock=8, discontinued=0),
                     dict(product_id=8, product_name="b", unit_in_stock=-3, discontinued=0)])
    rows = allot_stock_to_open_orders(spark, scratch_dir).collect()
    got = {(r["order_id"], r["product_id"]): (r["allotted"], r["can_ship"]) for r in rows}
    assert got == {(3, 7): (4, False), (3, 8): (0, False), (2, 7): (4, False), (1, 7): (0, False)}


@pytest.mark.parametrize("swap", [False, True])
def test_half_cents_made_of_thirds_and_sixths_round_away_from_zero(spark, scratch_dir, swap):
    # One later unit at the old mean price: 4/3 cents of product 1 and 7/6 of product 2, together
    # 2.5 cents.
    old, new = (2022, 2021) if swap else (2021, 2022)
    _store(spark, scratch_dir,
           customers=[dict(customer_id="AAAAAA ", company_name="a", country="Peru")],
           order_headers=[dict(order_id=1, customer_id="AAAAAA", order_date=date(old, 5, 1)),
                          dict(order_id=2, customer_id="AAAAAA  ", order_date=date(new, 5, 1))],
           order_lines=[_line(1, 1, 2, 0.01), _line(1, 1, 1, 0.02), _line(1, 2, 5, 0.01),
                        _line(1, 2, 1, 0.02), _line(2, 1, 1, 0.05), _line(2, 2, 1, 0.05),
                        _line(2, 3, 1, 2.0), _line(1, 4, 1, 3.0), _line(2, 1, -4, 9.0)])
    row = yoy_change_drivers(spark, scratch_dir, base=old, target=new).first()
    assert list(row) == ["Peru", *map(Decimal, ("3.11", "2.10", "-0.09", "0.08", "2.00", "-3.00"))]
