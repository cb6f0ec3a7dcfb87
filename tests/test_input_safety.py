"""Inputs that once were lost, mixed up or accepted in silence."""

import datetime as dt
import os

import pytest
from marginkit.plans import breakdowns, views
from tests.helpers import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, PRODUCT_LIST_SCHEMA

LINES = (
    "OrderDate date, Category string, SubCategory string, Segment string, ShipMode string, Quantity int, "
    "Price double, Profit double, OrderID string, ProductID string"
)


def tables(spark, price):
    day = dt.datetime(2021, 1, 2)
    orders = [(1, "o", "1/1/2021", "2/1/2021", "Express", "c", "p", 1, price, 0.0, 2.5, "f", day)]
    return (
        spark.createDataFrame(orders, ORDER_RECORDS_SCHEMA),
        spark.createDataFrame([("c", "Ann", "NO", "Consumer", day, "s", 2)], CUSTOMER_SHEET_SCHEMA),
        spark.createDataFrame([("p", "Toys", "Cars", "Car")], PRODUCT_LIST_SCHEMA),
    )


def test_an_unreadable_layer_gets_a_status_row(spark, tmp_path):
    views.publish(spark.range(3), "readable_layer")
    spark.range(9).coalesce(1).write.parquet(f"{tmp_path}/layer")
    views.publish(spark.read.parquet(f"{tmp_path}/layer"), "broken_layer")
    for file in (tmp_path / "layer").glob("*.parquet"):
        file.write_bytes(b"deliberately damaged for this test")
    names = ["readable_layer", "broken_layer", "missing_layer"]
    found = {r.name: (r.present, r.row_count, r.passed) for r in views.layer_checks(spark, names, reports=[]).collect()}
    assert found == {"readable_layer": (True, 3, True), "broken_layer": (False, None, False), "missing_layer": (False, None, False)}


def test_totals_of_no_lines_and_of_huge_prices(spark):
    none = spark.createDataFrame([], LINES)
    assert [tuple(r) for r in breakdowns.profit_rollup_year_category(none).collect()] == [("total", None, None, None)]
    assert [tuple(r) for r in breakdowns.profit_cube_segment_ship_mode(none).collect()] == [("total", None, None, 0, None)]
    day = dt.date(2021, 1, 1)
    rows = [(day, "Toys", "Cars", "C", "Express", 1, p, 1.0, "o", "p") for p in (1e30, 0.1, 0.2)]
    rows += [(day, "Games", "Cars", "C", "Express", 1, p, 1.0, "o", "p") for p in (0.1, 0.2, None)]
    found = {r.Category: r.sales for r in breakdowns.sales_margin_by_category(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {"Toys": 1e30, "Games": 0.3}
