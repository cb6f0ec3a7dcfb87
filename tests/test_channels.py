"""Curated lines and profit drivers on small made-up orders."""

import datetime as dt
import json

import pytest

from marginkit.plans.channels import curate_order_lines
from marginkit.plans.restatements import profit_change_drivers, profit_correction_by_year
from marginkit.session import fresh_location
from marginkit.sources.tables import Inputs
from tests.helpers import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, PRODUCT_LIST_SCHEMA

MAY, JUNE = dt.datetime(2020, 5, 1), dt.datetime(2020, 6, 1)


def order(row_id, customer, product, profit=1.0, file="a", loaded=MAY):
    return (row_id, "SO-1", "1/5/2020", "2/5/2020", "Express", customer, product, 1, "5", 0.0, profit, file, loaded)


@pytest.fixture(scope="module")
def inputs(spark):
    orders = [
        order(1, "C-1", "P-1"),
        order(1, "C-1", "P-1", file="b", loaded=JUNE),
        order(2, " c-1", "P-1", 2.0),
        order(3, "c-2", "P-1", 4.0),
        order(4, "C-1", "P-9", 8.0),
        order(5, None, None, 16.0),
        order(6, "C-1", "P-1", None),
    ]
    customers = [
        ("C-1", "Old Name", "Peru", "Consumer", MAY, "m", 1),
        ("C-1", "New Name", "Peru", "Consumer", JUNE, "j", 1),
        # Both read like c-2, so neither is sure to be meant.
        ("C-2", "Ann", "Peru", "Consumer", MAY, "m", 2),
        ("C-2 ", "Bob", "Peru", "Consumer", MAY, "m", 3),
    ]
    products = [("P-1", "Paper", "Cards", "x"), ("P-1", "Paper", "Boxes", "y"), (None, "Paper", "Cards", "z")]
    return Inputs(
        spark.createDataFrame(orders, ORDER_RECORDS_SCHEMA),
        spark.createDataFrame(customers, CUSTOMER_SHEET_SCHEMA),
        spark.createDataFrame(products, PRODUCT_LIST_SCHEMA),
    )


def test_every_line_is_curated_once_or_quarantined(spark, inputs):
    document = json.dumps({"Row ID": 7, "Order Date": "3/5/2021", "Customer ID": "C-1", "Product ID": "p-1", "Profit": 32})
    feed = spark.createDataFrame(
        [(1, MAY, document), (2, JUNE, document), (3, MAY, "{broken")], "feed_id long, received_at timestamp, body string"
    )
    done = curate_order_lines(inputs, feed, fresh_location(spark, "curated"))
    lines = {r.row_id: r for r in done.lines.collect()}
    assert done.lines.count() == len(lines) == 4 and set(lines) == {1, 2, 6, 7}
    assert {(r.CustomerID, r.CustomerName, r.ProductID, r.SubCategory) for r in lines.values()} == {
        ("C-1", "New Name", "P-1", "Boxes")
    }
    assert lines[7].channel == "feed"
    assert {r.row_id: r.reason for r in done.quarantine.collect()} == {
        3: "unknown customer",
        4: "unknown product",
        5: "unknown customer and product",
    }
    assert [tuple(r) for r in done.reports["profit_by_year"].select("Year", "Profit").orderBy("position").collect()] == [
        (2021, 32),
        (2020, 3),
    ]


def test_corrections_lead_from_reported_to_corrected_profit(inputs):
    (r,) = profit_correction_by_year(inputs).collect()
    # Line 1 comes twice and meets two customer and two product rows each time.
    assert (r.reported, r.repeated_deliveries, r.repeated_keys, r.unmatched, r.corrected) == (8, 4, 3, 30, 31)


def test_drivers_add_up_to_the_change(spark):
    rows = [
        ("Paper", 2019, "stays", 2, 10.0),
        ("Paper", 2020, "stays", 3, 18.0),
        ("Paper", 2019, "goes", 1, 5.0),
        ("Paper", 2020, "comes", 1, -2.0),
        ("Paper", 2022, "stays", 1, 1.0),
        (None, 2020, "stays", None, 1.0),
    ]
    lines = spark.createDataFrame(
        [(c, dt.date(y, 1, 1), p, q, m) for c, y, p, q, m in rows],
        "Category string, OrderDate date, ProductID string, Quantity int, Profit double",
    )
    (r,) = profit_change_drivers(lines).collect()
    assert r.asDict() == {
        "Category": "Paper", "Year": 2020, "change": 1.0, "volume": 5.0, "unit_profit": 3.0, "gained": -2.0, "lost": -5.0
    }
