"""A small order workload with every kind of odd row, built by the tests.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tests.helpers import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, PRODUCT_LIST_SCHEMA

LOADED = dt.datetime(2017, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
EXPORTED = dt.datetime(2017, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# C1 and C3 share a name, C4 has no name, C5 has no orders.
CUSTOMERS = [
    ("C1", "Ada Stone", "France", "Consumer", EXPORTED, "c.xlsx", 2),
    ("C2", "Bo Reed", "Japan", "Corporate", EXPORTED, "c.xlsx", 3),
    ("C3", "Ada Stone", "Kenya", "Consumer", EXPORTED, "c.xlsx", 4),
    ("C4", None, "Peru", "Home Office", EXPORTED, "c.xlsx", 5),
    ("C5", "Cy Vale", "Chile", "Corporate", EXPORTED, "c.xlsx", 6),
]

# P2 is repeated, P4 has no orders.
PRODUCTS = [
    ("P1", "Furniture", "Chairs", "Oak chair"),
    ("P2", "Technology", "Phones", 'Phone 8" x 11", blue'),
    ("P2", "Technology", "Phones", 'Phone 8" x 11", blue'),
    ("P3", "Office Supplies", "Paper", None),
    ("P4", "Furniture", "Tables", "Desk"),
]

# Row 5 has an impossible date, rows 6, 7 and 9 have unknown or missing keys,
# row 8 has no profit, row 10 is on a leap day; profits sit on half cents.
ORDERS = [
    (1, "O1", "21/8/2016", "25/8/2016", "Standard", "C1", "P1", 2, "100.5", 0.0, 10.075),
    (2, "O1", "21/8/2016", "25/8/2016", "Standard", "C1", "P3", 1, "20%", 0.1, 1.005),
    (3, "O2", "01/02/2017", "03/02/2017", "Express", "C2", "P2", 1, "300", 0.0, 20.0),
    (4, "O3", "1/2/2017", "5/2/2017", "Standard", "C3", "P1", 3, "5%%", 0.2, -2.675),
    (5, "O4", "31/02/2017", "4/3/2017", "Standard", "C2", "P3", 1, "8", 0.0, 5.0),
    (6, "O5", "9/6/2017", "12/6/2017", "Express", "C9", "P1", 1, "50", 0.0, 99.0),
    (7, "O6", "9/6/2017", "12/6/2017", "Express", "C1", "P9", 1, "50", 0.0, 77.0),
    (8, "O7", "31/12/2016", "2/1/2017", "Standard", "C4", "P3", 1, None, 0.0, None),
    (9, "O8", "9/6/2017", "12/6/2017", "Standard", None, "P1", 1, "50", 0.0, 55.0),
    (10, "O9", "29/2/2016", "1/3/2016", "Standard", "C3", "P1", 1, "12", 0.0, 1.005),
]


def golden_tables(spark, orders=ORDERS):
    order_records = spark.createDataFrame(
        [(*row, "orders/a.json", LOADED) for row in orders], ORDER_RECORDS_SCHEMA
    )
    return (
        order_records,
        spark.createDataFrame(CUSTOMERS, CUSTOMER_SHEET_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCT_LIST_SCHEMA),
    )
