"""Stored-table merges: file by file equals all at once, and reruns change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginkit.plans import layers, maintenance
from marginkit.sources.tables import Inputs
from tests.golden import golden_tables
from tests.helpers import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, norm


def _t(day, hour=0):
    return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)


# Made-up monthly customer exports: a changed country, an unchanged repeat,
# a change back, a blank-key row and a null attribute.
SHEET = [
    ("C1", "Ada", "France", "Consumer", _t(1), "jan.xlsx", 2),
    ("C2", "Bo", "Japan", None, _t(1), "jan.xlsx", 3),
    (None, "Nobody", "Chile", "Consumer", _t(1), "jan.xlsx", 4),
    ("C1", "Ada", "Kenya", "Consumer", _t(2), "feb.xlsx", 2),
    ("C2", "Bo", "Japan", None, _t(2), "feb.xlsx", 3),
    ("C1", "Ada", "France", "Consumer", _t(3), "mar.xlsx", 2),
    ("C3", "Cy", None, "Corporate", _t(3), "mar.xlsx", 3),
]
FILES = ["jan.xlsx", "feb.xlsx", "mar.xlsx"]


def _sorted(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_customer_files_one_by_one_equal_all_at_once(spark, tmp_path):
    sheet = spark.createDataFrame(SHEET, CUSTOMER_SHEET_SCHEMA)
    one_by_one = maintenance.customer_table(spark, str(tmp_path / "a"))
    for n in (1, 2, 3):
        so_far = sheet.where(F.col("sheet_file").isin(FILES[:n]))
        stored = maintenance.merge_customer_files(one_by_one, so_far)
        assert _sorted(maintenance.current_customers(stored)) == _sorted(maintenance.current_customers(so_far))
        assert _sorted(maintenance.customer_versions(stored)) == _sorted(maintenance.customer_versions(so_far))
    current = {r["CustomerID"]: r for r in maintenance.current_customers(stored).collect()}
    assert set(current) == {"C1", "C2", "C3"}
    assert current["C1"]["Country"] == "France" and current["C2"]["Segment"] is None
    written = _files(tmp_path)
    maintenance.merge_customer_files(one_by_one, sheet)
    assert _files(tmp_path) == written  # nothing new, nothing written
    again = maintenance.merge_customer_files(one_by_one, sheet, ["feb.xlsx"])
    assert again.count() == len(SHEET)


def test_customer_history_versions(spark):
    sheet = spark.createDataFrame(SHEET, CUSTOMER_SHEET_SCHEMA)
    versions = {(r["CustomerID"], r["valid_from"]): r for r in maintenance.customer_versions(sheet).collect()}
    c1 = sorted((k[1], r["Country"], r["is_current"]) for k, r in versions.items() if k[0] == "C1")
    assert [(c, cur) for _, c, cur in c1] == [("France", False), ("Kenya", False), ("France", True)]
    assert len([k for k in versions if k[0] == "C2"]) == 1


def test_order_dedup_sorts_rows_once_after_the_shuffle(spark):
    records = spark.createDataFrame([], ORDER_RECORDS_SCHEMA)
    plan = maintenance.order_dedup(records)._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("SortAggregate") < plan.index("REPARTITION_BY_COL") and "Aggregate" not in plan[plan.index("REPARTITION_BY_COL") :]


def test_order_dedup_keeps_first_load_and_is_idempotent(spark):
    first = ("a.json", _t(1))
    rows = [
        (1, "O1", "1/1/2020", None, "Standard", "C1", "P1", 1, "5", 0.0, 1.0, "b.json", _t(2)),
        (1, "O1", "1/1/2020", None, "Standard", "C1", "P1", 1, "5", 0.0, 1.0, *first),
        (1, "O1", "1/1/2020", None, "Standard", "C1", "P1", 1, "5", 0.0, 1.0, *first),
        (2, "O1", "1/1/2020", None, "Standard", "C1", "P2", 1, "5", 0.0, float("nan"), "c.json", _t(1)),
    ]
    records = spark.createDataFrame(rows, ORDER_RECORDS_SCHEMA)
    once = maintenance.order_dedup(records)
    assert {(r["row_id"], r["source_file"]) for r in once.collect()} == {(1, "a.json"), (2, "c.json")}
    assert _sorted(maintenance.order_dedup(once)) == _sorted(once)


def test_profit_merged_day_by_day_equals_the_batch_result_after_each_day(spark, tmp_path):
    orders, customers, products = golden_tables(spark)
    day = F.when(F.col("row_id") % 3 == 0, F.lit(_t(1))).when(F.col("row_id") % 3 == 1, F.lit(_t(2)))
    orders = orders.withColumn("loaded_at", day)  # the others have no load time
    table = maintenance.profit_table(spark, str(tmp_path))
    for loaded in (F.col("loaded_at") == F.lit(_t(1)), F.col("loaded_at").isNotNull(), F.lit(True)):
        so_far = orders.where(loaded)
        stored = maintenance.merge_profit_days(table, Inputs(so_far, customers, products))
        expected = layers.profit_aggregate(
            layers.enriched_orders(
                layers.raw_orders(so_far), layers.enriched_customers(customers), layers.enriched_products(products)
            )
        )
        assert _sorted(stored) == _sorted(expected)
    written = _files(tmp_path)
    everything = Inputs(orders, customers, products)
    assert _sorted(maintenance.merge_profit_days(table, everything)) == _sorted(expected)
    assert _files(tmp_path) == written
    assert _sorted(maintenance.merge_profit_days(table, everything, [_t(2).date()])) == _sorted(expected)


def test_rows_that_arrive_later_on_a_merged_day_enter_the_totals(spark, tmp_path):
    orders, customers, products = golden_tables(spark)
    hour = F.when(F.col("row_id") % 3 == 0, F.lit(_t(1))).when(F.col("row_id") % 3 == 1, F.lit(_t(1, 9)))
    # One more day has only a line without a customer, so it adds no totals.
    lone = orders.limit(1).withColumns({"customer_id": F.lit("nobody"), "loaded_at": F.lit(_t(5))})
    orders = orders.withColumn("loaded_at", hour).unionByName(lone)
    table = maintenance.profit_table(spark, str(tmp_path))
    undated = F.col("loaded_at").isNull()
    for loaded in (
        (F.col("loaded_at") == F.lit(_t(1))) | undated & (F.col("row_id") % 2 == 0),
        F.col("loaded_at").isNotNull() | (F.col("row_id") % 2 == 0),
        F.lit(True),
    ):
        inputs = Inputs(orders.where(loaded), customers, products)
        expected = layers.profit_aggregate(
            layers.enriched_orders(
                layers.raw_orders(inputs.order_records),
                layers.enriched_customers(customers),
                layers.enriched_products(products),
            )
        )
        assert _sorted(maintenance.merge_profit_days(table, inputs)) == _sorted(expected)
        written = _files(tmp_path)
        maintenance.merge_profit_days(table, inputs)
        assert _files(tmp_path) == written  # an unchanged day is not written again


def test_a_new_export_changes_the_totals_of_days_merged_before(spark, tmp_path):
    orders, customers, products = golden_tables(spark)
    orders = orders.withColumn("loaded_at", F.lit(_t(1)))
    table = maintenance.profit_table(spark, str(tmp_path))
    before = _sorted(maintenance.merge_profit_days(table, Inputs(orders, customers, products)))
    written = _files(tmp_path)
    # The next export repeats all customers under new names, and one product moves.
    renamed = customers.withColumn("customer_name", F.concat("customer_name", F.lit(" II")))
    customers = customers.unionByName(renamed)
    products = products.withColumn("category", F.lit("Everything"))
    after = _sorted(maintenance.merge_profit_days(table, Inputs(orders, customers, products)))
    expected = layers.profit_aggregate(
        layers.enriched_orders(
            layers.raw_orders(orders), layers.enriched_customers(customers), layers.enriched_products(products)
        )
    )
    assert after == _sorted(expected) != before
    assert _files(tmp_path) == written


def test_a_stopped_run_leaves_the_earliest_months(spark, tmp_path, monkeypatch):
    orders, customers, products = golden_tables(spark)
    orders = orders.withColumn("loaded_at", F.timestamp_seconds(F.col("row_id") % 5 * 86_400 * 40))
    table = maintenance.profit_table(spark, str(tmp_path / "stopped"))
    inputs = Inputs(orders, customers, products)
    replace, written = type(table).replace, []

    def stop_after_two(self, rows):
        if len(written) == 2:
            raise RuntimeError("stopped")
        replace(self, rows)
        written.append(1)

    monkeypatch.setattr(type(table), "replace", stop_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        maintenance.merge_profit_days(table, inputs, months_at_once=1)
    stored = sorted({r.load_month for r in table.rows().collect()})
    every = sorted({r[0] for r in orders.select(F.trunc("loaded_at", "month")).collect()})
    assert len(stored) == 2 and stored == every[:2]
    monkeypatch.setattr(type(table), "replace", replace)
    whole = maintenance.merge_profit_days(maintenance.profit_table(spark, str(tmp_path / "other")), inputs)
    assert _sorted(maintenance.merge_profit_days(table, inputs)) == _sorted(whole)
