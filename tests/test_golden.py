"""The layered pipeline on a small workload whose every result is known."""

import pytest
from pyspark.sql import functions as F

from marginkit.plans import layers, reports
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def fact(tables):
    orders, customers, products = tables
    return layers.enriched_orders(
        layers.raw_orders(orders), layers.enriched_customers(customers), layers.enriched_products(products)
    )


def test_raw_orders_cleans_prices_and_dates(tables):
    raw = {r["row_id"]: r for r in layers.raw_orders(tables[0]).collect()}
    assert len(raw) == 10
    assert raw[2]["price"] == 20.0 and raw[4]["price"] == 5.0
    assert raw[5]["order_date"] is None and raw[5]["ship_date"] is not None
    assert str(raw[10]["order_date"]) == "2016-02-29"
    assert raw[8]["price"] is None and raw[8]["profit"] is None


def test_enriched_orders_drops_orphans_and_multiplies_repeats(fact):
    assert fact.count() == 8
    order_ids = [r["OrderID"] for r in fact.collect()]
    assert order_ids.count("O2") == 2
    assert not {"O5", "O6", "O8"} & set(order_ids)


def test_profit_is_rounded_per_line_before_summing(fact):
    aggregate = layers.profit_aggregate(fact)
    assert aggregate.count() == 6
    ada_2016 = aggregate.where(
        (F.col("Year") == 2016) & (F.col("CustomerName") == "Ada Stone") & (F.col("Category") == "Furniture")
    ).first()
    assert float(ada_2016["TotalProfit"]) == 11.09


EXPECTED = {
    "profit_by_year": [(2017, 37.32), (2016, 12.10), (None, 5.00)],
    "profit_by_year_category": [
        (2017, "Technology", 40.00),
        (2016, "Furniture", 11.09),
        (None, "Office Supplies", 5.00),
        (2016, "Office Supplies", 1.01),
        (2017, "Furniture", -2.68),
    ],
    "profit_by_customer": [("Bo Reed", 45.00), ("Ada Stone", 9.42), (None, None)],
    "profit_by_customer_year": [
        ("Bo Reed", 2017, 40.00),
        ("Ada Stone", 2016, 12.10),
        ("Bo Reed", None, 5.00),
        ("Ada Stone", 2017, -2.68),
        (None, 2016, None),
    ],
}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_reports_in_defined_order_from_either_layer(fact, name):
    from_aggregate = reports.report(layers.profit_aggregate(fact), name)
    from_lines = reports.report(layers.with_year(fact), name, measure="Profit")
    for result in (from_aggregate, from_lines):
        rows = [tuple(None if v is None else (float(v) if hasattr(v, "is_nan") else v) for v in r) for r in result.collect()]
        assert rows == EXPECTED[name]


def test_every_report_totals_to_the_fact(fact):
    total = fact.agg(F.sum(F.col("Profit").cast("decimal(18,2)"))).first()[0]
    assert float(total) == 54.42
    aggregate = layers.profit_aggregate(fact)
    for name in EXPECTED:
        report_total = reports.report(aggregate, name).agg(F.sum("Profit")).first()[0]
        assert report_total == total


def test_totals_do_not_depend_on_partitioning(spark, tables):
    orders, customers, products = tables
    results = []
    for parts in (1, 16):
        fact = layers.enriched_orders(
            layers.raw_orders(orders.repartition(parts)),
            layers.enriched_customers(customers),
            layers.enriched_products(products),
        )
        results.append(sorted(layers.profit_aggregate(fact).collect(), key=str))
    assert results[0] == results[1]


def test_ties_break_by_group_keys(spark):
    lines = spark.createDataFrame(
        [("b", 1.0), ("a", 1.0), (None, 1.0), ("c", 2.0)], "CustomerName string, Profit double"
    )
    rows = [r["CustomerName"] for r in reports.report(lines, "profit_by_customer", measure="Profit").collect()]
    assert rows == ["c", "a", "b", None]


def test_missing_dimension_column_is_named(tables):
    with pytest.raises(ValueError, match="segment"):
        layers.enriched_customers(tables[1].drop("segment"))


def test_strict_mode_fails_on_unparseable_price(spark, tables):
    orders = tables[0].withColumn("price", F.lit("abc"))
    with pytest.raises(Exception, match="unparseable price"):
        layers.raw_orders(orders, strict=True).collect()
    assert layers.raw_orders(orders).where(F.col("price").isNotNull()).count() == 0


def test_ids_with_leading_zeros_keep_joining(spark, tables):
    orders, customers, products = tables
    orders = orders.withColumn("customer_id", F.when(F.col("customer_id") == "C1", "007").otherwise(F.col("customer_id")))
    customers = customers.withColumn("customer_id", F.when(F.col("customer_id") == "C1", "007").otherwise(F.col("customer_id")))
    fact = layers.enriched_orders(
        layers.raw_orders(orders), layers.enriched_customers(customers), layers.enriched_products(products)
    )
    assert fact.where(F.col("CustomerID") == "007").count() == 2


def test_summed_lines_give_the_same_reports(tables):
    orders, customers, products = tables
    raw = layers.raw_orders(orders)
    dims = layers.enriched_customers(customers), layers.enriched_products(products)
    summed = layers.summarized_lines(layers.id_totals(raw), *dims)
    lines = layers.with_year(layers.enriched_orders(raw, *dims))
    for name in EXPECTED:
        assert reports.report(summed, name, measure="Profit").collect() == reports.report(
            lines, name, measure="Profit"
        ).collect()
    assert summed.agg(F.sum("Lines")).first()[0] == lines.count()


def test_large_dimension_path_gives_the_same_results(spark, data_dir, monkeypatch):
    from marginkit.operators import joins
    from marginkit.sources.tables import read_table

    base = f"{data_dir}/sf0.01"
    expected_fact = sorted(map(tuple, layers.enriched_orders_job(spark, base).collect()), key=str)
    expected_report = reports.profit_by_customer_year_job(spark, base).collect()
    monkeypatch.setattr(joins, "fits_broadcast", lambda *args, **kwargs: False)
    monkeypatch.setattr(layers, "fits_broadcast", lambda *args, **kwargs: False)
    assert joins.hot_keys(layers.raw_orders(read_table(spark, base, "order_records")), "customer_id")["customer_id"]
    assert sorted(map(tuple, layers.enriched_orders_job(spark, base).collect()), key=str) == expected_fact
    assert reports.profit_by_customer_year_job(spark, base).collect() == expected_report
