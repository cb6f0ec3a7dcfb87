"""Named relations: publish, read, drop and check the layers of a run.

Layers are shared between jobs by name as session views.  ``layer_checks``
turns the existence and row-count checks into one small result table; a layer
that can't be read is reported like a missing one.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_LAYERS = ["raw_orders", "raw_customers", "raw_products"]
LAYERS = RAW_LAYERS + [
    "enriched_customers",
    "enriched_products",
    "enriched_orders",
    "profit_aggregate",
]
REPORTS = [
    "profit_by_year",
    "profit_by_year_category",
    "profit_by_customer",
    "profit_by_customer_year",
]


def view_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the session view ``name`` and confirm it resolves."""
    df.createOrReplaceTempView(name)
    if not view_exists(df.sparkSession, name):
        raise RuntimeError(f"view {name} was not published")
    return df.sparkSession.table(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Scan a published relation by name; fails when it is missing."""
    if not view_exists(spark, name):
        raise LookupError(f"no table or view named {name}")
    return spark.table(name)


def drop_views(spark: SparkSession, names=LAYERS + REPORTS) -> list[str]:
    """Drop the named session views, ignoring absent ones; returns those dropped."""
    return [name for name in names if spark.catalog.dropTempView(name)]


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text over the published views."""
    return spark.sql(text)


def _rows(spark: SparkSession, name: str) -> int | None:
    """How many rows the relation has; None when it is missing or can't be read."""
    if not view_exists(spark, name):
        return None
    try:
        return spark.table(name).count()
    except (PySparkException, Py4JJavaError):
        return None


def layer_checks(spark: SparkSession, names=LAYERS + REPORTS, reports=REPORTS) -> DataFrame:
    """One row per name: present, row_count (null when absent) and passed.

    Layers pass when present, even if empty; reports must also have rows.
    """
    counts = [(name, _rows(spark, name)) for name in names]
    checks = spark.createDataFrame(
        [(name, count is not None, count) for name, count in counts], "name string, present boolean, row_count bigint"
    )
    needs_rows = F.col("name").isin(list(reports))
    return checks.withColumn(
        "passed",
        F.col("present") & (~needs_rows | (F.coalesce(F.col("row_count"), F.lit(0)) > 0)),
    )
