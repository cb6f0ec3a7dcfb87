"""The four raw inputs of the order-profit workload, stored as Parquet tables.

Tables are read lazily; Catalyst prunes columns and pushes filters into the
Parquet scan, so a job only reads what its plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ORDER_RECORDS = "order_records"
ORDER_FEED = "order_feed"
CUSTOMER_SHEET = "customer_sheet"
PRODUCT_LIST = "product_list"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one run: order lines and both dimensions."""

    order_records: DataFrame
    customer_sheet: DataFrame
    product_list: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Inputs":
        return cls(
            order_records=read_table(spark, base, ORDER_RECORDS),
            customer_sheet=read_table(spark, base, CUSTOMER_SHEET),
            product_list=read_table(spark, base, PRODUCT_LIST),
        )
