"""Stored tables that grow by whole partitions, such as one per load day or export file.

A partition is written once and replaced as a whole when its day or file is
merged again, so a merge costs what it adds and a repeated one changes nothing.
A run stopped half-way leaves some partitions unwritten; the next run finds
them missing and writes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def is_one_of(column: str, keys: list) -> Column:
    """Whether a column holds one of ``keys``, null included."""
    known = F.col(column).isin([k for k in keys if k is not None])
    return F.col(column).isNull() | known if None in keys else known


@dataclass(frozen=True)
class PartitionedTable:
    """Parquet files at ``path`` in one folder per value of ``key``, a column of ``schema``."""

    spark: SparkSession
    path: str
    schema: str
    key: str

    def rows(self) -> DataFrame:
        """Everything stored so far."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def missing(self, rows: DataFrame) -> list:
        """Keys of ``rows`` that have no partition yet: days or files, so a short list."""
        return [row[0] for row in rows.select(self.key).distinct().subtract(self.rows().select(self.key)).collect()]

    def replace(self, rows: DataFrame) -> None:
        """Write the partitions that ``rows`` belong to, and leave all others alone."""
        (
            rows.hint("rebalance", self.key)
            .write.partitionBy(self.key)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self.path)
        )
