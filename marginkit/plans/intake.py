"""How the languages and quality of received documents shift, source by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.functions.cleaning import month_start, utc_day
from marginkit.plans.key_repair import LOWER, UPPER
from marginkit.sources.tables import read_table

DOCUMENT_INTAKE = "document_intake"


def document_language_drift(intake: DataFrame) -> DataFrame:
    """Documents, share and mean quality per source, month and language, with the change since the month before.

    Rows with one ``document_id`` are copies and count once.  Languages are
    compared in lower case without spaces at their ends; none is null.  The
    month before is the source's latest earlier one with documents, and a
    language found only there has a row with a share of 0.  Documents are counted
    first, so everything after that works on a few rows per source and month.
    """
    lang = F.nullif(F.translate(F.btrim("lang"), UPPER, LOWER), F.lit(""))
    month = month_start(utc_day("received_at"))
    documents = intake.dropDuplicates(["document_id"])
    counts = documents.groupBy("source", month.alias("month"), lang.alias("lang")).agg(
        F.count(F.lit(1)).alias("documents"), F.avg("quality").alias("mean_quality")
    )
    number = F.year("month") * 12 + F.month("month")
    in_source = Window.partitionBy("source").orderBy("number")
    earlier = F.max("month").over(in_source.rangeBetween(Window.unboundedPreceding, -1))
    later = F.min("month").over(in_source.rangeBetween(1, Window.unboundedFollowing))
    every = F.sum("documents").over(Window.partitionBy("source", "month"))
    now = (
        counts.withColumn("number", number)
        .withColumns({"share": F.col("documents") / every, "follows": earlier.isNotNull(), "next_month": later})
        .drop("number")
    )
    before = now.where(F.col("next_month").isNotNull()).select(
        "source",
        F.col("next_month").alias("month"),
        "lang",
        F.col("share").alias("old_share"),
        F.col("mean_quality").alias("old_quality"),
        F.lit(True).alias("follows"),
    )
    both = now.drop("next_month").unionByName(before, allowMissingColumns=True).groupBy("source", "month", "lang")
    values = ["documents", "share", "mean_quality", "old_share", "old_quality", "follows"]
    return both.agg(*[F.max(c).alias(c) for c in values]).select(
        "source",
        "month",
        "lang",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("share", F.lit(0.0)).alias("share"),
        "mean_quality",
        F.when(F.col("follows"), F.coalesce("share", F.lit(0.0)) - F.coalesce("old_share", F.lit(0.0))).alias("share_change"),
        (F.col("mean_quality") - F.col("old_quality")).alias("quality_change"),
    )


def document_language_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return document_language_drift(read_table(spark, base, DOCUMENT_INTAKE))


# Reference SQL (DuckDB).
DOCUMENT_LANGUAGE_DRIFT_SQL = f"""
WITH d AS (
  SELECT DISTINCT document_id, source, nullif(translate(trim(lang, ' '), '{UPPER}', '{LOWER}'), '') AS lang, quality,
         CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM document_intake
), m AS (
  SELECT source, month, count(*) AS total, lag(month) OVER (PARTITION BY source ORDER BY month) AS earlier
  FROM d GROUP BY source, month
), s AS (
  SELECT d.source, d.month, d.lang, count(*) AS documents, count(*) / any_value(m.total) AS share, avg(quality) AS mean_quality
  FROM d JOIN m ON d.source IS NOT DISTINCT FROM m.source AND d.month = m.month GROUP BY ALL
), k AS (
  SELECT source, month, lang FROM s
  UNION
  SELECT m.source, m.month, s.lang FROM m JOIN s ON s.source IS NOT DISTINCT FROM m.source AND s.month = m.earlier
)
SELECT k.source, k.month, k.lang, coalesce(s.documents, 0) AS documents, coalesce(s.share, 0) AS share, s.mean_quality,
       CASE WHEN m.earlier IS NOT NULL THEN coalesce(s.share, 0) - coalesce(p.share, 0) END AS share_change,
       s.mean_quality - p.mean_quality AS quality_change
FROM k JOIN m ON k.source IS NOT DISTINCT FROM m.source AND k.month = m.month
LEFT JOIN s ON k.source IS NOT DISTINCT FROM s.source AND k.month = s.month AND k.lang IS NOT DISTINCT FROM s.lang
LEFT JOIN s p ON k.source IS NOT DISTINCT FROM p.source AND m.earlier = p.month AND k.lang IS NOT DISTINCT FROM p.lang
"""
