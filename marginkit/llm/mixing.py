"""Mix the sources of a corpus to target weights by repeating documents a limited number of times.

Water-filling sets how many words each source gives: all sources fill in
proportion to their weights, one that reaches its most repetitions stops, and
what it can't take goes to the others, again by weight, until nothing is over.
A source's documents are then all taken as often as fits whole, and a seeded
draw of them once more for the fraction that is left.

The draw follows a seeded order of the source's documents up to the wanted
number of words.  That order is cut into blocks by the seeded hash, so a source
with a third of all documents is spread over many tasks.  Documents that hold
a good part of their source would throw its total off; these few are drawn
first, each if it still fits, and the others fill up what they leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.llm.words import WORD_PATTERN
from marginkit.operators.joins import join_dimension
from marginkit.session import fresh_location, storage_root

EPOCHS = 3
#: A document with more than this share of its source's words is drawn first.
BIG = 1 / 64


def fill_level(sources: DataFrame, words: float, epochs: float) -> float:
    """The words per unit of weight at which ``sources`` (size, weight) together give ``words``.

    A source gives at most ``epochs`` times its size.  Each pass is one
    aggregate with one row; the level only rises, and so does the number of
    sources that are full.
    """
    level, full = 0.0, -1
    while True:
        limit = F.col("source_size") * F.lit(float(epochs))
        over = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            F.count(F.when(over, 1)).alias("full"),
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row.full == full or not row.open:
            return level if row.open else float("inf")
        level, full = max(level, (words - row.given) / row.open), row.full


def _ahead(rows: DataFrame, blocks: int) -> DataFrame:
    """Add the words of a source's documents that come before each document in the seeded order."""
    rows = rows.withColumn("block", F.pmod("place", F.lit(blocks)))
    inside = Window.partitionBy("source", "block").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy("source", "block")
        .agg(F.sum("size").alias("words"))
        .select("source", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    counted = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return counted.join(shifts, ["source", "block"]).withColumn("ahead", F.col("before") + F.col("inside"))


def _draw_big(rows: DataFrame) -> DataFrame:
    """Mark the documents to take ``again`` so that their words come near ``share`` in each source.

    In the seeded order a document is drawn if it still fits; at the end the
    smallest other one is added if that comes nearer.  A source has fewer than
    1 / BIG rows here, so they fit in one array.
    """
    docs = F.array_sort(F.collect_list(F.struct("place", "id", "size"))).alias("docs")
    start = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<boolean>").alias("again"))

    def draw(state, doc):
        fits = state["words"] + doc["size"] <= F.col("share")
        words = state["words"] + F.when(fits, doc["size"]).otherwise(F.lit(0))
        return F.struct(words.alias("words"), F.concat(state["again"], F.array(fits)).alias("again"))

    out = F.posexplode(F.arrays_zip("docs", "drawn.again")).alias("at", "doc")
    source = ["source", "source_size", "target", "whole", "share"]
    listed = rows.groupBy(*source).agg(docs).withColumn("drawn", F.aggregate("docs", start, draw))
    each = listed.select(*source, "drawn.words", out).select("*", "doc.docs.*", "doc.again")
    other = F.min(F.when(~F.col("again"), F.struct("size", "at"))).over(Window.partitionBy("source"))
    nearer = (F.col("at") == F.col("other.at")) & (F.col("size") < 2 * (F.col("share") - F.col("words")))
    return each.withColumn("other", other).withColumn("again", F.col("again") | F.coalesce(nearer, F.lit(False)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    words: int | None = None,
    epochs: int = EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_rows: int = 10_000,
) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``weights`` has one row per source, ``source`` and ``weight``; null is a
    source like any other.  A source that it lacks, or gives no positive
    weight, is not taken.  The mix holds ``words`` words, by default as many as
    the documents; if even ``epochs`` repetitions of all sources are too few,
    it is smaller.  ``target`` is the number of words wanted from the document's
    source, ``copies`` how often the mix takes the document, at most ``epochs``
    times, and ``taken`` the words that makes.

    Sizes count runs of anything but ASCII white space; null, empty and blank
    texts have none.  A source's taken words miss its target by at most half a
    document.  The same rows and seed give the same mix, however the rows are
    partitioned.  Repeated rows are drawn one by one.  No rows give no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    storage_root(spark)
    stored = fresh_location(spark, "document-words")
    # A source name that tells null from every text, so that it can be joined on.
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source")
    docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(source_column).alias("source")
    ).select(
        "id",
        named,
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "id").alias("place"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    wanted = weights.select(named, F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    sources = (
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .join(wanted, "source", "left")
        .fillna(0.0, ["weight"])
        .checkpoint()
    )
    total = sources.agg(F.sum("source_size").alias("words"), F.sum("documents").alias("documents")).first()
    level = fill_level(sources.where("weight > 0 and source_size > 0"), (total.words or 0) if words is None else words, epochs)
    limit = F.col("source_size") * F.lit(float(epochs))
    target = F.when(F.col("weight") > 0, F.least(limit, F.col("weight") * F.lit(level))).otherwise(0.0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select(F.col("source").alias("name"), "source_size", target.alias("target")).withColumn("whole", whole)
    rest = F.col("target") - F.col("whole") * F.col("source_size")

    def with_source(part: DataFrame, known: DataFrame) -> DataFrame:
        return join_dimension(part, known, "source", "name").drop("name")

    is_big = F.col("size") > F.col("source_size") * F.lit(BIG)
    of_big = F.sum("size").over(Window.partitionBy("source")) / F.col("source_size")
    big = _draw_big(with_source(rows, sources).where(is_big).withColumn("share", rest * of_big)).checkpoint()
    taken = big.where("again").groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("drawn"))
    left = sources.join(taken, "name", "left").fillna(0, ["drawn"])
    blocks = -(-(total.documents or 0) // block_rows) or 1
    small = _ahead(with_source(rows, left).where(~is_big), blocks)
    small = small.withColumn("again", F.col("ahead") + F.col("size") / 2 < rest - F.col("drawn"))
    copies = (F.col("whole") + F.col("again").cast("int")).cast("int")
    columns = ["id", "size", "source_size", "target", copies.alias("copies")]
    return (
        big.select(*columns)
        .unionByName(small.select(*columns))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .withColumnRenamed("id", id_column)
    )
