"""Joins of the order fact to its dimensions.

A dimension is broadcast only after its rows and bytes have been counted (at
most ``max_rows`` rows and ``max_bytes`` of payload).  Otherwise the join is a
shuffle join: keys holding a large share of a sample of the fact are split
over several salts (their dimension rows are copied once per salt), so no
single task receives a hot key's rows, and adaptive execution handles the
rest.
Inner equi-joins never match null keys, so lines with a missing or unknown id
drop out and a repeated dimension key multiplies its lines.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.session import storage_root

DEFAULT_MAX_BROADCAST_ROWS = 5_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: A stream joins in every micro-batch, and each time the driver collects and sends what is broadcast.
STREAM_MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def _payload_bytes(df: DataFrame):
    sizes = []
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(name)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    return reduce(lambda a, b: a + b, sizes, F.lit(16))


# Checks already made, per DataFrame object and limits.
_CHECKED: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def fits_broadcast(
    dim: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``max_bytes`` of data.

    Every task sends one partial count.  The answer is remembered for the same
    DataFrame object, so choosing a plan and building it check once.
    """
    known = _CHECKED.setdefault(dim, {})
    if (max_rows, max_bytes) not in known:
        known[(max_rows, max_bytes)] = _measure(dim, max_rows, max_bytes)
    return known[(max_rows, max_bytes)]


def _measure(dim: DataFrame, max_rows: int, max_bytes: int) -> bool:
    row = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(_payload_bytes(dim)).alias("bytes")).first()
    return row["rows"] <= max_rows and (row["bytes"] or 0) <= max_bytes


SALT = "_mk_salt"


def hot_keys(fact: DataFrame, *keys: str, share: float = 0.01, fraction: float = 0.001, seed: int = 17) -> dict[str, list]:
    """For each key column, the values holding at least ``share`` of a ``fraction`` sample of its non-null values.

    One pass over the fact serves all columns.  At most 1/share values of a
    column can qualify, so the lists brought back are bounded.
    """
    storage_root(fact.sparkSession)
    values = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k in keys])
    sample = fact.sample(fraction=fraction, seed=seed).select(F.inline(values)).where(F.col("value").isNotNull())
    counts = sample.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = {row["key"]: row["n"] for row in counts.groupBy("key").agg(F.sum("n").alias("n")).collect()}
    hot = F.lit(False)
    for key, total in totals.items():
        hot = hot | ((F.col("key") == key) & (F.col("n") >= F.lit(share * total)))
    found: dict[str, list] = {key: [] for key in keys}
    for row in counts.where(hot).collect():
        found[row["key"]].append(row["value"])
    return found


def salted_join(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot: list, salts: int = 32, how: str = "inner"
) -> DataFrame:
    """Shuffle join that spreads each hot key over ``salts`` tasks.

    A fact row of a hot key takes a salt from a hash of its own values
    (deterministic, so a retried task sends rows where the first attempt did);
    the dimension rows of hot keys are copied once per salt, all other rows
    use salt 0.  Rows without a key match nothing and are spread as well.  Each
    fact row still meets every matching dimension row exactly once.
    """
    is_hot = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    salted_fact = fact.withColumn(
        SALT, F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))).otherwise(0)
    )
    copies = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(SALT, F.explode(copies)).withColumnRenamed(SALT, "_mk_dim_salt")
    condition = (F.col(fact_key) == F.col(dim_key)) & (F.col(SALT) == F.col("_mk_dim_salt"))
    return salted_fact.join(salted_dim, condition, how).drop(SALT, "_mk_dim_salt")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    hot: list | None = None,
) -> DataFrame:
    """Equi-join ``fact.fact_key == dim.dim_key``; the columns keep their own names.

    Broadcast when the dimension is proven small; otherwise a shuffle join,
    salted for the ``hot`` keys of the fact, which are sampled from it unless
    given.  A stream can't be sampled, so it gets the plain shuffle join, and
    already for a dimension of more than ``STREAM_MAX_BROADCAST_BYTES``.
    """
    if fact.isStreaming:
        small = fits_broadcast(dim, max_rows, min(max_bytes, STREAM_MAX_BROADCAST_BYTES))
        return fact.join(dim.hint("broadcast" if small else "merge"), F.col(fact_key) == F.col(dim_key), how)
    if fits_broadcast(dim, max_rows, max_bytes):
        return fact.join(F.broadcast(dim), F.col(fact_key) == F.col(dim_key), how)
    if hot is None:
        hot = hot_keys(fact, fact_key)[fact_key]
    if how == "left" or (hot and how == "inner"):
        return salted_join(fact, dim, fact_key, dim_key, hot, how=how)
    return fact.join(dim, F.col(fact_key) == F.col(dim_key), how)


def join_dimensions(fact: DataFrame, dims: list[tuple[str, DataFrame, str]], how: str = "inner") -> DataFrame:
    """Join several dimensions in turn; each is (fact key, dimension, dimension key).

    Where some can't be broadcast, the hot keys of all of those are sampled from
    the fact as it is before any join, so no join runs twice.
    """
    large = [] if fact.isStreaming else [key for key, dim, _ in dims if not fits_broadcast(dim)]
    hot = hot_keys(fact, *large) if large else {}
    for key, dim, dim_key in dims:
        fact = join_dimension(fact, dim, key, dim_key, how, hot=hot.get(key, []))
    return fact
