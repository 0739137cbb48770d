"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped to every executor.
MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else unchanged.

    Unhinted, the join falls back to a shuffle join, which adaptive execution
    may still turn into a broadcast at run time from measured sizes.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def band_join(left: DataFrame, bands: DataFrame, value: str, lo: str = "lo_score",
              hi: str = "hi_score", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join each row to the band with ``lo <= value`` and (``hi`` NULL or ``value < hi``).

    Bands must not overlap.  A small band table is broadcast.  A large one is
    joined on value buckets: each band is expanded into the buckets it covers,
    with the bucket width chosen so that at most about a million bucket rows
    exist, then the exact range test runs after the equi-join.
    """
    v = F.col(value)
    cond_cols = (F.col(f"b.{lo}") <= v) & (F.col(f"b.{hi}").isNull() | (v < F.col(f"b.{hi}")))
    if fits_broadcast(bands, max_rows):
        return left.join(F.broadcast(bands.alias("b")), cond_cols, "left").drop(lo, hi)
    top = left.agg(F.max(v)).first()[0]
    if top is None:
        return left.join(bands.alias("b"), F.lit(False), "left").drop(lo, hi)
    low = bands.agg(F.min(lo)).first()[0] or 0
    width = max(1, (int(top) - int(min(0, low))) // 1_000_000 + 1)
    last = F.least(F.coalesce(F.col(hi) - 1, F.lit(int(top))), F.lit(int(top)))
    expanded = bands.filter(F.col(lo) <= int(top)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor(last / width))))
    keyed = left.withColumn("_bucket", F.floor(v / width))
    joined = keyed.alias("l").join(
        expanded.alias("b"), (F.col("l._bucket") == F.col("b._bucket")) & cond_cols, "left")
    return joined.select("l.*", *[F.col(f"b.{c}") for c in bands.columns if c not in (lo, hi)]).drop("_bucket")


# A key holding more than this share of one side's rows is split across tasks.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 64


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, min_rows: int = 10_000) -> list:
    """Keys holding more than ``share`` of the rows (and at least ``min_rows``).

    At most 1 / share keys can qualify, so the list brought to the driver is
    bounded whatever the data size.
    """
    counts = df.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    limit = max(min_rows, int(total * share))
    return [r[0] for r in counts.filter(F.col("count") > limit).select(key).collect()]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                buckets: int = SALT_BUCKETS, salt_by: list[str] | None = None,
                share: float = HOT_KEY_SHARE, min_rows: int = 10_000) -> DataFrame:
    """Equi-join on ``key`` that splits hot keys of ``big`` over ``buckets`` tasks.

    Rows of a hot key get a deterministic salt from a hash of their other
    columns (stable across task retries); the matching rows of ``small`` are
    copied once per salt.  Cold keys join unchanged.  ``how`` is 'inner' or
    'left' (rows of ``big`` are kept).
    """
    hot = hot_keys(big, key, share, min_rows)
    if not hot:
        return big.join(small, key, how)
    cols = salt_by or [c for c in big.columns if c != key]
    is_hot = F.col(key).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*cols), F.lit(buckets))).otherwise(F.lit(0))
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    b = big.withColumn("_salt", salt.cast("int"))
    s = small.withColumn("_salt", F.explode(spread))
    return b.join(s, [key, "_salt"], how).drop("_salt")
