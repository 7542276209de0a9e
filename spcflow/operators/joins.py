"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(side: DataFrame, max_rows: int) -> DataFrame:
    """``side`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Counting runs a job, so ``side`` should already be materialised (a staged table reads its
    count from Parquet footers). Beyond the bound the join falls back to a shuffled join, where
    adaptive execution can still split skewed partitions.
    """
    if side.isStreaming:
        return side
    return F.broadcast(side) if side.count() <= max_rows else side


SALT_COL = "_salt"


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], salt_source: list[str],
                buckets: int, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with the big side's rows of one key spread over ``buckets`` salts.

    Each big-side row gets salt = hash(``salt_source``) mod ``buckets``, a deterministic
    function of the row's identity, and each small-side row is replicated once per salt; the
    join runs on (keys, salt). A hot key then lands in ``buckets`` partitions (or streaming
    state partitions) instead of one. The small side grows ``buckets``-fold, which is cheap when
    it is an aggregate of the big side.
    """
    if buckets <= 1:
        return big.join(small, keys, how)
    salted_big = big.withColumn(
        SALT_COL, F.pmod(F.xxhash64(*[F.col(c) for c in salt_source]), F.lit(buckets)))
    salted_small = small.withColumn(
        SALT_COL, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_big.join(salted_small, [*keys, SALT_COL], how).drop(SALT_COL)
