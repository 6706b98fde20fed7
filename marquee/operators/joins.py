"""Join helpers that keep hot and NULL keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of stand-in join keys; no real key (film ids, release ids, film
# keys) starts with a NUL character, so a stand-in never matches.
_NO_MATCH_PREFIX = "\u0000"


def spread_null_key(key: str | Column, *spread_by: str | Column) -> Column:
    """``key`` where it is set; otherwise a stand-in that matches nothing and
    hashes rows with a NULL key over all partitions instead of one.

    The stand-in is a hash of ``spread_by``, so it is deterministic and a
    recomputed task sends each row to the same partition.
    """
    k = F.col(key) if isinstance(key, str) else key
    cols = [F.col(c) if isinstance(c, str) else c for c in spread_by]
    stand_in = F.concat(F.lit(_NO_MATCH_PREFIX), F.xxhash64(*cols).cast("string"))
    return F.coalesce(k.cast("string"), stand_in)


def left_join_on_key(left: DataFrame, *rights: DataFrame, key: str,
                     spread_by: list[str | Column]) -> DataFrame:
    """``left`` LEFT JOIN each of ``rights`` USING (key), with one row per left
    row when these are unique on ``key``.  ``left`` is shuffled by the key once.

    Left rows whose key is NULL cannot match; they get a spread stand-in key
    so that a large NULL group is not one task.  A hot non-NULL key is left
    to adaptive execution, which splits skewed join partitions.
    """
    jk = "_join_key"
    joined = left.withColumn(jk, spread_null_key(key, *spread_by))
    for right in rights:
        joined = joined.join(right.withColumnRenamed(key, jk), jk, "left")
    return joined.drop(jk)
