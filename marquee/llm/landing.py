"""Intermediate tables of the operators, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import fresh_dir


def land(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new folder below ``spark.checkpoint.dir`` and reads it back.

    Later steps then neither repeat the work nor need the executors that did
    it.  The folder is left for the cluster's own clean-up of that directory,
    since results that are still to be computed read it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
