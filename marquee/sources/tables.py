"""Reading the stored input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs this library reads: stored chart pages, the four catalog dumps
# (already split into string columns) and the review topic.
INPUT_TABLES = ("chart_pages", "title_basics", "title_crew", "title_ratings",
                "name_basics", "review_messages")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """A pattern that matches the stored table alone.  A file stream reads a single
    file only through a pattern, while a folder can be named either way."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored input table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
