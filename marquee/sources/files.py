"""Text file formats: catalog dumps (TSV) and staged chart rows (CSV).

Catalog dumps are tab-separated lines with one header line, ``\\N`` for a
missing value and no quoting at all: a leading ``"`` is data, so a quote
never swallows later fields.  They are read as plain lines and split on
tabs, which binds columns by position and keeps every character.  Gzipped
dumps read the same way, one task per file, so the loader repartitions them.

Chart rows are staged as headerless CSV with ``"`` quotes and doubled quotes
inside fields, keeping surrounding spaces, and read back with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.columns import NULL_MARKER

# Header names of the public catalog dumps, in column order.
DUMP_HEADERS = {
    "title_basics": ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"),
    "title_crew": ("tconst", "directors", "writers"),
    "title_ratings": ("tconst", "averageRating", "numVotes"),
    "name_basics": ("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"),
}

# Marks NULL when reading staged CSV; unquoted empty fields read as it,
# while a quoted empty field stays an empty string.  No chart cell holds it.
_CSV_READ_NULL = "\u0001\\N\u0001"
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def read_dump_tsv(spark: SparkSession, path: str, n_columns: int,
                  partitions: int | None = None) -> DataFrame:
    """Raw dump lines split on tabs into string columns ``c0..c{n-1}``.

    The header line comes through as data and is dropped by the typing step
    (by value), as are header lines of concatenated dumps.  Lines end with a
    line feed alone; a carriage return is part of its field.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if partitions:
        # Dealt by line number: without a key, the task that reads a gzipped file
        # would first sort all its lines, and equal lines would share one by value.
        lines = lines.repartition(partitions, F.monotonically_increasing_id())
    # A filter on a field would move a plain split to before the lines are dealt out,
    # and so into the one task that reads; it does not pass a generator.
    split = lines.select(F.explode(F.array(F.split("value", "\t", -1))).alias("fields"))
    return split.select([F.get("fields", F.lit(i)).alias(f"c{i}") for i in range(n_columns)])


def write_dump_tsv(df: DataFrame, path: str, header: tuple[str, ...]) -> None:
    """Write string-valued columns as a dump: header line, tabs, ``\\N`` for
    NULL and no quoting.  Fields must not hold tabs or line breaks, which the
    format cannot carry; a carriage return within a field stays."""
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARKER)) for c in df.columns]
    lines = df.select(F.concat_ws("\t", *fields).alias("value"))
    first = df.sparkSession.createDataFrame([("\t".join(header),)], "value string")
    first.unionByName(lines).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_chart_csv(df: DataFrame, path: str) -> None:
    """Stage chart rows as headerless quoted CSV (no index column)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, header=False)


def read_chart_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read staged chart rows back with a fixed schema.  Quoted fields may span
    lines; each staged file is one task.  Rows end with a line feed alone, so
    carriage returns in a field stay part of it."""
    return (spark.read.options(**CSV_OPTIONS)
            .option("multiLine", True).option("lineSep", "\n").option("nullValue", _CSV_READ_NULL)
            .schema(schema).csv(path))
