"""Writing intermediate and published tables below the shared folder."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.session import fresh_dir


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a new folder below the shared
    folder) and return the written table.

    This cuts the lineage: later plans read the files and do not recompute
    ``df``, and a lost executor loses nothing that was written.
    """
    target = path or fresh_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(target)
    # With the schema at hand, no job has to read it from the files.
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_if_written(spark: SparkSession, path: str, schema: str,
                    fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet.
    Every other fault, such as missing rights, stays an error."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file; False if there is one of that name already."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        out = files.create(target, False)
    except Py4JJavaError as e:
        if e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
