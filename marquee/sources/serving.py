"""Key-sorted serving tables that take upserts as small layers, and their cell form.

A serving table holds one row per key.  Publishing writes only the incoming
rows, sorted by key, as a new layer; in a table, the newest layer that holds a
key gives its row.  ``fold`` merges all layers into one from time to time.
A publish first writes complete new folders and then one small log entry for
all its tables, so readers never see a half-written table, nor new and old
tables mixed, and the files being read are never overwritten.  Rows with a
NULL key are written aside as rejects.

Each layer notes the lowest and the highest key of every file, so a lookup by
key or key prefix opens only files that can hold it.

The cell form is the sparse (key, family:column, value) layout of a wide
key-value store: one cell per non-NULL field, text as UTF-8 bytes and
counters as 8-byte big-endian integers.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DecimalType, LongType, StructType

from marquee.functions.columns import chart_key_rank
from marquee.sources.store import create_text, read_if_written

LOG = "_log"
LOG_SCHEMA = ("version int, published_at timestamp, layers array<struct<table string, path string, "
              "key string, format string, columns string, folded array<int>>>")
RANGES_SCHEMA = "file string, first string, last string"
# Marks keys that a layer removes; only in layers that remove any.
REMOVED = "_removed"
LAYERS_PER_FOLD = 30


def one_row_per_key(df: DataFrame, key: str, prefer: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL key; among rows sharing a key the smallest whole
    row is kept (by the ``prefer`` columns, then in column order), by
    aggregation rather than a sort of the whole group."""
    others = [*prefer, *(c for c in df.columns if c != key and c not in prefer)]
    if not others:
        return df.where(F.col(key).isNotNull()).distinct()
    best = (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.struct(*others)).alias("_row")))
    return best.select(*[key if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def _schema(columns: str) -> StructType:
    return StructType.fromJson(json.loads(columns))


def _read_layer(spark: SparkSession, path: str | list[str], fmt: str, columns: str) -> DataFrame:
    # With the schema at hand, no job has to read it from the files.
    return spark.read.format(fmt).schema(_schema(columns)).load(path)


class Published:
    """The tables under one folder as one reading of the log shows them, so that
    tables published together are seen together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # One row for each publish since the log began.
        log = read_if_written(spark, f"{self.root}/{LOG}", LOG_SCHEMA, "json")
        entries = [] if log is None else log.where("version is not null").select(
            "version", "published_at", F.inline("layers")).collect()
        self.last_version = max((e.version for e in entries), default=0)
        self.layers: dict[str, list[Row]] = {}
        for e in sorted(entries, key=lambda e: e.version):
            # A folded layer comes first: what it doesn't hold was published later.
            older = self.layers.get(e.table, [])
            self.layers[e.table] = [*older, e] if e.folded is None else [
                e, *(x for x in older if x.version not in e.folded)]

    def _merged(self, table: str, parts: list[DataFrame]) -> DataFrame:
        """Rows of several layers, oldest first, with the newest row of every key.

        Only the keys of later layers meet the first one, which is by far the largest.
        """
        key = self.layers[table][0].key

        def present(df: DataFrame) -> DataFrame:
            return df.where(~F.coalesce(REMOVED, F.lit(False))).drop(REMOVED) \
                if REMOVED in df.columns else df

        first, *later = parts
        if not later:
            return present(first)
        changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                         [df.withColumn("_layer", F.lit(n)) for n, df in enumerate(later)])
        newest = changes.drop("_layer")
        if len(later) > 1:
            newest = changes.groupBy(key).agg(F.max_by(F.struct(*newest.columns), "_layer")
                                              .alias("_row")).select("_row.*")
        return present(first).join(changes.select(key), key, "left_anti").unionByName(
            present(newest))

    def read(self, table: str) -> DataFrame | None:
        """The whole table, or None when it was never published."""
        layers = self.layers.get(table)
        return None if layers is None else self._merged(
            table, [_read_layer(self.spark, e.path, e.format, e.columns) for e in layers])

    def _files(self, table: str, can_hold: Column) -> DataFrame:
        layers = self.layers.get(table)
        if layers is None:
            raise ValueError(f"serving table {table} has not been published under {self.root}")
        ranges = reduce(DataFrame.unionByName, [
            self.spark.read.schema(RANGES_SCHEMA).parquet(f"{e.path}/_ranges").withColumn(
                "version", F.lit(e.version)) for e in layers])
        files: dict[int, list[str]] = {}
        for r in ranges.where(can_hold).select("version", "file").collect():
            files.setdefault(r.version, []).append(r.file)
        parts = [_read_layer(self.spark, [f"{e.path}/{f}" for f in files[e.version]], e.format,
                             e.columns) for e in layers if e.version in files]
        # Without any file, an empty table of the first layer's columns.
        return self._merged(table, parts or [
            self.spark.createDataFrame([], _schema(layers[0].columns))])

    def rows(self, table: str, keys: Iterable[str]) -> DataFrame:
        """Rows of a few keys, from the files that can hold one of them."""
        keys = sorted(set(keys))
        first, last = F.col("first"), F.col("last")
        held = F.exists(F.lit(keys).cast("array<string>"), lambda k: (first <= k) & (k <= last))
        column = F.col(self.layers[table][0].key) if table in self.layers else None
        files = self._files(table, held)
        return files.where(column == keys[0] if len(keys) == 1 else column.isin(keys))

    def rows_from(self, table: str, prefix: str) -> DataFrame:
        """Rows whose key starts with ``prefix``, from the files that can hold any."""
        can_hold = (F.col("last") >= prefix) & (
            (F.col("first") < prefix) | F.col("first").startswith(prefix))
        return self._files(table, can_hold).where(
            F.col(self.layers[table][0].key).startswith(prefix))


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table published under ``root``, all as of one moment."""
    now = Published(spark, root)
    return {table: now.read(table) for table in now.layers}


def read_serving(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    return Published(spark, root).read(table)


@dataclass
class Publication:
    """Rows for one serving table, its key, and the columns that choose among rows
    with equal keys; ``removed`` holds keys (in a column of the key's name) whose rows go."""
    rows: DataFrame
    key: str
    prefer: tuple[str, ...] = ()
    removed: DataFrame | None = None
    format: str = "parquet"


def _write_layer(rows: DataFrame, key: str, path: str, fmt: str,
                 partitions: int | None) -> dict:
    """Writes rows sorted by key with each file's range of keys; returns the layer's log entry."""
    spread, columns = ((partitions, key) if partitions else (key,)), rows.schema.json()
    rows.repartitionByRange(*spread).sortWithinPartitions(key).write.format(fmt).mode(
        "errorifexists").save(path)
    (_read_layer(rows.sparkSession, path, fmt, columns)
     .groupBy(F.col("_metadata.file_name").alias("file"))
     .agg(F.min(key).alias("first"), F.max(key).alias("last"))
     .coalesce(1).write.parquet(f"{path}/_ranges"))
    return {"path": path, "key": key, "format": fmt, "columns": columns}


def _log_layers(spark: SparkSession, root: str, after: int, layers: list[dict]) -> int:
    """Makes layers visible under the next free version, which is returned."""
    version = after + 1
    stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
    while not create_text(spark, f"{root}/{LOG}/{version:09d}.json", json.dumps(
            {"version": version, "published_at": stamp, "layers": layers})):
        version += 1  # another publish took it meanwhile
    return version


def publish_changes(spark: SparkSession, tables: dict[str, Publication], root: str,
                    replace: bool = True, partitions: int | None = None) -> dict[str, DataFrame]:
    """Upsert rows into several serving tables, which readers then see all at once.

    Incoming rows replace published rows with equal keys; with ``replace=False``
    the published ones stay.  Only the rows that this adds or replaces are
    written, and returned by table.  A publish that changes nothing makes no version.
    """
    root = root.rstrip("/")
    before = Published(spark, root)
    # A publish that stopped before it was logged leaves its folders; the next takes others.
    attempt = uuid.uuid4().hex[:12]
    layers, written = [], {}
    for table, new in tables.items():
        rows = one_row_per_key(new.rows, new.key, new.prefer)
        if not replace and table in before.layers:
            taken = before.read(table).select(new.key).join(
                rows.select(new.key), new.key, "left_semi")
            rows = rows.join(taken, new.key, "left_anti")
        if new.removed is not None:
            gone = new.removed.select(new.key).distinct().withColumn(REMOVED, F.lit(True))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        path = f"{root}/{table}/{attempt}"
        layer = _write_layer(rows, new.key, path, new.format, partitions)
        written[table] = _read_layer(spark, path, new.format, layer["columns"])
        if table not in before.layers or not written[table].isEmpty():
            layers.append({"table": table} | layer)
        (new.rows.where(F.col(new.key).isNull()).withColumn("reason", F.lit("null_key"))
         .write.mode("append").parquet(f"{root}/_rejects/{table}/v={before.last_version + 1}"))
    if layers:
        _log_layers(spark, root, before.last_version, layers)
    return written


def publish_together(spark: SparkSession, tables: dict[str, Publication], root: str,
                     replace: bool = True, partitions: int | None = None) -> dict[str, DataFrame]:
    """``publish_changes``, returning the whole tables as they are afterwards."""
    publish_changes(spark, tables, root, replace, partitions)
    now = Published(spark, root)
    for table in tables:
        if len(now.layers[table]) > LAYERS_PER_FOLD:
            fold(spark, root, table, partitions)
            now = Published(spark, root)
    return {table: now.read(table) for table in tables}


def publish(spark: SparkSession, incoming: DataFrame, root: str, table: str, key: str,
            partitions: int | None = None) -> DataFrame:
    """Upsert ``incoming`` into serving table ``table`` by ``key`` and return the table."""
    return publish_together(spark, {table: Publication(incoming, key)}, root,
                            partitions=partitions)[table]


def fold(spark: SparkSession, root: str, table: str, partitions: int | None = None) -> None:
    """Merge all layers of a table into one, so that reading it costs one scan again.

    What is published meanwhile stays a layer on top of it.
    """
    root = root.rstrip("/")
    now = Published(spark, root)
    layers = now.layers[table]
    path, key, fmt = f"{root}/{table}/{uuid.uuid4().hex[:12]}", layers[0].key, layers[0].format
    layer = _write_layer(now.read(table), key, path, fmt, partitions)
    folded = sorted({v for e in layers for v in [e.version, *(e.folded or [])]})
    _log_layers(spark, root, now.last_version, [{"table": table, "folded": folded} | layer])


def replaced_folders(spark: SparkSession, root: str, before: _dt.datetime) -> DataFrame:
    """(table, path) of layers that were folded before a moment (in UTC), for whoever
    cleans up the store: no reader that started later opens them."""
    log = read_if_written(spark, f"{root.rstrip('/')}/{LOG}", LOG_SCHEMA, "json")
    if log is None:
        return spark.createDataFrame([], "table string, path string")
    layers = log.select("version", "published_at", F.inline("layers"))
    folds = layers.where(F.col("published_at") < F.lit(before.replace(tzinfo=_dt.timezone.utc))
                         ).select("table", F.explode("folded").alias("version")).distinct()
    return layers.join(folds, ["table", "version"], "left_semi").select("table", "path")


# -- cells -----------------------------------------------------------------

def _cell_value(c: Column, dtype: DataType, as_counter: bool) -> Column:
    if as_counter:
        return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))
    return c.cast("string").cast(BinaryType())


def rows_to_cells(df: DataFrame, table: str, key: str, family: str,
                  counters: tuple[str, ...] = ()) -> DataFrame:
    """One (table, key, column, value) cell per non-NULL field of each row
    with a non-NULL key; ``counters`` are 8-byte big-endian integers."""
    fields = [f for f in df.schema.fields if f.name != key]
    stacked = F.array(*[
        F.struct(F.lit(f"{family}:{f.name}").alias("column"),
                 _cell_value(F.col(f.name), f.dataType, f.name in counters).alias("value"))
        for f in fields])
    return (df.where(F.col(key).isNotNull())
            .select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                    F.inline(stacked))
            .where(F.col("value").isNotNull()))


def _decode_cell(value: Column, dtype: DataType, as_counter: bool) -> Column:
    if as_counter:
        return F.conv(F.hex(value), 16, -10).cast(LongType())
    text = value.cast("string")
    if isinstance(dtype, DecimalType):
        return text.try_cast(dtype)
    return text.cast(dtype)


def cells_to_rows(cells: DataFrame, family: str, schema: StructType, key_name: str,
                  counters: tuple[str, ...] = ()) -> DataFrame:
    """Fold cells back into one row per key with ``schema``'s columns (NULL
    where a cell is absent).  Grouping is by the whole key."""
    names = [f.name for f in schema.fields]
    prefix = f"{family}:"
    # A cell outside the family means the input is not one table's cells.
    field = F.when(F.col("column").startswith(prefix),
                   F.substring(F.col("column"), len(prefix) + 1, 1 << 20)).otherwise(
        F.raise_error(F.concat(F.lit(f"cell column without '{prefix}': "), F.col("column"))))
    wide = (cells.withColumn("field", field)
            .groupBy("key").pivot("field", names).agg(F.min("value")))
    return wide.select(F.col("key").alias(key_name), *[
        _decode_cell(F.col(f.name), f.dataType, f.name in counters).alias(f.name)
        for f in schema.fields])


def chart_cells_to_rows(cells: DataFrame, schema: StructType) -> DataFrame:
    """Chart rows rebuilt from 'films:' cells; the rank is read from the key
    (its last seven digits minus 1,000,000), for ranks of 100 and more too."""
    rows = cells_to_rows(cells, "films", schema, "chart_key", counters=("num_votes",))
    return rows.withColumn("rank", chart_key_rank("chart_key"))


# -- lookups ---------------------------------------------------------------

def lookup_key(spark: SparkSession, root: str, table: str, value: str) -> DataFrame:
    """The row of the serving table whose key is ``value``.  The equality reaches the
    scan too, where it skips row groups by their smallest and largest keys."""
    return Published(spark, root).rows(table, [value])


def scan_prefix(spark: SparkSession, root: str, table: str, prefix: str) -> DataFrame:
    """Rows of the serving table whose key starts with ``prefix`` (pushed to the scan
    as a string prefix filter)."""
    return Published(spark, root).rows_from(table, prefix)
