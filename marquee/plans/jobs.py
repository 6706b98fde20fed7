"""Whole batch jobs: load the catalog, land the charts, build the views and
publish the serving tables.

Each job writes complete tables with overwrite semantics, so rerunning a job
replaces its earlier output instead of adding to it, and returns a small
DataFrame of row counts read back from what it wrote.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import extract as X
from marquee.operators import views as V
from marquee.operators.pages import pages_to_cut, release_pages, weekend_pages
from marquee.session import fresh_dir, run_together
from marquee.sources.files import (DUMP_HEADERS, read_chart_csv, read_dump_tsv,
                                   write_chart_csv)
from marquee.functions.columns import chart_key
from marquee.sources.serving import Publication, publish_changes, publish_together
from marquee.sources.store import materialize

CATALOG_TABLES = ("name_basics", "title_basics", "title_crew", "title_ratings")
TYPERS = {
    "name_basics": C.typed_name_basics,
    "title_basics": C.typed_title_basics,
    "title_crew": C.typed_title_crew,
    "title_ratings": C.typed_title_ratings,
}
WEEKLY_SCHEMA = ("rank BIGINT, last_week STRING, filmid STRING, title STRING, gross STRING, "
                 "change_lastweek STRING, theaters STRING, thtr_chg STRING, thtr_avg STRING, "
                 "total_gross STRING, weeks SMALLINT, distributor STRING, yr_week STRING")
LIFETIME_SCHEMA = "rank STRING, filmid STRING, title STRING, lifetimegross STRING, year BIGINT"
# Of chart rows that share week and rank, the smallest by these columns is published.
CHART_ROW_ORDER = ("title", "filmid", "thtr_avg", "distributor")
VIEW_NAMES = ("box_office_combined", "film_keys", "ratings", "film_key_rejects")


def _count_of(spark: SparkSession, path: str, label_col: str, label: str) -> DataFrame:
    return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(label).alias(label_col), "rows"))


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Rows of all DataFrames, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


# -- catalog ---------------------------------------------------------------

def load_catalog(spark: SparkSession, raw: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Type the four catalog dumps and (re)write them as tables under
    ``target_dir``; returns (table, rows) of the written tables."""
    for name in CATALOG_TABLES:
        TYPERS[name](raw[name]).write.mode("overwrite").parquet(f"{target_dir}/{name}")
    return union_all([_count_of(spark, f"{target_dir}/{n}", "table", n) for n in CATALOG_TABLES])


def read_dumps(spark: SparkSession, dump_paths: dict[str, str],
               partitions: int | None = None) -> dict[str, DataFrame]:
    """The four dumps from tab-separated (optionally gzipped) files."""
    return {name: read_dump_tsv(spark, path, len(DUMP_HEADERS[name]), partitions)
            for name, path in dump_paths.items()}


def load_dumps(spark: SparkSession, dump_paths: dict[str, str], target_dir: str,
               partitions: int | None = None) -> DataFrame:
    """Load (gzipped) dump files as named, typed tables and report their columns.

    A gzip file is read by one task, so its lines are spread over
    ``partitions`` before they are typed, and the files are read at the same
    time.  Each load writes a new folder below ``target_dir`` and then points
    the table's name at it, so loading again replaces the rows.  Returns
    (table, column, pos, type, rows, filled).
    """
    raw = read_dumps(spark, dump_paths, partitions or spark.sparkContext.defaultParallelism)
    load = uuid.uuid4().hex[:12]
    paths = {name: f"{target_dir}/{name}/{load}" for name in raw}
    run_together(spark, lambda name: TYPERS[name](raw[name]).write.parquet(paths[name]), paths)
    register_tables(spark, paths)
    return union_all([_column_report(spark.table(name), name) for name in paths])


def _column_report(table: DataFrame, name: str) -> DataFrame:
    counts = table.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count(F.col(f.name)).alias(f"_{f.name}") for f in table.schema])
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i).alias("pos"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col("rows"),
                 F.col(f"_{f.name}").alias("filled"))
        for i, f in enumerate(table.schema, 1)])
    return counts.select(F.lit(name).alias("table"), F.inline(columns))


def read_catalog(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{target_dir}/{n}") for n in CATALOG_TABLES}


# -- charts ----------------------------------------------------------------

def extract_weekend_chart(pages: DataFrame, target_dir: str,
                          top_n: int | None = X.WEEKEND_TOP_N) -> DataFrame:
    """Parse the weekend pages once into staged rows, write the unreadable rows
    as rejects, and return the readable rows as the weekly chart."""
    pages = pages_to_cut(pages)
    rows = materialize(X.weekend_rows(pages, top_n), "weekend-rows",
                       f"{target_dir}/staging/weekend_rows")
    X.weekend_row_rejects(rows).write.mode("overwrite").parquet(
        f"{target_dir}/rejects/weekend")
    return X.chart_columns(X.resolve_weekend_rows(rows, X.release_film_ids(pages)))


def extract_lifetime_chart(pages: DataFrame, target_dir: str) -> DataFrame:
    """Parse the lifetime pages once, write rows without four cells as rejects,
    and return the readable rows as the lifetime chart."""
    rows = X.lifetime_rows(pages_to_cut(pages))
    X.lifetime_row_rejects(rows).write.mode("overwrite").parquet(
        f"{target_dir}/rejects/lifetime")
    return X.lifetime_chart(rows)


def land_charts(spark: SparkSession, pages: DataFrame, target_dir: str,
                table_format: str = "parquet") -> DataFrame:
    """Extract both charts from stored pages, stage them as headerless CSV and
    (re)write typed tables ``weekly_box_office`` and ``lifetime_box_office``
    (Parquet, or ORC with ``table_format="orc"``); returns (table, rows, rejects)."""
    charts = {
        "weekly_box_office": (extract_weekend_chart(pages, target_dir), WEEKLY_SCHEMA, "weekend"),
        "lifetime_box_office": (extract_lifetime_chart(pages, target_dir), LIFETIME_SCHEMA,
                                "lifetime"),
    }
    out = []
    for table, (chart, schema, source) in charts.items():
        staged = f"{target_dir}/staging/{table}_csv"
        write_chart_csv(chart, staged)
        read_chart_csv(spark, staged, schema).write.mode("overwrite").format(table_format).save(
            f"{target_dir}/{table}")
        rejects = spark.read.parquet(f"{target_dir}/rejects/{source}").agg(F.count(F.lit(1)))
        rows = (spark.read.format(table_format).load(f"{target_dir}/{table}")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows"))
        out.append(rows.withColumn("rejects", rejects.scalar()))
    return union_all(out)


def read_charts(spark: SparkSession, target_dir: str,
                table_format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    return (spark.read.format(table_format).load(f"{target_dir}/weekly_box_office"),
            spark.read.format(table_format).load(f"{target_dir}/lifetime_box_office"))


def register_tables(spark: SparkSession, tables: dict[str, str],
                    table_format: str = "parquet") -> None:
    """Declare each written folder as a catalog table, so loads can be repeated and
    queried by name.  A table declared before is pointed at the new folder, so
    that it is there for readers all the time."""
    for name, path in tables.items():
        columns = spark.read.format(table_format).load(path).schema
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=path, source=table_format)
            continue
        # A table that owns its files is not ours.
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"table {name} exists and was not declared by this job")
        about = {r.col_name: r.data_type for r in spark.sql(
            f"DESCRIBE TABLE EXTENDED `{name}`").collect()}
        if spark.table(name).schema == columns and about.get("Provider") == table_format:
            location = path.replace("'", r"\'")
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:  # other columns or another format need a new declaration
            spark.sql(f"DROP TABLE `{name}`")
            spark.catalog.createTable(name, path=path, source=table_format)


# -- views -----------------------------------------------------------------

def build_views(spark: SparkSession, weekly: DataFrame, lifetime: DataFrame,
                catalog: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """(Re)write the three batch views and the film key rejects under
    ``target_dir``; returns (view, rows)."""
    titles, ratings = catalog["title_basics"], catalog["title_ratings"]
    rated = C.rated_titles(titles, ratings)
    ids = V.charted_film_ids(weekly)
    details = C.title_details(
        rated.join(ids, "filmid", "left_semi"),
        C.crew_names(catalog["title_crew"].join(ids, "filmid", "left_semi"),
                     catalog["name_basics"]))
    enriched = V.enriched_weekly_chart(weekly, lifetime, details)
    enriched.write.mode("overwrite").parquet(f"{target_dir}/box_office_combined")

    keyed = materialize(V.keyed_openings(V.opening_weeks(weekly), rated), "keyed-openings",
                        f"{target_dir}/staging/keyed_openings")
    winners = V.key_winners(keyed)
    V.film_keys(winners).write.mode("overwrite").parquet(f"{target_dir}/film_keys")
    V.rating_seed(winners, rated).write.mode("overwrite").parquet(f"{target_dir}/ratings")
    V.film_key_rejects(keyed, winners).write.mode("overwrite").parquet(
        f"{target_dir}/film_key_rejects")
    return union_all([_count_of(spark, f"{target_dir}/{v}", "view", v) for v in VIEW_NAMES])


def read_views(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    return {v: spark.read.parquet(f"{target_dir}/{v}") for v in VIEW_NAMES}


def batch_build(spark: SparkSession, base_dir_tables: dict[str, DataFrame],
                target_dir: str) -> dict[str, DataFrame]:
    """Ingest and build: land charts and catalog, then build the views; returns
    the written views."""
    load_catalog(spark, base_dir_tables, f"{target_dir}/catalog")
    land_charts(spark, base_dir_tables["chart_pages"], f"{target_dir}/charts")
    weekly, lifetime = read_charts(spark, f"{target_dir}/charts")
    build_views(spark, weekly, lifetime, read_catalog(spark, f"{target_dir}/catalog"),
                f"{target_dir}/views")
    return read_views(spark, f"{target_dir}/views")


# -- serving ---------------------------------------------------------------

def _view_publications(views: dict[str, DataFrame]) -> dict[str, Publication]:
    chart = views["box_office_combined"].withColumn(
        "chart_key", chart_key("yr_week", "rank")).select("chart_key", *V.ENRICHED_COLUMNS)
    return {
        "chart": Publication(chart, "chart_key", CHART_ROW_ORDER),
        "film_keys": Publication(views["film_keys"], "film_key"),
        "ratings": Publication(views["ratings"], "film_key"),
    }


def publish_views(spark: SparkSession, views: dict[str, DataFrame],
                  root: str) -> dict[str, DataFrame]:
    """Publish (upsert) the three views as serving tables under ``root``, all at once."""
    return publish_together(spark, _view_publications(views), root)


def add_weekend(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                week: str) -> DataFrame:
    """Add the chart of one newly stored weekend to the published serving tables.

    Only that week's page and the releases it links are read as charts, and only
    new keys are written.  Keys published before keep their rows: a film that
    charted earlier keeps its opening week.  Returns the added keys as (table,
    key); adding a week again adds none.
    """
    pages = pages_to_cut(tables["chart_pages"])
    work = fresh_dir(spark, "new-weekend")
    rows = materialize(X.weekend_rows(weekend_pages(pages).where(F.col("yr_week") == week)),
                       "weekend-rows", f"{work}/rows")
    releases = release_pages(pages).join(rows.select("release_id"), "release_id", "left_semi")
    chart = materialize(X.chart_columns(X.resolve_weekend_rows(rows, X.release_film_ids(releases))),
                        "weekend-chart", f"{work}/chart")
    catalog = {n: TYPERS[n](tables[n]) for n in CATALOG_TABLES}
    build_views(spark, chart, X.lifetime_chart(X.lifetime_rows(pages)), catalog, f"{work}/views")
    new = _view_publications(read_views(spark, f"{work}/views"))
    added = publish_changes(spark, new, root, replace=False)
    return union_all([rows.select(F.lit(table).alias("table"), F.col(new[table].key).alias("key"))
                      for table, rows in added.items()])
