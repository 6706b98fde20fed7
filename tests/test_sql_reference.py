"""Each query with reference SQL gives the same rows as that SQL run in DuckDB
over the same input tables."""

import os
from pathlib import Path

import duckdb
import pytest

from marquee.plans import queries as Q
from marquee.sources.tables import INPUT_TABLES
from tests.conftest import as_bag

SQL_DIR = Path(Q.__file__).parent / "sql"
SQL_QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(base_dir, sql):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall(), [d[0] for d in con.sql(sql).description]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(spark, data_root, scale, name):
    base_dir = os.path.join(data_root, scale)
    if not os.path.isdir(base_dir):
        pytest.skip(f"no {scale} tables")
    expected, columns = duckdb_rows(base_dir, (SQL_DIR / f"{name}.sql").read_text())
    df = getattr(Q, name)(spark, base_dir)
    assert df.columns == columns
    assert as_bag(df.collect()) == as_bag(expected)
