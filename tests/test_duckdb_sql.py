"""Every query with DuckDB SQL beside its code gives the same rows as DuckDB
running that SQL over the same tables."""

from pathlib import Path

import duckdb
import pytest

import cartcast.operators
from cartcast.plans import runs
from tests.helpers import norm

SQL_DIR = Path(cartcast.operators.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in ("actions", "products", "users", "comments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_sql(spark, sf01, duck, name):
    df = getattr(runs, name)(spark, sf01)
    rel = duck.execute((SQL_DIR / f"{name}.sql").read_text())
    expected_cols = [d[0] for d in rel.description]
    expected = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    assert df.columns == expected_cols
    assert len(got) == len(expected)
    assert got == expected
