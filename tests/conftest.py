"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from membermart.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="membermart-test-")
    session = local_session("membermart-tests", cores=4, shuffle_partitions=4, checkpoint_dir=ckpt)
    yield session
    session.stop()


def normalize(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        return Decimal(str(v)).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def rows_of(records) -> list:
    out = [tuple(normalize(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder: str, sql: str, tables) -> tuple[list, list]:
    """Run SQL in DuckDB over Parquet tables of a folder registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, rows_of(res.fetchall())


def spark_rows(df) -> tuple[list, list]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


FEED_TABLES = ("member_feed", "regtype_feed", "payment_feed", "vip_level_feed", "ad_feed",
               "website_feed", "wxtype_feed", "pay_history", "feed_lines", "filter_params")
