"""Shared fixtures: one local Spark session, the table folders, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import time
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from pyspark.sql import functions as F

from troupe.plans import feed
from troupe.session import local_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TROUPE_DRIVER_MEMORY", "6g")
    session = local_session(cores="*", app="troupe-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="troupe-test-ckpt-"))
    yield session


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="troupe-test-")


@pytest.fixture(scope="session")
def feed_files(spark):
    """The sf0.01 posts cut into four files by delivery time, written in that order."""
    base = sf_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="troupe-feed-")
    posts = feed.posts(spark, base)
    bounds = posts.select(F.percentile_approx(F.unix_micros("received_at"), [0.25, 0.5, 0.75], 10000)).first()[0]
    edges = [None, *bounds, None]
    chunks = []
    for i in range(4):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= edges[i + 1])
        chunk = f"{root}/chunk{i}"
        posts.where(cond).orderBy("received_at").coalesce(1).write.parquet(chunk)
        chunks.append(chunk)
    return base, chunks


def feed_dir(spark, chunks, upto: int, into: str | None = None) -> str:
    src = into or tempfile.mkdtemp(prefix="troupe-src-")
    for i in range(upto):
        target = f"{src}/part-{i:05d}.parquet"
        if not os.path.exists(target):
            files = [f for f in os.listdir(chunks[i]) if f.endswith(".parquet")]
            with open(os.path.join(chunks[i], files[0]), "rb") as fin, open(target, "wb") as fout:
                fout.write(fin.read())
            # The file source takes files in modification order; stamp them in delivery order.
            os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return src


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the tables of ``base_dir`` registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)), key=repr)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for x in r:
            if hasattr(x, "timestamp") and hasattr(x, "tzinfo"):
                ts = pd.Timestamp(x)
                if ts.tzinfo is None:
                    ts = ts.tz_localize("UTC")
                x = ts
            vals.append(_norm(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_as_sql(df, base_dir: str, sql: str, approx_cols: tuple[int, ...] = ()):
    got = spark_rows(df)
    want = rows_of(duck(base_dir, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
