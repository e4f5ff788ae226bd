"""Sources: JSON Lines catalogs give the same results as Parquet; text scans split lines."""

from __future__ import annotations

from tests.conftest import sf_dir
from troupe.plans import catalog
from troupe.sources.files import scan_json, scan_text
from troupe.sources.tables import FILMS, TABLE_FORMAT_KEY


def test_json_lines_catalogs_match_parquet(spark, tmp_dir):
    base = sf_dir("sf0.01")
    for name in ("films", "series", "performers"):
        spark.read.parquet(f"{base}/{name}.parquet").write.json(f"{tmp_dir}/{name}.json")
    want = catalog.cross_catalog_credits(spark, base)
    spark.conf.set(TABLE_FORMAT_KEY, "json")
    try:
        got = catalog.cross_catalog_credits(spark, tmp_dir)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.unset(TABLE_FORMAT_KEY)
    films = scan_json(spark, f"{tmp_dir}/films.json", FILMS)
    assert films.schema == FILMS and films.count() == spark.read.parquet(f"{base}/films.parquet").count()


def test_text_scan_one_row_per_line(spark, tmp_dir):
    with open(f"{tmp_dir}/a.txt", "w", encoding="utf-8") as f:
        f.write("first line\r\nsecond\n\nlast")
    assert [r.value for r in scan_text(spark, f"{tmp_dir}/a.txt").collect()] == ["first line", "second", "", "last"]


def test_unknown_table_format_is_rejected(spark, tmp_dir):
    import pytest

    from troupe.sources.tables import read_table

    with pytest.raises(ValueError):
        read_table(spark, tmp_dir, "films", fmt="csv")
