"""The directory of people, ranks without a global sort, and roster text in several splits."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import assert_same_as_sql, sf_dir
from troupe import cli
from troupe.operators.ranking import ranks_of
from troupe.plans import directory, library
from troupe.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_directory_equals_sql(spark, scale):
    assert_same_as_sql(directory.person_directory(spark, sf_dir(scale)), sf_dir(scale), directory.PERSON_DIRECTORY_SQL)


def test_ranks_of_all_integers(spark):
    draw = random.Random(1)
    values = [draw.choice([draw.randint(-(2**31), 2**31 - 1), draw.randint(-3, 3), 1 << 16]) for _ in range(2000)] + [2**31 - 1, -(2**31)]
    ranked = ranks_of(spark.createDataFrame([(v,) for v in [*values, None]], "n int"), "n")
    assert {r.n: r["rank"] for r in ranked.collect()} == {v: 1 + sum(x > v for x in values) for v in values}


def test_directory_from_roster_text(spark, tmp_dir):
    base = sf_dir("sf0.001")
    read_table(spark, base, "roster_lines").select("value").repartition(3).write.text(f"{tmp_dir}/roster")
    assert cli.main(["person_directory", "--input", base, "--output", tmp_dir, "--roster", f"{tmp_dir}/roster"]) == 0
    written = spark.read.parquet(f"{tmp_dir}/person_directory")
    assert written.exceptAll(directory.person_directory(spark, base)).count() == 0 and written.count() > 0
    assert spark.read.parquet(f"{tmp_dir}/roster_rejects").count() > 0


def test_line_numbers_over_splits(spark, tmp_dir):
    # Made up for the test: all kinds of line ends, a byte order mark, and files cut into many splits.
    folder = f"{tmp_dir}/a folder"
    os.makedirs(folder)
    lines = [f"{'é' * (k % 40)} {k}" if k % 7 else "" for k in range(5_000)]
    files = {
        "B 1+%20.txt": "﻿" + "".join(line + ("\n", "\r\n", "\r")[k % 3] for k, line in enumerate(lines) if line),
        "b2.old.txt": "\n".join(lines) + "\n", "b3": "only one", "b4.txt": "",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    want = {("B 1+%20", k + 1): line for k, line in enumerate(line for line in lines if line)}
    want |= {("b2.old", k + 1): line for k, line in enumerate(lines)} | {("b3", 1): "only one"}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        found = library.import_books(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(found) == len(want) and {(r.book_id, r.line_no): r.value for r in found} == want
