"""Replacing and merging layer tables while others read them, and CSV files of several layouts."""

import os
import tempfile
import threading

import pytest

from ordermart.session import run_tag
from ordermart.sources.raw import read_text_csv
from ordermart.sources.tables import Layer


@pytest.fixture
def layer(spark):
    return Layer("tables_" + run_tag()).create(spark)


def test_readers_always_find_a_whole_table(spark, layer):
    layer.replace(spark.range(0, 50, 1, 4), "t")
    running = spark.read.table(layer.table_name("t"))
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            try:
                seen.append(spark.read.table(layer.table_name("t")).count())
            except Exception as error:
                seen.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for size in (60, 70, 80, 90):
        layer.replace(spark.range(0, size, 1, 4), "t")
    stop.set()
    reader.join()
    assert set(seen) <= {50, 60, 70, 80, 90} and len(seen) > 2
    assert running.count() == 50


def test_columns_may_change_and_a_table_may_be_built_from_itself(spark, layer):
    layer.replace(spark.range(3), "t")
    layer.replace(layer.read(spark, "t").selectExpr("id", "id * 2 AS double"), "t")
    layer.replace(layer.read(spark, "t").where("id > 0"), "t")
    assert sorted(map(tuple, layer.read(spark, "t").collect())) == [(1, 2), (2, 4)]


def test_merge_inserts_replaces_and_keeps(spark, layer):
    columns = "a string, b int, v int"
    layer.replace(spark.createDataFrame([("x", 1, 5), ("x", None, 5), ("y", 1, 5), (None, 9, 5)], columns), "t")
    changes = spark.createDataFrame([("x", 1, 7), ("x", None, 3), ("z", 1, 1), (None, 9, None)], columns)
    for _ in range(2):
        layer.merge(changes, "t", ["a", "b"], "source.v > target.v")
        found = sorted(map(tuple, layer.read(spark, "t").collect()), key=str)
        assert found == sorted([("x", 1, 7), ("x", None, 5), ("y", 1, 5), ("z", 1, 1), (None, 9, 5)], key=str)


def test_each_csv_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv layouts %20 é-")
    # Made-up exports: other column orders, both line endings, breaks and quotes inside values, an empty file.
    files = {
        "a.csv": b'id,name,place\n1,"two\nlines",x\n2,,""\n',
        "b.csv": b'place,id,name\ny,3," ""q"", "\nz,4,\n',
        "c.csv": b'name,"place",id\r\n"CR LF\r\nhere",w,5\r\n"LF\nhere",,6\r\n',
        "d.csv": b"id,name,place\n7,CR\rhere,v\n",
        "e.csv": b"",
    }
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    rows = sorted(map(tuple, read_text_csv(spark, folder, ("id", "name", "place")).collect()))
    assert rows == [
        ("1", "two\nlines", "x"),
        ("2", None, ""),
        ("3", ' "q", ', "y"),
        ("4", None, "z"),
        ("5", "CR LF\r\nhere", "w"),
        ("6", "LF\nhere", None),
        ("7", "CR\rhere", "v"),
    ]
