"""CSV records that go on over several lines, read in small byte ranges; all rows here are made up."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from strata.plans import loads as L
from strata.sources.multiline_csv import read_multiline_csv, read_multiline_extract
from strata.sources.warehouse import Warehouse

SCHEMA = StructType([StructField("id", LongType()), StructField("a", StringType()),
                     StructField("b", StringType()), StructField("day", DateType())])


@pytest.fixture()
def small_ranges(spark):
    names = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "1"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)


def write(path, rows, end):
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(end.join(["id,a,b,day", *[",".join(map(field, r)) for r in rows]]) + (end if len(rows) % 2 else ""))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_in_any_byte_range(spark, tmp_path, small_ranges, end):
    rnd = random.Random(len(end))
    text = lambda: rnd.choice([None, "", " x ", '"', "\n", "\r\n\r\n", 'a,"b"\n7,', "é😀\n" * rnd.randrange(3), "w\\", "\n" * 9,
                               "long\n" * rnd.choice([1, 1, 1, 900])])
    rows = [(i, text(), text(), None) for i in range(1500)]
    write(tmp_path / "one.csv", rows, end)
    write(tmp_path / "two.csv", rows[:301], end)
    got = read_multiline_csv(spark, str(tmp_path), SCHEMA)
    assert got.rdd.getNumPartitions() > 20
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows + rows[:301]))


def test_csv_module_agrees(spark, tmp_path, small_ranges):
    rows = [[str(i), f"line {i}\nnext, {i}", 'say "hi"', "2024-05-01"] for i in range(500)]
    with open(tmp_path / "x.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["id", "a", "b", "day"], *rows])
    got = sorted(([str(v) for v in r] for r in read_multiline_csv(spark, str(tmp_path / "x.csv"), SCHEMA).collect()), key=lambda r: int(r[0]))
    assert got == rows


@pytest.mark.parametrize("bad", ['x,"a",,\n', '1,"a"\n', '1,"a",,,\n', '1,"a,,\n2,b,,\n'])
def test_bad_files_leave_the_table_as_it_was(spark, tmp_path, bad):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    header, good = "cid,bdate,gen\n", '"a\nb",2020-01-01,"F"\n'
    bad = {'x,"a",,\n': '"a",x,\n', '1,"a"\n': '"a",\n'}.get(bad, bad)
    for name, text in {"good": header + good, "bad": header + good + bad}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    load = lambda name: L.load_bronze(spark, wh, None, paths={"erp_cust_az12": str(tmp_path / f"{name}.csv")}, reader=read_multiline_extract)
    load("good")
    with pytest.raises(Exception):
        load("bad")
    assert [(r.cid, r.gen) for r in wh.read_table("bronze", "erp_cust_az12").collect()] == [("a\nb", "F")]


def test_only_a_header(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("id,a,b,day\n")
    assert read_multiline_csv(spark, str(tmp_path / "empty.csv"), SCHEMA).collect() == []
