"""Inputs that real deliveries hold now and then: odd line ends, quotes, large numbers."""

from pyspark.sql import functions as F

from ledgerline.jobs.requests import is_json_object
from ledgerline.sinks.files import read_named_csv, write_csv_partitioned, write_named_csv
from ledgerline.sources.csv import scan_csv
from ledgerline.sources.messages import utf8


def test_json_objects_stand_alone(spark):
    rows = ['{"id":1}\r', ' {"id":1}\n', '\t{"id":1}', '{"id":1} junk}', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '[1]', None,
            '{"id":1}]', '{"id":1}] junk', '{"id":1}} junk', '{"id":1}, "b":{}']
    found = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "body string").select(is_json_object("body")).collect()]
    assert found == [True, True, True, False, False, False, False, False] + [False] * 4


def test_csv_keeps_quotes_and_spaces(spark, scratch):
    rows = [("1", 'a "b", c'), ("1", " x "), ("1", "cr\rhere")]
    write_csv_partitioned(spark.createDataFrame(rows, "k string, v string"), f"{scratch}/out", ["k"], sep=",")
    written = [r[0] for r in spark.read.text(f"{scratch}/out/k=1", lineSep="\n").collect()]
    assert any(" x " in line for line in written)
    back = spark.read.schema("v string, k string").option("header", True).option("escape", '"').csv(f"{scratch}/out/k=1")
    assert {r.v for r in back.collect()} >= {'a "b", c', " x "}
    report = write_named_csv(spark.createDataFrame(rows[:2], "k string, v string"), f"{scratch}/reports", "r.csv")
    assert {tuple(r) for r in read_named_csv(spark, report, "k string, v string").collect()} == set(rows[:2])
    with open(f"{scratch}/in.csv", "w", newline="") as f:
        f.write('"a ""b"", c",2\nx\ry,3\n')
    assert [tuple(r) for r in scan_csv(spark, f"{scratch}/in.csv", ["a", "b"]).collect()] == [('a "b", c', "2"), ("x\ry", "3")]


def test_invalid_bytes_are_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "value binary")
    assert df.select(utf8("value")).first()[0] == "a�b"
    assert df.select(F.is_valid_utf8(utf8("value"))).first()[0]
