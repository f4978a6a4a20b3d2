"""One file per key: names, contents and what each file costs Spark's driver."""

import os
from pathlib import Path

import pytest

from ledgerline.sinks.files import write_file_per_key


def test_names_and_lines_of_files(spark, scratch):
    rows = {"a b, c": "1", "50%=%41": "2", "x+y=z.gz": "3"}
    names = write_file_per_key(spark.createDataFrame(list(rows.items()), "name string, line string"), "name", "line", scratch)
    assert names == sorted(rows)
    assert {n: Path(scratch, n).read_text() for n in names} == {n: f"{line}\n" for n, line in rows.items()}
    with pytest.raises(FileExistsError):
        write_file_per_key(spark.createDataFrame([("a b, c", "4")], "name string, line string"), "name", "line", scratch)
    assert Path(scratch, "a b, c").read_text() == "1\n"


def test_no_rows_make_no_files(spark, scratch):
    assert write_file_per_key(spark.createDataFrame([], "name string, line string"), "name", "line", scratch) == []
    assert [n for n in os.listdir(scratch) if not n.startswith(".")] == []


def test_calls_to_the_jvm_per_file(spark, scratch, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send, calls = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    counts = []
    for files in (10, 210):
        calls.clear()
        assert len(write_file_per_key(spark.range(files), "id", "id", f"{scratch}/{files}")) == files
        counts.append(len(calls))
    assert counts[1] - counts[0] < 200 * 10, counts
