import datetime as dt
import gzip


from pyspark.sql import functions as F

from ledgerline.functions.dates import floor_epoch_millis, parse_short_us_date, reformat_date
from ledgerline.functions.text import (boolean_flag, clean_currency, contains_flag, path_basename, slice_fields,
                                       split_first, unquote)
from ledgerline.jobs import catalog, upkeep
from ledgerline.jobs import requests as rq
from ledgerline.operators.aggregates import (collect_sorted, flag_rate_by_key, global_rate, max_valid_by_key,
                                             mean_of_window_rates, tumbling_rate)
from ledgerline.operators.nested import extract_nested, flatten_structs
from ledgerline.operators.relational import (filter_latest, filter_recent, project_columns, replace_when,
                                             stamp_run)
from ledgerline.sinks.messages import publish_messages
from ledgerline.sources.csv import scan_csv_strict, scan_wrapped_csv
from ledgerline.sources.files import scan_lines_with_filename
from ledgerline.sources.json import json_corrupt_gate, scan_json
from ledgerline.sources.messages import kafka_offsets_options, topic_range


def test_gzip_lists_tagged_with_file_name(spark, tmp_path):
    # made-up member hashes for the test
    for name, lines in {"x.gz": ["a1", "b2"], "y+z.gz": ["c3"]}.items():
        with gzip.open(tmp_path / name, "wt") as f:
            f.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in scan_lines_with_filename(spark, str(tmp_path), "member_hash").collect())
    assert got == [("a1", "x.gz"), ("b2", "x.gz"), ("c3", "y+z.gz")]


def test_static_partition_insert_and_overwrite(spark, tmp_path):
    db = catalog.create_database(spark, "unit_part_db", str(tmp_path / "wh"))
    table = f"{db}.t"
    spark.createDataFrame([(1, "2026-01-01")], "v int, d string").write.partitionBy("d").saveAsTable(table)
    catalog.table_insert_partition(spark.createDataFrame([(2,), (3,)], "v int"), table, {"d": "2026-01-02"})
    catalog.table_overwrite_partitions(spark.createDataFrame([(9, "2026-01-02")], "v int, d string"), table, ["d"])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "2026-01-01"), (9, "2026-01-02")]


def test_projection_filters_and_stamps(spark):
    df = spark.createDataFrame([("1", "a", None), ("x", "b", "2026-01-02"), ("3", "b", "2026-01-02")],
                               "n string, k string, d string")
    out = project_columns(df, ["n", "k", "d"], {"k": "key"}, {"n": "int"})
    assert [r.n for r in out.collect()] == [1, None, 3]
    replaced = replace_when(df, "d", F.col("d").isNull(), "1900-01-01")
    assert [r.d for r in replaced.collect()][0] == "1900-01-01"
    stamped = stamp_run(df, "2027-01-01 10:00:00").first()
    assert stamped.process_ts == stamped.create_ts and stamped.process_date == dt.date(2027, 1, 1)
    assert filter_latest(df, "d").count() == 2
    dated = df.withColumn("day", F.to_date("d"))
    assert filter_recent(dated, F.col("day"), "2026-01-16", 15).count() == 2
    assert filter_recent(dated, F.col("day"), "2026-01-17", 15).count() == 0


def test_text_and_date_functions(spark):
    df = spark.createDataFrame([("$12,345.60", "a/b/c.gz", "x@y", " Yes ", '"q"', "12/30/98", "1700000000123")],
                               "m string, p string, e string, b string, q string, d string, ms string")
    r = df.select(clean_currency("m").alias("m"), path_basename("p").alias("p"), contains_flag("e").alias("e"),
                  boolean_flag("b").alias("b"), unquote("q").alias("q"),
                  parse_short_us_date("d").alias("d50"), parse_short_us_date("d", pivot=99).alias("d99"),
                  floor_epoch_millis(F.col("ms").cast("bigint"), 9).alias("f")).first()
    assert (r.m, r.p, r.e, r.b, r.q) == ("12345.60", "c.gz", "Y", 1, "q")
    assert r.d50 == dt.date(1998, 12, 30) and r.d99 == dt.date(2098, 12, 30)
    assert r.f == 1699999992000
    secs, text = reformat_date(F.lit("2026-03-04 05:06:07"), "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")
    got = spark.range(1).select(secs.alias("s"), text.alias("t")).first()
    assert got.t == "04/03/2026" and got.s == int(dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp())


def test_strict_csv_and_wrapped_csv(spark, tmp_path):
    (tmp_path / "r.csv").write_text("year,max_temp,quality\n1990,12,1\n1991,hot,1\n1992,5\n1993,7,9,\n1994,-3,9999\n")
    kept, dropped = scan_csv_strict(spark, str(tmp_path / "r.csv"), {"year": "int", "max_temp": "int", "quality": "int"})
    assert sorted(tuple(r) for r in kept.collect()) == [(1990, 12, 1), (1994, -3, 9999)]
    assert dropped.count() == 4
    assert max_valid_by_key(kept, "year", "max_temp", "quality", allow=[0, 1]).where("max_value IS NOT NULL").count() == 1
    (tmp_path / "w.csv").write_text('"age;""job"""\n"41;""cook"""\n')
    got = scan_wrapped_csv(spark, str(tmp_path / "w.csv"), {"age": "int", "job": "string"}, header_prefix='"age;')
    assert [tuple(r) for r in got.collect()] == [(41, "cook")]


def test_json_readers(spark, tmp_path):
    # made-up request lines for the test, one truncated
    (tmp_path / "a.jsn").write_text('{"id": 1, "n": {"k": "v"}}\n{"id": 2, "n": {"k"\n{"ID": 3}\n')
    good, bad = json_corrupt_gate(spark, str(tmp_path), "id bigint, n struct<k:string>")
    assert [r.id for r in good.collect()] == [1, None] and bad.count() == 1
    inferred = scan_json(spark, str(tmp_path / "a.jsn"))
    assert {"ID", "id_2"} <= set(inferred.columns)
    flat = flatten_structs(spark.createDataFrame([(1, ("v",))], "id int, n struct<k:string>"))
    assert flat.columns == ["id", "n_k"]
    lifted = extract_nested(spark.createDataFrame([(1, ("v",))], "id int, n struct<k:string>"), {"k": "n.k"})
    assert lifted.first().k == "v"


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", "y"), ("a", "n"), ("b", "y")], "k string, v string")
    rate = global_rate(df, F.col("v") == "y").first()
    assert (rate.rows, rate.hits) == (3, 2)
    assert {r.k: r.vs for r in collect_sorted(df, ["k"], "v", "vs").collect()} == {"a": ["n", "y"], "b": ["y"]}


def test_topic_range_bounds(spark):
    log = spark.createDataFrame([(None, bytearray(b"x\xff"), "t", 0, i, None) for i in range(5)],
                                "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = [(r.offset, r.text) for r in topic_range(log, "t", 0, 1, 3).orderBy("offset").collect()]
    assert got == [(1, "x�"), (2, "x�")]
    opts = kafka_offsets_options("t", 0, 1, 3)
    assert opts["startingOffsets"] == '{"t": {"0": 1}}' and opts["endingOffsets"] == '{"t": {"0": 3}}'


def test_published_messages_are_read_back_by_offset(spark, tmp_path):
    path = str(tmp_path / "log")
    for first in (0, 50):
        publish_messages(spark.range(first, first + 50), "t", F.lit("k"), F.col("id").cast("string"), path=path)
    log = spark.read.parquet(path)
    assert log.select("offset").distinct().count() == 100
    partition = log.first()["partition"]
    ordered = [int(r.text) for r in topic_range(log, "t", partition, 0).orderBy("offset").collect()]
    assert ordered == list(range(100))
    tenth = log.orderBy("offset").collect()[10]["offset"]
    assert topic_range(log, "t", partition, 0, tenth).count() == 10


def test_slice_and_split_first(spark):
    df = spark.createDataFrame([('"ab""c"',), ("k=v=w",), ("x",)], "t string")
    sliced = [r[0] for r in df.select(slice_fields("t", 1, 1)).collect()]
    assert sliced == ['ab""c', "=v=", ""]
    before, after = split_first("t", "=")
    assert [tuple(r) for r in df.select(before, after).collect()] == [('"ab""c"', None), ("k", "v=w"), ("x", None)]


def test_compaction_never_adds_files(spark, tmp_path):
    db = catalog.create_database(spark, "unit_compact_db", str(tmp_path / "wh"))
    one = f"{db}.one_file"
    spark.range(5000).coalesce(1).write.saveAsTable(one)
    assert upkeep.compact(spark, one, 1) == 1
    assert spark.table(one).count() == 5000
    parted = f"{db}.parted"
    (spark.range(3000).withColumn("p", (F.col("id") % 3).cast("int")).repartition(12)
     .write.partitionBy("p").saveAsTable(parted))
    before = len(upkeep.data_files(spark, upkeep.table_location(spark, parted)))
    after = upkeep.compact(spark, parted, 10**9)
    assert after == 3 < before
    assert sorted(r.id for r in spark.table(parted).collect()) == list(range(3000))


def test_compaction_keeps_null_and_escaped_partitions(spark, tmp_path):
    db = catalog.create_database(spark, "unit_escaped_db", str(tmp_path / "wh"))
    rows = [(1, "a:b", dt.date(2026, 1, 1)), (2, None, dt.date(2026, 1, 1)), (3, "it's 5%", None), (4, "c", None)]
    table = f"{db}.odd_values"
    spark.createDataFrame(rows, "v int, k string, d date").write.partitionBy("k", "d").saveAsTable(table)
    assert upkeep.compact(spark, table, 1 << 20) == 4
    assert sorted(tuple(r) for r in spark.table(table).collect()) == rows
    paths = [r[0] for r in spark.table(table).select("_metadata.file_path").collect()]
    assert all("_compacted_" in path for path in paths)
    new_location = upkeep.table_location(spark, table)
    assert sorted(r.v for r in spark.read.parquet(new_location).collect()) == [1, 2, 3, 4]


def test_retention_ignores_the_session_overwrite_mode(spark, tmp_path):
    db = catalog.create_database(spark, "unit_retain_db", str(tmp_path / "wh"))
    rows = [(1, dt.datetime(2026, 1, 1), "old"), (2, dt.datetime(2026, 12, 5), "new")]
    spark.createDataFrame(rows, "v int, ts timestamp, k string").write.partitionBy("k").saveAsTable(f"{db}.events")
    with catalog.session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        assert upkeep.retain(spark, f"{db}.events", "ts", 5, "2026-12-06") == (2, 1)
    assert [r.v for r in spark.table(f"{db}.events").collect()] == [2]


def test_an_empty_rerun_empties_its_partition(spark, tmp_path):
    db = catalog.create_database(spark, "unit_rerun_db", str(tmp_path / "wh"))
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2))], "v int, d date")
    df.write.partitionBy("d").saveAsTable(f"{db}.t")
    day = {"d": "2026-01-02"}
    for rows in (df.where("v = 2"), df.where("v > 2")):
        written = catalog.written_rows(rows, lambda d: catalog.table_replace_partition(d, f"{db}.t", day))
        assert written == rows.count()
    assert [r.v for r in spark.table(f"{db}.t").collect()] == [1]


def test_half_up_and_half_even_rounding(spark):
    r = spark.range(1).select(F.round(F.lit(2.665), 2).alias("up"), F.bround(F.lit(2.665), 2).alias("even"),
                              F.round(F.lit(0.5), 0).alias("up0"), F.bround(F.lit(2.5), 0).alias("even0")).first()
    assert (r.up, r.even, r.up0, r.even0) == (2.67, 2.66, 1.0, 2.0)


def test_rates_windows_and_their_unweighted_mean(spark):
    df = spark.createDataFrame([("k", 0, 1), ("k", 4, 0), ("k", 9, 0), ("k", 10, 1)], "k string, s int, flag int")
    df = df.withColumn("ts", F.timestamp_seconds("s"))
    overall = flag_rate_by_key(df, ["k"], "flag").first()
    assert overall.percent == 50.0
    windows = tumbling_rate(df, ["k"], "ts", "flag", "10 seconds")
    assert sorted(round(r.percent, 2) for r in windows.collect()) == [33.33, 100.0]
    assert round(mean_of_window_rates(windows, ["k"]).first().mean_percent, 2) == 66.67


def test_declared_and_delivered_files_reconcile(spark):
    # made-up declarations and member lines for the test
    audiences = spark.createDataFrame([("r1", "A1", "x.gz"), ("r1", "A2", "y.gz")],
                                      "request_id string, audience_id string, uri string")
    members = spark.createDataFrame([(1, "x.gz", "a"), (2, "x.gz", "b"), (3, "z.gz", "c"), (4, "z.gz", "d"),
                                     (5, "z.gz", "e")], "line_id long, file_name string, member string")
    assert [tuple(r) for r in rq.undeclared_files(members, audiences).collect()] == [("z.gz", 0, 3)]
    summary = {(r.request_id, r.file_name): (r.aud_count, r.file_rows)
               for r in rq.member_summary(members, audiences).collect()}
    assert summary == {("r1", "x.gz"): (2, 2), (None, "z.gz"): (0, 3)}
    missing = [(r.id, r.uri) for r in rq.missing_control_files(audiences, members).collect()]
    assert missing == [("r1", "y.gz")]


def test_retention_is_idempotent_and_expiry_removes_folders(spark, tmp_path):
    db = catalog.create_database(spark, "unit_upkeep_db", str(tmp_path / "wh"))
    rows = [(i, dt.datetime(2026, 12, 1) + dt.timedelta(days=i)) for i in range(-10, 10)] + [(99, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp")
    catalog.table_ctas(df, f"{db}.events")
    first = upkeep.retain(spark, f"{db}.events", "ts", 5, "2026-12-06")
    second = upkeep.retain(spark, f"{db}.events", "ts", 5, "2026-12-06")
    assert first == (21, 10) and second == (10, 10)
    assert min(r.ts for r in spark.table(f"{db}.events").collect()) == dt.datetime(2026, 12, 1)
    parted = df.where("ts IS NOT NULL").withColumn("d", F.to_date("ts"))
    parted.write.partitionBy("d").saveAsTable(f"{db}.daily")
    location = upkeep.table_location(spark, f"{db}.daily")
    dropped = upkeep.expire_partitions(spark, f"{db}.daily", "d", 3, "2026-12-06")
    assert dropped == [f"d=2026-11-{day:02d}" for day in range(21, 31)] + ["d=2026-12-01", "d=2026-12-02"]
    remaining = {p.split("=", 1)[1] for p in upkeep.table_partitions(spark, f"{db}.daily")}
    assert min(remaining) == "2026-12-03" and len(remaining) == 8
    folders = {path.split("/")[-2] for path, _ in upkeep.data_files(spark, location)}
    assert folders == {f"d={day}" for day in remaining}
