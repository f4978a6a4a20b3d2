"""Reading and adding to single partitions of catalog tables."""

import glob

from pyspark.sql import functions as F

from ledgerline.jobs import catalog
from ledgerline.plans import landed_files
from ledgerline.sources.json import scan_json_typed


def test_only_the_wanted_partition_is_read(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pruned LOCATION '{tmp_path}/wh'")
    (tmp_path / "in").mkdir()
    for day, line in (("2026-12-30", '1,C1,2,3,4.5\n2,,2,3,4.5\n'), ("2026-12-31", '3,C2,"",x,1e1\n')):
        (tmp_path / "in" / "typed_sales_1.csv").write_text(line)
        landed_files.load_daily_sales(spark, str(tmp_path / "in"), "pruned.sales", day)
    for path in glob.glob(f"{tmp_path}/wh/sales/txn_dt=*/part-*"):
        if "12-31" not in path:  # reading any other day now fails
            with open(path, "wb") as damaged:
                damaged.write(b"no Parquet")
    assert len(glob.glob(f"{tmp_path}/wh/sales/txn_dt=*")) == 3
    expected = [(3, "C2", None, None, 10.0, "2026-12-31")]
    spark.catalog.refreshTable("pruned.sales")
    assert [tuple(r) for r in spark.table("pruned.sales").where("txn_dt = '2026-12-31'").collect()] == expected
    days = spark.createDataFrame([("2026-12-30", "closed"), ("2026-12-31", "open")], "txn_dt string, state string")
    days.write.parquet(f"{tmp_path}/days")
    open_days = spark.read.parquet(f"{tmp_path}/days").where(F.col("state") == "open").select("txn_dt")
    assert [tuple(r)[1:] + (r.txn_dt,) for r in catalog.scan_partitions(spark, "pruned.sales", open_days).select(
        "txn_dt", "txn_id", "cust_id", "prod_id", "qty", "amount").collect()] == expected


def test_declared_json_fields_that_do_not_fit(spark, tmp_path):
    lines = ['{"cca3": "DEU", "temp": 5, "other": [1]}', '{"cca3": "DEU", "temp": "5"}', '{"temp": 5.5, "cca3": "DEU"}',
             '{"temp": 99999999999999999999, "cca3": "DEU"}', '{"temp": {"x": 1}, "cca3": "DEU"}', '{"cca3": "DEU"} x', '{"cca3"', "[1]", ""]
    (tmp_path / "d.json").write_text("\n".join(lines))
    rows = scan_json_typed(spark, str(tmp_path / "d.json"), "temp bigint, cca3 string").collect()
    assert [tuple(r) for r in rows] == [(5, "DEU")] + [(None, "DEU")] * 4
