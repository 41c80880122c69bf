"""The fact table is divided by month: ranges read and corrections rewrite only their months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopvault.operators import warehouse as W
from shopvault.plans import corrections, restore
from shopvault.plans.load import build_warehouse
from shopvault.sources.store import TableStore


def _months_read(df):
    return {f.split("sale_month=")[1].split("/")[0] for f in df.inputFiles() if "sale_month=" in f}


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return build_warehouse(spark, f"{data_dir}/sf0.001")


def test_months_between():
    assert W.months_between("2024-11-30", dt.date(2025, 1, 1)) == ["2024-11", "2024-12", "2025-01"]
    assert W.months_between("2024-02-03", "2024-02-03") == ["2024-02"]


def test_ranges_read_only_their_months(spark, warehouse):
    wh, registry = warehouse
    day = restore.restore_scope_frame(wh, registry, "central", "2024-03-09", "2024-03-09")
    assert _months_read(day) == {"2024-03"}
    months = wh.read("fact_sale_item", W.months_between("2024-04-29", "2024-05-05"))
    assert _months_read(months) == {"2024-04", "2024-05"}
    assert wh.read("fact_sale_item").count() == sum(wh.read("fact_sale_item", [m]).count() for m in _months_read(wh.read("fact_sale_item")))


def test_a_correction_rewrites_only_its_months(spark, data_dir):
    wh, _ = build_warehouse(spark, f"{data_dir}/sf0.001")
    before = set(wh.read("fact_sale_item").inputFiles())
    rows = wh.read("fact_sale_item").count()
    days = wh.read("dim_date").select("date_key", "full_date")
    moved = wh.read("fact_sale_item").join(days, "date_key").where("full_date between '2024-03-01' and '2024-03-31'").orderBy("fact_key").limit(1)
    target = days.where("full_date = '2024-06-15'").first()["date_key"]
    fact = spark.createDataFrame(moved.collect(), moved.schema)
    corrections._replace_facts(wh, fact.withColumn("old_date_key", F.col("date_key")).withColumn("date_key", F.lit(target)))
    kept, after = before & set(wh.read("fact_sale_item").inputFiles()), wh.read("fact_sale_item")
    assert {f.split("sale_month=")[1][:7] for f in before - kept} == {"2024-03", "2024-06"}
    assert after.count() == after.select("fact_key").distinct().count() == rows
    assert after.where(F.col("date_key") == target).join(fact.select("fact_key"), "fact_key").count() == 1


def test_parts_survive_reopening_and_empty_writes(spark, workdir):
    store = TableStore(spark, f"{workdir}/divided")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "x int, part string")
    store.create("t", rows, divide_by="part")
    store.append("t", rows.where("x = 9"))
    store.append("t", rows.where("x = 1"))
    store.replace_parts("t", rows.where("x = 2"), ["b"])
    for opened in (store, TableStore(spark, f"{workdir}/divided")):
        assert sorted(r["x"] for r in opened.read("t").collect()) == [1, 1, 2]
        assert [r["x"] for r in opened.read("t", ["b"]).collect()] == [2]
        assert opened.read("t", ["c"]).collect() == []
    store.create("none", rows.where("x = 9"), divide_by="part")
    assert store.read("none").columns == ["x"] and store.read("none").count() == 0


def test_run_times_keep_their_moment():
    utc = dt.timezone.utc
    assert restore._ts("2026-01-15T00:00:00Z") == restore._ts(dt.datetime(2026, 1, 15)) == dt.datetime(2026, 1, 15, tzinfo=utc)
    assert restore._ts("2026-01-15T02:00:00+02:00").astimezone(utc) == dt.datetime(2026, 1, 15, tzinfo=utc)
