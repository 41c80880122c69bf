"""Refreshes and corrections write only the parts of a table that they change."""

from pyspark.sql import functions as F

from shopvault.operators import warehouse as W
from shopvault.plans.load import update_dimension
from shopvault.sources.store import TableStore


def test_updating_a_dimension_writes_only_its_key_ranges(spark, workdir, monkeypatch):
    monkeypatch.setattr(W.key_block, "__defaults__", (2,))
    monkeypatch.setattr(W.in_key_blocks, "__defaults__", (2,))
    store = TableStore(spark, f"{workdir}/wh", new=True)
    rows = spark.range(1, 13).selectExpr("id AS category_key", "1L AS branch_key", "id * 10 AS category_id", "concat('c', id) AS category_name")
    store.create("dim_category", W.in_key_blocks("dim_category", rows), divide_by=W.KEY_BLOCK)
    files = set(store.read("dim_category").inputFiles())
    # One changed name, one new category, one as it was; the other nine are not delivered.
    incoming = spark.createDataFrame([(1, 50, "new name"), (1, 55, "added"), (1, 120, "c12")], "branch_key bigint, category_id bigint, category_name string")
    changed = update_dimension(store, "dim_category", incoming, TableStore(spark, f"{workdir}/changed", new=True))
    assert {(r.category_key, r.category_id, r.category_name, r.action) for r in changed.collect()} == {(5, 50, "new name", "updated"), (13, 55, "added", "inserted")}
    got = {r.category_key: r.category_name for r in store.read("dim_category").collect()}
    assert got == {k: f"c{k}" for k in range(1, 13)} | {5: "new name", 13: "added"}
    replaced = {f.split("key_block=")[1].split("/")[0] for f in files - set(store.read("dim_category").inputFiles())}
    assert replaced == {"1", "3"}
    again = update_dimension(store, "dim_category", incoming, TableStore(spark, f"{workdir}/again", new=True))
    assert again.count() == 0 and store.read("dim_category").agg(F.count("*")).first()[0] == 13
