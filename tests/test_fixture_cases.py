"""Hand-computed cases on small tables the tests build (names and values are made up for the tests)."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.keys import assign_surrogate_keys, write_with_keys
from shopvault.operators import restore as R
from shopvault.plans.incremental import load_incremental
from shopvault.plans.load import clean_rows, load_initial
from shopvault.plans.restore import init_branch_db, restore_keep_ids
from shopvault.sources.extracts import BranchRegistry
from shopvault.sources.store import TableStore

D = decimal.Decimal
T0 = dt.datetime(2025, 1, 1)


def rows(table, branch, *tuples):
    return [(branch, *t, f"{branch}-{table}-{t[0]}", T0) for t in tuples]


FIXTURE = {
    "customer": rows("c", "west", (1, "Ann Lee"), (2, "Bo O'Neil"), (3, "Иван Петров")) + rows("c", "east", (1, "Di Park")),
    "category": rows("k", "west", (1, "Books"), (2, "Toys"), (3, "Unused")) + rows("k", "east", (1, "Books")),
    "product": rows("p", "west", (1, "Red book", D("1.00")), (2, "Blue toy", D("1.01")), (3, "Unsold kite", D("9.99")))
    + rows("p", "east", (1, "Green pen", D("5.00"))),
    "product_category": rows("pc", "west", (1, 1), (2, 1), (3, 2)) + rows("pc", "east", (1, 1)),
    "sale": rows("s", "west", (1, 1, dt.date(2024, 12, 30), D("1.00")), (2, 2, dt.date(2025, 1, 5), D("1.01")),
                 (3, 1, dt.date(2025, 1, 6), D("3.51")), (4, 2, dt.date(2025, 1, 7), D("0.00")))
    + rows("s", "east", (1, 1, dt.date(2024, 12, 29), D("10.00"))),
    "sale_item": rows("i", "west", (1, 1, 1, D("1.000"), D("1.00"), D("1.00")), (2, 2, 2, D("1.000"), D("1.01"), D("1.01")),
                      (3, 3, 1, D("2.500"), D("1.00"), D("2.50")), (4, 3, 2, D("1.000"), D("1.01"), D("1.01")))
    + rows("i", "east", (1, 1, 1, D("2.000"), D("5.00"), D("10.00"))),
}


@pytest.fixture()
def extracts_dir(spark, workdir):
    folder = f"{workdir}/extracts"
    site = [("west", "Westgate", dt.date(2015, 1, 1), 1), ("east", "Eastside", dt.date(2016, 1, 1), 2)]
    spark.createDataFrame(site, schemas.BRANCH_SITE).write.parquet(f"{folder}/branch_site.parquet")
    for t, data in FIXTURE.items():
        spark.createDataFrame(data, schemas.extract_schema(t)).write.parquet(f"{folder}/shop_{t}.parquet")
    return folder


def warehouse(spark, extracts_dir, workdir):
    registry = BranchRegistry.read(spark, extracts_dir)
    wh = TableStore(spark, f"{workdir}/wh", new=True)
    load_initial(wh, clean_rows(spark, extracts_dir, registry, staged=False), registry)
    return wh, registry


def test_initial_load_counts(spark, extracts_dir, workdir):
    wh, _ = warehouse(spark, extracts_dir, workdir)
    counts = {t: wh.read(t).count() for t in schemas.WAREHOUSE_ORDER}
    assert counts == {"dim_branch": 2, "dim_date": 10, "dim_customer": 4, "dim_product": 4, "dim_category": 4,
                      "bridge_product_category": 4, "fact_sale_item": 5}
    with pytest.raises(ValueError):
        load_initial(wh, clean_rows(spark, extracts_dir, BranchRegistry.read(spark, extracts_dir), staged=False), BranchRegistry.read(spark, extracts_dir))


def test_repeated_product_is_skipped_only_when_matching_sale_and_product(spark, extracts_dir, workdir):
    wh, registry = warehouse(spark, extracts_dir, workdir)
    extra = spark.createDataFrame(rows("i", "west", (5, 3, 1, D("1.000"), D("1.00"), D("1.00"))), schemas.extract_schema("sale_item"))
    clean = clean_rows(spark, extracts_dir, registry, staged=False)
    clean["sale_item"] = clean["sale_item"].unionByName(extra)
    assert load_incremental(wh, clean, registry, match="sale_product")["new_facts"] == 0
    assert load_incremental(wh, clean, registry, match="line")["new_facts"] == 1
    assert load_incremental(wh, clean, registry, match="line")["new_facts"] == 0


def test_restore_errors_and_one_day_restore(spark, extracts_dir, workdir):
    wh, registry = warehouse(spark, extracts_dir, workdir)
    db = TableStore(spark, f"{workdir}/db", new=True)
    with pytest.raises(R.RestoreError, match="inverted"):
        restore_keep_ids(wh, registry, db, ["west"], "2025-01-07", "2025-01-01")
    with pytest.raises(R.RestoreError, match="unknown"):
        restore_keep_ids(wh, registry, db, ["north"], "2025-01-01", "2025-01-07")
    with pytest.raises(R.RestoreError, match="no facts"):
        restore_keep_ids(wh, registry, db, ["west"], "2025-01-07", "2025-01-07")
    counts = restore_keep_ids(wh, registry, db, ["west"], "2025-01-05", "2025-01-05")["west"]
    assert [counts[t] for t in ["customer", "product", "category", "sale", "sale_item"]] == [1, 1, 2, 1, 1]
    assert [tuple(r) for r in db.read("product_category").select("product_id", "category_id").collect()] == [(2, 1)]


def test_restore_into_conflicting_target_needs_force_and_remaps(spark, extracts_dir, workdir):
    wh, registry = warehouse(spark, extracts_dir, workdir)
    db = TableStore(spark, f"{workdir}/db", new=True)
    init_branch_db(db)
    other = spark.createDataFrame([("west", 2, "Other", "g", T0)], schemas.extract_schema("customer"))
    db.append("customer", other)
    with pytest.raises(R.RestoreError):
        restore_keep_ids(wh, registry, db, ["west"], "2025-01-05", "2025-01-05")
    restore_keep_ids(wh, registry, db, ["west"], "2025-01-05", "2025-01-05", force=True)
    names = {r.customer_name: r.customer_id for r in db.read("customer").collect()}
    assert names == {"Other": 2, "Bo O'Neil": 3}
    assert [r.customer_id for r in db.read("sale").collect()] == [3]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("b"), (F.col("id") * 7919 % 100003).alias("x"))
    one = assign_surrogate_keys(df.coalesce(1), ["b", "x"], "k", after=1000)
    many = assign_surrogate_keys(df.repartition(13), ["b", "x"], "k", after=1000)
    brute = {(r.b, r.x): i + 1001 for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.b, r.x)))}
    assert {(r.b, r.x): r.k for r in one.collect()} == brute
    assert {(r.b, r.x): r.k for r in many.collect()} == brute


def test_written_keys_of_sparse_ids_repeats_and_no_rows(spark):
    ids = [i * 10**12 - 5 * 10**14 for i in range(1000)]
    df = spark.createDataFrame([(i,) for i in ids], "x long").repartition(5)
    assert {r.x: r.k for r in write_with_keys(df, ["x"], "k", after=7).collect()} == {x: n for n, x in enumerate(ids, 8)}
    assert write_with_keys(df.where("x is null"), ["x"], "k").collect() == []
    with pytest.raises(Exception, match="duplicate key"):
        write_with_keys(df.unionByName(df.limit(1)), ["x"], "k")


def test_duplicate_natural_key_fails_the_job(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "b long, x long")
    with pytest.raises(Exception):
        assign_surrogate_keys(df, ["b", "x"], "k").collect()


def test_ingest_quarantines_with_reasons_and_cascades(spark, workdir):
    """Dirty rows made up for the test: a negative price, a zero quantity, an orphan and an unregistered branch."""
    from shopvault.plans.ingest import clean_table, ingest, quarantine_table
    from shopvault.sources.extracts import BranchRegistry

    registry = BranchRegistry({"west": 1})
    t1, t2 = T0, dt.datetime(2025, 2, 1)
    data = {
        "category": [("west", 1, "Books", "k1", t1)],
        "customer": [("west", 1, "Ann", "c1", t1), ("west", 1, "Ann", "c1", t1), ("west", 2, None, "c2", t1), ("lab", 1, "Test", "c9", t1)],
        "product": [("west", 1, "Pen", D("1.00"), "p1", t1), ("west", 2, "Cup", D("2.00"), "p2", t1), ("west", 2, "Cup", D("-2.00"), "p2", t2)],
        "product_category": [("west", 1, 1, "l1", t1), ("west", 2, 1, "l2", t1)],
        "sale": [("west", 1, 1, dt.date(2025, 1, 2), D("3.00"), "s1", t1), ("west", 2, 2, dt.date(2025, 1, 3), D("1.00"), "s2", t1)],
        "sale_item": [("west", 1, 1, 1, D("1.000"), D("1.00"), D("1.00"), "i1", t1), ("west", 2, 1, 2, D("1.000"), D("2.00"), D("2.00"), "i2", t1),
                      ("west", 3, 1, 1, D("0.000"), D("1.00"), D("0.00"), "i3", t1), ("west", 4, 2, 1, D("1.000"), D("1.00"), D("1.00"), "i4", t1)],
    }
    extracts = {t: spark.createDataFrame(rows, schemas.extract_schema(t)) for t, rows in data.items()}
    store = TableStore(spark, f"{workdir}/ingest", new=True)
    report = {r[0]: r[1:] for r in ingest(extracts, registry, store)}
    for read, dropped, rejected, clean in report.values():
        assert read == dropped + rejected + clean
    assert report["customer"] == (4, 2, 1, 1)
    assert report["product"] == (3, 1, 1, 1)
    reasons = {t: sorted(r.reject_reason for r in quarantine_table(store, t).collect()) for t in data}
    assert reasons["customer"] == ["null customer_name"]
    assert reasons["product"] == ["negative list_price"]
    assert reasons["product_category"] == ["missing product"]
    assert reasons["sale"] == ["missing customer"]
    assert reasons["sale_item"] == ["missing product", "missing sale", "non-positive quantity"]
    assert [r.sale_item_id for r in clean_table(store, "sale_item").collect()] == [1]
