"""Operators on small rows built here (all names and values are made up), checked against brute force."""

import datetime as dt
import decimal
import itertools

from pyspark.sql import functions as F

from shopvault.functions.calendar import day_series, iso_week, iso_weekday, iso_year, week_start
from shopvault.operators import quality as Q
from shopvault.operators.cleaning import latest_versions
from shopvault.operators.keys import insert_missing
from shopvault.operators.restore import match_by_natural_key, remap_ids
from shopvault.sources.extracts import union_branches

D = decimal.Decimal
T = dt.datetime


def test_iso_parts_near_new_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),), (dt.date(2026, 1, 1),)], "d date")
    got = sorted(tuple(r) for r in df.select("d", iso_year("d"), iso_week("d"), iso_weekday("d"), week_start("d")).collect())
    assert got == [
        (dt.date(2021, 1, 3), 2020, 53, 7, dt.date(2020, 12, 28)),
        (dt.date(2024, 12, 30), 2025, 1, 1, dt.date(2024, 12, 30)),
        (dt.date(2026, 1, 1), 2026, 1, 4, dt.date(2025, 12, 29)),
    ]


def test_day_series_inverted_or_null_is_empty(spark):
    assert day_series(spark, "2025-01-02", "2025-01-01").count() == 0
    assert day_series(spark, None, "2025-01-01").count() == 0
    assert day_series(spark, "2025-01-01", "2025-01-03").count() == 3


def test_latest_versions_keeps_greatest_version_and_collapses_repeats(spark):
    rows = [("a", 1, "old", T(2024, 1, 1)), ("a", 1, "new", T(2024, 2, 1)), ("a", 1, "new", T(2024, 2, 1)), ("b", 1, None, T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "branch_code string, id long, name string, modifieddate timestamp")
    got = sorted(tuple(r) for r in latest_versions(df, ["branch_code", "id"]).collect())
    assert got == [("a", 1, "new", T(2024, 2, 1)), ("b", 1, None, T(2024, 1, 1))]


def test_union_keeps_repeats_and_accepts_empty_inputs(spark):
    a = spark.createDataFrame([(1,), (1,)], "x long")
    empty = spark.createDataFrame([], "x long")
    got = sorted(tuple(r) for r in union_branches({"a": a, "b": empty}).collect())
    assert got == [("a", 1), ("a", 1)]


def test_insert_missing_takes_first_version_of_absent_keys(spark):
    schema = "branch_code string, customer_id long, customer_name string, modifieddate timestamp"
    incoming = spark.createDataFrame(
        [("a", 1, "Ann", T(2024, 1, 1)), ("a", 2, None, T(2024, 3, 1)), ("a", 2, "Bo", T(2024, 4, 1)), ("b", 1, "Cy", T(2024, 1, 1))], schema
    )
    existing = spark.createDataFrame([("a", 1, "Renamed", T(2023, 1, 1))], schema)
    got = sorted(tuple(r) for r in insert_missing(incoming, existing, ["branch_code", "customer_id"]).collect())
    assert got == [("a", 2, None, T(2024, 3, 1)), ("b", 1, "Cy", T(2024, 1, 1))]


def _brute_remap(incoming, target):
    m = max(max(incoming, default=0), max(target, default=0))
    conflicting = sorted(i for i in set(incoming) if i in set(target))
    out = {i: i for i in set(incoming) if i not in set(target)}
    out.update({old: m + rank for rank, old in enumerate(conflicting, 1)})
    return out


def test_remap_ids_matches_brute_force_per_branch(spark):
    incoming = [("a", i) for i in [1, 2, 3, 7, 9, 9]] + [("b", i) for i in [1, 2]]
    target = [("a", i) for i in [2, 3, 4, 20]] + [("b", 5)]
    inc = spark.createDataFrame(incoming, "branch_code string, id long")
    tgt = spark.createDataFrame(target, "branch_code string, id long")
    got = {(r.branch_code, r.old_id): r.new_id for r in remap_ids(inc, tgt, "id", ["branch_code"]).collect()}
    expected = {}
    for b in ["a", "b"]:
        for old, new in _brute_remap([i for x, i in incoming if x == b], [i for x, i in target if x == b]).items():
            expected[(b, old)] = new
    assert got == expected
    flat = {r.old_id: r.new_id for r in remap_ids(inc.where("branch_code = 'a'"), tgt.where("branch_code = 'a'"), "id").collect()}
    assert flat == {k[1]: v for k, v in expected.items() if k[0] == "a"}


def test_match_by_natural_key_collapses_and_matches_exactly(spark):
    inc = spark.createDataFrame([(3, "Tea", D("1.00")), (1, "Tea", D("1.00")), (2, "tea", D("1.00")), (4, None, D("2.00")), (5, "Jam", None)],
                                "product_id long, product_name string, list_price decimal(12,2)")
    tgt = spark.createDataFrame([(8, "Tea", D("1.00")), (6, "Tea", D("1.00")), (9, None, D("2.00")), (10, "Oat", D("1.00"))],
                                "product_id long, product_name string, list_price decimal(12,2)")
    got = sorted((tuple(r) for r in match_by_natural_key(inc, tgt, ["product_name", "list_price"], "product_id").collect()), key=repr)
    assert got == sorted([
        ("Tea", D("1.00"), 1, True, 6),
        ("tea", D("1.00"), 2, False, 11),
        (None, D("2.00"), 4, True, 9),
        ("Jam", None, 5, False, 12),
    ], key=repr)


def test_checks_count_nulls_domain_and_orphans(spark):
    sale = spark.createDataFrame([("a", 1, 10, D("-1.00")), ("a", 2, None, D("1.00")), ("a", 3, 99, None), ("b", 4, 10, D("0.00"))],
                                 "branch_code string, sale_id long, customer_id long, total_amount decimal(14,2)")
    cust = spark.createDataFrame([("a", 10), ("a", 10), ("c", 99)], "branch_code string, customer_id long")
    nulls = {(r.table_name, r.column_name): r.null_rows for r in Q.check_not_null({"sale": sale}).collect()}
    assert nulls == {("sale", "customer_id"): 1, ("sale", "total_amount"): 1}
    dom = [tuple(r) for r in Q.check_domain({"sale": sale}, [("sale", "total_amount", ">=0")]).collect()]
    assert dom == [("sale", "total_amount", 1)]
    fk = Q.check_foreign_key(sale, cust, [("branch_code", "branch_code"), ("customer_id", "customer_id")], ["branch_code", "customer_id"]).first()
    assert (fk.orphan_rows, fk.missing_ids) == (2, 2)
    dup = [tuple(r) for r in Q.check_unique(cust, ["branch_code", "customer_id"]).collect()]
    assert dup == [("a", 10, 2)]


def test_delete_with_cascade_blocks_used_rows(spark):
    dim = spark.createDataFrame([(1, D("25.00")), (2, D("30.00")), (3, D("5.00"))], "product_key long, list_price decimal(12,2)")
    facts = spark.createDataFrame([(1,), (1,), (3,)], "product_key long")
    bridge = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 9)], "product_key long, category_key long")
    outcome, kept_dim, kept_bridge = Q.delete_with_cascade(dim, F.col("list_price") >= 20, "product_key", facts, bridge)
    assert sorted(tuple(r) for r in outcome.collect()) == [(1, "blocked", 0), (2, "deleted", 2)]
    assert sorted(r.product_key for r in kept_dim.collect()) == [1, 3]
    assert sorted(tuple(r) for r in kept_bridge.collect()) == [(1, 7), (3, 9)]


def test_surrogate_keys_brute_force_over_many_layouts(spark):
    from shopvault.functions.keys import assign_surrogate_keys

    rows = [(b, i) for b, i in itertools.product(range(3), [5, 70000, 1, 140000, 65535, 65536])]
    df = spark.createDataFrame(rows, "b long, id long")
    brute = {r: k for k, r in enumerate(sorted(rows), 1)}
    for parts in (1, 3, 7):
        got = {(r.b, r.id): r.k for r in assign_surrogate_keys(df.repartition(parts), ["b", "id"], "k").collect()}
        assert got == brute


def test_absent_from_keeps_rows_with_new_keys(spark):
    from shopvault.operators.incremental import absent_from

    existing = spark.range(0, 5000).select((F.col("id") % 7).alias("b"), F.col("id").alias("k"))
    incoming = spark.createDataFrame([(i % 7, i, f"x{i}") for i in list(range(4990, 5030)) + [4995, 4995]], "b long, k long, v string")
    brute = sorted((i % 7, i, f"x{i}") for i in list(range(5000, 5030)))
    assert sorted(tuple(r) for r in absent_from(incoming, existing, ["b", "k"]).collect()) == brute


def test_a_span_of_four_centuries_makes_a_calendar(spark):
    from shopvault.operators.warehouse import dim_date

    bounds = spark.sql("select date'1700-01-01' as min_date, date_add(date'1700-01-01', 149999) as max_date")
    assert dim_date(bounds).agg(F.count("*"), F.max("date_key")).first() == (150_000, 150_000)


def test_staged_clean_rows_have_no_row_identifier(spark, data_dir):
    from shopvault.plans.load import clean_rows
    from shopvault.sources.extracts import BranchRegistry

    folder = f"{data_dir}/sf0.001"
    clean = clean_rows(spark, folder, BranchRegistry.read(spark, folder))
    assert not [t for t, rows in clean.items() if "rowguid" in rows.columns]
