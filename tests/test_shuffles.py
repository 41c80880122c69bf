"""Steps that would move all rows to few tasks, or move them once more than needed, show in their plans."""

import pytest
from pyspark.sql import functions as F

from shopvault.functions.keys import write_with_keys
from shopvault.operators.cleaning import classify, missing_parents
from shopvault.operators.corrections import FACT_VALUES, changed_facts, touched_rows
from shopvault.operators.references import Reference, rows_to_delete
from shopvault.operators.warehouse import key_all_facts, sale_line_offsets
from shopvault.sources.extracts import BranchRegistry
from shopvault.sources.store import TableStore


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_in_use_are_found_from_distinct_keys(spark):
    parents, children = spark.range(3).toDF("key"), spark.range(100).select((F.col("id") % 2).alias("key"), "id")
    gone = rows_to_delete({"p": parents, "c": children}, "p", parents, [Reference("c", "p", "key")], cascade=False)["p"]
    assert "Aggregate [key" in _plan(gone)
    assert [r.key for r in gone.collect()] == [2]


def test_keys_are_issued_without_another_shuffle_of_the_rows(spark):
    keyed = write_with_keys(spark.range(50).select((50 - F.col("id")).alias("n")), ["n"], "key", after=7)
    assert "strategy=broadcast" in keyed._jdf.queryExecution().analyzed().toString() or "broadcast" in _plan(keyed)
    assert {(r.n, r.key) for r in keyed.collect()} == {(n, n + 7) for n in range(1, 51)}


def test_missing_parents_reject_the_same_rows(spark):
    sales = spark.sql("select 'a' branch_code, id sale_id, if(id = 3, null, id % 3) customer_id from range(6)")
    parents = {"customer": spark.sql("select 'a' branch_code, id customer_id from range(2)")}
    slow = classify("sale", sales.withColumn("total_amount", F.lit(1)), parents)
    quick = classify("sale", sales.withColumn("total_amount", F.lit(1)), parents, missing_parents("sale", sales, parents))
    assert sorted(map(str, quick.collect())) == sorted(map(str, slow.collect()))
    assert {r.sale_id for r in quick.where("reject_reason = 'missing customer'").collect()} == {2, 5}


def _joins(df):
    """The join operators of a plan that hasn't run, from the top."""
    return [line.split("+- ")[-1].split(" ")[0] for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]


def test_corrections_are_looked_up_without_a_shuffle_of_all_lines(spark, workdir):
    store = TableStore(spark, workdir, new=True)

    def written(name, ids):
        store.create(name, ids)
        return store.read(name)

    sales, items = spark.sql("select 'a' branch_code, id sale_id from range(2000000)"), spark.sql("select 'a' branch_code, id sale_item_id, id div 2 sale_id from range(4000000)")
    old_sales, lines = touched_rows(sales, items, sales.where("sale_id = 7"), items.where("sale_item_id = 30"), written)
    assert _joins(old_sales) == _joins(lines) == ["BroadcastHashJoin"]
    assert {r.sale_item_id for r in lines.collect()} == {14, 15, 30}
    assert {r.sale_id for r in old_sales.collect()} == {7, 15}


def test_facts_are_reduced_to_corrected_lines_before_they_are_shuffled(spark):
    values = ", ".join(f"id {c}" for c in ["branch_key", "sale_item_id", *FACT_VALUES, "list_price"])
    facts, lines = spark.sql(f"select id fact_key, {values} from range(50000000)"), spark.sql(f"select {values} from range(200000)")
    assert _joins(changed_facts(facts, lines, FACT_VALUES))[-1] == "BroadcastHashJoin"


def _keyed_lines(spark, sales, items):
    registry = BranchRegistry({"b": 1, "a": 2})
    lines = items.join(sales, ["branch_code", "sale_id"]).withColumn("branch_key", registry.key_of()).drop("branch_code")
    return key_all_facts(lines, sale_line_offsets(items, sales, registry))


def test_facts_of_a_first_load_are_keyed_in_the_order_of_their_sales(spark):
    # Sales lie in several blocks of ids, some have no lines, and the lines of sale 5 have no header.
    sales = spark.sql("select branch_code, id * 70000 sale_id from range(5) cross join values ('a'), ('b') as t(branch_code)")
    items = spark.sql("select if(id % 2 = 0, 'a', 'b') branch_code, id * 7 % 5 div 2 * 2 * 70000 sale_id, 100 - id sale_item_id from range(40)")
    items = items.union(spark.sql("select 'a', 5L, 500L"))
    order = sorted((r.branch_key, r.sale_id, r.sale_item_id, r.fact_key) for r in _keyed_lines(spark, sales, items).collect())
    assert [key for *_, key in order] == list(range(1, 41))
    with pytest.raises(Exception, match="duplicate key"):
        _keyed_lines(spark, sales, items.union(items.limit(1))).collect()


def test_lines_of_a_first_load_stay_in_place_for_their_keys(spark):
    sales, items = spark.sql("select 'a' branch_code, id sale_id from range(50000000)"), spark.sql("select 'a' branch_code, id div 3 sale_id, id sale_item_id from range(150000000)")
    lines = items.select(F.lit(2).cast("long").alias("branch_key"), "sale_id", "sale_item_id")
    keyed = key_all_facts(lines, sale_line_offsets(items, sales, BranchRegistry({"a": 2})))
    above = keyed._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[0]
    assert "Window" in above and "Exchange" not in above
