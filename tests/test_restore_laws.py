"""Laws tying the restore jobs together, checked on the smallest extracts."""

from pyspark.sql import functions as F

from shopvault.plans import restore


def test_repeatable_restore_adds_what_by_name_inserts_and_nothing_twice(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    outcomes = restore.restore_branch_by_name(spark, folder)
    inserted = {r.table_name: r.n for r in outcomes.where(F.col("outcome") == "inserted").groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r.table_name: r for r in restore.restore_branch_repeatable(spark, folder).collect()}
    for t in ["customer", "product", "category", "product_category"]:
        assert sizes[t].rows_after_first - sizes[t].rows_before == inserted.get(t, 0)
    for r in sizes.values():
        assert r.rows_after_second == r.rows_after_first
    # Every scope sale and line is inserted under a new id above the target's largest.
    assert inserted.get("sale", 0) == outcomes.where("table_name = 'sale'").count()


def test_round_trip_loses_only_what_a_restore_cannot_return(spark, data_dir):
    diff = {r.table_name: r for r in restore.restore_round_trip_diff(spark, f"{data_dir}/sf0.001").collect()}
    # Lines and links of sold products come back unchanged; only headers may change (their total).
    assert diff["sale_item"].missing_rows == 0 and diff["sale_item"].changed_rows == 0
    assert diff["category"].changed_rows == 0 and diff["customer"].changed_rows == 0 and diff["product"].changed_rows == 0
    for r in diff.values():
        # Nothing comes back that the branch didn't have.
        assert r.restored_rows == r.source_rows - r.missing_rows
