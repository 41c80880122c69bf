"""Loading a branch whose sales came back from a restore under new ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvault.functions.keys import assign_surrogate_keys
from shopvault.operators import warehouse as W
from shopvault.plans.load import read_fact_view
from shopvault.session import new_work_dir
from shopvault.sources.extracts import BranchRegistry
from shopvault.sources.store import TableStore

LINE_VALUES = ["product_id", "quantity", "unit_price", "line_amount"]


def numbered_sales(lines: DataFrame) -> DataFrame:
    """``sale_id, content, copy``: what each sale consists of, and its number among equal sales, by id.

    Equal sales have the same customer, date and lines; repeated lines count.
    """
    bought = F.array_sort(F.collect_list(F.struct(*LINE_VALUES)))
    sales = lines.groupBy("sale_id", "customer_id", "sale_date").agg(bought.alias("bought"))
    told = sales.select("sale_id", F.sha2(F.to_json(F.struct("customer_id", "sale_date", "bought")), 256).alias("content"))
    return told.withColumn("copy", F.row_number().over(Window.partitionBy("content").orderBy("sale_id")))


def load_restored_sales(wh: TableStore, registry: BranchRegistry, branch_code: str, incoming: DataFrame) -> DataFrame:
    """Append the sales of a branch that the warehouse doesn't hold yet, whatever ids they have now.

    ``incoming`` has one row per line: ``sale_id, sale_item_id, sale_date, customer_id`` and ``LINE_VALUES``. A sale
    is known by its content; equal sales pair one to one in the order of their ids. New sales and lines get ids
    that the branch doesn't use in the warehouse. Returns ``sale_id, known_sale_id, new_facts`` for each incoming sale.
    Repeating a load adds nothing.
    """
    branch = F.lit(registry.keys[branch_code]).cast("bigint")
    held = read_fact_view(wh, registry).where(F.col("branch_code") == branch_code)
    scratch = TableStore(wh.spark, new_work_dir(wh.spark, "restored-sales"), new=True)
    known = numbered_sales(held).withColumnRenamed("sale_id", "known_sale_id")
    scratch.create("matched", numbered_sales(incoming).join(known, ["content", "copy"], "left").select("sale_id", "known_sale_id"))
    matched = scratch.read("matched")

    def reissued(rows: DataFrame, key: str) -> DataFrame:
        top: Column = F.coalesce(wh.read("fact_sale_item").where(F.col("branch_key") == branch).agg(F.max(key)).scalar(), F.lit(0))
        return assign_surrogate_keys(rows, [key], "_issued", after=top).drop(key).withColumnRenamed("_issued", key)

    new = matched.where("known_sale_id is null").select("sale_id", F.col("sale_id").alias("old_sale_id"))
    sales = reissued(new, "sale_id")
    lines = incoming.withColumnRenamed("sale_id", "old_sale_id").join(sales, "old_sale_id")
    lines = reissued(lines, "sale_item_id").withColumns({"branch_key": branch, "branch_code": F.lit(branch_code)})
    dims = wh.read_all(["dim_customer", "dim_product", "dim_date"])
    resolved = W.resolve_fact_keys(lines, dims["dim_customer"], dims["dim_product"], dims["dim_date"], strict=True)
    scratch.create("new_lines", resolved)
    resolved = scratch.read("new_lines")
    wh.append("fact_sale_item", W.monthly_fact_rows(W.key_facts(resolved, after=wh.read("fact_sale_item").agg(F.max("fact_key")).scalar())))
    counts = resolved.groupBy(F.col("old_sale_id").alias("sale_id")).agg(F.count("*").alias("lines"))
    return matched.join(counts, "sale_id", "left").select("sale_id", "known_sale_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("new_facts"))
