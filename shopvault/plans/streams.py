"""Streaming jobs over the sale and sale-line extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvault.session import new_work_dir
from shopvault.sources.store import TableStore
from shopvault.streaming import sales as S


def _streamed(spark: SparkSession, extracts_dir: str) -> TableStore:
    root = new_work_dir(spark, "stream-sales")
    store = TableStore(spark, f"{root}/tables", new=True)
    S.run_sale_stream(spark, extracts_dir, store, f"{root}/checkpoint")
    return store


def streaming_fact_append(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Stream headers and lines into facts; return the facts once all input is consumed."""
    facts = S.streamed_facts(_streamed(spark, extracts_dir))
    return facts.select("branch_code", "sale_id", "sale_item_id", "sale_date", "customer_id", "product_id", "quantity", "unit_price", "line_amount")


def streaming_weekly_revenue(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Weekly revenue and quantity per branch kept current from streamed headers and lines."""
    return S.streamed_weeks(_streamed(spark, extracts_dir))


def streaming_weekly_mart_approx(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """As the streamed weekly revenue, plus HyperLogLog++ estimates of distinct orders and customers."""
    store = _streamed(spark, extracts_dir)
    return S.streamed_weeks(store).join(S.approximate_visitors(S.streamed_facts(store)), S.WEEK)
