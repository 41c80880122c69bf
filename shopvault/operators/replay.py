"""Loading sale lines by the day on which they first become loadable.

To find that day without one load for each, each row version is turned into a validity interval: a key's latest
version of a UTC day is what a load at the end of that day sees, until the key's next
version day. A line is clean on a day when its own version, its header's, the
header's customer's and its product's versions on that day all pass the clean-row
rules; intersecting the clean intervals along those references (equi-joins on the
reference plus an overlap test) gives every span in which a line is clean. The first
such day is when an incremental load by line appends it; loads never remove facts.

Every join is keyed on an entity identity, and an identity has only a few versions,
so no task holds more than one entity's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.functions.calendar import utc_date
from shopvault.operators.cleaning import latest_versions
from shopvault.operators.warehouse import FACT_MONTH, sale_month
from shopvault.sources.extracts import BranchRegistry
from shopvault.sources.store import TableStore


def _not_null(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in df.columns:
        if c != "rowguid":
            cond = cond & F.col(c).isNotNull()
    return cond


def _valid(table: str, df: DataFrame) -> Column:
    cond = _not_null(df)
    for t, col, rule in schemas.BRANCH_DOMAIN_RULES:
        if t == table:
            cond = cond & ((F.col(col) >= 0) if rule == ">=0" else (F.col(col) > 0))
    return cond


def clean_intervals(table: str, extract: DataFrame, registry: BranchRegistry, monthly: bool = False) -> DataFrame:
    """Spans ``[from_day, to_day)`` (``to_day`` null = still current) in which a key's row passes the value rules.

    ``monthly`` looks at the rows at the end of each month instead of each day; a month is named by its first day.
    """
    keys = ["branch_code", *schemas.BRANCH_KEYS[table]]
    zone = extract.sparkSession.conf.get("spark.sql.session.timeZone")
    day = utc_date("modifieddate", zone)
    rows = extract.where(registry.is_registered()).withColumn("_day", F.trunc(day, "month") if monthly else day)
    per_day = latest_versions(rows, [*keys, "_day"])
    nxt = Window.partitionBy(*keys).orderBy("_day")
    spans = per_day.withColumns({"_valid": _valid(table, per_day.drop("_day")), "to_day": F.lead("_day").over(nxt)})
    return spans.where(F.col("_valid")).withColumnRenamed("_day", "from_day").drop("_valid")


def _overlap(left: DataFrame, right: DataFrame, on: list[str], keep: list[str]) -> DataFrame:
    """Join spans on ``on`` and keep their non-empty intersections."""
    r = right.select(*on, *keep, F.col("from_day").alias("_rf"), F.col("to_day").alias("_rt"))
    joined = left.join(r, on)
    start = F.greatest(F.col("from_day"), F.col("_rf"))
    end = F.when(F.col("to_day").isNull(), F.col("_rt")).when(F.col("_rt").isNull(), F.col("to_day")).otherwise(F.least(F.col("to_day"), F.col("_rt")))
    return joined.select(*[c for c in left.columns if c not in ("from_day", "to_day")], *keep, start.alias("from_day"), end.alias("to_day")).where(
        F.col("to_day").isNull() | (F.col("from_day") < F.col("to_day"))
    )


def line_clean_spans(extracts: dict[str, DataFrame], registry: BranchRegistry, monthly: bool = False) -> DataFrame:
    """Spans in which a line is a clean row, with its values and its header's date and customer at that time."""
    spans = {t: clean_intervals(t, extracts[t], registry, monthly).drop("modifieddate", "rowguid") for t in ("sale_item", "sale", "customer", "product")}
    with_head = _overlap(spans["sale_item"], spans["sale"], ["branch_code", "sale_id"], ["customer_id", "sale_date"])
    with_customer = _overlap(with_head, spans["customer"], ["branch_code", "customer_id"], [])
    return _overlap(with_customer, spans["product"], ["branch_code", "product_id"], [])


def known_revenue(spans: DataFrame) -> DataFrame:
    """How revenue and number of facts of each branch and month of sale changed from one month end to the next.

    ``spans`` are monthly spans of clean lines. A line adds its amount when a span begins and takes it back when
    the span ends, so only months in which something changed have rows.
    """
    sale_month = F.trunc("sale_date", "month").alias("sale_month")
    steps = [
        spans.where(F.col(at).isNotNull()).select("branch_code", sale_month, F.col(at).alias("known_month"), (F.col("line_amount") * sign).alias("amount"), F.lit(sign).alias("lines"))
        for at, sign in (("from_day", 1), ("to_day", -1))
    ]
    key = ["branch_code", "sale_month", "known_month"]
    changes = steps[0].union(steps[1]).groupBy(*key).agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines")).where("amount <> 0 or lines <> 0")
    so_far = Window.partitionBy("branch_code", "sale_month").orderBy("known_month")
    return changes.select(
        *key,
        F.sum("amount").over(so_far).cast(schemas.MART_MONEY).alias("revenue_total"),
        F.sum("lines").over(so_far).cast("bigint").alias("lines_count"),
        F.col("amount").cast(schemas.MART_MONEY).alias("revenue_change"),
    )


def load_days(spans: DataFrame, snapshot_day: dt.date) -> DataFrame:
    """Day on which each line is first appended, and the line as it is then.

    That is ``snapshot_day`` if the line is clean at its end, else its first clean day after it.
    """
    begins = F.greatest(F.col("from_day"), F.lit(snapshot_day))
    line = ["branch_code", "sale_item_id"]
    values = [c for c in spans.columns if c not in (*line, "from_day", "to_day")]
    still = spans.where(F.col("to_day").isNull() | (F.col("to_day") > F.lit(snapshot_day)))
    first = still.groupBy(*line).agg(F.min(F.struct(begins.alias("load_day"), *values)).alias("first"))
    return first.select(*line, "first.*")


def append_days(store: TableStore, lines: DataFrame, last_day: dt.date) -> None:
    """Append the lines of all days up to ``last_day`` that aren't finished yet, and record these days as finished.

    ``lines`` comes from :func:`load_days`. Lines go to the table ``day_facts``, divided by month of sale, and the
    counts of each day to ``finished_days``; both are published together. A finished day is never loaded again, and
    several days at once give the same tables as one after another.
    """
    done = store.read("finished_days").agg(F.max("day")).first()[0] if store.exists("finished_days") else None
    if done and done >= last_day:
        return
    due = lines.where((F.col("load_day") <= F.lit(last_day)) & (F.lit(done is None) | (F.col("load_day") > F.lit(done))))
    rows = due.withColumn(FACT_MONTH, sale_month("sale_date"))
    with store.transaction():
        if done is None:
            store.create("day_facts", rows, divide_by=FACT_MONTH)
            counts = store.read("day_facts").agg(F.lit(last_day).alias("day"), F.count("*").alias("new_facts"), F.count("*").alias("total_facts"))
        else:
            store.append("day_facts", rows)
            counts = daily_counts(store.read("day_facts"), done, last_day)
        store.append("finished_days", counts)


def daily_counts(loads: DataFrame, snapshot_day: dt.date, last_day: dt.date) -> DataFrame:
    """``(day, new_facts, total_facts)`` for every day after the snapshot through ``last_day``."""
    spark = loads.sparkSession
    first = snapshot_day + dt.timedelta(days=1)
    if last_day < first:
        return spark.createDataFrame([], "day date, new_facts bigint, total_facts bigint")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last_day))).alias("day"))
    per_day = loads.groupBy(F.col("load_day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    base = loads.where(F.col("load_day") <= F.lit(snapshot_day)).agg(F.count(F.lit(1))).scalar()
    # The day series is bounded by the replayed span, so one ordered window over it is small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = days.join(per_day, "day", "left").select("day", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("new_facts"))
    return counted.select("day", "new_facts", (base + F.sum("new_facts").over(running)).cast("bigint").alias("total_facts"))
