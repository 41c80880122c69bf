"""Streaming loads end equal to their batch counterparts, in one batch or many, and resume after a stop."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopvault import schemas
from shopvault.plans import load, streams
from shopvault.sources.extracts import BranchRegistry, extract_path, read_branch_site, read_extract
from shopvault.sources.store import TableStore
from shopvault.streaming import sales as S

FACT_COLUMNS = ["branch_code", "sale_id", "sale_item_id", "sale_date", "customer_id", "product_id", "quantity", "unit_price", "line_amount"]


def _split(spark, folder, workdir, parts=4):
    """Copy the header and line extracts into several files each, so the stream sees several batches."""
    dirs = {}
    for t in S.STREAMED:
        out = f"{workdir}/{t}"
        df = read_extract(spark, folder, t)
        for i in range(parts):
            df.where(F.pmod(F.hash("rowguid"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(out)
        dirs[t] = out
    return dirs


@pytest.fixture(scope="module")
def batch_facts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return sorted(tuple(r) for r in load.initial_warehouse_load(spark, folder).select(*FACT_COLUMNS).collect())


def test_fact_stream_in_one_batch_equals_batch_load(spark, data_dir, batch_facts):
    got = streams.streaming_fact_append(spark, f"{data_dir}/sf0.001")
    assert sorted(tuple(r) for r in got.collect()) == batch_facts


@pytest.fixture(scope="module")
def folder_extracts(spark, data_dir):
    """Extracts whose tables are folders of several files."""
    out = tempfile.mkdtemp(prefix="shopvault-folders-")
    for t in ("customer", "product", *S.STREAMED):
        read_extract(spark, f"{data_dir}/sf0.001", t).repartition(3).write.parquet(extract_path(out, t))
    read_branch_site(spark, f"{data_dir}/sf0.001").write.parquet(f"{out}/branch_site.parquet")
    return out


def _facts(store):
    return sorted(tuple(r) for r in S.streamed_facts(store).select(*FACT_COLUMNS).collect())


def test_later_batches_correct_earlier_ones(spark, workdir):
    """Made-up deliveries: a line is rejected, one moves to another sale, one sale moves to another week."""
    at, day = (lambda n: dt.datetime(2025, 1, n)), (lambda n: dt.date(2025, 1, n))

    def sale(sale_id, date, version):
        return ("sale", "a", None, sale_id, 1, date, D(9), None, None, None, None, f"s{sale_id}", at(version))

    def line(item_id, sale_id, quantity, version):
        return ("sale_item", "a", item_id, sale_id, None, None, None, 1, D(quantity), D(2), D(2), f"i{item_id}", at(version))

    schema = (
        "kind string, branch_code string, sale_item_id bigint, sale_id bigint, customer_id bigint, sale_date date, total_amount decimal(14,2), product_id bigint, "
        "quantity decimal(12,3), unit_price decimal(12,2), line_amount decimal(14,2), rowguid string, modifieddate timestamp"
    )
    parents = {
        "customer": spark.createDataFrame([("a", 1)], "branch_code string, customer_id bigint"),
        "product": spark.createDataFrame([("a", 1)], "branch_code string, product_id bigint"),
    }
    store = TableStore(spark, f"{workdir}/tables", new=True)
    store.create("fact_sale_item", spark.createDataFrame([], S.FACT_VERSIONS))
    load = S.SaleStreamLoader(store, parents, BranchRegistry({"a": 1}))
    batches = [
        [sale(1, day(1), 1), sale(2, day(8), 1), line(1, 1, 1, 1), line(2, 1, 1, 1), line(3, 2, 1, 1), line(4, 3, 1, 1)],
        [line(1, 1, 0, 2), line(2, 2, 1, 2)],
        [sale(1, day(20), 3), sale(2, day(15), 3), sale(3, day(1), 3)],
    ]
    seen = []
    for number, rows in enumerate([*batches, batches[-1]]):
        load(spark.createDataFrame(rows, schema), min(number, 2))
        facts = {r.sale_item_id: (r.sale_id, r.sale_date) for r in S.streamed_facts(store).collect()}
        weeks = {r.iso_week: int(r.items_qty_total) for r in S.streamed_weeks(store).collect()}
        seen.append((facts, weeks))
    assert seen[0] == ({1: (1, day(1)), 2: (1, day(1)), 3: (2, day(8))}, {1: 2, 2: 1})
    assert seen[1] == ({2: (2, day(8)), 3: (2, day(8))}, {2: 2})
    assert seen[2] == ({2: (2, day(15)), 3: (2, day(15)), 4: (3, day(1))}, {3: 2, 1: 1})
    assert seen[3] == seen[2]


def test_a_line_is_loaded_once_its_product_arrives_between_two_runs(spark, workdir):
    """Made-up deliveries: product 2 comes after its line, then product 1 loses its price."""
    at, folder = (lambda n: dt.datetime(2025, 1, n)), f"{workdir}/extracts"

    def write(table, *rows):
        made = [("a", *r, "row", at(n)) for n, *r in rows]
        spark.createDataFrame(made, schemas.extract_schema(table)).coalesce(1).write.mode("append").parquet(f"{folder}/shop_{table}.parquet")

    spark.createDataFrame([("a", "A", dt.date(2020, 1, 1), 1)], schemas.BRANCH_SITE).write.parquet(f"{folder}/branch_site.parquet")
    write("customer", (1, 1, "Someone"))
    write("product", (1, 1, "Cup", D(2)))
    write("sale", (1, 1, 1, dt.date(2025, 1, 1), D(4)))
    write("sale_item", (1, 1, 1, 1, D(1), D(2), D(2)), (1, 2, 1, 2, D(1), D(2), D(2)))
    dirs = {t: f"{folder}/shop_{t}.parquet" for t in S.STREAMED}
    store = TableStore(spark, f"{workdir}/tables", new=True)

    def lines_after_run():
        S.run_sale_stream(spark, folder, store, f"{workdir}/checkpoint", table_dirs=dirs)
        return {r.sale_item_id for r in S.streamed_facts(store).collect()}, [int(r.items_qty_total) for r in S.streamed_weeks(store).collect()]

    assert lines_after_run() == ({1}, [1])
    write("product", (2, 2, "Plate", D(2)))
    assert lines_after_run() == ({1, 2}, [2])
    assert lines_after_run() == ({1, 2}, [2])
    write("product", (3, 1, "Cup", None))
    assert lines_after_run() == ({2}, [1])
