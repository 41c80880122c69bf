"""Day-by-day replay computed from version spans equals a literal day loop over the extracts."""

import datetime as dt

import pandas as pd
import pytest

from shopvault.plans.incremental import daily_increment_replay

KEYS = {"customer": ["customer_id"], "product": ["product_id"], "sale": ["sale_id"], "sale_item": ["sale_item_id"]}


def _clean_lines(tables, registered):
    latest = {}
    for t, df in tables.items():
        df = df[df.branch_code.isin(registered)]
        df = df.sort_values("modifieddate").drop_duplicates(["branch_code", *KEYS[t]], keep="last")
        others = [c for c in df.columns if c != "rowguid"]
        latest[t] = df[df[others].notna().all(axis=1)]
    c = latest["customer"]
    p = latest["product"]
    p = p[p.list_price >= 0]
    s = latest["sale"]
    s = s[s.total_amount >= 0].merge(c[["branch_code", "customer_id"]], on=["branch_code", "customer_id"])
    i = latest["sale_item"]
    i = i[(i.quantity > 0) & (i.unit_price >= 0) & (i.line_amount >= 0)]
    i = i.merge(s[["branch_code", "sale_id"]], on=["branch_code", "sale_id"]).merge(p[["branch_code", "product_id"]], on=["branch_code", "product_id"])
    return set(zip(i.branch_code, i.sale_item_id))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_matches_a_literal_day_loop(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    registered = set(pd.read_parquet(f"{folder}/branch_site.parquet").branch_code)
    raw = {t: pd.read_parquet(f"{folder}/shop_{t}.parquet") for t in KEYS}
    for df in raw.values():
        df["modifieddate"] = pd.to_datetime(df["modifieddate"], utc=True)

    def as_of(day_end):
        return {t: df[df.modifieddate < day_end] for t, df in raw.items()}

    cut = pd.Timestamp("2025-07-01", tz="UTC")
    loaded = _clean_lines(as_of(cut), registered)
    last = max(
        pd.to_datetime(pd.read_parquet(f"{folder}/{name}.parquet", columns=["modifieddate"]).modifieddate, utc=True).max()
        for name in ["shop_category", "shop_customer", "shop_product", "shop_product_category", "shop_sale", "shop_sale_item"]
    )
    expected = []
    day = dt.date(2025, 7, 1)
    while day <= last.date():
        now = _clean_lines(as_of(pd.Timestamp(day + dt.timedelta(days=1), tz="UTC")), registered)
        new = now - loaded
        loaded |= new
        expected.append((day, len(new), len(loaded)))
        day += dt.timedelta(days=1)
    got = [tuple(r) for r in daily_increment_replay(spark, folder).orderBy("day").collect()]
    assert got == expected
