"""Deleting rows along the references between tables.

References form levels: a branch has customers, a customer has facts. Each table is looked at
once, after all tables that it refers to, with one semi join for each reference.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame


class Reference(NamedTuple):
    """Rows of ``child`` name a row of ``parent`` in the column ``key``, which both have.

    ``owned`` rows are links that mean nothing without their parent: they never keep it.
    """

    child: str
    parent: str
    key: str
    owned: bool = False


WAREHOUSE_REFERENCES = [
    Reference("dim_customer", "dim_branch", "branch_key"),
    Reference("dim_product", "dim_branch", "branch_key"),
    Reference("dim_category", "dim_branch", "branch_key"),
    Reference("fact_sale_item", "dim_branch", "branch_key"),
    Reference("fact_week_sales", "dim_branch", "branch_key"),
    Reference("fact_sale_item", "dim_date", "date_key"),
    Reference("fact_sale_item", "dim_customer", "customer_key"),
    Reference("fact_sale_item", "dim_product", "product_key"),
    Reference("bridge_product_category", "dim_product", "product_key", owned=True),
    Reference("bridge_product_category", "dim_category", "category_key", owned=True),
]


def dependants(start: str, references: list[Reference]) -> list[str]:
    """``start`` and all tables that refer to it, directly or through others, each after those that it refers to."""
    found = {start}
    while more := {r.child for r in references if r.parent in found} - found:
        found |= more
    ordered: list[str] = []
    while left := found - set(ordered):
        free = sorted(t for t in left if not any(r.child == t and r.parent in left for r in references))
        if not free:
            raise ValueError(f"tables refer to each other in a circle: {sorted(left)}")
        ordered += free
    return ordered


def rows_to_delete(tables: dict[str, DataFrame], start: str, requested: DataFrame, references: list[Reference], cascade: bool) -> dict[str, DataFrame]:
    """The rows that go from each dependent table when the ``requested`` rows of ``start`` are deleted.

    With ``cascade`` all rows that refer to a deleted row go too, at any depth. Without it, requested rows
    that others refer to stay; only owned rows go with their parent. Rows are returned whole; rows of one
    table that are equal in all columns go together.
    """
    if not cascade:
        for r in references:
            if r.parent == start and not r.owned:
                # Each key once: all facts of a branch in one task would be more than it can hold.
                requested = requested.join(tables[r.child].select(r.key).distinct(), r.key, "left_anti")
    gone = {start: requested}
    for table in dependants(start, references)[1:]:
        lost = [tables[table].join(gone[r.parent].select(r.key), r.key, "left_semi") for r in references if r.child == table and r.parent in gone and (cascade or r.owned)]
        if lost:
            rows = reduce(DataFrame.union, [found.select(*tables[table].columns) for found in lost])
            # A row is only met twice if it has several deleted parents.
            gone[table] = rows.distinct() if len(lost) > 1 else rows
    return gone
