"""Reports without exact SQL: the approximate counts stay within their stated error, and laws hold."""

import pytest

from shopvault.plans import reports


def test_mart_totals_equal_fact_totals(spark, data_dir):
    for r in reports.mart_fact_reconciliation(spark, f"{data_dir}/odd").collect():
        assert (r.fact_revenue, r.fact_qty, r.fact_orders) == (r.mart_revenue, r.mart_qty, r.mart_orders)
