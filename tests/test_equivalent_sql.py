"""Every job with an equivalent DuckDB statement returns the statement's rows.

Run over the smallest scale and over the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from retailstar.plans import equivalent_sql, jobs
from tests.compare import duckdb_over, same_rows

#: Jobs of the library, by query name (the stream and database round trips have their own tests).
JOBS = {
    "load_customers": jobs.load_customers,
    "load_products": jobs.load_products,
    "derive_stores": jobs.derive_stores,
    "derive_suppliers": jobs.derive_suppliers,
    "type_transactions": jobs.type_transactions,
    "read_transactions": jobs.read_transactions,
    "load_uploaded_feed": jobs.load_uploaded_feed,
    "uploaded_line_quarantine": jobs.uploaded_line_quarantine,
    "enrich_transactions": jobs.enrich_transactions,
    "rejected_transactions": jobs.rejected_transactions,
    "load_sales_fact": jobs.load_sales_fact,
    "append_fact": jobs.append_fact,
    "build_warehouse": jobs.build_warehouse,
    "warehouse_reports_run": jobs.warehouse_reports_run,
    "export_fact_csv": jobs.export_fact_csv,
    "load_progress": jobs.load_progress,
    "fact_row_count": jobs.fact_row_count,
    "top_product_revenue": jobs.top_product_revenue,
    "monthly_top_products": jobs.monthly_top_products,
    "store_quarterly_growth": jobs.store_quarterly_growth,
    "supplier_contribution": jobs.supplier_contribution,
    "seasonal_product_sales": jobs.seasonal_product_sales,
    "monthly_revenue_volatility": jobs.monthly_revenue_volatility,
    "order_product_pairs": jobs.order_product_pairs,
    "product_affinity": jobs.product_affinity,
    "cross_order_pair_frequency": jobs.cross_order_pair_frequency,
    "yearly_revenue_rollup": jobs.yearly_revenue_rollup,
    "half_year_product_sales": jobs.half_year_product_sales,
    "product_sales_spikes": jobs.product_sales_spikes,
    "daily_product_spikes": jobs.daily_product_spikes,
    "store_quarterly_sales": jobs.store_quarterly_sales,
    "revenue_by_gender_quarter": jobs.revenue_by_gender_quarter,
    "supplier_quarterly_share": jobs.supplier_quarterly_share,
    "customer_first_purchase": jobs.customer_first_purchase,
    "customer_segments": jobs.customer_segments,
    "match_returns": jobs.match_returns,
    "feed_reconciliation": jobs.feed_reconciliation,
    "repeated_feed_lines": jobs.repeated_feed_lines,
    "late_feed_lines": jobs.late_feed_lines,
    "parse_order_date": jobs.parse_order_date_catalogue,
    "clean_price": jobs.clean_price,
    "supplier_name_conflicts": jobs.supplier_name_conflicts,
    "store_name_conflicts": jobs.store_name_conflicts,
    "dropped_dimension_lines": jobs.dropped_dimension_lines,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    got = JOBS[name](spark, folder).collect()
    expected = con.execute(equivalent_sql.BY_QUERY[name]).fetchall()
    assert same_rows(got, expected), name


def test_columns_match_statement_names(spark, tables):
    folder, con = tables
    for name in ["enrich_transactions", "top_product_revenue", "yearly_revenue_rollup"]:
        spark_cols = JOBS[name](spark, folder).columns
        duck_cols = [d[0] for d in con.execute(equivalent_sql.BY_QUERY[name]).description]
        assert spark_cols == duck_cols, name
