"""The reports over a hand-checked warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retailstar.operators import dimensions, enrich
from retailstar.plans import reports
from retailstar.plans.star import Star
from tests import golden


@pytest.fixture(scope="module")
def star(spark):
    customer_file, product_file, feed = golden.frames(spark)
    products = dimensions.load_products(product_file)
    customers = dimensions.load_customers(customer_file)
    s = Star(customers=customers, products=products, stores=dimensions.derive_stores(products),
             suppliers=dimensions.derive_suppliers(products), fact=None)
    s.fact = enrich.enrich_transactions(enrich.type_transactions(feed), products, customers)
    s.fact = s.fact.cache()
    return s


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(star):
    assert sorted(_rows(star.customers)) == [(1, "Ada", "Female"), (2, "Lee, Sam", "Male")]
    prices = {r["product_name"]: r["product_price"] for r in star.products.collect()}
    assert prices == {"Lamp": Decimal("10.00"), "Desk": Decimal("20.25"), "Mug": Decimal("5.00")}
    assert sorted(_rows(star.suppliers)) == [(1, "Other Co"), (2, "Cups, Inc.")]
    assert sorted(_rows(star.stores)) == [(1, "Store A"), (2, "Store B")]


def test_fact_and_rejects(spark, star):
    rows = star.fact.collect()
    assert len(rows) == 9
    assert sum(r["total_sales"] for r in rows) == Decimal("215.75")
    _, _, feed = golden.frames(spark)
    rejected = enrich.rejected_transactions(enrich.type_transactions(feed), star.products, star.customers)
    got = sorted((r["order_id"], r["missing_product"], r["missing_customer"]) for r in rejected.collect())
    assert got == [(7, True, False), (8, False, True)]


def test_top_product_revenue(star):
    got = _rows(reports.top_product_revenue(star, year=2019, k=5))
    assert got == [("Lamp", 70.0, 7, "Weekday", 2019), ("Mug", 50.0, 12, "Weekday", 2019),
                   ("Desk", 40.5, 1, "Weekend", 2019), ("Desk", 20.25, 7, "Weekday", 2019),
                   ("Lamp", 20.0, 1, "Weekend", 2019)]


def test_store_quarterly_growth(star):
    got = [(r[0], r[3], r[4], r[5], r[6]) for r in _rows(reports.store_quarterly_growth(star, 2019))]
    assert got == [(1, 1, 60.0, None, None), (1, 3, 90.0, 60.0, 50.0),
                   (2, 1, 10.0, None, None), (2, 4, 50.0, 10.0, 400.0)]


def test_supplier_contribution(star):
    assert _rows(reports.supplier_contribution(star)) == [
        ("Store A", "North Co", "Lamp", 90.0), ("Store A", "Other Co", "Desk", 60.75),
        ("Store B", "Cups, Inc.", "Mug", 65.0)]


def test_seasonal_product_sales(star):
    assert _rows(reports.seasonal_product_sales(star)) == [
        ("Lamp", 70.0, "Summer"), ("Desk", 20.25, "Summer"),
        ("Mug", 65.0, "Winter"), ("Desk", 40.5, "Winter"), ("Lamp", 20.0, "Winter")]


def test_monthly_revenue_volatility(star):
    got = [(r[2], r[3], r[5], r[6], r[8]) for r in _rows(reports.monthly_revenue_volatility(star, 2019))]
    assert got == [(1, "North Co", 1, 20.0, None), (1, "Other Co", 1, 40.5, 102.5),
                   (1, "North Co", 7, 70.0, 72.84), (1, "Other Co", 7, 20.25, -71.07),
                   (2, "Cups, Inc.", 1, 10.0, None), (2, "Cups, Inc.", 12, 50.0, 400.0)]


def test_product_affinity(star):
    assert _rows(reports.product_affinity(star)) == [("Desk", "Lamp", 2), ("Desk", "Lamp", 1)]


def test_yearly_revenue_rollup(star):
    rows = _rows(reports.yearly_revenue_rollup(star))
    assert len(rows) == 12
    assert (None, None, None, None, 215.75) in rows
    assert ("Store A", None, None, None, 150.75) in rows
    assert ("Store A", "Other Co", None, None, 150.75) in rows
    assert ("Store B", None, None, None, 65.0) in rows


def test_half_year_product_sales(star):
    assert _rows(reports.half_year_product_sales(star, 2019)) == [
        ("Desk", 40.5, 2, 20.25, 1, 60.75, 3), ("Lamp", 20.0, 2, 70.0, 7, 90.0, 9),
        ("Mug", 10.0, 2, 50.0, 10, 60.0, 12)]


def test_product_sales_spikes(star):
    rows = _rows(reports.product_sales_spikes(star))
    assert len(rows) == 8
    means = {r[0]: r[3] for r in rows}
    assert means == {"Desk": 30.375, "Lamp": 45.0, "Mug": 16.25}
    assert [(r[0], r[1]) for r in rows if r[4] == "OUTLIER"] == [("Mug", dt.datetime(2019, 12, 31, 23, 59))]


def test_daily_grain_merges_timestamps_of_one_day(star):
    rows = _rows(reports.daily_product_spikes(star))
    assert len(rows) == 7


def test_store_quarterly_sales_view(spark, star):
    reports.store_quarterly_sales(star, "golden_store_quarterly_sales")
    got = sorted(_rows(spark.table("golden_store_quarterly_sales")))
    assert got == [("Store A", 2019, 1, 60.5), ("Store A", 2019, 3, 90.25),
                   ("Store B", 2019, 1, 10.0), ("Store B", 2019, 4, 50.0), ("Store B", 2020, 1, 5.0)]


def test_monthly_top_products_ranks_within_month(star):
    rows = _rows(reports.monthly_top_products(star, 2019, k=1))
    assert [(r[0], r[1], r[2]) for r in rows] == [(1, 1, "Desk"), (7, 1, "Lamp"), (12, 1, "Mug")]


def test_cross_order_pairs_count_orders_once(star):
    assert _rows(reports.cross_order_pair_frequency(star)) == [(5, 10, "Desk", "Lamp", 2)]


def test_laws_hold(star):
    total = sum(r["total_sales"] for r in star.fact.collect())
    assert sum(r[3] for r in _rows(reports.supplier_contribution(star))) == pytest.approx(float(total))
    assert sum(r[3] for r in _rows(reports.store_quarterly_sales_frame(star))) == pytest.approx(float(total))
    for r in _rows(reports.half_year_product_sales(star, 2019)):
        assert r[1] + r[3] == pytest.approx(r[5]) and r[2] + r[4] == r[6]


def test_supplier_quarterly_share(star):
    rows = _rows(reports.supplier_quarterly_share(star))
    assert ("Store A", "Other Co", 2019, 1, 60.5, 60.5, 100.0) in rows
    assert ("Store B", "Cups, Inc.", 2020, 1, 5.0, 5.0, 100.0) in rows
    assert len(rows) == 5
