"""The warehouse reports.

Each report takes a :class:`~retailstar.plans.star.Star` and returns a
DataFrame. Names are taken from the dimensions, not from the fact's copies,
and compare byte for byte, so product ids sharing a name merge. Sums are
exact decimals turned into doubles once; rounding is half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import (
    calendar_part, day_type, half_year, outlier_flag, round_half_even, season)
from retailstar.operators import baskets, pairs
from retailstar.operators.analytics import (
    attach_group_totals, conditional_sum, equal_part, filter_year, money, period_change, previous_period,
    rollup_sum, spread, top_k, top_k_per_group)
from retailstar.operators.joins import lookup_join
from retailstar.plans import demand, recommend
from retailstar.plans.star import Star
from retailstar.session import shared_dir
from retailstar.sources.sinks import publish_view


def star_join(star: Star, fact: DataFrame, product: list[str] = (), store: bool = False,
              supplier_from_suppliers: bool = False) -> DataFrame:
    """Replace the fact's name copies with names looked up in the dimensions.

    ``product`` lists product-dimension columns to take by product id,
    ``store`` takes the store name by store id, ``supplier_from_suppliers``
    takes the supplier name from the supplier dimension by supplier id.
    Inner joins: a fact row whose key is missing from a dimension drops out.
    """
    out = fact
    if product:
        out = out.drop(*product)
        dim = star.products.select("product_id", *product)
        out = lookup_join(out, dim, "product_id", "inner", star.small("products"))
    if store:
        out = out.drop("store_name")
        out = lookup_join(out, star.stores.select("store_id", "store_name"), "store_id", "inner",
                          star.small("stores"))
    if supplier_from_suppliers:
        out = out.drop("supplier_name")
        out = lookup_join(out, star.suppliers.select("supplier_id", "supplier_name"), "supplier_id",
                          "inner", star.small("suppliers"))
    return out


def _product_month_groups(star: Star, year: int) -> DataFrame:
    """Revenue per product name, month, weekday-or-weekend and year, within one year."""
    fact = filter_year(star.fact.select("product_id", "order_date", "total_sales"), year)
    named = star_join(star, fact, product=["product_name"])
    grouped = named.groupBy(
        "product_name", calendar_part("order_date", "month").alias("month"),
        day_type("order_date").alias("sales_type"),
        calendar_part("order_date", "year").alias("year"),
    ).agg(F.sum("total_sales").alias("__revenue"))
    return grouped.withColumn("revenue", money("__revenue")).drop("__revenue")


def top_product_revenue(star: Star, year: int = 2019, k: int = 5) -> DataFrame:
    """The k highest-revenue (product name, month, sales type) groups of a year.

    k rows in all, not k per month; ties go to the smaller product name,
    month and sales type.
    """
    groups = _product_month_groups(star, year)
    best = top_k(groups, [F.col("revenue").desc(), F.col("product_name"), F.col("month"),
                          F.col("sales_type")], k)
    return best.select("product_name", "revenue", "month", "sales_type", "year")


def monthly_top_products(star: Star, year: int = 2019, k: int = 5) -> DataFrame:
    """The k highest-revenue (product name, sales type) groups within each month of a year."""
    groups = _product_month_groups(star, year)
    ranked = top_k_per_group(groups, ["month"], [F.col("revenue").desc(), F.col("product_name"),
                                                 F.col("sales_type")], k)
    return (ranked.select("month", F.col("rank").cast("int").alias("rank"), "product_name",
                          "sales_type", "revenue", "year")
            .orderBy("month", "rank"))


def store_quarterly_growth(star: Star, year: int = 2019) -> DataFrame:
    """Whole-number revenue per store and quarter of a year, with growth over the store's previous row.

    Uses the fact's own store name. Quarters without sales are skipped, so
    the previous row may lie two quarters back; growth is computed on the
    rounded values and is null when the previous value is null or 0.
    """
    fact = filter_year(star.fact.select("store_id", "store_name", "order_date", "total_sales"), year)
    grouped = fact.groupBy(
        "store_id", "store_name", calendar_part("order_date", "year").alias("revenue_year"),
        calendar_part("order_date", "quarter").alias("revenue_quarter"),
    ).agg(F.sum("total_sales").alias("__revenue"))
    current = grouped.withColumn("current_quarter_revenue", round_half_even(money("__revenue"), 0))
    prev = previous_period("current_quarter_revenue", ["store_id"],
                           [F.col("revenue_quarter"), F.col("store_name")])
    out = (current.withColumn("previous_quarter_revenue", prev)
           .withColumn("revenue_growth_rate",
                       period_change(F.col("current_quarter_revenue"),
                                     F.col("previous_quarter_revenue"), 0)))
    return (out.select("store_id", "store_name", "revenue_year", "revenue_quarter",
                       "current_quarter_revenue", "previous_quarter_revenue", "revenue_growth_rate")
            .orderBy("store_id", "revenue_quarter", "store_name"))


def supplier_contribution(star: Star) -> DataFrame:
    """All-time sales per store name, supplier name and product name, to two places.

    The store name comes from the store dimension, the supplier and product
    names from the product dimension.
    """
    fact = star.fact.select("product_id", "store_id", "total_sales")
    named = star_join(star, fact, product=["supplier_name", "product_name"], store=True)
    grouped = named.groupBy("store_name", "supplier_name", "product_name").agg(
        F.sum("total_sales").alias("__total"))
    return (grouped.select("store_name", "supplier_name", "product_name",
                           round_half_even(money("__total"), 2).alias("total_sales"))
            .orderBy("store_name", "supplier_name", "product_name"))


def seasonal_product_sales(star: Star) -> DataFrame:
    """Sales per product name and season, the same season of all years pooled."""
    fact = star.fact.select("product_id", "order_date", "total_sales")
    named = star_join(star, fact, product=["product_name"])
    grouped = named.groupBy("product_name", season("order_date").alias("season")).agg(
        F.sum("total_sales").alias("__total"))
    return (grouped.select("product_name", money("__total").alias("total_sales"), "season")
            .orderBy(F.col("season"), F.col("total_sales").desc(), F.col("product_name")))


def monthly_revenue_volatility(star: Star, year: int = 2019) -> DataFrame:
    """Monthly revenue per store and supplier in a year, with the signed change from the previous row.

    The store name comes from the store dimension and the supplier name from
    the product dimension, so a supplier id under two names gives two rows
    in one month; they follow each other in the window order.
    """
    fact = filter_year(star.fact.select("product_id", "store_id", "supplier_id", "order_date",
                                        "total_sales"), year)
    named = star_join(star, fact, product=["supplier_name"], store=True)
    grouped = named.groupBy(
        "store_id", "store_name", "supplier_id", "supplier_name",
        calendar_part("order_date", "year").alias("revenue_year"),
        calendar_part("order_date", "month").alias("revenue_month"),
    ).agg(F.sum("total_sales").alias("__revenue"))
    revenue = money("__revenue")
    grouped = grouped.withColumn("__rev", revenue)
    prev = previous_period("__rev", ["store_id", "supplier_id"],
                           [F.col("revenue_year"), F.col("revenue_month"), F.col("supplier_name")])
    out = grouped.withColumn("__prev", prev)
    return (out.select(
        "store_id", "store_name", "supplier_id", "supplier_name", "revenue_year", "revenue_month",
        round_half_even(F.col("__rev"), 2).alias("current_month_revenue"),
        round_half_even(F.col("__prev"), 2).alias("previous_month_revenue"),
        period_change(F.col("__rev"), F.col("__prev"), 2).alias("revenue_volatility_percentage"))
        .orderBy("store_id", "supplier_id", "revenue_year", "revenue_month", "supplier_name"))


def product_affinity(star: Star, k: int = 5) -> DataFrame:
    """The k (order, product pair) groups with the most pairs of lines within one order.

    Ties go to the smaller order id, then product ids. The names come from
    the product dimension; one name pair may appear in several rows.
    """
    groups = pairs.order_product_pairs(star.fact.select("order_id", "product_id"))
    best = top_k(groups, [F.col("frequency").desc(), F.col("order_id"), F.col("product1_id"),
                          F.col("product2_id")], k)
    return name_product_pairs(star, best).orderBy(
        F.col("frequency").desc(), "order_id", "product1_id", "product2_id").select(
        "product1", "product2", "frequency")


def name_product_pairs(star: Star, pair_rows: DataFrame) -> DataFrame:
    """Attach product names to both sides of product pairs."""
    names = star.products.select("product_id", "product_name")
    small = star.small("products")
    first = names.select(F.col("product_id").alias("product1_id"),
                         F.col("product_name").alias("product1"))
    second = names.select(F.col("product_id").alias("product2_id"),
                          F.col("product_name").alias("product2"))
    out = lookup_join(pair_rows, first, "product1_id", "inner", small)
    return lookup_join(out, second, "product2_id", "inner", small)


def cross_order_pair_frequency(star: Star, k: int = 100) -> DataFrame:
    """The k product pairs found together in the most distinct orders."""
    counts = pairs.cross_order_pairs(star.fact.select("order_id", "product_id"))
    best = top_k(counts, [F.col("order_count").desc(), F.col("product1_id"), F.col("product2_id")], k)
    return (name_product_pairs(star, best)
            .select("product1_id", "product2_id", "product1", "product2", "order_count")
            .orderBy(F.col("order_count").desc(), "product1_id", "product2_id"))


def yearly_revenue_rollup(star: Star) -> DataFrame:
    """Revenue rolled up over store name, supplier name, product name and year.

    Five levels: leaf, per product, per supplier, per store and a grand
    total; rolled-up columns are null. The supplier name comes from the
    supplier dimension.
    """
    fact = star.fact.select("product_id", "store_id", "supplier_id", "order_date", "total_sales")
    named = star_join(star, fact, product=["product_name"], store=True,
                            supplier_from_suppliers=True)
    named = named.withColumn("revenue_year", calendar_part("order_date", "year"))
    rolled = rollup_sum(named, ["store_name", "supplier_name", "product_name", "revenue_year"],
                        "total_sales", "__revenue")
    return (rolled.select("store_name", "supplier_name", "product_name", "revenue_year",
                          money("__revenue").alias("yearly_revenue"))
            .orderBy(F.col("store_name").asc_nulls_first(), F.col("supplier_name").asc_nulls_first(),
                     F.col("product_name").asc_nulls_first(), F.col("revenue_year").asc_nulls_first()))


def half_year_product_sales(star: Star, year: int = 2019) -> DataFrame:
    """Revenue and quantity per product name for each half and the whole of a year."""
    fact = filter_year(star.fact.select("product_id", "order_date", "quantity_ordered",
                                        "total_sales"), year)
    named = star_join(star, fact, product=["product_name"]).withColumn(
        "__half", half_year("order_date"))
    first, second = F.col("__half") == 1, F.col("__half") == 2
    grouped = named.groupBy("product_name").agg(
        conditional_sum("total_sales", first).alias("h1r"),
        conditional_sum("quantity_ordered", first).alias("h1q"),
        conditional_sum("total_sales", second).alias("h2r"),
        conditional_sum("quantity_ordered", second).alias("h2q"),
        F.sum("total_sales").alias("yr"), F.sum("quantity_ordered").alias("yq"))
    return (grouped.select(
        "product_name", money("h1r").alias("h1_revenue"), F.col("h1q").cast("bigint").alias("h1_quantity"),
        money("h2r").alias("h2_revenue"), F.col("h2q").cast("bigint").alias("h2_quantity"),
        money("yr").alias("yearly_revenue"), F.col("yq").cast("bigint").alias("yearly_quantity"))
        .orderBy("product_name"))


def _spikes(star: Star, grain, grain_name: str, factor: int) -> DataFrame:
    """Sales per product and time grain, with the product's mean over its grains and a flag."""
    fact = star.fact.select("product_id", "order_date", "total_sales")
    per_grain = fact.groupBy("product_id", grain.alias(grain_name)).agg(
        F.sum("total_sales").alias("__sales"))
    with_totals = attach_group_totals(per_grain, ["product_id"], "__sales", star.small("products"))
    named = lookup_join(with_totals, star.products.select("product_id", "product_name"),
                        "product_id", "inner", star.small("products"))
    return named.select(
        "product_id", "product_name", grain_name, money("__sales").alias("__sales_d"),
        (money("__group_total") / F.col("__group_rows")).alias("__avg"),
        outlier_flag("__sales", "__group_total", "__group_rows", factor).alias("sales_flag"))


def product_sales_spikes(star: Star, factor: int = 2) -> DataFrame:
    """Sales per product and order timestamp, flagged when above ``factor`` times the product's mean.

    The mean covers all of the product's timestamps in all years, the tested
    one included. Normal rows are returned too.
    """
    out = _spikes(star, F.col("order_date"), "order_date", factor)
    return (out.select("product_name", "order_date", F.col("__sales_d").alias("daily_sales"),
                       F.col("__avg").alias("daily_avg_sales"), "sales_flag"))


def daily_product_spikes(star: Star, factor: int = 2) -> DataFrame:
    """Calendar-day sales per product, flagged against the product's mean daily sales."""
    out = _spikes(star, F.to_date("order_date"), "order_day", factor)
    return (out.select("product_id", "product_name", "order_day",
                       F.col("__sales_d").alias("day_sales"), F.col("__avg").alias("avg_day_sales"),
                       "sales_flag"))


def store_quarterly_sales_frame(star: Star) -> DataFrame:
    """Sales per store name (from the store dimension), year and quarter; no filter, no rounding."""
    fact = star.fact.select("store_id", "order_date", "total_sales")
    named = star_join(star, fact, store=True)
    grouped = named.groupBy("store_name", calendar_part("order_date", "year").alias("year"),
                            calendar_part("order_date", "quarter").alias("quarter")).agg(
        F.sum("total_sales").alias("__total"))
    return grouped.select("store_name", "year", "quarter", money("__total").alias("quarterly_sales"))


def store_quarterly_sales(star: Star, view_name: str = "store_quarterly_sales") -> DataFrame:
    """Publish store quarterly sales as a named view (replacing any earlier one) and read it back.

    A view keeps no order; readers sort it themselves.
    """
    return publish_view(store_quarterly_sales_frame(star), view_name)


def supplier_quarterly_share(star: Star) -> DataFrame:
    """Each supplier's revenue per store, year and quarter, and its share of the store's quarter.

    Store names come from the store dimension and supplier names from the
    supplier dimension. ``share_pct`` is the supplier's exact revenue over
    the store's exact quarterly revenue, times 100, rounded half to even to
    two places; null when the store's quarter sums to 0. The store total is
    a window over already grouped rows, so a partition holds one store's
    suppliers for one quarter.
    """
    fact = star.fact.select("store_id", "supplier_id", "order_date", "total_sales")
    named = star_join(star, fact, store=True, supplier_from_suppliers=True)
    grouped = named.groupBy("store_name", "supplier_name",
                            calendar_part("order_date", "year").alias("year"),
                            calendar_part("order_date", "quarter").alias("quarter")).agg(
        F.sum("total_sales").alias("__revenue"))
    store_total = F.sum("__revenue").over(Window.partitionBy("store_name", "year", "quarter"))
    with_total = grouped.withColumn("__store_total", store_total)
    share = F.try_divide(money("__revenue"), money("__store_total")) * F.lit(100.0)
    return (with_total.select(
        "store_name", "supplier_name", "year", "quarter", money("__revenue").alias("revenue"),
        money("__store_total").alias("store_revenue"),
        F.when(F.col("__store_total") != 0, round_half_even(share, 2)).alias("share_pct"))
        .orderBy("store_name", "year", "quarter", F.col("revenue").desc(),
                 F.col("supplier_name").asc_nulls_first()))


def customer_orders(fact: DataFrame, *measures: Column) -> DataFrame:
    """Measures of every customer's orders; the orders of one customer are spread over all tasks."""
    return spread(fact, "customer_id", "order_id").groupBy("customer_id", "order_id").agg(*measures)


def customer_first_purchase(star: Star) -> DataFrame:
    """Each buying customer's first purchase, with the customer's line and order counts.

    The first line is the earliest order time; ties go to the smaller
    product id, then store id, then order id. The choice is a ``min`` over a
    struct, taken within each order first and combined map-side after that, so a
    shared account on a large share of the orders is reduced within each task.
    """
    fact = star.fact.select("customer_id", "order_id", "order_date", "product_id", "store_id")
    first = F.min(F.struct("order_date", "product_id", "store_id", "order_id")).alias("__first")
    orders = customer_orders(fact, first, F.count(F.lit(1)).alias("lines"))
    grouped = orders.groupBy("customer_id").agg(
        F.min("__first").alias("__first"), F.sum("lines").alias("lines"), F.count("order_id").alias("orders"))
    return grouped.select(
        "customer_id", F.col("__first.order_date").alias("first_order_time"),
        F.col("__first.order_id").alias("first_order_id"),
        F.col("__first.product_id").alias("first_product_id"),
        F.col("__first.store_id").alias("first_store_id"), "lines", "orders")


def customer_cohort_retention(star: Star) -> DataFrame:
    """How many customers of each first-purchase month buy in each later month, and what they spend.

    Rows are summed by customer and month first, each within its task, so an account that
    is on a large share of all orders is one row a month from then on. Every customer of a
    cohort has a row in its first month, which gives the size of the cohort.
    """
    month = F.trunc("order_date", "month")
    buys = star.fact.groupBy("customer_id", month.alias("month")).agg(F.sum("total_sales").alias("spent"))
    buys = buys.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))  # a row for each month
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    known = F.col("customer_id").isNotNull()
    grouped = buys.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(known).alias("customers"), F.sum(F.when(known, F.col("spent"))).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return grouped.withColumn("cohort_size", size).where("customers > 0").select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), F.col("revenue").cast("double").alias("revenue"))


def revenue_by_gender_quarter(star: Star) -> DataFrame:
    """Revenue, units and lines per gender value as stored in the fact, year and quarter."""
    fact = star.fact.select("gender", "order_date", "quantity_ordered", "total_sales")
    grouped = fact.groupBy("gender", calendar_part("order_date", "year").alias("year"),
                           calendar_part("order_date", "quarter").alias("quarter")).agg(
        F.sum("total_sales").alias("__revenue"), F.sum("quantity_ordered").alias("__qty"),
        F.count(F.lit(1)).alias("lines"))
    return (grouped.select("gender", "year", "quarter", money("__revenue").alias("revenue"),
                           F.col("__qty").cast("bigint").alias("quantity"), "lines")
            .orderBy(F.col("gender").asc_nulls_first(), "year", "quarter"))


#: Sketch size of the distinct-customer estimate: 2^14 registers, about 0.8%
#: relative standard error; small groups stay in the sketch's exact list mode.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct_customers_by_store_quarter(star: Star) -> DataFrame:
    """Estimated distinct buying customers per store, year and quarter.

    Uses mergeable HyperLogLog sketches, combined map-side, so a store or a
    customer holding many rows costs no more than any other.
    """
    fact = star.fact.select("store_id", "customer_id", "order_date")
    grouped = fact.groupBy("store_id", calendar_part("order_date", "year").alias("year"),
                           calendar_part("order_date", "quarter").alias("quarter")).agg(
        F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_LG_K).alias("__sketch"))
    return (grouped.select("store_id", "year", "quarter",
                           F.hll_sketch_estimate("__sketch").cast("bigint").alias("customers"))
            .orderBy("store_id", "year", "quarter"))


#: Accuracy of the quantile summaries: rank error at most lines / 10000.
QUANTILE_ACCURACY = 10000


def approx_line_total_quantiles(star: Star) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales value per store.

    Each value is an actual line value of the store; summaries merge map-side.
    """
    fact = star.fact.select("store_id", F.col("total_sales").cast("double").alias("v"))
    grouped = fact.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"))
    return (grouped.select("store_id", "lines", F.col("__q")[0].alias("p50"),
                           F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
            .orderBy("store_id"))


def customer_segments(star: Star, parts: int = 5) -> DataFrame:
    """Score every customer from 1 to ``parts`` by how recently, how often and for how much they buy.

    A score is the customer's part among all customers in the order of that measure, the
    highest part best; equal values get equal scores.
    """
    shared_dir(star.fact.sparkSession)
    fact = star.fact.select("customer_id", "order_id", "order_date", "total_sales")
    orders = customer_orders(fact, F.max("order_date").alias("last_order"), F.sum("total_sales").alias("revenue"))
    customers = orders.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"), F.count("order_id").alias("orders"),
        F.sum("revenue").alias("revenue")).checkpoint()
    scores = {"recency_score": "last_order", "frequency_score": "orders", "revenue_score": "revenue"}
    return customers.select("customer_id", "last_order", "orders", money("revenue").alias("revenue"),
                            *[equal_part(customers, measure, parts).alias(name) for name, measure in scores.items()])


def match_returns(star: Star) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the same product, if there is one.

    Lines are compared within a day, and days by their last purchase, so a shared account
    that buys one product very often is spread over as many tasks as it has days.
    """
    key, day = ["customer_id", "product_id"], F.to_date("order_date").alias("day")
    lines = star.fact.where("quantity_ordered <> 0").select(
        *key, "order_id", "order_date", "quantity_ordered", "total_sales", day,
        F.when(F.col("quantity_ordered") > 0, F.struct("order_date", "order_id")).alias("purchase"))
    seconds = F.hour("order_date") * 3600 + F.minute("order_date") * 60 + F.date_part(F.lit("second"), "order_date")
    earlier = (Window.partitionBy(*key, "day").orderBy((seconds * 1_000_000).cast("long"))
               .rangeBetween(Window.unboundedPreceding, -1))
    returns = lines.withColumn("same_day", F.max("purchase").over(earlier)).where("quantity_ordered < 0").drop("purchase")
    days = lines.groupBy(*key, "day").agg(F.max("purchase").alias("purchase"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "day", F.max("purchase").over(before).alias("other_day"))
    found = returns.join(days, [*key, "day"]).withColumn("purchase", F.coalesce("same_day", "other_day"))
    return found.select("order_id", F.col("order_date").alias("return_date"), *key, "quantity_ordered", "total_sales",
                        F.col("purchase.order_id").alias("purchase_order_id"), F.col("purchase.order_date").alias("purchase_date"),
                        F.date_diff("order_date", "purchase.order_date").alias("days_since_purchase"))


def cross_sell_rules(star: Star) -> DataFrame:
    """Which products to offer with which others, from all product sets bought often in one order."""
    return baskets.cross_sell_rules(star.fact)


def product_demand_forecast(star: Star) -> DataFrame:
    """Expected and actual units of every product in the second half of 2020."""
    return demand.product_demand_forecast(star.fact)


def customer_recommendations(star: Star) -> DataFrame:
    """Ten products for every customer that they had not bought by the end of June 2020, best first."""
    return recommend.customer_recommendations(star.fact)


def fact_row_count(star: Star) -> DataFrame:
    """The number of sales fact rows, repeated rows counted each time."""
    return star.fact.agg(F.count(F.lit(1)).alias("row_count"))


def preview_table(table: DataFrame, n: int = 10, order: list | None = None) -> DataFrame:
    """Up to ``n`` rows of a table for a quick look; the first ``n`` in ``order`` when given."""
    return (table.orderBy(*order) if order else table).limit(n)
