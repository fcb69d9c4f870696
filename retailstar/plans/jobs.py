"""Ready-to-run jobs over a folder of raw input tables.

Each function takes a session and the folder holding ``product_file``,
``customer_file``, ``order_feed`` and ``feed_text`` and returns a DataFrame.
Jobs that write (warehouse builds, loads, exports) write under the shared
folder of the session (``spark.checkpoint.dir``), each run in a new folder,
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar import schemas
from retailstar.operators import dimensions, enrich
from retailstar.plans import audits, maintenance, recommend, reports, warehouse
from retailstar.plans.star import star_from_catalog, star_from_tables
from retailstar.session import new_work_dir
from retailstar.sources import sinks, tables
from retailstar.sources.text_feed import read_transactions as split_feed_text

# ---------------------------------------------------------------- dimensions


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.load_products(tables.product_file(spark, tables_dir))


def _written(spark: SparkSession, location: str | None, **frames: DataFrame) -> DataFrame:
    """Write each frame as a table under a database of its own and read the first one back."""
    location = location or new_work_dir(spark, "dimension")
    database = f"retail_{location.rsplit('-', 1)[-1]}"
    warehouse.create_database(spark, database, location)
    for table, frame in frames.items():
        warehouse.save_table(frame, database, table, f"{location}/{table}")
    return spark.table(f"{database}.{next(iter(frames))}")


def load_customers(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the customer dimension, the first line per customer id, and read it back."""
    return _written(spark, location, customers=dimensions.load_customers(tables.customer_file(spark, tables_dir)))


def load_products(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the product dimension, the first line per product id, and read it back.

    Lines whose price text is unreadable go to the table ``unreadable_prices`` beside it.
    """
    lines = tables.product_file(spark, tables_dir)
    return _written(spark, location, products=dimensions.load_products(lines),
                    unreadable_prices=dimensions.unreadable_price_lines(lines))


def derive_stores(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the store dimension and read it back; fails when a store id has two names."""
    return _written(spark, location, stores=dimensions.derive_stores(_products(spark, tables_dir)))


def derive_suppliers(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the supplier dimension, one name per id from its lowest product id, and read it back."""
    return _written(spark, location, suppliers=dimensions.derive_suppliers(_products(spark, tables_dir)))


def store_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ids that carry more than one store name."""
    return dimensions.store_name_conflicts(_products(spark, tables_dir))


def supplier_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier ids that carry more than one name, with the name kept."""
    return dimensions.supplier_name_conflicts(_products(spark, tables_dir))


def dropped_dimension_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension file lines that a keyed load ignores."""
    return dimensions.dropped_dimension_lines(tables.customer_file(spark, tables_dir),
                                              tables.product_file(spark, tables_dir))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product line's price text read as a number, or null."""
    return dimensions.price_lines(tables.product_file(spark, tables_dir))


# ---------------------------------------------------------------- feed


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded feed text split into the five transaction fields."""
    return split_feed_text(tables.feed_text(spark, tables_dir))


def type_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed typed and flagged."""
    return enrich.type_transactions(tables.order_feed(spark, tables_dir))


def parse_order_date_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order-time text in the feed with the time it reads as."""
    return audits.order_time_catalogue(tables.order_feed(spark, tables_dir))


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact: typed feed rows joined to products and customers and priced."""
    return star_from_tables(spark, tables_dir).fact


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed feed rows with an unknown product or customer."""
    star = star_from_tables(spark, tables_dir)
    typed = enrich.type_transactions(tables.order_feed(spark, tables_dir))
    return enrich.rejected_transactions(typed, star.products, star.customers,
                                        star.small("products"), star.small("customers"))


def _typed_uploaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.type_uploaded_lines(split_feed_text(tables.feed_text(spark, tables_dir),
                                                      keep_line=True))


def uploaded_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded feed lines that cannot be typed, with the first failing field."""
    return enrich.uploaded_line_quarantine(_typed_uploaded(spark, tables_dir))


def repeated_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines delivered more than once."""
    return audits.repeated_feed_lines(tables.order_feed(spark, tables_dir))


def late_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file, lines that arrived more than a day after their order time."""
    return audits.late_feed_lines(tables.order_feed(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file, rows loaded, rejected and malformed, and revenue loaded."""
    star = star_from_tables(spark, tables_dir)
    return audits.feed_reconciliation(tables.order_feed(spark, tables_dir), star)


# ---------------------------------------------------------------- reports


def _report(fn, **params):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(star_from_tables(spark, tables_dir), **params)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


top_product_revenue = _report(reports.top_product_revenue)
store_quarterly_growth = _report(reports.store_quarterly_growth)
supplier_contribution = _report(reports.supplier_contribution)
seasonal_product_sales = _report(reports.seasonal_product_sales)
monthly_revenue_volatility = _report(reports.monthly_revenue_volatility)
product_affinity = _report(reports.product_affinity)
yearly_revenue_rollup = _report(reports.yearly_revenue_rollup)
half_year_product_sales = _report(reports.half_year_product_sales)
product_sales_spikes = _report(reports.product_sales_spikes)
store_quarterly_sales = _report(reports.store_quarterly_sales)
monthly_top_products = _report(reports.monthly_top_products)
cross_order_pair_frequency = _report(reports.cross_order_pair_frequency)
daily_product_spikes = _report(reports.daily_product_spikes)
revenue_by_gender_quarter = _report(reports.revenue_by_gender_quarter)
supplier_quarterly_share = _report(reports.supplier_quarterly_share)
customer_first_purchase = _report(reports.customer_first_purchase)
approx_distinct_customers_by_store_quarter = _report(reports.approx_distinct_customers_by_store_quarter)
approx_line_total_quantiles = _report(reports.approx_line_total_quantiles)
fact_row_count = _report(reports.fact_row_count)
customer_cohort_retention = _report(reports.customer_cohort_retention)
customer_segments = _report(reports.customer_segments)
match_returns = _report(reports.match_returns)
cross_sell_rules = _report(reports.cross_sell_rules)
product_demand_forecast = _report(reports.product_demand_forecast)
customer_recommendations = _report(reports.customer_recommendations)


def order_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product pairs within each order with their number of line pairs."""
    from retailstar.operators.pairs import order_product_pairs as pairs_of
    return pairs_of(star_from_tables(spark, tables_dir).fact)


def preview_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten rows of the sales fact."""
    return reports.preview_table(star_from_tables(spark, tables_dir).fact, 10)


# ---------------------------------------------------------------- warehouse jobs


def build_warehouse(spark: SparkSession, tables_dir: str, database: str = "retail_warehouse",
                    location: str | None = None, reset: bool = True) -> DataFrame:
    """Build the warehouse from the raw files; one row per table with its row count."""
    location = location or new_work_dir(spark, "warehouse")
    return warehouse.build_warehouse(spark, tables.customer_file(spark, tables_dir),
                                     tables.product_file(spark, tables_dir), database, location,
                                     reset=reset)


def _fresh_warehouse(spark: SparkSession, tables_dir: str, purpose: str):
    location = new_work_dir(spark, purpose)
    database = f"retail_{location.rsplit('-', 1)[-1]}"
    warehouse.build_warehouse(spark, tables.customer_file(spark, tables_dir),
                              tables.product_file(spark, tables_dir), database, location, reset=True)
    return database, location


def _outputs(database: str, location: str) -> warehouse.LoadOutputs:
    return warehouse.LoadOutputs(fact_table=f"{database}.sales_fact",
                                 reject_path=f"{location}/rejects",
                                 quarantine_path=f"{location}/quarantine",
                                 csv_path=f"{location}/fact_csv",
                                 staging_path=f"{location}/staging")


def loaded_warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[str, str, warehouse.LoadOutputs]:
    """Build a new warehouse and run the load job once; returns its database, folder and outputs."""
    database, location = _fresh_warehouse(spark, tables_dir, purpose)
    outputs = _outputs(database, location)
    warehouse.load_sales_fact(tables.order_feed(spark, tables_dir), star_from_catalog(spark, database), outputs)
    spark.catalog.refreshTable(outputs.fact_table)
    return database, location, outputs


def load_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a warehouse, run the load job once and read the sales fact back."""
    database, _, _ = loaded_warehouse(spark, tables_dir, "load")
    return spark.table(f"{database}.sales_fact").select(*schemas.STORED_FACT_COLUMNS)


def load_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded, rejected and quarantined by one load of the whole feed."""
    database, location = _fresh_warehouse(spark, tables_dir, "progress")
    star = star_from_catalog(spark, database)
    counts = warehouse.load_sales_fact(tables.order_feed(spark, tables_dir), star,
                                       _outputs(database, location))
    return spark.createDataFrame(
        [(counts.rows_loaded, counts.rows_rejected, counts.rows_malformed)],
        "rows_loaded bigint, rows_rejected bigint, rows_malformed bigint")


def append_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the enriched feed to an empty fact twice (a run and its rerun) and read it back."""
    database, _ = _fresh_warehouse(spark, tables_dir, "append")
    fact = star_from_tables(spark, tables_dir).fact
    sinks.append_fact(fact, f"{database}.sales_fact")
    sinks.append_fact(fact, f"{database}.sales_fact")
    spark.catalog.refreshTable(f"{database}.sales_fact")
    return spark.table(f"{database}.sales_fact").select(*schemas.STORED_FACT_COLUMNS)


def export_fact_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sales fact as a CSV folder and read it back as text."""
    path = new_work_dir(spark, "export") + "/fact_csv"
    sinks.export_fact_csv(star_from_tables(spark, tables_dir).fact, path)
    return sinks.read_fact_csv(spark, path)


def erase_repeated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a warehouse, erase every customer who is on two or more lines of the customer file, and read the fact back."""
    database, location, outputs = loaded_warehouse(spark, tables_dir, "erase")
    listed = tables.customer_file(spark, tables_dir).groupBy("customer_id").count().where("count > 1")
    maintenance.erase_customers(listed, database, {"rejects": outputs.reject_path, "quarantine": outputs.quarantine_path,
                                                   "staging": outputs.staging_path}, outputs.csv_path, location)
    return spark.table(outputs.fact_table).select(*schemas.STORED_FACT_COLUMNS)


def load_uploaded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, type and validate uploaded feed text, enrich it and append it to a new warehouse's fact."""
    from retailstar.plans.uploads import load_uploaded_feed as load_uploads
    database, location = _fresh_warehouse(spark, tables_dir, "uploads")
    star = star_from_catalog(spark, database)
    load_uploads(tables.feed_text(spark, tables_dir), star, _outputs(database, location))
    spark.catalog.refreshTable(f"{database}.sales_fact")
    return spark.table(f"{database}.sales_fact").select(*schemas.FACT_COLUMNS)


def warehouse_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse, load the feed, run the ten reports and publish each as a view.

    Returns one row per report: its view name and row count.
    """
    from retailstar.plans.runs import run_reports
    database, location = _fresh_warehouse(spark, tables_dir, "reports")
    star = star_from_catalog(spark, database)
    warehouse.load_sales_fact(tables.order_feed(spark, tables_dir), star, _outputs(database, location))
    spark.catalog.refreshTable(f"{database}.sales_fact")
    return run_reports(spark, star_from_catalog(spark, database), f"{location}/reports")

