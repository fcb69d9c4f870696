"""The star schema as a bundle of DataFrames.

:class:`Star` holds the four dimensions and the sales fact. It can be built
from the raw input tables (everything derived lazily, in one plan per
query) or from the tables a warehouse build wrote. It also remembers, per
dimension, whether that dimension was measured small enough to broadcast,
so each dimension is measured at most once per bundle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import dimensions, enrich
from retailstar.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, measured_bytes_of
from retailstar.sources import tables


@dataclass
class Star:
    """Dimensions and fact of the warehouse."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    suppliers: DataFrame
    fact: DataFrame
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
    _small: dict = field(default_factory=dict, repr=False)

    def small(self, name: str) -> bool:
        """Whether dimension ``name`` is proven small enough to broadcast (measured once)."""
        if name not in self._small:
            self._small[name] = fits_broadcast(getattr(self, name), self.broadcast_limit)
        return self._small[name]

    def measure(self, names: list[str]) -> None:
        """Measure several dimensions in one job and remember which are small."""
        todo = {n: getattr(self, n) for n in names if n not in self._small}
        if todo:
            for name, size in measured_bytes_of(todo).items():
                self._small[name] = size <= self.broadcast_limit

    def with_fact(self, fact: DataFrame) -> "Star":
        """The same dimensions over another fact."""
        return Star(self.customers, self.products, self.stores, self.suppliers, fact,
                    self.broadcast_limit, dict(self._small))


def dimensions_from_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four dimensions derived from the raw product and customer files."""
    products = dimensions.load_products(tables.product_file(spark, tables_dir))
    customers = dimensions.load_customers(tables.customer_file(spark, tables_dir))
    return {
        "customers": customers,
        "products": products,
        "stores": dimensions.derive_stores(products),
        "suppliers": dimensions.derive_suppliers(products),
    }


def star_from_tables(spark: SparkSession, tables_dir: str) -> Star:
    """The star over the raw tables: dimensions loaded, feed typed and enriched."""
    dims = dimensions_from_tables(spark, tables_dir)
    star = Star(fact=None, **dims)
    star.measure(["products", "customers"])  # reports that look up stores or suppliers measure those
    typed = enrich.type_transactions(tables.order_feed(spark, tables_dir))
    star.fact = enrich.enrich_transactions(typed, star.products, star.customers,
                                           star.small("products"), star.small("customers"))
    return star


def star_from_catalog(spark: SparkSession, database: str) -> Star:
    """The star over tables written by a warehouse build."""
    return Star(customers=spark.table(f"{database}.customers"),
                products=spark.table(f"{database}.products"),
                stores=spark.table(f"{database}.stores"),
                suppliers=spark.table(f"{database}.suppliers"),
                fact=spark.table(f"{database}.sales_fact"))
