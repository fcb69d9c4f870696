"""Run all ten warehouse reports and publish their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.plans import reports
from retailstar.plans.star import Star

#: The ten reports with the parameters the warehouse runs them with.
REPORTS = {
    "top_product_revenue": lambda s: reports.top_product_revenue(s, year=2019, k=5),
    "store_quarterly_growth": lambda s: reports.store_quarterly_growth(s, year=2019),
    "supplier_contribution": reports.supplier_contribution,
    "seasonal_product_sales": reports.seasonal_product_sales,
    "monthly_revenue_volatility": lambda s: reports.monthly_revenue_volatility(s, year=2019),
    "product_affinity": lambda s: reports.product_affinity(s, k=5),
    "yearly_revenue_rollup": reports.yearly_revenue_rollup,
    "half_year_product_sales": lambda s: reports.half_year_product_sales(s, year=2019),
    "product_sales_spikes": lambda s: reports.product_sales_spikes(s, factor=2),
    "store_quarterly_sales": reports.store_quarterly_sales_frame,
}


def run_reports(spark: SparkSession, star: Star, output_dir: str) -> DataFrame:
    """Write every report to ``output_dir/<name>``, publish it as a view of that name, and count it.

    Returns one row per report: ``report`` and ``row_count``.
    """
    counts = []
    for name, report in REPORTS.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        report(star).write.mode("errorifexists").parquet(path)
        published = spark.read.parquet(path)
        published.createOrReplaceTempView(name)
        counts.append(published.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
