"""Approximate aggregations using mergeable sketches whose size does not grow with the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.finance.records import parse_complete_sales
from tidymill.functions.dates import format_month

# 2**14 registers: at most 8 kB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_product_sketches(ledger: DataFrame, folder: str) -> None:
    """Append one HyperLogLog sketch of the products sold per country and month to a Parquet folder."""
    sketches = (
        parse_complete_sales(ledger, "month", "product", optional=("country",))
        .groupBy("country", F.col("month").alias("sale_month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("product", _HLL_LG_CONFIG_K).alias("products"),
        )
    )
    sketches.withColumn("sale_month", format_month("sale_month")).write.mode(
        "append"
    ).parquet(folder)


def estimate_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct product count per country and month or year, using only the stored sketches."""
    month = F.col("sale_month")
    return (
        spark.read.parquet(folder)
        .withColumn("sale_period", F.explode(F.array(month, month.substr(1, 4))))
        .groupBy("country", "sale_period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("n_products"),
        )
    )


def estimate_sales_quantiles(ledger: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of sales per month and segment, within a relative rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx("sales", list(_QUANTILES.values()), accuracy)
    return (
        parse_complete_sales(ledger, "month", "sales", optional=("segment",))
        .groupBy(F.col("month").alias("sale_month"), "segment")
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
        .withColumn("sale_month", format_month("sale_month"))
    )
