"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACTS = "kit_sales_extracts"
RESPONSES = "kit_sales_responses"
LEGACY = "kit_sales_legacy"
CATALOGUE = "product_catalogue"
CLASSIFIER = "product_classifier"
PLANS = "contracting_plans"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
