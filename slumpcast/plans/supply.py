"""The batting analyses applied to shipped order lines, with suppliers or parts as the entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slumpcast.jobs.forecast import run_forecast
from slumpcast.learning.forest import ForestSettings
from slumpcast.operators.distribution import build_distribution_report
from slumpcast.operators.labels import build_training_table
from slumpcast.operators.slumps import slump_features
from slumpcast.panels import shipping
from slumpcast.panels.shipping import PARTS, SUPPLIERS
from slumpcast.sources.catalog import load
from slumpcast.workspace import new_output_path


def supplier_slump_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly supplier totals and slump features (few accepted or many returned lines)."""
    daily_shipments = shipping.aggregate_daily_shipments(
        load(spark, data_dir, "lineitem"), SUPPLIERS
    )
    return slump_features(daily_shipments, SUPPLIERS, shipping.SHIPPING_SLUMPS)


def supplier_volume_distribution(
    spark: SparkSession, data_dir: str, minimum: int = 25
) -> DataFrame:
    """Report the yearly accepted-line distribution across suppliers with at least ``minimum``."""
    shipments = shipping.prepare_shipments(load(spark, data_dir, "lineitem"))
    output_cols = ("accepted", "accepted_rate", "shipped")
    return build_distribution_report(
        shipments, *SUPPLIERS.series, "accepted_flag", output_cols, minimum
    )


def part_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training table for parts, whose shipments are sparse and skip years."""
    daily_shipments = shipping.aggregate_daily_shipments(
        load(spark, data_dir, "lineitem"), PARTS
    )
    return build_training_table(daily_shipments, shipping.PART_ACCEPTANCE)


def supplier_forecast(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Run the end-to-end forecast job to predict each supplier's accepted lines next year."""
    daily_shipments = shipping.aggregate_daily_shipments(
        load(spark, data_dir, "lineitem"), SUPPLIERS
    )
    output_path = new_output_path(spark, "forecast")
    settings = ForestSettings(seed=seed)
    return run_forecast(
        daily_shipments, shipping.SUPPLIER_ACCEPTANCE, output_path, settings=settings
    )
