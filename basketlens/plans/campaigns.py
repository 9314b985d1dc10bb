"""Mailing lists: which customers get which campaign, in what order and with which offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import reports
from basketlens.operators.models import LTV_PARAMS, TreeParams
from basketlens.plans.forecasts import forecast_customer_value
from basketlens.plans.modeling import in_parallel
from basketlens.plans.presets import NOTEBOOK, Preset
from basketlens.plans.products import cross_sell_offers
from basketlens.plans.segments import segmented_customers
from basketlens.plans.transactions import load_clean
from basketlens.sources import new_output_dir


def plan_campaigns(
    spark: SparkSession, data_dir: str, preset: Preset = NOTEBOOK, value_params: TreeParams = LTV_PARAMS
) -> DataFrame:
    """The campaigns of every segmented customer; each campaign's list is a folder of its own, ``campaign=<name>``."""
    load_clean(spark, data_dir)  # all three read it
    customers, forecasts, offers = in_parallel(
        [
            lambda: segmented_customers(spark, data_dir, preset),
            lambda: forecast_customer_value(spark, data_dir, value_params),
            lambda: cross_sell_offers(spark, data_dir),
        ]
    )
    recommendations = reports.segment_recommendations(reports.segment_report(customers))
    lists = reports.plan_campaigns(customers, recommendations, forecasts, offers)
    path = new_output_dir(spark, "campaigns")
    lists.write.partitionBy("campaign").parquet(path)
    return spark.read.schema(lists.schema).parquet(path).select(*lists.columns)
