"""Jobs over the RAW and FINAL layers built from the partner tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.context import PINNED_CLOCK
from twofold.functions.dates import DEFAULT_FORMATS
from twofold.plans import layers
from twofold.sources.tables import A_ORDER, B_ORDER, source_a, source_b


def raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """RAW: every partner row cleaned, one birth-date format guessed for the layer."""
    return layers.raw_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                            a_order=A_ORDER, b_order=B_ORDER)


def raw_layer_explicit_formats(spark: SparkSession, folder: str) -> DataFrame:
    """RAW with each birth date parsed on its own against dashes, then slashes."""
    return layers.raw_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                            date_formats=DEFAULT_FORMATS)


def final_layer(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL: matched pairs older than 18, fields by source priority."""
    return layers.final_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                              a_order=A_ORDER, b_order=B_ORDER)


def final_layer_explicit_formats(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL with each resolved birth date parsed on its own (dashes, slashes)."""
    return layers.final_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                              date_formats=DEFAULT_FORMATS)


def final_layer_name_left(spark: SparkSession, folder: str) -> DataFrame:
    """FINAL with NAME taken from partner A whenever A has a name column."""
    return layers.final_layer(source_a(spark, folder), source_b(spark, folder), PINNED_CLOCK,
                              a_order=A_ORDER, b_order=B_ORDER, name_policy="left")
