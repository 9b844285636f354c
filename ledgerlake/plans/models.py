"""Model jobs over a data folder: load duration forecast and stall risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import load_models as ops
from ledgerlake.plans.params import AS_OF
from ledgerlake.sources.tables import Tables


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of every load, with a warning for loads expected to be slow."""
    return ops.load_duration_model(Tables(spark, data_dir).load_headers)


def stall_risk_model(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Risk of stalling of every load still running, learned from finished loads and their logs."""
    t = Tables(spark, data_dir)
    return ops.stall_risk_model(t.load_headers, t.load_events, as_of)
