"""Jobs over scoring requests: validation, field extraction, error summary and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import models as ml
from shoplens.operators import requests as ops
from shoplens.plans.common import table


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scoring request's first validation error, or its five parsed feature values."""
    return ops.validate_requests(table(spark, base_dir, "score_requests"))


def extract_json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request body: the number of top-level keys and each feature field that is a JSON number."""
    return ops.extract_json_fields(table(spark, base_dir, "score_requests"))


def request_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring requests per validation error code ('ok' for valid ones)."""
    return ops.request_error_summary(table(spark, base_dir, "score_requests"))


def request_model(spark: SparkSession, base_dir: str):
    """The request classifier: L2 logistic regression (C = 1) on the labelled rows' binary target."""
    model = ml.fit_logistic(table(spark, base_dir, "fit_rows"), "target", C=1.0)
    return model.stages[-1]


def score_request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and score every request of the table; each gets a status and a JSON response."""
    return ops.score_requests(table(spark, base_dir, "score_requests"), request_model(spark, base_dir))
