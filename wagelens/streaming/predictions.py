"""Streaming job that predicts pay for candidate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagelens.model.forest import SalaryModel
from wagelens.model.prediction import predict
from wagelens.streaming.runtime import Schedule, write_batch

PREDICTION_SCHEMA = "profile_id bigint, unseen_city boolean, unseen_degree boolean, monthly_pay bigint, annual_pay bigint"


def start_predicting(
    profiles: DataFrame, schedule: Schedule, output: str, model: SalaryModel
) -> StreamingQuery:
    """Append one pay prediction per incoming profile, using the same loaded model for every micro-batch."""
    schedule.require_own(profiles.sparkSession, output)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            predict(model, batch_df).drop("predicted_pay"),
            output,
            "pay estimates",
            batch_id,
        )

    return schedule.each_batch(profiles, score_batch)
