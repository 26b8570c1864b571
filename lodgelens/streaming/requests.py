"""Streaming jobs that monitor and score price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.pricing.model import PriceModel
from lodgelens.pricing.requests import price_valid_requests, validate_requests
from lodgelens.streaming.sinks import StreamConfig, TotalsTable, write_batch


def traffic_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the sink table for `start_monitor`."""
    return TotalsTable(spark, path, ["request_date", "request_hour"])


def start_monitor(
    requests: DataFrame, path: str, run: StreamConfig, box: BoundingBox = MARKET_BOX
) -> StreamingQuery:
    """Start counting total and invalid requests per hour. Late requests are counted by event time."""
    hourly_stats = (
        validate_requests(requests, box)
        .groupBy(
            F.expr("date(requested_at) AS request_date"),
            F.expr("hour(requested_at) AS request_hour"),
        )
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(NOT valid) AS invalid_requests"),
            F.expr("avg(IF(valid, accommodates, NULL)) AS avg_accommodates"),
        )
    )
    return traffic_table(requests.sparkSession, path).follow(hourly_stats, run)


def start_scoring(
    requests: DataFrame,
    model_path: str,
    recommendations_path: str,
    rejects_path: str,
    run: StreamConfig,
    box: BoundingBox = MARKET_BOX,
) -> StreamingQuery:
    """Start scoring each valid request once with the saved model, quarantining invalid ones with rejection reasons."""
    model = PriceModel.load(requests.sparkSession, model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = price_valid_requests(model, batch_df)
        recommendations = scored.selectExpr(
            "request_id", "int(accommodates) AS accommodates", "recommended_price"
        )
        write_batch(recommendations, recommendations_path, batch_id)
        write_batch(batch_df.filter("NOT valid").drop("valid"), rejects_path, batch_id)

    return run.for_each_batch(validate_requests(requests, box), score_batch)
