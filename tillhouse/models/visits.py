"""Purchase propensity scoring at the start of a visit."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dayname,
    isnotnull,
    lead,
    lit,
    log1p,
)

from tillhouse.analytics.web import read_valid_clicks
from tillhouse.functions.clicks import is_event, event_time_if
from tillhouse.functions.dates import HOUR, time_bucket, utc_date, is_within_duration
from tillhouse.models.regression import fit_glm, with_lifts
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint
from tillhouse.sources.shop import ShopData


def build_visit_features(clicks: DataFrame) -> DataFrame:
    """Build point-in-time visit features, labelled by whether a purchase followed within an hour.

    A click with a channel starts a visit. Visitor history is aggregated by hour, which bounds each
    window partition to one row per hour. History features use only hours before the visit's own.
    """
    clicks = clicks.withColumn("hour", time_bucket("event_ts", HOUR))
    visitor_window = Window.partitionBy("visitor_id").orderBy("hour")
    history_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_activity = (
        clicks.filter(isnotnull("channel") | is_event("purchase"))
        .groupBy("visitor_id", "hour")
        .agg(
            F.min(event_time_if("purchase")).alias("first_purchase"),
            F.max(event_time_if("purchase")).alias("last_purchase"),
            bool_or(isnotnull("channel")).alias("visited"),
            bool_or(isnotnull("customer_id")).alias("had_account"),
        )
        .withColumns(
            {
                "earlier_visits": count_if("visited").over(history_window),
                "earlier_purchases": count("first_purchase").over(history_window),
                "known_before": count_if("had_account").over(history_window) > 0,
                "later_purchase": lead("first_purchase").over(visitor_window),
            }
        )
    )
    visit_starts = (
        drop_rows_with_nulls(clicks, "channel")
        .groupBy("visitor_id", "hour", col("event_ts").alias("visit_start"))
        .agg(
            F.min("channel").alias("channel"),
            F.min("context.device").alias("device"),
            bool_or(isnotnull("customer_id")).alias("signed_in"),
        )
    )
    purchased_same_hour = col("last_purchase") > col("visit_start")
    purchased = purchased_same_hour | is_within_duration(
        "visit_start", "later_purchase", HOUR
    )
    return lookup(
        visit_starts, hourly_activity, ["visitor_id", "hour"], "inner"
    ).select(
        *visit_starts.drop("hour").columns,
        dayname(utc_date("visit_start")).alias("weekday"),
        "earlier_visits",
        "earlier_purchases",
        "known_before",
        purchased.eqNullSafe(True).alias("purchased"),
    )


def visit_purchase_scores(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 3, 1, tzinfo=UTC)
) -> DataFrame:
    """Return the one-hour purchase probability and actual outcome of each visit from `now` on.

    A logistic regression is trained on visits whose one-hour label window closed before `now`.
    Scores use only features available at the start of a visit, so they can be used in real time.
    """
    visits = checkpoint(
        build_visit_features(read_valid_clicks(ShopData(spark, data_dir)))
    )
    is_training = col("visit_start") < lit(now - HOUR)
    categorical_cols = ["channel", "device", "weekday"]
    visits = checkpoint(
        with_lifts(
            visits, visits.filter(is_training), col("purchased"), categorical_cols
        )
    )
    features = [
        col("signed_in"),
        col("signed_in") | col("known_before"),
        col("earlier_visits") > 0,
        log1p("earlier_visits"),
        log1p("earlier_purchases"),
        *(col(f"{name}_lift") for name in categorical_cols),
    ]
    probability = fit_glm(
        visits.filter(is_training), col("purchased"), "binomial", features
    )
    return visits.filter(col("visit_start") >= lit(now)).select(
        "visitor_id",
        "visit_start",
        probability.alias("purchase_probability"),
        "purchased",
    )
