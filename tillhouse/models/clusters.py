"""Behavioural customer clustering, to complement customers' self-declared segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.analytics.customers import SCORING_DATE, compute_rfm_metrics
from tillhouse.functions.money import finite_or_null
from tillhouse.gold.facts import read_order_sales
from tillhouse.runtime import checkpoint_and_measure
from tillhouse.sources.shop import ShopData


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], clusters: int, seed: int
) -> DataFrame:
    """Add a `cluster_id` by running k-means on non-negative feature columns.

    Features are log-transformed so that outliers do not dominate the clusters, then standardised
    so that each has equal weight.
    """
    checkpointed, stats = checkpoint_and_measure(
        df,
        count=count("*"),
        **{f"mean_{name}": avg(log1p(name)) for name in feature_cols},
        **{f"spread_{name}": stddev_pop(log1p(name)) for name in feature_cols},
    )
    if not stats["count"]:
        return checkpointed.withColumn("cluster_id", lit(0))

    def standardise(name: str) -> Column:
        return (log1p(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)

    features = checkpointed.withColumn(
        "features", array_to_vector(array(*map(standardise, feature_cols)))
    )
    model = KMeans(k=clusters, seed=seed, tol=0.02, predictionCol="cluster_id").fit(
        features
    )
    return model.transform(features).drop("features")


def customer_value_clusters(
    spark: SparkSession,
    data_dir: str,
    scoring_day: date = SCORING_DATE,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM) before `scoring_day`.

    Returns one row per buyer with the three metrics and a cluster ID. The IDs are arbitrary labels.
    Spend is clamped to zero for buyers whose refunds exceed their payments.
    """
    sales = read_order_sales(ShopData(spark, data_dir))
    rfm = compute_rfm_metrics(sales, scoring_day, finite_or_null(col("order_total")))
    clamped_rfm = rfm.withColumn("monetary", greatest("monetary", lit(0.0)))
    return assign_clusters(
        clamped_rfm, ["recency_days", "frequency", "monetary"], clusters, seed
    )
