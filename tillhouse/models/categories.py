"""Product category classification from product names and descriptions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    transform,
    try_divide,
    when,
)

from tillhouse.entities import INGESTED_AT, PRODUCTS
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint, union_by_name
from tillhouse.sources.shop import ShopData

# Bias token added to every product. Its weight is the log prior of each category.
_ANY_PRODUCT = ""


def _distinct_words() -> Column:
    """Return a product's distinct tokens, treating name and description as separate features."""

    def tokenize(column: str) -> Column:
        words = regexp_extract_all(lower(coalesce(column, lit(""))), lit(r"(?U)\w+"), 0)
        return array_distinct(words)

    name_tokens = transform(
        tokenize("product_name"), lambda word: concat(lit("name:"), word)
    )
    return concat(name_tokens, tokenize("description"))


def learn_word_weights(training: DataFrame) -> DataFrame:
    """Compute the additive log-odds weight of each `word` for each `label`.

    This is naive Bayes with each word weighted by its relative reduction in category entropy.
    Without that weighting, noise from the many filler words in a description would outweigh the
    few informative ones. Each window partition holds at most one row per category.
    """
    label = col("category").alias("label")
    prior = col("count") / training.agg(count("*")).scalar()
    priors = checkpoint(
        training.groupBy(label).count().select("label", prior.alias("prior"))
    )
    prior_entropy = priors.agg(-F.sum(col("prior") * log("prior"))).scalar()

    word_window = Window.partitionBy("word")
    words = training.select(label, explode(_distinct_words()).alias("word"))
    information_gain = greatest(
        1 - try_divide("uncertainty_left", prior_entropy), lit(0.0)
    )
    word_weights = (
        lookup(words.groupBy("word", "label").count(), priors, "label", "inner")
        .withColumn("share", col("count") / F.sum("count").over(word_window))
        .withColumn(
            "uncertainty_left", -F.sum(col("share") * log("share")).over(word_window)
        )
        .withColumn("evidence", information_gain * log1p(col("count") / col("prior")))
        .select("word", "label", "evidence")
    )
    bias_weights = priors.withColumns(
        {"word": lit(_ANY_PRODUCT), "evidence": log("prior")}
    )
    return union_by_name([word_weights, bias_weights.drop("prior")])


def predict_categories(products: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Return each product's most likely label and its probability, both null for an empty model."""
    product_cols = ["product_id", "category"]
    word = explode(array_append(_distinct_words(), _ANY_PRODUCT)).alias("word")
    return (
        lookup(products.select(*product_cols, word), word_weights, "word")
        .groupBy(*product_cols, "label")
        .agg(F.sum("evidence").alias("score"))
        .withColumn(
            "behind",
            F.max("score").over(Window.partitionBy(*product_cols)) - col("score"),
        )
        .groupBy(*product_cols)
        .agg(
            F.min(when(col("behind") == 0, col("label"))).alias("predicted_category"),
            (1 / F.sum(exp(-col("behind")))).alias("confidence"),
        )
    )


def product_category_prediction(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on categorised products ingested before `train_cutoff` and classify all the others.

    The predictions fill in missing categories in the product dimension. Newer products keep their
    stored `category` alongside the prediction, so a high-confidence mismatch suggests a bad entry.
    """
    products = ShopData(spark, data_dir).silver(PRODUCTS)
    is_training = isnotnull("category") & (col(INGESTED_AT) < lit(train_cutoff))
    word_weights = learn_word_weights(products.filter(is_training))
    return predict_categories(products.filter(~is_training), word_weights)
