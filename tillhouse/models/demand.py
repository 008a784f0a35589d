"""Forecasting daily orders per subcategory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.entities import PRODUCTS
from tillhouse.gold.dimensions import DEFAULT_CALENDAR
from tillhouse.gold.facts import read_sales
from tillhouse.models import BACKTEST_START
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint_and_measure
from tillhouse.sources.shop import ShopData

SERIES_KEYS = ("category", "subcategory")

# Exponential decay half-lives, in weeks. The shop total has enough volume to track recent weeks
# closely; subcategory shares and weekly seasonality are noisier but change slowly.
_TOTAL_HALF_LIFE = 2
_SHARE_HALF_LIFE = 8
_WEEKDAY_HALF_LIFE = 26


def forecast(demand: DataFrame, today: date, days: int) -> DataFrame:
    """Forecast each series as weekly shop total * series share * weekday share.

    `demand` holds `orders` per series and `day`, omitting days without orders. All three factors
    are exponentially weighted over the weeks before `today`, with missing days treated as zero.
    """
    orders, day = col("orders"), col("day")
    weeks_ago = when(day < today, floor((datediff(lit(today), day) - 1) / 7))

    def weighted_orders(half_life: int) -> Column:
        return orders * F.pow(0.5, weeks_ago / half_life)

    def sum_for_weekday(weekday: int) -> Column:
        return zeroifnull(
            F.sum(when(F.weekday(day) == weekday, weighted_orders(_WEEKDAY_HALF_LIFE)))
        )

    demand, stats = checkpoint_and_measure(
        demand,
        weeks=zeroifnull(F.max(weeks_ago)) + 1,
        recent=zeroifnull(F.sum(weighted_orders(_TOTAL_HALF_LIFE))),
        all_series=zeroifnull(F.sum(weighted_orders(_SHARE_HALF_LIFE))),
        **{f"weekday_{weekday}": sum_for_weekday(weekday) for weekday in range(7)},
    )
    total_weight = sum(0.5 ** (age / _TOTAL_HALF_LIFE) for age in range(stats["weeks"]))
    weekly_total = stats["recent"] / total_weight
    weekday_totals = [stats[f"weekday_{weekday}"] for weekday in range(7)]
    weekday_share = try_divide(
        lit(weekday_totals)[F.weekday(day)], lit(sum(weekday_totals))
    )
    series_share = try_divide(
        F.sum(weighted_orders(_SHARE_HALF_LIFE)), lit(stats["all_series"])
    )
    return (
        demand.filter(day < today)
        .groupBy(*SERIES_KEYS)
        .agg(series_share.alias("share"))
        .withColumn(
            "day", explode(sequence(lit(today), lit(today + timedelta(days - 1))))
        )
        .join(demand.filter(day >= today), [*SERIES_KEYS, "day"], "left")
        .select(
            *SERIES_KEYS,
            day.alias("forecast_date"),
            (weekly_total * col("share") * weekday_share).alias("forecast_orders"),
            zeroifnull(orders).alias("actual_orders"),
        )
    )


def subcategory_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date = BACKTEST_START,
    days: int = 28,
    history_start: date = DEFAULT_CALENDAR.first_day,
) -> DataFrame:
    """Forecast daily orders per subcategory for `days` days from `today`, for inventory planning.

    An order counts once for each subcategory it contains. The model is fitted only on sales before
    `today`, so comparing the forecast with `actual_orders` is an out-of-sample backtest.
    """
    shop = ShopData(spark, data_dir)
    sales = read_sales(shop)
    in_period = col("order_date").between(history_start, today + timedelta(days - 1))
    categorised_products = drop_rows_with_nulls(shop.silver(PRODUCTS), *SERIES_KEYS)
    demand = (
        lookup(sales.filter(in_period), categorised_products, "product_id", "inner")
        .groupBy(*SERIES_KEYS, col("order_date").alias("day"))
        .agg(count_distinct("order_id").alias("orders"))
    )
    return forecast(demand, today, days)
