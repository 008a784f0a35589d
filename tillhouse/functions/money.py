"""Column expressions for order line amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_multiply,
    when,
)

MONEY_DECIMAL_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return quantity times unit price, or null if either is null. Refunds are negative."""
    return col("quantity") * col("unit_price")


def exact_line_amount() -> Column:
    """Return `line_amount` as a decimal, with the price rounded half up to cents.

    Rankings use decimals because floating-point sums depend on row order, which would make ties
    nondeterministic. An amount that does not fit a decimal fails the job instead of being dropped.
    """
    amount = try_multiply(
        col("quantity").cast("decimal(19,0)"),
        col("unit_price").try_cast(MONEY_DECIMAL_TYPE),
    )
    error_message = concat(
        lit("no exact amount can hold "), line_amount().cast("string")
    )
    return coalesce(amount, when(line_amount().isNotNull(), raise_error(error_message)))


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinity with null, since one non-finite value would corrupt a model."""
    return when(F.abs(amount) < float("inf"), amount)
