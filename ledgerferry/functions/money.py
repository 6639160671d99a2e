"""Exact decimal arithmetic on amounts and quantities. Nulls are treated as 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, try_divide, when

# Result types wide enough to hold any total without rounding.
QUANTITY_TYPE = "decimal(38,3)"
AMOUNT_TYPE = "decimal(38,4)"
AMOUNT_TIMES_QUANTITY_TYPE = "decimal(38,7)"
AVERAGE_COST_TIMES_QUANTITY_TYPE = "decimal(38,13)"


def zero_if_null(value: Column | str) -> Column:
    # Use a tinyint literal to avoid widening a decimal type.
    return coalesce(value, expr("0Y"))


def sum_or_zero(value: Column | str, result_type: str = AMOUNT_TYPE) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value)).cast(result_type)


def gross_margin(
    amount: Column | str, unit_cost: Column | str, quantity: Column | str
) -> Column:
    return zero_if_null(amount) - zero_if_null(unit_cost) * zero_if_null(quantity)


def vat_amount(with_vat: Column | str, before_vat: Column | str) -> Column:
    return zero_if_null(with_vat) - zero_if_null(before_vat)


def stock_unit_cost(average_cost: Column, cost_price: Column) -> Column:
    """Return the weighted average cost, falling back to the cost price if it is null or 0."""
    return zero_if_null(when(average_cost != 0, average_cost).otherwise(cost_price))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
