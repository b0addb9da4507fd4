"""Exact monetary arithmetic. Amounts are integers or decimals, never floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTALLMENT_TYPE = "decimal(18,3)"
INSTALLMENT_TOTAL_TYPE = "decimal(38,3)"
FINE_TYPE = "decimal(18,2)"
FINE_TOTAL_TYPE = "decimal(38,2)"

_INSTALLMENT_LIMIT = Decimal(10) ** 15


def whole_units(amount: Column, divisor: Column | int) -> Column:
    """Integer-divide ``amount`` by ``divisor``, truncating toward zero."""
    return F.call_function("div", amount, F.lit(divisor))


def with_interest(amount: Column, factor: Column) -> Column:
    """Multiply an installment by ``factor``, rounding half-up. Return null on overflow."""
    return (amount * factor).try_cast(INSTALLMENT_TYPE)


def apply_compound_interest(amount: Column, factor: Column, periods: Column) -> Column:
    """Apply ``with_interest`` once per period. ``factor`` must be at least 1.

    Rounding in each period rules out a closed form. The work per row is still bounded regardless of
    ``periods``: an amount either never changes, or grows by at least two thirds of the rate per
    period and soon overflows the decimal type.
    """
    min_growth = F.pow(1 + (factor.cast("double") - 1) * 2 / 3, periods)
    return (
        F.when(
            amount.isNull()
            | (periods == 0)
            | (with_interest(amount, factor) == amount),
            amount,
        )
        .when(
            F.abs(amount) * min_growth <= F.lit(_INSTALLMENT_LIMIT),
            F.aggregate(
                F.array_repeat(factor, periods.cast("int")), amount, with_interest
            ),
        )
        .cast(INSTALLMENT_TYPE)
    )


def sum_or_zero(amount: Column | str, data_type: str) -> Column:
    """Sum ``amount``, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)
