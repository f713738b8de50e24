"""Exact decimal arithmetic and labelling expressions for reports."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    count,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TOTAL_TYPE = DecimalType(28, 2)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def quotient(dividend: Column, divisor: Column) -> Column:
    """Divide by a positive divisor, rounding half away from zero to two decimals. Return null if the divisor is 0.

    Spark's ``avg`` and ``/`` keep only a few extra decimal places, so double rounding can be off by a cent in
    large groups. Integer division in hundredths is exact for any group size.
    """
    hundredths = call_function(
        "div", F.abs(dividend) * 200 + divisor, nullif(divisor, lit(0)) * 2
    )
    return when(dividend < 0, -hundredths).otherwise(hundredths) * lit(Decimal("0.01"))


def avg_money(amount: Column | str) -> Column:
    """Average the non-null amounts in a group to the nearest cent, returning null if there are none."""
    return quotient(F.sum(amount), count(amount)).cast("decimal(18,2)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals."""
    return quotient(part * 100, total).cast("decimal(5,2)")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions in order, or an empty array if none match."""
    empty_array = array().cast("array<string>")
    return concat(
        *[
            when(condition, lit([label])).otherwise(empty_array)
            for label, condition in conditions.items()
        ]
    )


def translate(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``label`` in ``mapping``, returning null if it is not found."""
    return coalesce(*[when(label == key, value) for key, value in mapping.items()])
