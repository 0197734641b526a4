"""Means and percentages rounded to two decimal places, with ties rounded away from zero.

Doubles are treated as their printed decimal value, so the mean of 1.00 and 1.01 is 1.01. Summing
doubles misses such ties and depends on the partitioning; summing decimals is several times slower.
String arguments are column names or SQL expressions, so catalog views can share the definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint

# Multiples of this size are summed separately, so the sum of the residuals cannot overflow.
_BLOCK_SIZE = 2**20
_STEPS_PER_THOUSANDTH = "1e15"


def exact_mean_sql(value: str) -> str:
    """Return the SQL expression for `exact_mean`."""
    return _mean_from_sums_sql(*_sums(value))


def exact_mean(value: str) -> Column:
    """Aggregate the non-null values into a rounded mean; null if there are none."""
    return expr(exact_mean_sql(value))


def percentage_sql(numerator: str, denominator: str) -> str:
    """Return the SQL expression for `percentage`."""
    return f"(({numerator} * 20000 + {denominator}) div nullif({denominator} * 2, 0)) / 100"


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage; null if the denominator is zero."""
    return expr(percentage_sql(numerator, denominator))


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract two values with two decimal places, rounding away floating-point error."""
    return rint((left - right) * 100) / 100


@dataclass(frozen=True)
class ExactMean:
    """The mean of a double column, as partial aggregates that can be stored and merged later."""

    column: str

    @property
    def parts(self) -> dict[str, str]:
        """Names and types of the partial aggregate columns."""
        return {
            f"{self.column}_count": "bigint",
            f"{self.column}_thousandths": "bigint",
            f"{self.column}_remainder": "double",
            f"{self.column}_blocks": "double",
        }

    def partial(self) -> list[Column]:
        """Return expressions that compute the partial aggregates from raw values."""
        return [
            expr(f"{agg_sql} AS {name}")
            for agg_sql, name in zip(_sums(self.column), self.parts)
        ]

    def combined(self) -> list[Column]:
        """Return expressions that merge rows of partial aggregates."""
        return [expr(f"sum({name}) AS {name}") for name in self.parts]

    def result(self) -> Column:
        """Compute the rounded mean from one row of partial aggregates."""
        return expr(_mean_from_sums_sql(*self.parts))


def _sums(value: str) -> list[str]:
    """Return SQL aggregates for the count and the sums of blocks, thousandths and remainders.

    Only values with over three decimal places, or of at least one block, need a slow decimal cast.
    """

    def sum_by_magnitude(small_expr: str, large_expr: str) -> str:
        return f"sum(if(abs({value}) >= {_BLOCK_SIZE}, {large_expr}, {small_expr}))"

    thousandths = f"bigint(rint(({value}) * 1000))"
    has_remainder = f"rint(({value}) * 1000) / 1000 != ({value})"
    remainder = f"double(cast({value} AS decimal(25, 18)) * 1000 - {thousandths})"
    block_residual = (
        f"coalesce(try_cast({value} AS decimal(38, 12)) % {_BLOCK_SIZE}, 0)"
    )
    return [
        f"count({value})",
        sum_by_magnitude(thousandths, f"bigint({block_residual} * 1000)"),
        sum_by_magnitude(
            f"if({has_remainder}, rint({remainder} * {_STEPS_PER_THOUSANDTH}), NULL)",
            f"rint(double({block_residual} * 1000 % 1) * {_STEPS_PER_THOUSANDTH})",
        ),
        sum_by_magnitude("0D", f"rint((({value}) - {block_residual}) / {_BLOCK_SIZE})"),
    ]


def _mean_from_sums_sql(
    count: str, thousandths: str, remainder: str, blocks: str
) -> str:
    """Return SQL that computes the rounded mean from partial aggregates using integer division.

    Rounding ties fall on whole thousandths, so the total can be truncated to that precision.
    Beyond 2^53 rounding is skipped: a double has no fractional part, and integers would overflow.
    """
    carry = f"coalesce({remainder}, 0) / {_STEPS_PER_THOUSANDTH}"
    biased_thousandths = f"""({thousandths} + if(
        {blocks} * {_BLOCK_SIZE * 1000} + {thousandths} + {carry} < 0,
        ceil({carry}) - {count} * 5,
        floor({carry}) + {count} * 5
    ))"""
    biased_total = f"(cast({blocks} AS decimal(25, 0)) * {_BLOCK_SIZE * 1000} + {biased_thousandths})"
    # The first branch is only a fast path: typical groups skip the second's slow decimal division.
    return f"""CASE
        WHEN {blocks} = 0 THEN ({biased_thousandths} div nullif({count} * 10, 0)) / 100
        WHEN abs({blocks}) < {count} * {2**53 // _BLOCK_SIZE}D
            THEN ({biased_total} div ({count} * 10)) / 100
        ELSE ({blocks} + {thousandths} / {_BLOCK_SIZE * 1000}) / nullif({count}, 0) * {_BLOCK_SIZE}
    END"""
