"""Numeric cleaning. Throughout the library, missing values are always represented as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, or return null if it is invalid.

    A plain cast would also accept Java literals such as ``12f`` and ``0x1p3``.
    """
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def format_four_decimals(col_name: str) -> Column:
    """Format a column to four decimal places, or as ``nan``, ``inf`` or ``-inf``. Null becomes an empty string."""
    # Java rounds 0.00005 as a tie, although the double is slightly above the midpoint.
    return F.expr(
        f"""case when {col_name} is null then '' when isnan({col_name}) then 'nan'
        when {col_name} = double('inf') then 'inf' when {col_name} = double('-inf') then '-inf'
        else format_number(if(abs({col_name}) = 0.00005d, 2 * {col_name}, {col_name}), '0.0000') end"""
    )


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full bigint range."""
    divisor_lit = F.lit(divisor)
    return F.call_function(
        "div", as_column(value) - F.pmod(value, divisor_lit), divisor_lit
    )


def deterministic_sum(expr: str) -> Column:
    """Sum a SQL expression so that the floating-point result is independent of row order.

    Each value is split into high and low parts at 2^-20. For values of typical magnitude, both parts sum without
    rounding error, so content digests of the sums stay stable.
    """
    high_part = f"rint(({expr}) * 1048576) / 1048576"
    return F.expr(f"sum({high_part}) + sum(({expr}) - {high_part})")
