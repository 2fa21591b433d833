"""Convert prices from local currencies to EUR."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import utc_date
from spotwatt.operators.frames import join_dimension
from spotwatt.settings import PRICE, ZONE


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line with a non-null price per zone and timestamp, by file ID and then line number."""
    latest_line = F.expr(
        "max_by(struct(price, currency), struct(file_id, line_number)) as line"
    )
    return (
        lines.filter("price is not null")
        .groupBy(ZONE, "ts")
        .agg(latest_line)
        .select(ZONE, "ts", "line.*")
    )


def convert_to_eur(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest valid rate as of each price's UTC date, and the EUR price. Both are null if no rate applies.

    Rates are exploded over their validity range, with at most one row per currency and day, which
    turns the as-of join into an equi-join. Prices after the last rate join on that rate's date.
    """
    valid_rates = (
        rates.filter(is_finite("units_per_eur"))
        .filter("units_per_eur > 0 and currency <> 'EUR'")
        .distinct()
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = valid_rates.withColumn(
        "_until", F.coalesce(next_rate_date - 1, "rate_date")
    ).selectExpr(
        "currency",
        "explode(sequence(rate_date, _until)) as _day",
        "rate_date",
        "units_per_eur",
    )
    last_dates = valid_rates.groupBy("currency").agg(
        F.max("rate_date").alias("_last_day")
    )
    keyed = join_dimension(prices, last_dates, ["currency"], "left").withColumn(
        "_day", F.least(utc_date("ts"), "_last_day")
    )
    rate_sql = "if(currency = 'EUR', 1, units_per_eur)"
    return keyed.join(daily_rates, ["currency", "_day"], "left").selectExpr(
        *prices.columns,
        "rate_date",
        f"{rate_sql} as units_per_eur",
        f"price / {rate_sql} as {PRICE}",
    )
