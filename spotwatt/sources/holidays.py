"""Seed data for the ``holiday_rules`` table."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.runtime import create_local_df
from spotwatt.sources.tables import SCHEMAS

# Poland's public holidays: name, month, day and days after Easter Sunday.
POLISH_HOLIDAYS = (
    ("New Year's Day", 1, 1, None),
    ("Epiphany", 1, 6, None),
    ("Easter Sunday", None, None, 0),
    ("Easter Monday", None, None, 1),
    ("Labour Day", 5, 1, None),
    ("Constitution Day", 5, 3, None),
    ("Pentecost", None, None, 49),
    ("Corpus Christi", None, None, 60),
    ("Assumption Day", 8, 15, None),
    ("All Saints' Day", 11, 1, None),
    ("Independence Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
    ("Second Day of Christmas", 12, 26, None),
)


def polish_holiday_rules(spark: SparkSession, country: str = "PL") -> DataFrame:
    """Return Poland's holiday rules. ``country`` should match the code used for Poland in the zones table."""
    return create_local_df(
        spark, SCHEMAS["holiday_rules"], [(country, *rule) for rule in POLISH_HOLIDAYS]
    )
