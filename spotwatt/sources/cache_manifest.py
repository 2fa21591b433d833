"""Parser for each zone's JSON cache manifest, which holds metadata about previous weather downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.json_values import json_number, parse_strict_json
from spotwatt.functions.times import parse_zoned_time
from spotwatt.settings import ZONE


def parse_manifest_entries(zones: DataFrame) -> DataFrame:
    """Return ``source``, ``first_ts``, ``last_ts``, ``row_count`` and ``variables`` for each zone and cached site.

    A malformed manifest yields no entries, and a field that can't be parsed is null.
    """
    entries_by_site = F.try_variant_get(
        parse_strict_json("cache_manifest"), "$", "map<string, variant>"
    )
    entries = zones.select(
        ZONE, F.explode(entries_by_site).alias("site", "entry")
    ).filter("not is_variant_null(entry)")
    row_count = json_number(F.try_variant_get("entry", "$.row_count", "variant"))
    return entries.select(
        ZONE,
        "site",
        F.try_variant_get("entry", "$.source", "string").alias("source"),
        parse_zoned_time(F.try_variant_get("entry", "$.date_range[0]", "string")).alias(
            "first_ts"
        ),
        parse_zoned_time(F.try_variant_get("entry", "$.date_range[1]", "string")).alias(
            "last_ts"
        ),
        F.when(row_count == F.rint(row_count), row_count.try_cast("bigint")).alias(
            "row_count"
        ),
        F.try_variant_get("entry", "$.variables", "array<string>").alias("variables"),
    )
