"""Merge and aggregate generation by production type from overlapping yearly download chunks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null, floor_div, deterministic_sum
from spotwatt.functions.times import is_time_zone
from spotwatt.operators import weeks
from spotwatt.operators.series import Series
from spotwatt.runtime import materialise
from spotwatt.settings import ZONE, require_known

# Keywords that identify each source in a production type label.
SOURCE_KEYWORDS = {
    "wind": ("wind",),
    "solar": ("solar",),
    "coal": ("coal", "lignite"),
    "gas": ("gas",),
    "nuclear": ("nuclear",),
    "hydro": ("hydro",),
}

_SECONDS_PER_YEAR = 31_556_952
# Number of units whose one-byte source bitmasks fit in a bigint.
_UNITS_PER_ROW = 8


def clip_to_chunk_year(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows within their chunk's requested local year, including midnight on January 1 at both ends.

    Zones that are unlisted or have an invalid time zone are dropped. Per-row time zone lookups
    are slow, so they are skipped for rows more than a few days inside the year boundaries.
    """
    time_zones = zones.filter(is_time_zone("time_zone")).select(ZONE, "time_zone")
    in_year_interior = f"1970 + unix_seconds(ts) / {_SECONDS_PER_YEAR} - chunk_year between 0.01d and 0.99d"
    start, end = (
        f"try_make_timestamp(try_add(chunk_year, {n}), 1, 1, 0, 0, 0, time_zone)"
        for n in (0, 1)
    )
    return (
        feed.join(time_zones, ZONE)
        .filter(f"{in_year_interior} or (ts >= {start} and ts <= {end})")
        .drop("time_zone")
    )


def merge_chunks(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one history per unit from the latest chunk per zone and timestamp, even if that chunk omits some units.

    Overlaps are rare. They are materialised first so Spark knows their size and can filter out superseded
    rows in the scan stage. Deduplication runs only after repartitioning by unit and week: nearly all rows are
    distinct, so map-side deduplication would make each scan task hold its entire split in memory and spill.
    """
    clipped = clip_to_chunk_year(feed, zones)
    chunks = clipped.groupBy(ZONE, "ts").agg(
        F.min("chunk_seq").alias("oldest"), F.max("chunk_seq").alias("latest")
    )
    overlaps = materialise(chunks.filter("oldest < latest").drop("oldest"), "overlaps")
    latest_df = clipped.join(overlaps, [ZONE, "ts"], "left").filter(
        "latest is null or chunk_seq = latest"
    )
    columns = [
        ZONE,
        "unit_id",
        "ts",
        "measure_kind",
        "psr_type",
        finite_or_null("mw").alias("mw"),
        "chunk_seq",
    ]
    repartitioned = latest_df.select(*columns, weeks.week_number()).repartition(
        ZONE, "unit_id", weeks.NUMBER
    )
    return repartitioned.distinct().drop(weeks.NUMBER)


def compute_generation_mix(
    feed: DataFrame,
    zones: DataFrame,
    sources: Sequence[str],
    series: Series = Series((ZONE,)),
    by_zone: bool = False,
) -> DataFrame:
    """Sum the merged chunks into ``<source>_mw`` per zone and timestamp, with a ``synthetic`` flag.

    A label that matches two sources counts towards both. A source with no readings is 0 if the zone
    reports it at any other timestamp, and null otherwise.

    Use ``by_zone`` when each zone's distinct readings fit in a single task. The sums then share their partitioning
    with the downstream per-zone operations, which saves a shuffle.
    """
    require_known("generation source", sources, SOURCE_KEYWORDS)
    columns = [f"{source}_mw" for source in sources]
    sums = _sum_latest_chunk(clip_to_chunk_year(feed, zones), sources, by_zone)
    flagged = series.measured(feed).aggregate(
        sums,
        totals={f"_has_{name}": ("max", f"{name} is not null") for name in columns},
    )
    fill_exprs = [
        f"if(_has_{name}, coalesce({name}, 0), null) as {name}" for name in columns
    ]
    return flagged.selectExpr(ZONE, "ts", *fill_exprs, "synthetic")


def _sum_latest_chunk(
    clipped: DataFrame, sources: Sequence[str], by_zone: bool
) -> DataFrame:
    """Aggregate every chunk before selecting the latest, to avoid a self-join on the largest table."""
    bits = {source: 1 << position for position, source in enumerate(sources)}
    chunk_sums = (
        _deduplicate_readings(clipped, bits, by_zone)
        .groupBy(ZONE, "ts", "chunk_seq")
        .agg(
            F.expr("bool_or(synthetic) as synthetic"),
            *(
                deterministic_sum(f"if(sources & {bit} > 0, mw, null)").alias(
                    f"{name}_mw"
                )
                for name, bit in bits.items()
            ),
        )
    )
    latest_exprs = [
        F.expr(f"max_by({name}, chunk_seq) as {name}")
        for name in chunk_sums.columns[3:]
    ]
    has_generation = "synthetic is not null"
    return chunk_sums.groupBy(ZONE, "ts").agg(*latest_exprs).filter(has_generation)


def _deduplicate_readings(
    clipped: DataFrame, bits: Mapping[str, int], by_zone: bool
) -> DataFrame:
    """Return one generation reading per unit, timestamp and chunk, with a ``sources`` bitmask from its label.

    A plain ``distinct`` would shuffle every row of the largest table. Instead, units with adjacent IDs are packed
    into one row, one slot each. Duplicates collapse into the same slot, and several times fewer rows are shuffled.
    Null rows are kept where a chunk has no generation at a timestamp, because it still supersedes older chunks.
    Rows are co-located by zone and timestamp before unpacking, so the sums need no further shuffle.
    """
    partition_keys = [ZONE] if by_zone else [ZONE, "ts"]
    conditions = [
        " or ".join(
            f"contains(label, '{keyword}')" for keyword in SOURCE_KEYWORDS[source]
        )
        for source in bits
    ]
    source_mask = " + ".join(
        f"if({cond}, {bit}L, 0L)"
        for cond, bit in zip(conditions, bits.values(), strict=True)
    )
    slots_sql = ", ".join(
        f"max(if(slot = {slot}, mw, null))" for slot in range(_UNITS_PER_ROW)
    )
    return (
        clipped.withColumns(
            {
                "label": F.lower("psr_type"),
                "mw": F.coalesce(finite_or_null("mw"), F.lit(0.0)),
                "slot": F.expr(
                    f"if(measure_kind = 'generation', int(pmod(unit_id, {_UNITS_PER_ROW})), null)"
                ),
            }
        )
        .groupBy(ZONE, "ts", "chunk_seq", floor_div("unit_id", _UNITS_PER_ROW))
        .agg(
            F.expr(
                "bool_or(if(slot is null, null, data_source = 'synthetic')) as synthetic"
            ),
            F.expr(f"bit_or(shiftleft({source_mask}, 8 * slot)) as source_bytes"),
            F.expr(f"array({slots_sql}) as readings"),
        )
        .select(ZONE, "ts", "chunk_seq", "synthetic", "source_bytes", "readings")
        .repartition(*partition_keys)
        .selectExpr(
            ZONE,
            "ts",
            "chunk_seq",
            "synthetic",
            "source_bytes",
            "posexplode(readings) as (slot, mw)",
        )
        .filter("mw is not null or synthetic is null")
        .withColumn("sources", F.expr("shiftright(source_bytes, 8 * slot)"))
    )
