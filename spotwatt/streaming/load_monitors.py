"""Streaming monitors for gaps and publication lag in the load feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import PERIODS, to_microseconds, period_number, utc_date
from spotwatt.operators.frames import union_by_name
from spotwatt.settings import LOAD, ZONE, Settings
from spotwatt.storage.keyed_table import DELETED
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.base import DAY_KEYS, DAY_SCHEMA, StreamJob, days_touched


class GapAlerts(StreamJob):
    """Detects load feed gaps that are too long to fill. Late rows split or close an alert, regardless of delay.

    Only the intervals between gaps (islands) are stored, not individual timestamps, because a timestamp inside
    an existing interval cannot affect any alert.
    """

    name = "gap_alerts"
    sources = ("load_feed",)

    def __init__(self, workspace: Workspace, settings: Settings):
        super().__init__(workspace, settings)
        self._longest_step = (settings.ingest.max_gap_periods + 1) * PERIODS[
            settings.ingest.resolution
        ]
        schema = f"{ZONE} string, resumed_ts timestamp, until_ts timestamp, last_seen_ts timestamp"
        self._stretches = self._table("stretches", schema, [ZONE, "resumed_ts"])

    def process(self, batch_df: DataFrame) -> None:
        # Pre-aggregate into time buckets too short to hide a gap, so even a dense feed has few rows per zone and day.
        new_intervals = (
            batch_df.filter(is_finite(LOAD))
            .groupBy(ZONE, period_number("ts", self._longest_step))
            .agg(F.min("ts").alias("resumed_ts"), F.max("ts").alias("until_ts"))
            .selectExpr(ZONE, "resumed_ts", "until_ts", "false as is_stored")
        )
        stored_intervals = self._stretches.read(
            lambda df: df.join(batch_df.select(ZONE).distinct(), ZONE, "left_semi")
        )
        zone_window = Window.partitionBy(ZONE).orderBy(
            "resumed_ts", F.desc("is_stored")
        )
        starts_interval = f"seen is null or unix_micros(resumed_ts) - unix_micros(seen) > {to_microseconds(self._longest_step)}"
        merged = (
            union_by_name(
                [new_intervals, stored_intervals.withColumn("is_stored", F.lit(True))]
            )
            .withColumn(
                "seen",
                F.max("until_ts").over(
                    zone_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn("opens", F.expr(starts_interval))
            .withColumn("stretch", F.count_if("opens").over(zone_window))
            .withColumn(
                "ends", F.max("until_ts").over(Window.partitionBy(ZONE, "stretch"))
            )
        )
        is_unchanged = "opens and ends = until_ts and seen <=> last_seen_ts"
        changes = merged.filter(
            f"if(is_stored, not ({is_unchanged}), opens)"
        ).selectExpr(
            ZONE,
            "resumed_ts",
            "ends as until_ts",
            "seen as last_seen_ts",
            f"not opens as {DELETED}",
        )
        self._stretches.upsert(changes)

    def read(self) -> DataFrame:
        intervals_after_gap = self._stretches.read().filter("last_seen_ts is not null")
        gap_seconds_expr = "(unix_micros(resumed_ts) - unix_micros(last_seen_ts)) div 1000000 as gap_seconds"
        return intervals_after_gap.selectExpr(
            ZONE, "last_seen_ts", "resumed_ts", gap_seconds_expr
        )


class PublicationLag(StreamJob):
    """Compares the first-arrival delay of load values with the lag assumed by the features, per zone and day."""

    name = "publication_lag"
    sources = ("load_feed",)

    def __init__(self, workspace: Workspace, settings: Settings):
        super().__init__(workspace, settings)
        self._assumed = (
            settings.features.availability_lags.get(LOAD, 0)
            * PERIODS[settings.ingest.resolution]
        )
        self._arrivals = self._table(
            "arrivals",
            f"{DAY_SCHEMA}, ts timestamp, landed_at timestamp",
            [*DAY_KEYS, "ts"],
            {"landed_at": "min(landed_at)"},
        )
        self._days = self._table(
            "days",
            f"{DAY_SCHEMA}, n_times bigint, n_late bigint, mean_delay_minutes double, max_delay_minutes double",
            DAY_KEYS,
        )

    def process(self, batch_df: DataFrame) -> None:
        arrivals = batch_df.filter(is_finite(LOAD)).withColumn(
            "delivery_date", utc_date("ts")
        )
        self._arrivals.upsert(arrivals)
        micros_per_minute = to_microseconds(timedelta(minutes=1))
        with days_touched(arrivals) as filter_affected_days:
            self._days.upsert(
                self._arrivals.read(filter_affected_days)
                .withColumn("delay", F.expr("unix_micros(landed_at) - unix_micros(ts)"))
                .groupBy(*DAY_KEYS)
                .agg(
                    F.expr("count(*) as n_times"),
                    F.expr(
                        f"count_if(delay > {to_microseconds(self._assumed)}) as n_late"
                    ),
                    F.expr(f"avg(delay) / {micros_per_minute} as mean_delay_minutes"),
                    F.expr(f"max(delay) / {micros_per_minute} as max_delay_minutes"),
                )
            )

    def read(self) -> DataFrame:
        return self._days.read()
