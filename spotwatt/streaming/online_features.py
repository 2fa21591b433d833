"""Online lag and rolling features for serving each zone's next period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import is_finite
from spotwatt.functions.times import PERIODS, shift_timestamp
from spotwatt.operators.history import next_period_features
from spotwatt.settings import PRICE, ZONE, Settings
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.base import StreamJob

_STATE_SCHEMA = f"{ZONE} string, recent array<struct<ts: timestamp, record_id: bigint, {PRICE}: double>>"
_COMPACT_EVERY = 16


class OnlineFeatures(StreamJob):
    """Derives features from one stored row per zone, which holds enough recent prices for the longest lookback.

    A micro-batch only writes rows for the zones it contains. Prices are never retracted here, so a price evicted
    from the lookback window is never needed again.
    """

    name = "online_features"
    sources = ("price_feed",)

    def __init__(self, workspace: Workspace, settings: Settings):
        super().__init__(workspace, settings)
        self._zones = self._table(
            "zones", _STATE_SCHEMA, [ZONE], compact_every=_COMPACT_EVERY
        )

    def recent_prices(self) -> DataFrame:
        """Return the retained prices, one row per zone and timestamp."""
        return self._zones.read().select(ZONE, F.inline("recent"))

    def process(self, batch_df: DataFrame) -> None:
        new_prices = batch_df.filter(is_finite(PRICE)).select(
            ZONE, "ts", "record_id", PRICE
        )
        zone_state = self._zones.read(
            lambda df: df.join(new_prices.select(ZONE).distinct(), ZONE, "left_semi")
        )
        # Spark applies the row_number limit within each task before the shuffle, which reduces skew from hot zones.
        self._zones.upsert(
            new_prices.unionByName(zone_state.select(ZONE, F.inline("recent")))
            .groupBy(ZONE, "ts")
            .agg(
                F.max("record_id").alias("record_id"),
                F.max_by(PRICE, "record_id").alias(PRICE),
            )
            .withColumn(
                "age",
                F.row_number().over(Window.partitionBy(ZONE).orderBy(F.desc("ts"))),
            )
            .filter(f"age <= {self.settings.features.longest_look_back}")
            .groupBy(ZONE)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("ts", "record_id", PRICE)), asc=False
                ).alias("recent")
            )
        )

    def read(self) -> DataFrame:
        config = self.settings.features
        features = next_period_features(
            f"recent.{PRICE}", config.lag_periods, config.rolling_windows
        )
        next_ts = shift_timestamp(
            F.col("recent")[0]["ts"], PERIODS[self.settings.ingest.resolution]
        )
        return (
            self._zones.read()
            .withColumns({"next_ts": next_ts, **features})
            .drop("recent")
        )
