"""Streaming upserts of price and load data that handle new days, duplicate downloads and late corrections."""

from pyspark.sql import DataFrame

from spotwatt.functions.numbers import finite_or_null
from spotwatt.operators.feeds import filter_since
from spotwatt.settings import LOAD, PRICE, ZONE, Settings
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.base import StreamJob, latest_record_merge_rules


class PriceStore(StreamJob):
    """Maintains the latest price record and the first arrival time for each zone and timestamp."""

    name = "price_store"
    sources = ("price_feed",)

    def __init__(self, workspace: Workspace, settings: Settings):
        super().__init__(workspace, settings)
        self._prices = self._table(
            "prices",
            f"""{ZONE} string, ts timestamp, {PRICE} double,
                record_id bigint, landed_at timestamp, first_landed_at timestamp""",
            [ZONE, "ts"],
            {
                **latest_record_merge_rules("record_id", PRICE, "landed_at"),
                "first_landed_at": "min(first_landed_at)",
            },
        )

    def process(self, batch_df: DataFrame) -> None:
        records = filter_since(batch_df, self.settings.ingest.start_date)
        self._prices.upsert(
            records.withColumns(
                {PRICE: finite_or_null(PRICE), "first_landed_at": records.landed_at}
            )
        )

    def read(self) -> DataFrame:
        return self._prices.read()


class AlignedFeeds(StreamJob):
    """Merges the independent price and load streams into one row per zone and timestamp."""

    name = "aligned_feeds"
    sources = ("price_feed", "load_feed")

    def __init__(self, workspace: Workspace, settings: Settings):
        super().__init__(workspace, settings)
        self._aligned = self._table(
            "aligned",
            f"{ZONE} string, ts timestamp, {PRICE} double, price_record bigint, {LOAD} double, load_record bigint",
            [ZONE, "ts"],
            {
                **latest_record_merge_rules("price_record", PRICE),
                **latest_record_merge_rules("load_record", LOAD),
            },
        )

    def process(self, batch_df: DataFrame) -> None:
        records = filter_since(batch_df, self.settings.ingest.start_date).selectExpr(
            "*",
            "if(source = 'price_feed', record_id, null) as price_record",
            "if(source = 'load_feed', record_id, null) as load_record",
        )
        self._aligned.upsert(
            records.withColumns(
                {PRICE: finite_or_null(PRICE), LOAD: finite_or_null(LOAD)}
            )
        )

    def read(self) -> DataFrame:
        is_complete_expr = f"{PRICE} is not null and {LOAD} is not null as is_complete"
        return self._aligned.read().selectExpr(
            ZONE, "ts", PRICE, LOAD, is_complete_expr
        )
