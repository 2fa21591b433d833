"""Streaming request scoring and accuracy monitoring for served predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import utc_date
from spotwatt.models.scoring import Champions
from spotwatt.operators.frames import join_dimension, union_by_name
from spotwatt.operators.metrics import ERROR
from spotwatt.operators.requests import (
    RequestRules,
    accepted_objects,
    rejected_requests,
)
from spotwatt.runtime import cached, run_concurrently, spread
from spotwatt.settings import PRICE, ZONE, Settings
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.base import (
    DAY_KEYS,
    DAY_SCHEMA,
    StreamJob,
    days_touched,
    latest_record_merge_rules,
)


class RequestScoring(StreamJob):
    """Scores each valid request with its zone's champion model and quarantines invalid requests.

    Both tables are keyed by request, so duplicates are removed no matter how late they arrive.
    """

    name = "scoring"
    sources = ("scoring_requests",)

    def __init__(
        self,
        workspace: Workspace,
        settings: Settings,
        champions: Champions | None = None,
    ):
        super().__init__(workspace, settings)
        self._champions = champions or Champions.registered(
            workspace.registry, settings
        )
        self._rules = RequestRules(self._champions.models, settings.serving.ranges)
        self._predictions = self._table(
            "predictions",
            f"request_id bigint, row_index int, {ZONE} string, run_id string, ts timestamp, prediction double",
            ["request_id", "row_index"],
        )
        self.quarantine = self._table(
            "quarantine",
            f"request_id bigint, {ZONE} string, received_at timestamp, reason string, bad_row int, body string",
            ["request_id"],
        )

    def process(self, batch_df: DataFrame) -> None:
        with cached(self._rules.inspect(spread(batch_df))) as validated:
            run_concurrently(
                self.spark,
                lambda: self._predictions.upsert(
                    self._champions.score_objects(accepted_objects(validated))
                ),
                lambda: self.quarantine.upsert(rejected_requests(validated)),
            )

    def read(self) -> DataFrame:
        return self._predictions.read()


class ServedAccuracy(StreamJob):
    """Tracks served prediction error against the latest prices per zone and day, regardless of arrival order."""

    name = "served_accuracy"
    sources = ("scoring_requests", "price_feed")

    def __init__(
        self,
        workspace: Workspace,
        settings: Settings,
        champions: Champions | None = None,
    ):
        super().__init__(workspace, settings)
        self._champions = champions or Champions.registered(
            workspace.registry, settings
        )
        self._rules = RequestRules(self._champions.models, settings.serving.ranges)
        self._predictions = self._table(
            "predictions",
            f"{DAY_SCHEMA}, ts timestamp, request_id bigint, row_index int, prediction double",
            [*DAY_KEYS, "ts", "request_id", "row_index"],
        )
        self._prices = self._table(
            "prices",
            f"{DAY_SCHEMA}, ts timestamp, record_id bigint, actual double",
            [*DAY_KEYS, "ts"],
            latest_record_merge_rules("record_id", "actual"),
        )
        self._days = self._table(
            "days",
            f"{DAY_SCHEMA}, n_predictions bigint, n_matched bigint, mae double, bias double",
            DAY_KEYS,
        )

    def process(self, batch_df: DataFrame) -> None:
        prices = batch_df.filter("source = 'price_feed'").withColumns(
            {"delivery_date": utc_date("ts"), "actual": finite_or_null(PRICE)}
        )
        with cached(
            self._served(batch_df.filter("source = 'scoring_requests'"))
        ) as predictions:
            run_concurrently(
                self.spark,
                lambda: self._predictions.upsert(predictions),
                lambda: self._prices.upsert(prices),
            )
            with days_touched(
                union_by_name([predictions, prices])
            ) as filter_affected_days:
                joined = join_dimension(
                    self._predictions.read(filter_affected_days),
                    self._prices.read(filter_affected_days),
                    self._prices.keys,
                    "left",
                )
                self._days.upsert(
                    joined.groupBy(*DAY_KEYS).agg(
                        F.expr("count(*) as n_predictions"),
                        F.expr("count(actual) as n_matched"),
                        F.expr(f"avg(abs({ERROR})) as mae"),
                        F.expr(f"avg({ERROR}) as bias"),
                    )
                )

    def read(self) -> DataFrame:
        return self._days.read()

    def _served(self, requests: DataFrame) -> DataFrame:
        """Score the rows of valid requests that specify a target timestamp."""
        timestamped_rows = accepted_objects(
            self._rules.inspect(spread(requests))
        ).filter("ts is not null")
        scored = self._champions.score_objects(timestamped_rows)
        return scored.withColumn("delivery_date", utc_date("ts")).select(
            *self._predictions.columns
        )
