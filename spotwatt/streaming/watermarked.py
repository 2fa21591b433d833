"""Watermarked request scoring for unbounded streams, where state and per-batch cost do not grow with history."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spotwatt.errors import SettingsError
from spotwatt.models.scoring import Champions
from spotwatt.operators.frames import union_by_name
from spotwatt.operators.requests import RequestRules, objects_or_refusal
from spotwatt.runtime import (
    briefly_materialised,
    create_local_df,
    microsecond_timestamps,
    create_scratch_folder,
)
from spotwatt.settings import ZONE, Settings
from spotwatt.sources.tables import Tables
from spotwatt.storage.files import HadoopFiles
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.base import REPLAY_BATCHES, Stream, read_stream
from spotwatt.streaming.serving import RequestScoring

_REQUEST_COLUMNS = ("request_id", ZONE, "received_at")
_LOG_SCHEMA = f"""request_id bigint, {ZONE} string, received_at timestamp, row_index int, run_id string, ts timestamp,
    prediction double, reason string, bad_row int, body string, file string, entry string"""


class _Backfill(RequestScoring):
    """Stores responses to late requests separately, because only the owning stream may write to a file sink's log."""

    name = "scoring_backfill"


class WatermarkedScoring(Stream):
    """Processes each request once and writes the responses to an append-only log.

    Spark's state store retains each request ID for ``watermark_minutes`` and drops duplicates during that time. A
    request older than the watermark can no longer be distinguished from a duplicate, so the stream drops it and
    ``late`` reports it until ``answer_late`` has scored it. Spark's file sink commits each micro-batch atomically,
    so a restart neither loses nor duplicates entries, even if the champion models have changed.
    """

    name = "scoring_log"
    sources = ("scoring_requests",)

    def __init__(
        self,
        workspace: Workspace,
        settings: Settings,
        champions: Champions | None = None,
    ):
        if settings.serving.watermark_minutes is None:
            raise SettingsError(
                "set serving.watermark_minutes to say how long requests are remembered"
            )
        super().__init__(workspace, settings)
        self._champions = champions or Champions.registered(
            workspace.registry, settings
        )
        self._log = f"{self.root}/log"
        self._backfill = _Backfill(workspace, settings, self._champions)

    def writer(self, streams: Sequence[DataFrame]) -> DataStreamWriter:
        (requests,) = streams
        watermarked = requests.withWatermark(
            "received_at", f"{self.settings.serving.watermark_minutes} minutes"
        )
        rules = RequestRules(self._champions.models, self.settings.serving.ranges)
        validated = rules.inspect(
            watermarked.dropDuplicatesWithinWatermark(["request_id"])
        )
        responses = self._champions.score_objects(
            objects_or_refusal(validated)
        ).selectExpr(
            *_REQUEST_COLUMNS,
            *("row_index", "run_id", "ts", "prediction", "reason", "bad_row", "body"),
            "if(reason is null, 'scored', 'refused') as entry",
        )
        # Spark only reports how many rows the watermark drops. Log every arrival to identify the dropped requests.
        arrivals = requests.selectExpr(
            *_REQUEST_COLUMNS, "_metadata.file_path as file", "'arrived' as entry"
        )
        return (
            union_by_name([responses, arrivals])
            .writeStream.format("parquet")
            .partitionBy("entry")
            .option("path", self._log)
        )

    def replay(self, tables: Tables) -> DataFrame:
        """Replay archived requests in equal-width ID ranges, restarting the query for each range."""
        (source,) = self.sources
        requests = tables.documents(source)
        landing_path = create_scratch_folder(self.spark, "replay")
        min_id, max_id = (
            value or 0
            for value in tables[source]
            .agg(F.min("request_id"), F.max("request_id"))
            .first()
        )
        boundaries = [
            min_id + (max_id + 1 - min_id) * n // REPLAY_BATCHES
            for n in range(REPLAY_BATCHES + 1)
        ]
        for start, stop in pairwise(sorted(set(boundaries))):
            with microsecond_timestamps(self.spark):
                requests.filter(
                    F.col("request_id").between(start, stop - 1)
                ).write.mode("append").parquet(landing_path)
            self.start(
                [read_stream(self.spark, source, landing_path)]
            ).awaitTermination()
        return self.read()

    def answer_late(self, requests: DataFrame) -> None:
        """Batch-score the late rows in ``requests`` using the same validation rules as the stream.

        Only the time range in which they were received is read. Existing responses are preserved, so this is
        idempotent and safe to rerun after a failure or while the stream is running.
        """
        with briefly_materialised(self.late(), "late") as late_requests:
            min_ts, max_ts = late_requests.selectExpr(
                "min(unix_micros(received_at))", "max(unix_micros(received_at))"
            ).first()
            if min_ts is not None:
                candidates = requests.filter(
                    f"received_at between timestamp_micros({min_ts}) and timestamp_micros({max_ts})"
                )
                self._backfill.process(
                    candidates.join(late_requests, "request_id", "left_semi")
                )

    def read(self) -> DataFrame:
        scored = self._answers().filter("entry = 'scored'")
        return scored.select(
            "request_id", "row_index", ZONE, "run_id", "ts", "prediction"
        )

    def refused(self) -> DataFrame:
        """Return the requests that failed validation, with their body and rejection reason."""
        return (
            self._answers()
            .filter("entry = 'refused'")
            .select(*_REQUEST_COLUMNS, "reason", "bad_row", "body")
        )

    def late(self) -> DataFrame:
        """Return the requests dropped by the watermark that have no response yet, each with a source ``file``."""
        pending = self._entries("arrived").join(
            self._answers(), "request_id", "left_anti"
        )
        return pending.groupBy(*_REQUEST_COLUMNS).agg(F.min("file").alias("file"))

    def outcomes(self) -> DataFrame:
        """Return ``was_late``, ``status``, and the prediction count and mean for each processed request."""
        responses = self._answers().withColumn(
            "status", F.coalesce("reason", F.lit("ok"))
        )
        return responses.groupBy("request_id", ZONE, "was_late", "status").agg(
            F.count("prediction").alias("n_predictions"),
            F.avg("prediction").alias("mean_prediction"),
        )

    def _answers(self) -> DataFrame:
        """Union the scored and rejected entries from the stream and the backfill."""
        scored = self._backfill.read().withColumn("entry", F.lit("scored"))
        rejected = self._backfill.quarantine.read().withColumn(
            "entry", F.lit("refused")
        )
        on_time = self._entries("scored", "refused").withColumn(
            "was_late", F.lit(False)
        )
        return union_by_name(
            [
                on_time,
                union_by_name([scored, rejected]).withColumn("was_late", F.lit(True)),
            ]
        )

    def _entries(self, *entry_types: str) -> DataFrame:
        if not HadoopFiles(self.spark, self._log).exists(self._log):
            return create_local_df(self.spark, _LOG_SCHEMA)
        return (
            self.spark.read.schema(_LOG_SCHEMA)
            .parquet(self._log)
            .filter(F.col("entry").isin(*entry_types))
        )
