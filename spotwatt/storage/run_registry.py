"""A model registry backed by three tables: training runs, metrics and model aliases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.operators.frames import join_dimension
from spotwatt.operators.guards import refuse_any, require_unique, warn_about
from spotwatt.operators.runs import has_model, get_logged_metrics
from spotwatt.operators.series import Series
from spotwatt.runtime import run_concurrently, create_local_df, materialise
from spotwatt.settings import ZONE, TrackingSettings, require_known, require_non_blank
from spotwatt.storage.keyed_table import KeyedTable

METRIC_KEYS = ["run_id", "split", "metric"]
ALIAS_KEYS = ["model_name", ZONE, "alias"]

_ENTRIES_TYPE = "array<struct<k: string, v: string>>"
_RUN_SCHEMA = f"""run_id string, bidding_zone string, start_time timestamp, promoted boolean,
    tags {_ENTRIES_TYPE}, params {_ENTRIES_TYPE}, intercept double, weights array<struct<feature: string, weight: double>>,
    model_path string, input_columns array<string>, training_id string, training_path string, steps_hash string,
    experiment string, model_name string, version bigint"""
_METRIC_SCHEMA = "run_id string, split string, metric string, metric_value double"
_ALIAS_SCHEMA = f"model_name string, {ZONE} string, alias string, version bigint, run_id string, set_at timestamp"
# Keep the latest assignment of each alias, regardless of write order or duplicate writes.
_LATEST_ALIAS_AGGS = {
    name: f"max_by({name}, struct(set_at, version))"
    for name in ("version", "run_id", "set_at")
}


class RunRegistry:
    """Stores runs by ID and metrics by run, split and name, so test scores never overwrite validation scores.

    Each run belongs to one experiment and is one version of a named model in its zone. An alias, such as
    ``champion``, points to at most one of those versions. Experiments and model names are created by their first run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._runs = KeyedTable(spark, f"{root}/runs", _RUN_SCHEMA, ["run_id"])
        self._metrics = KeyedTable(
            spark, f"{root}/metrics", _METRIC_SCHEMA, METRIC_KEYS
        )
        self._aliases = KeyedTable(
            spark, f"{root}/aliases", _ALIAS_SCHEMA, ALIAS_KEYS, _LATEST_ALIAS_AGGS
        )

    def add(
        self, runs_df: DataFrame, tracking: TrackingSettings = TrackingSettings()
    ) -> None:
        """Register runs and their ``run_metrics``, assigning each zone's next version numbers in start time order.

        The alias is reassigned to each zone's latest ``promoted`` run, unless it was set after that run started.
        Aliases are updated last, so they never point to a missing run. Adding a run again doesn't duplicate it
        or change its experiment or version.
        """
        full_schema_df = runs_df.drop("run_metrics").unionByName(
            create_local_df(self._spark, _RUN_SCHEMA), allowMissingColumns=True
        )
        unversioned_df = full_schema_df.drop("experiment", "model_name", "version")
        run_concurrently(
            self._spark,
            lambda: self._runs.upsert(
                unversioned_df.join(self._places(runs_df, tracking), "run_id")
            ),
            lambda: self._metrics.upsert(get_logged_metrics(runs_df)),
        )
        promoted_df = self.runs().join(
            runs_df.filter("promoted"), "run_id", "left_semi"
        )
        self._aliases.upsert(
            promoted_df.withColumns(
                {"alias": F.lit(tracking.alias), "set_at": F.col("start_time")}
            )
        )

    def _places(self, runs_df: DataFrame, tracking: TrackingSettings) -> DataFrame:
        """Return the experiment, model name and version of existing and new runs. A zone's runs may span many tasks."""
        registered_df = self.runs()
        latest_versions_df = (
            registered_df.filter(F.col("model_name") == tracking.model_name)
            .groupBy(ZONE)
            .agg(F.max("version").alias("last"))
        )
        sort_keys_df = runs_df.select(
            "run_id", ZONE, F.struct("start_time", "run_id").alias("turn")
        )
        series = Series((ZONE,), "turn").measured(sort_keys_df)
        new_runs_df = sort_keys_df.join(registered_df, "run_id", "left_anti").distinct()
        numbered_df = join_dimension(
            series.aggregate(new_runs_df, running={"number": ("sum", "1")}),
            latest_versions_df,
            [ZONE],
            "left",
        )
        tracking_columns = [F.lit(tracking.experiment), F.lit(tracking.model_name)]
        return registered_df.select(
            "run_id", "experiment", "model_name", "version"
        ).union(
            numbered_df.select(
                "run_id", *tracking_columns, F.expr("coalesce(last, 0) + number")
            )
        )

    def runs(self) -> DataFrame:
        """Return the registered runs without their metrics."""
        return self._runs.read()

    def aliases(
        self, model_name: str | None = None, alias: str | None = None
    ) -> DataFrame:
        """Return ``version`` and ``run_id`` per model name, zone and alias, optionally filtered by name or alias."""
        aliases_df = self._aliases.read()
        aliases_df = (
            aliases_df.filter(F.col("model_name") == model_name)
            if model_name
            else aliases_df
        )
        return aliases_df.filter(F.col("alias") == alias) if alias else aliases_df

    def set_alias(self, alias: str, runs_df: DataFrame) -> DataFrame:
        """Assign an alias to the registered runs with the given IDs, in their zones only, and return the assignments.

        Raises without updating anything if no run matches, a run has no saved model, or two runs share the same
        model name and zone.
        """
        require_non_blank("an alias", alias)
        matched_df = (
            self.runs()
            .join(runs_df, "run_id", "left_semi")
            .withColumn("alias", F.lit(alias))
        )
        assignments_df = materialise(
            matched_df.select(
                *ALIAS_KEYS, "version", "run_id", has_model().alias("has_model")
            ),
            "moves",
        )
        if assignments_df.isEmpty():
            raise SettingsError(f"there is no such run to name {alias}")
        refuse_any(
            assignments_df.filter("not has_model").select(ZONE, "run_id"),
            "these runs kept no model",
        )
        require_unique(assignments_df, ALIAS_KEYS, f"the alias {alias}")
        self._aliases.upsert(
            assignments_df.withColumn("set_at", self.next_start_time())
        )
        return assignments_df.drop("has_model")

    def next_start_time(self) -> Column:
        """Return a new run's start time: now, or just after the latest run or alias update in case of clock skew."""
        timestamps_df = (
            self.runs().select("start_time").union(self.aliases().select("set_at"))
        )
        latest_micros = timestamps_df.agg(F.unix_micros(F.max("start_time"))).first()[0]
        return F.greatest(
            F.current_timestamp(), F.timestamp_micros(F.lit(latest_micros or 0) + 1)
        )

    def metrics(self) -> DataFrame:
        """Return one row per run, split and metric."""
        return self._metrics.read()

    def runs_with_metrics(self, experiment: str | None = None) -> DataFrame:
        """Return runs with their ``run_metrics`` array, optionally filtered to an existing experiment."""
        runs_df = self.runs()
        if experiment is not None:
            require_known(
                "experiment",
                [experiment],
                sorted(runs_df.agg(F.collect_set("experiment")).first()[0]),
            )
            runs_df = runs_df.filter(F.col("experiment") == experiment)
        metrics_agg = F.expr(
            "collect_list(struct(metric as k, split, metric_value as v)) as run_metrics"
        )
        return runs_df.join(
            self.metrics().groupBy("run_id").agg(metrics_agg), "run_id", "left"
        )

    def record(self, scores_df: DataFrame, metric_columns: Sequence[str]) -> DataFrame:
        """Upsert metrics from materialised scores by run and split. Unregistered runs are skipped with a warning.

        Returns all stored metrics, each with its ``outcome``: ``inserted``, ``updated`` or ``kept``.
        """
        existing_df = self.metrics()
        run_ids_df = self.runs().select("run_id")
        updates_df = scores_df.join(run_ids_df, "run_id", "left_semi").unpivot(
            ["run_id", "split"], list(metric_columns), "metric", "metric_value"
        )
        unmatched_df = scores_df.join(run_ids_df, "run_id", "left_anti").select(
            "run_id", "split"
        )
        run_concurrently(
            self._spark,
            lambda: self._metrics.upsert(updates_df),
            lambda: warn_about(
                unmatched_df, "results of unlisted runs weren't recorded"
            ),
        )
        outcomes_df = updates_df.join(
            existing_df.selectExpr(*METRIC_KEYS, "true as known"), METRIC_KEYS, "left"
        ).selectExpr(*METRIC_KEYS, "if(known, 'updated', 'inserted') as outcome")
        return (
            self.metrics()
            .join(outcomes_df, METRIC_KEYS, "left")
            .fillna({"outcome": "kept"})
        )
