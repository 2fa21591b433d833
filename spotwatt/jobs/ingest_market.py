"""Ingest raw price, load and generation feeds into one cleaned time series per zone, with a manifest."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt.functions.digests import content_digest
from spotwatt.functions.times import HOUR, utc_midnight, period_number, period_offset
from spotwatt.jobs import ingest_generation, stored_covariates
from spotwatt.operators import feeds, grid
from spotwatt.operators.coverage import get_time_spans, build_weather_requests
from spotwatt.operators.frames import join_dimension, union_by_name
from spotwatt.operators.generation import compute_generation_mix
from spotwatt.operators.guards import report, require_rows
from spotwatt.operators.quality import source_consistency
from spotwatt.operators.series import Series
from spotwatt.runtime import run_concurrently, materialise, rows_per_task, write_parquet
from spotwatt.settings import LOAD, PRICE, ZONE, IngestSettings, Settings, digest
from spotwatt.sources.csv_files import read_csv, write_csv
from spotwatt.sources.tables import Tables
from spotwatt.storage.series_table import SeriesTable
from spotwatt.storage.versions import Version
from spotwatt.storage.workspace import Workspace

OUTPUT = "market"
# Readings are aggregated without buffering, so a task can process this many per row of its in-memory row limit.
_READINGS_PER_ROW = 32
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class MarketFeeds:
    """Raw feeds filtered by the ingest settings, and the transformations that produce the cleaned series."""

    def __init__(self, tables: Tables, settings: IngestSettings):
        self._tables = tables
        self._settings = settings
        enabled = {
            "price": True,
            "load": settings.include_load,
            "generation": bool(settings.generation_sources),
        }
        self._feeds = {
            name: self._wanted(tables[f"{name}_feed"])
            for name, is_enabled in enabled.items()
            if is_enabled
        }
        self.table_names = [
            "market_zones",
            "weather_payloads",
            *(f"{name}_feed" for name in self._feeds),
        ]
        self.zones = self._wanted(tables["market_zones"])

    def _wanted(self, df: DataFrame) -> DataFrame:
        zone_codes = [zone.strip().upper() for zone in self._settings.zones]
        landed_before = self._settings.landed_before
        if landed_before and "landed_at" in df.columns:
            df = df.filter(F.col("landed_at") < utc_midnight(landed_before))
        return df.filter(F.col(ZONE).isin(zone_codes)) if zone_codes else df

    @cached_property
    def deliveries(self) -> DataFrame:
        """Record count, upper bounds on distinct timestamps and readings, and time range per feed, zone and source.

        The range begins no earlier than the start date. This is a full scan of the feeds, so it uses only
        count, min and max aggregates, which support Spark code generation.
        """
        ts_in_range = F.when(
            F.col("ts") >= utc_midnight(self._settings.start_date), F.col("ts")
        )
        time_range = [
            F.min(ts_in_range).alias("first_ts"),
            F.max(ts_in_range).alias("last_ts"),
        ]
        n_hours = (
            period_number(F.max("ts"), HOUR) - period_number(F.min("ts"), HOUR) + 1
        )
        n_times = F.least(
            F.count("*"), n_hours + F.count_if(period_offset("ts", HOUR) != 0)
        )

        def summarise_feed(name: str, df: DataFrame) -> DataFrame:
            n_units = F.expr(
                "double(max(unit_id)) - min(unit_id) + 1"
                if name == "generation"
                else "0d"
            )
            bounds = [
                n_times.alias("most_times"),
                F.least(F.count("*"), n_times * n_units).alias("most_readings"),
            ]
            stats_df = df.groupBy(ZONE, "data_source").agg(
                F.count("*").alias("n_records"), *bounds, *time_range
            )
            return stats_df.withColumn("feed", F.lit(name))

        return materialise(
            union_by_name(summarise_feed(name, df) for name, df in self._feeds.items()),
            "deliveries",
        )

    @cached_property
    def series(self) -> Series:
        """Per-zone series. Distinct timestamps are counted only where the combined feeds may exceed the size limit."""
        zone_series = Series((ZONE,))
        estimated = zone_series.with_sizes(
            self.deliveries.groupBy(ZONE).agg(F.sum("most_times").alias("size"))
        )
        if not estimated.long_series:
            return estimated
        return zone_series.measured(
            union_by_name(df.select(ZONE, "ts") for df in self._feeds.values()).filter(
                estimated.is_long()
            )
        )

    def _fit_a_task(self, *count_exprs: str) -> list[bool]:
        """For each row count expression over ``deliveries``, return whether every zone fits in a single task."""
        max_rows = _READINGS_PER_ROW * rows_per_task(self._tables.spark)
        zone_counts_df = self.deliveries.groupBy(ZONE).agg(
            *(F.expr(f"sum({expr}) as n{i}") for i, expr in enumerate(count_exprs))
        )
        oversized_counts = zone_counts_df.selectExpr(
            *(f"count_if(n{i} > {max_rows})" for i in range(len(count_exprs)))
        ).first()
        return [
            not (self.series.long_series or n_zones) for n_zones in oversized_counts
        ]

    def verdicts(self) -> DataFrame:
        """Classify each zone's inputs as real, synthetic or mixed."""
        sources = {
            name: self.deliveries.filter(F.col("feed") == name) for name in self._feeds
        }
        return source_consistency(self.zones, sources, self._tables["weather_payloads"])

    def requests(self, consistency_df: DataFrame) -> DataFrame:
        """Build one request per zone spanning its price and load records, excluding zones with mixed sources."""
        bounds_df = self.deliveries.filter("feed <> 'generation'").selectExpr(
            ZONE, "explode(array(first_ts, last_ts)) as ts"
        )
        return get_time_spans(bounds_df.dropna()).join(
            consistency_df.filter("verdict <> 'mixed'"), ZONE, "left_semi"
        )

    def has_prices_or_loads(self) -> bool:
        """Return whether any listed zone has a price or load record on or after the start date."""
        in_range_df = self.deliveries.filter(
            "feed <> 'generation' and first_ts is not null"
        )
        return not in_range_df.join(self.zones, ZONE, "left_semi").isEmpty()

    def aligned(self, stored_mix_df: DataFrame | None = None) -> DataFrame:
        """Align the latest values of the listed zones on every timestamp in any feed, from the start date on.

        Generation is aggregated from its feed unless a stored mix is provided.
        """
        start_date = self._settings.start_date
        sources = self._settings.generation_sources
        revisions_by_column = {
            value_column: feeds.filter_since(self._feeds[name], start_date).join(
                self.zones, ZONE, "left_semi"
            )
            for name, value_column in (("price", PRICE), ("load", LOAD))
            if name in self._feeds
        }
        if not sources:
            return feeds.align_feeds(revisions_by_column)
        readings_fit_task, records_fit_task = self._fit_a_task(
            "most_readings", "if(feed = 'generation', 0, n_records)"
        )
        if stored_mix_df is None:
            mix_df = compute_generation_mix(
                self._feeds["generation"],
                self.zones,
                sources,
                self.series,
                readings_fit_task,
            ).drop("synthetic")
        else:
            mix_df = stored_mix_df.join(self.zones, ZONE, "left_semi")
        generation_df = feeds.filter_since(mix_df, start_date)
        return feeds.align_feeds(
            revisions_by_column,
            generation_df,
            whole_series=not self.series.long_series,
            few_records=records_fit_task,
        )

    def admitted(self, aligned_df: DataFrame, consistency_df: DataFrame) -> DataFrame:
        """Filter out zones that mix real and synthetic data."""
        return join_dimension(
            aligned_df,
            consistency_df.filter("verdict = 'mixed'").select(ZONE),
            [ZONE],
            "left_anti",
        )

    @property
    def columns(self) -> list[str]:
        """Column names of the cleaned series."""
        return [
            ZONE,
            "ts",
            *self._settings.value_columns,
            *(["is_imputed"] if self._settings.flag_imputed else []),
        ]

    def audited(self, valid_df: DataFrame) -> DataFrame:
        """Align rows to the time grid and fill short gaps, retaining audit columns and rows flagged as dropped."""
        settings = self._settings
        return grid.fill_gaps(
            valid_df,
            self.series,
            settings.value_columns,
            resolution=settings.resolution,
            max_gap=settings.max_gap_periods,
            method=settings.fill_method,
            drop_unfilled=settings.drop_long_gaps,
            audited=True,
        )

    def cleaned(self, valid_df: DataFrame) -> DataFrame:
        """Return the cleaned series: rows aligned to the time grid, with short gaps filled."""
        return self.audited(valid_df).filter("is_kept").select(*self.columns)

    def figures(self, hash_columns: Sequence[str]) -> list[Column]:
        """Build row count and content hash aggregates over the kept audited rows, for use per zone or globally."""
        is_incomplete = " or ".join(
            f"{name} is null" for name in self._settings.value_columns
        )
        return [
            F.expr("count_if(is_kept) as row_count"),
            F.expr("count_if(is_kept and is_imputed) as n_imputed_rows"),
            F.expr(f"count_if(is_kept and ({is_incomplete})) as n_unfilled_rows"),
            content_digest(hash_columns, "is_kept").alias("content_hash"),
        ]

    def manifest(self, audited_df: DataFrame, consistency_df: DataFrame) -> DataFrame:
        """Build the manifest: observation counts, row counts and ingest settings for each zone with a time grid."""
        settings = self._settings
        count_columns = [
            f"n_{name.partition('_')[0]}" for name in settings.value_columns
        ]
        zone_stats_df = audited_df.groupBy(ZONE).agg(
            F.expr("min(if(is_kept, ts, null)) as first_ts"),
            F.expr("max(if(is_kept, ts, null)) as last_ts"),
            *grid.audit_counts(count_columns),
            *self.figures(self.columns[1:]),
        )
        return zone_stats_df.join(consistency_df, ZONE).selectExpr(
            ZONE,
            "first_ts",
            "last_ts",
            "n_grid_rows",
            "row_count",
            "n_imputed_rows",
            "n_grid_rows - row_count as n_dropped_rows",
            *count_columns,
            "content_hash",
            "n_unfilled_rows",
            "verdict as source",
            f"{settings.max_gap_periods} as max_gap_periods",
            f"'{settings.fill_method}' as fill_method",
            f"'{settings.resolution}' as resolution",
        )

    def skipped_zones(
        self, manifest_df: DataFrame, consistency_df: DataFrame
    ) -> DataFrame:
        """Return the zones with no cleaned rows and the reason: ``unlisted``, ``mixed_sources`` or ``no_rows``."""
        feed_zones_df = self.deliveries.select(ZONE).distinct()
        reason = """case when verdict is null then 'unlisted' when verdict = 'mixed' then 'mixed_sources'
            else 'no_rows' end"""
        all_zones_df = consistency_df.join(feed_zones_df, ZONE, "full")
        return all_zones_df.join(
            manifest_df.filter("row_count > 0"), ZONE, "left_anti"
        ).selectExpr(ZONE, f"{reason} as reason")


def run(
    tables: Tables, workspace: Workspace, settings: Settings, resume: bool = False
) -> Version:
    """Write a new output version with the cleaned series (Parquet and CSV), manifest (JSON) and skipped zones.

    Tables and sources are validated before anything is written. A stored generation mix is reused if its feed is
    unchanged. With ``stored_covariates``, the zones' generation and weather datasets are also refreshed, and the
    results are reported in ``covariates``. With ``resume``, an existing output built from the same inputs is reused.

    The time grid is computed once. The version's facts hold the table-level counts and ``content_hash``,
    collected during the write, and the manifest is a single aggregation over the written data.
    """
    spark = workspace.spark
    output = workspace.output(OUTPUT)
    market = MarketFeeds(tables, settings.ingest)
    input_digest = digest(settings.ingest, tables.stamp(*market.table_names))
    if resume and (existing_version := output.made_from(input_digest)):
        return existing_version

    tables.validate(*market.table_names)
    consistency_df = materialise(market.verdicts(), "sources")
    refresh_reports = []
    mix_df = ingest_generation.current_mix(tables, workspace, settings, market.zones)
    if settings.ingest.stored_covariates and settings.ingest.generation_sources:
        requests_df = market.requests(consistency_df)
        refresh_reports.append(
            stored_covariates.refresh_generation(
                requests_df, market.series, tables, workspace, settings
            )
        )
        mix_df = workspace.generation.read(
            settings.ingest.generation_columns, market.zones
        )
    aligned_df = market.aligned(mix_df)
    # Short series are gap-filled in the task that aligned them. Chunking long series reads the rows again.
    if market.series.long_series:
        aligned_df = materialise(aligned_df, "aligned")
    if not market.has_prices_or_loads():
        require_rows(
            aligned_df, "the feeds have no rows of a listed zone from the start date on"
        )
    valid_df = market.admitted(aligned_df, consistency_df)
    with output.new_version(
        inputs=input_digest, resolution=settings.ingest.resolution
    ) as version:
        audited_df = market.audited(valid_df)
        metric_exprs = market.figures(market.columns)
        table, totals = SeriesTable.write(
            audited_df,
            version.path("series"),
            market.series,
            ~F.col("is_kept"),
            *metric_exprs,
        )
        manifest_df = market.manifest(table.read_all(spark), consistency_df)
        version.facts.update(totals, layout=table.layout(), columns=market.columns)
        version.facts["manifest_schema"] = manifest_df.schema.jsonValue()

        def write_reports() -> None:
            manifest_df.write.options(**_JSON_OPTIONS).json(version.path("manifest"))
            skipped_df = market.skipped_zones(
                read_manifest(spark, version), consistency_df
            )
            report(skipped_df, version.path("skipped_zones"), "zones were skipped")

        run_concurrently(
            spark,
            write_reports,
            lambda: write_csv(read_series(spark, version), version.path("series_csv")),
        )
        if settings.ingest.stored_covariates:
            requests_df = build_weather_requests(
                read_series_bounds(spark, version), market.zones
            )
            refresh_reports.append(
                stored_covariates.refresh_weather(
                    requests_df, tables, workspace, settings
                )
            )
            write_parquet(union_by_name(refresh_reports), version.path("covariates"))
    return version


def series_table(version: Version) -> SeriesTable:
    """Return the table written by a run, including per-zone series sizes and the rows flagged as dropped."""
    return SeriesTable.described(version.path("series"), version.facts["layout"])


def read_series(spark: SparkSession, version: Version) -> DataFrame:
    """Read the cleaned series written by a run, bucketed by zone."""
    return series_table(version).read(spark).select(*version.facts["columns"])


def read_series_csv(spark: SparkSession, version: Version) -> DataFrame:
    """Read the cleaned series from the CSV export provided for external tools."""
    table_schema = series_table(version).schema
    return read_csv(
        spark,
        version.path("series_csv"),
        StructType([table_schema[name] for name in version.facts["columns"]]),
    )


def read_series_bounds(spark: SparkSession, version: Version) -> DataFrame:
    """Read the first and last timestamps of each zone's cleaned series from the manifest."""
    return (
        read_manifest(spark, version)
        .selectExpr(ZONE, "explode(array(first_ts, last_ts)) as ts")
        .dropna()
    )


def read_manifest(spark: SparkSession, version: Version) -> DataFrame:
    """Read the manifest written by a run."""
    schema = StructType.fromJson(version.facts["manifest_schema"])
    return (
        spark.read.schema(schema)
        .options(**_JSON_OPTIONS)
        .json(version.path("manifest"))
    )
