"""Command-line interface. Every command reads landed tables from ``--data`` and writes outputs to ``--workspace``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.errors import SpotwattError
from spotwatt.jobs import (
    end_to_end,
    evaluate,
    evaluate_training,
    featurise,
    forecast_ahead,
    import_csv,
    ingest_generation,
    ingest_market,
    ingest_weather,
    reproduce,
    retention,
    score_from_actuals,
    train,
    train_strategy,
)
from spotwatt.jobs.model_inputs import ModelInputs
from spotwatt.models.scoring import Champions
from spotwatt.operators.guards import warn_about
from spotwatt.operators.runs import (
    REPORT_SIZE,
    build_experiment_summary,
    has_model,
    build_run_report,
)
from spotwatt.plans.by_name import QUERIES
from spotwatt.runtime import write_parquet
from spotwatt.settings import CHAMPION, ZONE, Settings, require_known
from spotwatt.sources.tables import SCHEMAS, Tables
from spotwatt.storage.workspace import Workspace
from spotwatt.streaming.base import read_stream
from spotwatt.streaming.feeds import AlignedFeeds, PriceStore
from spotwatt.streaming.load_monitors import GapAlerts, PublicationLag
from spotwatt.streaming.online_features import OnlineFeatures
from spotwatt.streaming.serving import RequestScoring, ServedAccuracy
from spotwatt.streaming.watermarked import WatermarkedScoring

log = logging.getLogger("spotwatt")

STREAMING_JOBS = {
    job.name: job
    for job in (
        PriceStore,
        AlignedFeeds,
        GapAlerts,
        PublicationLag,
        OnlineFeatures,
        ServedAccuracy,
    )
}


@dataclass(frozen=True)
class CommandContext:
    """The input tables, workspace, settings and parsed options passed to a command handler."""

    tables: Tables
    workspace: Workspace
    settings: Settings
    options: argparse.Namespace


def _show_report(df: DataFrame) -> None:
    df.show(REPORT_SIZE, truncate=False)


def _ingest(call: CommandContext) -> None:
    """Clean the landed market feeds and weather responses and store them as time series."""
    market = ingest_market.run(call.tables, call.workspace, call.settings)
    weather = ingest_weather.run(call.tables, call.workspace, call.settings)
    log.info(
        "stored the clean series at %s and the weather at %s",
        market.path("series"),
        weather.path("rows"),
    )


def _ingest_generation(call: CommandContext) -> None:
    """Update each zone's stored generation mix."""
    ingest_generation.run(
        call.tables, call.workspace, call.settings, rebuild=call.options.rebuild
    )
    _show_report(call.workspace.generation.manifest().drop("variables", "content_hash"))


def _refresh_weather(call: CommandContext) -> None:
    """Refresh cached weather datasets that don't cover their zone's price history."""
    _show_report(
        ingest_weather.refresh_cache(call.tables, call.workspace, call.settings)
        .groupBy("action")
        .count()
    )


def _import_csv(call: CommandContext) -> None:
    """Import time series from CSV files for featurise --imported, and quarantine malformed lines."""
    zone = call.options.zone
    max_bad_share = call.options.max_bad_share
    version = import_csv.run(
        call.options.files,
        call.workspace,
        call.settings,
        zone=zone,
        max_bad_share=max_bad_share,
    )
    log.info("read %(n_lines)d lines and set %(n_bad)d of them aside", version.facts)


def _featurise(call: CommandContext) -> None:
    """Build the feature table from the stored series."""
    series = (
        call.tables.spark.read.parquet(call.options.series)
        if call.options.series
        else None
    )
    if call.options.imported:
        series = import_csv.read_series(call.workspace)
    features = featurise.run(call.tables, call.workspace, call.settings, series=series)
    log.info(
        "stored a feature table of %d rows and %d columns",
        features.count(),
        len(features.columns),
    )


def _train(call: CommandContext) -> None:
    """Fit the model and the baselines, record their runs and promote the model; or fit a multi-step strategy."""
    job = train if call.settings.forecast.strategy == "single_step" else train_strategy
    _show_report(job.run(call.workspace, call.settings))


def _forecast(call: CommandContext) -> None:
    """Forecast the hours after each zone's latest observation using the configured strategy's saved models."""
    _show_report(
        forecast_ahead.run(call.workspace, call.settings).orderBy(ZONE, "horizon_step")
    )


def _reproduce(call: CommandContext) -> None:
    """Rerun a training job with its saved settings, and compare the data and results per zone."""
    _show_report(reproduce.run(call.tables, call.workspace, call.options.training_id))


def _promote(call: CommandContext) -> None:
    """Point an alias at the models of another alias, a training job or a single run; also used for rollbacks."""
    registry = call.workspace.registry
    options = call.options
    if options.from_alias:
        runs = registry.aliases(call.settings.tracking.model_name, options.from_alias)
    elif options.training_id:
        runs = registry.runs().filter(
            (F.col("training_id") == options.training_id) & has_model()
        )
    else:
        runs = registry.runs().filter(F.col("run_id") == options.run_id)
    _show_report(
        registry.set_alias(
            options.alias,
            runs.filter(F.col(ZONE).isin(options.zones)) if options.zones else runs,
        )
    )


def _show_experiments(call: CommandContext) -> None:
    """Show each experiment's runs, best score and champion per zone."""
    registry = call.workspace.registry
    settings = call.settings
    aliased_runs = registry.aliases(alias=settings.serving.alias)
    summary = build_experiment_summary(
        registry.runs_with_metrics(), aliased_runs, settings.evaluation.primary_metric
    )
    _show_report(summary.orderBy(ZONE, "experiment_name"))


def _import_runs(call: CommandContext) -> None:
    """Register historical runs and their models from the landed table; the latest promoted ones become champions."""
    call.tables.validate("model_runs")
    call.workspace.registry.add(
        call.tables["model_runs"], replace(call.settings.tracking, alias=CHAMPION)
    )


def _evaluate(call: CommandContext) -> None:
    """Evaluate the champions, or an entire training job, on a split, and store the metrics and diagnostics."""
    tables, options = call.tables, call.options
    if options.training_id:
        version = evaluate_training.run(
            tables, call.workspace, call.settings, options.training_id, options.split
        )
    else:
        version = evaluate.run(
            tables,
            call.workspace,
            call.settings,
            run_id=options.run_id,
            split=options.split,
        )
    _show_report(call.workspace.spark.read.parquet(version.path("summary")))


def _score(call: CommandContext) -> None:
    """Store the champions' predictions for the whole feature table."""
    champions = ModelInputs(call.tables, call.workspace, call.settings).champions(
        call.options.run_id
    )
    features = call.workspace.features(call.settings).open()
    predictions = evaluate.score(
        features, champions, call.tables["market_zones"], call.workspace
    )
    log.info("stored %d predictions", predictions.count())


def _report(call: CommandContext) -> None:
    """Compare the latest runs of an experiment."""
    filters = {"series": call.options.series, "exp_id": call.options.exp_id}
    tags = {key: value for key, value in filters.items() if value is not None}
    experiment = (
        None
        if call.options.run_id
        else call.options.experiment or call.settings.tracking.experiment
    )
    runs = (
        call.tables["model_runs"]
        if call.options.landed
        else call.workspace.registry.runs_with_metrics(experiment)
    )
    _show_report(
        build_run_report(
            runs,
            call.settings.evaluation.metrics,
            run_id=call.options.run_id,
            tags=tags,
        )
    )


def _serve(call: CommandContext) -> None:
    """Score incoming request files from a directory using the registered champions."""
    requests = read_stream(
        call.workspace.spark, "scoring_requests", call.options.requests
    )
    service_cls = (
        RequestScoring
        if call.settings.serving.watermark_minutes is None
        else WatermarkedScoring
    )
    service = service_cls(call.workspace, call.settings)
    service.start([requests], call.options.interval).awaitTermination()
    if isinstance(service, WatermarkedScoring):
        warn_about(service.late(), "requests came too late to be answered")


def _report_late_requests(call: CommandContext) -> None:
    """Store and show late requests that missed the serve command's watermark and are still unscored."""
    service = WatermarkedScoring(call.workspace, call.settings)
    if requests_dir := call.options.answer_from:
        service.answer_late(
            call.workspace.spark.read.schema(SCHEMAS["scoring_requests"]).parquet(
                requests_dir
            )
        )
    with call.workspace.output("late_requests").new_version() as version:
        _show_report(write_parquet(service.late(), version.path("rows")))


def _score_requests(call: CommandContext) -> None:
    """Score the landed requests using the prices and loads available at request time."""
    champions = Champions.registered(call.workspace.registry, call.settings)
    predictions = score_from_actuals.run(
        call.tables, call.workspace, call.settings, champions
    )
    log.info("stored %d predictions", predictions.count())


def _stream(call: CommandContext) -> None:
    """Run a streaming job that updates a table as files land in the feed directories."""
    job = STREAMING_JOBS[call.options.job](call.workspace, call.settings)
    streams = [
        read_stream(call.workspace.spark, table, call.tables.path(table))
        for table in job.sources
    ]
    job.start(streams, call.options.interval).awaitTermination()
    _show_report(job.read())


def _run_pipeline(call: CommandContext) -> None:
    """Ingest, featurise, train and evaluate, skipping completed stages."""
    log.info(
        "stored %d test predictions",
        end_to_end.run(call.tables, call.workspace, call.settings).count(),
    )


def _superseded(call: CommandContext) -> None:
    """Print the expired workspace directories, one per line, without deleting them."""
    for folder in retention.find_expired_folders(call.workspace, call.settings):
        print(folder)


def _run_query(call: CommandContext) -> None:
    """Run a predefined query and store its result. Queries that fit models use the configured settings."""
    name = call.options.name
    require_known("query", [name], QUERIES)
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        query = partial(query, settings=call.settings)
    elif call.options.settings:
        log.warning("%s always uses the default settings", name)
    with call.workspace.output(f"queries/{name}").new_version() as version:
        result = write_parquet(
            query(call.tables.spark, call.tables.folder), version.path("rows")
        )
    log.info("stored the result at %s", version.path("rows"))
    _show_report(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spotwatt", description="Day-ahead electricity price forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[CommandContext], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the landed Parquet tables"
        )
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder for the outputs, shared by all executors",
        )
        subparser.add_argument(
            "--settings", help="TOML file that overrides the default settings"
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("ingest", _ingest)
    generation_parser = add_command("ingest-generation", _ingest_generation)
    generation_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="replace even the datasets that cover their request",
    )
    add_command("refresh-weather", _refresh_weather)
    csv_parser = add_command("import-csv", _import_csv)
    csv_parser.add_argument(
        "files", help="a CSV file with a header, or a folder of them"
    )
    csv_parser.add_argument(
        "--zone", help=f"the zone of all lines, if there is no column {ZONE}"
    )
    csv_parser.add_argument(
        "--max-bad-share",
        type=float,
        default=0.01,
        help="fail if more of the lines are unreadable",
    )
    series_group = add_command("featurise", _featurise).add_mutually_exclusive_group()
    series_group.add_argument(
        "--series", help="Parquet series to use in place of the ingested one"
    )
    series_group.add_argument(
        "--imported", action="store_true", help="use the series that import-csv stored"
    )
    add_command("train", _train)
    add_command("forecast", _forecast)
    add_command("reproduce", _reproduce).add_argument(
        "training_id", help="the id that train logged"
    )
    promote_parser = add_command("promote", _promote)
    promote_parser.add_argument("--alias", default=CHAMPION, help="the alias to move")
    promote_parser.add_argument(
        "--zones", nargs="+", help="move it only in these zones"
    )
    promote_group = promote_parser.add_mutually_exclusive_group(required=True)
    for option in ("--from-alias", "--training-id", "--run-id"):
        promote_group.add_argument(option)
    add_command("experiments", _show_experiments)
    add_command("import-runs", _import_runs)
    evaluate_parser = add_command("evaluate", _evaluate)
    evaluate_parser.add_argument(
        "--split", default="test", choices=["train", "val", "test"]
    )
    evaluate_group = evaluate_parser.add_mutually_exclusive_group()
    evaluate_group.add_argument(
        "--training-id",
        help="score this training's model and baselines in all its zones",
    )
    add_command("score-requests", _score_requests)
    for arg_container in (evaluate_group, add_command("score", _score)):
        arg_container.add_argument(
            "--run-id", help="score this run in place of its zone's champion"
        )
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "--run-id", help="show only this run, whatever its experiment and tags"
    )
    report_parser.add_argument(
        "--experiment", help="the experiment to show in place of the settings' own"
    )
    report_parser.add_argument("--series", help="show only runs with this series tag")
    report_parser.add_argument("--exp-id", help="show only runs with this exp_id tag")
    report_parser.add_argument(
        "--landed",
        action="store_true",
        help="read the landed table of runs, not the registry",
    )
    serve_parser = add_command("serve", _serve)
    serve_parser.add_argument(
        "--requests",
        required=True,
        help="folder in which Parquet files of requests land",
    )
    late_parser = add_command("late-requests", _report_late_requests)
    late_parser.add_argument(
        "--answer-from",
        help="folder in which the requests landed; the late ones are answered first",
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    for command_parser in (serve_parser, stream_parser):
        command_parser.add_argument(
            "--interval", help='keep polling at this interval, such as "10 seconds"'
        )
    add_command("run", _run_pipeline)
    add_command("superseded", _superseded)
    add_command("query", _run_query).add_argument(
        "name", help="a query in spotwatt.plans, such as baseline_comparison"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Settings are validated before Spark starts."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(options.log_level)
    try:
        settings = (
            Settings.from_file(options.settings) if options.settings else Settings()
        )
        spark = SparkSession.builder.appName("spotwatt").getOrCreate()
        options.action(
            CommandContext(
                Tables(spark, options.data),
                Workspace(spark, options.workspace),
                settings,
                options,
            )
        )
    except SpotwattError as error:
        log.error("%s", error)
        return 1
    return 0
