"""Point-in-time correct price covariates: load, generation, cross-border flows and weather."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null, is_finite
from spotwatt.functions.times import HOUR, shift_timestamp
from spotwatt.operators import weeks
from spotwatt.operators.frames import union_by_name
from spotwatt.operators.guards import require_unique, warn_about
from spotwatt.operators.history import History, lagged_values
from spotwatt.operators.series import Series
from spotwatt.runtime import run_concurrently
from spotwatt.settings import LOAD, ZONE

# If the correlation between wind speed and wind generation is below this, the weather data is probably misaligned.
MIN_WIND_CORRELATION = 0.05


def publication_lags(columns: Sequence[str], lags: Mapping[str, int]) -> History:
    """Define a ``<covariate>_lag<L>h`` feature for each covariate in ``lags`` that is present in ``columns``."""
    return lagged_values(
        {
            f"{name}_lag{lag}h": (name, lag)
            for name, lag in sorted(lags.items())
            if name in columns
        }
    )


def apply_publication_lags(
    df: DataFrame, series: Series, lags: Mapping[str, int]
) -> DataFrame:
    """Replace each covariate with its row-based lag, since the current value isn't published at prediction time."""
    return publication_lags(df.columns, lags).add_to(df, series).drop(*lags)


def add_load_as_of(
    df: DataFrame,
    load_feed: DataFrame,
    lag: timedelta = HOUR,
    series: Series = Series((ZONE,)),
) -> DataFrame:
    """Add ``load_ts`` and ``load_mw`` from the latest load record at least ``lag`` old that had landed by ``ts``.

    Once a record is available, it stays available. This as-of join is therefore a running maximum over
    the union of availability times and row timestamps, which avoids a range join.
    """
    load_records = load_feed.filter(is_finite(LOAD)).select(
        ZONE,
        F.greatest(shift_timestamp("ts", lag), "landed_at").alias("ts"),
        F.struct(F.col("ts").alias("load_ts"), "record_id", LOAD).alias("record"),
    )
    events = union_by_name(
        [df.select(ZONE, "ts", F.struct("*").alias("row")), load_records]
    )
    timeline = events.groupBy(ZONE, "ts").agg(
        F.expr("first(row, true) as row"), F.expr("max(record) as record")
    )
    with_latest_load = series.measured(events).aggregate(
        timeline, {"known": ("max", "record")}
    )
    return with_latest_load.filter("row is not null").select(
        "row.*", "known.load_ts", f"known.{LOAD}"
    )


def get_border_flows(
    flow_feed: DataFrame, zones: DataFrame, n_borders: int
) -> DataFrame:
    """Pivot to one row per zone and timestamp, with the latest scheduled flow to the Nth neighbour in ``flow<N>``."""
    borders = range(1, n_borders + 1)
    neighbours = zones.selectExpr(
        ZONE, *(f"get(neighbours, {n - 1}) as neighbour{n}" for n in borders)
    )
    latest_flow_exprs = [
        F.expr(
            f"max_by(flow_mw, if(neighbour = neighbour{n}, record_id, null)) as flow{n}"
        )
        for n in borders
    ]
    return (
        flow_feed.withColumn("flow_mw", finite_or_null("flow_mw"))
        .join(neighbours, ZONE)
        .groupBy(ZONE, "ts")
        .agg(*latest_flow_exprs)
    )


def add_lagged_flows(
    df: DataFrame, flows: DataFrame, series: Series, lag: int = 1
) -> DataFrame:
    """Join the border flows on zone and timestamp, then lag each by ``lag`` rows to produce ``flow<N>_lag<L>h``."""
    lags = {name: lag for name in flows.columns if name not in (ZONE, "ts")}
    return apply_publication_lags(df.join(flows, [ZONE, "ts"], "left"), series, lags)


def weather_column(site_number: int, variable: str) -> str:
    """Return the feature column name for a weather variable at a zone's Nth site."""
    return f"site{site_number}__{variable}"


def get_weather_keys(weather: DataFrame) -> tuple[str, ...]:
    """Return the series keys of a weather table: the site, plus the zone if the data is stored per zone."""
    return (ZONE, "site") if ZONE in weather.columns else ("site",)


def weather_variables(weather: DataFrame) -> list[str]:
    """Return the value columns of a weather table, excluding its keys and timestamp."""
    return [name for name in weather.columns if name not in (ZONE, "site", "ts")]


def add_weather(
    df: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    n_sites: int,
    preserve_partitioning: bool = False,
) -> DataFrame:
    """Left-join every weather variable for each zone's first ``n_sites`` sites on the exact timestamp.

    Each zone's distinct weeks are joined to the weather on site and week, which avoids skew when many zones
    share a site. All sites are then added in a single join. If ``df`` is already partitioned by zone, set
    ``preserve_partitioning`` to avoid shuffling it.

    ``df`` is scanned twice. ``weather`` must be unique by site and timestamp.
    """
    keys = get_weather_keys(weather)
    variables = weather_variables(weather)
    site_numbers = range(1, n_sites + 1)
    if not (site_numbers and variables):
        return df
    sites = zones.selectExpr(
        ZONE, f"posexplode(slice(sites, 1, {n_sites})) as (_index, site)"
    )
    site_weeks = df.select(ZONE, weeks.week_number()).distinct().join(sites, ZONE)
    weekly_weather = site_weeks.join(
        weeks.pack_by_week(weather, keys), [*keys, weeks.NUMBER]
    )
    pivot_exprs = [
        F.expr(
            f"first(if(_index = {n - 1}, {name}, null), true) as {weather_column(n, name)}"
        )
        for n in site_numbers
        for name in (weeks.TIMES, *variables)
    ]
    repartitioned = (
        weekly_weather.repartition(ZONE)
        if preserve_partitioning
        else weekly_weather.repartition(ZONE, weeks.NUMBER)
    )
    time_columns = {
        weather_column(n, name): weather_column(n, weeks.TIMES)
        for n in site_numbers
        for name in variables
    }
    return weeks.join_packed(
        df,
        repartitioned.groupBy(ZONE, weeks.NUMBER).agg(*pivot_exprs),
        time_columns,
        preserve_partitioning,
    )


def validate_weather(weather: DataFrame, zones: DataFrame) -> None:
    """Fail on duplicate keys, which would cause join fan-out, and warn about listed sites with no weather data."""
    listed_sites = zones.selectExpr("explode(array_compact(sites)) as site").distinct()
    missing_sites = listed_sites.join(
        weather.select("site").distinct(), "site", "left_anti"
    )
    run_concurrently(
        weather.sparkSession,
        lambda: require_unique(
            weather, [*get_weather_keys(weather), "ts"], "the weather"
        ),
        lambda: warn_about(missing_sites, "listed sites have no weather"),
    )


def weather_merge_diagnostics(
    market: DataFrame, zones: DataFrame, weather: DataFrame, n_sites: int
) -> DataFrame:
    """For each zone, count rows with incomplete weather per site and correlate wind speed with wind generation."""
    is_complete = " and ".join(
        f"{name} is not null" for name in weather_variables(weather)
    )
    projected_weather = weather.selectExpr(
        "site", "ts", f"{is_complete} as whole", "wind_speed_100m as speed"
    )
    joined = add_weather(
        market.select(ZONE, "ts", "wind_mw"), zones, projected_weather, n_sites
    )
    speed_column = weather_column(1, "speed")
    paired = joined.withColumns(
        {
            "x": F.expr(f"if(wind_mw is null, null, {speed_column})"),
            "y": F.expr(f"if({speed_column} is null, null, wind_mw)"),
        }
    )
    missing_counts = [
        F.expr(
            f"count_if({weather_column(n, 'whole')} is not true) as n_missing_site{n}"
        )
        for n in range(1, n_sites + 1)
    ]
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        paired.groupBy(ZONE)
        .agg(
            F.expr("count(*) as n_rows"),
            *missing_counts,
            F.expr(
                f"if(min(x) < max(x) and min(y) < max(y), {correlation}, null) as wind_corr"
            ),
        )
        .withColumn(
            "suspect",
            F.expr(f"wind_corr is null or abs(wind_corr) < {MIN_WIND_CORRELATION}"),
        )
    )
