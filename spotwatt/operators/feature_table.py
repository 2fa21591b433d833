"""Build the table of all enabled features, from which each experiment selects a subset."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from spotwatt.errors import SettingsError
from spotwatt.operators import calendar, covariates, history
from spotwatt.operators.catalog import ColumnSpec, apply_column_specs
from spotwatt.operators.history import History
from spotwatt.operators.series import Series
from spotwatt.settings import PRICE, ZONE, FeatureSettings

GROUP_ORDER = (
    "base",
    "imputation",
    "external",
    "calendar",
    "availability_lag",
    "flow",
    "weather",
    "weather_derivative",
    "lag",
    "rolling",
    "derivative",
)
_NON_FEATURE_SPECS = {
    ZONE: ColumnSpec(ZONE, "base", "identifier"),
    "ts": ColumnSpec("ts", "base", "identifier"),
    "is_imputed": ColumnSpec("is_imputed", "imputation", "meta"),
}
_CALENDAR_BLOCKS = {
    "calendar": (*calendar.CALENDAR_COLUMNS, *calendar.PROXIMITY_COLUMNS),
    "long_weekend": ("is_long_weekend",),
}
_CONTEXT_REQUIREMENTS = {
    "calendar": ("zones", "holiday_rules"),
    "long_weekend": ("zones", "holiday_rules"),
    "weather": ("zones", "weather"),
    "weather_derivative": ("zones", "weather"),
    "flow": ("zones", "flow_feed"),
}

# A DataFrame and the specs of the columns added to it.
FrameWithSpecs = tuple[DataFrame, list[ColumnSpec]]


@dataclass(frozen=True)
class FeatureContext:
    """Auxiliary inputs for feature blocks. A field may be None if no enabled block requires it."""

    zones: DataFrame | None = None
    holiday_rules: DataFrame | None = None
    weather: DataFrame | None = None
    flow_feed: DataFrame | None = None


def get_required_context(settings: FeatureSettings) -> set[str]:
    """Return the names of the context fields required by the enabled blocks."""
    return {
        name
        for block in settings.blocks
        for name in _CONTEXT_REQUIREMENTS.get(block, ())
    }


def require_context(context: FeatureContext, settings: FeatureSettings) -> None:
    """Raise ``SettingsError`` if a context field required by an enabled block is missing."""
    missing = sorted(
        name
        for name in get_required_context(settings)
        if getattr(context, name) is None
    )
    if missing:
        raise SettingsError(f"the enabled feature blocks need {' and '.join(missing)}")


def build_features(
    clean_df: DataFrame,
    context: FeatureContext,
    settings: FeatureSettings,
    series: Series = Series((ZONE,)),
    target: str = PRICE,
) -> DataFrame:
    """Build one feature row per row of the clean series, with column specs applied. Warm-up nulls are kept.

    Row-based windows span gaps and split boundaries. A covariate without an availability lag is kept
    as an ``external`` feature. ``clean_df`` is scanned more than once, so it should be a stored table.
    """
    require_context(context, settings)
    series = series.measured(clean_df)
    in_place = series.keys == (ZONE,) and not series.long_series
    # Compute window features first so they can use the input's bucketing. Later steps preserve their partitioning.
    df, history_specs = with_history(clean_df, context, settings, series, target)
    base_specs = [
        get_base_column_spec(name, target)
        for name in clean_df.columns
        if name in df.columns
    ]
    df, calendar_specs = with_calendar(df, context, settings, in_place)
    df, weather_specs = with_weather(df, context, settings, in_place)
    specs = sorted(
        [*base_specs, *calendar_specs, *history_specs, *weather_specs],
        key=lambda s: GROUP_ORDER.index(s.group),
    )
    return apply_column_specs(df, specs)


def get_base_column_spec(name: str, target: str) -> ColumnSpec:
    """Return the spec for a column of the input series."""
    return (
        ColumnSpec(name, "base", "target")
        if name == target
        else _NON_FEATURE_SPECS.get(name, ColumnSpec(name, "external"))
    )


def with_calendar(
    df: DataFrame,
    context: FeatureContext,
    settings: FeatureSettings,
    in_place: bool = False,
) -> FrameWithSpecs:
    """Add the calendar features derived from each row's timestamp and its zone's holidays."""
    zones = context.zones
    rules = context.holiday_rules

    def add_columns(input_df: DataFrame) -> DataFrame:
        result = input_df
        if "calendar" in settings.blocks:
            result = calendar.add_calendar(
                result,
                calendar.compute_holiday_distances(input_df, zones, rules),
                in_place,
            )
        if "long_weekend" in settings.blocks:
            result = calendar.join_by_date(
                result,
                calendar.find_long_weekends(input_df, zones, rules).drop("days_off"),
                in_place,
            )
        return result

    names = [
        name
        for block, columns in _CALENDAR_BLOCKS.items()
        if block in settings.blocks
        for name in columns
    ]
    use_local_time = settings.local_calendar and bool(names)
    calendar_df = (
        calendar.apply_in_local_time(df, zones, add_columns)
        if use_local_time
        else add_columns(df)
    )
    return calendar_df, [ColumnSpec(name, "calendar") for name in names]


def with_history(
    df: DataFrame,
    context: FeatureContext,
    settings: FeatureSettings,
    series: Series,
    target: str,
) -> FrameWithSpecs:
    """Add all lookback features with a single sort per series. Raw covariates with a publication lag are dropped."""
    covariate_lags = {
        name: lag for name, lag in settings.availability_lags.items() if name != target
    }
    settings, series = replace(
        settings, availability_lags=covariate_lags
    ), series.measured(df)
    flow_lags = {
        f"flow{border}": settings.flow_lag
        for border in range(1, settings.flow_borders + 1)
    }
    if "flow" in settings.blocks:
        flows = covariates.get_border_flows(
            context.flow_feed, context.zones, settings.flow_borders
        )
        df = df.join(flows, [ZONE, "ts"], "left")
    include_current = settings.include_current
    blocks = {
        "availability_lag": covariates.publication_lags(
            df.columns, settings.availability_lags
        ),
        "flow": covariates.publication_lags(df.columns, flow_lags),
        "lag": history.lags(target, settings.lag_periods),
        "rolling": history.rolling(target, settings.rolling_windows, include_current),
        "derivative": history.derivatives(
            target, settings.derivative_orders, settings.smooth_windows, include_current
        ),
    }
    combined, specs = History(), []
    for group, block in blocks.items():
        if group not in settings.blocks:
            continue
        combined |= block
        if group in ("availability_lag", "flow"):
            lineage = block.shifts.items()
            specs += [
                ColumnSpec(name, group, derived_from=raw, availability_lag_hours=lag)
                for name, (raw, lag) in lineage
            ]
        else:
            specs += [
                ColumnSpec(name, group, sees_target=include_current and group != "lag")
                for name in block.outputs
            ]
    return (
        combined.add_to(df, series).drop(*settings.availability_lags, *flow_lags),
        specs,
    )


def with_weather(
    df: DataFrame,
    context: FeatureContext,
    settings: FeatureSettings,
    in_place: bool = False,
) -> FrameWithSpecs:
    """Add weather features and their derivatives. Derivatives are computed once per site, even if zones share it."""
    weather, groups = context.weather, {}
    if "weather" in settings.blocks:
        groups |= dict.fromkeys(covariates.weather_variables(weather), "weather")
    if "weather_derivative" in settings.blocks:
        derivatives = weather_derivatives(settings)
        weather = derivatives.add_to(
            weather, Series(covariates.get_weather_keys(weather))
        )
        groups |= dict.fromkeys(derivatives.outputs, "weather_derivative")
    if not groups:
        return df, []
    specs = [
        ColumnSpec(
            covariates.weather_column(site, variable),
            group,
            site=site,
            variable=variable,
        )
        for site in range(1, settings.weather_sites + 1)
        for variable, group in groups.items()
    ]
    selected_weather = weather.select(
        *covariates.get_weather_keys(weather), "ts", *groups
    )
    return (
        covariates.add_weather(
            df, context.zones, selected_weather, settings.weather_sites, in_place
        ),
        specs,
    )


def weather_derivatives(settings: FeatureSettings) -> History:
    """Define smoothed difference features for the configured weather variables."""
    features = History()
    for variable in settings.weather_derivative_variables:
        features |= history.derivatives(
            variable,
            settings.weather_derivative_orders,
            settings.weather_smooth_windows,
        )
    return features
