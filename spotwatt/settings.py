"""Validated job settings. Every value has a default that a TOML file can override."""

import dataclasses
import hashlib
import json
import tomllib
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from spotwatt.errors import SettingsError

ZONE = "bidding_zone"
PRICE = "price_eur_mwh"
LOAD = "load_mw"
CHAMPION = "champion"

# Allowed values for settings validation.
RESOLUTIONS = ("hourly", "daily", "weekly")
FILL_METHODS = ("ffill", "interpolate")
GENERATION_SOURCES = ("wind", "solar", "coal", "gas", "nuclear", "hydro")
WEATHER_VARIABLES = (
    "temperature_2m",
    "wind_speed_100m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
)
STANDARD_BLOCKS = (
    "calendar",
    "availability_lag",
    "weather",
    "lag",
    "rolling",
    "derivative",
)
OPTIONAL_BLOCKS = ("long_weekend", "flow", "weather_derivative")
STRATEGIES = ("single_step", "direct", "shared")
METRICS = ("mae", "rmse", "smape", "rmae", "mase", "r2")
# The tags that the train job writes itself.
RESERVED_TAGS = (
    "stage",
    "params_hash",
    "git_commit",
    "manifest_sha256",
    "weather_sha256",
    "superset_path",
    "superset_materialisation_hash",
    "repeat_of",
)


def require_known(label: str, names: Iterable[str], allowed: Collection[str]) -> None:
    """Raise ``SettingsError`` if any name is not in ``allowed``."""
    unknown = [name for name in names if name not in allowed]
    if unknown:
        raise SettingsError(
            f"unknown {label}: {', '.join(unknown)} (known: {', '.join(allowed)})"
        )


def require_at_least(label: str, minimum: int, *values: int) -> None:
    """Raise ``SettingsError`` if any value is below ``minimum``."""
    if any(value < minimum for value in values):
        raise SettingsError(
            f"{label} must be at least {minimum}, got {', '.join(map(str, values))}"
        )


def require_non_blank(label: str, *names: str) -> None:
    """Raise ``SettingsError`` if any name is blank."""
    if not all(name.strip() for name in names):
        raise SettingsError(f"{label} can't be blank")


@dataclass(frozen=True)
class IngestSettings:
    """Input filters and gap handling for each zone's clean series."""

    # Earlier prices aren't in EUR.
    start_date: date = date(2019, 11, 20)
    # Empty means every listed zone.
    zones: tuple[str, ...] = ()
    resolution: str = "hourly"
    max_gap_periods: int = 2
    fill_method: str = "ffill"
    drop_long_gaps: bool = True
    flag_imputed: bool = True
    include_load: bool = True
    generation_sources: tuple[str, ...] = ("wind", "solar", "coal", "gas", "hydro")
    weather_variables: tuple[str, ...] = WEATHER_VARIABLES
    allow_synthetic: bool = False
    # Point-in-time cutoff: ingest only the prices and loads that landed before this date.
    landed_before: date | None = None
    # Whether to cache generation and weather in per-zone datasets, reused as long as they cover the zone's series.
    stored_covariates: bool = False

    def __post_init__(self):
        require_known("resolution", [self.resolution], RESOLUTIONS)
        require_known("fill method", [self.fill_method], FILL_METHODS)
        require_known("generation source", self.generation_sources, GENERATION_SOURCES)
        require_known("weather variable", self.weather_variables, WEATHER_VARIABLES)
        require_at_least(
            "the number of weather variables", 1, len(self.weather_variables)
        )
        require_at_least("max_gap_periods", 0, self.max_gap_periods)
        require_non_blank("a zone code", *self.zones)

    @property
    def generation_columns(self) -> list[str]:
        """The columns of the generation mix."""
        return [f"{source}_mw" for source in self.generation_sources]

    @property
    def value_columns(self) -> list[str]:
        """The measurement columns of the clean series."""
        return [PRICE, *([LOAD] if self.include_load else []), *self.generation_columns]


@dataclass(frozen=True)
class Splits:
    """UTC end dates of the training and validation periods; the remainder is the test period."""

    train_end: date = date(2023, 12, 31)
    val_end: date = date(2024, 6, 30)

    def __post_init__(self):
        if self.train_end >= self.val_end:
            raise SettingsError(
                f"train_end {self.train_end} must come before val_end {self.val_end}"
            )

    def period(self, split: str) -> tuple[date | None, date | None]:
        """Return a split's inclusive start and exclusive end date, with ``None`` where it is unbounded."""
        periods = {
            "train": (None, self.train_end),
            "val": (self.train_end, self.val_end),
            "test": (self.val_end, None),
        }
        return periods[split]


@dataclass(frozen=True)
class ForecastSettings:
    """Target column, time column and forecasting strategy.

    ``single_step`` predicts each row from its features. ``direct`` and ``shared`` predict all steps up to the
    evaluation horizon: ``direct`` with one model per step, ``shared`` with one model that takes the step as a feature.
    """

    target: str = PRICE
    time_column: str = "ts"
    strategy: str = "single_step"

    def __post_init__(self):
        require_known("strategy", [self.strategy], STRATEGIES)
        names = {ZONE, self.target, self.time_column}
        if len(names) < 3 or not all(
            name.isascii() and name.isidentifier() for name in names
        ):
            raise SettingsError(
                "the target and the time column need plain names of their own"
            )


@dataclass(frozen=True)
class FeatureSettings:
    """Feature table settings. Disable a feature block by omitting it from ``blocks``."""

    blocks: tuple[str, ...] = STANDARD_BLOCKS
    # Whether calendar features use each zone's local time instead of UTC.
    local_calendar: bool = False
    lag_periods: tuple[int, ...] = (1, 2, 3, 24, 48, 168)
    rolling_windows: tuple[int, ...] = (24, 168)
    derivative_orders: tuple[int, ...] = (1, 2)
    smooth_windows: tuple[int, ...] = (3, 6, 12)
    # Whether rolling and derivative windows include the current row's price. It never leaks into training features.
    include_current: bool = True
    # Publication lag of each covariate, in periods.
    availability_lags: Mapping[str, int] = field(
        default_factory=lambda: dict.fromkeys(
            (LOAD, "coal_mw", "gas_mw", "hydro_mw", "solar_mw", "wind_mw"), 1
        )
    )
    weather_sites: int = 4
    # Whether incomplete weather coverage of a zone's series fails the job instead of only being reported.
    strict_weather: bool = False
    weather_derivative_variables: tuple[str, ...] = ("wind_speed_100m",)
    weather_derivative_orders: tuple[int, ...] = (1,)
    weather_smooth_windows: tuple[int, ...] = (3,)
    flow_borders: int = 5
    flow_lag: int = 1

    def __post_init__(self):
        require_known("feature block", self.blocks, STANDARD_BLOCKS + OPTIONAL_BLOCKS)
        require_known(
            "covariate",
            self.availability_lags,
            [LOAD, *(f"{name}_mw" for name in GENERATION_SOURCES)],
        )
        require_at_least(
            "a publication lag", 1, self.flow_lag, *self.availability_lags.values()
        )
        require_at_least("a lag period", 1, *self.lag_periods)
        require_at_least(
            "a window",
            1,
            *self.rolling_windows,
            *self.smooth_windows,
            *self.weather_smooth_windows,
        )
        require_at_least(
            "a derivative order",
            1,
            *self.derivative_orders,
            *self.weather_derivative_orders,
        )
        require_at_least(
            "the number of sites and borders", 1, self.weather_sites, self.flow_borders
        )

    @property
    def longest_look_back(self) -> int:
        """The number of preceding values required by the lag and rolling features."""
        return max((1, *self.lag_periods, *self.rolling_windows))


@dataclass(frozen=True)
class FeatureSelection:
    """The features a model trains on: the union of the selections, or all features if none is specified.

    ``weather_variables`` and ``weather_sites`` (1-based) select weather columns; when both are set,
    they select those variables at those sites.
    """

    groups: tuple[str, ...] | None = None
    columns: tuple[str, ...] | None = None
    weather_variables: tuple[str, ...] | None = None
    weather_sites: tuple[int, ...] | None = None


@dataclass(frozen=True)
class ModelSettings:
    """A regressor, specified by short name or by the dotted path of any Spark ML estimator, and its Spark ML params.

    Boosted trees use early stopping, so ``maxIter`` is only an upper bound: boosting stops once the last ``patience``
    trees have reduced the validation error by no more than the fraction ``min_gain``. Each round fits ``block_trees``
    trees to the same residuals, cutting the passes over the data by that factor; 1 is strictly sequential boosting.

    With a ``base_feature``, such as the latest value, the model learns only the target's difference from it. Trees
    then don't spend early rounds learning each zone's baseline, and can predict outside the training range.
    """

    kind: str = "boosted_trees"
    params: Mapping[str, Any] = field(default_factory=dict)
    patience: int = 50
    min_gain: float = 0.005
    block_trees: int = 5
    base_feature: str | None = None

    def __post_init__(self):
        require_at_least("patience and block_trees", 1, self.patience, self.block_trees)
        if not 0 <= self.min_gain < 1:
            raise SettingsError(f"min_gain must lie in [0, 1), got {self.min_gain}")


@dataclass(frozen=True)
class EvaluationSettings:
    """Forecast evaluation settings."""

    primary_metric: str = "mae"
    metrics: tuple[str, ...] = ("mae", "rmse", "smape", "rmae", "r2")
    naive_period: int = 168
    horizon: int = 24
    breakdown_columns: tuple[str, ...] = ("hour", "day_of_week", "month", "is_holiday")
    # 0 disables the breakdown by price quantile.
    quantiles: int = 5
    sample_week: date = date(2024, 3, 4)

    def __post_init__(self):
        require_known("metric", self.metrics, METRICS)
        require_known("primary metric", [self.primary_metric], self.metrics)
        require_at_least("naive_period and horizon", 1, self.naive_period, self.horizon)
        require_at_least("quantiles", 0, self.quantiles)


@dataclass(frozen=True)
class TrackingSettings:
    """Experiment tracking and model registry settings.

    Runs are grouped by ``experiment``. Versions and aliases are tracked per ``model_name`` and zone.
    With ``promote``, a training run points ``alias`` at its model in all of its zones.
    """

    experiment: str = "main"
    model_name: str = "forecast"
    promote: bool = True
    alias: str = CHAMPION
    tags: Mapping[str, str] = field(default_factory=dict)
    git_commit: str = ""

    def __post_init__(self):
        require_non_blank(
            "an experiment, a model name or an alias",
            self.experiment,
            self.model_name,
            self.alias,
        )
        reserved = [tag for tag in self.tags if tag in RESERVED_TAGS]
        if reserved:
            raise SettingsError(
                f"these tags are reserved for the train job: {', '.join(reserved)}"
            )


@dataclass(frozen=True)
class ServingSettings:
    """Model alias, inclusive bounds on request features, and retention for the streaming jobs."""

    # The alias whose models are evaluated, scored and served.
    alias: str = CHAMPION
    # If set, ``serve`` retains request state only this long, and reports late requests instead of scoring them.
    watermark_minutes: int | None = None
    # Versions retained per streaming table. A reader has this many batches, minus one, before its version is deleted.
    kept_versions: int = 10
    ranges: Mapping[str, tuple[float, ...]] = field(
        default_factory=lambda: {
            "hour": (0, 23),
            "day_of_week": (0, 6),
            "month": (1, 12),
            "week_of_year": (1, 53),
            "is_holiday": (0, 1),
            "is_workday": (0, 1),
        }
    )

    def __post_init__(self):
        require_non_blank("an alias", self.alias)
        require_at_least("watermark_minutes", 0, self.watermark_minutes or 0)
        require_at_least("kept_versions", 2, self.kept_versions)
        for name, bounds in self.ranges.items():
            if len(bounds) != 2 or not bounds[0] <= bounds[1]:
                raise SettingsError(
                    f"the range of {name} must be [low, high], got {list(bounds)}"
                )


@dataclass(frozen=True)
class StorageSettings:
    """File layout of the outputs. These settings don't affect results."""

    # Partition count for stored weather and generation. Replacing a dataset rewrites its partition; aim for 1 GB each.
    dataset_buckets: int = 16
    # Whether to partition the feature table by month. Worthwhile once a month fills at least one file.
    partition_features: bool = False
    # Number of versions of each output that the ``superseded`` command excludes from its listing.
    retained_versions: int = 3

    def __post_init__(self):
        require_at_least(
            "dataset_buckets and retained_versions",
            1,
            self.dataset_buckets,
            self.retained_versions,
        )


@dataclass(frozen=True)
class Settings:
    """All settings, by section."""

    ingest: IngestSettings = field(default_factory=IngestSettings)
    splits: Splits = field(default_factory=Splits)
    forecast: ForecastSettings = field(default_factory=ForecastSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    selection: FeatureSelection = field(default_factory=FeatureSelection)
    model: ModelSettings = field(default_factory=ModelSettings)
    # Additional models fitted alongside ``model`` in a comparison.
    rivals: tuple[ModelSettings, ...] = (
        ModelSettings("mean"),
        ModelSettings("ridge"),
        ModelSettings("random_forest"),
    )
    evaluation: EvaluationSettings = field(default_factory=EvaluationSettings)
    tracking: TrackingSettings = field(default_factory=TrackingSettings)
    serving: ServingSettings = field(default_factory=ServingSettings)
    storage: StorageSettings = field(default_factory=StorageSettings)

    def __post_init__(self):
        unlagged_columns = [
            name
            for name in self.ingest.generation_columns
            if name not in self.features.availability_lags
        ]
        if unlagged_columns:
            raise SettingsError(
                f"generation is published late: give {', '.join(unlagged_columns)} an availability lag"
            )
        if "weather_derivative" in self.features.blocks:
            require_known(
                "weather variable to derive from",
                self.features.weather_derivative_variables,
                self.ingest.weather_variables,
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from nested mappings, rejecting unknown keys and values of the wrong type."""
        return _convert(cls, values, "settings")

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse settings from a TOML string."""
        return cls.from_mapping(tomllib.loads(text))

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file."""
        try:
            return cls.from_toml(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"can't read settings from {path}: {error}") from error

    def to_toml(self) -> str:
        """Serialise all values, including defaults, to TOML that round-trips to the same settings."""
        sections = dataclasses.asdict(self)
        values = {"rivals": sections.pop("rivals")}
        values |= {
            f"{name}.{key}": value
            for name, section in sections.items()
            for key, value in section.items()
        }
        return "".join(
            f"{key} = {_format_toml_value(value)}\n"
            for key, value in values.items()
            if value is not None
        )


def _format_toml_value(value: Any) -> str:
    """Format a value as inline TOML. TOML has no null, so ``None`` entries in mappings are omitted."""
    if isinstance(value, Mapping):
        entries = [
            f"{_format_toml_value(key)} = {_format_toml_value(item)}"
            for key, item in value.items()
            if item is not None
        ]
        return f"{{{', '.join(entries)}}}"
    if isinstance(value, list | tuple):
        return f"[{', '.join(map(_format_toml_value, value))}]"
    if isinstance(value, str | bool):
        return json.dumps(value, ensure_ascii=False).replace("\x7f", "\\u007f")
    if isinstance(value, int | float | date):
        return str(value)
    raise SettingsError(f"settings can't hold {value!r}")


def _convert(target_type: Any, value: Any, key_path: str) -> Any:
    """Validate a raw value against a settings field's declared type and convert it to that type."""
    type_args = get_args(target_type)
    if type(None) in type_args:
        return _convert(type_args[0], value, key_path)
    if dataclasses.is_dataclass(target_type) and isinstance(value, Mapping):
        field_types = {
            entry.name: entry.type for entry in dataclasses.fields(target_type)
        }
        require_known(f"key in {key_path}", value, field_types)
        return target_type(
            **{
                key: _convert(field_types[key], item, f"{key_path}.{key}")
                for key, item in value.items()
            }
        )
    if get_origin(target_type) is Mapping and isinstance(value, Mapping):
        return {
            key: _convert(type_args[1], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
    if get_origin(target_type) is tuple and isinstance(value, list | tuple):
        return tuple(_convert(type_args[0], item, key_path) for item in value)
    if (
        target_type is Any
        or type(value) is target_type
        or (target_type is float and type(value) is int)
    ):
        return value
    raise SettingsError(f"{key_path} can't be {value!r}")


def digest(*parts: Any) -> str:
    """Return a stable SHA-256 hex digest of settings sections and other small values."""
    payload = [
        dataclasses.asdict(part) if dataclasses.is_dataclass(part) else part
        for part in parts
    ]
    return hashlib.sha256(
        json.dumps(payload, sort_keys=True, default=str).encode()
    ).hexdigest()
