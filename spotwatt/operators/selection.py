"""Build model input from the feature table: feature selection, row filtering and train/val/test splits."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.functions.numbers import as_column
from spotwatt.functions.times import utc_midnight
from spotwatt.operators.catalog import (
    ColumnSpec,
    get_column_specs,
    apply_column_specs,
    get_feature_specs,
    get_target_name,
)
from spotwatt.operators.history import lagged_values
from spotwatt.operators.series import Series
from spotwatt.settings import ZONE, FeatureSelection, Splits, require_known

# Aliases that a selection can use for declared feature groups.
GROUP_ALIASES = {"lags": ("lag", "rolling"), "derivatives": ("derivative",)}

# Keep this small: Spark's constraint propagation copies a predicate for every subset of its columns aliased later.
_COLUMNS_PER_FILTER = 4


def resolve_selection(features_df: DataFrame, selection: FeatureSelection) -> list[str]:
    """Return the selected feature names in table order. Raise if a name is unknown or no feature is selected."""
    feature_specs = get_feature_specs(features_df)
    groups = list(dict.fromkeys(spec.group for spec in feature_specs))
    aliases = [
        alias for alias, members in GROUP_ALIASES.items() if set(members) & set(groups)
    ]
    weather_specs = [spec for spec in feature_specs if spec.group == "weather"]
    require_known("feature group", selection.groups or (), groups + aliases)
    require_known(
        "feature", selection.columns or (), [spec.name for spec in feature_specs]
    )
    require_known(
        "weather variable",
        selection.weather_variables or (),
        {spec.variable for spec in weather_specs},
    )
    require_known(
        "weather site",
        map(str, selection.weather_sites or ()),
        {str(spec.site) for spec in weather_specs},
    )

    requested_groups = {
        member
        for group in selection.groups or ()
        for member in GROUP_ALIASES.get(group, (group,))
    }
    requested_cols = set(selection.columns or ()) | {
        spec.name for spec in feature_specs if spec.group in requested_groups
    }
    if selection.weather_variables or selection.weather_sites:
        requested_cols |= {
            spec.name for spec in weather_specs if _matches_weather(spec, selection)
        }
    selected_cols = [
        spec.name
        for spec in feature_specs
        if selection == FeatureSelection() or spec.name in requested_cols
    ]
    if not selected_cols:
        raise SettingsError("the selection holds no feature")
    return selected_cols


def _matches_weather(spec: ColumnSpec, selection: FeatureSelection) -> bool:
    variables = selection.weather_variables
    sites = selection.weather_sites
    return (not variables or spec.variable in variables) and (
        not sites or spec.site in sites
    )


def split_label(ts: Column | str, splits: Splits) -> Column:
    """Return the split that a timestamp belongs to: ``train``, ``val`` or ``test``."""
    ts = as_column(ts)
    return (
        F.when(ts < utc_midnight(splits.train_end), "train")
        .when(ts < utc_midnight(splits.val_end), "val")
        .otherwise("test")
    )


def in_split(split: str, splits: Splits) -> Column:
    """Return a filter for the given split, using simple bounds on ``ts`` to allow predicate pushdown."""
    before_val = F.col("ts") < utc_midnight(splits.train_end)
    before_test = F.col("ts") < utc_midnight(splits.val_end)
    return {
        "train": before_val,
        "val": ~before_val & before_test,
        "test": ~before_test,
    }[split]


def build_model_input(
    features_df: DataFrame,
    feature_cols: Sequence[str],
    splits: Splits,
    passthrough_cols: Sequence[str] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Drop rows missing the target or any given feature, and add the split label. Other columns may be null."""
    extra_cols = [
        name
        for name in passthrough_cols
        if name in features_df.columns and name not in feature_cols
    ]
    target_col = get_target_name(features_df)
    required_cols = [target_col, *feature_cols]
    complete_df = (
        _drop_nulls_with_pushdown(features_df, required_cols)
        if is_stored
        else features_df.dropna(subset=required_cols)
    )
    return complete_df.select(
        ZONE,
        "ts",
        target_col,
        split_label("ts", splits).alias("split"),
        *feature_cols,
        *extra_cols,
    )


def _drop_nulls_with_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the same rows as ``dropna``, using predicates that can be pushed down to the file scan.

    This is also several times faster over dozens of columns. Use it only on materialised tables: otherwise
    the predicates are pushed into upstream joins and the columns are computed twice.
    """
    float_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    # Spark orders NaN above every number.
    not_nan_filters = [
        f"not isnan(greatest({', '.join(batch)}, 0d))"
        for batch in batched(float_cols, _COLUMNS_PER_FILTER)
    ]
    return df.filter(
        " and ".join([*(f"`{name}` is not null" for name in columns), *not_nan_filters])
    )


def lag_leaky_features(
    features_df: DataFrame, series: Series = Series((ZONE,))
) -> DataFrame:
    """Apply a one-row lag to each feature derived from the current row's target.

    This prevents target leakage, which would invalidate the model's accuracy metrics.
    """
    column_specs = get_column_specs(features_df)
    leaky_cols = [spec.name for spec in column_specs if spec.sees_target]
    if not leaky_cols:
        return features_df
    lagged_df = lagged_values(
        {f"_previous_{name}": (name, 1) for name in leaky_cols}
    ).add_to(features_df, series)
    renamed_df = lagged_df.drop(*leaky_cols).withColumnsRenamed(
        {f"_previous_{name}": name for name in leaky_cols}
    )
    return apply_column_specs(
        renamed_df, [replace(spec, sees_target=False) for spec in column_specs]
    )


def split_summary(
    features_df: DataFrame, selections: dict[str, FeatureSelection], splits: Splits
) -> DataFrame:
    """Compute the count and time range of complete rows per named selection, zone and split in a single scan."""
    selection_labels = []
    for name, selection in selections.items():
        required_cols = (
            get_target_name(features_df),
            *resolve_selection(features_df, selection),
        )
        is_complete = " and ".join(f"{column} is not null" for column in required_cols)
        selection_labels.append(F.when(F.expr(is_complete), name))
    return (
        features_df.select(
            ZONE, "ts", F.explode(F.array(*selection_labels)).alias("selection")
        )
        .filter("selection is not null")
        .groupBy("selection", ZONE, split_label("ts", splits).alias("split"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
