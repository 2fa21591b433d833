"""Column specs for feature tables, stored in the schema's field metadata."""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spotwatt.errors import DataError
from spotwatt.settings import PRICE


@dataclass(frozen=True)
class ColumnSpec:
    """A column's role (identifier, target, meta or feature), group and lineage. Only features are model inputs."""

    name: str
    group: str
    role: str = "feature"
    derived_from: str | None = None
    availability_lag_hours: int = 0
    site: int | None = None
    variable: str | None = None
    # True if the column is derived from the same row's target and would leak it to a model.
    sees_target: bool = False


_METADATA_KEYS = [field.name for field in fields(ColumnSpec) if field.name != "name"]


def apply_column_specs(df: DataFrame, specs: Iterable[ColumnSpec]) -> DataFrame:
    """Reorder columns to match the specs and attach each spec as metadata. The column names must match exactly."""
    specs = list(specs)
    schema = df.schema
    require_same_columns(schema.names, [spec.name for spec in specs])

    def to_struct_field(spec: ColumnSpec) -> StructField:
        metadata = {
            key: value
            for key, value in asdict(spec).items()
            if key in _METADATA_KEYS and value is not None
        }
        return StructField(spec.name, schema[spec.name].dataType, metadata=metadata)

    return df.to(StructType([to_struct_field(spec) for spec in specs]))


def require_same_columns(actual: Iterable[str], expected: Iterable[str]) -> None:
    """Raise ``DataError`` if any columns are unexpected or missing."""
    actual, expected = set(actual), set(expected)
    if actual != expected:
        raise DataError(
            f"undeclared columns: {sorted(actual - expected)}; absent columns: {sorted(expected - actual)}"
        )


def get_column_specs(df: DataFrame) -> list[ColumnSpec]:
    """Return the column specs stored in the field metadata, in schema order."""
    return [
        ColumnSpec(
            field.name,
            **{
                key: field.metadata[key]
                for key in _METADATA_KEYS
                if key in field.metadata
            },
        )
        for field in df.schema
        if "role" in field.metadata
    ]


def get_column_specs_or_default(
    df: DataFrame, default_factory: Callable[[str], ColumnSpec]
) -> list[ColumnSpec]:
    """Return a spec for every column, using ``default_factory(name)`` for columns without one."""
    specs_by_name = {spec.name: spec for spec in get_column_specs(df)}
    return [specs_by_name.get(name) or default_factory(name) for name in df.columns]


def get_feature_specs(df: DataFrame) -> list[ColumnSpec]:
    """Return the specs of the feature columns."""
    return [spec for spec in get_column_specs(df) if spec.role == "feature"]


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the feature columns."""
    return [spec.name for spec in get_feature_specs(df)]


def get_target_name(df: DataFrame) -> str:
    """Return the name of the target column, defaulting to the price column if none is declared."""
    return next(
        (spec.name for spec in get_column_specs(df) if spec.role == "target"), PRICE
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per declared column with its spec and null count, computed in a single scan."""
    specs = get_column_specs(df)
    counts = df.selectExpr(
        "count(*) as n_rows",
        f"array({', '.join(f'count(`{spec.name}`)' for spec in specs)}) as filled",
    )

    def get_spec_attribute(attribute: str, dtype: str):
        return F.lit([getattr(spec, attribute) for spec in specs]).cast(
            f"array<{dtype}>"
        )[F.col("index")]

    return counts.selectExpr(
        "n_rows", "posexplode(filled) as (index, n_filled)"
    ).select(
        get_spec_attribute("name", "string").alias("column_name"),
        F.expr("index + 1 as position"),
        get_spec_attribute("role", "string").alias("role"),
        get_spec_attribute("group", "string").alias("feature_group"),
        get_spec_attribute("availability_lag_hours", "int").alias(
            "availability_lag_hours"
        ),
        get_spec_attribute("derived_from", "string").alias("derived_from"),
        "n_rows",
        F.expr("n_rows - n_filled as n_null"),
    )
