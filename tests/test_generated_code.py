"""Tests that Spark's generated code for the feature table stays within the JVM's JIT method size limit."""

from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.runtime import materialise
from spotwatt.settings import (
    PRICE,
    WEATHER_VARIABLES,
    ZONE,
    FeatureSettings,
    IngestSettings,
)
from tests.support import make_hourly_series

MAX_COMPILED_METHOD_BYTES = 8_000


def test_feature_table_codegen_stays_within_jit_method_size_limit(
    spark, tables, session_setting
):
    def make_materialised_df(key_column, value_columns):
        value_exprs = (f"{PRICE} as {name}" for name in value_columns)
        return materialise(
            make_hourly_series(spark, A=[1.0]).selectExpr(
                f"{ZONE} as {key_column}", "ts", *value_exprs
            ),
            "rows",
        )

    context = FeatureContext(
        tables["market_zones"],
        tables["holiday_rules"],
        make_materialised_df("site", WEATHER_VARIABLES),
    )
    clean_df = make_materialised_df(ZONE, IngestSettings().value_columns).selectExpr(
        "*", f"{PRICE} > 1 as is_imputed"
    )
    session_setting("spark.sql.adaptive.enabled", "false")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    stages = (
        build_features(clean_df, context, FeatureSettings())
        ._jdf.queryExecution()
        .debug()
        .codegenToSeq()
    )
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        <= MAX_COMPILED_METHOD_BYTES
    )
