"""Tests that query planning for a model fit on a stored table scales linearly with the number of features."""

from spotwatt.models.estimators import fit_regressor
from spotwatt.operators.catalog import ColumnSpec, apply_column_specs
from spotwatt.operators.selection import build_model_input
from spotwatt.runtime import ROWS_PER_TASK, write_parquet
from spotwatt.settings import PRICE, ZONE, ModelSettings, Splits


def test_plans_and_fits_model_on_wide_stored_table(spark, session_setting, tmp_path):
    feature_cols = [f"x{n}" for n in range(50)]
    feature_exprs = [
        f"if(id = {n}, double('nan'), rand({n})) as {name}"
        for n, name in enumerate(feature_cols)
    ]
    random_df = spark.range(400).selectExpr(
        f"'A' as {ZONE}",
        "timestamp_seconds(id) as ts",
        f"rand(99) {PRICE}",
        *feature_exprs,
    )
    key_specs = [
        ColumnSpec(ZONE, "base", "identifier"),
        ColumnSpec("ts", "base", "identifier"),
    ]
    specs = [
        *key_specs,
        ColumnSpec(PRICE, "base", "target"),
        *(ColumnSpec(name, "external") for name in feature_cols),
    ]
    table = apply_column_specs(write_parquet(random_df, str(tmp_path / "table")), specs)

    narrow_df = build_model_input(table, feature_cols[:12], Splits(), is_stored=True)
    aliased_df = narrow_df.selectExpr(
        "*", *(f"{name} as other_{name}" for name in feature_cols[:12])
    )
    assert aliased_df._jdf.queryExecution().optimizedPlan().constraints().size() < 500

    session_setting(ROWS_PER_TASK, "400")
    wide_df = build_model_input(table, feature_cols, Splits(), is_stored=True)
    model = fit_regressor(
        wide_df, feature_cols, ModelSettings(params={"maxIter": 1, "maxDepth": 1})
    )
    assert model.predict(wide_df).filter("not isnan(prediction)").count() == 350
