"""Incrementally refresh stored lag features as new and corrected prices arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.operators import history
from spotwatt.operators.feeds import get_current_prices
from spotwatt.operators.series import Series
from spotwatt.runtime import run_concurrently, materialise
from spotwatt.settings import PRICE, ZONE
from spotwatt.storage.keyed_table import DELETED, KeyedTable
from spotwatt.storage.workspace import Workspace


class LagTable:
    """A persisted table of prices and their lag features, keyed by zone and timestamp."""

    def __init__(self, workspace: Workspace, periods: Sequence[int]):
        self._lags = history.lags(PRICE, periods)
        self._values = [PRICE, *self._lags.outputs]
        schema = f"{ZONE} string, ts timestamp, " + ", ".join(
            f"{name} double" for name in self._values
        )
        self._table = KeyedTable(
            workspace.spark, f"{workspace.root}/lag_features", schema, [ZONE, "ts"]
        )

    def read(self) -> DataFrame:
        """Read the stored rows."""
        return self._table.read()

    def build(self, feed_df: DataFrame) -> None:
        """Populate the empty table from a price feed."""
        self._table.upsert(
            self._lags.add_to(
                get_current_prices(feed_df), Series((ZONE,)).measured(feed_df)
            )
        )

    def refresh(self, feed_df: DataFrame, new_records_df: DataFrame) -> DataFrame:
        """Sync the table with the full feed, which includes ``new_records_df``, and return the changes.

        Only zones with new records are recomputed, and only rows at or after their earliest new timestamp are
        compared. Each changed row is marked ``inserted``, ``deleted`` or ``updated``; only those are written.
        """
        affected_zones_df, series = run_concurrently(
            feed_df.sparkSession,
            lambda: materialise(
                new_records_df.groupBy(ZONE).agg(F.min("ts").alias("_from")), "touched"
            ),
            lambda: Series((ZONE,)).measured(feed_df),
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(affected_zones_df, ZONE).filter("ts >= _from").drop("_from")

        def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(ZONE, "ts", F.struct(*self._values).alias(struct_name))

        recomputed_df = self._lags.add_to(
            get_current_prices(feed_df.join(affected_zones_df, ZONE, "left_semi")),
            series,
        )
        new_df = pack_values(filter_affected(recomputed_df), "new")
        old_df = pack_values(self._table.read(filter_affected), "old")
        diff_df = new_df.join(old_df, [ZONE, "ts"], "full").filter(
            "new is distinct from old"
        )
        change_expr = "case when old is null then 'inserted' when new is null then 'deleted' else 'updated' end as change"
        changes_df = materialise(
            diff_df.selectExpr(ZONE, "ts", change_expr, "new.*"), "changes"
        )
        self.apply(changes_df)
        return changes_df

    def apply(self, changes_df: DataFrame) -> None:
        """Merge changes into the table. This operation is idempotent."""
        self._table.upsert(changes_df.withColumn(DELETED, F.expr("change = 'deleted'")))
