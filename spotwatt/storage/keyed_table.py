"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt.runtime import create_local_df, write_parquet
from spotwatt.storage.versions import VersionedFolder

DELETED = "_deleted"
_FAN_IN = 4


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost is proportional to the size of the change.

    Late-arriving corrections span the entire history, so rewriting the affected partitions would
    rewrite the whole table. Instead, each upsert writes its rows as a new segment, and readers merge
    rows by key. Every fourth upsert compacts the previous three, every sixteenth the previous fifteen
    and so on, which keeps the number of segments to read logarithmic.

    By default, each column takes its value from the latest upsert. ``merge`` overrides this with a SQL
    aggregate per column. If the aggregates are order-independent and idempotent, like ``max_by`` and
    ``min``, so are upserts.

    ``keep`` limits how many versions remain readable. For tables with frequently updated keys,
    ``compact_every`` runs a full compaction every N upserts, which bounds the superseded rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
        *,
        keep: int | None = None,
        compact_every: int | None = None,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, root, keep)
        self._compact_every = compact_every
        self._stored_schema = StructType.fromDDL(
            f"{schema}, {DELETED} boolean, _version bigint"
        )
        self._merge = {"_version": "max(_version)", **(merge or {})}
        self.keys = list(keys)
        self.columns = self._stored_schema.names[:-2]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``key_filter`` filters rows by key before segments are merged."""
        segments = self._segments()
        df = self._scan(segments)
        if key_filter:
            df = key_filter(df)
        if len(segments) > 1:
            df = self._combine(df)
        return df.filter(f"not {DELETED}").select(*self.columns)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert new keys and update existing ones. A row with ``_deleted`` set to true is a tombstone for its key."""
        segments = self._segments()
        with self._versions.new_version() as version:
            cycle_position = (
                version.number % self._compact_every
                if self._compact_every
                else version.number
            )
            n_retained = (
                len(segments) - _count_segments_to_compact(cycle_position)
                if cycle_position
                else 0
            )
            deleted_expr = (
                DELETED if DELETED in changes_df.columns else f"false as {DELETED}"
            )
            df = changes_df.selectExpr(
                *self.columns, deleted_expr, f"{version.number}L as _version"
            ).to(self._stored_schema)
            if segments[n_retained:]:
                df = df.unionByName(self._scan(segments[n_retained:]))
            df = self._combine(df)
            if not n_retained:
                df = df.filter(f"not {DELETED}")
            write_parquet(df.sortWithinPartitions(*self.keys), version.path("rows"))
            version.facts["segments"] = [*segments[:n_retained], version.name]

    def _segments(self) -> list[str]:
        version = self._versions.latest()
        return version.facts["segments"] if version else []

    def _scan(self, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_local_df(self._spark, self._stored_schema)
        paths = [f"{self._versions.root}/{segment}/rows" for segment in segments]
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _combine(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._stored_schema.names if name not in self.keys
        ]
        agg_exprs = [
            f"{self._merge.get(name, f'max_by({name}, _version)')} as {name}"
            for name in value_columns
        ]
        return df.groupBy(*self.keys).agg(*map(F.expr, agg_exprs))


def _count_segments_to_compact(upsert_number: int) -> int:
    """Return how many of the most recent segments the given upsert compacts into its new segment."""
    return (
        0
        if upsert_number % _FAN_IN
        else _FAN_IN - 1 + _count_segments_to_compact(upsert_number // _FAN_IN)
    )
