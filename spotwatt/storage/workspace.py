"""The shared directory where jobs store their outputs for downstream jobs."""

from pyspark.sql import SparkSession

from spotwatt.runtime import create_scratch_folder, apply_session_defaults
from spotwatt.settings import ZONE, Settings
from spotwatt.storage.datasets import DatasetStore
from spotwatt.storage.feature_store import FeatureStore
from spotwatt.storage.run_registry import RunRegistry
from spotwatt.storage.versions import VersionedFolder


class Workspace:
    """Job outputs under one root directory, which must be on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_session_defaults(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty temporary workspace that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "workspace"))

    def output(self, name: str) -> VersionedFolder:
        """Return a versioned output that is fully replaced by each run of its job."""
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def features(self, settings: Settings) -> FeatureStore:
        """Return the feature store."""
        return FeatureStore(self.spark, self.root, settings)

    @property
    def weather(self) -> DatasetStore:
        """Hourly weather by site."""
        return DatasetStore(self.spark, f"{self.root}/weather", ["site"])

    @property
    def weather_cache(self) -> DatasetStore:
        """Cached weather by zone and site."""
        return DatasetStore(self.spark, f"{self.root}/weather_cache", [ZONE, "site"])

    @property
    def generation(self) -> DatasetStore:
        """The generation mix by zone."""
        return DatasetStore(self.spark, f"{self.root}/generation", [ZONE])

    @property
    def registry(self) -> RunRegistry:
        """Training runs and their metrics."""
        return RunRegistry(self.spark, f"{self.root}/registry")
