"""Versioned outputs that are replaced atomically, so readers never see a partial write."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from spotwatt.errors import StorageError
from spotwatt.storage.files import HadoopFiles


@dataclass(frozen=True)
class Version:
    """A snapshot of an output: a directory and the small amount of metadata (``facts``) committed with it."""

    root: str
    number: int
    name: str
    facts: dict[str, Any]

    def path(self, relative_path: str) -> str:
        """Resolve a path within this version's directory."""
        return f"{self.root}/{self.name}/{relative_path}"


class VersionedFolder:
    """Writes each version to a new subdirectory, then makes it current by writing a commit marker.

    Readers use the latest marker, so a failed write has no effect. Only one writer at a time is supported.

    Frequent writers can set ``keep`` to retain only their most recent versions, plus any earlier directories those
    list as ``segments``. Cleanup only removes what this instance wrote.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.root = root
        self.files = HadoopFiles(spark, root)
        self._keep = keep
        self._published: list[Version] = []
        self._own_folders: set[str] = set()

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = [
            name
            for name in self.files.names(f"{self.root}/_versions")
            if name.endswith(".json")
        ]
        return sorted(int(name.removesuffix(".json")) for name in markers)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        numbers = self.numbers()
        return self.numbered(numbers[-1]) if numbers else None

    def numbered(self, number: int) -> Version:
        """Load a committed version by number, even if it has been superseded."""
        return Version(
            self.root, **json.loads(self.files.read_text(self._marker(number)))
        )

    def current(self) -> Version:
        """Return the latest committed version, or raise ``StorageError`` if there is none."""
        version = self.latest()
        if version is None:
            raise StorageError(
                f"nothing complete is stored at {self.root}; run the job that writes it first"
            )
        return version

    def made_from(self, inputs_digest: str) -> Version | None:
        """Return the latest version if its ``inputs`` digest matches, otherwise None."""
        version = self.latest()
        return (
            version
            if version and version.facts.get("inputs") == inputs_digest
            else None
        )

    @contextmanager
    def new_version(self, **facts: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with its metadata only if the block succeeds."""
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        version = Version(
            self.root, number, f"v{number}-{uuid.uuid4().hex[:12]}", facts
        )
        yield version
        temp_marker = version.path("_marker")
        self.files.write_text(
            temp_marker,
            json.dumps(
                {"number": number, "name": version.name, "facts": version.facts}
            ),
        )
        if not self.files.publish(temp_marker, self._marker(number)):
            raise StorageError(
                f"another writer has published version {number} of {self.root}"
            )
        if self._keep:
            self._expire_before(version)

    def _marker(self, number: int) -> str:
        return f"{self.root}/_versions/{number:012d}.json"

    def _expire_before(self, latest_version: Version) -> None:
        self._published.append(latest_version)
        self._own_folders.add(latest_version.name)
        while len(self._published) > self._keep:
            self.files.remove(self._marker(self._published.pop(0).number))
        referenced = {
            name
            for version in self._published
            for name in (version.name, *version.facts.get("segments", ()))
        }
        for name in self._own_folders - referenced:
            self.files.remove(f"{self.root}/{name}")
        self._own_folders &= referenced
