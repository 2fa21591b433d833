"""Find workspace folders that have expired under the retention policy. Deleting them is left to their owner."""

import re
from collections.abc import Iterator

from spotwatt.jobs import ingest_market
from spotwatt.settings import RESOLUTIONS, Settings
from spotwatt.storage.datasets import BUCKET
from spotwatt.storage.files import HadoopFiles
from spotwatt.storage.versions import VersionedFolder
from spotwatt.storage.workspace import Workspace

_VERSION_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{12}")


def find_expired_folders(workspace: Workspace, settings: Settings) -> list[str]:
    """List each output's folders that its last ``retained_versions`` don't reference, including failed writes.

    Always excludes training runs referenced by an alias, the source data of current feature tables, and writes
    that may still be in progress.
    """
    pinned = _get_pinned_versions(workspace)
    n_retained = settings.storage.retained_versions
    return sorted(
        folder
        for output in _list_outputs(workspace)
        for folder in _superseded(output, n_retained, pinned)
    )


def _list_outputs(workspace: Workspace) -> Iterator[VersionedFolder]:
    """Yield the outputs in the workspace root and those nested one level deeper, such as the registry tables."""
    files = HadoopFiles(workspace.spark, workspace.root)
    for name in files.names(workspace.root):
        children = [
            child
            for child in files.names(f"{workspace.root}/{name}")
            if not _VERSION_PATTERN.fullmatch(child)
        ]
        yield from map(
            workspace.output, [name, *(f"{name}/{child}" for child in children)]
        )


def _get_pinned_versions(workspace: Workspace) -> set[str]:
    """Return the names of versions still referenced by other outputs."""
    aliased_runs_df = workspace.registry.runs().join(
        workspace.registry.aliases(), "run_id", "left_semi"
    )
    paths = [
        path
        for (path,) in aliased_runs_df.select("training_path")
        .dropna()
        .distinct()
        .collect()
    ]
    for feature_version in filter(
        None,
        (
            workspace.output(f"features_{resolution}").latest()
            for resolution in RESOLUTIONS
        ),
    ):
        paths.append(feature_version.facts.get("weather_manifest", ""))
        if number := feature_version.facts.get("market_version"):
            paths.append(workspace.output(ingest_market.OUTPUT).numbered(number).name)
    return {match[0] for path in paths for match in _VERSION_PATTERN.finditer(path)}


def _superseded(
    output: VersionedFolder, n_retained: int, pinned: set[str]
) -> Iterator[str]:
    retained = [output.numbered(number) for number in output.numbers()[-n_retained:]]
    if not retained:
        return
    partitions = {
        partition
        for version in retained
        for partition in version.facts.get("partitions", {}).items()
    }
    referenced = {
        name
        for version in retained
        for name in (version.name, *version.facts.get("segments", ()))
    }
    referenced |= pinned | {version_name for _, version_name in partitions}
    for name in output.files.names(output.root):
        match = _VERSION_PATTERN.fullmatch(name)
        if not match or int(match[1]) > retained[-1].number:
            continue
        if name not in referenced:
            yield f"{output.root}/{name}"
        elif "partitions" in retained[-1].facts:
            for folder in output.files.names(f"{output.root}/{name}/rows"):
                column, _, bucket = folder.partition("=")
                if column == BUCKET and (bucket, name) not in partitions:
                    yield f"{output.root}/{name}/rows/{folder}"
