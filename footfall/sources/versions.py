"""Parquet tables with atomic commits and version history.

Every write goes to a new folder under ``data/``. A small JSON manifest under ``_versions/`` then lists the folders
in each version. Readers see the previous version until that manifest is committed, so a job can fail at any point
without losing or duplicating rows. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.schemas import quoted
from footfall.sources import files
from footfall.sources.enforcement import enforce_schema
from footfall.sources.tables import require_columns
from footfall.sources.writing import save

log = logging.getLogger(__name__)

# Retain a few superseded manifests for readers that have listed them but not yet opened them.
_RETAINED_MANIFESTS = 8

# Spark reads several partitioned folders as one table only if their names look like partitions too.
_WRITE_PREFIX = "write_id=w"


class ExpiredVersionError(LookupError):
    """The requested version existed, but is no longer retained."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders, JSON-encoded schema, partition columns and included load IDs."""

    number: int
    folders: list[str]
    schema: str
    partition_by: list[str]
    loads: list[int]


@dataclass(frozen=True)
class _Manifest:
    """The contents of one file under ``_versions/``. The manifest with the highest sequence number is current."""

    sequence: int
    versions: list[Version]
    oldest_expired: int | None


class VersionedTable:
    """A table with numbered versions that supports time travel, restore and version expiry.

    If ``partition_by`` is omitted, new versions inherit the current version's partitioning.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = location
        self._partition_by = list(partition_by)
        self._data = files.join(location, "data")
        self._listings = files.join(location, "_versions")

    def versions(self) -> list[Version]:
        """Return the readable versions, oldest first."""
        return self._listing().versions

    def latest(self) -> Version | None:
        """Return the current version, or ``None`` before the first write."""
        return max(self.versions(), key=lambda version: version.number, default=None)

    def as_of(self, number: int) -> Version | None:
        """Return the latest version at or below ``number``, or ``None`` if no such version ever existed."""
        manifest = self._listing()
        candidates = [
            version for version in manifest.versions if version.number <= number
        ]
        if (
            not candidates
            and manifest.oldest_expired is not None
            and manifest.oldest_expired <= number
        ):
            raise ExpiredVersionError(
                f"version {number} of {self.location} has expired"
            )
        return candidates[-1] if candidates else None

    def resolve(self, version: Version | int | None) -> Version:
        """Resolve a version, an as-of number or ``None`` (the current version). Raises ``LookupError`` if not found."""
        if isinstance(version, Version):
            return version
        if resolved := self.latest() if version is None else self.as_of(version):
            return resolved
        raise LookupError(
            f"{self.location} has no version"
            + ("" if version is None else f" as of {version}")
        )

    def next_number(self) -> int:
        """Return the default version number for the next write."""
        return _get_next_version_number(self._listing())

    def has_load(self, load_id: int) -> bool:
        """Return whether the current version includes the load ``load_id``."""
        latest = self.latest()
        return latest is not None and load_id in latest.loads

    def read(self, version: Version | int | None = None) -> DataFrame:
        """Read the table at the given version or as-of number, defaulting to the current version."""
        version = self.resolve(version)
        schema = StructType.fromJson(json.loads(version.schema))
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*self.paths(version)).select(*map(quoted, schema.names))

    def paths(self, version: Version) -> list[str]:
        """Return the paths of a version's data folders."""
        return [files.join(self._data, folder) for folder in version.folders]

    def write(
        self,
        df: DataFrame,
        number: int | None = None,
        *,
        on_top_of: Version | None = None,
        loads: Sequence[int] = (),
    ) -> Version:
        """Commit ``df`` as version ``number`` (the next by default), replacing any existing version with that number.

        With ``on_top_of``, the new version also includes that version's rows and loads, without copying data.
        """
        manifest = self._listing()
        current_partition_by = (
            manifest.versions[-1].partition_by if manifest.versions else []
        )
        base = on_top_of or Version(
            0, [], df.schema.json(), self._partition_by or current_partition_by, []
        )
        df = enforce_schema(df, StructType.fromJson(json.loads(base.schema)))
        require_columns(df, base.partition_by)
        version = replace(
            base,
            number=_get_next_version_number(manifest) if number is None else number,
            folders=[*base.folders, self._store(df, base.partition_by)],
            loads=sorted({*base.loads, *loads}),
        )
        return self._add(manifest, version)

    def append(self, df: DataFrame, load_id: int | None = None) -> Version:
        """Append ``df`` on top of the current version. This is a no-op if the table already includes ``load_id``."""
        latest = self.latest()
        if latest is not None and load_id in latest.loads:
            return latest
        return self.write(
            df, on_top_of=latest, loads=() if load_id is None else [load_id]
        )

    def restore(self, number: int) -> Version:
        """Restore the table as of ``number`` by committing a new version. History is kept and no data is copied."""
        manifest = self._listing()
        return self._add(
            manifest,
            replace(self.resolve(number), number=_get_next_version_number(manifest)),
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions, and delete the folders that are no longer referenced.

        Only folders written in this run are deleted. Those from earlier runs are returned for the storage owner
        to clean up.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        manifest = self._listing()
        expired = manifest.versions[:-keep]
        retained = manifest.versions[-keep:]
        if not expired:
            return []
        oldest_expired = min(
            n for n in (manifest.oldest_expired, expired[0].number) if n is not None
        )
        return self._advance(manifest, retained, oldest_expired)

    def replace_folders(
        self, transform: Callable[[DataFrame], DataFrame | None]
    ) -> None:
        """Rewrite each folder with ``transform``, atomically for all versions. A ``None`` result skips the folder."""
        manifest, replacements = self._listing(), {}
        for folder, version in {
            folder: v for v in manifest.versions for folder in v.folders
        }.items():
            if (
                updated_df := transform(self.read(replace(version, folders=[folder])))
            ) is not None:
                replacements[folder] = self._store(updated_df, version.partition_by)
        if replacements:
            versions = [
                replace(v, folders=[replacements.get(f, f) for f in v.folders])
                for v in manifest.versions
            ]
            self._advance(manifest, versions, manifest.oldest_expired)

    def unlisted_folders(self) -> list[str]:
        """Return the orphaned data folders left by expired versions and uncommitted writes."""
        referenced = {
            folder for version in self.versions() for folder in version.folders
        }
        partial_roots = {folder.partition("/")[0] for folder in referenced} - referenced
        existing = {
            f"{root}/{name}" for root in partial_roots for name in self._names_in(root)
        } | set(self._names_in())
        orphaned = (
            folder
            for folder in existing - referenced - partial_roots
            if folder.startswith(_WRITE_PREFIX)
        )
        return [files.join(self._data, folder) for folder in sorted(orphaned)]

    def _names_in(self, *path_parts: str) -> list[str]:
        return files.list_data_names(self.spark, files.join(self._data, *path_parts))

    def _store(self, df: DataFrame, partition_by: list[str]) -> str:
        folder = files.make_unique_path(self._data, _WRITE_PREFIX)
        try:
            save(df, folder, partition_by=partition_by)
        except Exception:
            files.remove_if_owned(self.spark, folder)
            raise
        return folder.rsplit("/", 1)[1]

    def _listing(self) -> _Manifest:
        names = files.list_data_names(self.spark, self._listings)
        if not names:
            return _Manifest(0, [], None)
        payload = json.loads(
            files.read_text(self.spark, files.join(self._listings, names[-1]))
        )
        return _Manifest(
            **{
                **payload,
                "versions": [Version(**version) for version in payload["versions"]],
            }
        )

    def _add(self, manifest: _Manifest, version: Version) -> Version:
        other_versions = [v for v in manifest.versions if v.number != version.number]
        self._advance(
            manifest,
            sorted([*other_versions, version], key=lambda v: v.number),
            manifest.oldest_expired,
        )
        return version

    def _advance(
        self, manifest: _Manifest, versions: list[Version], oldest_expired: int | None
    ) -> list[str]:
        """Commit the manifest that follows ``manifest``, and return the newly orphaned folders from earlier runs."""
        next_manifest = _Manifest(manifest.sequence + 1, versions, oldest_expired)
        files.create_text(
            self.spark,
            self._listing_path(next_manifest.sequence),
            json.dumps(asdict(next_manifest)),
        )
        files.remove_if_owned(
            self.spark, self._listing_path(next_manifest.sequence - _RETAINED_MANIFESTS)
        )

        # A version may reference only some subfolders of a write; keep the whole write while any is referenced.
        orphaned = [
            files.join(self._data, folder)
            for folder in _get_write_folders(manifest.versions)
            - _get_write_folders(versions)
        ]
        undeleted_paths = [
            path
            for path in sorted(orphaned)
            if not files.remove_if_owned(self.spark, path)
        ]
        if undeleted_paths:
            log.warning(
                "no version needs these folders of earlier runs any more: %s",
                ", ".join(undeleted_paths),
            )
        return undeleted_paths

    def _listing_path(self, sequence: int) -> str:
        return files.join(self._listings, f"{sequence:012d}.json")


def _get_write_folders(versions: list[Version]) -> set[str]:
    return {
        folder.partition("/")[0] for version in versions for folder in version.folders
    }


def _get_next_version_number(manifest: _Manifest) -> int:
    return manifest.versions[-1].number + 1 if manifest.versions else 1
