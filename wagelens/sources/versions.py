"""Versioned outputs, updated by writing new parts and then committing a manifest that references them.

Readers use the latest manifest, so the previous version stays readable if a job fails or is interrupted. Each
output is marked with its kind, and jobs reject paths of a different kind. Concurrent writers are not supported.

A process deletes only files it wrote itself, once neither of the two latest manifests references them. Obsolete
files from previous job runs are listed by ``Versions.unused`` for the data owner to delete.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from wagelens.errors import MissingInputError
from wagelens.sources import folders

_MANIFEST_DIR = "_versions"
# Readers that started before a commit may still be using the previous version.
_VERSIONS_TO_RETAIN = 2

_written_in_this_run: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Versions:
    """A manifest-versioned output of the given ``kind``, stored at ``path``."""

    spark: SparkSession
    path: str
    kind: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Versions:
        """Open the output at ``path``, detecting its kind from the marker file."""
        return cls(spark, path, folders.get_output_kind(spark, path) or "output")

    def current(self) -> dict[str, Any] | None:
        """Return the latest committed state, or None if there are no commits."""
        manifests = self._manifests()
        return self._read(manifests[-1])["state"] if manifests else None

    def require(self) -> dict[str, Any]:
        """Return the latest committed state, or raise ``MissingInputError`` if there are no commits."""
        state = self.current()
        if state is None:
            raise MissingInputError(f"no complete {self.kind} at {self.path}")
        return state

    def new_part(self, prefix: str) -> str:
        """Allocate a unique part name. The part is invisible to readers until a commit references it."""
        folders.claim_output_dir(self.spark, self.path, self.kind)
        part = f"{prefix}-{uuid.uuid4().hex}"
        _written_in_this_run[self.path].add(part)
        return part

    def location(self, part: str) -> str:
        """Return the path of a part."""
        return f"{self.path}/{part}"

    def discard(self, part: str) -> None:
        """Delete a part written by this process that will not be committed."""
        _written_in_this_run[self.path].remove(part)
        fs, part_path = folders.get_fs_and_path(self.spark, self.location(part))
        fs.delete(part_path, True)

    def commit(self, state: dict[str, Any], parts: Iterable[str]) -> None:
        """Commit ``state`` atomically. ``parts`` must list every part it references, both existing and new."""
        folders.claim_output_dir(self.spark, self.path, self.kind)
        manifests = self._manifests()
        version = self._read(manifests[-1])["number"] + 1 if manifests else 1
        manifest = f"{_MANIFEST_DIR}/{version:012d}.json"
        content = json.dumps(
            {"number": version, "parts": sorted(parts), "state": state}
        )
        folders.create_file_atomically(
            self.spark, self.location(manifest), content.encode()
        )
        written_names = _written_in_this_run[self.path]
        written_names.add(manifest)
        for name in written_names - self._needed():
            fs, obsolete_path = folders.get_fs_and_path(self.spark, self.location(name))
            fs.delete(obsolete_path, True)
            written_names.remove(name)

    def unused(self) -> list[str]:
        """List the paths of unreferenced parts and expired manifests, or of backups for unversioned output."""
        backup_dirs = folders.list_backup_dirs(self.spark, self.path)
        if backup_dirs or folders.has_success_marker(self.spark, self.path):
            return backup_dirs
        self.require()
        parts = (
            name
            for name in folders.children(self.spark, self.path)
            if not name.startswith(("_", "."))
        )
        return [
            self.location(name)
            for name in sorted({*parts, *self._manifests()} - self._needed())
        ]

    def _needed(self) -> set[str]:
        retained = self._manifests()[-_VERSIONS_TO_RETAIN:]
        return {
            *retained,
            *(part for manifest in retained for part in self._read(manifest)["parts"]),
        }

    def _manifests(self) -> list[str]:
        if folders.get_output_kind(self.spark, self.path) != self.kind:
            return []
        names = folders.children(self.spark, self.location(_MANIFEST_DIR))
        return [f"{_MANIFEST_DIR}/{name}" for name in names if name.endswith(".json")]

    def _read(self, manifest: str) -> dict[str, Any]:
        return json.loads(
            folders.read_metadata_file(self.spark, self.location(manifest))
        )
