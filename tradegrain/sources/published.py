"""Versioned outputs with atomic commits, so readers never see a partial write.

A job writes Parquet to a new folder, then commits a release: a small numbered manifest that lists the
current folders. A failed job leaves an unreferenced folder, which readers ignore.
Nothing is overwritten or deleted; `superseded` lists the paths a retention policy may clean up. Each output
supports only one writer at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradegrain.errors import InputError
from tradegrain.sources import files
from tradegrain.sources.folders import table_writer, fill_null_chains
from tradegrain.sources.tables import create_local_df

VERSION_GLOB = "version=*"

# Manifests are nested this many levels deep, 1,000 per folder, to keep listings small when finding the latest.
_RELEASE_LEVELS = 2


@dataclass(frozen=True)
class TableParts:
    """The immutable Parquet files or folders under `root` that make up a table."""

    root: str
    paths: Sequence[str]
    schema: dict[str, Any]

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not self.paths:
            return create_local_df(spark, [], schema).selectExpr("*", *extra_columns)
        reader = spark.read.schema(
            StructType(list(schema)).add("version", "string")
        ).option("basePath", self.root)
        df = reader.parquet(*(f"{self.root}/{path}" for path in self.paths)).selectExpr(
            *schema.names, *extra_columns
        )
        return (
            fill_null_chains(df)
            if any("/chain=" in path for path in self.paths)
            else df
        )


class ReleaseLog:
    """The numbered release manifests of one output; the latest defines the snapshot that readers see."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> dict[str, Any]:
        """Return the latest release, or an empty dict if there is none."""
        latest_path = self._last_file(f"{self.root}/_releases", _RELEASE_LEVELS)
        return (
            json.loads(files.read_text(self.spark, latest_path)) if latest_path else {}
        )

    def require_current(self) -> dict[str, Any]:
        if release := self.current():
            return release
        raise InputError(f"nothing has been published at {self.root}")

    def publish(
        self,
        previous_release: dict[str, Any],
        folders: list[str],
        patterns: list[str],
        **metadata: Any,
    ) -> None:
        """Commit `folders` as the current release. Fails if another job has published since `previous_release` was read.

        `patterns` are globs that match the folders of this and every other release.
        """
        release_number = previous_release.get("number", 0) + 1
        manifest = json.dumps(
            {
                "number": release_number,
                "folders": folders,
                "patterns": patterns,
                **metadata,
            }
        )
        manifest_path = f"{release_number // 10**6:06d}/{release_number // 1000 % 1000:03d}/{release_number:012d}.json"
        files.create_text_atomically(
            self.spark, f"{self.root}/_releases/{manifest_path}", manifest
        )

    def _last_file(self, folder: str, depth: int) -> str | None:
        """Find the latest manifest. Checks the last two subfolders, since a failed job may have left the last one empty."""
        if depth == 0:
            return max(
                files.glob_paths(self.spark, f"{folder}/*.json", last=1), default=None
            )
        latest_subfolders = reversed(
            files.glob_paths(self.spark, f"{folder}/*", last=2)
        )
        return next(
            filter(
                None,
                (
                    self._last_file(subfolder, depth - 1)
                    for subfolder in latest_subfolders
                ),
            ),
            None,
        )


class PublishedOutput:
    """Base class for outputs that are versioned through a release log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = ReleaseLog(spark, root)

    def exists(self) -> bool:
        return bool(self._releases.current())

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata committed with the current release, such as job progress."""
        return self._releases.current().get("notes", {})


class PublishedTable(PublishedOutput):
    """A table that is fully replaced on every write."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        release = self._releases.require_current()
        return TableParts(self.root, release["folders"], release["schema"]).read(
            self.spark
        )

    def ensure(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish({}, [], schema, {})

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically replace the table's contents with `rows`."""
        previous_release = self._releases.current()
        version = new_version()
        table_writer(rows).parquet(f"{self.root}/{version}")
        self._publish(previous_release, [version], rows.schema, notes)

    def _publish(
        self,
        previous_release: dict,
        folders: list[str],
        schema: StructType,
        notes: dict,
    ) -> None:
        schema_json = schema.toNullable().jsonValue()
        self._releases.publish(
            previous_release,
            folders,
            patterns=[VERSION_GLOB],
            schema=schema_json,
            notes=notes,
        )


class TableSet(PublishedOutput):
    """Tables that are published in one atomic commit to keep them consistent with each other."""

    def parts(self) -> dict[str, TableParts]:
        """Return the paths and schema of each table in the current release, keyed by name."""
        release = self._releases.require_current()
        (version,) = release["folders"]
        owned_tables = {
            name: TableParts(self.root, [f"{version}/{name}"], schema)
            for name, schema in release["schemas"].items()
        }
        return owned_tables | {
            name: TableParts(**link) for name, link in release["links"].items()
        }

    def read(self) -> dict[str, DataFrame]:
        """Read all tables in the current release, keyed by name."""
        return {
            name: parts.read(self.spark) for name, parts in sorted(self.parts().items())
        }

    def draft(self) -> "Draft":
        return Draft(self._releases)


class Draft:
    """A staged release of a table set, invisible to readers until it is published."""

    def __init__(self, release_log: ReleaseLog):
        self._releases = release_log
        self._previous = release_log.current()
        self._version = new_version()
        self._schemas: dict[str, Any] = {}
        self._links: dict[str, Any] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame backed by the written files."""
        folder = f"{self._releases.root}/{self._version}/{name}"
        table_writer(rows).parquet(folder)
        self._schemas[name] = rows.schema.jsonValue()
        return self._releases.spark.read.schema(rows.schema).parquet(folder)

    def link(self, name: str, parts: TableParts) -> DataFrame:
        """Reference a table written by an output in a sibling folder, without copying its data."""
        self._links[name] = asdict(parts) | {
            "root": files.qualify_path(self._releases.spark, parts.root)
        }
        return parts.read(self._releases.spark)

    def publish(self, **notes: Any) -> None:
        table_metadata = {"schemas": self._schemas, "links": self._links}
        self._releases.publish(
            self._previous,
            [self._version],
            patterns=[VERSION_GLOB],
            notes=notes,
            **table_metadata,
        )


def new_version() -> str:
    """Generate a unique version folder name."""
    return f"version={uuid4().hex}"


def superseded(spark: SparkSession, root: str) -> list[str]:
    """List the data paths and manifests that are neither in the current release nor linked by a sibling output.

    Readers of an earlier release or in-progress writes may still need them.
    """
    root, qualified_root = root.rstrip("/"), files.qualify_path(spark, root)
    release = ReleaseLog(spark, root).require_current()
    referenced_paths = set(release["folders"])
    for sibling_log_dir in files.glob_paths(
        spark, f"{qualified_root.rpartition('/')[0]}/*/_releases"
    ):
        for link in (
            ReleaseLog(spark, sibling_log_dir.removesuffix("_releases"))
            .current()
            .get("links", {})
            .values()
        ):
            if link["root"] == qualified_root:
                referenced_paths.update(
                    link["paths"], (path.partition("/")[0] for path in link["paths"])
                )
    existing_paths = {
        path
        for pattern in release["patterns"]
        for path in _relative_matches(spark, root, pattern)
    }
    old_manifests = _relative_matches(
        spark, root, f"_releases/{'*/' * _RELEASE_LEVELS}*.json"
    )[:-1]
    return [
        f"{root}/{path}"
        for path in sorted(existing_paths - referenced_paths) + old_manifests
    ]


def _relative_matches(spark: SparkSession, root: str, pattern: str) -> list[str]:
    depth = len(pattern.split("/"))
    return [
        "/".join(path.split("/")[-depth:])
        for path in files.glob_paths(spark, f"{root}/{pattern}")
    ]
