"""Versioned storage for the tables, reports and models that jobs produce.

Each write of a named output goes to a new version directory, `<root>/<name>/v000001`. A version becomes visible
only once its commit metadata file exists, and readers use the highest committed version. Replacing an output is
therefore atomic, partial writes are never read, and nothing is ever overwritten or deleted. `stale_folders` lists
the directories that are safe to delete once their last readers have finished.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwing.errors import MissingInputError
from claimwing.functions.csv_text import CSV_DIALECT
from claimwing.operators.frames import create_small_dataframe
from claimwing.operators.lookup import join_null_safe
from claimwing.operators.top import top_n_per_group
from claimwing.session import materialize, get_shared_folder
from claimwing.sources.files import Files

logger = logging.getLogger(__name__)

WORKSPACE_CONFIG_KEY = "spark.claimwing.workspace"

# A partition's uncompacted changes are stored in a partition with this suffix and two extra metadata columns.
CHANGES_DIR = "_changes"
CHANGE_NO = "_change_no"
IS_DELETED = "_is_deleted"

_COMMIT_METADATA_FILE = "_commit.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A single version of the output stored under `parent`, with its commit metadata in `details`."""

    parent: str
    number: int
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The name of the version directory."""
        return f"v{self.number:06d}"

    @property
    def path(self) -> str:
        """The full path of the version directory."""
        return f"{self.parent}/{self.folder}"

    def data_paths(self, partitions: Sequence[str] | None = None) -> list[str]:
        """Return the version's data paths. Unchanged partitions may point to earlier version directories."""
        if (folders := self.details.get("folders")) is None:
            return [self.path]
        selected = folders if partitions is None else partitions
        return [
            f"{self.parent}/{folder}"
            for partition in selected
            for folder in folders.get(partition, ())
        ]


class Workspace:
    """Named, versioned outputs under one root directory. Each output supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared directory."""
        return cls(spark, f"{get_shared_folder(spark)}/workspace-{uuid.uuid4().hex}")

    @classmethod
    def for_query(cls, spark: SparkSession) -> Workspace:
        """Open the workspace set by `WORKSPACE_CONFIG_KEY`, or a scratch workspace if unset, and log its location."""
        root = spark.conf.get(WORKSPACE_CONFIG_KEY, None)
        workspace = cls(spark, root) if root else cls.scratch(spark)
        logger.info("The query stores its tables in %s", workspace.root)
        return workspace

    @classmethod
    def for_replay(cls, spark: SparkSession) -> Workspace:
        """Create a workspace under the `for_query` workspace, so a replay does not resume from old checkpoints."""
        workspace = cls(spark, cls.for_query(spark).path(f"replay-{uuid.uuid4().hex}"))
        logger.info("The replay keeps its tables and progress in %s", workspace.root)
        return workspace

    def path(self, name: str) -> str:
        """Return the base directory of an output."""
        return f"{self.root}/{name}"

    def latest(self, name: str) -> Version | None:
        """Return the latest committed version of an output, or None if there is none."""
        for number in reversed(self._version_numbers(name)):
            version = Version(self.path(name), number)
            if self._files.exists(
                metadata_path := f"{version.path}/{_COMMIT_METADATA_FILE}"
            ):
                version.details.update(json.loads(self._files.read_text(metadata_path)))
                return version
        return None

    def require(self, name: str) -> Version:
        """Return the latest committed version of an output, or raise `MissingInputError`."""
        if (version := self.latest(name)) is None:
            raise MissingInputError(f"There is no stored '{name}' in {self.root}.")
        return version

    @contextmanager
    def new_version(self, name: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with its metadata if the block succeeds."""
        version = Version(
            self.path(name), max(self._version_numbers(name), default=0) + 1
        )
        yield version
        self._files.create_text(
            f"{version.path}/{_COMMIT_METADATA_FILE}", json.dumps(version.details)
        )

    def write_note(self, name: str, **metadata: Any) -> None:
        """Commit a metadata-only version."""
        with self.new_version(name) as version:
            version.details.update(metadata)

    def read_note(self, name: str) -> dict[str, Any]:
        """Return the latest version's metadata, or an empty dict if the output was never committed."""
        version = self.latest(name)
        return version.details if version else {}

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame backed by the written files."""
        with self.new_version(name) as version:
            df.write.partitionBy(*partition_by).parquet(version.path)
            version.details["schema"] = df.schema.jsonValue()
        return self._scan(version)

    def read_table(
        self, name: str, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the latest version of a Parquet table. `partitions` only filters tables stored in named partitions."""
        return self._scan(self.require(name), partitions)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a new version of a CSV table of any size. Each task writes its own file with a header."""
        with self.new_version(name) as version:
            df.write.options(**CSV_DIALECT).csv(version.path, header=True)
            version.details["schema"] = df.schema.jsonValue()

    def write_report(
        self, name: str, summary_df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Write a new version of a small, human-readable report as a single sorted CSV file and return its rows."""
        single_partition_df = summary_df.repartition(1)
        report_df = materialize(
            single_partition_df.sortWithinPartitions(*order_by)
            if order_by
            else single_partition_df
        )
        self.write_csv(name, report_df)
        return report_df

    def write_sorted(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Write a new version of a CSV table of any size, globally sorted across files, and return its rows."""
        sorted_df = materialize(df.orderBy(*order_by))
        self.write_csv(name, sorted_df)
        return sorted_df

    def read_csv(self, name: str) -> DataFrame:
        """Read the latest version of a CSV table or report."""
        version = self.require(name)
        reader = self.spark.read.schema(
            StructType.fromJson(version.details["schema"])
        ).options(**CSV_DIALECT)
        return reader.csv(version.path, header=True, multiLine=True)

    def stale_folders(self, name: str = "") -> Iterator[str]:
        """Yield the superseded directories of an output, a directory of outputs, or the whole workspace."""
        if (current := self.latest(name)) is None:
            for folder in self._files.folders_in(self.path(name)):
                yield from self.stale_folders(f"{name}/{folder}".lstrip("/"))
            return
        in_use = set(current.data_paths())
        for older in (
            Version(current.parent, n)
            for n in self._version_numbers(name)
            if n < current.number
        ):
            subdirs = [
                f"{older.path}/{folder}"
                for folder in self._files.folders_in(older.path)
            ]
            yield from (
                [older.path]
                if in_use.isdisjoint(subdirs)
                else [path for path in subdirs if path not in in_use]
            )

    def _scan(
        self, version: Version, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.details["schema"])
        if partitions is None:
            partitions = sorted(
                {
                    p.removesuffix(CHANGES_DIR)
                    for p in version.details.get("folders", ())
                }
            )
        base_df = self._read_parquet(version.data_paths(partitions), schema)
        if "keys" not in version.details or not (
            paths := version.data_paths([p + CHANGES_DIR for p in partitions])
        ):
            return base_df
        keys = version.details["keys"]
        metadata_schema = StructType.fromDDL(f"{CHANGE_NO} int, {IS_DELETED} boolean")
        changes_df = self._read_parquet(paths, StructType([*schema, *metadata_schema]))
        upserts_df = top_n_per_group(
            changes_df, keys, [F.desc(CHANGE_NO)], 1, name="_position"
        ).filter(~F.col(IS_DELETED))
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*keys), keys, "left_anti"
        )
        return unchanged_df.union(upserts_df.drop("_position", *metadata_schema.names))

    def _read_parquet(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*[f"`{name}`" for name in schema.names])
        )

    def _version_numbers(self, name: str) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self._files.names_in(self.path(name)))
        return sorted(int(match[1]) for match in matches if match)
