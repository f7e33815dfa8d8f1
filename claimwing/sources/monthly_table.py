"""Merge-on-read workspace tables that are updated incrementally.

Rows are partitioned by calendar month. Each batch writes only its own rows to a new version, whose commit metadata
lists the current folders of every month, so the commit is atomic across months. On read, the latest change for a key
overrides its base row. Changes are compacted into a month's base data once they are a significant fraction of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.operators.frames import (
    collect_bounded,
    create_small_dataframe,
    union_all,
)
from claimwing.operators.lookup import Lookup, join_null_safe
from claimwing.operators.top import top_n_per_group
from claimwing.session import materialize
from claimwing.sources.files import Files
from claimwing.sources.workspace import CHANGE_NO, CHANGES_DIR, IS_DELETED, Workspace

# Each append adds a folder to a month. At this limit they are compacted into one; the same applies to change folders.
MAX_FOLDERS_PER_MONTH = 16

# A month's changes are compacted into its base data once they exceed this fraction of its base rows.
MAX_CHANGED_SHARE = 0.25

_PARTITION_COLUMN = "stored_month"
_UNDATED = "undated"
_MONTHS_IN_CALENDAR = 12 * 10_000


class MonthlyTable:
    """A table partitioned by the month of `date_column`, readable through `Workspace.read_table`.

    Rows with the same key must fall in the same month. All writes are idempotent. Use either merges or appends on
    a given table, not both.
    """

    def __init__(self, workspace: Workspace, name: str, date_column: str) -> None:
        self.workspace = workspace
        self.name = name
        self.date_column = date_column

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given month partitions."""
        return self.workspace.read_table(self.name, months)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._commit(rows, {})

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        keep: Column | None = None,
    ) -> DataFrame:
        """Upsert `changes`, which must have one row per key, and return them materialized.

        A change replaces the existing row with the same key. If `resolve` is given, it receives both rows and
        returns the one to store. If the resulting row fails the `keep` predicate, its key is deleted.
        """
        changes = resolved_df = materialize(changes)
        change_counts = self._rows_per_month(changes)
        folders = self._folders()
        months = list(change_counts)
        changed_keys = changes.select(*keys)
        if resolve and any(month in folders for month in months):
            resolved_df = resolve(
                join_null_safe(
                    self.read(months), changed_keys, keys, "left_semi"
                ).unionByName(changes)
            )
        output_df = resolved_df.withColumn(
            IS_DELETED, F.lit(False) if keep is None else ~keep.eqNullSafe(True)
        )

        base_counts = self._rows_per_month(self._files_of(months, output_df))
        pending_counts = self._rows_per_month(
            self._files_of([month + CHANGES_DIR for month in months], output_df)
        )
        months_to_compact = [
            month
            for month, n in (pending_counts + change_counts).items()
            if n > MAX_CHANGED_SHARE * base_counts[month]
        ]
        change_partitions_to_compact = _get_months_to_compact(
            folders,
            [month + CHANGES_DIR for month in months if month not in months_to_compact],
        )
        rewrite_dfs = (
            [self.read(months_to_compact).withColumn(IS_DELETED, F.lit(False))]
            if folders.keys() & months_to_compact
            else []
        )
        if change_partitions_to_compact:
            pending_changes = self._files_of(
                change_partitions_to_compact, output_df.withColumn(CHANGE_NO, F.lit(0))
            )
            rewrite_dfs.append(
                top_n_per_group(pending_changes, keys, [F.desc(CHANGE_NO)], 1).select(
                    output_df.columns
                )
            )
        output_df = union_all(
            [
                output_df,
                *(
                    join_null_safe(rows, changed_keys, keys, "left_anti")
                    for rows in rewrite_dfs
                ),
            ]
        )

        is_compacted = self._month().isin(months_to_compact)
        partition_expr = F.when(is_compacted, self._month()).otherwise(
            F.concat(self._month(), F.lit(CHANGES_DIR))
        )
        retained_folders = _exclude_months(
            folders,
            [
                *months_to_compact,
                *(month + CHANGES_DIR for month in months_to_compact),
                *change_partitions_to_compact,
            ],
        )
        self._commit(
            output_df.filter(~(is_compacted & F.col(IS_DELETED))),
            retained_folders,
            partition_expr,
            keys,
        )
        return changes

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> list[str]:
        """Append the `rows` (one per key) whose key is not in the table yet. Return the months of all input rows."""
        rows = output_df = materialize(rows)
        months = self.months_of(rows)
        folders = self._folders()
        if any(month in folders for month in months):
            output_df = join_null_safe(
                rows, self.read(months).select(*keys), keys, "left_anti"
            )
        months_to_compact = _get_months_to_compact(folders, months)
        self._commit(
            (
                output_df.unionByName(self.read(months_to_compact))
                if months_to_compact
                else output_df
            ),
            _exclude_months(folders, months_to_compact),
        )
        return months

    def append_earliest(
        self, rows: DataFrame, keys: Sequence[str], id_col: str
    ) -> None:
        """Append `rows` (one per key), keeping the row with the lowest `id_col` for each key.

        Only the keys and ids of existing rows are read. A late-arriving row with a lower id is written as a change.
        """
        rows = materialize(rows)
        months = self.months_of(rows)
        folders = self._folders()
        if not any(month in folders for month in months):
            self._commit(rows, folders, keys=keys)
            return
        stored_id = F.col("stored_id")
        joined_df = join_null_safe(
            rows,
            self.read(months).select(*keys, F.col(id_col).alias("stored_id")),
            keys,
            "left",
        )
        upserts = materialize(
            joined_df.filter(stored_id.isNull() | (F.col(id_col) < stored_id))
        )

        partitions = [
            month + suffix for month in months for suffix in ("", CHANGES_DIR)
        ]
        months_to_compact = sorted(
            {
                partition.removesuffix(CHANGES_DIR)
                for partition in _get_months_to_compact(folders, partitions)
            }
        )
        is_change = stored_id.isNotNull() & ~self._month().isin(months_to_compact)
        output_df = upserts.withColumn(IS_DELETED, F.when(is_change, False)).drop(
            "stored_id"
        )
        if months_to_compact:
            rewrite_df = _exclude_ids(
                self.read(months_to_compact),
                upserts.select(stored_id.alias(id_col)).dropna(),
            )
            output_df = output_df.unionByName(rewrite_df, allowMissingColumns=True)
        partition_expr = F.when(F.isnull(IS_DELETED), self._month()).otherwise(
            F.concat(self._month(), F.lit(CHANGES_DIR))
        )
        self._commit(
            output_df,
            _exclude_months(
                folders,
                [
                    *months_to_compact,
                    *(month + CHANGES_DIR for month in months_to_compact),
                ],
            ),
            partition_expr,
            keys,
        )

    def months_of(self, rows: DataFrame) -> list[str]:
        """Return the month partitions that `rows` belong to."""
        return list(self._rows_per_month(rows))

    def _rows_per_month(self, rows: DataFrame) -> Counter[str]:
        return Counter(
            dict(
                collect_bounded(
                    rows.groupBy(self._month()).count(), _MONTHS_IN_CALENDAR, "months"
                )
            )
        )

    def _files_of(self, partitions: Sequence[str], template_df: DataFrame) -> DataFrame:
        """Read the Parquet files of `partitions` with the schema of `template_df`, without merging changes."""
        version = self.workspace.latest(self.name)
        paths = version.data_paths(partitions) if version else []
        return (
            self.workspace.spark.read.schema(template_df.schema).parquet(*paths)
            if paths
            else template_df.limit(0)
        )

    def _month(self) -> Column:
        return F.coalesce(
            F.trunc(F.to_date(self.date_column), "month").cast("string"),
            F.lit(_UNDATED),
        )

    def _folders(self) -> dict[str, list[str]]:
        """Return each partition's current folders, first rewriting an unpartitioned table into month partitions."""
        version = self.workspace.latest(self.name)
        if version and "folders" not in version.details:
            self.replace(self.read())
            version = self.workspace.latest(self.name)
        return version.details["folders"] if version else {}

    def _commit(
        self,
        rows: DataFrame,
        kept: dict[str, list[str]],
        partition_expr: Column | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Commit `rows` and the `kept` folders, partitioning by `partition_expr` or month. Changes require `keys`."""
        # Rebalancing writes a small month as one file and splits a large one across tasks. It requires AQE, which
        # is disabled in stateful streaming sessions, so the union rebinds the rows to the workspace session.
        rebound_df = create_small_dataframe(
            self.workspace.spark, [], rows.schema
        ).union(rows)
        partitioned_df = rebound_df.withColumn(
            _PARTITION_COLUMN,
            self._month() if partition_expr is None else partition_expr,
        )
        with self.workspace.new_version(self.name) as version:
            versioned_df = (
                partitioned_df.withColumn(CHANGE_NO, F.lit(version.number))
                if keys
                else partitioned_df
            )
            versioned_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(version.path)
            folders = dict(kept)
            for entry in Files(self.workspace.spark).names_in(version.path):
                if name := entry.partition(f"{_PARTITION_COLUMN}=")[2]:
                    folders[name] = [*kept.get(name, ()), f"{version.folder}/{entry}"]
            version.details.update(
                schema=rows.drop(IS_DELETED).schema.jsonValue(),
                folders=folders,
                keys=list(keys),
            )


def _exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return Lookup.measure(ids).attach(
        rows, ids.columns, spread_by=ids.columns[0], how="left_anti"
    )


def _get_months_to_compact(
    folders: dict[str, list[str]], months: Sequence[str]
) -> list[str]:
    return [
        month
        for month in months
        if len(folders.get(month, ())) >= MAX_FOLDERS_PER_MONTH
    ]


def _exclude_months(
    folders: dict[str, list[str]], months: Sequence[str]
) -> dict[str, list[str]]:
    excluded_months = set(months)
    return {
        month: paths for month, paths in folders.items() if month not in excluded_months
    }
