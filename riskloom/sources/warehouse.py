"""A directory of Parquet tables with support for append, overwrite and upsert.

Overwrites are atomic. Partitions are staged in a hidden swap directory under the table, then
committed with a single marker file. Readers see the old rows before the commit and the new rows
after it, even if those are still in the swap directory. New partitions are moved into place, and
existing ones are overwritten by Spark. If the application fails mid-swap, the next write completes
it. Unpartitioned tables are stored in the single partition ``edition=current``.

Concurrent writes to the same table are not supported.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.times import month_number
from riskloom.operators.joins import lookup_join
from riskloom.operators.shaping import union_by_name
from riskloom.session import run_concurrently
from riskloom.sources import folders
from riskloom.sources.files import create_append_writer
from riskloom.sources.literals import to_struct_type, create_local_dataframe

# Compact a partition if it has more files than the threshold and their average size is small.
COMPACTION_FILE_THRESHOLD = 16
SMALL_FILE_BYTES = 8 << 20

_EDITION = "edition"
_CURRENT = "current"
_SWAP = "_swap"
_READY = "_READY"
_DONE = "_DONE"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A Parquet table in the warehouse.

    ``partition_by`` names a non-null date or integer column, such as a day or a month.
    ``sort_by`` orders the rows within each file.
    """

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def partitions(self) -> list[str]:
        """List the partition values as strings, without reading any data."""
        prefix = f"{self._folder_column}="
        roots = filter(None, (self.path, self._open_swap()))
        names = {name for root in roots for name in self._partition_folders(root)}
        return sorted(name.removeprefix(prefix) for name in names)

    def read(self) -> DataFrame:
        """Read the table. If it has an explicit schema, it reads as empty until first written."""
        if self._open_swap():
            return self.read_partitions(self.partitions())
        should_read = self.schema is None or folders.path_exists(self.spark, self.path)
        return self._read_folders({self.path: [""] if should_read else []})

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        remaining = set(map(self._folder_name, values))
        names_by_root = {}
        for root in filter(None, (self._open_swap(), self.path)):
            names_by_root[root] = sorted(
                remaining.intersection(self._partition_folders(root))
            )
            remaining.difference_update(names_by_root[root])
        return self._read_folders(names_by_root)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append ``rows``, creating the table if it does not exist.

        Rows are rebalanced by the partition column to avoid small files. Set ``clustered`` to skip
        that shuffle when they are already roughly in partition order.
        """
        self._prepare_write()
        create_append_writer(self._arrange(rows, clustered)).partitionBy(
            self._folder_column
        ).parquet(self.path)

    def insert_absent(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` are not already in the table."""
        self.append(rows.join(self.read(), list(keys), "left_anti"))

    def replace(
        self, rows: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the entire table with ``rows``.

        ``verify`` is called with the staged data before the commit and can raise to abort it.
        """
        existing_partitions = self.partitions() if self.partition_by else [_CURRENT]
        self.replace_partitions(rows, existing_partitions, verify=verify)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        clustered: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``.

        Any listed in ``partitions`` that receive no rows are truncated. All others are unchanged.
        """
        self._prepare_write()
        output_df = self._arrange(rows, clustered)
        with folders.scratch_folder(
            self.spark, _SWAP, self.path, spared_by=_READY
        ) as swap_dir:
            folders.create_writer_without_success_file(output_df).parquet(
                swap_dir, "append", self._folder_column
            )
            empty_df = create_local_dataframe(
                self.spark, [], output_df.drop(self._folder_column).schema
            )
            to_truncate = set(map(self._folder_name, partitions)) - set(
                self._partition_folders(swap_dir)
            )
            for name in to_truncate:
                empty_df.write.parquet(f"{swap_dir}/{name}")
            if verify:
                verify(
                    self._read_folders({swap_dir: self._partition_folders(swap_dir)})
                )
            folders.create_marker(self.spark, f"{swap_dir}/{_READY}")
            existing_dirs = set(self._partition_folders(self.path))
            for name in set(self._partition_folders(swap_dir)) - existing_dirs:
                folders.rename(self.spark, f"{swap_dir}/{name}", f"{self.path}/{name}")
            self._overwrite_from(swap_dir)

    def compact(self, partitions: Iterable[object]) -> None:
        """Compact any of the given partitions that have accumulated many small files."""

        def needs_compaction(value: str) -> bool:
            partition_dir = f"{self.path}/{self._folder_name(value)}"
            file_count, total_bytes = folders.get_file_count_and_size(
                self.spark, partition_dir
            )
            return file_count > max(
                COMPACTION_FILE_THRESHOLD, total_bytes / SMALL_FILE_BYTES
            )

        self._prepare_write()
        existing_partitions = set(self.partitions()).intersection(map(str, partitions))
        if to_compact := list(filter(needs_compaction, existing_partitions)):
            self.replace_partitions(self.read_partitions(to_compact))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], superseded: DataFrame | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same ``keys``.

        ``superseded`` lists all keys to delete first, including those with no replacement row.
        A key must always map to the same partition, as only the affected partitions are read and
        rewritten. The input is evaluated more than once, so it should be materialized or cached.
        """
        superseded = rows if superseded is None else superseded
        (partitions,) = superseded.agg(F.collect_set(self._partition_value())).first()
        if partitions:
            existing_df = self.read_partitions(partitions)
            unchanged_df = existing_df.join(superseded, list(keys), "left_anti")
            self.replace_partitions(
                rows.select(existing_df.columns).unionByName(unchanged_df), partitions
            )

    def update(
        self,
        keys_df: DataFrame,
        assignments: Mapping[str, Column],
        where: Column | None = None,
    ) -> int:
        """Apply ``assignments`` to the rows that match ``where`` and have a key in ``keys_df``.

        The first column of ``keys_df`` is the join key. Any other columns must be functionally
        dependent on it and can be referenced in the assignments. Only partitions with matching
        rows are rewritten. Returns the number of matching rows.
        """
        join_key = keys_df.columns[0]
        lookup_df = keys_df.distinct().withColumn("_listed", F.lit(True))
        where = F.lit(True) if where is None else where
        key_counts_df = (
            self.read().filter(where).groupBy(join_key, self._partition_value()).count()
        )
        # Spark pushes the semi join below the aggregation when it can broadcast the keys.
        matched_counts_df = key_counts_df.join(lookup_df, join_key, "left_semi")
        counts_by_partition = dict(
            matched_counts_df.groupBy("_partition").sum("count").collect()
        )
        if counts_by_partition:
            update_exprs = {
                name: F.when(F.col("_listed") & where, value).otherwise(F.col(name))
                for name, value in assignments.items()
            }
            existing_df = self.read_partitions(counts_by_partition)
            updated_df = lookup_join(existing_df, lookup_df, join_key).withColumns(
                update_exprs
            )
            self.replace_partitions(
                updated_df.select(existing_df.columns), counts_by_partition
            )
        return sum(counts_by_partition.values())

    def _partition_value(self) -> Column:
        value = F.col(self.partition_by) if self.partition_by else F.lit(_CURRENT)
        return value.alias("_partition")

    def _read_folders(self, names_by_root: Mapping[str, Sequence[str]]) -> DataFrame:
        def read_parquet(root: str, names: Sequence[str]) -> DataFrame:
            reader = self.spark.read.option("basePath", root)
            paths = [f"{root}/{name}" for name in names]
            if self.schema is None:
                return reader.parquet(*paths).drop(_EDITION)
            schema = to_struct_type(self.schema)
            return reader.schema(schema).parquet(*paths).select(*schema.names)

        dfs = [
            read_parquet(root, names) for root, names in names_by_root.items() if names
        ]
        return union_by_name(
            dfs
            or [
                create_local_dataframe(
                    self.spark, [], self.schema or self.read().schema
                )
            ]
        )

    def _open_swap(self) -> str | None:
        """Return the directory of a swap that is committed but not fully applied, if any."""
        name = folders.find_matching_child(self.spark, self.path, f"{_SWAP}-*/{_READY}")
        return name and f"{self.path}/{name}"

    def _prepare_write(self) -> None:
        if (existing_column := _detect_partition_column(self.spark, self.path)) not in (
            None,
            self._folder_column,
        ):
            raise ValueError(
                f"{self.path} is stored by {existing_column}, not by {self._folder_column}."
            )
        if swap_dir := self._open_swap():
            self._overwrite_from(swap_dir)
            _log.warning(
                "Finished an interrupted swap. Its folder %s is no longer needed.",
                swap_dir,
            )

    def _overwrite_from(self, swap_dir: str) -> None:
        """Overwrite the table's partitions with those staged in ``swap_dir``. Safe to retry."""
        names = self._partition_folders(swap_dir)
        schema = (
            self.spark.read.parquet(f"{swap_dir}/{names[0]}").schema if names else None
        )

        def overwrite_partition(name: str) -> None:
            df = self.spark.read.schema(schema).parquet(f"{swap_dir}/{name}")
            sorted_df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            folders.create_writer_without_success_file(sorted_df).parquet(
                f"{self.path}/{name}", "overwrite"
            )

        run_concurrently(
            self.spark, [partial(overwrite_partition, name) for name in names]
        )
        folders.rename(self.spark, f"{swap_dir}/{_READY}", f"{swap_dir}/{_DONE}")

    def _partition_folders(self, root: str) -> list[str]:
        names = folders.list_child_names(self.spark, root)
        return [name for name in names if name.startswith(f"{self._folder_column}=")]

    def _folder_name(self, value: object) -> str:
        return f"{self._folder_column}={value}"

    @property
    def _folder_column(self) -> str:
        return self.partition_by or _EDITION

    def _arrange(self, rows: DataFrame, clustered: bool) -> DataFrame:
        if self.schema is not None:
            rows = rows.to(to_struct_type(self.schema))
        if not self.partition_by:
            rows = rows.withColumn(_EDITION, F.lit(_CURRENT))
        elif not clustered:
            rows = rows.hint("rebalance", self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(self._folder_column, *self.sort_by)
        return rows


@dataclass(frozen=True)
class Warehouse:
    """The root directory for a job's tables, exports, models and logs."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, or a new empty one in the cluster's shared directory."""
        return cls(
            spark,
            str(root) if root else folders.generate_unique_path(spark, "warehouse"),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType | None = None,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, tuple(sort_by))

    def has_table(self, name: str) -> bool:
        return _detect_partition_column(self.spark, self.path(name)) is not None

    def existing_table(self, name: str, schema: str | None = None) -> Table:
        """Open an existing table, inferring its partition column and, unless given, its schema."""
        partition_column = _detect_partition_column(self.spark, self.path(name))
        if partition_column is None:
            raise ValueError(f"There is no table {name} in {self.root}.")
        return self.table(
            name, schema, None if partition_column == _EDITION else partition_column
        )

    def publish(
        self, name: str, rows: DataFrame, by_month_of: str | None = None
    ) -> DataFrame:
        """Create or replace the table ``name`` and read it back.

        If ``by_month_of`` is set, add that column's month as ``yyyymm`` and partition by it.
        """
        if by_month_of:
            rows = rows.withColumn("yyyymm", month_number(by_month_of))
        table = self.table(name, rows.schema.toNullable(), by_month_of and "yyyymm")
        table.replace(rows)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        writes = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    @contextmanager
    def staged(self, name: str, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``rows`` in a staging table that is dropped when the context exits."""
        with folders.scratch_folder(
            self.spark, f"_staging-{name}", self.root
        ) as staging_dir:
            folders.create_writer_without_success_file(rows).parquet(
                staging_dir, "append"
            )
            yield self.spark.read.schema(rows.schema).parquet(staging_dir)


def _detect_partition_column(spark: SparkSession, path: str) -> str | None:
    """Infer the partition column, if any, from the directory names under ``path``."""
    if partition_dir := folders.find_matching_child(spark, path, "*=*"):
        return partition_dir.partition("=")[0]
    if folders.find_matching_child(spark, path, "[!_.]*"):
        raise ValueError(
            f"{path} holds plain files. Load them with warehouse_tables_load instead."
        )
    swap_dir = folders.find_matching_child(spark, path, f"{_SWAP}-*/{_READY}")
    return swap_dir and _detect_partition_column(spark, f"{path}/{swap_dir}")
