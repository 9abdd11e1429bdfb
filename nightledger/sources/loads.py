"""Versioned Parquet tables that support incremental, idempotent loads without full rewrites."""

import functools
from collections.abc import Callable, Sequence
from typing import Concatenate, NamedTuple, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nightledger.operators.bloom import BloomFilter
from nightledger.operators.dedup import dedup_keep_first
from nightledger.operators.joins import semi_join
from nightledger.sources import files

P = ParamSpec("P")

# This many directories with equal load counts are compacted into one. Reading n loads then opens at most
# 15 log16(n) directories, and each row is written log16(n) times.
COMPACTION_FACTOR = 16

_VERSION = "_version"
_SLOT = "_slot"
_PART = "_part"
_KEY_SLOTS, _KEY_PARTS = 1 << 24, 32
# A load that touches more slots than this falls back to partition pruning only.
_MAX_LISTED_SLOTS = 10_000


class Layout(NamedTuple):
    """Physical layout of a large table: rows are sorted by ``slot``, with ``slots_per_part`` slots per partition.

    The number of partitions must be bounded. A table's layout must never change.
    """

    slot: Column
    slots_per_part: int = 1

    @classmethod
    def by_key(cls, key: str) -> "Layout":
        """Return a layout that hashes the key into 32 partitions. A key occupies about one row group per file."""
        return cls(F.pmod(F.xxhash64(key), F.lit(_KEY_SLOTS)), _KEY_SLOTS // _KEY_PARTS)

    def place(self, df: DataFrame) -> DataFrame:
        """Add the slot and partition columns, then rebalance and sort for writing. AQE splits large partitions."""
        partitioned_df = self._with_part(df.withColumn(_SLOT, self.slot.cast("int")))
        return partitioned_df.hint("rebalance", _PART).sortWithinPartitions(
            _PART, _SLOT
        )

    def covering(self, slots_df: DataFrame) -> str:
        """Build a SQL predicate for partition and row group pruning from a single-column DataFrame of slots."""
        targets_df = self._with_part(slots_df.toDF(_SLOT).dropna())
        filter_values = targets_df.distinct().limit(_MAX_LISTED_SLOTS + 1).toArrow()
        if len(filter_values) > _MAX_LISTED_SLOTS:
            filter_values = targets_df.select(_PART).distinct().toArrow()
        literals = {
            name: ", ".join(map(str, set(values)))
            for name, values in filter_values.to_pydict().items()
        }
        return " and ".join(
            f"{name} in ({values or 'null'})" for name, values in literals.items()
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _PART, F.floor(F.col(_SLOT) / self.slots_per_part).cast("int")
        )


class LoadStore:
    """Versioned store for one job's tables under a single directory. Concurrent runs are not supported.

    The n-th load writes ``<table>/_version=n`` for each table and then creates a commit marker in ``_applied/n``.
    Readers see only committed versions, so a load is atomic across tables, and partial output from an
    interrupted load is overwritten by the next one. A load never needs to list all commit markers.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, merge_factor: int = COMPACTION_FACTOR
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.merge_factor = merge_factor
        self._known_versions = 0

    def applied_loads(self) -> list[int]:
        """Return the ids of all committed loads, in commit order."""
        return [int(self._marker(version)[0]) for version in range(self.next_version())]

    def has_applied(self, load_id: int) -> bool:
        """Return whether a load with this id has been committed."""
        attempts = files.list_names(self.spark, f"{self.folder}/_attempted/{load_id}")
        return any(self._marker(int(version)) == [str(load_id)] for version in attempts)

    def next_version(self) -> int:
        """Return the zero-based version of the load being written."""
        self._known_versions = files.find_first_missing_index(
            self._marker, self._known_versions
        )
        return self._known_versions

    def commit(self, load_id: int) -> None:
        """Commit all pending writes under this load id, making them visible to readers."""
        version = self.next_version()
        if not files.exists(
            self.spark, attempt_path := f"{self.folder}/_attempted/{load_id}/{version}"
        ):
            files.create(self.spark, attempt_path)
        files.create(self.spark, f"{self.folder}/_applied/{version}/{load_id}")

    def append(
        self, table: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Append this load's rows to a table and return the stored copy, which is cheap to re-read."""
        return self._write(table, df, layout, keys=())

    def history(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Return all rows appended by committed loads. Before the first commit, ``like`` must supply the schema."""
        return _drop_internal_columns(self._committed(table, like))

    def history_in(
        self, table: str, like: DataFrame, layout: Layout, slots_df: DataFrame
    ) -> DataFrame:
        """Return :meth:`history` for the given slots using partition pruning. Other slots may be included."""
        return _drop_internal_columns(self._committed(table, like, layout, slots_df))

    def history_of(
        self, table: str, like: DataFrame, key: str, wanted: DataFrame
    ) -> DataFrame:
        """Return :meth:`history` for the keys in ``wanted``. The table must be hash-partitioned by ``key``."""
        layout = Layout.by_key(key)
        return semi_join(
            self.history_in(table, like, layout, wanted.select(layout.slot)),
            wanted,
            [key],
        )

    def upsert(
        self,
        table: str,
        keys: Sequence[str],
        updates_df: DataFrame,
        layout: Layout | None = None,
    ) -> None:
        """Insert or replace rows in a keyed table. ``updates_df`` must have one row per key."""
        self._write(table, updates_df, layout, keys)

    def current(
        self,
        table: str,
        keys: Sequence[str],
        only: DataFrame | None = None,
        layout: Layout | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally semi-joined on ``keys[0]`` to ``only``, which has the same schema."""
        df = self._committed(table, only, layout, layout and only.select(layout.slot))
        if only is not None:
            df = semi_join(df, only, keys[:1], match_nulls=True)
        return _drop_internal_columns(
            _get_latest_records(df, keys)
            if len(self._folders(table, 0, self.next_version())) > 1
            else df
        )

    def current_of_few(
        self, table: str, keys: Sequence[str], only: DataFrame, layout: Layout
    ) -> DataFrame:
        """Like :meth:`current`, for a materialized ``only`` with few of the keys. Avoids shuffling the other rows."""
        candidates_df = BloomFilter.of(only, keys[:1]).possible(
            self._committed(table, only, layout, only.select(layout.slot))
        )
        return _drop_internal_columns(
            _get_latest_records(
                semi_join(candidates_df, only, keys[:1], match_nulls=True), keys
            )
        )

    def current_in_place(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`current`, for a large table. Shuffles only the rows that may be duplicates on ``keys[0]``."""
        df = self._committed(table, None)
        possible_duplicates_df, unique_df = BloomFilter.of_repeated(df, keys[:1]).split(
            df
        )
        return _drop_internal_columns(
            unique_df.unionByName(_get_latest_records(possible_duplicates_df, keys))
        )

    def merge(
        self,
        table: str,
        keys: Sequence[str],
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        layout: Layout | None = None,
    ) -> None:
        """Union ``updates_df`` with the current rows matching on ``keys[0]``, apply ``combine`` and upsert the result."""
        combined_df = combine(
            updates_df.unionByName(self.current(table, keys, updates_df, layout))
        )
        self.upsert(table, keys, combined_df.to(updates_df.schema.toNullable()), layout)

    def _marker(self, version: int) -> list[str]:
        return files.list_names(self.spark, f"{self.folder}/_applied/{version}")

    def _folder(self, table: str, last_version: int, load_count: int) -> str:
        return f"{self.folder}/{table}/{_VERSION}={last_version}/_loads={load_count}"

    def _merged_loads(self, end_version: int) -> int:
        """Return the number of loads in the largest directory that ends at ``end_version`` (exclusive)."""
        load_count = 1
        while end_version % (load_count * self.merge_factor) == 0:
            load_count *= self.merge_factor
        return load_count

    def _folders(self, table: str, start_version: int, end_version: int) -> list[str]:
        paths = []
        while end_version > start_version:
            paths.append(
                self._folder(table, end_version - 1, self._merged_loads(end_version))
            )
            end_version -= self._merged_loads(end_version)
        return paths

    def _write(
        self, table: str, df: DataFrame, layout: Layout | None, keys: Sequence[str]
    ) -> DataFrame:
        version = self.next_version()
        load_path = self._folder(table, version, 1)
        self._save(df, load_path, layout)
        if (load_count := self._merged_loads(version + 1)) > 1:
            merged_df = self._read(
                table,
                [load_path, *self._folders(table, version + 1 - load_count, version)],
                df,
            )
            self._save(
                _drop_internal_columns(
                    _get_latest_records(merged_df, keys) if keys else merged_df
                ),
                self._folder(table, version, load_count),
                layout,
            )
        return _drop_internal_columns(self._read(table, [load_path], df))

    def _save(self, df: DataFrame, path: str, layout: Layout | None) -> None:
        if layout is None:
            df.write.options(**files.PARQUET_WRITE_OPTIONS).parquet(
                path, mode="overwrite"
            )
            return
        partitioned_df = layout.place(df)
        writer = partitioned_df.write.options(
            **files.PARQUET_WRITE_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(path, mode="overwrite", partitionBy=_PART)
        if not files.glob_exists(self.spark, f"{path}/{_PART}=*"):
            partitioned_df.drop(_PART).limit(0).write.parquet(f"{path}/{_PART}=0")

    def _committed(
        self,
        table: str,
        like: DataFrame | None,
        layout: Layout | None = None,
        slots_df: DataFrame | None = None,
    ) -> DataFrame:
        paths = self._folders(table, 0, self.next_version())
        df = self._read(table, paths, like)
        return df.filter(layout.covering(slots_df)) if paths and layout else df

    def _read(
        self, table: str, paths: Sequence[str], like: DataFrame | None
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.folder}/{table}")
        if like is not None:
            internal_fields = [
                StructField(name, IntegerType()) for name in (_SLOT, _VERSION, _PART)
            ]
            schema = StructType([*like.schema.toNullable(), *internal_fields])
            if not paths:
                return self.spark.createDataFrame([], schema).limit(0)
            reader = reader.schema(schema)
        elif not paths:
            raise FileNotFoundError(f"No load has been applied to {self.folder} yet.")
        return reader.parquet(*paths)


def once_per_load(
    update: Callable[Concatenate[LoadStore, int, P], None],
) -> Callable[Concatenate[LoadStore, int, P], None]:
    """Make ``update(store, load_id, ...)`` idempotent: skip an already applied load, otherwise run and commit it."""

    @functools.wraps(update)
    def wrapper(
        store: LoadStore, load_id: int, *args: P.args, **kwargs: P.kwargs
    ) -> None:
        if not store.has_applied(load_id):
            update(store, load_id, *args, **kwargs)
            store.commit(load_id)

    return wrapper


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return dedup_keep_first(df, keys, [F.desc(_VERSION)])


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(_SLOT, _VERSION, "_loads", _PART)
