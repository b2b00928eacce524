"""A Parquet table into which named batches are merged exactly once."""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from posixpath import dirname
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from linetally.storage.filesystem import Location, OwnedFolder
from linetally.storage.partitions import FAST_WRITE_OPTIONS, read_folders

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _Version:
    """Snapshot metadata: the schema, committed batches and current directory of each partition."""

    schema: str = ""
    batches: list[str] = field(default_factory=list)
    folders: dict[str, str] = field(default_factory=dict)
    forgotten_batches: int = 0


class MergeTable:
    """A copy-on-write table for incrementally updated data, such as running totals.

    Overwriting in place could lose data or double-count a batch after a restart. Instead, a merge
    writes the affected partitions to a new directory, then commits a small version file that
    references them. Incomplete merges are never visible, and committed merges are tracked by batch
    name. Concurrent writers are not supported.

    ``period`` is the partition expression, such as the week of a row's date. It must be a calendar
    period, because the affected values are collected to the driver. Without it, every merge
    rewrites the whole table. If ``start_period`` is set, a batch row affects that period and all
    later ones instead of its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column | None = None,
        start_period: Column | None = None,
    ):
        self._reaches_from = start_period
        self._spark = spark
        self.path = path
        self._schema = schema
        self._is_partitioned = period is not None
        partition_value = lit("all") if period is None else period.cast("string")
        self._period = coalesce(partition_value, lit("undated"))
        self._own_writes: dict[str, OwnedFolder] = {}

    @classmethod
    def for_reading(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using its stored schema."""
        schema = _read_current_version(spark, path).schema
        if not schema:
            raise FileNotFoundError(f"nothing has been merged into a table at {path}")
        return cls(spark, path, schema)

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._read(
            list(_read_current_version(self._spark, self.path).folders.values())
        )

    def merge(
        self,
        batch_name: str,
        batch_df: DataFrame,
        merge_fn: MergeFunction,
        forget_earlier: bool = False,
    ) -> bool:
        """Replace the partitions affected by the batch with ``merge_fn(existing_df, batch_df)``.

        Returns False without reading the batch if ``batch_name`` is already committed. When earlier
        batches cannot be replayed, as in a stream, set ``forget_earlier`` to expire their names.
        """
        version = _read_current_version(self._spark, self.path)
        if batch_name in version.batches:
            return False
        affected_periods = self._touched_periods(batch_df, set(version.folders))
        merged_df = merge_fn(
            self._read([version.folders[period] for period in affected_periods]),
            batch_df,
        )
        unchanged_dirs = {
            period: path
            for period, path in version.folders.items()
            if period not in affected_periods
        }
        partition_dirs = unchanged_dirs | self._write(merged_df)
        num_expired = len(version.batches) if forget_earlier else 0
        batch_names = [*version.batches[num_expired:], batch_name]
        self._commit(
            _Version(
                self._schema,
                batch_names,
                partition_dirs,
                version.forgotten_batches + num_expired,
            )
        )
        return True

    def purge(
        self, affected_df: DataFrame, purge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Permanently replace the partitions of ``affected_df`` with ``purge_fn(existing_df)``.

        Old data written by this instance is deleted, so other partitions from the same write are
        rewritten too. Returns the remaining superseded directories, which may still hold old data.
        """
        version = _read_current_version(self._spark, self.path)
        affected_periods = self._touched_periods(affected_df, set(version.folders))
        dirs_to_purge = {
            write_dir
            for write_dir in self._own_writes
            if affected_periods & self._folders_of(write_dir).keys()
        }
        unchanged_dirs = {
            period: partition_dir
            for period, partition_dir in version.folders.items()
            if period not in affected_periods
            and dirname(partition_dir) not in dirs_to_purge
        }
        if affected_periods:
            cleaned_df = purge_fn(
                self._read(
                    list(set(version.folders.values()) - set(unchanged_dirs.values()))
                )
            )
            batch_names = [*version.batches, f"purge-{uuid.uuid4().hex}"]
            version = replace(
                version,
                batches=batch_names,
                folders=unchanged_dirs | self._write(cleaned_df),
            )
            self._commit(version)
        for write_dir in self._own_writes.keys() - map(
            dirname, version.folders.values()
        ):
            self._own_writes.pop(write_dir).remove()
        return self.superseded_folders()

    def superseded_folders(self) -> list[str]:
        """List unreferenced partition directories. These must be deleted manually."""
        active_dirs = set(
            _read_current_version(self._spark, self.path).folders.values()
        )
        return [
            f"{self.path}/{partition_dir}"
            for write_name in self._at("data").names()
            for partition_dir in self._folders_of(f"data/{write_name}").values()
            if partition_dir not in active_dirs
        ]

    def _touched_periods(
        self, batch_df: DataFrame, existing_periods: set[str]
    ) -> set[str]:
        if not (existing_periods and self._is_partitioned):
            return existing_periods
        if self._reaches_from is not None:
            min_period = batch_df.agg(F.min(self._reaches_from).cast("string")).first()[
                0
            ]
            return {
                period
                for period in existing_periods
                if min_period and period >= min_period
            }
        return existing_periods & {
            period for (period,) in batch_df.select(self._period).distinct().collect()
        }

    def _read(self, partition_dirs: list[str]) -> DataFrame:
        paths = [
            f"{self.path}/{partition_dir}" for partition_dir in sorted(partition_dirs)
        ]
        return read_folders(self._spark, paths, self._schema)

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = OwnedFolder(self._spark, f"{self.path}/data")
        write_dir = f"data/{folder.name}"
        self._own_writes[write_dir] = folder
        writer = df.withColumn("period", self._period).write.partitionBy("period")
        writer.options(**FAST_WRITE_OPTIONS).mode("append").parquet(
            f"{self.path}/{write_dir}"
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        partition_names = (
            name for name in self._at(write_dir).names() if name.startswith("period=")
        )
        return {
            name.removeprefix("period="): f"{write_dir}/{name}"
            for name in partition_names
        }

    def _commit(self, version: _Version) -> None:
        temp_file = self._at(f"versions/{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(asdict(version), indent=1))
        version_number = version.forgotten_batches + len(version.batches)
        temp_file.move_to(f"{self.path}/versions/{version_number:010d}.json")

    def _at(self, relative_path: str) -> Location:
        return Location(self._spark, f"{self.path}/{relative_path}")


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return an upsert function in which batch rows replace existing rows with the same keys."""

    def upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        value_columns = [column for column in existing_df.columns if column not in keys]
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        latest_values = expr(
            f"max_by(struct({', '.join(value_columns)}), is_new) AS newest"
        )
        return combined_df.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")

    return upsert


def _read_current_version(spark: SparkSession, path: str) -> _Version:
    version_files = [
        name
        for name in Location(spark, f"{path}/versions").names()
        if name.endswith(".json")
    ]
    if not version_files:
        return _Version()
    return _Version(
        **json.loads(
            Location(spark, f"{path}/versions/{version_files[-1]}").read_text()
        )
    )
