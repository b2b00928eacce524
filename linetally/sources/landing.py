"""Access to the landing area, where each site delivers one upload and one download file per day."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from linetally.functions.dates import date_range
from linetally.functions.paths import resolve_logical_path
from linetally.sources.tables import SCHEMAS, read_table
from linetally.sources.usage_files import UsageFiles
from linetally.storage.filesystem import Location
from linetally.storage.partitions import create_local_dataframe

POLL_TIME = time(11, 15)

_EPOCH = datetime(1970, 1, 1)


class Listing(ABC):
    """A point-in-time listing of the files in a landing area.

    ``files`` has the columns ``file_path, delivery, size_bytes, modified_at``.
    """

    files: DataFrame

    @abstractmethod
    def lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the lines of the given files, or of all listed files if ``paths`` is None."""

    @abstractmethod
    def look_again(self, paths: Sequence[str]) -> DataFrame:
        """Fetch current metadata for the given files that still exist. May include other files."""


class LandingArea(ABC):
    """Base class providing the expected deliveries and listings of landed files."""

    def __init__(self, deliveries: DataFrame):
        self.spark = deliveries.sparkSession
        self.deliveries = deliveries

    @abstractmethod
    def list_all(self) -> Listing:
        """List all files currently in the landing area."""

    def list_expected(self) -> Listing:
        """List the files currently in the expected delivery folders. May include other files."""
        return self.list_all()


class LandingFolder(LandingArea):
    """A landing area on a file system. Each delivery is a folder path relative to ``root``."""

    def __init__(self, root: str, deliveries: DataFrame):
        super().__init__(deliveries)
        self._root = Location(self.spark, root)

    def list_all(self) -> Listing:
        return self._list([""])

    def list_expected(self) -> Listing:
        return self._list(
            [folder for (folder,) in self.deliveries.select("delivery").collect()]
        )

    def _list(self, folders: list[str]) -> Listing:
        if not self._root.exists():
            raise FileNotFoundError(f"there is no landing area at {self._root}")
        return _FolderListing(self.spark, self._root.prefix, folders)


class _FolderListing(Listing):
    def __init__(self, spark: SparkSession, root: str, places: Iterable[str]):
        self._spark, self._root = spark, root
        entries = {
            (path.removeprefix(root), size, _EPOCH + timedelta(milliseconds=mtime_ms))
            for subpath in places
            for path, size, mtime_ms in Location(spark, root + subpath).files()
        }
        objects = create_local_dataframe(
            spark, sorted(entries), "path string, size bigint, time timestamp_ntz"
        )
        self._objects = objects.withColumn("file_path", resolve_logical_path("path"))
        delivery = regexp_replace("file_path", r"/?[^/]*\z", "").alias("delivery")
        self.files = self._objects.groupBy("file_path", delivery).agg(
            F.sum("size").alias("size_bytes"), F.max("time").alias("modified_at")
        )

    def lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        objects = self._objects_of(paths)
        unaliased_paths = [
            self._root + path for path, logical_path in objects if path == logical_path
        ]
        absolute_paths = [self._root + path for path, _ in objects]
        return UsageFiles.listed(
            self._spark, absolute_paths, self._root, unaliased_paths
        ).lines()

    def look_again(self, paths: Sequence[str]) -> DataFrame:
        objects = self._objects_of(paths)
        subpaths = {
            logical_path if path.startswith(f"{logical_path}/") else path
            for path, logical_path in objects
        }
        # Also list the uncompressed file: a logical path keeps its compression suffix only if it exists.
        subpaths |= {
            path.rpartition(".")[0]
            for path, logical_path in objects
            if ".csv." in logical_path
        }
        return _FolderListing(self._spark, self._root, subpaths).files

    def _objects_of(self, paths: Sequence[str] | None) -> list[Row]:
        requested_paths = set(paths or ())
        return [
            row
            for row in self._names
            if paths is None or row.file_path in requested_paths
        ]

    @cached_property
    def _names(self) -> list[Row]:
        return self._objects.select("path", "file_path").collect()


class CapturedLandingArea(LandingArea):
    """A landing area backed by the ``deliveries``, ``landing_files`` and ``usage_lines`` tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(read_table(spark, data_dir, "deliveries"))
        self._data_dir = data_dir

    def list_all(self) -> Listing:
        return _CapturedListing(self.spark, self._data_dir)


class _CapturedListing(Listing):
    def __init__(self, spark: SparkSession, data_dir: str):
        self._read = partial(read_table, spark, data_dir)
        self.files = self._read("landing_files")

    def lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        lines = self._read("usage_lines")
        return (
            lines if paths is None else lines.filter(col("file_path").isin(list(paths)))
        )

    def look_again(self, paths: Sequence[str]) -> DataFrame:
        return self._read("landing_files")


def daily_deliveries(
    spark: SparkSession, sites: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Build the default delivery schedule for an inclusive date range.

    Each site has one ``<site>/<yyyy-MM-dd>`` folder per day, due at ``POLL_TIME``.
    """
    deliveries = [
        (f"{site}/{day}", site, datetime.combine(day, POLL_TIME))
        for site in sorted(set(sites))
        for day in date_range(start_date, end_date)
    ]
    return create_local_dataframe(spark, deliveries, SCHEMAS["deliveries"])
