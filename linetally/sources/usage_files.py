"""Read usage files as lines of text.

Files may have any name, and LF or CRLF line endings. ``name.csv`` may also be a Spark output
directory of ``part-*`` files, each with a header, or be compressed as ``name.csv.gz``. Both map to
the logical file ``name.csv``, except that a compressed file keeps its suffix if an uncompressed
``name.csv`` is in the same directory. Other directories named ``_*`` or ``.*`` contain uncommitted
writes and are skipped.

Spark's text source is used because its CSV source drops blank lines, would treat a record as the
header after a blank first line, and does not preserve the raw line.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from linetally.functions.paths import (
    COMPRESSIONS,
    parse_direction,
    is_csv,
    logical_path,
)
from linetally.layout import FIELDS
from linetally.operators.columns import with_columns_barrier
from linetally.operators.lines import filter_data_lines, parse_lines
from linetally.sources.tables import SCHEMAS
from linetally.storage.filesystem import Location, escape_glob
from linetally.storage.partitions import get_input_bytes, create_local_dataframe
from linetally.storage.scratch import scratch_path

_COMPRESSED_CSV_GLOB = f"*.csv.{{{','.join(COMPRESSIONS)}}}"
CSV_GLOB = f"{{*.csv,{_COMPRESSED_CSV_GLOB},part-*}}"
_HIDDEN_CSV = re.compile(rf"/(?=[_.])[^/]*\.csv(\.({'|'.join(COMPRESSIONS)}))?\Z")
_HIDDEN_NAME = re.compile(r"/[_.][^/]*\Z")
_HIDDEN_FOLDER = re.compile(r"(^|/)[_.][^/]*/")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_SPLIT_BYTES = 4 * 2**20
_FILES_PER_TASK = 16
_ROWS_PER_SPLIT = 2**33


class UsageFiles:
    """A set of usage files, identified by their paths relative to ``root``.

    Spark silently skips files named ``_*`` or ``.*``, so ``hidden_paths`` are read from copies in
    scratch space. Files in ``keep_suffix_paths`` keep their compression suffix.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        patterns: Sequence[str],
        hidden_paths: Sequence[str],
        keep_suffix_paths: Sequence[str],
    ):
        self._spark = spark
        self._patterns = list(patterns)
        self._own_names = list(keep_suffix_paths)
        self._root = Location(spark, root).prefix
        self._copies = scratch_path(spark, "copies") if hidden_paths else None
        for path in hidden_paths:
            visible_path = "/-" + path.removeprefix(self._root).replace("/", "/-")
            Location(spark, path).copy_to(self._copies + visible_path)

    @classmethod
    def at(
        cls, spark: SparkSession, patterns: Sequence[str], root: str
    ) -> "UsageFiles":
        """Create a file set from file paths, directories or globs."""
        hidden_paths = [
            path
            for pattern in patterns
            for path in list_hidden_csv_files(spark, pattern)
        ]
        duplicates = [
            path
            for pattern in patterns
            for path in _find_compressed_duplicates(spark, pattern)
        ]
        # Spark does read a hidden directory when it is passed directly as an input path.
        explicit_dirs = {
            path
            for pattern in (patterns if hidden_paths else ())
            for path in set(hidden_paths).intersection(
                Location(spark, pattern).matches()
            )
            if Location(spark, path).is_folder()
        }
        return cls(
            spark, root, patterns, sorted(set(hidden_paths) - explicit_dirs), duplicates
        )

    @classmethod
    def listed(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        root: str,
        keep_suffix_paths: Sequence[str],
    ) -> "UsageFiles":
        """Create a file set from exact absolute paths, without glob expansion."""
        hidden_paths = set(filter(_HIDDEN_NAME.search, paths))
        patterns = [escape_glob(path) for path in paths if path not in hidden_paths]
        return cls(spark, root, patterns, sorted(hidden_paths), keep_suffix_paths)

    def lines(self) -> DataFrame:
        """Read every line as ``file_path, line_no, line_text``.

        ``line_no`` is 1 for the header and increases monotonically within a file, with gaps where
        a large file was split across tasks.
        """
        return self._numbered(self._scan("*"))

    def csv_lines(self, direction: str | None = None) -> DataFrame:
        """Read the data lines of the ``.csv`` files, pruning files for the other direction."""
        file_filter = _is_csv_for_direction(col("_metadata.file_path"), direction)
        return filter_data_lines(
            self._numbered(self._scan(CSV_GLOB).filter(file_filter))
        )

    def csv_paths(self, direction: str | None = None) -> DataFrame:
        """Return the ``file_path`` of each file that ``csv_lines`` reads, including empty files."""
        uris = [(uri,) for uri in self._scan(CSV_GLOB).inputFiles()]
        uri = regexp_replace("uri", "^([^/]*)///", "$1/")
        files_df = create_local_dataframe(self._spark, uris, "uri string").filter(
            _is_csv_for_direction(uri, direction)
        )
        return files_df.select(self._file_path(uri).alias("file_path"))

    def _scan(self, file_glob: str) -> DataFrame:
        """Scan text with one partition per split, using a cloned session to isolate the config."""
        sc = self._spark.sparkContext
        scan_session = create_listing_session(self._spark)
        paths = (
            self._patterns + [escape_glob(self._copies)]
            if self._copies
            else self._patterns
        )
        reader = scan_session.read.options(
            lineSep="\n", recursiveFileLookup=True, pathGlobFilter=file_glob
        )
        text_df = reader.text(paths)
        bytes_per_core = max(
            get_input_bytes(text_df) // sc.defaultParallelism + 1, _MIN_SPLIT_BYTES
        )
        max_partition_bytes = (
            scan_session._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        scan_session.conf.set(
            "spark.sql.files.maxPartitionBytes",
            min(bytes_per_core, max_partition_bytes),
        )
        scan_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
        scan_session.conf.unset("spark.sql.files.maxPartitionNum")
        return text_df

    def _numbered(self, text_df: DataFrame) -> DataFrame:
        split_line_no = monotonically_increasing_id() % _ROWS_PER_SPLIT + 1
        # A split of n bytes has at most n + 1 lines, so doubling the offsets prevents overlap.
        line_no = 2 * col("_metadata.file_block_start") + split_line_no
        lines = with_columns_barrier(
            text_df.withColumns(
                {"uri": col("_metadata.file_path"), "line_no": line_no}
            ),
            file_path=self._file_path(col("uri")),
            line_text=expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
            ),
        )
        # Union with an empty DataFrame to bind the result to the caller's session.
        empty_df = create_local_dataframe(self._spark, [], SCHEMAS["usage_lines"])
        return empty_df.union(
            lines.select(*empty_df.columns).coalesce(self._task_count(text_df))
        )

    def _task_count(self, text_df: DataFrame) -> int:
        """Return the task count. Small files share a task, but line numbering remains per file."""
        tasks_by_size = get_input_bytes(text_df) // _MIN_SPLIT_BYTES
        tasks_by_file_count = len(text_df._jdf.inputFiles()) // _FILES_PER_TASK
        return max(
            tasks_by_size,
            tasks_by_file_count,
            self._spark.sparkContext.defaultParallelism,
        )

    def _file_path(self, uri: Column) -> Column:
        decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
        path = when(uri.contains("%"), decoded_uri).otherwise(uri)
        relative_path = replace(path, lit(self._root))
        if self._copies:
            copy_path = replace(path, lit(f"{self._copies}/-"))
            original_path = replace(copy_path, lit("/-"), lit("/"))
            relative_path = when(copy_path != path, original_path).otherwise(
                relative_path
            )
        keep_suffix_paths = [name.removeprefix(self._root) for name in self._own_names]
        keep_suffix = (
            relative_path.isin(keep_suffix_paths) if keep_suffix_paths else lit(False)
        )
        return when(keep_suffix, relative_path).otherwise(
            logical_path(relative_path, like=uri)
        )


def read_lines(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """Read all lines from files, directories or globs, with ``file_path`` relative to ``root``."""
    return UsageFiles.at(spark, paths, root).lines()


def read_csv_lines(
    spark: SparkSession, path: str, direction: str | None = None
) -> DataFrame:
    """Read the data lines of the ``.csv`` files at a path, which may be a file, directory or glob.

    ``file_path`` is relative to the directory returned by ``resolve_base_folder``. If ``direction``
    is set, files whose names indicate the other direction are not opened.
    """
    return UsageFiles.at(spark, [path], resolve_base_folder(spark, path)).csv_lines(
        direction
    )


def scan_usage_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse every data line, valid or not, into 33 typed fields plus file path and direction."""
    return parse_lines(read_csv_lines(spark, path)).selectExpr(
        "file_path", "direction", *FIELDS
    )


def resolve_base_folder(spark: SparkSession, path: str) -> str:
    """Return the path itself for a directory, or the base directory of a ``.csv`` file or glob.

    A file therefore has the same relative path whether it is read directly or via its directory.
    """
    segments = str(Location(spark, path)).split("/")
    base_segments = takewhile(
        lambda name: escape_glob(name) == name and ".csv" not in name, segments
    )
    return "".join(f"{name}/" for name in base_segments)


def create_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session and set it to list input files with one task per core, not per file."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return session


def list_hidden_csv_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the absolute paths of ``.csv`` files named ``_*`` or ``.*`` at or below a pattern."""
    root = resolve_base_folder(spark, pattern)
    candidates = Location(spark, pattern).matches()
    for depth_glob in _iter_depth_globs(spark, pattern):
        candidates += Location(spark, f"{depth_glob}/[_.]*csv*").matches()
    hidden_paths = filter(_HIDDEN_CSV.search, candidates)
    return [
        path
        for path in hidden_paths
        if not _HIDDEN_FOLDER.search(path.removeprefix(root))
    ]


def _find_compressed_duplicates(spark: SparkSession, pattern: str) -> list[str]:
    """Find compressed files that have an uncompressed sibling with the same base name."""
    suffixes = tuple(f".csv.{extension}" for extension in COMPRESSIONS)
    direct_matches = (
        path for path in Location(spark, pattern).matches() if path.endswith(suffixes)
    )
    duplicates = [
        path
        for path in direct_matches
        if Location(spark, path.rpartition(".")[0]).exists()
    ]
    for depth_glob in _iter_depth_globs(spark, pattern):
        if compressed := Location(
            spark, f"{depth_glob}/{_COMPRESSED_CSV_GLOB}"
        ).matches():
            uncompressed = set(Location(spark, f"{depth_glob}/*.csv").matches())
            duplicates += [
                path for path in compressed if path.rpartition(".")[0] in uncompressed
            ]
    return duplicates


def _iter_depth_globs(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield one glob per directory depth, so only matching paths are fetched from the JVM."""
    while Location(spark, f"{pattern}/*").has_matches():
        yield pattern
        pattern += "/*"


def _is_csv_for_direction(uri: Column, direction: str | None) -> Column:
    path = logical_path(uri)
    if direction is None:
        return is_csv(uri) | is_csv(path)
    return is_csv(path) & (coalesce(parse_direction(path), lit(direction)) == direction)
