"""The gated daily ingestion run over a landing area.

Complete deliveries are summarised and archived, those that fail the gate are quarantined unparsed,
and empty ones are skipped. Deliveries are processed together using joins but do not affect each
other. Landed files are never moved or deleted: the ledger stops later runs from reprocessing them.

The output root contains:

* ``summaries`` (Parquet) and ``text`` (keyed lines), partitioned by run stamp, delivery and
  direction;
* ``archive`` and ``quarantine`` (all raw lines), partitioned by run stamp and file version.

Runs are idempotent. A delivery's run stamp is derived from its due time, each write overwrites only
its own partitions, and the ledger is written last. Just before that commit, output for file
versions that will not be recorded as archived is rolled back. A run interrupted at any point can
therefore be safely restarted.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, when

from linetally.functions.dates import format_run_stamp
from linetally.functions.paths import path_partition_key, is_csv, logical_path
from linetally.layout import DL, SUMMARY_SCHEMA, UL
from linetally.operators.gate import (
    FILE_VERSION_KEY,
    GATE_SQL,
    gate_deliveries,
    get_pending_files,
)
from linetally.operators.line_summaries import (
    StrictSummary,
    log_failures,
    summarise_strictly,
)
from linetally.operators.lines import LINES_SQL, filter_data_lines
from linetally.operators.summary import SUMMARY_METRICS_SQL
from linetally.sources.landing import CapturedLandingArea, LandingArea
from linetally.sources.summary_text import (
    parse_summaries,
    read_text_partitions,
    write_text_partitions,
)
from linetally.sources.tables import SCHEMAS, read_table
from linetally.storage.filesystem import Location
from linetally.storage.partitions import (
    read_partitions,
    read_table_or_empty,
    replace_partition,
    replace_partitions,
    replace_small_partitions,
    create_local_dataframe,
)
from linetally.storage.scratch import broadcast_if_small, materialise, scratch_path

ARCHIVED = "archived"
FAILED = "failed"
CHANGED = "changed"
SKIPPED = "skipped"
FILE_COUNT = "file_count"
UNPAIRED = "unpaired"
QUARANTINE_OUTCOMES = (FILE_COUNT, UNPAIRED)

_TEXT_PARTITION_COLUMNS = ("run_stamp", "delivery", "direction")
_SUMMARY_PARTITION_COLUMNS = ("run_stamp", "delivery_key", "direction")
_LINE_PARTITION_COLUMNS = ("run_stamp", "file_version")
_SUMMARY_LINEAGE_SCHEMA = ", file_version string, delivery_key string"
_STORED_LINE_SCHEMA = (
    f"run_stamp string, delivery string, file_version string, {SCHEMAS['usage_lines']}"
)
_OUTPUT_SCHEMAS = {
    "summaries": (
        f"delivery string, run_stamp string, direction string, usage_date string, {SUMMARY_SCHEMA}"
    ),
    "archive": _STORED_LINE_SCHEMA,
    "quarantine": f"{_STORED_LINE_SCHEMA}, reason string",
}


class DeliveryRun:
    """The steps of a single run, based on one listing of the expected delivery folders.

    Files that arrive after the run is created are left for the next run. If a listed file is
    replaced or deleted mid-run, its delivery stays pending and nothing is published for it.
    """

    def __init__(self, landing_area: LandingArea, ledger_path: str, output_root: str):
        self._spark = landing_area.spark
        self._ledger_path = ledger_path
        self._output_root = output_root
        run_stamp = format_run_stamp("due_at").alias("run_stamp")
        self._expected = landing_area.deliveries.select("delivery", run_stamp)
        self._listing = landing_area.list_expected()
        self._ledger = read_ledger(landing_area.spark, ledger_path)
        self._pending = materialise(
            _classify_pending_files(
                landing_area.deliveries, self._listing.files, self._ledger
            )
        )
        self._changed: set[str] = set()
        self._follows_other_runs = Location(landing_area.spark, output_root).exists()

    def complete(self) -> None:
        """Run every step that has pending work, in a restart-safe order."""
        if self._settled_with(ARCHIVED):
            self.publish_summaries(UL, DL)
            self.archive()
        if self._settled_with(*QUARANTINE_OUTCOMES):
            self.quarantine()
        self.enter_in_ledger(ARCHIVED, *QUARANTINE_OUTCOMES)

    def publish_summaries(self, *directions: str) -> None:
        """Write summaries as a table and as text, excluding failed deliveries."""
        summaries = self._summaries().filter(col("direction").isin(*directions))
        keyed = summaries.withColumn("delivery_key", path_partition_key("delivery"))
        replace_small_partitions(
            keyed, self._path("summaries"), *_SUMMARY_PARTITION_COLUMNS
        )
        write_text_partitions(summaries, self._path("text"), *_TEXT_PARTITION_COLUMNS)

    def archive(self) -> None:
        """Archive the ``.csv`` files of deliveries for which both summaries succeeded."""
        self._notice_changes()
        self._keep("archive", (ARCHIVED,))

    def quarantine(self) -> None:
        """Quarantine the full ``.csv`` files of deliveries that fail the gate, with the reason."""
        self._notice_changes()
        self._keep("quarantine", QUARANTINE_OUTCOMES, col("outcome").alias("reason"))

    def enter_in_ledger(self, *outcomes: str) -> None:
        """Mark files as processed, CSV or not. Each delivery's entries are written together."""
        self._notice_changes()
        if self._changed or self._follows_other_runs:
            self._take_back_stale_output()
        if self._settled_with(*outcomes):
            entries = self._files_with(*outcomes).repartition("delivery")
            entries.select(*FILE_VERSION_KEY, "run_stamp").write.parquet(
                self._ledger_path, "append"
            )

    def failures(self) -> DataFrame:
        """Return ``file_path, reason, invalid_lines`` for paired files that fail validation."""
        return self._checked.failures

    def report(self) -> DataFrame:
        """Report each expected delivery's outcome. ``lines_kept`` is counted from stored output."""
        count = F.count("*")
        outcome = when(self._has_changed(), CHANGED)
        stored_lines = self._kept("archive", ARCHIVED).unionByName(
            self._kept("quarantine", *QUARANTINE_OUTCOMES)
        )
        aggregates = (
            self._decided.groupBy("delivery").agg(
                count.alias("pending_files"),
                outcome.otherwise(F.max("outcome")).alias("outcome"),
            ),
            self._summaries().groupBy("delivery").agg(count.alias("summary_rows")),
            stored_lines.groupBy("delivery").agg(count.alias("lines_kept")),
        )
        report = self._expected
        for aggregate in aggregates:
            report = report.join(aggregate, "delivery", "left")
        return report.fillna(SKIPPED, "outcome").fillna(0)

    @cached_property
    def _checked(self) -> StrictSummary:
        """Summaries and validation failures for the paired files."""
        paths = [file.file_path for file in self._pending_files if file.outcome is None]
        return summarise_strictly(filter_data_lines(self._listing.lines(paths)))

    @cached_property
    def _decided(self) -> DataFrame:
        """The pending files, with the outcomes of paired files resolved by validation."""
        failed_files = self._pending.join(self.failures(), "file_path", "left_semi")
        failed_deliveries = failed_files.select(
            "delivery", lit(FAILED).alias("verdict")
        ).distinct()
        return materialise(
            self._pending.join(failed_deliveries, "delivery", "left")
            .withColumn("outcome", coalesce("outcome", "verdict", lit(ARCHIVED)))
            .drop("verdict")
        )

    @cached_property
    def _pending_files(self) -> list[Row]:
        """This run's file list, collected to the driver because Spark plans scans from paths."""
        return self._pending.collect()

    @cached_property
    def _decided_files(self) -> list[Row]:
        return self._decided.collect()

    def _settled_with(self, *outcomes: str) -> list[Row]:
        """Return the files with the given outcomes, excluding changed deliveries.

        Quarantine outcomes come from the listing, so requesting only those skips validation.
        """
        files = self._decided_files if ARCHIVED in outcomes else self._pending_files
        return [
            f
            for f in files
            if f.outcome in outcomes and f.delivery not in self._changed
        ]

    def _files_with(self, *outcomes: str) -> DataFrame:
        files = self._decided if ARCHIVED in outcomes else self._pending
        return files.filter(col("outcome").isin(*outcomes) & ~self._has_changed())

    def _has_changed(self) -> Column:
        return col("delivery").isin(sorted(self._changed))

    def _notice_changes(self) -> None:
        current_files = self._listing.look_again(
            [file.file_path for file in self._pending_files]
        )
        changed_files = self._pending.join(
            current_files, list(FILE_VERSION_KEY), "left_anti"
        )
        self._changed.update(file.delivery for file in changed_files.collect())

    def _summaries(self) -> DataFrame:
        files = self._files_with(ARCHIVED).select(
            "file_path", *_LINE_PARTITION_COLUMNS, "delivery"
        )
        return self._checked.summaries.join(files, "file_path").drop("file_path")

    def _keep(
        self, table: str, outcomes: tuple[str, ...], *extra_columns: Column
    ) -> None:
        files = broadcast_if_small(self._files_with(*outcomes))
        files = files.filter(is_csv(logical_path(col("file_path"))))
        paths = [
            f.file_path for f in self._settled_with(*outcomes) if ".csv" in f.file_path
        ]
        file_metadata = files.select(
            "file_path", *_LINE_PARTITION_COLUMNS, "delivery", *extra_columns
        )
        lines = self._listing.lines(paths).join(file_metadata, "file_path")
        replace_partitions(lines, self._path(table), *_LINE_PARTITION_COLUMNS)

    def _kept(self, table: str, *outcomes: str) -> DataFrame:
        run_stamps = {file.run_stamp for file in self._settled_with(*outcomes)}
        stored_lines = read_partitions(
            self._spark, self._path(table), _STORED_LINE_SCHEMA, "run_stamp", run_stamps
        )
        files = broadcast_if_small(self._files_with(*outcomes))
        return stored_lines.join(files, "file_version", "left_semi")

    def _take_back_stale_output(self) -> None:
        """Clear expected deliveries' partitions that neither the ledger nor this run references."""
        run_stamps = {delivery.run_stamp for delivery in self._expected.collect()}
        committed_versions = self._ledger.select(file_version_id())
        empty_text = create_local_dataframe(self._spark, [], "line_text string")
        for table, outcomes, partition_columns, extra_schema in (
            (
                "summaries",
                (ARCHIVED,),
                _SUMMARY_PARTITION_COLUMNS,
                _SUMMARY_LINEAGE_SCHEMA,
            ),
            ("archive", (ARCHIVED,), _LINE_PARTITION_COLUMNS, ""),
            ("quarantine", QUARANTINE_OUTCOMES, _LINE_PARTITION_COLUMNS, ""),
        ):
            schema = _OUTPUT_SCHEMAS[table] + extra_schema
            existing = read_partitions(
                self._spark, self._path(table), schema, "run_stamp", run_stamps
            )
            valid_versions = committed_versions.union(
                self._files_with(*outcomes).select("file_version")
            )
            in_scope = existing.join(
                self._expected, ["delivery", "run_stamp"], "left_semi"
            )
            stale = in_scope.join(valid_versions, "file_version", "left_anti").select(
                *partition_columns
            )
            for partition in stale.distinct().fillna("").collect():
                if table == "summaries":
                    text_partition = dict(
                        zip(_TEXT_PARTITION_COLUMNS, partition, strict=True)
                    )
                    replace_partition(
                        empty_text,
                        self._path("text"),
                        text_partition,
                        file_format="text",
                    )
                replace_partition(
                    existing.limit(0), self._path(table), partition.asDict()
                )

    def _path(self, table: str) -> str:
        return f"{self._output_root}/{table}"


def run_deliveries(
    landing_area: LandingArea, ledger_path: str, output_root: str
) -> DataFrame:
    """Process every expected delivery in a landing area and report its outcome.

    The ``outcome`` is ``archived``, ``skipped``, ``failed``, ``changed`` (modified mid-run), or the
    quarantine reason: ``file_count`` or ``unpaired``. Files of failed or changed deliveries stay
    pending, and invalid files are logged. Concurrent runs must not share a ledger.
    """
    run = DeliveryRun(landing_area, ledger_path, output_root)
    run.complete()
    log_failures(run.failures())
    return run.report()


def read_output(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    """Read the ``summaries``, ``archive`` or ``quarantine`` table across all runs."""
    return read_table_or_empty(spark, f"{output_root}/{table}", _OUTPUT_SCHEMAS[table])


def read_delivered_text(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the keyed lines published by all runs, with partition columns and parsed metrics."""
    lines = read_text_partitions(spark, f"{output_root}/text", *_TEXT_PARTITION_COLUMNS)
    # The landing root is the delivery "", and an empty partition value is read back as null.
    return parse_summaries(lines.fillna("", "delivery"))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger of processed file versions."""
    return read_table_or_empty(spark, ledger_path, SCHEMAS["file_ledger"])


def prepare_dry_run(spark: SparkSession, data_dir: str) -> tuple[LandingArea, str, str]:
    """Return the captured landing area and scratch paths for a ledger copy and the output root."""
    ledger_path = scratch_path(spark, "ledger")
    read_table(spark, data_dir, "file_ledger").write.parquet(ledger_path)
    return (
        CapturedLandingArea(spark, data_dir),
        ledger_path,
        scratch_path(spark, "deliveries"),
    )


def delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated daily job, reporting deliveries as archived, quarantined, skipped or failed."""
    return run_deliveries(*prepare_dry_run(spark, data_dir))


def delivery_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summaries after an interrupted run, a restart and one further run."""
    landing_area, ledger_path, output_root = prepare_dry_run(spark, data_dir)
    DeliveryRun(landing_area, ledger_path, output_root).publish_summaries(UL)
    DeliveryRun(landing_area, ledger_path, output_root).complete()
    DeliveryRun(landing_area, ledger_path, output_root).complete()
    return read_output(spark, output_root, "summaries")


def archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the successfully summarised deliveries and return their raw lines."""
    landing_area, ledger_path, output_root = prepare_dry_run(spark, data_dir)
    DeliveryRun(landing_area, ledger_path, output_root).archive()
    return read_output(spark, output_root, "archive").select(
        "run_stamp", "file_path", "line_text"
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries with missing, extra or unpaired files and return their raw lines."""
    landing_area, ledger_path, output_root = prepare_dry_run(spark, data_dir)
    run = DeliveryRun(landing_area, ledger_path, output_root)
    run.quarantine()
    run.enter_in_ledger(*QUARANTINE_OUTCOMES)
    quarantine = read_output(spark, output_root, "quarantine")
    return quarantine.select("run_stamp", "file_path", "reason", "line_text")


def file_version_id() -> Column:
    """Hash a file's path, size and timestamp into the version ID its output is stored under."""
    return sha2(concat_ws("|", *FILE_VERSION_KEY), 224).alias("file_version")


def _classify_pending_files(
    deliveries: DataFrame, listed_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Classify the pending files of expected deliveries. Paired files get a null ``outcome``."""
    files = get_pending_files(listed_files, ledger)
    outcome = when(col("decision") != "process", FILE_COUNT).when(
        ~col("is_paired"), UNPAIRED
    )
    return files.join(gate_deliveries(deliveries, files), "delivery").select(
        *FILE_VERSION_KEY,
        file_version_id(),
        "delivery",
        "run_stamp",
        outcome.alias("outcome"),
    )


OUTCOMES_SQL = f"""{GATE_SQL}, {LINES_SQL},
outcomes AS (
    SELECT delivery, run_stamp, pending_files,
           CASE WHEN pending_files = 0 THEN 'skipped'
                WHEN pending_files <> 2 THEN 'file_count'
                WHEN NOT is_paired THEN 'unpaired'
                WHEN delivery IN (SELECT delivery FROM pending JOIN data_lines USING (file_path)
                                  WHERE NOT is_valid) THEN 'failed'
                ELSE 'archived' END AS outcome
    FROM gated
),
delivered_lines AS (
    SELECT * FROM outcomes JOIN pending USING (delivery) JOIN checked_lines USING (file_path)
)"""

DELIVERY_OUTCOMES_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT o.*,
       count(DISTINCT (file_path, usage_date)) FILTER (o.outcome = 'archived' AND is_data)
           AS summary_rows,
       count(*) FILTER (o.outcome <> 'failed' AND file_path LIKE '%.csv') AS lines_kept
FROM outcomes o LEFT JOIN delivered_lines l ON l.delivery = o.delivery
GROUP BY ALL
"""

DELIVERY_SUMMARIES_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT delivery, run_stamp, direction, usage_date, {SUMMARY_METRICS_SQL}
FROM delivered_lines
WHERE outcome = 'archived' AND is_data
GROUP BY ALL
"""

ARCHIVED_LINES_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT run_stamp, file_path, line_text
FROM delivered_lines
WHERE outcome = 'archived' AND file_path LIKE '%.csv'
"""

QUARANTINED_LINES_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT run_stamp, file_path, outcome AS reason, line_text
FROM delivered_lines
WHERE outcome IN ('file_count', 'unpaired') AND file_path LIKE '%.csv'
"""
