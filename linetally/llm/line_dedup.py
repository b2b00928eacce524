"""Deleting repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window is the shortest run from a line that would be worth deleting, and its least line hash is a
fingerprint. Every run worth deleting holds a whole window, so all its copies share a fingerprint.
The positions of a recurring fingerprint are extended both ways, and each extension is joined to
the earliest position that extends alike. No two positions are ever paired, so a line that a third
of the corpus shares costs no more than any other. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linetally.llm.keys import with_doc_key, find_duplicate_keys, unpack_rows
from linetally.operators.columns import with_columns_barrier
from linetally.storage.scratch import materialise

MIN_LINES = 3
MIN_BYTES = 200


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Delete each run of ``min_lines`` lines or ``min_bytes`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Runs are
    judged on the input. Lines end at LF and are compared without the spaces, tabs and CRs around
    them; blank lines neither count nor interrupt a run, and go with a run that encloses them.

    Returns the input with the remaining ``text``, ``n_lines``, ``n_removed_lines`` and
    ``n_removed_runs``. A null or empty text stays as it is and has no lines. Of rows that share an
    id, a hash of the text decides which is earlier; wholly repeated rows do not delete each other.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("a run must have at least one line and one byte")
    rows = with_doc_key(docs)
    hashed = materialise(rows.select("doc", _hash_lines(col("text")).alias("lines")))
    positions = _winnow(hashed, min_lines, min_bytes)
    matches = positions.join(
        find_duplicate_keys(positions, "fingerprint"), "fingerprint", "left_semi"
    )
    runs = _extend_matches(
        _with_context_lines(matches, hashed, min_lines), min_lines, min_bytes
    )
    repeats = _find_duplicate_runs(materialise(runs))
    removed = (
        repeats.selectExpr(
            "start.doc", "explode(sequence(start.line_no, last_line_no)) AS line"
        )
        .groupBy("doc")
        .agg(collect_set("line").alias("removed"))
    )
    return _delete_lines(rows.join(removed, "doc", "left"))


def _hash_lines(text: Column) -> Column:
    """The lines that are not blank, each with two independent hashes."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    lines = transform(
        trimmed,
        lambda line, line_no: struct(
            xxhash64(line).alias("hash"),
            line_no.alias("line_no"),
            xxhash64(lit(1), line).alias("check"),
            octet_length(line).alias("size"),
        ),
    )
    return F.filter(lines, lambda line: line["size"] > 0)


def _meets_min_length(run: Column, min_lines: int, min_bytes: int) -> Column:
    size = aggregate(run, lit(0), lambda total, line: total + line["size"])
    return (F.size(run) >= min_lines) | (size >= min_bytes)


def _winnow(hashed: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """The ``fingerprint`` and ``place`` of each window's minimum."""
    lines = col("lines")

    def minimum_from(_: Column, start: Column) -> Column:
        def minimum_of(length: int) -> Column:
            window = F.slice(lines, start + 1, length)
            place = start + array_position(window, array_min(window)).cast("int") - 1
            return when(_meets_min_length(window, min_lines, min_bytes), place)

        return coalesce(*(minimum_of(length) for length in range(1, min_lines + 1)))

    def position(place: Column) -> Column:
        return struct(
            get(lines, place)["hash"].alias("fingerprint"), place.alias("place")
        )

    minima = array_distinct(array_compact(transform(lines, minimum_from)))
    return hashed.select("doc", inline(transform(minima, position)))


def _with_context_lines(
    matches: DataFrame, hashed: DataFrame, min_lines: int
) -> DataFrame:
    """Each match with the lines ``around`` it, and its place among them as ``centre``."""
    lines = col("lines")

    def surroundings(place: Column) -> Column:
        centre = least(place, lit(min_lines - 1))
        return struct(
            get(lines, place)["hash"].alias("fingerprint"),
            F.slice(lines, place - centre + 1, centre + min_lines).alias("around"),
            centre.alias("centre"),
        )

    places = matches.groupBy("doc").agg(collect_set("place").alias("places"))
    return hashed.join(places, "doc").select(
        "doc", inline(transform("places", surroundings))
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Grow each match backwards and forwards into the runs worth deleting.

    Growing stops at ``min_lines`` lines: a longer repeat is the union of such runs.
    """
    reaches = [
        struct(lit(back).alias("back"), lit(length).alias("length"))
        for length in range(1, min_lines + 1)
        for back in range(length)
    ]
    first = col("centre") - col("back")
    run = col("run")
    return (
        matches.select("*", inline(array(*reaches)))
        .filter((first >= 0) & (first + col("length") <= F.size("around")))
        .withColumn("run", F.slice("around", greatest(first, lit(0)) + 1, "length"))
        .filter(_meets_min_length(run, min_lines, min_bytes))
        .select(
            "fingerprint",
            xxhash64(run["check"]).alias("content"),
            struct("doc", run[0]["line_no"].alias("line_no")).alias("start"),
            element_at(run, -1)["line_no"].alias("last_line_no"),
        )
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    key = ["fingerprint", "content"]
    ends = runs.groupBy(*key).agg(
        F.min("start").alias("earliest"), F.max("start").alias("latest")
    )
    repeated = materialise(ends.filter("earliest != latest").drop("latest"))
    return runs.join(repeated, key).filter("start != earliest")


def _delete_lines(rows: DataFrame) -> DataFrame:
    removed, lines = col("removed"), col("lines")
    kept = array_except(sequence(lit(0), F.size(lines) - 1), removed)
    remaining = array_join(transform(kept, lambda line_no: get(lines, line_no)), "\n")
    run_starts = array_except(removed, transform(removed, lambda line_no: line_no + 1))
    return unpack_rows(
        with_columns_barrier(
            rows.select("row", removed), lines=split("row.text", "\n")
        ),
        text=when(removed.isNull(), col("row.text")).otherwise(remaining),
        n_lines=when(col("row.text") != "", F.size(lines)).otherwise(0).cast("bigint"),
        n_removed_lines=coalesce(array_size(removed), lit(0)).cast("bigint"),
        n_removed_runs=coalesce(array_size(run_starts), lit(0)).cast("bigint"),
    )
