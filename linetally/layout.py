"""Schema definitions for the feed's usage files, records and daily summaries."""

UL = "UL"
DL = "DL"
DIRECTIONS = (UL, DL)

HOURS_PER_DAY = 24
HOURS = range(HOURS_PER_DAY)

# The 33 comma-separated fields of a usage file, in file order.
TEXT_FIELDS = ("service_id", "usage_date", "unused_2", "unused_3", "unused_4")
SPEED_FIELDS = ("peak_dl_kbps", "offpeak_dl_kbps", "peak_ul_kbps", "offpeak_ul_kbps")
VOLUME_FIELDS = tuple(f"mb_usage_{hour:02d}" for hour in HOURS)
MEASURE_FIELDS = SPEED_FIELDS + VOLUME_FIELDS
FIELDS = TEXT_FIELDS + MEASURE_FIELDS

# A record includes only the two speed columns for its direction.
RECORD_SPEEDS = ("peak_kbps", "offpeak_kbps")
RECORD_MEASURES = RECORD_SPEEDS + VOLUME_FIELDS

# Daily summary metrics, in published order.
SPEED_MEANS = ("peak_avg_speed", "offpeak_avg_speed")
SPEED_EXTREMES = (
    "peak_min_speed",
    "peak_max_speed",
    "offpeak_min_speed",
    "offpeak_max_speed",
)
VOLUME_TOTALS = tuple(f"total_volume_{hour:02d}" for hour in HOURS)
SUMMARY_MEASURES = SPEED_MEANS + SPEED_EXTREMES + VOLUME_TOTALS
SUMMARY_FIGURES = ("total_customers", *SUMMARY_MEASURES)


def doubles_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema string that declares every column as a double."""
    return ", ".join(f"{column} double" for column in columns)


SUMMARY_SCHEMA = f"total_customers bigint, {doubles_schema(SUMMARY_MEASURES)}"


def directional_column_name(column: str, direction: str) -> str:
    """Insert the direction into a speed column name: ``peak_kbps`` becomes ``peak_dl_kbps``."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    return column.replace("peak_", f"peak_{direction.lower()}_")
