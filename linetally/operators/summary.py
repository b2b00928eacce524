"""The daily summary: a record count, six speed metrics and 24 hourly volume totals.

Every metric supports partial aggregation, so each task shuffles one row per key regardless of how
many records it reads, and data skew towards a single date adds no cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linetally.layout import SPEED_MEANS, VOLUME_FIELDS, VOLUME_TOTALS

# (output column, aggregate function, source column) for each summary measure.
_MEASURES = (
    ("peak_avg_speed", "avg", "peak_kbps"),
    ("offpeak_avg_speed", "avg", "offpeak_kbps"),
    ("peak_min_speed", "min", "peak_kbps"),
    ("peak_max_speed", "max", "peak_kbps"),
    ("offpeak_min_speed", "min", "offpeak_kbps"),
    ("offpeak_max_speed", "max", "offpeak_kbps"),
    *(
        (total, "sum", volume)
        for total, volume in zip(VOLUME_TOTALS, VOLUME_FIELDS, strict=True)
    ),
)

_WEIGHTED_AGG_TEMPLATES = {
    "avg": "sum({value} * {weight}) / sum({weight})",
    "sum": "sum({value} * {weight})",
    "min": "min({value})",
    "max": "max({value})",
}


def summarise(records: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    """Aggregate records into one summary row per combination of ``keys``.

    ``total_customers`` counts records, not distinct services. ``weight`` names a column with the
    number of identical records each row represents.
    """
    if weight is None:
        count_expr = "count(*)"
        measures = [
            f"{agg_func}({source_col}) AS {name}"
            for name, agg_func, source_col in _MEASURES
        ]
    else:
        count_expr = f"sum({weight})"
        measures = [
            f"{_WEIGHTED_AGG_TEMPLATES[agg_func].format(value=source_col, weight=weight)} AS {name}"
            for name, agg_func, source_col in _MEASURES
        ]
    return records.groupBy(*keys).agg(
        *map(expr, [f"{count_expr} AS total_customers", *measures])
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summary rows, equivalent to running ``summarise`` on all their source records."""
    agg_exprs = ["sum(total_customers) AS total_customers"]
    for name, agg_func, _ in _MEASURES:
        if name in SPEED_MEANS:
            agg_exprs.append(
                f"sum({name} * total_customers) / sum(total_customers) AS {name}"
            )
        else:
            agg_exprs.append(f"{agg_func}({name}) AS {name}")
    return summaries.groupBy(*keys).agg(*map(expr, agg_exprs))


SUMMARY_METRICS_TEMPLATE_SQL = """count(*) AS total_customers,
    avg(peak_kbps) AS peak{0}_avg_speed, avg(offpeak_kbps) AS offpeak{0}_avg_speed,
    min(peak_kbps) AS peak{0}_min_speed, max(peak_kbps) AS peak{0}_max_speed,
    min(offpeak_kbps) AS offpeak{0}_min_speed, max(offpeak_kbps) AS offpeak{0}_max_speed,
""" + ", ".join(
    f"sum(mb_usage_{hour:02d}) AS total_volume_{hour:02d}" for hour in range(24)
)

SUMMARY_METRICS_SQL = SUMMARY_METRICS_TEMPLATE_SQL.format("")
DL_SUMMARY_METRICS_SQL = SUMMARY_METRICS_TEMPLATE_SQL.format("_dl")
UL_SUMMARY_METRICS_SQL = SUMMARY_METRICS_TEMPLATE_SQL.format("_ul")
