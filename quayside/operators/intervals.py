"""Point-in-interval range join that avoids a Cartesian product within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    least,
    lit,
    log2,
    sequence,
    unix_micros,
)

from quayside.operators.skew import lookup_join


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start < at < end``.

    Timestamps are grouped into bins whose width is a power of two. Each interval rounds its length up
    to such a width, so it spans at most two bins and is compared only with nearby points. Each point
    is replicated once per bin width used by its key, at most 63 times.
    """

    def get_bin_index(timestamp_column: str) -> Column:
        return call_function("shiftright", unix_micros(timestamp_column), col("_width"))

    duration_micros = unix_micros(end).cast("decimal(20,0)") - unix_micros(start)
    intervals_with_width = intervals.filter(col(start) < col(end)).withColumn(
        "_width", least(ceil(log2(duration_micros)), lit(62)).cast("int")
    )
    widths = intervals_with_width.groupBy(*keys).agg(
        collect_set("_width").alias("_widths")
    )
    exploded_points = (
        lookup_join(points, widths, keys, "inner")
        .withColumn("_width", explode("_widths"))
        .drop("_widths")
    )
    binned_intervals = intervals_with_width.withColumn(
        "_cell", explode(sequence(get_bin_index(start), get_bin_index(end)))
    )
    candidates = exploded_points.withColumn("_cell", get_bin_index(at)).join(
        binned_intervals, ["_cell", "_width", *keys]
    )
    return candidates.filter((col(start) < col(at)) & (col(at) < col(end))).drop(
        "_cell", "_width"
    )
