"""Aggregate child rows into one JSON array per parent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructField

from quayside.functions.json_text import json_text
from quayside.operators.skew import profile_keys

_TEXT = "_text"


def aggregate_as_json(
    children: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Return one row per parent key, with its children as a JSON array sorted by their columns.

    Hot keys too large for one task are range-partitioned evenly, and each partition serialises its own
    part of the array. Only the finished JSON fragments are then combined in a single task.
    """
    fields = [field for field in children.columns if field not in keys]
    element_json = json_text(
        struct(*fields), StructField(output_column, children.select(fields).schema)
    )
    is_hot_key = profile_keys(keys, children).hot
    # Map-side aggregation does not shrink collected lists, so shuffle the rows before collecting them.
    regular_rows = (
        children if is_hot_key is None else children.filter(~is_hot_key)
    ).repartition(*keys)
    aggregated = _concat_ordered(
        regular_rows.withColumn(_TEXT, element_json), keys, fields
    )
    if is_hot_key is not None:
        # Salt with the input partition ID so that duplicate child rows are also spread across partitions.
        hot_rows = children.filter(is_hot_key).withColumn(
            "_origin", spark_partition_id()
        )
        partitioned = hot_rows.repartitionByRange(*keys, *fields, "_origin").withColumn(
            "_slice", spark_partition_id()
        )
        fragments = _concat_ordered(
            partitioned.withColumn(_TEXT, element_json), [*keys, "_slice"], fields
        )
        aggregated = aggregated.unionByName(
            _concat_ordered(fragments, keys, ["_slice"])
        )
    return aggregated.select(
        *keys, concat(lit("["), _TEXT, lit("]")).alias(output_column)
    )


def _concat_ordered(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Concatenate each group's strings with commas, sorted by ``order_by``."""
    sorted_strings = sort_array(collect_list(struct(*order_by, _TEXT)))[_TEXT]
    return df.groupBy(*keys).agg(array_join(sorted_strings, ",").alias(_TEXT))
