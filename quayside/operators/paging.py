"""Pagination operators. ``order_by`` must end in a unique column so that pages never overlap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from quayside.functions.text import column
from quayside.operators.skew import with_row_index
from quayside.sources.scratch import Materialiser, materialise

# Maximum offset + size served by a top-N query, which sends that many rows through a single task.
TOP_N_ROWS = 100_000

_PLACE = "_place"


def paginate(
    df: DataFrame, order_by: Sequence[str], size: int, keep: Materialiser = materialise
) -> DataFrame:
    """Add the page number (``batch_seq``) and the row number within the page (``row_no``), both 1-based."""
    page_no = expr(f"{_PLACE} div {size:d}") + 1
    row_no = (col(_PLACE) % size + 1).cast("int")
    indexed_df = with_row_index(df, [column(name) for name in order_by], _PLACE, keep)
    return indexed_df.withColumns({"batch_seq": page_no, "row_no": row_no}).drop(_PLACE)


def get_offset_page(
    df: DataFrame, order_by: Sequence[str], offset: int, size: int
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``size``, sorted nulls last, with a 1-based ``row_no``."""
    sort_cols = [column(name).asc_nulls_last() for name in order_by]
    if offset + size <= TOP_N_ROWS:
        page_df = df.orderBy(*sort_cols).offset(offset).limit(size)
        return page_df.withColumn(
            "row_no", row_number().over(Window.orderBy(*sort_cols))
        )
    page_df = with_row_index(df, sort_cols, _PLACE).filter(
        col(_PLACE).between(offset, offset + size - 1)
    )
    return page_df.withColumn("row_no", (col(_PLACE) - offset + 1).cast("int")).drop(
        _PLACE
    )


def get_keyset_page(
    df: DataFrame, position: Mapping[str, Column], size: int
) -> DataFrame:
    """Return the ``size`` rows strictly after ``position``, a cursor with the last value of each sort column.

    Rows with a null in any sort column are excluded. The predicate is expanded column by column
    so that it can be pushed down to the scan.
    """
    is_after_cursor = lit(False)
    for name, value in reversed(list(position.items())):
        is_after_cursor = (column(name) > value) | (
            (column(name) == value) & is_after_cursor
        )
        df = df.filter(column(name).isNotNull())
    return get_offset_page(df.filter(is_after_cursor), list(position), 0, size)
