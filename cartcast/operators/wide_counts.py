"""Aggregates with many columns, in parts of bounded size.

A row of windowed counts is many times wider than the actions it sums up, and few
pairs have many actions. Counting before the rows are dealt out would hold a wide row
for nearly every action of a file split in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_AT_ONCE = 200_000


def dealt(rows: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many parts as hold about ROWS_AT_ONCE each, so that
    grouping by ``keys`` needs no further exchange. ``n`` is their number, if known."""
    return rows.repartition((rows.count() if n is None else n) // ROWS_AT_ONCE + 1, *keys)


def left_join(rows: DataFrame, table: DataFrame, keys: list[str], n: int) -> DataFrame:
    """``rows``, ``n`` in number, joined with what ``table`` has for their ``keys``.

    Rows of zeros take very few bytes when stored, so their size would tell Spark to put
    too many of them into one task, or to broadcast a table that is large in memory. Many
    rows are therefore dealt by number, and their table with them."""
    if n <= ROWS_AT_ONCE:
        return rows.join(table, keys, "left")
    return dealt(rows, keys, n).join(table.hint("merge"), keys, "left")
