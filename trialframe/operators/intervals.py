"""Operators for overlapping, nested and duplicate date intervals. Both endpoints are inclusive.

Each operator pre-aggregates the intervals to a size bounded by the date range, so window
partitions stay small regardless of the number of records per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    greatest,
    inline,
    instr,
    lead,
    least,
    length,
    lit,
    reverse,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from trialframe.functions.basics import ColumnOrName, column, make_struct
from trialframe.operators.skew import salted_join

# A page is a bucket of 64 consecutive days, so its days fit in a bitmask stored as one long.
_PAGE_BITS = 6
_MAX_BIT_INDEX = 63


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent intervals into maximal runs of consecutive days.

    Returns the keys, ``run_no`` (1-based, by date), ``start_date`` and ``end_date``.
    ``aggregations`` maps additional columns to ``F.sum``, ``F.min`` or ``F.max``, applied per run.
    """
    agg_exprs = [F.max("end_date").alias("end_date")]
    agg_exprs += [
        agg_fn(name).alias(name) for name, agg_fn in (aggregations or {}).items()
    ]
    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = datediff("start_date", prev_max_end) <= 1
    return (
        intervals.groupBy(*keys, "start_date")
        .agg(*agg_exprs)
        .withColumn("_opens_run", when(is_contiguous, 0).otherwise(1))
        .withColumn("run_no", F.sum("_opens_run").over(window).cast("int"))
        .groupBy(*keys, "run_no")
        .agg(F.min("start_date").alias("start_date"), *agg_exprs)
    )


def find_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's intervals, numbered by ``gap_no``."""
    next_start = lead("start_date").over(Window.partitionBy(*keys).orderBy("run_no"))
    return (
        merge_intervals(intervals, keys)
        .select(
            *keys,
            col("run_no").alias("gap_no"),
            date_add("end_date", 1).alias("gap_start"),
            date_sub(next_start, 1).alias("gap_end"),
        )
        .where(col("gap_end").isNotNull())
    )


def resolve_overlaps(
    intervals: DataFrame, keys: Sequence[str], priority: Column
) -> DataFrame:
    """Assign each covered day to the interval with the highest ``priority``.

    Returns the keys, a calendar ``page``, ``winner`` (the interval's priority, typically a struct
    that also carries values) and ``days``, a bitmask of the page's days assigned to it. Consecutive
    pages where none of a key's intervals starts or ends are identical, so they are run-length
    encoded: each row represents ``n_pages`` pages, and an interval of any length needs few rows.
    """
    start_page = date_to_page("start_date")
    end_page = date_to_page("end_date")
    boundaries = intervals.select(
        *keys, explode(array(start_page, start_page + 1, end_page, end_page + 1))
    )
    return _resolve_overlaps_on_pages(
        intervals, keys, priority, boundaries.toDF(*keys, "page")
    )


def join_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    priority: Column,
) -> DataFrame:
    """Add ``winner``, the highest ``priority`` among the intervals containing a row's ``date_col``.

    Overlaps are resolved before the join, and only for pages that contain a point. Each point is
    then checked against at most 64 entries, regardless of how many intervals its key has.
    """
    paged_points = points.withColumn("page", date_to_page(date_col))
    page_winners = (
        _resolve_overlaps_on_pages(intervals, keys, priority, paged_points)
        .groupBy(*keys, "page")
        .agg(collect_list(struct("days", "winner")).alias("_winners"))
    )
    matches = F.filter(
        "_winners", lambda entry: bitmask_contains_date(entry.days, date_col)
    )
    joined_df = salted_join(paged_points, page_winners, [*keys, "page"])
    return joined_df.select(
        *map(column, points.columns), get(matches, 0).winner.alias("winner")
    )


def _resolve_overlaps_on_pages(
    intervals: DataFrame, keys: Sequence[str], priority: Column, target_pages: DataFrame
) -> DataFrame:
    """Resolve overlaps on each key's ``target_pages``; ``n_pages`` is the distance to the next one.

    A key has at most 2,080 distinct spans per page before the window and 64 rows per page after it.
    """
    pages = col("_pages")
    pages_with_distance = transform(
        pages, lambda page, i: make_struct(page=page, n_pages=get(pages, i + 1) - page)
    )
    pages_by_key = (
        target_pages.groupBy(*keys)
        .agg(sort_array(collect_set("page")).alias("_pages"))
        .select(*keys, pages_with_distance.alias("_pages"))
    )
    covered_pages = F.filter(
        pages,
        lambda p: p.page.between(date_to_page("start_date"), date_to_page("end_date")),
    )
    candidates = intervals.select(
        *keys, "start_date", "end_date", priority.alias("winner")
    )

    page_start = shiftleft("page", _PAGE_BITS)
    first_bit = greatest(unix_date("start_date") - page_start, lit(0))
    last_bit = least(unix_date("end_date") - page_start, lit(_MAX_BIT_INDEX))
    full_mask = lit(-1).cast("long")
    span_mask = call_function("shiftleft", full_mask, first_bit).bitwiseAND(
        call_function("shiftrightunsigned", full_mask, _MAX_BIT_INDEX - last_bit)
    )
    higher_priority_window = (
        Window.partitionBy(*keys, "page")
        .orderBy(desc("winner"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unassigned_mask = bitwise_not(
        coalesce(bit_or("span").over(higher_priority_window), lit(0))
    )
    return (
        salted_join(candidates, pages_by_key, keys, "inner")
        .select(*candidates.columns, inline(covered_pages))
        .groupBy(*keys, "page", "n_pages", span_mask.alias("span"))
        .agg(F.max("winner").alias("winner"))
        .select(
            *keys,
            "page",
            "n_pages",
            "winner",
            col("span").bitwiseAND(unassigned_mask).alias("days"),
        )
        .where(col("days") != 0)
    )


def date_to_page(date: ColumnOrName) -> Column:
    """Return the index of the 64-day calendar page that contains ``date``."""
    return shiftright(unix_date(column(date)), _PAGE_BITS)


def bitmask_contains_date(bitmask: ColumnOrName, date: ColumnOrName) -> Column:
    """Return whether ``date`` is set in ``bitmask``, which must belong to that date's page."""
    return (
        bit_get(column(bitmask), unix_date(column(date)).bitwiseAND(_MAX_BIT_INDEX))
        == 1
    )


def first_date_in_bitmask(page: ColumnOrName, bitmask: ColumnOrName) -> Column:
    """Return the earliest date in a page's bitmask, which must be non-zero."""
    lowest_bit = instr(reverse(F.bin(column(bitmask))), "1") - 1
    return date_from_unix_date(shiftleft(column(page), _PAGE_BITS) + lowest_bit)


def last_date_in_bitmask(page: ColumnOrName, bitmask: ColumnOrName) -> Column:
    """Return the latest date in a page's bitmask, which must be non-zero."""
    highest_bit = length(F.bin(column(bitmask))) - 1
    return date_from_unix_date(shiftleft(column(page), _PAGE_BITS) + highest_bit)
