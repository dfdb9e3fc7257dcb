"""Places and running totals inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvcohort.llm.storage import stored

#: Rows of one group that meet in one window; only a total of each such span goes further.
SPAN = 1 << 10


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str = "place") -> DataFrame:
    """Adds ``name``: the rows of each group numbered from 1 in the order of the columns ``order``, nulls first.

    All rows are sorted into ranges over the tasks.  A row's number is its number within its range plus
    the group's rows in earlier ranges, so one group may span many tasks.  ``group`` must not be null.
    Columns in ``order`` should be short, as a sample of them sets the ranges.  Rows that tie keep the
    order they are stored in.
    """
    keys = [group, *order, "_row"]
    ranges = stored(rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    before = (ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n")))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order, "_row"))
    return (ranges.withColumn("_within", within).join(before, [group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_within")).select(*rows.columns, name))


def total_before(rows: DataFrame, group: str, place: str, columns: Sequence[str],
                 total: Callable[[str], Column] = F.sum,
                 join: Callable[[Column, Column], Column] = lambda a, b: a + b) -> DataFrame:
    """Adds ``before_<column>`` for each of ``columns``: its total over the group's smaller places (0 if none).

    ``place`` holds whole numbers from 0 that differ within a group.  Totals of spans of places are
    run up first, so no window has more than one row for each place of a span or each span of a group.
    """
    def earlier(by: Sequence[str], order: str, column: str) -> Column:
        frame = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(total(column).over(frame), F.lit(0))

    cut = rows.withColumn("_span", F.floor(F.col(place) / SPAN))
    spans = cut.groupBy(group, "_span").agg(*[total(c).alias(c) for c in columns])
    spans = spans.select(group, "_span", *[earlier([group], "_span", c).alias(f"_span_{c}") for c in columns])
    inside = cut.select("*", *[earlier([group, "_span"], place, c).alias(f"_inside_{c}") for c in columns])
    return inside.join(spans, [group, "_span"]).select(
        *rows.columns, *[join(F.col(f"_span_{c}"), F.col(f"_inside_{c}")).alias(f"before_{c}") for c in columns])
