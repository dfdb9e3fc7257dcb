"""The first rows of each group, by a selection that every task can do for itself and that merges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def first_rows(df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows of each ``by`` group (of all rows without ``by``) in ascending ``order_by`` order, nulls first.

    Each task keeps at most ``n`` rows of a group while its rows stream past, then the tasks' rows are
    dealt by group and selected again in the same way.  So no task sorts or holds more than ``n``
    rows of a group and one batch, however large the group is.  Of rows that tie on ``order_by``
    any may be taken, so list as many columns as make the choice unique.
    """
    by, order_by = list(by), list(order_by)

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            rows = rows.sort_values(order_by, na_position="first", kind="stable")
            kept = rows.groupby(by, dropna=False, sort=False).head(n) if by else rows.head(n)
        if kept is not None:
            yield kept

    found = df.mapInPandas(select, df.schema)
    return (found.repartition(*by) if by else found.repartition(1)).mapInPandas(select, df.schema)
