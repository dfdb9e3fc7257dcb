"""Descriptive aggregations, rankings and two-way tables.

Each operator is one keyed aggregation (map-side partial aggregation, one shuffle of the
partial results) followed, where needed, by work on the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(spark: SparkSession, named_frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per column of each table: name, 1-based position, type and table row count.

    Each table contributes one count aggregate; its schema rides along as a literal array
    that ``inline`` expands next to the count, so the only work that grows with the data
    is the count itself.
    """
    parts = []
    for name, df in named_frames:
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.inline(cols), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_summary(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Overall min, mean and max of each column ignoring NULL; ``cols`` maps column to prefix-free label."""
    aggs = []
    for c, label in cols.items():
        aggs += [F.min(c).cast("double").alias(f"min_{label}"),
                 F.avg(c).alias(f"mean_{label}"),
                 F.max(c).cast("double").alias(f"max_{label}")]
    return df.agg(*aggs)


def value_counts(df: DataFrame, col: str, name: str = "n", dropna: bool = False) -> DataFrame:
    """Frequency of each value; NULL is a value of its own unless ``dropna``."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, col: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` most frequent values: count desc, then value asc with NULL last.

    Spark plans the ordered limit as a per-partition top-k followed by a merge of ``k``
    rows per partition, so nothing but the counts is sorted globally.
    """
    return top_k_of_counts(value_counts(df, col, name), col, k, name)


def top_k_of_counts(counts: DataFrame, col: str, k: int, name: str = "n") -> DataFrame:
    """``top_k`` over a frame that already holds one count ``name`` per value of ``col``."""
    ordered = counts.orderBy(F.desc(name), F.asc_nulls_last(col)).limit(k)
    w = Window.orderBy(F.desc(name), F.asc_nulls_last(col))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), col, name)


def top_k_per_group(df: DataFrame, by: str, col: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``col`` within each ``by`` group."""
    counts = df.groupBy(by, col).agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy(by).orderBy(F.desc(name), F.asc_nulls_last(col))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(by, "rank", col, name))


def event_rates(df: DataFrame, by: str, flags: Mapping[str, str], count_name: str = "cases") -> DataFrame:
    """Per group: row count and the mean of each 0/1 flag (``flags`` maps flag to output)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.avg(flag).alias(out) for flag, out in flags.items()],
    )


def event_rate(df: DataFrame, by: str, flag: str) -> DataFrame:
    """Per group: cases, events (sum of the flag) and their quotient."""
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("total_cases"), F.sum(flag).cast("bigint").alias("nausea_cases"))
            .withColumn("nausea_rate", F.try_divide(F.col("nausea_cases").cast("double"), F.col("total_cases"))))


def success_failure_counts(df: DataFrame, by: str, flag: str) -> DataFrame:
    """Trials, successes (flag = 1) and failures; a NULL flag is a failed trial."""
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("trials"), F.count_if(F.col(flag) == 1).alias("successes"))
            .withColumn("failures", F.col("trials") - F.col("successes")))


def missingness(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: total rows, rows with a value, rows without and the missing percent."""
    return (df.groupBy(by)
            .agg(F.count(F.lit(1)).alias("total"), F.count(col).alias("present"))
            .withColumn("missing", F.col("total") - F.col("present"))
            .withColumn("missing_pct", F.lit(100.0) * F.col("missing") / F.col("total")))


def cell_means(df: DataFrame, factors: Sequence[str], col: str, name: str) -> DataFrame:
    """Mean of ``col`` per factor cell present."""
    return df.groupBy(*factors).agg(F.avg(col).alias(name))


def pivot_means(df: DataFrame, index: str, columns: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Cell means with one column per given level; an empty cell is NULL."""
    return df.groupBy(index).pivot(columns, list(levels)).agg(F.avg(col))


def contingency_table(df: DataFrame, row: str, col: str, levels: Mapping[object, str]) -> DataFrame:
    """Counts of ``row`` by the given ``col`` levels (level -> output column), zero cells kept."""
    return df.groupBy(row).agg(
        *[F.count_if(F.col(col) == lvl).alias(name) for lvl, name in levels.items()])


def factor_levels(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Sorted distinct non-NULL levels of each factor with their 1-based position."""
    parts = []
    for f in factors:
        lv = df.where(F.col(f).isNotNull()).select(F.col(f).cast("string").alias("level")).distinct()
        w = Window.orderBy(F.col("level").cast("binary"))
        parts.append(lv.select(F.lit(f).alias("factor"),
                               F.row_number().over(w).cast("int").alias("position"), "level"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reindex_levels(spark: SparkSession, df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Rows of ``df`` (one per level) put in the given order; an absent level gets NULLs.

    The level list is a parameter of a handful of entries, so it is joined as a broadcast
    table of known size.
    """
    lv = spark.createDataFrame([(i + 1, v) for i, v in enumerate(levels)],
                               T.StructType([T.StructField("position", T.IntegerType()),
                                             T.StructField(col, T.StringType())]))
    return F.broadcast(lv).join(df, col, "left").orderBy("position")


def mosaic_cells(df: DataFrame, row: str, col: str, col_levels: Iterable[int]) -> DataFrame:
    """Tile sizes of a ``row`` by ``col`` mosaic: width is the row's share of all rows,
    height the cell's share within the row.  Every given ``col`` level gets a tile."""
    levels = list(col_levels)
    per_row = df.groupBy(row).agg(
        F.count(F.lit(1)).alias("row_n"),
        *[F.count_if(F.col(col) == lvl).alias(f"n_{i}") for i, lvl in enumerate(levels)])
    total = F.sum("row_n").over(Window.partitionBy())
    cells = F.explode(F.array(*[F.struct(F.lit(lvl).alias(col), F.col(f"n_{i}").alias("n"))
                                for i, lvl in enumerate(levels)]))
    return (per_row.withColumn("total", total)
            .select(row, "row_n", "total", cells.alias("cell"))
            .select(row, F.col(f"cell.{col}").alias(col), F.col("cell.n").alias("n"),
                    (F.col("row_n") / F.col("total")).alias("width"),
                    (F.col("cell.n") / F.col("row_n")).alias("height")))


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in an explicit order."""
    return df.orderBy(*order_by).limit(n)
