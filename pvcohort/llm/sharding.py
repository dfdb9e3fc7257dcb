"""Shards of near equal size from sampled splitters.

Rows are ordered by a hash of their text, so equal texts are neighbours.  A sample weighted by
size gives the quantiles that cut this order into many more ranges than shards; a text so
frequent that it fills ranges of its own gets exactly one.  Exact range sizes then decide which
shard takes which range, the largest first.  Only a range larger than a whole shard is
subdivided, by document key; so equal texts stay in one shard wherever that is possible.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcohort.llm.storage import stored
from pvcohort.sources.tables import read_table

SHARDS = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
#: More rows than this in a range on average ask for more ranges.
RANGE_ROWS = 1_000_000


@dataclass
class ShardPlan:
    """Ranges of text hashes, their subdivisions (units) and the place of each unit."""
    splitters: np.ndarray
    parts: np.ndarray  # units of each range
    shard: np.ndarray | None = None  # of each unit
    offset: np.ndarray | None = None  # first slot of each unit

    def unit(self, text_hash: Column, key_hash: Column) -> Column:
        splitters, parts = self.splitters, self.parts
        first = np.concatenate([[0], np.cumsum(parts)])

        @F.pandas_udf("bigint")
        def unit(t: pd.Series, k: pd.Series) -> pd.Series:
            at = np.searchsorted(splitters, t.to_numpy(np.int64), "right")
            return pd.Series(first[at] + k.to_numpy(np.int64) % parts[at])

        return unit(text_hash, key_hash)


def _hashes(key: str, text: str) -> tuple[Column, Column]:
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.xxhash64(F.col(key))


def plan_shards(rows: DataFrame, shards: int = SHARDS) -> ShardPlan:
    """A plan for ``rows`` of text_hash, key_hash and size, all bigint."""
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = shards * RANGES_PER_SHARD + n // RANGE_ROWS
    # A row is drawn once for each multiple of ``step`` that its size spans, rounded at random.
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1)
    chance = F.pmod(F.xxhash64("text_hash", "key_hash"), F.lit(1 << 20)) / (1 << 20)
    drawn = (rows.select("text_hash", F.floor(F.col("size") / step + chance).alias("times")).where("times > 0")
             .groupBy("text_hash").agg(F.sum("times").alias("times")).toPandas().sort_values("text_hash"))
    sample = np.repeat(drawn["text_hash"].to_numpy(np.int64), drawn["times"].to_numpy(np.int64))
    frequent = drawn["text_hash"].to_numpy(np.int64)[drawn["times"].to_numpy() >= SAMPLES_PER_RANGE]
    plan = ShardPlan(np.unique(np.concatenate([sample[::SAMPLES_PER_RANGE], frequent, frequent + 1])), None)
    plan.parts = np.ones(len(plan.splitters) + 1, np.int64)
    sizes, _ = _measure(rows, plan)
    share = max(total / shards, 1)
    plan.parts = np.where(sizes > share, np.ceil(4 * sizes / share), 1).astype(np.int64)
    sizes, counts = _measure(rows, plan)
    plan.shard, plan.offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    load, filled = [(0, s) for s in range(shards)], [0] * shards
    for u in np.argsort(-sizes, kind="stable").tolist():
        size, s = heapq.heappop(load)
        plan.shard[u], plan.offset[u] = s, filled[s]
        filled[s] += int(counts[u])
        heapq.heappush(load, (size + int(sizes[u]), s))
    return plan


def _measure(rows: DataFrame, plan: ShardPlan) -> tuple[np.ndarray, np.ndarray]:
    """Total size and number of rows of each unit."""
    sizes, counts = np.zeros(int(plan.parts.sum()), np.int64), np.zeros(int(plan.parts.sum()), np.int64)
    found = (rows.select(plan.unit(F.col("text_hash"), F.col("key_hash")).alias("unit"), "size")
             .groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas())
    at = found["unit"].to_numpy(np.int64)
    sizes[at], counts[at] = found["size"], found["n"]
    return sizes, counts


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """``key``, size, text_crc32, shard and slot of every row of ``docs``.

    A row's size is the UTF-8 length of its text plus 1; a null text counts as empty.  Slots
    number the rows of a shard from 0 without gaps.  Null and repeated keys are ordinary rows.
    Other columns are ignored.
    """
    text_hash, key_hash = _hashes(key, text)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(docs.select(F.col(key).alias("key"), (F.octet_length(content) + 1).cast("bigint").alias("size"),
                              F.crc32(content.cast("binary")).alias("text_crc32"),
                              text_hash.alias("text_hash"), key_hash.alias("key_hash")), "sizes")
    plan = plan_shards(rows, shards)
    shard, offset = plan.shard, plan.offset

    @F.pandas_udf("shard int, offset bigint")
    def place(unit: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard[unit].astype(np.int32), "offset": offset[unit]})

    order = Window.partitionBy("unit").orderBy("text_hash", "key_hash")
    return (rows.withColumn("unit", plan.unit(F.col("text_hash"), F.col("key_hash")))
            .withColumn("row", F.row_number().over(order)).withColumn("at", place("unit"))
            .select(F.col("key").alias(key), "size", "text_crc32", "at.shard",
                    (F.col("at.offset") + F.col("row") - 1).alias("slot")))


def write_shards(docs: DataFrame, plan: ShardPlan, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the rows of ``docs`` below ``folder``, one subfolder ``shard=N`` for each shard of the plan."""
    shard = plan.shard

    @F.pandas_udf("int")
    def of(unit: pd.Series) -> pd.Series:
        return pd.Series(shard[unit].astype(np.int32))

    (docs.drop("shard").withColumn("shard", of(plan.unit(*_hashes(key, text))))
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, for shards of near equal bytes."""
    return (shard_documents(read_table(spark, folder, "documents"))
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
