"""Mixes documents to target weights given on a tree of domains, languages and sources.

The token budget is handed down the tree.  A branch takes no more than its documents can give
in ``max_epochs`` passes; what it lacks goes to its siblings first, and only what a whole
branch can't take goes to the siblings of its parent.  Each source is then read as a stream of
epochs, each in a seeded random order of its own, up to its budget of tokens.

The driver handles one row per source.  Where a source's last epoch ends is found from a
histogram of the random order and the rows of a single bin, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcohort.llm.storage import stored
from pvcohort.sources.tables import read_table

MAX_EPOCHS = 4
#: Branches without a stated weight get their share of the tokens raised to this power.
SMOOTHING = 0.7
BIN_ROWS = 10_000
#: Up to so many leaves, their plan is sent to every task instead of shuffling documents to it.
BROADCAST_LEAVES = 100_000
SEED = 17

Path = tuple[str | None, ...]


def n_words(text: Column) -> Column:
    """Number of words of a text, the measure of tokens used here; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def text_domain(text: Column) -> Column:
    """Notes, articles and long reads, told apart by their number of words."""
    return F.when(n_words(text) < 100, "notes").when(n_words(text) < 1000, "articles").otherwise("long reads")


def fill(budget: float, weights: Mapping, capacity: Mapping) -> dict:
    """Share ``budget`` among branches by weight, none above its capacity."""
    given, open_ = dict.fromkeys(weights, 0.0), {b for b in weights if weights[b] > 0 and capacity[b] > 0}
    while open_ and budget > 1e-9:
        unit = budget / sum(weights[b] for b in open_)
        full = {b for b in open_ if capacity[b] <= unit * weights[b]}
        for b in full or open_:
            given[b] = float(capacity[b]) if full else unit * weights[b]
        if not full:
            break
        budget -= sum(given[b] for b in full)
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[Path, int], total: float, weights: Mapping[Path, float] | None = None,
                 max_epochs: int = MAX_EPOCHS) -> dict[Path, float]:
    """The token budget of each leaf, from the tokens of all leaves.

    ``weights`` may name any node by its path from the root; siblings are compared with each
    other, so unnamed ones should not stand beside named ones unless they are to share by size.
    """
    children: dict[Path, set[Path]] = {}
    size: dict[Path, int] = {}
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            size[leaf[:depth]] = size.get(leaf[:depth], 0) + n
            if depth:
                children.setdefault(leaf[:depth - 1], set()).add(leaf[:depth])
    share = {b: (weights or {}).get(b, (size[b] / max(size[node], 1)) ** SMOOTHING) for node in children for b in children[node]}
    # A branch can take what its children of positive weight can take together.
    capacity = {leaf: n * max_epochs for leaf, n in tokens.items()}
    for node in sorted(children, key=len, reverse=True):
        capacity[node] = sum(capacity[b] for b in children[node] if share[b] > 0)
    budgets: dict[Path, float] = {(): min(total, capacity.get((), 0))}
    for node in sorted(children, key=len):
        below = sorted(children[node], key=repr)
        budgets |= fill(budgets[node], {b: share[b] for b in below}, capacity)
    return {leaf: budgets.get(leaf, 0.0) for leaf in tokens}


def mix_sources(docs: DataFrame, levels: Sequence[Column], weights: Mapping[Path, float] | None = None,
                total: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with a column ``epoch`` counting from 0.

    ``levels`` name each row's domain, language and source (any number of levels); null is a
    branch of its own.  ``total`` is the token budget, by default all tokens there are.  A row
    taken in several epochs is returned once for each.  The row that crosses a source's budget
    is taken if at least half of it fits, and rows equal in key and text enter together.  Rows without words weigh
    nothing and are left out.  An existing column named ``epoch`` is replaced.
    """
    spark = docs.sparkSession
    names = [f"level{i}" for i in range(len(levels))]
    path = [c.cast("string").alias(n) for c, n in zip(levels, names)]
    mark = F.xxhash64(F.col(key), F.col(text))
    rows = stored(docs.select(*path, n_words(F.col(text)).alias("tokens"), mark.alias("mark")).where("tokens > 0"), "tokens")
    leaves = {tuple(r[n] for n in names): (r["tokens"], r["n"]) for r in
              rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()}
    sizes = {leaf: t for leaf, (t, _) in leaves.items()}
    budgets = leaf_budgets(sizes, sum(sizes.values()) if total is None else total, weights, max_epochs)
    plan = spark.createDataFrame([(*leaf, int(budgets[leaf] // t), float(budgets[leaf] % t), n // BIN_ROWS + 1)
                                  for leaf, (t, n) in leaves.items()],
                                 ", ".join(f"{n} string" for n in names) + ", full int, rest double, bins bigint")

    def planned(frame: DataFrame, leaf: DataFrame) -> DataFrame:
        leaf = F.broadcast(leaf) if len(leaves) <= BROADCAST_LEAVES else leaf
        same = [frame[n].eqNullSafe(leaf[n]) for n in names]
        joined = frame.join(leaf, same) if names else frame.crossJoin(leaf)
        return joined.drop(*[leaf[n] for n in names])

    # The order of the epoch that the budget ends in, as a number from 0 to 2**31 - 1 and a tie-break.
    order = F.xxhash64(F.lit(seed), F.col("full"), F.col("mark"))
    bin_ = F.floor(F.pmod(order, F.lit(1 << 31)) * F.col("bins") / (1 << 31))
    ranked = planned(rows, plan).select(*names, "tokens", "rest", F.pmod(order, F.lit(1 << 31)).alias("turn"), bin_.alias("bin"))
    before = Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last = (ranked.groupBy(*names, "bin", "rest").agg(F.sum("tokens").alias("tokens"))
            .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .where("before < rest AND before + tokens >= rest").select(*names, F.col("bin").alias("last"), "before"))
    turns = planned(ranked, last).where("bin = last").groupBy(*names, "turn", "before", "rest").agg(F.sum("tokens").alias("tokens"))
    sofar = Window.partitionBy(*names).orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    ends = (turns.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(sofar), F.lit(0)))
            .groupBy(*names).agg(F.coalesce(F.max(F.expr("CASE WHEN before + tokens / 2 <= rest THEN turn END")),
                                            F.min("turn") - 1).alias("end")).collect())
    end = {tuple(r[n] for n in names): r["end"] for r in ends}
    cuts = spark.createDataFrame([(*leaf, int(budgets[leaf] // t), end.get(leaf, -1)) for leaf, (t, _) in leaves.items()],
                                 ", ".join(f"{n} string" for n in names) + ", full int, end bigint")
    every = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "epoch"]).alias("row"), *path,
                        n_words(F.col(text)).alias("tokens"), mark.alias("mark")).where("tokens > 0")
    epochs = F.col("full") + (F.pmod(order, F.lit(1 << 31)) <= F.col("end")).cast("int")
    return (planned(every, cuts).withColumn("epochs", epochs).where("epochs > 0")
            .select("row", F.explode(F.expr("sequence(0, epochs - 1)")).alias("epoch")).select("row.*", "epoch"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed by domain, language and source with the standard settings."""
    return mix_sources(docs, [text_domain(F.col("text")), F.col("lang"), F.col("source")])


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a balanced training mixture takes, once for each epoch."""
    docs = read_table(spark, folder, "documents")
    return mixed_documents(docs).select("doc_id", "lang", "source", text_domain(F.col("text")).alias("domain"),
                                        n_words(F.col("text")).alias("n_tokens"), "epoch")
