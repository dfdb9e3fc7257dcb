"""Trie of the beginnings that conversations share.

A node stands for a sequence of first turns and has the conversations that begin with it as
members.  Turns become short ids in positional columns, and one ROLLUP over these columns counts
the members of all beginnings at once.  A block of columns holds a fixed number of turns: longer
conversations go on in further blocks, which are grouped by the node that the block before ended at.

Sums over subtrees need no walk down the tree.  Each node belongs to its smallest member, whose
nodes are the lower end of its own path.  So a subtree's total is that of its members (a second
ROLLUP) less what its first member has above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcohort.llm.running import SPAN, numbered, total_before
from pvcohort.llm.storage import stored

#: Turns in one block of positional columns.
BLOCK = 8
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
#: Fewer nodes than this can each have more than one in so many of all nodes as children.
BUSY_PARENTS = 10_000
LIST_BITS = 12


def turn_id(role: Column, text: Column) -> Column:
    """12 bytes of a digest of role and text, then the text's length in 4 bytes."""
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    return F.unhex(F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def _text_length(turn: Column) -> Column:
    return F.conv(F.hex(F.substring(turn, 13, 4)), 16, 10).cast("bigint")


def _place_key(place: Column, turn: Column) -> list[Column]:
    """Two numbers for a turn at a place.  A beginning's key is the exclusive or over its turns, 0 for none."""
    return [F.when(turn.isNull(), F.lit(0)).otherwise(x) for x in (F.xxhash64(place, turn), F.xxhash64(turn, place))]


def _beginnings(blocks: DataFrame, *totals: str) -> DataFrame:
    """One row per node: the turns of its last block, its depth, conv_id (smallest member) and ``totals``."""
    columns = ", ".join(TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, key1, key2, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, min(conv_id) AS conv_id, {', '.join(totals)} "
        f"FROM {{blocks}} GROUP BY block, key1, key2, ROLLUP({columns})", blocks=blocks)
    last = F.coalesce(*[F.when(F.col("level") == i, F.col(t)) for i, t in enumerate(TURNS, 1)])
    # A block's own beginning is the node that the block before ended at; only the first block adds one, the root.
    return (rolled.withColumn("last", last).where(F.col("last").isNotNull() | ((F.col("level") == 0) & (F.col("block") == 0)))
            .withColumn("depth", F.col("block") * BLOCK + F.col("level")))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of each key, which come in order, joined by commas."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        keys1, keys2, digests = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys1, pa.int64()), pa.array(keys2, pa.int64()), pa.array(digests, pa.string())],
                                          ["key1", "key2", "ends_sha256"])
    key, digest = None, None
    for b in batches:
        done = []
        for key1, key2, ids in zip(*[c.to_pylist() for c in b.columns]):
            if (key1, key2) == key:
                digest.update(b"," + ids.encode())
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (key1, key2), hashlib.sha256(ids.encode())
        yield batch(done)
    if key:
        yield batch([(*key, digest.hexdigest())])


def _ends(conversations: DataFrame) -> DataFrame:
    """For each node that conversations end at, the SHA-256 of their ids.

    Ids are joined in short lists on all tasks.  Only the digest, which has to take them in order, is
    computed in one task for each node; it reads the lists one by one.
    """
    lists = (conversations.groupBy("key1", "key2", F.shiftright("conv_id", LIST_BITS).alias("part"))
             .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")))
    lists = lists.select("key1", "key2", "part", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids"))
    return (lists.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "part").select("key1", "key2", "ids")
            .mapInArrow(_list_digests, "key1 bigint, key2 bigint, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row per node.

    Turns are taken in the order of ``turn``, null first; turns that tie are ordered by a digest of role
    and text.  A null role or text is empty, and turns without a conv_id belong to no conversation.
    ``conversations`` may name further conv_ids, which have no turns.  Without any conversation there
    is no node; otherwise the root, at depth 0, has all conversations as members.

    Columns: ``conv_id`` (smallest member) and ``depth``, which identify a node, ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, the node included), ``saved_tokens`` (over the subtree, the bytes of each node's last text
    for each member but one, which is what storing the beginning once saves) and ``ends_sha256`` (of the
    comma-joined ascending conv_ids that end here).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    short = stored(turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", turn_id(role, text).alias("id")),
                   "turn_ids")
    key1, key2 = _place_key(F.col("place"), F.col("id"))
    placed = numbered(short, "conv_id", ["turn", "id"]).withColumn("key1", key1).withColumn("key2", key2)
    at = F.pmod(F.col("place") - 1, F.lit(BLOCK)) + 1
    blocks = placed.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.bit_xor("key1").alias("key1"), F.bit_xor("key2").alias("key2"),
        *[F.max(F.when(at == i, F.col("id"))).alias(t) for i, t in enumerate(TURNS, 1)])
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().distinct().join(short, "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("block", "key1", "key2")],
                                                  *[F.lit(None).cast("binary").alias(t) for t in TURNS]))
    blocks = stored(blocks, "turn_blocks")
    # From here on, a block's key is that of the node it goes on from.
    after = total_before(blocks, "conv_id", "block", ["key1", "key2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    after = stored(after.drop("key1", "key2").withColumnsRenamed({"before_key1": "key1", "before_key2": "key2"}), "keyed_blocks")

    nodes = _beginnings(after, "count(*) AS n_convs")
    own = [F.col("key1"), F.col("key2")]
    for i, t in enumerate(TURNS, 1):
        own = [a.bitwiseXOR(b) for a, b in zip(own, _place_key(F.col("block") * BLOCK + i, F.col(t)))]
    parent = [a.bitwiseXOR(b) for a, b in zip(own, _place_key(F.col("depth"), F.col("last")))]
    nodes = stored(nodes.select(
        "conv_id", "depth", "n_convs", F.coalesce((F.col("n_convs") - 1) * _text_length(F.col("last")), F.lit(0)).alias("saved"),
        *[k.alias(f"key{i}") for i, k in enumerate(own, 1)], *[k.alias(f"parent{i}") for i, k in enumerate(parent, 1)]), "trie_nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(nodes.join(children, ["key1", "key2"], "left").fillna(0, ["n_children"]), "trie_children")

    # Each node's parent.  Nodes with very many children are few, so they are sent to all tasks.
    parents = nodes.where("n_children > 0").select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
                                                   F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.col("n_children") * BUSY_PARENTS > nodes.count()
    inner = nodes.where("depth > 0")
    found = inner.join(F.broadcast(parents.where(busy).drop("n_children")), ["parent1", "parent2"], "left")
    others = found.where(F.col("parent_conv_id").isNull()).drop("parent_conv_id").join(parents.where(~busy).drop("n_children"), ["parent1", "parent2"])
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    linked = found.where(F.col("parent_conv_id").isNotNull()).unionByName(others).unionByName(root)

    # What each conversation's own nodes hold, next to every block of that conversation.
    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"),
                                          F.max("depth").alias("length"))
    owners = owners.select("conv_id", "saved", "leaf", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("length") / (BLOCK * SPAN)))).alias("span"))
    held = after.withColumn("span", F.floor(F.col("block") / SPAN)).join(owners, ["conv_id", "span"], "left")
    below = _beginnings(held, "coalesce(sum(saved), 0) AS all_saved", "coalesce(sum(leaf), 0) AS n_leaves").select("conv_id", "depth", "all_saved", "n_leaves")

    lasts = blocks.groupBy("conv_id").agg(F.bit_xor("key1").alias("key1"), F.bit_xor("key2").alias("key2"))
    above = total_before(nodes.select("conv_id", "depth", "saved"), "conv_id", "depth", ["saved"]).drop("saved")
    return (linked.join(below, ["conv_id", "depth"]).join(above, ["conv_id", "depth"]).join(_ends(lasts), ["key1", "key2"], "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_saved") - F.col("before_saved")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
