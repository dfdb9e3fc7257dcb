"""Order min-hash fingerprints of documents, sensitive to edit distance.

A text is cut into words, and words longer than a piece into overlapping pieces that begin at
every character, so that an edit only changes the pieces around it, also in text without spaces.
Every run of PIECES of them is numbered by how often it has occurred before.  A hash deals the numbered runs into BINS; each bin keeps its two smallest,
puts them back into their text order and hashes the pair.  Moving text around therefore changes
a fingerprint, not only replacing it.

All of it is DataFrame expressions on one row; documents are never exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pvcohort.sources.tables import read_table

PIECES = 3
#: The eight characters from each place in a word on, or a whole shorter word.
PIECE = r"(?=(\S{8}|(?<!\S)\S{1,7}+))\S"
BIN_BITS = 6
#: Bits for a run's place in its text; places of texts with more runs than that start over.
PLACE_BITS = 24


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: one integer for each filled bin, with the bin in its upper half.

    A null text and one without anything but white space have an empty fingerprint.
    """
    piece, run, again, numbered, low = (f"{name}_{s}" for s in ("piece", "run", "again", "numbered", "low"))
    p, s, t, q = F.col(piece), F.col(run), F.col(numbered), F.col(low)

    def placed(hash_: Column, at: Column) -> Column:
        """A run as one sortable number: the upper bits of its hash, then its place in the text."""
        return hash_.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(at.cast("bigint").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    def same(x: Column, y: Column) -> Column:
        return F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS)

    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - BIN_BITS)

    def number(start: Column, end: Column) -> Column:
        """Runs that occur again get a hash of their own for each further time."""
        return F.transform(F.sequence(start, end - 1), lambda j: placed(
            F.xxhash64(F.shiftright(F.get(F.col(again), j), PLACE_BITS), j - start), place(F.get(F.col(again), j))))

    starts = F.filter(F.sequence(F.lit(0), F.size(again) - 1),
                      lambda j: (j == 0) | ~same(F.get(F.col(again), j), F.get(F.col(again), j - 1)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(again)), F.array(F.size(again)))

    runs = p  # of PIECES pieces; those at the end of the text are shorter
    for k in range(1, PIECES):
        runs = F.zip_with(runs, F.slice(p, F.lit(k + 1), F.size(p)), lambda x, y: F.xxhash64(x, y))

    def pair(x: Column, j: Column) -> Column:
        mate = F.get(q, j + 1)
        both = F.when(mate.isNull() | (bin_of(mate) != bin_of(x)), F.xxhash64(F.shiftright(x, PLACE_BITS))).when(
            place(mate) > place(x), F.xxhash64(F.shiftright(x, PLACE_BITS), F.shiftright(mate, PLACE_BITS))).otherwise(
            F.xxhash64(F.shiftright(mate, PLACE_BITS), F.shiftright(x, PLACE_BITS)))
        return (bin_of(x) * 65536 + F.pmod(both, F.lit(65536))).cast("int")

    return (rows.withColumn(piece, F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)))
            .withColumn(piece, F.transform(p, lambda x: F.xxhash64(x)))
            .withColumn(run, F.sort_array(F.transform(runs, placed)))
            .withColumn(again, F.filter(s, lambda x, j: (j > 0) & same(x, F.get(s, j - 1))))
            .withColumn(numbered, F.when(F.size(again) == 0, s).otherwise(F.sort_array(F.concat(
                F.filter(s, lambda x, j: (j == 0) | ~same(x, F.get(s, j - 1))),
                F.flatten(F.zip_with(starts, ends, number))))))
            .withColumn(low, F.filter(t, lambda x, j: (j < 2) | (bin_of(F.get(t, j - 2)) != bin_of(x))))
            .withColumn(name, F.coalesce(F.filter(F.transform(
                q, lambda x, j: F.when((j == 0) | (bin_of(F.get(q, j - 1)) != bin_of(x)), pair(x, j))),
                lambda v: v.isNotNull()), F.array().cast("array<int>")))
            .drop(piece, run, again, numbered, low))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common text from 0 to 1; two empty fingerprints are alike.

    Two pieces have to agree for a bin to agree, so the share of agreeing bins is the square.
    """
    def bins(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, 16))

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.sqrt(F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))))


def fingerprint_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 6, "0")), "")


def in_ranges(rows: DataFrame, key: str) -> tuple[DataFrame, WindowSpec]:
    """Deal rows into ranges of ``key``, so that a window finds the next row in descending order.

    The first row of each range is also lent to the range before it, marked ``_borrowed``, and
    the very first to the last; so every range can be sorted on its own.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    tie = F.xxhash64(*rows.columns)
    block = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>"), lambda b: b < F.col(key)))
    dealt = rows.withColumns({"_block": F.when(F.col(key).isNull(), -1).otherwise(block), "_tie": tie})
    heads = sorted((r["_block"], *r["head"]) for r in dealt.groupBy("_block").agg(
        F.max(F.struct(F.coalesce(F.col(key).cast("bigint"), F.lit(0)).alias("k"), "_tie")).alias("head")).collect())
    to = [heads[(i + 1) % len(heads)][0] for i in range(len(heads))]
    lent = spark.createDataFrame([(b, t, to[i]) for i, (b, _, t) in enumerate(heads)], "_block int, _tie bigint, _to int")
    # One row for each range, so the small side of this join is bounded by their number.
    borrowed = dealt.join(F.broadcast(lent), ["_block", "_tie"]).withColumn("_block", F.col("_to")).drop("_to")
    order = Window.partitionBy("_block").orderBy("_borrowed", F.col(key).desc_nulls_last(), F.col("_tie").desc())
    return dealt.withColumn("_borrowed", F.lit(False)).unionByName(borrowed.withColumn("_borrowed", F.lit(True))), order


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and the same text with its last third replaced by the next text's start.

    The next document is the one before in ``key`` order; the smallest key is followed by the
    largest.  A null text counts as empty; rows with a null key come last.  Rows with equal keys
    are ordered by their text.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    every, order = in_ranges(rows, "key")
    follow = {"next_text": F.lead("text").over(order), "next_print": F.lead("print").over(order)}
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (with_fingerprint(every, "text", "print").withColumns(follow).where("NOT _borrowed")
              .withColumn("n_chars", F.length("text"))
              .select("key", "n_chars", "print", "next_print",
                      F.concat(F.substring("text", F.lit(1), F.col("n_chars") - third),
                               F.substring("next_text", F.lit(1), third)).alias("edited")))
    return (with_fingerprint(edited, "edited", "edited_print")
            .select(F.col("key").alias(key), F.col("n_chars").cast("bigint").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), fingerprint_text(F.col("print")).alias("fingerprint"),
                    fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
                    likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("print"), F.col("next_print")).alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents, with a trial edit of each to show how they respond."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
