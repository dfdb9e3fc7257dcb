"""Tokenised documents as raw id files with constant-time access by document key.

``write_token_files`` stores the ids of all documents in ascending key order.  Each file
holds blocks: a small table of the block's documents, then their ids as raw little-endian
integers, each document ended by ``END_ID``.  ``read_token_files`` reads them back, and
``build_index`` makes the keyed index: keys are dealt into buckets, and each bucket's minimal
perfect hash maps a key to a slot that holds a fingerprint of the key and the place of its ids.
The fingerprint tells a stored key from an unknown one.

Files are written and read by Spark's own sources, so any store Spark reaches will do, and a
lost task is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcohort.llm.perfect_hash import PerfectHash
from pvcohort.llm.token_memo import PieceTable, load_tokenizer, tokenizer_path
from pvcohort.llm.words import byte_table, scramble, slices, split_words, text_bytes
from pvcohort.session import checkpoint_dir
from pvcohort.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
END_ID = 1
MAGIC = b"TOKENS01"
#: Input bytes behind one file, and keys behind one bucket of the index.
FILE_BYTES = 24 << 20
BUCKET_KEYS = 50_000
#: Up to so many files are named one by one when single documents are read.
FEW_FILES = 100

_HEADER = np.dtype([("magic", "S8"), ("width", "<i8"), ("docs", "<i8"), ("ids", "<i8")])
_DOC = np.dtype([("key", "<i8"), ("keyed", "<i8"), ("ids", "<i8")])
# The tokenizer drops white space and lower-cases, and always parts a letter or digit from the
# punctuation after it, except for an apostrophe, which may begin a contraction.
_bytes = np.arange(256)
_alphanumeric = np.isin(_bytes, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_CUTS = _alphanumeric, ~_alphanumeric & (_bytes < 0x80) & (_bytes != ord("'"))
_PIECES = byte_table({0x20}, fold_case=True)


def encode_texts(texts: pa.Array, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, each ended by ``END_ID``, and how many each text has.

    Texts are cut where the word tokenizer always starts anew.  Each different piece is looked up once.
    """
    data, _ = text_bytes(texts)
    # Perhaps a special string, which is case-sensitive and must stay whole.
    marked = bool(len(data)) and bool((data[:-1][data[1:] == ord("|")] == ord("<")).any())
    words = split_words(texts, byte_table({0x20})) if marked else split_words(texts, _PIECES, _CUTS)
    codes, first, of_word = np.unique(words.codes, return_index=True, return_inverse=True)

    def pieces(numbers: np.ndarray) -> list[bytes]:
        spans = zip(words.starts[first[numbers]].tolist(), words.ends[first[numbers]].tolist())
        found = [data[a:b].tobytes() for a, b in spans]
        return found if marked else [p.lower() for p in found]

    begin, end = (x[of_word] for x in table.encode(codes, pieces))
    sizes = end - begin
    before = np.concatenate([[0], np.cumsum(sizes)])
    ids = table.ids[np.repeat(begin - before[:-1], sizes) + np.arange(before[-1])]
    counts = np.diff(before[words.first]) + 1
    out = np.full(len(ids) + len(texts), END_ID, np.uint32)
    inside = np.ones(len(out), bool)
    inside[np.cumsum(counts) - 1] = False
    out[inside] = ids
    return out, counts


def _block(keys: pa.Array, ids: np.ndarray, counts: np.ndarray, kind: np.dtype) -> bytes:
    docs = np.zeros(len(keys), _DOC)
    docs["key"], docs["keyed"] = keys.fill_null(0).to_numpy(zero_copy_only=False), keys.is_valid().to_numpy(zero_copy_only=False)
    docs["ids"] = counts
    header = np.array([(MAGIC, kind.itemsize, len(keys), len(ids))], _HEADER)
    return b"".join([header.tobytes(), docs.tobytes(), ids.astype(kind).tobytes()])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      key: str = "doc_id", text: str = "text") -> str:
    """Write the ids of every row of ``docs`` below ``folder`` in ascending ``key`` order.

    ``key`` is an integer column.  A null or empty text is its end id alone.  Rows with equal
    keys stay neighbours; rows with a null key come first and have no entry in the index.
    Ids take two bytes when the vocabulary allows, else four.
    """
    size = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    files = max(1, min(size // FILE_BYTES + 1, 1 << 20))
    # The text's hash splits a key that very many rows share.
    order = [F.col("key"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(tokenizer_path(tokenizer, WORD_BPE))
        table, kind = PieceTable(model), np.dtype("<u2" if model.get_vocab_size() <= 1 << 16 else "<u4")
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([pa.array([_block(part.column(0), *encode_texts(part.column(1), table), kind)], pa.binary())],
                                                 ["block"])

    # Spark's text writer puts a string's bytes into the file as they are.
    ordered.mapInArrow(encode, "block binary").select(F.col("block").cast("string")).write.text(folder)
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: file number, byte offset, key, place and ids.

    ``first`` counts the ids before the document in its file and ``row`` the documents before
    it; ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    files = (spark.read.format("binaryFile").load(folder)
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("file"), "content"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, row, first = memoryview(content.as_buffer()), 0, 0, 0
                while at < len(data):
                    header = np.frombuffer(data, _HEADER, 1, at)[0]
                    if header["magic"] != MAGIC:
                        raise ValueError(f"no token block at byte {at} of file {file}")
                    docs = np.frombuffer(data, _DOC, int(header["docs"]), at + _HEADER.itemsize)
                    payload, width = at + _HEADER.itemsize + docs.nbytes, int(header["width"])
                    ids = np.frombuffer(data, f"<u{width}", int(header["ids"]), payload).astype("<u4")
                    before = np.concatenate([[0], np.cumsum(docs["ids"])])
                    n = len(docs)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, file, np.int32)), pa.array(payload + before[:-1] * width),
                        pa.array(docs["key"], mask=docs["keyed"] == 0), pa.array(row + np.arange(n)),
                        pa.array(first + before[:-1]), pa.array(docs["ids"]),
                        pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(before * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                    ], ["file", "offset", "key", "row", "first", "n_tokens", "ids"])
                    at, row, first = payload + len(ids) * width + 1, row + n, first + int(before[-1])  # a line feed ends a block

    return files.mapInArrow(parse, "file int, offset bigint, key bigint, row bigint, first bigint, n_tokens bigint, ids binary")


def _hashes(keys: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each key and its 32-bit fingerprint, taken from another hash."""
    h = keys.to_numpy(np.int64).view(np.uint64)
    return scramble(h), (scramble(h ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def build_index(entries: DataFrame, buckets: int) -> DataFrame:
    """The keyed index of ``entries``: key, file, offset, and whatever int columns follow.

    One row per bucket; repeated keys must have been reduced to one entry each.
    """
    values = [c for c in entries.columns if c != "key"]

    def build(group: pd.DataFrame) -> pd.DataFrame:
        hashed, prints = _hashes(group["key"])
        table = PerfectHash.build(hashed)
        slots, row = table.slots(hashed), {"bucket": group["bucket"].iloc[0], "sizes": table.sizes.tobytes(),
                                           "taken": np.packbits(table.taken).tobytes()}
        for name, column in (("prints", prints), *((v, group[v].to_numpy(np.int64)) for v in values)):
            placed = np.empty_like(column)
            placed[slots] = column
            row[name] = placed.tobytes()
        return pd.DataFrame([row])

    schema = "bucket bigint, sizes binary, taken binary, prints binary, " + ", ".join(f"{v} binary" for v in values)
    keyed = entries.where("key IS NOT NULL").withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    return keyed.groupBy("bucket").applyInPandas(build, schema)


def look_up(index: DataFrame, keys: DataFrame, buckets: int) -> DataFrame:
    """The index entry of each distinct key of ``keys`` (column key); unknown keys are left out."""
    values = [c for c in index.columns if c not in ("bucket", "sizes", "taken", "prints")]

    def find(asked: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or bucket.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ["key", *values]})
        row = bucket.iloc[0]
        sizes = np.frombuffer(row["sizes"], np.int64)
        table = PerfectHash.load(sizes, np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=int(sizes.sum())).astype(bool))
        hashed, prints = _hashes(asked["key"])
        slots = table.slots(hashed)
        known = (slots >= 0) & (np.frombuffer(row["prints"], np.uint32)[slots] == prints)
        return pd.DataFrame({"key": asked["key"].to_numpy()[known]}
                            | {v: np.frombuffer(row[v], np.int64)[slots[known]] for v in values})

    asked = keys.where("key IS NOT NULL").select("key").distinct().withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    return (asked.groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInPandas(find, "key bigint, " + ", ".join(f"{v} bigint" for v in values)))


def read_documents(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The ids of single documents, cut out of the token files below ``folder`` where ``places`` says.

    ``places`` has key, file, offset and n_tokens, as ``look_up`` finds them in an index of these columns.
    Returns key and ids (little-endian unsigned 32-bit integers, the end id included).  Only the files
    that hold documents asked for are read when these are few.
    """
    numbers = [r["file"] for r in places.select("file").distinct().limit(FEW_FILES + 1).collect()]
    files = spark.read.format("binaryFile")
    if 0 < len(numbers) <= FEW_FILES:
        files = files.option("pathGlobFilter", "part-{" + ",".join(f"{n:05d}" for n in numbers) + "}*")
    files = files.load(folder).select(F.regexp_extract("path", r"part-(\d+)", 1).cast("bigint").alias("file"), "content")
    asked = places.groupBy("file").agg(*[F.collect_list(c).alias(c) for c in ("key", "offset", "n_tokens")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, keys, offsets, counts in zip(batch["content"], *(batch[c].to_pylist() for c in ("key", "offset", "n_tokens"))):
                data = memoryview(content.as_buffer())
                kind = f"<u{np.frombuffer(data, _HEADER, 1)[0]['width']}"
                ids = [np.frombuffer(data, kind, n, at).astype("<u4").tobytes() for at, n in zip(offsets, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.binary())], ["key", "ids"])

    return files.join(asked, "file").drop("file").mapInArrow(cut, "key bigint, ids binary")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read each back through the keyed index.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 for every
    stored row that has a doc_id; rows that repeat a doc_id each have their own result row.
    """
    spark = docs.sparkSession
    base = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, f"{base}/ids", tokenizer)
    (read_token_files(spark, f"{base}/ids").withColumn("ids_crc32", F.crc32("ids")).drop("ids")
     .write.parquet(f"{base}/stored"))
    stored = spark.read.parquet(f"{base}/stored")
    # One row per file, so a single window over them all stays small.
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"),
                         F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("file_row"))
    placed = (stored.join(files, "file")
              .select("key", "file", "offset", (F.col("file_row") + F.col("row")).alias("row"),
                      (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))
    entries = placed.groupBy("key").agg(F.min("row").alias("row"), F.min_by(F.struct("file", "offset"), "row").alias("at"),
                                        F.count("*").alias("copies"))
    buckets = stored.count() // BUCKET_KEYS + 1
    index = build_index(entries.select("key", F.col("at.file").cast("bigint").alias("file"), "at.offset", "row", "copies"), buckets)
    index.write.parquet(f"{base}/index")
    found = look_up(spark.read.parquet(f"{base}/index"), docs.select(F.col("doc_id").cast("bigint").alias("key")), buckets)
    rows = found.select(F.col("key").alias("doc_id"), F.explode(F.expr("sequence(row, row + copies - 1)")).alias("row"))
    return rows.join(placed.drop("key"), "row").select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the documents table, read back: each document's place, length and checksum."""
    return tokenize_documents(read_table(spark, folder, "documents"))
