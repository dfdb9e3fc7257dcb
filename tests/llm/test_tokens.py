import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pvcohort.llm import token_files
from pvcohort.llm.perfect_hash import PerfectHash
from pvcohort.llm.token_counts import count_in_chunks, token_counts
from pvcohort.llm.token_files import build_index, encode_texts, look_up, read_documents, read_token_files, tokenize_documents, write_token_files
from pvcohort.llm.token_memo import PieceTable
from pvcohort.sources.tables import read_table

ODD = ["", " ", "  a  b ", "<|endoftext|>", "a<|endoftext|> b <|startoftext|>c", "it's I'LL don't 'tis", "x" * 5000, "  a　b", "É́ ñ ß İ ǅ",
       "1234567 12a34", "a\r\n\r\n  b\t\tc\n", "...!!! ?a,b;c", "\U0001F600\U0001F1E6‍", "Ａ１ ｂ", "they're'll'x ''s", "a'b'c-d_e", "ﬁ ½ ² ١٢"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def mixed_texts(n, seed=4):
    rng = random.Random(seed)
    parts = ["the", " ", "  ", "\n", "'s", "'", "É", "<|endoftext|>", "<|", "12", ".", ",", "Word", "ñandú", "\t", " ", "-", "_", "\U0001F600", "it's", "日本語", "\x1c", "\x85"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


def test_token_counts_match_the_library(spark, sf01):
    whole = tokenizer("byte_bpe_50k.json")
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf01, "documents").collect()]
    rows += [(None, None), *((7, t) for t in ODD + mixed_texts(400))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_bytes int")
    want = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    for chunk in (32_768, 700):
        assert sorted(map(tuple, token_counts(docs, chunk=chunk).collect()), key=repr) == sorted(want, key=repr)
    assert token_counts(docs.limit(0)).collect() == []


@pytest.mark.parametrize("overlap", [80, 300])
def test_chunks_are_spliced_exactly(overlap):
    whole = tokenizer("byte_bpe_50k.json")
    for t in ["".join(mixed_texts(40, seed)) for seed in range(40)] + ["x" * 3000, " " * 3000, "ab " * 2000, "<|endoftext|>" * 200]:
        assert count_in_chunks(whole, t, 500, overlap) == len(whole.encode(t, add_special_tokens=False).ids)


def test_token_files_round_trip(spark, sf01):
    whole = tokenizer("word_bpe_49k.json")
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf01, "documents").collect()]
    rows += [(10**6 + n, t) for n, t in enumerate([None, *ODD, *mixed_texts(400)])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    want, start = [], 0
    for i, t in sorted(rows):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenize_documents(docs).collect())) == want


@pytest.mark.parametrize("words, limit, encoded", [(200_000, 1_000_000, 400_000), (4, 6, 12)])
def test_known_pieces_are_not_encoded_again(words, limit, encoded):
    asked = []

    def encode_batch_fast(texts, add_special_tokens):
        asked.extend(texts)
        return [SimpleNamespace(ids=[int(t)]) for t in texts]

    table = PieceTable(SimpleNamespace(encode_batch_fast=encode_batch_fast), limit)
    for first in (10, 10 + words, 10):
        numbers = range(first, first + words)
        ids, counts = encode_texts(pa.array([" ".join(map(str, numbers)), None, str(first)]), table)
        assert ids.tolist() == [*numbers, 1, 1, first, 1] and counts.tolist() == [words + 1, 1, 2]
    assert len(asked) == encoded


def test_token_files_with_repeated_and_null_keys(spark):
    docs = spark.createDataFrame([(2, "b"), (None, "c"), (1, "a"), (2, "b c"), (2, "b")], "doc_id long, text string")
    got = sorted(map(tuple, tokenize_documents(docs).select("doc_id", "start", "n_tokens").collect()))
    assert [r[0] for r in got] == [1, 2, 2, 2] and got[0][1:] == (2, 2) and sum(r[2] for r in got) == 9
    assert tokenize_documents(docs.limit(0)).collect() == []


def test_single_documents_are_read_at_their_places(spark, sf01, tmp_path, monkeypatch):
    whole, docs = tokenizer("word_bpe_49k.json"), read_table(spark, sf01, "documents")
    monkeypatch.setattr(token_files, "FILE_BYTES", 1 << 18)
    folder = write_token_files(docs, f"{tmp_path}/ids")
    entries = read_token_files(spark, folder).select("key", *[F.col(c).cast("bigint") for c in ("file", "offset", "n_tokens")])
    index = build_index(entries, 3)
    asked = docs.select(F.col("doc_id").alias("key")).where("key % 97 = 5")
    texts = {r.doc_id: r.text for r in docs.join(asked, F.col("key") == F.col("doc_id")).collect()}
    found = read_documents(spark, folder, look_up(index, asked.unionByName(spark.createDataFrame([(-1,)], "key long")), 3)).collect()
    assert {r.key: np.frombuffer(r.ids, "<u4").tolist() for r in found} == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert len(found) == len(texts) > 5


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5], np.uint64))
