"""Prepares a corpus for training: from the documents table to token files.

Each stage takes (spark, docs, sf_dir) and returns what goes on to the next, which reads it
from a Parquet table.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.llm.decontaminate import benchmark_hits
from pvcohort.llm.language import UNDETERMINED, held_out, learn_languages, predicted_language
from pvcohort.llm.mixing import mixed_documents
from pvcohort.llm.sieve import key_sieve
from pvcohort.llm.similarity_join import similar_documents
from pvcohort.llm.storage import stored
from pvcohort.llm.token_files import tokenize_documents
from pvcohort.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set lang to the predicted language; documents in which none can be told go.

    Without labels to learn from, all documents with a letter in their text keep the lang they have.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", predicted_language(F.col("text"), model)["lang_pred"])
    return found.where(F.col("lang") != UNDETERMINED)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % or more of its 5-word shingles."""
    others = stored(similar_documents(docs, width=5, percent=80).where("component_id != doc_id").select("doc_id").distinct(),
                    "near_copies")
    maybe = key_sieve(others)(F.col("doc_id"))  # only texts that may go are shuffled
    return docs.where(~maybe).unionByName(docs.where(maybe).join(others, "doc_id", "left_anti"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("hits.spans") == 0).drop("hits")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance domains, languages and sources; a document read in several epochs is repeated."""
    return mixed_documents(docs).drop("epoch")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files of the corpus; returns the place, length and checksum of each document."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_to_target_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
