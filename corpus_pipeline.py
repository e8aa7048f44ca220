"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, folder), where folder holds the tables beside
the documents, and returns the documents that go on; the last one returns the
index of the token files that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.llm.decontamination import without_contaminated
from pulpline.llm.mixing import mix_to_weights
from pulpline.llm.packed_tokens import read_tokens, write_tokens
from pulpline.llm.queries import MIXTURE, learnable, table, tokenizer_file
from pulpline.llm.shingle_join import one_of_each_group
from pulpline.llm.storage import save
from pulpline.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are called toxic."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(learnable())
    score = max(docs.columns, key=len) + "_score"  # longer than any name in use
    return score_toxicity(docs, fit_toxicity(docs, labels), score_col=score).where(F.col(f"`{score}`") < TOXIC_FROM).drop(score)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return one_of_each_group(docs, size=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or in pieces."""
    return without_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents by the target shares of domains, languages and sources."""
    return mix_to_weights(docs, MIXTURE, max_epochs=4, seed=1, with_counts=False)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents into bit-packed token files and return their index."""
    return read_tokens(write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each result is stored and read by the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name)
    return docs
