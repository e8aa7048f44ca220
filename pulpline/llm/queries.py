"""Corpus jobs over a folder of tables (`documents`, `embeddings`, `benchmark`, `labels`)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.llm.decontamination import contaminated
from pulpline.llm.line_dedup import drop_repeated_lines
from pulpline.llm.mixing import mix_to_weights
from pulpline.llm.packed_tokens import read_tokens, write_tokens
from pulpline.llm.repeated_passages import repeated_passages
from pulpline.llm.sharding import mixture_shards
from pulpline.llm.shingle_join import similar_documents
from pulpline.llm.token_counts import token_counts
from pulpline.llm.toxicity import TOXIC_FROM, Network, fit_toxicity, score_toxicity
from pulpline.llm.vector_search import nearest_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined where their sets of four-word runs share 85 % of the union."""
    return similar_documents(table(spark, folder, "documents"), size=4, percent=85)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = mixture_shards(docs, shards=8, seed=1)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as bit-packed token files and read each document's place and checksum back."""
    return read_tokens(write_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds 2,048 tokens."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in three or more documents stay only in the one with the largest id."""
    kept = drop_repeated_lines(table(spark, folder, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: Sources are numbered; five in a row make up one domain.
DOMAIN = "concat('domain', try_cast(regexp_extract(source, '([0-9]+)$', 1) AS INT) div 5)"
MIXTURE = {
    "domain": (DOMAIN, {"domain0": 0.4, "domain1": 0.2, "domain2": 0.2, "domain3": 0.2}),
    "language": ("lang", {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}),
    "source": ("source", {}),
}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that words follow target shares of domains, languages and sources."""
    chosen = mix_to_weights(table(spark, folder, "documents"), MIXTURE, max_epochs=4, seed=1)
    return chosen.select("doc_id", F.expr(DOMAIN).alias("domain"), "lang", "source", "epoch", "row_tokens")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in shared passages."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(table(spark, folder, "documents"), min_words=50)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def learnable() -> Column:
    """Rows whose labels may be learned; the others measure what was learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 != 2


def toxicity_model(spark: SparkSession, folder: str) -> Network:
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(learnable())
    return fit_toxicity(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, called toxic from `TOXIC_FROM` on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
