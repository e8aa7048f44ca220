"""Corpus operators against plain versions of themselves, on rows built here.

The rows hold nulls in every column, empty and very long texts, repeated rows,
repeated ids and columns whose names clash with those the operators use.
"""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulpline.llm import line_dedup, queries, shingle_join
from pulpline.llm.decontamination import contaminated, without_contaminated
from pulpline.llm.line_dedup import PerfectHash, drop_repeated_lines
from pulpline.llm.mixing import mix_to_weights
from pulpline.llm.packed_tokens import TokenFile, arrow_path, pack, read_tokens, unpack, write_tokens
from pulpline.llm.pieces import PieceEncoder
from pulpline.llm.repeated_passages import repeated_passages
from pulpline.llm.sharding import mixture_shards
from pulpline.llm.shingle_join import one_of_each_group, similar_documents
from pulpline.llm.textarrays import text_chunks
from pulpline.llm.token_counts import token_counts
from pulpline.llm.toxicity import WINDOW, Network, fit_toxicity, score_toxicity, train
from pulpline.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, source string, lang string, node int, `a.b` string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(words)]


def build_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(5)
    passage, line = prose(rng, 70), "A line that Many documents hold"
    rows = []
    for i in range(60):
        words = prose(rng, rng.randint(3, 150))
        if i % 4 == 0:
            words[2:2] = passage
        rows.append(" ".join(words) + (f"\n  {line.upper() if i % 2 else line}\t\nend" if i % 3 == 0 else ""))
    for i in range(20):
        words = rows[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    rows += [rows[1], rows[1], "", None, " \n\t", "one", "One", " ".join(prose(rng, 30_000))]
    out = [(i, t, f"src{i % 3}" if i % 7 else None, "en" if i % 5 else None, i, "x") for i, t in enumerate(rows)]
    return out + [out[3], (None, rows[1], None, None, None, None), (5, rows[8], "src0", "en", 0, "x")]


ROWS = build_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("part_sets", [2000, 3])
def test_similar_documents(spark, docs, none, monkeypatch, part_sets):
    monkeypatch.setattr(shingle_join, "PART_SETS", part_sets)
    sets = []
    for row in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(row[1]))
        sets.append({tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set())
    parent = list(range(len(ROWS)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if ROWS[i][0] is not None and ROWS[j][0] is not None and a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, row in enumerate(ROWS):
        if row[0] is not None:
            least[root(i)] = min(least.get(root(i), row[0]), row[0])
    expected = collections.Counter((row[0], len(sets[i]), least.get(root(i)) if row[0] is not None else None) for i, row in enumerate(ROWS))
    found = similar_documents(docs, 4, 85)
    assert collections.Counter(tuple(r)[:3] for r in found.collect()) == expected
    assert similar_documents(none).count() == 0
    kept = one_of_each_group(docs, 4, 85)
    assert kept.columns == docs.columns
    groups = {root(i) for i, row in enumerate(ROWS) if row[0] is not None and sets[i]}
    assert kept.where("doc_id IS NOT NULL AND trim(translate(text, '\n\t', '')) <> ''").count() == len(groups)


@pytest.mark.parametrize("passes", [False, True])
def test_repeated_lines(docs, none, monkeypatch, passes):
    if passes:  # one line a shard, one shard a pass
        monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
        monkeypatch.setattr(line_dedup, "SHARDS_AT_ONCE", 1)
    count, keeper = collections.Counter(), {}
    keys = [[lowered(x.strip(" \t\n\v\f\r")) for x in (row[1] or "").split("\n")] for row in ROWS]
    for row, own in zip(ROWS, keys):
        for key in {k for k in own if len(k) >= 5}:
            count[key] += 1
            keeper[key] = max(keeper.get(key, -1), -1 if row[0] is None else row[0])
    expected = collections.Counter()
    for row, own in zip(ROWS, keys):
        kept = [x for x, k in zip((row[1] or "").split("\n"), own)
                if count[k] < 3 or keeper[k] == (-1 if row[0] is None else row[0])]
        expected[row[0], len(own), len(own) - len(kept), "\n".join(kept)] += 1
    assert collections.Counter(map(tuple, drop_repeated_lines(docs, min_chars=5).collect())) == expected
    assert drop_repeated_lines(none).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(1, 2**63, 20_000).astype(np.uint64))
    assert sorted(PerfectHash(keys).places(keys)) == list(range(len(keys)))


def test_shards_match_the_mixture(docs, none):
    dealt = mixture_shards(docs, 4, seed=3).toPandas()
    assert len(dealt) == len(ROWS)
    sizes = dealt.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["nunique"]).all() and (sizes["nunique"] == sizes["count"]).all()
    by_source = dealt.groupby([dealt.source.fillna("-"), "shard"]).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1) <= 2).all()
    assert mixture_shards(none, 4).count() == 0


def test_shards_match_the_mixture_of_many_small_sources(spark):
    rows = [(i, "large" if i < 800 else f"small{i}") for i in range(1600)]
    dealt = mixture_shards(spark.createDataFrame(rows, "doc_id long, source string").repartition(3), 8, seed=1).toPandas()
    large = (dealt.source == "large").groupby(dealt.shard).sum()
    assert len(large) == 8 and large.between(75, 125).all()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits, 1000) == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_tokens_of_whole_texts(name):
    rng = random.Random(2)
    parts = ["a", "B", "the", " ", "  ", "\n", "\t", "\r\n", ",", ".", "'s", "'", "é", "ß", " ", "　", "日本", "1", "23", "😀", "\x01",
             "<|endoftext|>", "<|", "Σ", "H̱", "don't", "_", " ", "\x85", "̀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder = PieceEncoder(tokenizer(name))
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    found, counts = [], []
    for chunk in text_chunks(pa.array(texts), limit=5000):
        ids, bounds = encoder.encode(chunk)
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        counts += encoder.count(chunk).tolist()
    assert found == expected and counts == [len(x) for x in expected]


def test_token_files_and_counts(docs, none):
    path = tokenizer("byte_bpe_50k.json")
    encode = PieceEncoder(path).tokenizer
    ids = [np.array([*e.ids, 2], "<u4") for e in encode.encode_batch([r[1] or "" for r in ROWS], add_special_tokens=False)]
    files = write_tokens(docs, path, end_id=2)
    found = sorted(read_tokens(files).collect(), key=lambda r: r["start"])
    expected = collections.Counter((r[0], len(x), zlib.crc32(x.tobytes())) for r, x in zip(ROWS, ids))
    assert collections.Counter((r[0], r[2], r[3]) for r in found) == expected
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    order = [r["doc_id"] for r in found if r["doc_id"] is not None]
    assert order == sorted(order)
    largest = max(files.collect(), key=lambda r: r["ids"])
    file = TokenFile(largest["path"])
    assert (file.read(100, 70_000) == file.read(0, file.n_ids)[100:70_000]).all()
    assert read_tokens(write_tokens(none, path, end_id=2)).count() == 0
    counted = collections.Counter((r["doc_id"], r["n_tokens"] + 1) for r in token_counts(docs, path).collect())
    assert counted == collections.Counter((r[0], len(x)) for r, x in zip(ROWS, ids))
    assert token_counts(none, path).count() == 0


@pytest.mark.parametrize("path,expected", [
    ("s3a://bucket/a b/c.ids", "s3://bucket/a b/c.ids"), ("/shared/c.ids", "/shared/c.ids"), ("file:/shared/c.ids", "file:/shared/c.ids"),
    ("wasbs://box@account.blob.core.windows.net/c.ids", "abfss://box@account.dfs.core.windows.net/c.ids"),
    ("hdfs://name:8020/c.ids", "hdfs://name:8020/c.ids")])
def test_token_files_on_object_stores(path, expected):
    assert arrow_path(path) == expected


def test_decontamination_finds_reordered_items(spark, docs, none):
    rng = random.Random(9)
    item = [*prose(rng, 39), "straße"]
    moved = item[25:] + prose(rng, 6) + item[:25]
    more = [(1001, " ".join(prose(rng, 50) + item + prose(rng, 9))), (1002, " , ".join(moved).upper()),
            (1003, " ".join(prose(rng, 50) + item[:12])), (None, " ".join(item)), (1004, None)]
    some = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, ""), (9, "too few")], "item_id int, text string")
    found = {r["doc_id"]: (r["item_id"], r["coverage"], r["n_tiles"]) for r in contaminated(some, items).collect()}
    assert found == {1001: ("7", 1.0, 1), 1002: ("7", 1.0, 2), None: ("7", 1.0, 1)}
    assert without_contaminated(some, items).count() == some.count() - 3
    assert contaminated(none, items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0


def test_repeated_passages(docs, none):
    size, where = 50, collections.defaultdict(set)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", lowered(r[1])) for r in ROWS]
    for row, w in zip(ROWS, texts):
        for i in range(len(w) - size + 1):
            where[tuple(w[i:i + size])].add(row[0])
    expected = set()
    for row, w in zip(ROWS, texts):
        at = [i for i in range(len(w) - size + 1) if len(where[tuple(w[i:i + size])]) > 1]
        for i in at:
            if not any(i - size <= j < i for j in at):
                last = i
                while more := [j for j in at if last < j <= last + size]:
                    last = more[-1]
                expected.add((row[0], i, last - i + size))
    assert {(r["doc_id"], r["first_word"], r["n_words"]) for r in repeated_passages(docs, size).collect()} == expected != set()
    assert repeated_passages(none).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 24)).round(2)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24), (2150, [None] * 24), (None, rows[0][1]), (2200, [1.0]), (2250, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = (unit * unit[q]).sum(axis=1).round(12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5].tolist()
        hits += len(set(best) & set(found[q]))
        if 100 <= q < 300:
            assert found[q] == best  # ties go to the smaller id
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_isolated_vectors_get_all_their_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([np.repeat(rng.normal(size=(8, 24)), 150, axis=0), rng.normal(size=(12, 24))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 100 = 0 OR vec_id >= 1200"), k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["score"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(found) == {*range(0, 1200, 100), *range(1200, 1212)}
    for q, scores in found.items():
        assert scores == pytest.approx(np.sort(np.delete(unit @ unit[q], q))[::-1][:5])
    few = nearest_vectors(table.where("vec_id >= 1200"), table.where("vec_id IN (0, 1200)"), k=20)
    assert {r["query_id"]: r["count"] for r in few.groupBy("query_id").count().collect()} == {0: 12, 1200: 11}


def test_mixture_follows_weights_and_shortages(spark, none):
    rows = [(i, "w " * 10, s, "en") for s, n in (("a", 2000), ("b", 1000), ("c", 20)) for i in range(hash_base(s), hash_base(s) + n)]
    table = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    levels = {"group": ("if(source = 'a', 'x', 'y')", {}), "source": ("source", {"b": 1, "c": 1})}
    chosen = mix_to_weights(table, levels, budget=10_000, max_epochs=2).where("row_tokens > 0")
    # Half to each group; c can give 20 rows twice, and b makes up for it.
    assert {r["source"]: r["count"] for r in chosen.groupBy("source").count().collect()} == {"a": 500, "b": 460, "c": 40}
    assert chosen.where("source = 'c'").groupBy("doc_id").count().where("count <> 2").count() == 0
    assert mix_to_weights(none, levels).count() == 0


def test_mixture_keeps_shares_of_groups_with_one_very_long_text(spark):
    rows = [(100 * s + i, "w " * (2000 if i == 0 else 30 + i % 7), f"s{s}") for s in range(12) for i in range(75)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for budget in (12_000, 36_000, 50_000):  # a source holds 4,400 words
        chosen = mix_to_weights(table, {"source": ("source", {})}, budget=budget)
        words = [r["words"] for r in chosen.groupBy("source").agg(F.sum("row_tokens").alias("words")).collect()]
        assert len(words) == 12 and all(abs(n - budget / 12) <= 18 for n in words)


def hash_base(source: str) -> int:
    return ord(source) * 10_000


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = Network(np.arange(3, dtype=np.uint64), np.ones(3, np.float32))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, filled = rng.normal(size=(3, WINDOW, 16)), np.ones((3, WINDOW), bool)
    filled[0, 9:] = False
    grads, _ = net.backward(np.ones(3), net.forward(x, filled, keep=True)[1])
    for name in ("w", "v", "A", "Wf", "Uf", "bf", "Wr", "Ur", "br"):
        at = (0,) * net.p[name].ndim
        value = net.p[name][at]
        ends = []
        for step in (1e-2, -1e-2):
            net.p[name][at] = value + step
            ends.append(net.forward(x, filled).sum())
        net.p[name][at] = value
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(grads[name][at], rel=0.02, abs=2e-3)


def test_toxicity_on_held_out_texts(spark, docs, none):
    rng = random.Random(3)
    rows = []
    for i in range(700):  # made-up texts; the marked ones hold an invented insult
        words = prose(rng, rng.randint(5, 80))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zorgish", "plunkhead", "snarfle"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (None, None, None), (900, "", 0)], "doc_id long, text string, toxic int")
    net = fit_toxicity(table, table.where("doc_id < 500"))
    scored = score_toxicity(table.where("doc_id >= 500 AND doc_id < 700"), net).toPandas()
    assert ((scored.score >= 0.3) == (scored.toxic == 1)).mean() > 0.95
    everything = score_toxicity(docs, net)
    assert everything.columns == [*docs.columns, "score"]
    assert everything.where("score BETWEEN 0 AND 1").count() == len(ROWS)
    assert score_toxicity(none, fit_toxicity(table, table.limit(0))).count() == 0


@pytest.mark.parametrize("labels", ["false", "toxic = 0", "toxic = 1"])
def test_toxicity_stage_keeps_all_without_both_labels(spark, docs, tmp_path, labels):
    table = spark.range(60).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic")
    table.where(labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).count() == len(ROWS)


@pytest.mark.parametrize("toxic", [1, 2])
def test_toxicity_is_learned_from_very_few_toxic_texts(toxic):
    texts, labels = ["rotten filth " * 9] * toxic + ["a quiet day by the sea"] * 12, np.array([1.0] * toxic + [0.0] * 12)
    for seed in range(12):
        assert np.isfinite(train(texts, labels, 0.1, seed, rounds=1, steps=1).scale)


def test_labelled_texts_without_words_teach_nothing(spark):
    rows = spark.createDataFrame([(i, " \n" if i % 3 else "", i % 2) for i in range(20)], "doc_id long, text string, toxic int")
    assert {r.score for r in score_toxicity(rows, fit_toxicity(rows, rows)).collect()} == {0.0}


def test_toxicity_stage_drops_what_is_called_toxic(spark, tmp_path, monkeypatch):
    def scored(docs, net, score_col="score"):  # scores 0, 0.1, ... 0.9 by id
        return docs.withColumn(score_col, F.col("doc_id") / 10)

    monkeypatch.setattr(corpus_pipeline, "score_toxicity", scored)
    monkeypatch.setattr(queries, "score_toxicity", scored)
    docs = spark.range(10).selectExpr("id AS doc_id", "'text' AS text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {r["doc_id"] for r in queries.toxicity_scores(spark, str(tmp_path)).where("predicted = 0").collect()} == {0, 1, 2}
