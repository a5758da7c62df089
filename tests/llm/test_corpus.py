"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm import (
    context_tree, exact_dedup, jaccard_join, language, mixing, packing, passage_dedup, sharding, toxicity, vector_dedup,
)
from martlet.llm.components import connected
from martlet.llm.tables import split_by_id

SPACE = re.compile("[\x20\x09-\x0d]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, nulls, empty and very long ones."""
    draw = random.Random(3)
    new = lambda n: " ".join(draw.choice("abcdefgh") + draw.choice("aeiou") * draw.randint(1, 3) + draw.choice("lmnrst")
                             for _ in range(n))
    passage, base = new(70), new(200)
    rows = [None, "", " \n", "one", "two words", "one", passage, base, base.replace(" ", "\t", 3), new(30_000)]
    rows += [f"{new(20)} {passage} {new(15)}" for _ in range(6)]
    for i in range(12):
        edited = base.split()
        for _ in range(i // 3):
            edited[draw.randrange(len(edited))] = f"edit{i}"
        rows.append(" ".join(edited))
    return dict(enumerate(rows + [new(draw.randint(1, 120)) for _ in range(30)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr")[i % 2] if i % 5 else None, f"s{i % 3}" if i % 7 else None, 1.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_exact_copies_keep_the_smallest_id(docs, texts, none):
    same = {}
    for i, t in texts.items():
        same.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    found = {r["doc_id"]: r for r in exact_dedup.find_copies(docs).collect()}
    for text, ids in same.items():
        for i in ids:
            assert tuple(found[i])[1:] == (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(map(min, same.values()))
    assert exact_dedup.find_copies(none).count() == 0


def test_passages_equal_brute_force(docs, texts, none):
    first, expected = {}, {}
    for i, t in texts.items():
        w = words(t)
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    assert {r[0]: tuple(r)[1:] for r in passage_dedup.cut_repeats(docs).collect()} == expected
    assert passage_dedup.cut_repeats(none).count() == 0


def test_only_rows_with_a_listed_id_move(spark, capsys):
    rows = spark.range(-500, 5000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).unionByName(
        spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    ids = spark.range(0, 5000, 50).select(F.col("id").alias("doc_id"))
    listed, others = split_by_id(rows, ids, "doc_id")
    near, far = ([r[0] for r in part.select("doc_id").collect()] for part in (listed, others))
    assert len(near) + len(far) == 5501 and set(range(0, 5000, 50)) <= set(near) and len(near) < 1500 and None in far
    assert split_by_id(rows, ids.limit(0), "doc_id")[0].isEmpty()
    others.explain()
    assert not any("doc_id" in line and "Exchange hashpartitioning" in line and "text" in line for line in capsys.readouterr().out.splitlines())


def test_similarity_join_equals_brute_force(docs, texts, none):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts.items()}
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = {i: sum(near(s, o) for j, o in sets.items() if j != i) for i, s in sets.items()}
    found = {r["doc_id"]: r for r in jaccard_join.find_similar(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == links
    assert all(r["kept"] == (r["class_id"] == i) and r["class_id"] <= i for i, r in found.items())
    assert jaccard_join.find_similar(none).count() == 0


def test_texts_within_longer_ones_share_paths():
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(4000) for n in (84, 104)]  # 80 of 100 shingles
    text, path = jaccard_join.ShingleSets(pa.array(texts)).paths(
        jaccard_join.runs_needed(jaccard_join.SIMILARITY, jaccard_join.RECALL))
    last = path % 2 == 1  # after the third split
    pairs = np.unique(np.stack([text[last].astype(np.uint64), path[last]], 1), axis=0)
    met, times = np.unique(np.stack([pairs[:, 0] // 2, pairs[:, 1]], 1), axis=0, return_counts=True)
    assert len(np.unique(met[times == 2, 0])) >= 0.997 * 4000


def test_mixing_takes_given_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit("en").alias("lang"),
        F.repeat(F.lit("word "), F.lit(20)).alias("text"))
    wanted = spark.createDataFrame([("s0", 0.6), ("s1", 0.2), ("absent", 0.2)], "source string, target double")
    found = mixing.sample_to_targets(rows, targets={"source": wanted}).groupBy("source").agg(F.sum("_repeats")).collect()
    assert dict(map(tuple, found)) == {"s0": pytest.approx(4500, rel=0.03), "s1": pytest.approx(1500, rel=0.06), "s2": 0}


def test_a_task_takes_few_blocks_of_a_large_cluster(spark):
    n = 20_000
    members = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(1).alias("cluster"), F.lit(n).alias("n"))
    dealt = jaccard_join._in_blocks(members, "cluster", "n", 500)
    assert dealt.groupBy("part").count().agg(F.max("count")).first()[0] < 10_000


def test_near_vectors_find_links_and_skip_odd_vectors(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 1) for _ in range(16)], i % 2) for i in range(60)]
    rows += [(100 + i, [x + draw.gauss(0, 0.05) for x in v], label) for i, v, label in rows[:20]]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [math.nan] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, label int")
    cosine = lambda a, b: sum(map(float.__mul__, a, b)) / math.hypot(*a) / math.hypot(*b)
    links = {i: sum(j != i and m == n and cosine(v, w) >= 0.93 for j, w, n in rows) for i, v, m in rows}
    found = {r["vec_id"]: r["n_links"] for r in vector_dedup.find_near_vectors(table).collect()}
    assert sum(found.values()) >= 0.9 * sum(links.values()) and all(n <= links.get(i, 0) for i, n in found.items())
    assert vector_dedup.find_near_vectors(table.where("false")).count() == 0


def test_crowded_cells_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 30)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 8))
    near = np.concatenate([centres, centres[:1] + draw.normal(0, 0.2, (150, 8)), centres[1:20].repeat(3, 0) + draw.normal(0, 0.1, (57, 8))])
    x = np.concatenate([near, near[:50]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.93
    component = np.arange(len(x))
    while (smaller := np.where(linked, component, len(x)).min(1)).tolist() != component.tolist():
        component = smaller
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int").repartition(3)
    found = {r["vec_id"]: r for r in vector_dedup.find_near_vectors(table).collect()}
    wanted = linked.sum(1) - 1
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * wanted.sum()
    assert all(r["n_links"] <= wanted[i] for i, r in found.items())
    assert np.mean([r["component_id"] == component[i] for i, r in found.items()]) >= 0.97
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_larger_codebooks_pay_in_larger_tables():
    x = np.random.default_rng(2).standard_normal((4000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    few, many = (vector_dedup.fit_index(x, crowd) for crowd in (1e3, 1e7))
    assert many.cells > few.cells
    cells = many.nearest_cells(x[:4])
    first, second = many._distances(x[:4])
    away = (first[:, :, None] + second[:, None, :]).reshape(4, -1)
    assert np.allclose(np.take_along_axis(away, cells, 1), np.sort(away, 1)[:, :many.visits])


def test_components_reach_the_smallest_node(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 70), (70, 80)], "a long, b long")
    assert {r[0]: r[1] for r in connected(chain).collect()} == {i: 0 for i in range(41)} | {70: 70, 80: 70, 90: 70}


def test_shards_are_even_and_gapless(spark, docs, none):
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.shard_documents(even, 8).collect()
    size = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert len(rows) == 4000 and max(size) - min(size) < 0.01 * sum(size) / 8 + 132
    for s in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs, 40).count() == docs.count()
    assert sharding.shard_documents(none, 4).count() == 0


def test_mixing_meets_its_targets(docs, none):
    rows = docs.withColumn("_n", F.lit(1))
    found = mixing.sample_to_targets(rows).collect()
    tokens = lambda key, value=None: sum(r["_tokens"] * (r["_weight"] if value else 1) for r in found if r["source"] == key)
    shares = {s: tokens(s) ** mixing.FLATTEN for s in {r["source"] for r in found}}
    for s in shares:
        assert tokens(s, True) == pytest.approx(shares[s] / sum(shares.values()), rel=0.02)
    assert mixing.sample_to_targets(none).count() == 0


def test_a_tiny_source_is_repeated_and_thins_out_no_other(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"), F.lit("en").alias("lang"),
        F.repeat(F.lit("word "), (F.col("id") % 90 + 1).cast("int")).alias("text"))
    tiny = spark.createDataFrame([(-1, "rare", "en", "a b c d e")], rows.schema)
    found = mixing.sample_to_targets(rows.unionByName(tiny)).cache()
    total, kept, sampled = found.agg(
        F.sum("_tokens"), F.sum(F.col("_tokens") * F.col("_probability")), F.sum(F.col("_tokens") * F.col("_repeats"))).first()
    assert kept > 0.99 * total and sampled == pytest.approx(total, rel=0.01)
    assert found.where("source = 'rare'").first()["_repeats"] > 1
    assert mixing.repeat_sampled(found).agg(F.sum("_tokens")).first()[0] == sampled
    half = mixing.sample_to_targets(rows, budget=total / 2).agg(F.sum(F.col("_tokens") * F.col("_repeats"))).first()[0]
    assert half == pytest.approx(total / 2, rel=0.05)


def test_packing_keeps_every_id_once(docs, texts, none):
    encode = packing.load_encoder(packing.default_tokenizer())
    pieces = packing.pack_documents(docs, packing.default_tokenizer()).collect()
    for i, t in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = b"".join(bytes(p["ids"]) for p in own)
        assert ids == b"".join(x.to_bytes(4, "little") for x in [*encode(t or ""), 0])
    filled = {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for group in filled.values():
        at = 0
        for offset, length in sorted(group):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0


def test_word_ids_equal_the_json_tokenizer():
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    encode = packing.load_encoder(packing.default_tokenizer())
    for text in ("", "  a  b \n c", "it's über 12.5%", "<|endoftext|>", "\x1c x"):
        assert encode(text) == known.encode(text, add_special_tokens=False).ids


def test_languages_of_held_out_documents(spark, medium, none):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = language.learn_languages(language.training_rows(docs))
    found = language.identify(docs.exceptAll(language.training_rows(docs)), model).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "a")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [True, True, False]
    assert {r["lang_pred"] for r in language.identify(odd, language.learn_languages(none)).collect()} == {"und"}


def test_severity_finds_insults_it_was_not_shown_in_full(spark):
    draw = random.Random(8)  # made-up words; "grumf..." stands for an insult with changing endings
    text = lambda bad: " ".join(draw.choice(["grumfa", "grumfo", "grumfi", "grumfel"]) if bad and k % 9 == 0
                                else f"w{draw.randrange(300)}" for k in range(60))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0), i % 8 and 1) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = toxicity.learn_severity(table, table.where("doc_id < 300"))
    found = {r["doc_id"]: r for r in toxicity.score_severity(table, model).collect()}
    assert sum(found[i]["toxic"] == (i % 4 == 0) for i in range(300, 400)) > 95
    odd = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert [r["severity"] for r in toxicity.score_severity(odd, model).collect()] == [0.0, 0.0]


def test_scores_equal_counts_and_sum_to_one(spark, docs, texts):
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [None]
    counts = {}
    for i, t in texts.items():
        for w in lower(t) if i % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in context_tree.score_texts(docs.withColumn("train", F.col("doc_id") % 5 != 0)).collect()}
    for i, t in texts.items():
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in lower(t))
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum(w in counts for w in lower(t))
    # The chances of all 256 bytes at the start of a text add up to one.
    import numpy as np
    import pyarrow as pa
    start = int.from_bytes(b"\xff" * context_tree.DEPTH, "big") << 8
    n = np.where(np.arange(256) == 97, 5, 0)
    grams = pa.table({"code": start + np.arange(256), "n": n})
    top = context_tree._Top([(0xFF00 + k, int(n[k])) for k in range(256)], list(zip(
        *(context_tree._weigh(grams).column(c).to_pylist() for c in ("key", "mixed"))))).table
    assert sum(10 ** v for v in context_tree._predict(top)(grams).column("value").to_pylist()) == pytest.approx(1)


def test_pipeline_stages_keep_columns_and_drop_copies(spark, docs, none, tmp_path):
    table = docs.withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, str(tmp_path))
        assert kept.columns == table.columns
        table = spark.createDataFrame(kept.collect(), kept.schema)
    assert 0 < table.select("doc_id").distinct().count() < docs.count() - 5  # mixing repeats documents
    assert corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).count() > 0


def test_stages_pass_columns_of_any_name_and_empty_tables(spark, docs, none):
    names = ["a.b", "_lang_pred", "_copy", "_tokens", "_source", "_repeats", "_sha256", "Column_1"]
    for rows in (docs, none):
        for _, stage in corpus_pipeline.STAGES[:4]:
            extra = rows.withColumns({f"x{i}": F.col("doc_id") + i for i in range(len(names))}).toDF(*rows.columns, *names)
            found = stage(spark, extra, "")
            assert found.columns == extra.columns
            for row in found.collect():
                assert list(row)[-len(names):] == [row["doc_id"] + i for i in range(len(names))]


def test_missing_languages_are_filled_in(spark, docs):
    given = {r["doc_id"]: r["lang"] for r in docs.collect()}
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert all(lang == (given[i] or lang) and lang for i, lang in found.items())
