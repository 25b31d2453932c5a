"""Sharding, mixing, vector links and the whole pipeline."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailforge.llm.mixing import mix_sources, word_count
from retailforge.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from retailforge.llm.similar_vectors import filter_codes, link_vectors, random_pairs, sets_needed, shared_filter


def test_shards_are_even_gapless_and_repeatable(odd_docs, no_docs):
    found = shuffle_into_shards(odd_docs, 5).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == odd_docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert shuffle_into_shards(no_docs, 5).count() == 0


def test_communication_matrix_keeps_both_margins():
    rows = [0, 7, 100, 3, 1]
    matrix = communication_matrix(rows, 4, seed=3)
    assert matrix.sum(axis=1).tolist() == rows and sorted(matrix.sum(axis=0)) == [27, 28, 28, 28]


def test_hypergeometric_draws_follow_their_law():
    rng = np.random.default_rng(4)
    own = np.bincount([draw_hypergeometric(rng, 6, 9, 5) for _ in range(20_000)], minlength=6) / 20_000
    numpy_s = np.bincount(rng.hypergeometric(6, 9, 5, 200_000), minlength=6) / 200_000
    assert np.abs(own - numpy_s).max() < 0.015


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    found = mix_sources(docs, word_count(), F.col("source")).groupBy("source", "source_size", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.source_size for r in found)
    assert abs(sum(r.target for r in found) - 1.5 * total) < 1e-6 * total
    for r in found:  # weights 3, 1 and 2 of equal sizes: the first source is capped
        assert abs(r.taken - r.target) < 100 and r.most <= 2 and r.target <= 2 * r.source_size
    assert mix_sources(odd_docs, word_count(), F.col("source")).count() == odd_docs.count()
    assert mix_sources(no_docs, word_count(), F.col("source")).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((60, 16))
    near = np.repeat(vectors[:10], 12, axis=0) + 0.1 * rng.standard_normal((120, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.r_[vectors, near, near[:5]])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in label:
        label = np.where(linked, label[None, :], len(x)).min(axis=1)
    found = {r.vec_id: r for r in link_vectors(table).collect()}
    wanted = linked.sum() - len(x)
    got = sum(r.n_links for r in found.values())
    assert 0.98 * wanted <= got <= wanted
    assert np.mean([found[i].component_id == label[i] for i in range(len(x))]) > 0.98
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert link_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("vectors", [5_000, 200_000, 10_000_000])
def test_near_vectors_share_a_filter_in_tables_of_any_size(vectors):
    """Of 3,000 pairs just at the limit, two are missed on average at most."""
    x, y = random_pairs(np.random.default_rng(8), 3000, 64, 0.9)
    assert np.allclose((x * y).sum(axis=1), 0.9)
    for k in range(sets_needed(64, vectors, 0.9)):
        codes = filter_codes(64, vectors, 1 + k)
        met = np.concatenate([shared_filter(x[at:at + 250], y[at:at + 250], codes) for at in range(0, len(x), 250)])
        x, y = x[~met], y[~met]
    assert len(x) <= 6


def test_pipeline_keeps_columns_and_drops_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
    found = corpus_pipeline.run(spark, sf0001)
    assert found.where("NOT lossless").count() == 0 and 0 < found.select("doc_id").distinct().count() < docs.count()


def test_stages_keep_every_text_and_column_of_odd_rows(spark, odd_docs, no_docs):
    """Made-up rows: a near copy shares its id with a text found nowhere else, and whole rows are repeated."""
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(1, long, "a", 5, "x"), (2, long + " more", "a", 5, "x"), (2, "a text found nowhere else " * 3, "b", 5, "x"), (None, long, None, 5, "x"),
            (4, "twice the same row here", "b", 5, "x"), (4, "twice the same row here", "b", 5, "x"), (5, None, "b", 5, "x"), (6, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, kept string")
    found = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert Counter(found) == Counter(docs.where("doc_id != 2 OR source = 'b'").where("doc_id IS NOT NULL").distinct().collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, no_docs, "").count() == 0
        for table in (docs, odd_docs):
            kept = stage(spark, table, "")
            assert kept.columns == table.columns
            others = table.columns[3:]
            assert {tuple(r[c] for c in others) for r in kept.collect()} <= {tuple(r[c] for c in others) for r in table.collect()}
