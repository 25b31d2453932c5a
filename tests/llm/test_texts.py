"""Text operators against plain Python versions, over small tables with odd rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailforge.llm.host_quality import distrusted_hosts, judge_documents
from retailforge.llm.language_model import score_texts
from retailforge.llm.piece_sampling import decode_pieces, model_path, sample_pieces
from retailforge.llm.repeated_spans import remove_repeated_spans
from retailforge.llm.similar_texts import adaptive_join, link_similar, similar_sets
from retailforge.llm.token_counts import longest_within, token_counts, tokens_at
from retailforge.llm.token_files import decode_block, encode_block, frequencies, read_token_files, write_token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def library(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(TOKENIZERS, name))


def test_prefix_counts_match_the_tokenizer(odd_docs):
    tokenizer = library("byte_bpe_50k.json")
    found = token_counts(odd_docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), [4], prefixes=True)
    found = found.withColumn("at_two", tokens_at(F.col("prefix_tokens"), F.lit(2))).withColumn("fit", longest_within(F.col("prefix_tokens"), F.lit(4)))
    texts = {t.doc_id: t.text for t in odd_docs.collect() if t.doc_id != 3 and t.doc_id is not None}
    for row in found.collect():
        if row.doc_id not in texts:
            continue
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False)) and row.n_bytes == len(text.encode())
        assert row.fit == row.fits[0]
        for end in range(0, len(text) + 1, 1 + len(text) // 60):
            assert row.prefix_tokens[end] == len(tokenizer.encode(text[:end], add_special_tokens=False)), (text[:end],)


def test_repeated_spans_match_a_plain_search(spark, odd_docs):
    rows = odd_docs.collect()
    rank = lambda r: math.inf if r.doc_id is None else r.doc_id
    first = {}
    for r in rows:
        own = words(r.text)
        for i in range(len(own) - 12):
            key = tuple(own[i:i + 13])
            first[key] = min(first.get(key, math.inf), rank(r))
    want = Counter()
    for r in rows:
        own = words(r.text)
        gone = {i + k for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < rank(r) for k in range(13)}
        want[r.doc_id, len(own), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    found = remove_repeated_spans(odd_docs)
    assert found.columns[:5] == odd_docs.columns
    assert Counter((r.doc_id, r.n_words, " ".join(words(r.text))) for r in found.collect()) == want


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (2, 50)])
def test_similar_texts_match_all_pairs(odd_docs, length, percent):
    rows = [r for r in odd_docs.collect() if r.doc_id is not None and r.doc_id != 3]
    sets = {}
    for r in rows:
        own = words(lowered(r.text))
        sets[r.doc_id] = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} or ({tuple(own)} if own else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: r for r in link_similar(odd_docs.where("doc_id != 3"), length, percent).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_adaptive_prefixes_lose_no_component():
    rng = np.random.default_rng(5)
    base = np.array([rng.choice(10_000, 60, replace=False) for _ in range(12)])
    sets = []
    for i in range(200):  # families of copies with a few changed members
        own = base[i % 12].copy()
        own[rng.choice(60, rng.integers(0, 9), replace=False)] = rng.integers(10_000, 20_000, 1)
        sets.append(np.unique(own))
    counts = Counter(int(t) for s in sets for t in s)
    shared = [np.array(sorted((t for t in s.tolist() if counts[t] > 1), key=lambda t: (counts[t], t)), np.int64) for s in sets]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))

    def components(links):
        label = list(range(len(sets)))
        for _ in range(len(sets)):
            before = list(label)
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
            if before == label:
                return label

    every = [(a, b) for a in range(len(sets)) for b in range(a) if near(sets[a], sets[b])]
    found = adaptive_join(np.array([len(s) for s in sets]), shared, 80)
    assert all(near(sets[a], sets[b]) for a, b in found) and components(found) == components(every)


def test_links_do_not_depend_on_the_order_of_rows(spark):
    """Forty sets, each similar to many others, can be connected in many ways; a repeated task must choose the same."""
    rows = [(i * 37 % 41, 20, [t for t in range(20) if t != i % 20], 19) for i in range(40)]
    found = [sorted(map(tuple, similar_sets(spark.createDataFrame(x, "node long, n_shingles long, shared array<long>, held long").coalesce(1), 80).collect()))
             for x in (rows, rows[::-1], rows[17:] + rows[:17])]
    assert len(found[0]) == 39 and found[0] == found[1] == found[2]


def test_quality_verdicts(odd_docs):
    found = judge_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        own = words(r.text)
        covered = {i + k for i in range(len(own) - 2) for k in range(3)} if len(set(own)) == 1 and len(own) > 3 else None
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", r.text or "")))
        if covered is not None:
            assert r.n_repeat_words == len(covered)
        if r.text and r.text.startswith("same line"):
            assert r.n_dup_lines == 1
        assert r.base_failed == (len(own) < 50 or 100 * r.n_repeat_words > 50 * len(own)) and not (r.base_failed and r.kept)


def test_hosts_decide_on_doubtful_texts(spark):
    """Made-up texts: a few symbols pass on a host with a usual record only, many on none."""
    clean = " ".join(f"word{i}" for i in range(60))
    doubtful, junk = clean + " | | | | | | | |", clean + " #" * 40
    rows = [(host, clean) for host in ("good", "fair", "bad") for _ in range(40)] + [("fair", "too short")] * 2 + [("good", "too short")] * 2
    rows += [("bad", junk)] * 30 + [(host, text) for host in ("good", "bad") for text in (doubtful, junk)]
    found = {(r.source, r.text): r.kept for r in judge_documents(spark.createDataFrame(rows, "source string, text string")).collect()}
    assert found["good", doubtful] and not found["bad", doubtful]
    assert found["good", clean] and found["bad", clean] and not found["good", junk]


def test_hosts_of_all_sizes_are_judged_by_how_sure_their_record_is(spark):
    """Made-up hosts: 60 usual ones, a large one slightly worse, a large one much worse and a tiny one with one failure."""
    rows = [(f"usual{h}", 1000, 40 + 20 * (h % 2)) for h in range(60)] + [("slightly", 1000, 52), ("much", 1000, 200), ("tiny", 2, 1)]
    hosts = spark.createDataFrame(rows, "source string, n int, bad int")
    measured = hosts.withColumn("i", F.explode(F.sequence(F.lit(1), "n"))).select(
        "source", F.when(F.col("i") <= F.col("bad"), 10).otherwise(100).alias("n_words"), (F.col("n_words") * 5).alias("word_chars"),
        *[F.lit(0).alias(c) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")])
    assert [r[0] for r in distrusted_hosts(measured).collect()] == ["much"]
    assert distrusted_hosts(measured.where("source LIKE 'usual%' AND source LIKE '%0'")).count() == 0


def test_scores(odd_docs):
    held = F.col("doc_id") % 4 == 1
    found = score_texts(odd_docs, held).collect()
    rows = [(lowered(r.text), r.doc_id is not None and r.doc_id % 4 == 1) for r in odd_docs.collect()]
    counts = Counter(w for text, out in rows if not out for w in [*words(text), "\n"])
    total = sum(counts.values())
    want = Counter((out, round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*words(text), "\n"]), 4)) for text, out in rows)
    assert Counter((r.held_out, round(r.base_score, 4)) for r in found) == want
    assert all(r.score < 0 and r.train_tokens == total for r in found)


def test_shuffled_words_score_lower(spark):
    """Made-up texts in which most words have a usual successor, some held out, and these again in random order."""
    rng = np.random.default_rng(2)
    names = "the old cat sat on a red mat and ate its fish".split()
    texts = []
    for _ in range(60):
        at = np.cumsum(np.where(rng.random(60) < 0.9, 1, rng.integers(2, 9, 60))) % len(names)
        texts.append([names[k] for k in at])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(rng.permutation(texts[i]))) for i in range(10)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.expr("doc_id < 10 OR doc_id >= 100")).collect()}
    for i in range(10):
        assert math.isclose(found[i].base_score, found[100 + i].base_score) and found[i].score > found[100 + i].score + 10


def test_byte_model_is_a_distribution(spark):
    """After any known context, the chances of all 256 bytes sum up to one."""
    from retailforge.llm.language_model import log_chances
    rng = np.random.default_rng(1)
    contexts = np.unique(rng.integers(97, 100, (40, 7), dtype=np.uint8), axis=0).astype(np.uint64)
    packed = sum(contexts[:, k] << np.uint64(8 * (7 - k)) for k in range(7))
    keys = np.sort((packed[:, None] | np.arange(256, dtype=np.uint64)).ravel())
    counts = np.where((keys & np.uint64(255) > 96) & (keys & np.uint64(255) < 101), rng.integers(0, 4, len(keys)), 0)
    pairs = np.zeros((256, 256), np.int64)
    np.add.at(pairs, ((keys >> np.uint64(56)).astype(int), (keys & np.uint64(255)).astype(int)), counts)
    sums = (10 ** log_chances(keys, counts, pairs)).reshape(-1, 256).sum(axis=1)
    assert np.allclose(sums, 1)


def test_token_blocks_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 300, 400_000):
        ids = (rng.zipf(1.3, n) % 5000).astype(np.uint32)
        model = frequencies(np.bincount(ids, minlength=5000))
        block = encode_block(ids, model)
        assert np.array_equal(decode_block(block, model), ids)
        for at in range(len(block.places)):
            assert np.array_equal(decode_block(block, model, at), ids[at * 128 * block.lanes:])
        if n:
            with pytest.raises(ValueError):
                decode_block(block._replace(crc32=block.crc32 ^ 1), model)


def test_token_files_match_the_tokenizer(spark, odd_docs, tmp_path):
    name, path = "word_bpe_49k.json", f"file://{tmp_path}/tokens"
    docs = odd_docs.where("doc_id != 3")
    write_token_files(docs, path, os.path.join(TOKENIZERS, name))
    tokenizer, at = library(name), 0
    found = {r.doc_id: r for r in read_token_files(spark.newSession(), path).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        own = found[r.doc_id]
        assert (own.start, own.n_tokens, own.ids_crc32, own.ids) == (at, len(ids), zlib.crc32(ids.tobytes()), ids.tolist())
        at += len(ids)


def test_sampled_pieces_are_lossless_and_repeatable(odd_docs):
    one = sample_pieces(odd_docs, model_path())
    texts = Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert Counter((r.doc_id, r.text) for r in decode_pieces(one, model_path()).collect()) == texts
    assert all(r.lossless for r in one.collect())
    again = sample_pieces(odd_docs.repartition(5), model_path())
    key = lambda df: sorted((r.doc_id or -1, r.pieces) for r in df.collect())
    assert key(one) == key(again) != key(sample_pieces(odd_docs, model_path(), seed=2))


def test_empty_tables(spark, no_docs, tmp_path):
    assert token_counts(no_docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0
    assert remove_repeated_spans(no_docs).count() == 0
    assert link_similar(no_docs).count() == 0
    assert judge_documents(no_docs).count() == 0
    assert score_texts(no_docs, F.lit(False)).count() == 0
    assert sample_pieces(no_docs, model_path()).count() == 0
    path = f"file://{tmp_path}/none"
    write_token_files(no_docs, path, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert read_token_files(spark, path).count() == 0
