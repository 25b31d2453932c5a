"""Link documents whose sets of word n-grams (shingles) are nearly equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpointed
from ..sources.parquet import read_table
from .classes import class_components
from .exchange import Question, ask_corpus, in_chunks
from .words import Words, scrambled, split_words, windows

SHINGLE = 5
PERCENT = 80
MOST_MATCHES = 8
GROUP_TOKENS = 2_000_000  # shingles compared in one task at once
CHECK_COST = 20.0  # of comparing two sets, in steps through an inverted list
_SALTS = 32


def shingles(words: Words, length: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row: (row, hash), by row. A shorter text is one shingle as a whole."""
    hashes, at = windows(words, length)
    found, owners = [hashes], [words.rows[at]]
    counted = np.bincount(words.rows, minlength=rows)
    for short in range(1, length):
        hashes, at = windows(words, short)
        whole = counted[words.rows[at]] == short
        found.append(hashes[whole])
        owners.append(words.rows[at][whole])
    keys, owner = np.concatenate(found), np.concatenate(owners)
    _, first = np.unique(keys ^ scrambled(owner), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return owner[first], keys[first]


def shared_shingles(docs: DataFrame, length: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, n_shingles, node, shared) per document.

    ``node`` names the set of shingles. ``shared`` lists the shingles that other documents
    hold too, rarest first; it is null where so few are shared that no other set can be
    similar enough. Frequencies are counted over all documents.
    """
    def ask(table: pa.Table) -> list[Question]:
        _, keys = shingles(split_words(table[text_col], lower=True), length, len(table))
        distinct, counts = np.unique(keys, return_counts=True)
        # Half a hash will do: a coincidence only makes a shingle seem more frequent, to all alike.
        return [Question((distinct >> np.uint64(32)).astype(np.uint32), counts, distinct)]

    def answer(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, index = np.unique(keys, return_inverse=True)
        return np.bincount(index, values)[index].clip(0, 2**32 - 1).astype(np.uint32), np.zeros(1)

    def finish(table: pa.Table, replies: list[np.ndarray], _) -> pa.Table:
        rows, keys = shingles(split_words(table[text_col], lower=True), length, len(table))
        held = replies[0][np.unique(keys, return_inverse=True)[1]]
        n = np.bincount(rows, minlength=len(table))
        names = np.zeros(len(table), np.uint64)
        begins = np.r_[0, np.cumsum(n)[:-1]]
        if len(keys):
            names[n > 0] = np.add.reduceat(scrambled(keys), begins[n > 0])
        common = np.bincount(rows[held > 1], minlength=len(table))
        usable = (n > 0) & (100 * common >= percent * n)
        chosen = np.flatnonzero((held > 1) & usable[rows])
        chosen = chosen[np.lexsort((keys[chosen], held[chosen], rows[chosen]))]
        ends = np.r_[0, np.cumsum(np.where(usable, common, 0))]
        shared = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[chosen].view(np.int64)), mask=pa.array(~usable))
        return pa.table({"id": table[id_col], "text_hash": table["text_hash"], "n_shingles": n, "node": scrambled(names + n.astype(np.uint64)).view(np.int64), "shared": shared})

    narrow = docs.select(F.col(id_col).cast("long"), text_col, F.xxhash64(text_col).alias("text_hash"))
    return ask_corpus(in_chunks(narrow, id_col, text_col), ask, [answer], finish, "id long, text_hash long, n_shingles long, node long, shared array<long>")


def adaptive_join(sizes: np.ndarray, sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all sets connected by Jaccard similarity >= ``percent``.

    ``sets`` hold shared shingles in one common order, rarest first; ``sizes`` count the
    unshared ones too, which come before them. Two similar sets of n shingles have at least
    m of the first n - ceil(n * percent / 100) + m in common, for any m. Each set chooses
    the m with the least estimated cost, the inverted lists to step through plus the
    candidates they can yield, and only sets with the smaller of both m in common are
    compared. Pairs already connected need no comparison. ``side``: if given, only sets of
    different sides are compared.
    """
    lengths = np.array([len(x) for x in sets])
    begins = np.r_[0, np.cumsum(lengths)]
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    frequency = np.bincount(flat)
    matches, prefixes = np.zeros(len(sets), np.int64), []
    for i, n in enumerate(sizes):
        own = flat[begins[i]:begins[i + 1]]
        overlap = -(-percent * n // 100)
        choice = np.arange(1, min(MOST_MATCHES, overlap) + 1)
        length = np.minimum(n - overlap + choice - (n - len(own)), len(own))
        choice, length = choice[length >= choice], length[length >= choice]
        if not len(choice):
            prefixes.append(own[:0])
            continue
        steps = np.cumsum(frequency[own[:length[-1]]] - 1)[length - 1]
        best = int(np.argmin(steps + CHECK_COST * steps / choice))
        matches[i] = choice[best]
        prefixes.append(own[:length[best]])
    lists: dict[int, list[int]] = {}
    leader = list(range(len(sets)))

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    links, mine = [], np.zeros(len(names), bool)
    for i in np.argsort(sizes, kind="stable"):
        met = [lists[t] for t in prefixes[i].tolist() if t in lists]
        if met:
            others, counts = np.unique(np.concatenate(met), return_counts=True)
            able = (counts >= np.minimum(matches[others], matches[i])) & (100 * sizes[others] >= percent * sizes[i])
            if side is not None:
                able &= side[others] != side[i]
            others = others[able][np.argsort(-counts[able], kind="stable")]
            mine[flat[begins[i]:begins[i + 1]]] = True
            for j in others.tolist():
                if (a := lead(i)) != (b := lead(j)):
                    both = int(np.count_nonzero(mine[flat[begins[j]:begins[j + 1]]]))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        leader[a] = b
                        links.append((int(i), j))
            mine[flat[begins[i]:begins[i + 1]]] = False
        for t in prefixes[i].tolist():
            if frequency[t] > 1:
                lists.setdefault(t, []).append(int(i))
    return links


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that connect all similar sets of (node, n_shingles, shared, held); ``held`` is the size of ``shared``."""
    shortest = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 - (F.col("n_shingles") - F.size("shared"))
    # Sets that never share a token of their shortest prefixes are never compared, so
    # neighbourhoods of such tokens can be joined apart. Frequent tokens are salted.
    tokens = sets.where(shortest > 0).select("node", F.explode(F.slice("shared", F.lit(1), shortest.cast("int"))).alias("token"))
    salted = tokens.withColumn("near", F.min("node").over(Window.partitionBy("token", F.pmod("node", F.lit(_SALTS)))))
    stars = salted.select("token", "near").distinct().withColumn("far", F.min("near").over(Window.partitionBy("token")))
    edges = salted.select(F.col("node").alias("src"), F.col("near").alias("dst")).union(stars.select("near", "far"))
    near = sets.join(connected_components(edges.where("src != dst").distinct()), "node")

    # Neighbourhoods are dealt into groups; one too large for a task is cut into blocks, and every two blocks meet.
    total = sets.agg(F.sum("held")).first()[0] or 0
    groups = 1 + total // GROUP_TOKENS
    blocks = near.groupBy("component").agg(F.ceil(F.sum("held") / GROUP_TOKENS).cast("int").alias("blocks"))
    placed = near.join(blocks, "component").withColumn("side", F.pmod("node", "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "n_shingles", "shared", "side", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
        .otherwise(F.col("component")).alias("group"), F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))

    def join(table: pa.Table) -> pa.Table:
        # Which links connect a group depends on the order of its rows; a task run again must find the same.
        table = table.take(np.argsort(table["node"].to_numpy()))
        nodes = table["node"].to_numpy()
        shared = table["shared"].combine_chunks()
        shared = shared if isinstance(shared, pa.ListArray) else pa.concat_arrays(shared.chunks)
        ends, values = shared.offsets.to_numpy(), shared.values.to_numpy()
        apart = table["low"][0].as_py() != table["high"][0].as_py()
        links = adaptive_join(table["n_shingles"].to_numpy(), [values[a:b] for a, b in zip(ends, ends[1:], strict=False)],
                              percent, table["side"].to_numpy() if apart else None)
        pairs = nodes[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return met.groupBy("group", "low", "high").applyInArrow(join, "src long, dst long")


def link_similar(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, text_hash, n_shingles, component_id, kept) for every row of ``docs``.

    Words are compared without regard to the case of A-Z. Two documents link when their
    sets of ``length``-word shingles have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id that links reach, its own included. A text of fewer
    words is one shingle; one without words, or null, has none and links with nothing.
    Equal sets are compared once, whatever the number of copies. A row without an id
    takes part, but names no component unless all its component lacks ids.

    ``kept`` marks one text of each component, that of the smallest id, and all texts that
    link with nothing. Where different texts have one id, ``text_hash`` (xxhash64) tells them
    apart; rows equal in id and text are kept or not together.
    """
    texts = checkpointed(shared_shingles(docs, length, percent, id_col, text_col))
    sets = checkpointed(texts.where("shared IS NOT NULL").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared")).withColumn("held", F.size("shared").cast("long")))
    found = class_components(sets, similar_sets(sets, percent)).withColumnRenamed("component_id", "first")
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return texts.drop("shared").join(found, "node", "left").select(
        F.col("id").alias(id_col), "text_hash", "n_shingles", F.coalesce("first.id", "id").alias("component_id"),
        (F.col("first").isNull() | is_first).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of four-word shingles and its component at 85 percent similarity."""
    return link_similar(read_table(spark, data_dir, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id", "kept")
