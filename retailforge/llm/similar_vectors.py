"""Link nearly parallel vectors through spherical-cap filters."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.parquet import read_table
from .classes import class_components

COSINE = 0.9
FILTERS_EACH = 24  # of each set
MISSED = 1 / 1500  # the chance that two vectors just at the limit share no filter, at most
PAIRS = 5000  # tried to measure that chance
MEMBERS = 16  # unrelated vectors that share a filter, about
BLOCK = 2048  # vectors of one filter compared at once


def filter_codes(dim: int, vectors: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray, float]:
    """Random unit vectors in either half of the space, and the least sum that passes.

    Every pair of one code from each half is a filter direction. There are so many that a
    vector passes ``FILTERS_EACH`` of them and a filter holds ``MEMBERS`` unrelated vectors
    on average, however many vectors there are. The space is cut in half at random, so that
    all pairs of vectors with one cosine have the same chance to share a filter.
    """
    rng = np.random.default_rng([seed, dim])
    side = max(8, int(np.ceil(np.sqrt(vectors * FILTERS_EACH / MEMBERS))))
    axes, _ = np.linalg.qr(rng.standard_normal((dim, dim)))
    codes = []
    for half in (axes[:dim // 2], axes[dim // 2:]):
        c = rng.standard_normal((side, len(half)))
        codes.append(c / np.linalg.norm(c, axis=1, keepdims=True) @ half)
    share = min(0.5, FILTERS_EACH / side**2)
    return codes[0], codes[1], NormalDist().inv_cdf(1 - share) * float(np.sqrt(2 / dim))


def passed_filters(vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray, float]) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) whose product reaches the limit, by row and filter.

    A vector that few filters exceed takes the limit of its ``FILTERS_EACH`` best ones, so
    that none is left with little chance to meet its neighbours. Codes of the first half
    that miss the limit even with the best second half are skipped.
    """
    first, second, limit = codes
    a, b = vectors @ first.T, vectors @ second.T
    # The k-th largest sum is that of an i-th and a j-th largest part with i * j <= k.
    best_a, best_b = (-np.sort(-x, axis=1)[:, :FILTERS_EACH] for x in (a, b))
    i, j = np.nonzero(np.outer(np.arange(1, best_a.shape[1] + 1), np.arange(1, best_b.shape[1] + 1)) <= FILTERS_EACH)
    limits = np.minimum(limit, -np.sort(-(best_a[:, i] + best_b[:, j]), axis=1)[:, FILTERS_EACH - 1])
    row, i = np.nonzero(a + b.max(axis=1, keepdims=True) >= limits[:, None])
    rows, filters = [], []
    for at in range(0, len(row), 4096):
        span = slice(at, at + 4096)
        k, j = np.nonzero(b[row[span]] >= (limits[row[span]] - a[row[span], i[span]])[:, None])
        rows.append(row[span][k])
        filters.append(i[span][k] * len(second) + j)
    return (np.concatenate(rows), np.concatenate(filters)) if rows else (row, i)


def shared_filter(x: np.ndarray, y: np.ndarray, codes: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Whether each row of ``x`` passes a filter that the same row of ``y`` passes."""
    row, found = passed_filters(np.concatenate([x, y]), codes)
    _, first, times = np.unique(np.stack([row % len(x), found]), axis=1, return_index=True, return_counts=True)
    return np.bincount(row[first[times > 1]] % len(x), minlength=len(x)) > 0


def random_pairs(rng: np.random.Generator, count: int, dim: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in random directions, and for each another one at ``cosine``."""
    x, away = rng.standard_normal((2, count, dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return x, cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * away


def sets_needed(dim: int, vectors: int, cosine: float) -> int:
    """How many sets of filters keep the chance to miss a pair at ``cosine`` within ``MISSED``.

    The more vectors, the narrower the filters and the more pairs one set misses. Sets miss
    a pair independently of each other, so the chance falls as a power of their number. That
    of one set is measured on random pairs and taken two standard errors higher.
    """
    if dim == 1 or vectors < 2:
        return 1
    codes, rng, missed = filter_codes(dim, vectors, 0), np.random.default_rng(dim), 0
    for _ in range(0, PAIRS, 125):
        missed += 125 - np.count_nonzero(shared_filter(*random_pairs(rng, 125, dim, cosine), codes))
    chance = min((missed + 2 * np.sqrt(missed + 1) + 1) / PAIRS, 1 - 1 / PAIRS)
    return int(np.ceil(np.log(MISSED) / np.log(chance)))


def unit_vectors(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def new_links(vectors: np.ndarray, filters: list[np.ndarray], apart: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of one filter are linked, and which of these links no smaller common filter finds.

    ``filters``: the smaller ones that each vector passes.
    """
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if apart is not None:
        linked &= apart[:, None] != apart[None, :]
    if not linked.any():
        return linked, linked
    member = np.repeat(np.arange(len(filters)), [len(x) for x in filters])
    smaller = np.concatenate(filters)
    _, column, times = np.unique(smaller, return_inverse=True, return_counts=True)
    both = times[column] > 1
    table = np.zeros((len(vectors), int(column.max(initial=-1)) + 1), np.float32)
    table[member[both], column[both]] = 1
    return linked, linked & ~(table @ table.T > 0)


def link_vectors(df: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of ``df``.

    ``n_links`` counts the other rows found with a cosine of at least ``cosine`` in double
    precision, ``component_id`` is the smallest id that links reach and ``kept`` marks it.
    No pair below the limit is linked. A pair just at the limit is missed once in 1,500
    times at most, however many vectors there are, and closer pairs hardly ever: larger
    tables get more sets of filters.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, link with
    nothing; neither do vectors of different lengths. Equal vectors are compared once and
    counted as often as they occur. A filter with many vectors is cut into blocks, of
    which every two meet.
    """
    number = F.col("vector")
    sound = F.coalesce(F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(number, lambda x: x != 0), F.lit(False))
    # Every vector is sent to all its filters: as it came, single precision takes half the room.
    kind = "array<float>" if dict(df.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("vector")))
    classes = checkpointed(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    counts = {r["dim"]: r["n"] for r in classes.groupBy(F.size("vector").alias("dim")).agg(F.count(F.lit(1)).alias("n")).collect()}
    sets = {dim: sets_needed(dim, n, cosine) for dim, n in counts.items()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {}
        for batch in batches:
            vectors = batch["vector"]
            lengths = pc.list_value_length(vectors).to_numpy()
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                for at in range(0, len(own), 1024):
                    part = batch.take(pa.array(own[at:at + 1024]))
                    x = unit_vectors(part["vector"].flatten().to_numpy().reshape(-1, dim))
                    if dim not in codes:
                        codes[dim] = [filter_codes(int(dim), counts[dim], 1 + k) for k in range(sets[dim])]
                    passed = [passed_filters(x, own_set) for own_set in codes[dim]]
                    row = np.concatenate([rows for rows, _ in passed])
                    found = np.concatenate([k * len(codes[dim][0][0])**2 + filters for k, (_, filters) in enumerate(passed)])
                    order = np.argsort(row, kind="stable")
                    row, found = row[order], found[order]
                    begins = np.searchsorted(row, np.arange(len(part)))[row]
                    smaller = np.arange(len(row)) - begins  # how many; a row's filters are in order
                    ends = np.r_[0, np.cumsum(smaller)]
                    inside = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], smaller)
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[inside], pa.int64()))
                    taken = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.int64()), pa.array(np.full(len(row), dim), pa.int32()), part["node"].take(taken),
                         part["copies"].take(taken), part["vector"].take(taken), lists],
                        names=["filter", "dim", "node", "copies", "vector", "smaller"])

    sent = classes.select("node", "copies", "vector").mapInArrow(
        send, f"filter long, dim int, node long, copies long, vector {kind}, smaller array<long>")
    large = sent.groupBy("filter", "dim").count().where(F.col("count") > BLOCK).select(
        "filter", "dim", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    bins = 1 + sum(n * sets[dim] for dim, n in counts.items()) * FILTERS_EACH // 20_000
    placed = sent.join(large, ["filter", "dim"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("side", F.pmod("node", "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = placed.select("filter", "dim", "node", "copies", "vector", "smaller", "side", F.least("side", "other").alias("low"),
                        F.greatest("side", "other").alias("high"), F.pmod(F.xxhash64("filter", "dim"), F.lit(bins)).alias("bin"))

    def compare(table: pa.Table) -> pa.Table:
        node, copies, side, place = (table[c].to_numpy() for c in ("node", "copies", "side", "filter"))
        dims = table["dim"].to_numpy()
        apart = table["low"][0].as_py() != table["high"][0].as_py()
        vectors, smaller = table["vector"].to_pandas().to_numpy(), table["smaller"].to_pandas().to_numpy()
        order = np.lexsort((dims, place))
        edges = np.flatnonzero((np.diff(place[order]) != 0) | (np.diff(dims[order]) != 0)) + 1
        out = []
        for own in np.split(order, edges):
            if len(own) < 2:
                continue
            linked, new = new_links(unit_vectors(np.stack(vectors[own])), list(smaller[own]), side[own] if apart else None, cosine)
            if not linked.any():
                continue
            label = np.arange(len(own))
            while True:
                near = np.minimum(label, np.where(linked, label[None, :], len(own)).min(axis=1))
                if (near == label).all():
                    break
                label = near
            some = linked.any(axis=1)
            out.append((node[own][some], (new @ copies[own])[some], node[own][label][some]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("src", "links", "dst"), columns, strict=True)))

    found = checkpointed(met.groupBy("bin", "low", "high").applyInArrow(compare, "src long, links long, dst long"))
    components = class_components(classes, found.select("src", "dst").where("src != dst").distinct())
    links = found.groupBy("src").agg(F.sum("links").alias("links")).withColumnRenamed("src", "node")
    summary = checkpointed(classes.select("node", "copies").join(links, "node", "left").join(components, "node"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(summary, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_parallel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and component at a cosine of 0.9."""
    return link_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
