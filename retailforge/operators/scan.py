"""Per-group running minimum over a global sort, without gathering a group in one task.

``min_over_later`` gives every row the smallest ``value`` among rows of the same
group whose time is strictly later. A window partitioned by group would send a
group with a large share of the rows to one task. Instead the rows are sorted
globally by (group, time descending), so range partitioning splits a large
group over many tasks, and a two-pass scan carries state across partitions:

1. each partition summarises itself from an empty state (one row per partition);
2. the Spark driver folds these summaries in partition order into the state each
   partition starts from (work proportional to the partition count);
3. each partition scans its rows again, starting from that state.

Inside a task the work is vectorised over Arrow batches with numpy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import epoch_micros
from ..session import shared_dir

# The functions below run in Python workers; shipping this module by value with
# them means workers need numpy and pandas, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NONE = np.iinfo(np.int64).max
_G, _T, _V = "_scan_g", "_scan_t", "_scan_v"


@dataclass(frozen=True)
class _State:
    group: int
    t: int          # time of the latest-sorted (earliest in time) block so far
    before: int     # min value over earlier blocks of the group (strictly later times)
    last: int       # min value over the current block (equal times)


def _scan(pdf: pd.DataFrame, state: _State | None) -> tuple[np.ndarray, _State | None]:
    """Scan one sorted batch; return per-row results and the state after it."""
    n = len(pdf)
    if n == 0:
        return np.empty(0, dtype=np.int64), state
    g = pdf[_G].to_numpy(dtype=np.int64)
    t = pdf[_T].to_numpy(dtype=np.int64)
    v = pdf[_V].to_numpy(dtype=np.int64)
    starts = np.ones(n, dtype=bool)
    starts[1:] = (g[1:] != g[:-1]) | (t[1:] != t[:-1])
    block = np.cumsum(starts) - 1
    bmin = np.full(block[-1] + 1, _NONE, dtype=np.int64)
    np.minimum.at(bmin, block, v)
    bg, bt = g[starts], t[starts]
    offset = _NONE
    carried = state is not None and state.group == bg[0]
    if carried:
        if bt[0] == state.t:
            bmin[0] = min(bmin[0], state.last)
            offset = state.before
        else:
            offset = min(state.before, state.last)
    inclusive = pd.Series(bmin).groupby(bg).cummin().to_numpy(dtype=np.int64)
    exclusive = np.full_like(inclusive, _NONE)
    same = np.zeros(len(bg), dtype=bool)
    same[1:] = bg[1:] == bg[:-1]
    exclusive[1:] = np.where(same[1:], inclusive[:-1], _NONE)
    if carried:
        first_group = bg == bg[0]
        exclusive[first_group] = np.minimum(exclusive[first_group], offset)
    new_state = _State(int(bg[-1]), int(bt[-1]), int(exclusive[-1]), int(bmin[-1]))
    return exclusive[block], new_state


def _fold(state: _State | None, summary: dict) -> _State | None:
    """State after a partition, given the state before it and its own summary."""
    if not summary["rows"]:
        return state
    own = _State(summary["g"], summary["t"], summary["before"], summary["last"])
    if state is None or not summary["single"] or state.group != summary["first_g"]:
        return own
    if summary["first_t"] == state.t and summary["one_block"]:
        return _State(state.group, state.t, state.before, min(state.last, own.last))
    return _State(own.group, own.t, min(state.before, state.last, own.before), own.last)


def min_over_later(df: DataFrame, group: str, time_col: str, value: str, out: str) -> DataFrame:
    """Add ``out``: min of ``value`` over same-group rows with a strictly later ``time_col``."""
    shared_dir(df.sparkSession)
    kind = dict(df.dtypes)[time_col]
    if kind == "timestamp_ntz":
        time_us = epoch_micros(time_col)
    elif kind == "timestamp":
        time_us = F.unix_micros(F.col(time_col))
    else:
        time_us = F.col(time_col).cast("long")
    staged = (
        df.withColumn(_G, F.col(group).cast("long"))
        .withColumn(_T, time_us)
        .withColumn(_V, F.col(value).cast("long"))
        .orderBy(F.col(_G).asc(), F.col(_T).desc())
        .checkpoint(eager=True)
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, first, rows, blocks, groups = None, None, 0, 0, set()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if first is None:
                first = (int(pdf[_G].iloc[0]), int(pdf[_T].iloc[0]))
            groups.update(pdf[_G].unique().tolist()[:2])
            blocks += len(pdf[[_G, _T]].drop_duplicates())
            rows += len(pdf)
            _, state = _scan(pdf, state)
        pid = TaskContext.get().partitionId()
        if state is None:
            yield pd.DataFrame({"pid": [pid], "rows": [0], "first_g": [0], "first_t": [0], "single": [False],
                                "one_block": [False], "g": [0], "t": [0], "before": [0], "last": [0]})
            return
        yield pd.DataFrame({
            "pid": [pid], "rows": [rows], "first_g": [first[0]], "first_t": [first[1]],
            "single": [len(groups) == 1], "one_block": [blocks == 1],
            "g": [state.group], "t": [state.t], "before": [state.before], "last": [state.last],
        })

    summary_schema = ("pid int, rows long, first_g long, first_t long, single boolean, one_block boolean, "
                      "g long, t long, before long, last long")
    # One row per partition reaches the Spark driver.
    summaries = sorted((r.asDict() for r in staged.mapInPandas(summarize, summary_schema).collect()), key=lambda r: r["pid"])
    starts: dict[int, _State | None] = {}
    state = None
    for s in summaries:
        starts[s["pid"]] = state
        state = _fold(state, s)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        st = starts.get(TaskContext.get().partitionId())
        for pdf in batches:
            result, st = _scan(pdf, st)
            pdf[out] = pd.array(np.where(result == _NONE, None, result), dtype="Int64") if len(pdf) else pd.array([], dtype="Int64")
            yield pdf

    schema = T.StructType(staged.schema.fields + [T.StructField(out, T.LongType())])
    return staged.mapInPandas(apply, schema).drop(_G, _T, _V)
