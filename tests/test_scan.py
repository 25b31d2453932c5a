import random

import pytest

from retailforge.operators.scan import min_over_later


def _brute(rows):
    out = {}
    for g, t, v in rows:
        later = [v2 for g2, t2, v2 in rows if g2 == g and t2 > t]
        out.setdefault((g, t, v), min(later) if later else None)
    return out


@pytest.mark.parametrize("parts", [1, 5, 16])
def test_scan_matches_brute_force(spark, parts):
    rnd = random.Random(parts)
    # One hot group with most rows, many equal times, and a few small groups.
    rows = [(1, rnd.randint(0, 40), rnd.randint(0, 10**6)) for _ in range(600)]
    rows += [(g, rnd.randint(0, 5), rnd.randint(0, 10**6)) for g in range(2, 30) for _ in range(rnd.randint(1, 6))]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "g long, t long, v long").repartition(4)
    # Keep many small range partitions, so the hot group spans several of them.
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = min_over_later(df, "g", "t", "v", "m")
        assert result.rdd.getNumPartitions() == parts
        got = {(r.g, r.t, r.v): r.m for r in result.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _brute(rows)
