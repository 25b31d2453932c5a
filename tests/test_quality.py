import random
import re

import pytest
from pyspark.sql import functions as F

from retailforge.plans import quality as Q
from retailforge.operators.components import connected_components

from .oracle import assert_same, duck

CASES = [
    (Q.verify_retail_integrity, Q.VERIFY_RETAIL_INTEGRITY_SQL),
    (Q.table_key_ranges, Q.TABLE_KEY_RANGES_SQL),
    (Q.invalid_state_codes, Q.INVALID_STATE_CODES_SQL),
    (Q.duplicate_customer_emails, Q.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (Q.inactive_customers, Q.INACTIVE_CUSTOMERS_SQL),
    (Q.stores_without_orders, Q.STORES_WITHOUT_ORDERS_SQL),
    (Q.email_domain_counts, Q.EMAIL_DOMAIN_COUNTS_SQL),
    (Q.normalize_customer_phones, Q.NORMALIZE_CUSTOMER_PHONES_SQL),
    (Q.key_gaps, Q.KEY_GAPS_SQL),
    (Q.check_customer_keys, Q.CHECK_CUSTOMER_KEYS_SQL),
    (Q.stamp_age_by_table, Q.STAMP_AGE_BY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_integrity_has_eighteen_rules(spark, sf001):
    assert Q.verify_retail_integrity(spark, sf001).count() == 18


def _py_email(e):
    if e is None:
        return None
    e = e.strip().lower()
    return e or None


def _py_phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if len(d) > 11 and d.startswith("55"):
        d = d[2:]
    d = d.lstrip("0")
    return d if len(d) >= 10 else None


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for cid, _, _ in rows:
        parent[cid] = cid
    for idx in (1, 2):
        first = {}
        for r in rows:
            k = r[idx]
            if k is None:
                continue
            if k in first:
                union(first[k], r[0])
            else:
                first[k] = r[0]
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_clusters_match_union_find(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{data_dir}/clientes.parquet").select("id_cliente", "email", "telefone").collect()
    rows = [(r.id_cliente, _py_email(r.email), _py_phone(r.telefone)) for r in raw]
    want = _brute_clusters(rows)
    got = {r.id_cliente: (r.grupo, r.tamanho) for r in Q.customer_duplicate_clusters(spark, data_dir).collect()}
    assert got == want


def test_status_key_strips_every_unicode_space(spark):
    # Every character Python treats as white space is removed around a status.
    from retailforge.functions.text import status_key
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    df = spark.createDataFrame([(f"{ch}Pago{ch}",) for ch in spaces], "status string")
    assert {r[0] for r in df.select(status_key("status")).collect()} == {"pago"}


def test_components_chain(spark):
    # A long chain needs several rounds; every node ends in component 1.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "src long, dst long")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == {i: 1 for i in range(1, 41)}


def test_components_of_edges_that_differ_when_read_again(spark):
    """Each of 200 nodes is linked with node 0, in a direction drawn anew at every reading."""
    drawn = F.udf(lambda: random.random() < 0.5, "boolean").asNondeterministic()
    edges = spark.range(1, 201).withColumn("forward", drawn()).selectExpr("if(forward, 0, id) AS src", "if(forward, id, 0) AS dst")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == dict.fromkeys(range(201), 0)


def test_key_gaps_edge_cases(spark):
    from retailforge.plans.quality import gaps_in_keys
    df = spark.createDataFrame([(k,) for k in [1, 2, 5, 6, 10, 12, None, 12]], "id long")
    got = sorted(tuple(r)[1:] for r in gaps_in_keys(df, "id", "t").collect())
    assert got == [(3, 4, 2), (7, 9, 3), (11, 11, 1)]
    dense = spark.createDataFrame([(k,) for k in range(1, 50)], "id long")
    assert gaps_in_keys(dense, "id", "t").count() == 0
    empty = spark.createDataFrame([], "id long")
    assert gaps_in_keys(empty, "id", "t").count() == 0


def test_a_shared_email_is_linked_in_slices(spark):
    """Half of all customers share one address; no slice of it, and so no task, holds many of them."""
    keyed = spark.range(20_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'a@b' ELSE concat('c', id) END AS email")
    edges = Q._star_edges(keyed, "email", "id").where("src != dst")
    assert edges.count() == 9_999
    assert {r.component for r in Q.connected_components(edges).select("component").distinct().collect()} == {0}
    busiest = edges.groupBy("dst").count().agg({"count": "max"}).first()[0]
    assert busiest < 400


def test_components_of_a_chain_in_random_order(spark):
    """Groups of equal labels move together, so the rounds grow with the logarithm of a chain's length, not with the length."""
    ids = random.Random(5).sample(range(10_000), 300)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    labels = {r.node: r.component for r in connected_components(edges, max_rounds=12).collect()}
    assert labels == dict.fromkeys(ids, min(ids))
