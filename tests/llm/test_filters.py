"""Filter interactions against a plain simulation of every order."""

import random
import re
from itertools import permutations

from retailforge.llm.filter_audit import audit_orders, failure_combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failures(text: str) -> set[str]:
    words = WORD.findall(text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {name for name, failed in found.items() if failed}


def _plain(rows, labels):
    """Apply the filters one after another to lists of documents."""
    failed, text_of = {}, {i: t or "" for i, t, _ in rows}
    for i, text in text_of.items():
        failed[i] = _failures(text) | ({"E"} if any(j < i and other == text for j, other in text_of.items()) else set())
    out, parts = {}, {s or "" for _, _, s in rows}
    for part in parts:
        own = [i for i, _, s in rows if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed[i] for i in own) - len(gone), sum(failed[i] == {name} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(shapley[key[1][key[2] - 1]])
    return out


def _documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        text = " ".join(rng.sample(words, rng.choice([10, 49, 50, 60])) + ["w1"] * rng.choice([0, 0, 40]))
        text += rng.choice(["", "", " $", " " + "X" * 30])
        rows.append((i * 3, rng.choice([text, text, rows[i // 2][1] if i else text]), rng.choice(["a", "b", None])))
    return rows + [(1000, None, "a"), (1001, "", "only"), (1002, "\n\t ", None)]


SCHEMA = "doc_id long, text string, source string"


def test_every_order_equals_a_simulation(spark):
    rows = _documents()
    labels = {i: (n % 2, n % 3 == 0 and 1 or 0) for n, (i, _, _) in enumerate(rows) if n % 4}
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_orders(failure_combinations(spark.createDataFrame(rows, SCHEMA).repartition(5), marks)).collect()
    want = _plain(rows, labels)
    assert len(got) == len(want) == 600 * 4
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] == want[r.part, r.filter_order, r.step]


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_combinations(spark.createDataFrame([], SCHEMA), none)).count() == 0
    # Rows of one id count once, rows without an id each; labels without a document count nowhere.
    rows = [(1, "same", "a"), (1, "same", "a"), (2, "same", "a"), (None, "same", "a"), (None, "same", "a")]
    marks = spark.createDataFrame([(2, 1, None), (9, 1, 1)], none.schema)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n", "'x' AS failures")
    found = {r.failures: (r.n, r.good, r.toxic) for r in failure_combinations(docs, marks).collect()}
    assert found == {0b00001: (3, 0, 0), 0b10001: (1, 1, 0)}
