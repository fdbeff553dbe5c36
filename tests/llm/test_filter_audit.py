"""The filter audit against a brute-force version.  All texts are made up for the tests."""

import random
import re
from itertools import permutations

from panelcast.llm import filter_audit

DOCS = "doc_id long, text string, source string, id string, n long, fails string"


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        f for f, bad in (
            ("A", len(words) < 200),
            ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
            ("D", re.search("[#$%&*|]", text)),
        ) if bad
    }


def expected(docs, good, toxic):
    far = 2**63
    low = {}
    for i, text, *_ in docs:
        low[text or ""] = min(low.get(text or "", far), far if i is None else i)
    rows = [(i, s or "", failed(t or "") | ({"E"} if (far if i is None else i) > low[t or ""] else set())) for i, t, s, *_ in docs]
    out = set()
    for part in {s for _, s, _ in rows}:
        mine = [(i, f) for i, s, f in rows if s == part]
        gone = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                here = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                gone[name] += len(here)
                every = [f for _, f in mine if name in f]
                steps.append((part, "".join(order), step, len(left), len(here), len(every) - len(here), every.count({name}),
                              sum(i in good for i in here), sum(i in toxic for i in here)))
        out |= {(*s, gone[s[1][s[2] - 1]]) for s in steps}
    return out


def some_docs():
    rng = random.Random(5)
    texts = [None, "", " \n", "short", "A" * 300, "Été | x", "w " * 250, " ".join(f"w{i}" for i in range(400)), "x\x00y " * 30000]
    texts += [" ".join(f"{rng.choice('aAbB')}{rng.randrange(k)}" for _ in range(n)) + rng.choice(["", " #"]) for k in (30, 500) for n in (150, 230, 400)]
    ids = list(range(120))
    rng.shuffle(ids)
    docs = [(i, rng.choice(texts), rng.choice([None, "", "one", "two"]), "clash", 0, "clash") for i in ids]
    # Rows without an id, and one id twice with the same text.
    return docs + [(None, "short", "one", "", 0, ""), (None, "alone", "one", "", 0, ""), (-1, "short", "one", "", 0, ""), (-1, "short", "two", "", 0, "")]


def found(spark, folder):
    rows = filter_audit.filter_interactions(spark, str(folder)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return list(map(tuple, rows.collect()))


def test_audit_matches_brute_force_over_several_files(spark, tmp_path):
    docs = some_docs()
    spark.createDataFrame(docs, DOCS).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 120, 2)] + [(3, None, 1), (3, 1, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = {i for i, q, _ in labels if q == 1} - {None}
    toxic = {i for i, _, t in labels if t == 1} - {None}
    rows = found(spark, tmp_path)
    assert len(rows) == len(set(rows)) == 3 * 600
    assert set(rows) == expected(docs, good, toxic)


def test_later_files_take_back_earlier_originals(spark, tmp_path):
    docs = some_docs()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path, state = f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
    for part in (docs[:60], docs[60:]):
        spark.createDataFrame(part, DOCS).coalesce(2).write.mode("append").parquet(path)
        counts = filter_audit.filter_counts(spark, path, labels, state_dir=state)
    rows = filter_audit.interactions(counts)
    order = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert set(map(tuple, rows.select(*order).collect())) == expected(docs, set(), set())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert found(spark, tmp_path) == []
