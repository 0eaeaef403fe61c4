import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkstat.llm import jobs
from sparkstat.llm.filter_audit import TextTrie, audit_filters, failed_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    """Applies every order to all documents, one after the other."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = {}
    for i, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        fails[i] = {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i}.items() if failed}
    counts, shapley = Counter(), Counter()
    for i, _, part in docs:
        part = part or ""
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                at, own = (part, order, step), f in fails[i]
                counts[at, "unique"] += fails[i] == {f}
                counts[at, "redundant"] += own and gone
                if own and not gone:
                    gone = True
                    counts[at, "removed"] += 1
                    shapley[part, f] += 1
                    counts[at, "good"] += labels.get(i, (0, 0))[0] == 1
                    counts[at, "toxic"] += labels.get(i, (0, 0))[1] == 1
                counts[at, "kept"] += not gone
    names = ("kept", "removed", "redundant", "unique", "good", "toxic")
    return {(*at, *(counts[at, n] for n in names), shapley[at[0], at[1][at[2] - 1]])
            for at in {key[0] for key in counts}}


def test_against_all_orders(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r[0]: (r[1], r[2]) for r in spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic").collect()}
    got = jobs.document_filter_audit(spark, sf001).collect()
    assert len(got) == 600 * len({d[2] or "" for d in docs})
    assert {tuple(r) for r in got} == plain_audit([tuple(d) for d in docs], labels)


def test_trie_numbers_equal_texts_alike():
    draw = random.Random(3)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(9))) for _ in range(3000)]
    trie, numbers = TextTrie(), {}
    for i in draw.sample(range(3000), 3000):
        assert numbers.setdefault(texts[i], trie.add(texts[i], i)) == trie.add(texts[i], i)
    assert len(set(numbers.values())) == len(numbers) == len(trie.least)
    assert all(trie.least[n] == texts.index(t) for t, n in numbers.items())


def test_common_beginnings_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr("sparkstat.llm.filter_audit.by_beginning.__defaults__", (2000,))
    rows = [(i, "one beginning that all of these texts share, " * 3 + str(i % 70), "x") for i in range(300)]
    frame = spark.createDataFrame(rows, "id long, t string, s string").repartition(6)
    got = failed_filters(frame, "id", "t", "s").where("mask >= 16").select("id").collect()
    assert sorted(r[0] for r in got) == list(range(70, 300))


@pytest.mark.parametrize("copies", [1, 3])
def test_odd_rows(spark, odd_rows, no_rows, copies):
    labels = spark.createDataFrame([(2, 1, 0), (2, 0, 1), (11, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    frame = odd_rows
    for _ in range(copies - 1):
        frame = frame.union(odd_rows)
    got = audit_filters(frame, "doc_id", "text", "source", labels, F.col("quality") == 1, F.col("toxic") == 1)
    first = got.where("filter_order = 'EABCD' and step = 1").agg(F.sum("removed"), F.sum("kept"), F.sum("good_lost")).first()
    # Only the empty text of document 4 repeats a smaller id's, that of the missing text of document 3.
    assert tuple(first) == (copies, 13 * copies, 0)
    total = got.where("filter_order = 'ABCDE' and step = 1").agg(F.sum("good_lost"), F.sum("toxic_lost")).first()
    assert tuple(total) == (3 * copies, copies)
    assert audit_filters(no_rows, "doc_id", "text", "source", labels, F.col("quality") == 1, F.col("toxic") == 1).count() == 0
