import hashlib
import random
import re

import pytest

from sparkstat.llm import jobs
from sparkstat.llm.decontaminate import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, width=10):
    found = {}
    spans = [(i, w[a : a + width]) for i, t in items if (w := words(t)) for a in range(max(1, len(w) - width + 1))]
    by_first = {}
    for item, span in spans:
        by_first.setdefault(span[0], []).append((item, span))
    for row, (doc, text) in enumerate(docs):
        w, hit, which = words(text), set(), set()
        for at, word in enumerate(w):
            for item, span in by_first.get(word, ()):
                if w[at : at + len(span)] == span:
                    hit.update(range(at, at + len(span)))
                    which.add(str(item))
        found[doc] = (len(w), sorted(hit), sorted(which))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_against_plain_search(spark, folder, request):
    data = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data}/benchmark.parquet").select("item_id", "text").collect()]
    want = brute_force(docs, [(i, t) for i, t in items if i is not None])
    got = jobs.contaminated_documents(spark, data).collect()
    assert len(got) == len(docs) and any(r["contaminated"] for r in got)
    for r in got:
        n, hit, which = want[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (n, len(hit), len(which))
        assert r["items_sha256"] == hashlib.sha256(",".join(which).encode()).hexdigest()


def test_short_and_blockwise_items(spark):
    # Made-up words, few of them so that passages repeat and overlap.
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["a", "b", "Ab", "c1", "é", "-"]) for _ in range(n))
    docs = [(i, text(draw.randrange(60))) for i in range(80)] + [(80, None)]
    items = [(i, text(draw.randrange(9))) for i in range(12)] + [(13, None)]
    want = brute_force(docs, items, 4)
    frame, found = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item long, t string")
    for size in (1 << 20, 300):
        for r in find_items(frame, "text", found, "item", "t", width=4, block_bytes=size).collect():
            assert (r["n_words"], r["hit_words"], r["hit_items"]) == want[r["doc_id"]]


def test_odd_rows(odd_rows, no_rows):
    got = find_items(odd_rows, "text", odd_rows, "doc_id", "text")
    assert "hit_words" in got.columns and got.count() == odd_rows.count()
    assert find_items(no_rows, "text", odd_rows, "doc_id", "text").count() == 0
    assert all(not r["hit_items"] for r in find_items(odd_rows, "text", no_rows, "doc_id", "text").collect())
