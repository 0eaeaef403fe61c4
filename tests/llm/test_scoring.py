import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkstat.llm import jobs, scoring
from sparkstat.llm.scoring import score_texts

END = "\n"


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [END]


def plain_scores(texts, learn, order, strength):
    """The model's definition, word by word, with the counts of all texts in one place."""
    counts = Counter()
    for text in (t for t, known in zip(texts, learn) if known):
        row = [END, *tokens(text)]
        for i in range(1, len(row)):
            counts.update(tuple(row[i - n + 1 : i + 1]) for n in range(1, min(order, i + 1) + 1))
    total, types = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (types + 1))
        return (counts[gram] + strength * chance(gram[1:])) / (counts[gram[:-1]] + strength)

    found = []
    for text in texts:
        row = [END, *tokens(text)]
        words = range(1, len(row))
        found.append((len(words), sum(counts[row[i],] > 0 for i in words), total, sum(math.log10(chance((row[i],))) for i in words),
                      sum(math.log10(chance(tuple(row[max(0, i - order + 1) : i + 1]))) for i in words)))
    return found


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_against_the_definition(spark, monkeypatch, order):
    draw = np.random.default_rng(order)
    texts = [" ".join(draw.choice(["a", "B", "c", "dd", "É"], size=n)) for n in draw.integers(0, 40, 80)]
    texts += [" ".join(draw.choice(["a", "b", "new"], size=1500)), None, "", " \t\n"]
    learn = [i % 3 > 0 for i in range(len(texts))]
    frame = spark.createDataFrame(list(zip(range(len(texts)), texts, learn)), "id int, text string, learn boolean").repartition(4)
    got = score_texts(frame, "text", F.col("learn"), order, 3.0, keep=["id"]).orderBy("id").collect()
    want = plain_scores(texts, learn, order, 3.0)
    assert [tuple(r)[1:4] for r in got] == [w[:3] for w in want]
    assert np.allclose([tuple(r)[4:] for r in got], [w[3:] for w in want], rtol=1e-9)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    learn = [zlib.crc32(str(d[0]).encode()) % 10 != 0 for d in docs]
    want = plain_scores([d[1] for d in docs], learn, 2, 500.0)
    got = jobs.scored_documents(spark, sf001).orderBy("doc_id").collect()
    assert [r["held_out"] for r in got] == [not known for known in learn]
    assert [tuple(r)[2:5] for r in got] == [w[:3] for w in want]
    assert np.allclose([tuple(r)[5:] for r in got], [w[3:] for w in want], rtol=1e-9)
    unseen = [(r["base_score"], r["score"]) for r in got if r["held_out"]]
    assert sum(s for _, s in unseen) > sum(b for b, _ in unseen)


def test_long_words(monkeypatch):
    words = ["x" * 70_000 + "a" + "y" * 70_000, "x" * 70_000 + "b" + "y" * 70_000, "y" * 70_000 + "a" + "x" * 70_000]
    monkeypatch.setattr(scoring, "PIECE", 1000)
    keys, ends = scoring.token_keys(pa.array([" ".join(words), words[0]]))
    assert keys[0] == keys[4] and len(set(keys.tolist())) == 4 and ends.tolist() == [False] * 3 + [True, False, True]


def test_odd_rows(odd_rows, no_rows):
    got = score_texts(odd_rows, "text", F.col("doc_id") > 5)
    assert set(got.columns) == {*odd_rows.columns, "n_tokens", "n_known", "train_tokens", "base_score", "score"} - {"__id"}
    rows = {r["doc_id"]: r for r in got.collect()}
    assert got.count() == odd_rows.count() and rows[3]["n_tokens"] == rows[4]["n_tokens"] == rows[5]["n_tokens"] == 1
    assert rows[6]["n_tokens"] == rows[6]["n_known"] == 30_001
    assert score_texts(no_rows, "text", F.lit(True)).count() == 0
    unlearned = score_texts(odd_rows, "text", F.lit(None).cast("boolean")).collect()
    assert all(r["n_known"] == r["train_tokens"] == 0 and r["score"] == r["base_score"] == 0 for r in unlearned)
