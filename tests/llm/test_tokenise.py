import math
import random

import pytest

from sparkstat.llm import jobs
from sparkstat.llm.tokenise import decode_ids, encode_texts, vocabulary


@pytest.fixture(scope="module")
def words():
    return vocabulary()


def lowest_cost(words, text):
    costs = [0.0] + [math.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - words.longest), end):
            if text[start:end] in words.pieces:
                costs[end] = min(costs[end], costs[start] + words.pieces[text[start:end]][0])
        if costs[end] == math.inf:
            costs[end] = costs[end - 1] + words.byte_cost * len(text[end - 1].encode())
    return costs[-1]


def test_search_finds_the_cheapest_path(words):
    cost = {i: c for c, i in words.pieces.values()}
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice(["a", "the", "ing", "▁", "日", "x", "1", "é"]) for _ in range(draw.randrange(1, 200)))
        found = sum(cost.get(i, words.byte_cost) for i in words.search(text))
        assert math.isclose(found, lowest_cost(words, text))


def test_round_trip_of_odd_texts(odd_rows, no_rows, words):
    more = ["a  b", " x ", "a\r\n\tc", "x▁y▁", "é​\u0000z", "x" * 5000 + " " * 3000, "日本語" * 2000, "�"]
    frame = odd_rows.select("doc_id", "text").union(
        odd_rows.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    back = decode_ids(encode_texts(frame, "text", words), "token_ids", words)
    assert back.where("not decoded <=> text").count() == 0 and back.count() == frame.count()
    assert encode_texts(no_rows, "text", words).count() == 0


def test_documents_survive_the_round_trip(spark, odd):
    rows = jobs.tokenised_documents(spark, odd)
    assert rows.where("not exact").count() == 0
    assert rows.where("n_tokens > 0").count() > 900
