import hashlib

import numpy as np
import pytest
import zstandard

from sparkstat.llm import jobs, passages
from sparkstat.llm.passages import drop_repeated_passages


def plain(docs, length=50):
    """Remove passages with a dictionary of every string's first document."""
    first, out = {}, []
    data = [(i, (t or "").encode()) for i, t in docs]
    order = lambda i: (i is None, i or 0)
    for i, t in sorted(data, key=lambda r: order(r[0])):
        for at in range(len(t) - length + 1):
            first.setdefault(t[at : at + length], i)
    for i, t in data:
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if order(first[t[at : at + length]]) < order(i):
                gone[at : at + length] = b"\1" * length
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=lambda r: (order(r[0]), r))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_against_all_strings(spark, folder, request):
    data = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()]
    want = plain(docs)
    got = [tuple(r) for r in jobs.passage_deduplicated_documents(spark, data).collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r)) == want and sum(r[2] for r in want) > 0


def test_odd_rows(spark, odd_rows, no_rows):
    more = [(20, "x" * 49), (21, "x" * 49), (22, "ab" * 200), (23, "ba" * 30), (24, "\0" * 120), (25, "\0" * 60)]
    docs = [(r["doc_id"], r["text"]) for r in odd_rows.collect()] + more
    frame = spark.createDataFrame(docs, "id long, text string").repartition(5)
    got = [(r["id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
           for r in drop_repeated_passages(frame, "id", "text").collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r)) == plain(docs)
    assert drop_repeated_passages(no_rows, "doc_id", "text").count() == 0


def test_common_passage_after_different_texts_is_spread(spark, monkeypatch):
    # Invented texts: one passage that all share, each time after text of its own.
    shared = "this one passage of some sixty bytes stands in every document"
    docs = [(n, hashlib.sha256(str(n).encode()).hexdigest() + shared) for n in range(400)]
    frame = spark.createDataFrame(docs, "id long, text string").coalesce(1)
    sorted_parts = []
    cut = passages.cut_passages

    def watched(blocks, phrases, *rest):
        sorted_parts.extend(len(r["keys"]) // 8 for r in phrases.collect())
        return cut(blocks, phrases, *rest)

    monkeypatch.setattr(passages, "MOST_PHRASES", 100)
    monkeypatch.setattr(passages, "cut_passages", watched)
    got = [(r["id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
           for r in drop_repeated_passages(frame, "id", "text").collect()]
    assert sorted(got) == plain(docs)
    assert max(sorted_parts) < 0.2 * sum(sorted_parts)


def test_parse_in_pieces_cuts_alike(monkeypatch):
    data = np.random.default_rng(4).integers(97, 100, size=3000).astype(np.uint8).tobytes()
    packed = passages.pack(np.arange(3)), passages.pack(np.array([1000, 40, 1960])), zstandard.compress(data)
    found = []
    for near in (10_000, 64):
        monkeypatch.setattr(passages, "PARSED_NEAR", near)
        found.append(passages.Block(*packed, 50))
    whole, pieces = found
    assert all(np.array_equal(getattr(whole, n), getattr(pieces, n)) for n in ("first", "last", "trigger", "owner"))
    assert len(whole.first) > 50


def test_suffixes_are_sorted_to_their_end():
    text = np.frombuffer(b"abcdefghz" * 20 + b"abcdefgha" * 20, np.uint8)
    start = np.arange(len(text) - 49)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, 50)[start].view("S50")[:, 0]
    assert np.array_equal(suffixes[passages.suffix_order(text, start, suffixes)], np.sort(suffixes))
