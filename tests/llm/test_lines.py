import hashlib
import re
from collections import defaultdict

import pytest

from sparkstat.llm import jobs
from sparkstat.llm.lines import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_plain_python(spark, folder, request):
    data = request.getfixturevalue(folder)
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    got = jobs.line_deduplicated_documents(spark, data).collect()
    assert len(got) == len(docs) and sum(r["n_dropped"] for r in got) > 0
    for r in got:
        lines = docs[r["doc_id"]].split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_odd_rows(odd_rows, no_rows):
    got = drop_repeated_lines(odd_rows, "doc_id", "text")
    rows = got.toPandas()
    text = {None if i != i else int(i): t for i, t in zip(rows["doc_id"], rows["text"])}
    assert len(rows) == odd_rows.count()
    assert text[9] == "A shared line of text\nand one of its own, number nine\n\nA SHARED line of text  "
    assert text[10] == "short\nshort" and text[None] == "no id here" and text[3] == ""
    assert (rows[rows["doc_id"] == 11]["text"] == "short").all()
    assert drop_repeated_lines(no_rows, "doc_id", "text").count() == 0
