import re

import numpy as np
import pytest
import xxhash

from sparkstat.llm import jobs
from sparkstat.llm.simhash import near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(keys, near):
    """Smallest key in reach of each, by repeated search through all neighbours."""
    component = {}
    for start in sorted(keys):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in component:
                component[at] = start
                stack.extend(near(at))
    return component


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_pairs(spark, folder, request):
    data = request.getfixturevalue(folder)
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    ids, values = np.array(list(prints)), np.array(list(prints.values()), dtype=np.uint64)
    want = reachable(prints, lambda i: ids[np.bitwise_count(values ^ np.uint64(prints[i])) <= 4].tolist())
    got = jobs.near_duplicate_documents(spark, data).collect()
    assert len(got) == len(docs)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_odd_rows(odd_rows, no_rows):
    rows = near_duplicates(odd_rows, "doc_id", "text").toPandas()
    groups = {None if i != i else int(i): c for i, c in zip(rows["doc_id"], rows["component_id"])}
    assert len(rows) == odd_rows.count()
    assert groups[1] == groups[2] == 1 and groups[3] == groups[4] == groups[5] == 3 and groups[6] == groups[7] == 6
    assert near_duplicates(no_rows, "doc_id", "text").count() == 0
