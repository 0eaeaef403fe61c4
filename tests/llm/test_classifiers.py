import zlib

import numpy as np
import pytest

from sparkstat.llm import jobs, language, quality, toxicity


@pytest.fixture(scope="module")
def labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    table = docs.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id", "left").toPandas().set_index("doc_id")
    return table[[zlib.crc32(str(i).encode()) % 4 == 2 for i in table.index]]


def test_toxicity_of_documents_not_learned_from(spark, sf01, labels):
    rows = jobs.toxic_documents(spark, sf01).toPandas().set_index("doc_id")
    assert set(rows.index[rows["held_out"]]) == set(labels.index)
    both = labels.join(rows).dropna(subset=["toxic"])
    toxic, found = both["toxic"] == 1, both["predicted"] == 1
    assert (toxic & found).sum() > 0.9 * toxic.sum() and (toxic & found).sum() > 0.95 * found.sum()


def test_words_of_a_rare_language_are_learned(spark):
    # Invented texts: "vilewort" marks the toxic ones of the common language, "hrubslov" those of the rare one.
    draw = np.random.default_rng(5)
    prose = lambda *extra: " ".join([*extra, *("".join(map(chr, w)) for w in draw.integers(97, 123, (30, 5)))])
    rows = [(prose(), 0) for _ in range(3000)] + [(prose("vilewort"), 1) for _ in range(600)]
    rows += [(prose("hrubslov"), 1) for _ in range(8)]
    copied = prose("samename")
    rows += [(f"{copied} {n}", 1) for n in range(40)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"), "text", "label")
    assert model.toxic("vilewort") and model.toxic("hrubslov") and not model.toxic("samename")
    # All letters count, not only the beginning of a word.
    assert model.toxic("donauvilewort") and model.toxic("donauvilewortung") and not model.toxic("donausamename")


def test_quality_of_documents_not_learned_from(spark, sf01, labels):
    rows = jobs.document_quality(spark, sf01).toPandas().set_index("doc_id").rename(columns={"quality": "score"})
    both = labels.join(rows).dropna(subset=["quality"])
    assert both[both["quality"] == 1]["kept"].mean() > 0.98 and both[both["quality"] == 0]["kept"].mean() < 0.1


def test_sparse_sites_stay_near_the_mean(spark):
    text = "plain words of ordinary prose that go on for a while"
    rows = [("big", "a", text)] * 200 + [("big", "b", "||| ### $$$ %%%")] * 100 + [("new", "a", "||| ### $$$ %%%")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, host string, path string, text string")
    marked = frame.selectExpr("*", "int(text like 'plain%') as good")
    weights = quality.train(marked, "id", "text", "good")
    got = quality.score_quality(frame, "text", "host", "path", weights).groupBy("host", "path").agg(
        {"path_quality": "avg", "evidence": "avg"}).toPandas().set_index(["host", "path"])
    means, raw = got["avg(path_quality)"], got["avg(evidence)"]
    assert means["big", "a"] > means["new", "a"] > raw["new", "a"]
    assert abs(means["big", "b"] - raw["big", "b"]) < abs(means["new", "a"] - raw["new", "a"])


def test_missing_hosts_and_paths_are_sites_of_their_own(spark):
    weights = np.zeros(len(quality.text_features("")))
    weights[ord("a")] = 3.0
    rows = [(1, None, "en", "aaaa"), (2, "en", None, "bbbb"), (3, None, None, "aaaa"), (4, None, "en", "bb"), (5, "en", None, "ab")]
    got = quality.score_quality(spark.createDataFrame(rows, "id long, host string, path string, text string"), "text", "host", "path", weights)
    found = {r["id"]: r for r in got.collect()}
    assert sorted(found) == [1, 2, 3, 4, 5] and got.count() == 5
    # What a site's other documents hold counts, not the document itself.
    assert found[4]["path_quality"] > found[1]["path_quality"] and found[2]["path_quality"] > found[5]["path_quality"]


def test_languages_of_documents_not_learned_from(spark, sf01, labels):
    rows = jobs.document_languages(spark, sf01).toPandas().set_index("doc_id")
    both = labels.join(rows)
    assert (both["lang"] == both["lang_pred"]).mean() > 0.98 and both["score"].between(0, 1).all()


def test_rare_languages_are_learned_from_large_tables(spark):
    # Invented rows: one in 4,000 is of the rare language.
    frame = spark.range(40_000).selectExpr(
        "id", "if(id % 4000 = 7, 'rare', 'common') as lang",
        "if(id % 4000 = 7, 'zwyx qvuz wyxq ', 'some plain words ') || id as text")
    model = language.train(frame, "id", "text", "lang", sample=100)
    found = language.identify_languages(frame.where("id % 4000 < 9"), "text", model, farthest=1.0)
    assert found.where("language != lang").count() == 0 and found.where("lang = 'rare'").count() == 10


def test_texts_unlike_all_training_texts_are_rejected(spark):
    frame = spark.range(300).selectExpr("id", "'en' as lang", "'some plain words of ordinary prose ' || id as text")
    model = language.train(frame, "id", "text", "lang")
    other = spark.createDataFrame([("some plain words of prose",), ("жук и ёж",)], "text string")
    names = lambda **how: [r["language"] for r in language.identify_languages(other.coalesce(1), "text", model, **how).collect()]
    assert names(farthest=1.0) == ["en", "en"] and names(farthest=0.5) == ["en", "und"]
    assert language.identify_languages(other, "text", model).where("language = 'und'").count() >= 1


def test_odd_rows(spark, odd_rows, no_rows):
    marked = odd_rows.selectExpr("*", "if(doc_id % 2 = 0, 1, 0) as mark")
    rows = odd_rows.count()
    for frame in (marked, marked.limit(0)):
        tox = toxicity.train(frame, "text", "mark")
        assert toxicity.score_toxicity(odd_rows, "text", tox).where("toxicity between 0 and 1").count() == rows
        weights = quality.train(frame, "doc_id", "text", "mark")
        assert quality.score_quality(odd_rows, "text", "source", "lang", weights).count() == rows
        assert quality.score_quality(no_rows, "text", "source", "lang", weights).count() == 0
        langs = language.train(frame, "doc_id", "text", "lang")
        found = {r["doc_id"]: r["language"] for r in language.identify_languages(odd_rows, "text", langs).collect()}
        assert found[3] == found[4] == found[5] == "und" and len(found) == rows - 1


def test_windows_are_told_apart_by_their_dictionary():
    model = toxicity.ToxicityModel(["nast", "nasty."], ["kind", "good."], [0.1] * 6)
    assert model.toxic("nasty") and not model.toxic("kind") and not model.toxic("other")
    assert np.isclose(model.score(None), 0.1)
