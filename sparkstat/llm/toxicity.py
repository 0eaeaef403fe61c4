"""Score texts for toxicity by comparing compressed lengths under two zstandard dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from sparkstat.llm.textbatch import column, slices, with_text_results
from sparkstat.session import materialize

LEVEL = 3
#: Bytes by which the toxic dictionary must shorten a window more than the ordinary one.
GAIN = 4
#: Texts with this many toxic words or more share one calibrated probability.
MOST = 5
#: Runs of more letters are not words but text without spaces.
UNSPACED = 40
#: Distinct words whose result a task remembers.
REMEMBERED = 400_000

#: Odd numbers that order the 16-byte strings of a text in two unrelated ways.
ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

WORD = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> Counter:
    """How often each run of letters occurs, in lower case."""
    return Counter(WORD.findall((text or "").lower()))


def beginnings(word: str) -> list[str]:
    """The first four and the first eight letters; a full stop marks the end of shorter words."""
    return [word[:4] if len(word) > 3 else word + ".", word[:8] if len(word) > 7 else word + "."]


def word_windows(word: str) -> list[str]:
    """Windows over all letters of a word: its beginnings, every eight letters on end, and its last
    five to seven, so that a word is also found inside and at the end of a compound."""
    if len(word) <= 8:
        return beginnings(word)
    return [word[:4], *(word[i : i + 8] for i in range(len(word) - 7)), *(word[-n:] + "." for n in (5, 6, 7))]


def learned_windows(word: str) -> list[str]:
    """Windows that can enter a dictionary: beginnings of words, and all of text without spaces."""
    return beginnings(word) if len(word) <= UNSPACED else word_windows(word)


def window_code(window: str) -> bytes:
    """16 bytes that stand for the window, since zstandard gains nothing from shorter matches."""
    return xxhash.xxh3_128_digest(window.encode("utf-8", "surrogatepass"))


def origin(text: str | None) -> int:
    """A number that near copies of a text nearly always share, and unrelated texts don't.

    It stands for the 16-byte strings that come first in two orders by hash.
    """
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    if len(data) < 16:
        return xxhash.xxh3_64_intdigest(data)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = words[:-8] * ORDERS[0] ^ words[8:] * ORDERS[1]
    hashes ^= hashes >> np.uint64(29)
    return xxhash.xxh3_64_intdigest(b"".join((hashes * m).min().tobytes() for m in ORDERS))


def likelihood_ratio(plain: float, marked: float, texts: tuple[float, float]) -> float:
    """The log-likelihood ratio statistic G of a window that is as common on both sides."""
    rate, result = (plain + marked) / sum(texts), 0.0
    for held, size in ((plain, texts[0]), (marked, texts[1])):
        for seen, expected in ((held, size * rate), (size - held, size * (1 - rate))):
            if seen > 0 and expected > 0:
                result += 2 * seen * math.log(seen / expected)
    return result


class ToxicityModel:
    """Two dictionaries and the probability of the toxic label by number of toxic words."""

    def __init__(self, toxic: list[str], ordinary: list[str], chances: list[float] | None = None):
        self.toxic_words, self.ordinary_words = (b"".join(map(window_code, w)) for w in (toxic, ordinary))
        self.chances = chances
        self._tools: list | None = None
        self._known: dict[str, bool] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None, "_known": {}}

    def toxic(self, word: str) -> bool:
        """Whether the toxic dictionary shortens a window of the word enough more than the other."""
        if word not in self._known:
            if self._tools is None:
                self._tools = [_compressor(d) for d in (self.toxic_words, self.ordinary_words)]
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            toxic, ordinary = self._tools
            codes = map(window_code, word_windows(word))
            self._known[word] = any(len(ordinary.compress(c)) - len(toxic.compress(c)) >= GAIN for c in codes)
        return self._known[word]

    def toxic_count(self, text: str | None) -> int:
        return sum(n for word, n in text_words(text).items() if self.toxic(word))

    def score(self, text: str | None) -> float:
        return self.chances[min(self.toxic_count(text), MOST)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False, "write_checksum": False}
    if len(content) < 16:
        return zstandard.ZstdCompressor(**options)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, **options)


def _dictionaries(counts: dict[str, tuple[float, float]], texts: tuple[float, float], lift: float, least: int,
                  evidence: float) -> ToxicityModel:
    """Dictionaries of the windows typical of each side, the most common ones last."""
    toxic, ordinary = [], []
    for window, (plain, marked) in counts.items():
        # A few ordinary texts may hold a window by chance, so their count is taken low.
        usual = max(plain - plain**0.5, 0.25)
        typical = marked * texts[0] >= lift * usual * max(texts[1], 1)
        if typical and marked >= least and likelihood_ratio(plain, marked, texts) >= evidence:
            toxic.append((marked, window))
        elif plain >= least:
            ordinary.append((plain, window))
    return ToxicityModel([w for _, w in sorted(toxic)], [w for _, w in sorted(ordinary)])


def train(labelled: DataFrame, text: str, label: str, lift: float = 100.0, least: int = 4, evidence: float = 15.13,
          windows: int = 50_000) -> ToxicityModel:
    """Learn from texts whose ``label`` is 1 (toxic) or 0; rows with a null label are left out.

    A window enters the toxic dictionary if its share of toxic texts is ``lift`` times that of
    ordinary ones and the difference is significant, and the ordinary dictionary if it is not
    typical of toxic texts; either way it must occur in ``least`` texts. Significant is a
    log-likelihood ratio of ``evidence``, by default that of one chance in 10,000, so a word of
    a rare language needs no more texts when there are more of other languages. Near copies
    with the same label count as one text together, since they are no further evidence. The
    ``windows`` most typical of toxic texts and the ``windows`` most common in ordinary ones
    are considered. Probabilities come from texts that the dictionaries in use were not trained
    on: each half is scored with the dictionaries of the other half, and the final ones are
    trained on both. Near copies are in the same half.
    """
    rows = labelled.where(column(label).isin(0, 1)).select(
        column(text).cast("string").alias("text"), column(label).cast("int").alias("label"))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [origin(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(found, np.uint64).view(np.int64)), batch.column(1).cast(pa.int64())], names=["origin", "label"])

    copies = rows.mapInArrow(trace, "origin long, label long").groupBy("origin", "label").count().where("count > 1").toArrow()
    origins = copies["origin"].to_numpy().view(np.uint64).tolist()
    copied = rows.sparkSession.sparkContext.broadcast(
        dict(zip(zip(origins, copies["label"].to_pylist()), copies["count"].to_pylist())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found: dict[tuple[int, int], Counter] = defaultdict(Counter)
                for t, y in zip(*(c.to_pylist() for c in part.columns)):
                    source = origin(t)
                    held = {""}.union(*map(learned_windows, text_words(t)))
                    found[source % 2, y].update(dict.fromkeys(held, 1 / copied.value.get((source, y), 1)))
                table = [(w, half, y, n) for (half, y), c in found.items() for w, n in c.items()]
                if table:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*table)], names=["window", "half", "label", "n"])

    counted = rows.mapInArrow(count, "window string, half long, label long, n double")
    # Rounded, so that the order in which fractions are added up doesn't matter.
    side = lambda half, y: F.round(F.sum(F.when((F.col("half") == half) & (F.col("label") == y), F.col("n")).otherwise(0.0)), 6)
    table = counted.groupBy("window").agg(*[side(h, y).alias(f"n{h}{y}") for h in (0, 1) for y in (0, 1)])
    toxic, ordinary = (F.round(F.col(a) + F.col(b), 5) for a, b in (("n01", "n11"), ("n00", "n10")))
    typical = toxic / F.greatest(ordinary - F.sqrt(ordinary), F.lit(0.25))
    table = materialize(table.where((toxic >= least) | (ordinary >= least) | (F.col("window") == "")))
    common = {r["window"]: tuple(r)[1:] for n, order in ((toxic, typical), (ordinary, ordinary))
              for r in table.where((n >= least) | (F.col("window") == "")).orderBy(
                  F.col("window") != "", order.desc(), "window").limit(windows + 1).collect()}
    total = common.pop("", (0, 0, 0, 0))

    def trained(parts: tuple[int, ...]) -> ToxicityModel:
        both = lambda n: tuple(round(sum(n[2 * p + y] for p in parts), 5) for y in (0, 1))
        return _dictionaries({w: both(n) for w, n in common.items()}, both(total), lift, least, evidence)

    halves = rows.sparkSession.sparkContext.broadcast([trained((1,)), trained((0,))])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t, y in zip(*(c.to_pylist() for c in batch.columns)):
                seen[min(halves.value[origin(t) % 2].toxic_count(t), MOST), y] += 1
        if seen:
            table = [(k, y, n) for (k, y), n in seen.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*table)], names=["k", "label", "n"])

    hits = rows.mapInArrow(rate, "k long, label long, n long").groupBy("k", "label").agg(F.sum("n").alias("n"))
    known = {(r["k"], r["label"]): r["n"] for r in hits.collect()}
    model = trained((0, 1))
    base = (sum(n for (_, y), n in known.items() if y) + 0.5) / (sum(known.values()) + 5)
    model.chances = []
    for k in range(MOST + 1):
        plain, marked = known.get((k, 0), 0), known.get((k, 1), 0)
        chance = (marked + 2 * base) / (plain + marked + 2)
        model.chances.append(max([chance, *model.chances]))
    return model


def score_toxicity(df: DataFrame, text: str, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, the chance from 0 to 1 that a text is toxic, from the whole text.

    Texts without letters, nulls too, have no toxic words and get the chance of such texts.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        df, text, [StructField("toxicity", DoubleType())],
        lambda texts: [[shared.value.score(t) for t in texts.to_pylist()]], keep)
