"""Log-probabilities of texts under a smoothed n-gram model of the corpus, by a weighted automaton.

The model is as large as the corpus, so no task holds it whole. Documents are packed into
chunks, every chunk asks for the corpus counts of its own n-grams, and tasks that each own a
range of n-gram hashes add up the counts of all chunks and answer. A chunk then builds the
part of the automaton that its texts can reach: states are the contexts seen in training,
arcs the n-grams seen there, and a failure arc leads from each context to the next shorter
one, at a cost. Reading the texts from left to right adds up the costs of the arcs taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sparkstat.llm.textbatch import column, joined_texts, slices, without
from sparkstat.session import materialize

#: Bytes of text that are scored together, and bytes hashed at once.
CHUNK_BYTES, PIECE = 6 << 20, 1 << 18
#: Texts are read in runs of so many tokens, side by side.
RUN = 256
#: What every token type, and the unknown token, counts for beside its occurrences.
ADDED = 0.1

_draw = np.random.default_rng(13)
BYTE_CODES, LOW_PLACES, HIGH_PLACES = (_draw.integers(0, 1 << 64, n, dtype=np.uint64) | np.uint64(1) for n in (256, 1 << 16, 1 << 16))
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _word_table() -> np.ndarray:
    """Lower-cases A-Z and sends white space to the space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table


WORD_BYTES = _word_table()


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(29)) * MIX[2]
    return keys ^ keys >> np.uint64(32)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts on end, each text followed by an end token, and
    which tokens are ends."""
    stream = joined_texts(texts, WORD_BYTES)
    starts = np.flatnonzero(stream == 32)[:-1] + 1
    keys = np.zeros(len(starts), dtype=np.uint64)
    for at in range(1, len(stream), PIECE):
        end = min(at + PIECE, len(stream))
        first, last = np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, end)
        own = starts[first:last]
        begins = np.maximum(own, at) - at
        place = np.arange(at, end) - np.repeat(own, np.diff(np.append(begins, end - at)))
        codes = BYTE_CODES[stream[at:end]] * LOW_PLACES[place & 0xFFFF] * HIGH_PLACES[place >> 16]
        keys[first:last] += np.add.reduceat(codes, begins)
    return _mixed(keys), stream[starts] == 10


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the number of each key among them.

    Sorting plain numbers is several times as fast as sorting their places, so the lowest bits
    are replaced by the places first; keys that differ in those bits alone are rare.
    """
    if not len(keys):
        return keys, np.empty(0, np.int32)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ranked = keys[order]
    if (ranked[1:] < ranked[:-1]).any():
        order = np.argsort(keys)
        ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    number = np.empty(len(keys), dtype=np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], number


class Grams:
    """The n-grams of a chunk of texts. Before its first word a text has the end token as context."""

    def __init__(self, texts: pa.Array, order: int):
        words, ends = token_keys(texts)
        # Place 0 is the end before the first text.
        words, self.ends = np.append(words[-1:], words), np.append(True, ends)
        place = np.arange(len(words))
        earliest = np.append(0, np.maximum.accumulate(np.where(self.ends, place, 0))[:-1])
        # The lowest bit tells single tokens from longer n-grams.
        gram, keys, places = words, [words | np.uint64(1)], [place]
        for length in range(2, order + 1):
            gram = np.append(np.uint64(0), _mixed(gram[:-1] * MIX[0] + words[1:] * MIX[1]))
            places.append(np.flatnonzero((place > 0) & (place - length + 1 >= earliest)))
            keys.append(gram[places[-1]] & ~np.uint64(1))
        self.keys, index = numbered(np.concatenate(keys))
        # Number of the n-gram of each length that stops at each place, -1 where a text is too short for it.
        self.numbers = np.full((order, len(words)), -1, dtype=np.int32)
        self.seen = []  # per length: the different n-grams, and a place where each stops
        for row, at, found in zip(self.numbers, places, np.split(index, np.cumsum([len(k) for k in keys])[:-1])):
            row[at] = found
            where = np.full(len(self.keys), -1, dtype=np.int32)
            where[found] = at
            different = np.flatnonzero(where >= 0)
            self.seen.append((different, where[different]))

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each n-gram stops in the texts that ``learn`` marks."""
        chosen = np.append(False, np.repeat(learn, np.diff(np.flatnonzero(self.ends))))
        total = np.zeros(len(self.keys), dtype=np.int64)
        for row in self.numbers:
            total += np.bincount(row[chosen & (row >= 0)], minlength=len(total))
        return total


class BackoffAutomaton:
    """States are contexts, state 0 the empty one; arcs carry log10 probabilities.

    With c occurrences of a context in training, an n-gram gets the share c / (c + strength) of
    its own frequency after the context and the rest of what the shorter context says. An
    n-gram without an arc is looked for from the shorter context, at the cost of that rest.
    """

    def __init__(self, grams: Grams, totals: np.ndarray, tokens: int, types: int, strength: float):
        order = len(grams.numbers)
        words = grams.numbers[0]
        self.width = len(grams.keys)
        chance = np.zeros(self.width)
        single, places = grams.seen[0]
        chance[single] = (totals[single] + ADDED) / (tokens + ADDED * (types + 1))
        state = np.zeros(self.width, dtype=np.int64)
        known = single[totals[single] > 0] if order > 1 else single[:0]
        state[known] = np.arange(1, len(known) + 1)
        end = state[words[0]]
        lengths, fail, cost = [len(known)], [np.zeros(len(known) + 1, dtype=np.int64)], [np.append(0.0, self._rest(totals[known], strength))]
        arcs, weights, targets = [single.astype(np.int64)], [np.log10(chance[single])], [state[single]]
        for length in range(2, order + 1):
            found, places = grams.seen[length - 1]
            some = totals[found] > 0
            found, places = found[some], places[some]
            context, shorter = grams.numbers[length - 2][places - 1], grams.numbers[length - 2][places]
            chance[found] = (totals[found] + strength * chance[shorter]) / (totals[context] + strength)
            if length < order:
                inside = ~grams.ends[places]
                state[found[inside]] = sum(lengths) + 1 + np.arange(inside.sum())
                lengths.append(int(inside.sum()))
                fail.append(state[shorter[inside]])
                cost.append(self._rest(totals[found[inside]], strength))
            arcs.append(state[context] * self.width + words[places])
            weights.append(np.log10(chance[found]))
            last = found if length < order else shorter
            targets.append(np.where(grams.ends[places], end, state[last]))
        arcs = np.concatenate(arcs)
        by_arc = np.argsort(arcs)
        self.arcs, self.weights, self.targets = arcs[by_arc], np.concatenate(weights)[by_arc], np.concatenate(targets)[by_arc]
        self.fail, self.cost, self.end = np.concatenate(fail), np.concatenate(cost), end

    @staticmethod
    def _rest(count: np.ndarray, strength: float) -> np.ndarray:
        return np.log10(strength / (count + strength))

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states after reading a word in each state, and what that adds to the scores."""
        state, score = state.copy(), np.zeros(len(state))
        arc = np.zeros(len(state), dtype=np.int64)
        open_ = np.arange(len(state))
        while len(open_):
            wanted = state[open_] * self.width + word[open_]
            arc[open_] = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            open_ = open_[self.arcs[arc[open_]] != wanted]
            score[open_] += self.cost[state[open_]]
            state[open_] = self.fail[state[open_]]
        return self.targets[arc], score + self.weights[arc]

    def read(self, grams: Grams) -> np.ndarray:
        """Log-probability of every token but the one at place 0.

        Texts are cut into runs that are read side by side. A run inside a text starts a few
        tokens early in the empty state, since no state depends on more of the past.
        """
        words, early = grams.numbers[0], len(grams.numbers) - 1
        begins = np.flatnonzero(grams.ends)[:-1] + 1
        sizes = np.diff(np.append(begins, len(words)))
        runs = -(-sizes // RUN)
        step = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = np.repeat(begins, runs) + step * RUN
        stops = np.minimum(starts + RUN, np.repeat(begins + sizes, runs))
        inside = step > 0
        places = starts - early * inside
        longest = np.argsort(places - stops, kind="stable")
        starts, stops, places = starts[longest], stops[longest], places[longest]
        state = np.where(inside[longest], 0, self.end)
        found = np.zeros(len(words))
        while len(places):
            state, score = self.step(state, words[places])
            counted = places >= starts
            found[places[counted]] = score[counted]
            places = places + 1
            going = int(np.searchsorted(places - stops, 0))
            places, starts, stops, state = places[:going], starts[:going], stops[:going], state[:going]
        return found[1:]


def packed_chunks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Rows in runs of about ``CHUNK_BYTES`` of text, each run one compressed Arrow stream."""
    held, size, number = [], 0, 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        chunk = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([size])], names=["chunk", "rows", "size"])

    for batch in batches:
        for part in slices(batch, text, CHUNK_BYTES):
            more = part.column(text).nbytes
            if held and size + more > CHUNK_BYTES:
                yield packed()
                held, size, number = [], 0, number + 1
            held.append(part)
            size += more
    if held:
        yield packed()


def unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks()


def added_counts(requests: pa.Table) -> pa.Table:
    """Sums of the counts that all chunks sent for one range of n-grams, in each chunk's own order.

    The first row also says how many tokens and types of tokens the range holds.
    """
    keys = [np.frombuffer(k.as_buffer(), "<u8") for k in requests["keys"]]
    counts = np.concatenate([np.frombuffer(c.as_buffer(), "<u4") for c in requests["counts"]])
    different, index = numbered(np.concatenate(keys))
    totals = np.bincount(index, weights=counts, minlength=len(different)).astype(np.int64)
    single = totals[(different & np.uint64(1)) == 1]
    answers = [t.astype("<i8").tobytes() for t in np.split(totals[index], np.cumsum([len(k) for k in keys])[:-1])]
    rest = [0] * (len(keys) - 1)
    return pa.table({"chunk": requests["chunk"], "part": requests["part"], "totals": pa.array(answers, pa.binary()),
                     "tokens": [int(single.sum()), *rest], "types": [int((single > 0).sum()), *rest]})


def score_texts(df: DataFrame, text: str, learn: Column, order: int = 2, strength: float = 500.0,
                keep: list[str] | None = None) -> DataFrame:
    """Add what an n-gram model of the rows that ``learn`` marks says about every text.

    Tokens are the words of a text, with A-Z in lower case, and one end. New columns: n_tokens;
    n_known, the tokens that occur in training; train_tokens, all tokens there; base_score, the
    log10 probability by single token counts with 0.1 added; and score, that by the model.
    A context counts as much as ``strength`` occurrences of what shorter contexts say.

    Null and empty texts have only an end. Rows where ``learn`` is null aren't learned from, and
    repeated rows count each. ``keep`` names the columns to carry along, all by default but for
    those that a new one replaces. Without any training text all tokens are unknown.
    """
    fields = [StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
    fields += [StructField(n, DoubleType()) for n in ("base_score", "score")]
    names = without(df.columns, [f.name for f in fields]) if keep is None else keep
    source = df.select(*[column(n) for n in names], column(text).cast("string"), F.coalesce(learn, F.lit(False)))
    schema, at = StructType(source.schema.fields[: len(names)] + fields), len(names)
    numbered = source.toDF(*[f"c{i}" for i in range(at + 2)])
    chunks = materialize(numbered.mapInArrow(lambda b: packed_chunks(b, at), "chunk long, rows binary, size long"))
    parts = max(1, math.ceil((chunks.agg(F.sum("size")).first()[0] or 0) / CHUNK_BYTES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = unpacked(rows)
                grams = Grams(table.column(at).combine_chunks(), order)
                counts = grams.counts(table.column(at + 1).to_numpy()).astype("<u4")
                cuts = np.searchsorted(grams.keys, [(p << 64) // parts for p in range(1, parts)]) if parts > 1 else []
                asked = [(p, k.tobytes(), c.tobytes()) for p, (k, c) in enumerate(zip(np.split(grams.keys, cuts), np.split(counts, cuts))) if len(k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(asked)), *(pa.array(c, t) for c, t in zip(zip(*asked), (pa.int64(), pa.binary(), pa.binary())))],
                    names=["chunk", "part", "keys", "counts"])

    asked = chunks.select("chunk", "rows").mapInArrow(ask, "chunk long, part long, keys binary, counts binary")
    answers = materialize(asked.groupBy("part").applyInArrow(added_counts, "chunk long, part long, totals binary, tokens long, types long"))
    tokens, types = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    inner = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    arrow = to_arrow_schema(inner)

    def score(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        table = unpacked(chunk["rows"][0])
        grams = Grams(table.column(at).combine_chunks(), order)
        totals = np.concatenate([np.frombuffer(t.as_buffer(), "<i8") for t in answer.sort_by("part")["totals"]])
        words = grams.numbers[0][1:]
        begins = np.flatnonzero(grams.ends)[:-1]
        model = BackoffAutomaton(grams, totals, tokens, types, strength).read(grams)
        base = np.log10((totals + ADDED) / (tokens + ADDED * (types + 1)))
        new = [np.diff(np.append(begins, len(words))), np.add.reduceat((totals[words] > 0).astype(np.int64), begins),
               np.full(len(begins), tokens), np.add.reduceat(base[words], begins), np.add.reduceat(model, begins)]
        cells = [table.column(i) for i in range(at)] + [pa.array(c) for c in new]
        return pa.table([c.cast(f.type) for c, f in zip(cells, arrow)], schema=arrow)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, inner).toDF(*schema.names)
