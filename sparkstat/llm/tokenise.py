"""Encode texts to SentencePiece ids by streaming Viterbi search, and decode them exactly."""

from __future__ import annotations

import math
import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField

from sparkstat.llm.textbatch import column, map_batches, with_text_results, without

SPACE = "▁"
LETTERS = "A-Za-z\u00c0-\u024f"
#: Distinct stretches whose ids a task remembers.
REMEMBERED = 400_000


class Vocabulary:
    """Pieces with their ids and costs, read from a SentencePiece model file.

    Characters in no piece become their UTF-8 bytes, for which the model has a piece each. A
    byte-pair model ranks its pieces instead of giving probabilities; the cost of a piece is
    then the logarithm of its rank, as word frequencies fall with their rank.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no piece for every byte")
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        ranked = all(s == round(s) for s in scores)
        self.pieces = {}
        for i, score in zip(plain, scores):
            cost = math.log(min(-score, len(plain)) + 3) if ranked else -score
            self.pieces[model.id_to_piece(i)] = (cost, i)
        self.longest = max(map(len, self.pieces))
        # Every ending of a piece, so that a search stops where no longer piece can fit.
        self.endings = {piece[i:]: (math.inf, -1) for piece in self.pieces for i in range(1, len(piece))} | self.pieces
        self.byte_cost = max(c for c, _ in self.pieces.values()) + 1
        # All paths meet where no piece can lie across: at every word and between letters and
        # signs, as long as each piece of the model keeps to one of these stretches.
        finest = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}]+|{SPACE}+")
        self.stretch = finest if all(map(finest.fullmatch, self.pieces)) else re.compile("(?s:.+)")
        self.texts = {i: piece.replace(SPACE, " ").encode() for piece, (_, i) in self.pieces.items()}
        self.texts |= {i: bytes([b]) for b, i in self.bytes.items()}
        self._known: dict[str, list[int]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def search(self, text: str) -> list[int]:
        """The cheapest pieces of a stretch, of equally cheap paths the one with shorter last pieces.

        Only the last ``longest`` positions can still be extended. Once their cheapest paths
        all pass one boundary, the ids up to it are final and everything before is dropped.
        """
        endings, longest, byte_cost = self.endings, self.longest, self.byte_cost
        done: list[int] = []
        base = 0
        cost, back = [0.0], [(0, -1)]
        for end in range(1, len(text) + 1):
            best, first, found = math.inf, end, -1
            for start in range(end - 1, max(base, end - longest) - 1, -1):
                ending = endings.get(text[start:end])
                if ending is None:
                    break
                total = cost[start - base] + ending[0]
                if total < best:
                    best, first, found = total, start, ending[1]
            if found < 0:
                best, first = cost[-1] + byte_cost * len(text[end - 1].encode()), end - 1
            cost.append(best)
            back.append((first, found))
            if end - base >= 4 * longest:
                live = set(range(end - longest + 1, end + 1))
                while len(live) > 1:
                    live.add(back[max(live) - base][0])
                    live.discard(max(live))
                meeting = live.pop()
                if meeting > base:
                    done += self._path(text, back, base, meeting)
                    cost, back = cost[meeting - base :], back[meeting - base :]
                    base = meeting
        return done + self._path(text, back, base, len(text))

    def _path(self, text: str, back: list[tuple[int, int]], base: int, end: int) -> list[int]:
        steps = []
        while end > base:
            start, piece = back[end - base]
            steps += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[start:end].encode())]
            end = start
        return steps[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text; like the library, with a space put before it."""
        if not text:
            return []
        ids: list[int] = []
        # A U+2581 of the text must not come back as a space, so it is spelt in bytes.
        for number, part in enumerate(re.split(f"({SPACE})", " " + text)):
            if number % 2:
                ids += [self.bytes[b] for b in part.encode()]
                continue
            for stretch in self.stretch.findall(part.replace(" ", SPACE)):
                known = self._known.get(stretch)
                if known is None:
                    known = self.search(stretch)
                    if len(stretch) <= 64:
                        if len(self._known) >= REMEMBERED:
                            self._known.clear()
                        self._known[stretch] = known
                ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        texts = self.texts
        return b"".join([texts[i] for i in ids if i in texts]).decode("utf-8", "replace")[1:]


def vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a model file, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(df: DataFrame, text: str, words: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, which ``decode_ids`` turns back into exactly the same text.

    A null text has null ids and an empty one has none.
    """
    shared = df.sparkSession.sparkContext.broadcast(words)
    return with_text_results(
        df, text, [StructField("token_ids", ArrayType(IntegerType()))],
        lambda texts: [[None if t is None else shared.value.encode(t) for t in texts.to_pylist()]], keep)


def encode_and_check(df: DataFrame, text: str, words: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` and ``exact``, whether decoding gave back the text; null for a null text."""
    shared = df.sparkSession.sparkContext.broadcast(words)

    def results(texts: pa.Array) -> list:
        values = texts.to_pylist()
        ids = [None if t is None else shared.value.encode(t) for t in values]
        return [ids, [None if t is None else shared.value.decode(i) == t for t, i in zip(values, ids)]]

    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("exact", BooleanType())]
    return with_text_results(df, text, fields, results, keep)


def decode_ids(df: DataFrame, ids: str, words: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of an array of ids; ids without text, such as sentence marks, are skipped."""
    shared = df.sparkSession.sparkContext.broadcast(words)
    names = without(df.columns, ["decoded"])
    source = df.select(*[column(n) for n in names])
    at = names.index(ids)
    schema = source.withColumn("decoded", F.lit("").cast(StringType())).schema

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [None if i is None else shared.value.decode(i) for i in part.column(at).to_pylist()]
                yield [*part.columns, pa.array(texts, pa.string())]

    return map_batches(source, run, schema)
