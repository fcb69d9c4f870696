"""Token counts of every prefix of a text, for a SentencePiece model."""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from functools import cached_property, lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from retailstar.llm.texts import map_texts

#: A run of blanks and the characters up to the next blank. Pieces hold blanks only at
#: their start, so no piece reaches from one unit into the next.
UNIT = re.compile(" +[^ ]*")

#: Units whose counts a task remembers before it starts afresh.
REMEMBERED = 1 << 19

#: Characters of the longest unit whose prefixes are tokenised together with those of others.
SHORT = 48

#: Texts whose new units are learned at once, and units whose prefixes are.
TEXTS, UNITS = 256, 10_000


class PrefixCounter:
    """Exact token counts of all prefixes of a text.

    The count up to the end of a unit is the count up to its start plus the unit's own
    tokens; a prefix that ends inside a unit adds the count of the unit's prefix, which
    for BPE models comes from the counts of shorter ones. Only units not met before are
    tokenised, so a cut or a budget never encodes a text again.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces that reach over a blank")
        self.opens = np.array([piece.startswith("▁") for piece in pieces])
        self.blank = self.model.piece_to_id("▁")
        self.counts: dict[str, int] = {}
        self.met: dict[tuple[str, str], bool] = {}
        self._forget_prefixes()

    def _forget_prefixes(self) -> None:
        self.known: dict[str, int] = {}
        self.inner, self.bounds = array("i"), array("q", [0])

    @cached_property
    def scores(self) -> dict[str, float]:
        """Merge scores of the pieces; empty for a model that does more than merge pairs and spell unknown characters in bytes."""
        model = ModelProto.FromString(self.model.serialized_model_proto())
        kinds = ModelProto.SentencePiece
        if (model.trainer_spec.model_type != TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in model.pieces)):
            return {}
        return {piece.piece: piece.score for piece in model.pieces if piece.type == kinds.NORMAL}

    @cached_property
    def longest(self) -> int:
        """Characters of the longest piece."""
        return max(map(len, self.scores))

    def units(self, text: str) -> list[str]:
        """The text's units; the first has the blank that the model puts before every text."""
        return UNIT.findall(" " + text.replace("▁", " ")) if text else []

    def unit_counts(self, units: list[str]) -> list[int]:
        """Tokens of each unit."""
        counts = self.counts
        if missing := {unit for unit in units if unit not in counts}:
            if len(counts) + len(missing) > REMEMBERED:
                counts.clear()
                missing = set(units)
            counts[" "] = 1  # by itself: beside another unit it would merge with that one's blank
            simple = [unit for unit in missing if unit.count(" ") == 1 and unit != " "]
            for start in range(0, len(simple), 1000):
                counts.update(self._count_simple(simple[start:start + 1000]))
            spaced = [unit for unit in missing if unit.count(" ") > 1]
            counts.update(zip(spaced, map(len, self.model.encode([unit[1:] for unit in spaced], num_threads=1))))
        return [counts[unit] for unit in units]

    def _count_simple(self, units: list[str]):
        """Counts of units with one blank, tokenised as one text: each begins at a piece that opens with a blank."""
        ids = np.array(self.model.encode("".join(units)[1:], num_threads=1) or [self.blank])
        starts = np.flatnonzero(self.opens[ids])
        return zip(units, np.diff(starts, append=len(ids)).tolist(), strict=True)

    def prefix_ends(self, text: str) -> tuple[list[int], list[int]]:
        """Character positions at which units end and the tokens of the text up to each."""
        units = self.units(text)
        return ([end - 1 for end in accumulate(map(len, units))],
                list(accumulate(self.unit_counts(units))))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces side by side ends in these pieces."""
        if (known := self.met.get((left, right))) is not None:
            return known
        parts = list(left + right)
        while pairs := [(-self.scores[pair], i) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.scores]:
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self.met) >= REMEMBERED:
            self.met.clear()
        self.met[left, right] = parts == [part for part in (left, right) if part]
        return self.met[left, right]

    def inner_counts(self, unit: str) -> list[int]:
        """Tokens of ``unit[:n]`` for every n from 1 to its length.

        The last piece of a prefix is the one that stays apart from the last piece of the
        prefix before it; there is exactly one.
        """
        if not self.scores:
            return self.unit_counts([unit[:n] for n in range(1, len(unit) + 1)])
        text = unit.replace(" ", "▁")
        starts, counts = [0], [0]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if (piece in self.scores or len(piece) == 1) and self._stay_apart(text[starts[start]:start], piece):
                    break
            starts.append(start)
            counts.append(counts[start] + (1 if piece in self.scores else len(piece.encode())))
        return counts[1:]

    def _learn_prefixes(self, units: set[str]) -> None:
        """Remember the token counts of all prefixes of new units; short units tokenise a prefix that they share once."""
        short = sorted(unit for unit in units if len(unit) <= SHORT and unit.count(" ") == 1)
        for start in range(0, len(short), UNITS):
            part = short[start:start + UNITS]
            every = list(chain.from_iterable(map(accumulate, part)))
            prefixes = list(dict.fromkeys(every))[1:]  # the first is a blank
            counts = {" ": 1}
            for first in range(0, len(prefixes), 1000):
                counts.update(self._count_simple(prefixes[first:first + 1000]))
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.bounds.extend(accumulate(map(len, part[1:]), initial=self.bounds[-1] + len(part[0])))
            self.inner.extend(map(counts.__getitem__, every))
        for unit in units.difference(short):
            self.known[unit] = len(self.known)
            self.inner.extend(self.inner_counts(unit))
            self.bounds.append(len(self.inner))

    def prefix_tables(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the characters at which units end, and the tokens of ``text[:n]`` for every n from 1 to its length."""
        split = [self.units(text) for text in texts]
        met = set().union(*split)
        if missing := met - self.known.keys():
            if len(self.known) + len(missing) > REMEMBERED:
                self._forget_prefixes()
                missing = met
            self._learn_prefixes(missing)
        if not met:
            return [(np.empty(0, np.int32), np.empty(0, np.int32)) for _ in texts]
        inner, bounds = np.frombuffer(self.inner, np.int32), np.frombuffer(self.bounds, np.int64)
        tables = []
        for units in split:
            codes = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
            starts, ends = bounds[codes], bounds[codes + 1]
            upto, tokens = np.cumsum(ends - starts), inner[ends - 1]
            places = np.repeat(ends - upto, ends - starts) + np.arange(upto[-1] if len(upto) else 0)
            table = inner[places] + np.repeat(np.cumsum(tokens) - tokens, ends - starts)
            tables.append(((upto - 1).astype(np.int32), table[1:].astype(np.int32)))  # the first blank is not in the text
        return tables

    def prefix_table(self, text: str) -> list[int]:
        """Tokens of ``text[:n]`` for every n from 0 to its length."""
        return [0, *self.prefix_tables([text])[0][1].tolist()]

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        ends, tokens = self.prefix_ends(text)
        whole = bisect_right(tokens, budget)
        if whole == len(tokens):
            return len(text)
        end, before = (ends[whole - 1], tokens[whole - 1]) if whole else (-1, 0)
        unit = self.units(text)[whole]
        if self.scores:
            unit = unit[:max(0, budget - before) * self.longest]
        return max(0, end + max((n for n, count in enumerate(self.inner_counts(unit), 1) if before + count <= budget), default=0))


@lru_cache(maxsize=1)
def shared_counter(model: bytes) -> PrefixCounter:
    """The counter of this Python process, so that a task starts with the words that earlier ones met."""
    return PrefixCounter(model)


def _counter(spark, model_file: str):
    with open(model_file, "rb") as file:
        held = spark.sparkContext.broadcast(file.read())
    return lambda: shared_counter(held.value)


def count_tokens(docs: DataFrame, model_file: str, *, keep: list[str], text: str = "text",
                 prefixes: bool = False) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes`` and ``n_tokens`` of every whole text.

    With ``prefixes`` also the arrays ``ends`` and ``tokens``: after how many characters a
    word ends and how many tokens the text has up to there; and ``char_tokens``: how many
    it has up to each character. From these, cuts and budgets are answered with array
    functions. A null or empty text has no bytes, tokens or
    prefixes. No begin, end or other special tokens are counted. Repeated rows are each
    counted; an empty table gives an empty result.
    """
    load = _counter(docs.sparkSession, model_file)

    def make():
        counter = load()

        def count(texts):
            whole = [(t or b"").decode("utf-8", "replace") for t in texts]
            sizes = [len(t or b"") for t in texts]
            if not prefixes:
                return [sizes, [sum(counter.unit_counts(counter.units(t))) for t in whole]]
            tables = [table for start in range(0, len(whole), TEXTS) for table in counter.prefix_tables(whole[start:start + TEXTS])]
            return [sizes, [int(table[-1]) if len(table) else 0 for _, table in tables], [ends for ends, _ in tables],
                    [table[ends - 1] for ends, table in tables], [table for _, table in tables]]

        return count

    fields = {"n_bytes": LongType(), "n_tokens": LongType()}
    if prefixes:
        fields |= {name: ArrayType(IntegerType(), False) for name in ("ends", "tokens", "char_tokens")}
    return map_texts(docs, keep, text, fields, make)


def cut_to_budget(docs: DataFrame, model_file: str, budget: int, *, keep: list[str],
                  text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and the text cut to its longest prefix within ``budget`` tokens."""
    load = _counter(docs.sparkSession, model_file)

    def make():
        counter = load()

        def cut(texts):
            whole = [None if t is None else t.decode("utf-8", "replace") for t in texts]
            return [pa.array([t and t[:counter.fitting(t, budget)] for t in whole], pa.string())]

        return cut

    return map_texts(docs, keep, text, {text: docs.schema[text].dataType}, make)
