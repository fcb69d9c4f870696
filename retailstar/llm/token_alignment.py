"""Align the tokens of two tokenizers and rate the links by how many texts of the corpus hold them.

The first tokenizer is a byte-level BPE of the ``tokenizers`` library, the second a
SentencePiece model that puts a blank before every text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from retailstar.llm.texts import map_texts
from retailstar.session import new_work_dir

#: A linked pair of ids in one text and the number of its occurrences there.
LINK = StructType().add("a", IntegerType(), False).add("b", IntegerType(), False).add("n", LongType(), False)

#: A blank or line end with what follows up to the next one that follows a visible character: there both tokenizers cut.
UNIT = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")

#: Units whose alignment a task remembers before it starts afresh, and units that are tokenised at once.
REMEMBERED, AT_ONCE = 1 << 19, 1 << 12

#: Text bytes aligned at once. Their units and links take about fifty times as much memory.
ALIGNED_BYTES = 1 << 20

#: Most links whose counts are broadcast; the others are each in few texts and are joined by a shuffle.
FREQUENT = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def letter_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary."""
    letters = byte_letters()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(letters[letter] for letter in token) if all(letter in letters for letter in token) else token.encode()
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a SentencePiece model."""
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def _flat(ids: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one array, how many each list has, and the bytes up to the end of each id."""
    sizes = np.array([len(x) for x in ids], np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
    return flat, sizes, np.cumsum(lengths[flat])


class Aligner:
    """Aligns texts unit by unit, each between two places where both tokenizers cut."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = letter_tokens(json.loads(byte_level)["model"]["vocab"])
        self.second_bytes = piece_tokens(self.second)
        self.first_sizes, self.second_sizes = (np.array([len(token) for token in side]) for side in (self.first_bytes, self.second_bytes))
        self.blank = self.second.piece_to_id("▁")
        pieces = [piece for i, piece in enumerate(self.second_bytes) if not self.second.is_byte(i)]
        if any(b" " in piece.lstrip(b" ") or b"\n" in piece for piece in pieces):
            raise ValueError("the model has pieces that reach over a blank or a line end")
        ids = {token: i for i, token in reversed(list(enumerate(self.second_bytes)))
               if not (self.second.is_byte(i) or self.second.is_control(i) or self.second.is_unknown(i))}
        #: For every id of the first tokenizer the id of the second with the same bytes, or -1.
        self.same = np.array([ids.get(token, -1) for token in self.first_bytes], np.int32)
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.figures = array("q")
        self.pairs, self.ends = array("q"), array("q", [0])

    def learn(self, units: set[str]) -> None:
        """Tokenise and align units not met before."""
        if len(self.known) + len(units) > REMEMBERED:
            self._forget()
        units = list(units)
        for start in range(0, len(units), AT_ONCE):
            self._learn(units[start:start + AT_ONCE])

    def _learn(self, units: list[str]) -> None:
        first = self.first.encode_batch(units, add_special_tokens=False)
        # The model puts a blank before every text: it stands for the unit's own one, or is dropped before a line end.
        second = self.second.encode([unit.removeprefix(" ") for unit in units], num_threads=1)
        sides = [], []
        for number, (unit, a, b) in enumerate(zip(units, first, second), len(self.groups)):
            a, b, encoded = a.ids, b[1:] if unit[0] == "\n" else b or [self.blank], unit.encode()
            whole = b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == encoded
            self.known[unit] = number
            sides[0].append(a if whole else [])
            sides[1].append(b if whole else [])
        self._add(*sides)

    def _add(self, first: list[list[int]], second: list[list[int]]) -> None:
        """Remember the groups and links of new units; a unit without tokens was not given back whole."""
        (a, a_sizes, a_ends), (b, b_sizes, b_ends) = (
            _flat(ids, lengths) for ids, lengths in ((first, self.first_sizes), (second, self.second_sizes)))
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_count, b_count = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        a_upto, b_upto = np.cumsum(a_count), np.cumsum(b_count)

        times = b_count[a_group]
        inner = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        self.pairs.frombytes((np.repeat(a, times) << 32 | b[np.repeat((b_upto - b_count)[a_group], times) + inner]).tobytes())
        owner = np.repeat(np.arange(len(first)), a_sizes)
        links = np.bincount(owner, times, len(first)).astype(np.int64)
        groups = np.bincount(owner[a_upto - 1], minlength=len(first))
        self.ends.frombytes((self.ends[-1] + np.cumsum(links)).tobytes())
        self.figures.frombytes(np.stack([a_sizes, b_sizes, groups, links, a_sizes == 0], axis=1).astype(np.int64).tobytes())

        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ",")
        ids[np.arange(len(a)) + (b_upto - b_count)[a_group]] = a
        ids[np.arange(len(b)) + a_upto[b_group]] = b
        marks[a_upto + b_upto - b_count - 1], marks[a_upto + b_upto - 1] = "|", ";"
        listed = [f"{i}{mark}" for i, mark in zip(ids.tolist(), marks.tolist())]
        ends = np.cumsum(a_sizes + b_sizes).tolist()
        self.groups += ["".join(listed[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    def align(self, texts: list[str]) -> list:
        """Token counts, groups and links of every text, as columns."""
        split = [UNIT.findall(" " + text) if text else [] for text in texts]
        met = set().union(*split)
        if missing := met - self.known.keys():
            self.learn(missing)
            if not met <= self.known.keys():
                self.learn(met - self.known.keys())
        sizes = np.array([len(units) for units in split])
        codes = np.fromiter((self.known[unit] for units in split for unit in units), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(split)), sizes)
        figures = np.frombuffer(self.figures, np.int64).reshape(-1, 5) if self.figures else np.empty((0, 5), np.int64)
        totals = [np.bincount(owner, figures[codes, i], len(split)).astype(np.int64) for i in range(5)]
        whole = totals[4] == 0
        place = np.concatenate([[0], np.cumsum(sizes)])
        listed = codes.tolist()
        groups = [";".join(map(self.groups.__getitem__, listed[place[row]:place[row + 1]])) if whole[row] else ""
                  for row in range(len(split))]
        links = self._links(owner[whole[owner]], codes[whole[owner]], len(split))
        return [*[np.where(whole, total, 0) for total in totals[:4]], groups, links]

    def _links(self, owner: np.ndarray, codes: np.ndarray, rows: int) -> pa.ListArray:
        """The distinct linked pairs of each text and how often each occurs."""
        keys, times = np.unique(owner << 32 | codes, return_counts=True)
        owner, codes = keys >> 32, keys & 0xFFFFFFFF
        ends = np.frombuffer(self.ends, np.int64)
        sizes = ends[codes + 1] - ends[codes]
        inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs = np.frombuffer(self.pairs, np.int64)[np.repeat(ends[codes], sizes) + inner] if len(inner) else inner
        owner, times = np.repeat(owner, sizes), np.repeat(times, sizes)
        order = np.lexsort((pairs, owner))
        owner, pairs, times = owner[order], pairs[order], times[order]
        starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (pairs[1:] != pairs[:-1])]) if len(pairs) else inner
        owner, pairs, times = owner[starts], pairs[starts], np.add.reduceat(times, starts) if len(starts) else times
        values = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                                             pa.array(times.astype(np.int64))], LINK.names)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, *, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and the aligned tokens of every whole text.

    ``n_a`` and ``n_b`` count the tokens of a blank and the text by either tokenizer.
    Where tokens of both end at one byte they are cut into groups: ``n_groups`` counts
    these, and ``groups`` lists their ids as ``a1,a2|b1;a3|b2``. Tokens of one group are
    linked: ``n_links`` counts the linked pairs, and ``links`` has every pair of ids once
    with its number of occurrences. Special tokens in a text are plain text.

    A null or empty text, and one that a tokenizer does not give back byte for byte, has
    no tokens. Repeated rows are each answered alike; an empty table gives an empty result.
    """
    held = docs.sparkSession.sparkContext.broadcast((_read(byte_level_file), _read(piece_file)))

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*held.value)
        return lambda texts: aligner.align([(text or b"").decode("utf-8", "replace") for text in texts])

    fields = {name: LongType() for name in ("n_a", "n_b", "n_groups", "n_links")}
    return map_texts(docs, keep, text, fields | {"groups": StringType(), "links": ArrayType(LINK, False)}, make, ALIGNED_BYTES)


def same_ids(byte_level_file: str, piece_file: str) -> np.ndarray:
    """For every id of the first tokenizer the id of the second that has the same bytes, or -1."""
    return Aligner(_read(byte_level_file), _read(piece_file)).same


def count_links(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """In how many texts each pair of ids is linked, as ``a``, ``b`` and ``texts``.

    Most links join two ids with the same bytes. Each task counts those in one vector as
    long as the vocabulary and sends it once; only other pairs are counted by the shuffle.
    """
    held = aligned.sparkSession.sparkContext.broadcast(same)

    def count(batches):
        same = held.value
        plain = np.zeros(len(same), np.int64)
        for batch in batches:
            links = batch.column(0).flatten()
            a, b = (links.field(i).to_numpy() for i in range(2))
            alike = same[a] == b
            plain += np.bincount(a[alike], minlength=len(same))
            pairs, texts = np.unique(a[~alike].astype(np.int64) << 32 | b[~alike], return_counts=True)
            yield _counted(pairs >> 32, pairs & 0xFFFFFFFF, texts)
        a = np.flatnonzero(plain)
        yield _counted(a, same[a], plain[a])

    counts = aligned.select("links").mapInArrow(count, "a int, b int, texts long")
    return counts.groupBy("a", "b").agg(F.sum("texts").alias("texts"))


def _counted(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(texts.astype(np.int64))],
                                      ["a", "b", "texts"])


def _stored(frame: DataFrame, purpose: str) -> DataFrame:
    frame.write.option("compression", "zstd").parquet(path := new_work_dir(frame.sparkSession, purpose))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def rate_links(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``, from the number of texts that hold each linked pair.

    ``count_sum`` adds that number up over a text's links. ``n_best`` counts the links
    that are in as many texts as any link of their first id. The counts of the most
    frequent pairs are broadcast, at most ``FREQUENT`` rows; the others are joined by a
    shuffle, in which no pair is in a large share of the texts.
    """
    rows = _stored(aligned.withColumn("link_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = _stored(count_links(rows, same), "link-counts")
    total = counts.agg(F.sum("texts")).first()[0] or 0
    best = counts.groupBy("a").agg(F.max("texts").alias("most"))  # one row for each id of a vocabulary
    rated = counts.join(F.broadcast(best), "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))
    frequent = F.broadcast(rated.where(F.col("texts") * FREQUENT > total))
    links = rows.select("link_row", F.inline("links"))
    found = links.join(frequent, ["a", "b"]).unionByName(
        links.join(frequent, ["a", "b"], "left_anti").join(rated.where(F.col("texts") * FREQUENT <= total).hint("merge"), ["a", "b"]))
    sums = found.groupBy("link_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("n") * F.col("texts")).alias("count_sum"))
    others = [name for name in aligned.columns if name not in ("links", "n_best", "count_sum")]
    return rows.join(sums, "link_row", "left").select(
        *[rows[name] for name in others], *[F.coalesce(sums[name], F.lit(0)).alias(name) for name in ("n_best", "count_sum")])
