"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from retailstar.llm.texts import map_texts

#: How a text is split before merging; the ranks were learned on pieces of this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern means it.
SPACE = "\t-\r \x85\xa0  -     　"

#: No match of the split pattern reaches from a visible character into following white space.
SAFE_BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

#: Shorter runs of white space need no care.
LONG_SPACE_CHARS = 4096

#: The pattern's look-ahead steps back through a run of white space, which overflows on very long ones.
LONG_SPACE = re.compile(f"[{SPACE}]{{{LONG_SPACE_CHARS},}}")

#: Characters after which a long text is cut at the next safe boundary.
PART_CHARS = 1 << 16


class ByteBpe:
    """Encodes whole texts of any length with the ranks of a file and decodes ids to bytes.

    The file has a base64 token and its rank on each line. There are no special tokens.
    """

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Encodes a text as one piece."""
        return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the same as encoding it in one go."""
        if len(text) < LONG_SPACE_CHARS:
            return self.split.encode_ordinary(text)
        ids: list[int] = []
        start = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank belongs to what follows
            ids += self._encode_parts(text[start:run.start()])
            ids += self.whole.encode_ordinary(text[run.start():end])
            start = end
        return ids + self._encode_parts(text[start:])

    def _encode_parts(self, text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        while len(text) - start > PART_CHARS and (cut := SAFE_BOUNDARY.search(text, start + PART_CHARS)):
            ids += self.split.encode_ordinary(text[start:cut.start()])
            start = cut.start()
        return ids + self.split.encode_ordinary(text[start:])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, which need not be valid UTF-8 when ids were cut."""
        return self.split.decode_bytes(ids)


def _tokenizer(spark, rank_file: str):
    """A function that gives each task the tokenizer; the file is read here once and sent to the executors."""
    with open(rank_file, "rb") as lines:
        held = spark.sparkContext.broadcast(lines.read())
    return lambda: ByteBpe(held.value)


def encode_texts(docs: DataFrame, rank_file: str, *, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and the token ids of every whole text as ``ids``.

    A null or empty text has no ids. Repeated rows are encoded each; an empty table
    gives an empty result.
    """
    load = _tokenizer(docs.sparkSession, rank_file)

    def make():
        bpe = load()
        return lambda texts: [[bpe.encode((t or b"").decode("utf-8", "replace")) for t in texts]]

    return map_texts(docs, keep, text, {"ids": ArrayType(IntegerType(), False)}, make)


def decode_ids(encoded: DataFrame, rank_file: str, *, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the raw bytes that the token ids of every row stand for; null for null ids."""
    load = _tokenizer(encoded.sparkSession, rank_file)
    names = [name for name in encoded.columns if name != output]
    schema = encoded.select(*names).schema.add(output, BinaryType())

    def run(batches):
        bpe = load()
        for batch in batches:
            column = batch.column(names.index(ids))
            decoded = [None if x is None else bpe.decode(x.tolist()) for x in column.to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    return encoded.select(*names).mapInArrow(run, schema)
