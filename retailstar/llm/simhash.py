"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from retailstar.llm.cells import in_cells, whole_runs
from retailstar.llm.components import connected_components
from retailstar.llm.texts import map_texts
from retailstar.session import shared_dir

#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16

#: Most fingerprints of a key that are compared in one piece.
KEY_BLOCK = 4096

#: Generator polynomial of the binary Golay code of length 23 and dimension 12.
GOLAY_GENERATOR = 0b110001110101

#: First bit and width of the three fingerprint segments; each is a 23-bit word, the last padded with zeros.
SEGMENTS = ((0, 23), (23, 23), (46, 18))

#: The largest distance for which two of three segments always differ in 2 bits or fewer together.
MOST_BITS = 4


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed integer; 0 for a text without words.

    Words are separated by ASCII white space and lower-cased in A-Z. Each shingle of
    consecutive words, joined by blanks and repeats included, is hashed with XXH64
    (seed 42); a text with fewer words is one shingle. A bit is set when it is set in
    more than half of the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[i:i + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.uint64).view(np.int64))


def with_fingerprints(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                      shingle_words: int = 4) -> DataFrame:
    """Return the id and the ``fingerprint`` of every document."""
    return map_texts(docs, [id_column], text, {"fingerprint": LongType()},
                     lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _remainders() -> np.ndarray:
    """Remainder of every single bit of a 23-bit word on division by the generator."""
    out = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_GENERATOR << (high - 11)
        out.append(rest)
    return np.array(out, np.int64)


def _error_patterns(remainders: np.ndarray) -> np.ndarray:
    """The one error pattern of up to three bits behind each of the 2,048 remainders."""
    table = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            table[np.bitwise_xor.reduce(remainders[list(bits)])] = sum(1 << bit for bit in bits)
    return table


REMAINDERS = _remainders()
ERRORS = _error_patterns(REMAINDERS)


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word: six columns, -1 where there are fewer.

    They are the codewords that the word itself and its 23 neighbours at one bit's
    distance decode to. Two words that differ in at most two bits have a neighbour in
    common and so share an index.
    """
    remainder = np.zeros(len(words), np.int64)
    for bit in range(23):
        remainder ^= np.where(words >> bit & 1, REMAINDERS[bit], 0)
    near = words[:, None] ^ np.concatenate(([0], 1 << np.arange(23)))[None, :]
    codewords = near ^ ERRORS[remainder[:, None] ^ np.concatenate(([0], REMAINDERS))[None, :]]
    indices = np.sort(codewords >> 11, axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return -np.sort(-indices, axis=1)[:, :6]


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: for each pair of segments, every pair of their codeword indices."""
    values = fingerprints.view(np.uint64)
    indices = [codeword_indices((values >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64))
               for first, width in SEGMENTS]
    rows, keys = [], []
    for number, (i, j) in enumerate(combinations(range(3), 2)):
        left, right = indices[i][:, :, None], indices[j][:, None, :]
        row, a, b = np.nonzero((left >= 0) & (right >= 0))
        rows.append(row)
        keys.append(number << 24 | indices[i][row, a] << 12 | indices[j][row, b])
    return np.concatenate(rows), np.concatenate(keys)


def near_ties(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Tie every fingerprint to the smallest one that close pairs with equal keys connect it with.

    ``keys`` are sorted. Each row is compared with the next one, then with the second next
    and so on, as long as any keys are equal; all pairs of a key are compared, but only
    their ties are kept.
    """
    nodes, numbers = np.unique(values, return_inverse=True)
    bits = values.view(np.uint64)
    root = np.arange(len(nodes))
    found = [np.empty((0, 2), np.int64)]
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[rows + step < len(keys)]) and len(rows := rows[keys[rows] == keys[rows + step]]):
        close = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits]
        found.append(np.stack((numbers[close], numbers[close + step]), axis=1))
        step += 1
        if sum(map(len, found)) > HASHES_AT_ONCE:
            root = _join(root, np.concatenate(found))
            found = found[:1]
    root = _join(root, np.concatenate(found))
    tied = root < np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def _join(root: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Smallest number connected with each by the pairs and the ties so far."""
    a = np.concatenate((pairs[:, 0], np.arange(len(root))))
    b = np.concatenate((pairs[:, 1], root))
    before = None
    while before is None or (root != before).any():
        before, root = root, root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    return root


def near_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Ties ``(a, b)`` that connect the distinct values in ``fingerprint`` as all their links would.

    Two fingerprints are linked when they differ in ``max_bits`` bits or fewer. With up to
    four differing bits in three segments, two of the segments hold at most two of them, so
    the pair shares a key made of one codeword index of each. All fingerprints with the
    same key are compared bit by bit. A key with very many is compared in pieces by many
    tasks.
    """
    if not 0 < max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 1 to {MOST_BITS}")

    def keys(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, found = golay_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(values[rows])], ["key", "value"])

    def compare(batches):
        for rows in whole_runs(batches, "cell"):
            tied = near_ties(rows.column("cell").to_numpy(), rows.column("value").to_numpy(), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in tied], ["a", "b"])

    keyed = fingerprints.select("fingerprint").distinct().mapInArrow(keys, "key long, value long")
    cells = in_cells(keyed, ["key"], "value", KEY_BLOCK).select("cell", "value")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                   shingle_words: int = 4, max_bits: int = MOST_BITS) -> DataFrame:
    """Return id, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that can be reached over links, the document's
    own included. Documents without words have fingerprint 0 and are linked like any
    other. Equal fingerprints are joined once, however many documents share them. A
    document with a null id takes part and gets the smallest other id of its group, or
    null. Repeated rows give repeated results; an empty table gives an empty one.
    """
    shared_dir(docs.sparkSession)
    marked = with_fingerprints(docs, id_column=id_column, text=text, shingle_words=shingle_words).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")).checkpoint()
    linked = connected_components(near_fingerprints(firsts, max_bits))
    groups = (firsts.join(linked, firsts["fingerprint"] == linked["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
