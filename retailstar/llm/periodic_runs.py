"""Find stretches of words that repeat with a period, and collapse each to its first period.

Works on a dictionary of basic factors: every stretch of 1, 2, 4, 8 ... words gets a
name that equal stretches of one text share. Names of one length follow from those of
half the length, so comparing two places takes a few look-ups however long the match.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from retailstar.llm.texts import map_texts

#: A run as it is returned: number of its first word, its words, and its smallest period.
RUN = StructType().add("start", LongType(), False).add("length", LongType(), False).add("period", LongType(), False)


def _named(keys: np.ndarray, places: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give places with equal keys one name; returns the name of every place, and the named places in order.

    Places whose key occurs once are named -1: no longer stretch that starts there can
    repeat either, so prose drops out after a few lengths.
    """
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    repeated = ~(new[:-1] & new[1:])
    groups, places = np.cumsum(new[:-1])[repeated].astype(np.int32), places[repeated]
    names = np.full(total + 1, -1, np.int32)
    names[places] = groups
    return names, groups, places


def _proposed(groups: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``size`` to below twice ``size`` at which a run may start.

    Occurrences of a stretch at most half its length apart have equal distances: they form
    an arithmetic progression, all of whose words repeat with that distance. A run with a
    longer period leads from one progression to one of the next three. It either reaches
    the first place of that one, or starts at the first place of its own and reaches the
    place that is as far from the end.
    """
    opens = np.ones(len(places), bool)
    opens[1:] = (groups[1:] != groups[:-1]) | (places[1:] - places[:-1] > size // 2)
    firsts = np.flatnonzero(opens)
    own = np.cumsum(opens) - 1
    lasts = np.append(firsts[1:], len(places)) - 1
    starts, periods = [], []
    for step in (1, 2, 3):
        at = np.flatnonzero(own + step < len(firsts))
        there = own[at] + step
        near = (groups[firsts[there]] == groups[at]) & (places[firsts[there]] - places[at] < 2 * size)
        at, there = at[near], there[near]
        head = opens[at]
        matched = places[at[head]] + places[lasts[there[head]]] - places[lasts[own[at[head]]]]
        starts += [places[at], places[at[head]]]
        periods += [places[firsts[there]] - places[at], matched - places[at[head]]]
    starts, periods = np.concatenate(starts), np.concatenate(periods)
    fits = (periods >= size) & (periods < 2 * size)
    return starts[fits], periods[fits]


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from the places ``a`` and ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        name = levels[level][a + length]
        length += ((name >= 0) & (name == levels[level][b + length])).astype(np.int64) << level
    return length


def find_runs(codes: np.ndarray, texts: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts whose word codes lie one after the other; ``texts`` numbers each word's text.

    A run is a longest stretch with a smallest period, of at least two periods and
    ``min_length`` words. Returns places, lengths and periods by place, then period.
    """
    total = len(codes)
    names, groups, places = _named(texts * (int(codes.max(initial=0)) + 1) + codes, np.arange(total), total)
    levels, starts, periods = [names], [], []
    while len(places):
        size = 1 << len(levels) - 1
        start, period = _proposed(groups, places, size)
        before, there = levels[0][start - 1], levels[0][start + period - 1]
        first = (start == 0) | (before < 0) | (before != there)
        starts.append(start[first])
        periods.append(period[first])
        places = np.sort(places)
        places = places[places + size < total]
        places = places[names[places + size] >= 0]
        names, groups, places = _named(names[places].astype(np.int64) * (total + 1) + names[places + size], places, total)
        levels.append(names)
    if not starts:
        return (np.empty(0, np.int64),) * 3
    start, period = np.concatenate(starts), np.concatenate(periods)
    length = period + _common(levels, start, start + period)
    whole = length >= np.maximum(2 * period, min_length)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(min_length: int):
    """A function from texts to their word counts, runs and collapsed texts."""
    def collapse(texts):
        split = [(text or b"").split() for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        number = defaultdict(count().__next__)
        codes = np.fromiter((number[word] for words in split for word in words), np.int64, int(sizes.sum()))
        start, length, period = find_runs(codes, np.repeat(np.arange(len(split)), sizes), min_length)
        ends = np.cumsum(sizes)
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        stays = np.cumsum(change)[:-1] == 0
        owner = np.searchsorted(ends, start, "right")
        offsets = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(start - (ends - sizes)[owner]), pa.array(length), pa.array(period)], RUN.names)
        with_runs = set(owner.tolist())
        collapsed = [b" ".join(compress(words, stays[end - len(words):end]) if row in with_runs else words)
                     for row, (words, end) in enumerate(zip(split, ends.tolist()))]
        return [sizes, pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return collapse


def collapse_runs(docs: DataFrame, *, keep: list[str], text: str = "text", min_length: int = 12) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    Words are separated by blanks, tabs and line ends. A run is a stretch of words in which
    every word equals the one a fixed number of words, its period, before it; it has at
    least two periods and ``min_length`` words and cannot be made longer. ``runs`` lists
    all of them by start, then period. ``collapsed`` has the words that no run repeats,
    with one blank between them: a run keeps its first period.

    A null or empty text has no words or runs and collapses to an empty text. Repeated
    rows are each answered alike; an empty table gives an empty result. Other columns are
    not read and may have any name.
    """
    fields = {"n_words": LongType(), "runs": ArrayType(RUN, False), "collapsed": StringType()}
    return map_texts(docs, keep, text, fields, lambda: _collapse(min_length))
