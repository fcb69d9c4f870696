"""Language of every word and text, by a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from retailstar.llm.texts import map_texts

#: Runs of letters, and line ends, which end a chain.
TOKEN = re.compile(r"[^\W\d_]+|\n")

#: A chain ends after so many words; the next one goes on with the following word.
CHAIN_WORDS = 128

#: Feature hashes are folded to so many bits, each value with a weight per language.
WEIGHT_BITS = 18
WEIGHTS = 1 << WEIGHT_BITS

#: Odd factors that mix letters into hashes.
MIX = np.random.default_rng(42).integers(1 << 60, 1 << 62, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 1 << 19

UNKNOWN = "und"


def feature_table(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and where each word's begin.

    They are the word itself (the lexicon) and all its runs of two and three letters. The
    word is marked at both ends, so the runs there are its prefixes and suffixes.
    """
    sizes = np.array([len(word) + 2 for word in words])
    letters = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    factors = np.cumprod(np.full(sizes.max(), MIX[3]))
    whole = np.add.reduceat((letters + MIX[4]) * factors[np.arange(len(letters)) - starts[owner]], starts)
    two = letters[:-1] * MIX[0] + letters[1:] * MIX[1]
    three = two[:-1] + letters[2:] * MIX[2]
    inner, middle = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    order = np.argsort(np.concatenate((np.arange(len(words)), owner[:-1][inner], owner[:-2][middle])), kind="stable")
    hashes = np.concatenate((whole, two[inner], three[middle]))[order]
    return (hashes * MIX[2] >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), 2 * starts - 2 * np.arange(len(words))


def chains(tokens: list[int], line_end: int) -> tuple[np.ndarray, np.ndarray]:
    """Words without line ends, and the length of each chain."""
    ids = np.array(tokens, np.int64)
    ends = ids == line_end
    runs = np.diff(np.flatnonzero(np.concatenate(([True], ends, [True])))) - 1
    lengths = runs[runs > 0] if len(ids) else runs[:0]
    whole, rest = np.divmod(lengths, CHAIN_WORDS)
    counts = whole + (rest > 0)
    out = np.full(counts.sum(), CHAIN_WORDS)
    last = np.cumsum(counts) - 1
    out[last] = np.where(rest > 0, rest, CHAIN_WORDS)
    return ids[~ends], out


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
              pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of each language for each word, by forward-backward over all chains side by side.

    ``scores`` has a row per word, chain after chain. With ``pairs`` (languages by
    languages) the expected transitions are added to it.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    state = None
    for step, n in enumerate(active):
        at = starts[:n] + step
        state = emit[at] if state is None else (state[:n] @ move) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    for step in range(len(active) - 1, 0, -1):
        at = starts[:active[step]] + step
        ahead = emit[at] * backward[at]
        if pairs is not None:
            joint = forward[at - 1][:, :, None] * move[None] * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ move.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Learned languages, feature weights and transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scorer(self):
        """A function that labels texts and remembers the scores of words it has met."""
        known: dict[str, int] = {"\n": 0}
        table = np.zeros((1024, len(self.languages)), np.float32)

        def label(texts: list[bytes | None]):
            nonlocal table
            words = [TOKEN.findall((t or b"").decode("utf-8", "replace").lower()) for t in texts]
            words = [x if any(map(str.isalpha, x)) else [] for x in words]
            if len(known) > REMEMBERED:
                known.clear()
                known["\n"] = 0
            new = list({w for x in words for w in x if w not in known})
            if new:
                flat, starts = feature_table(new)
                scores = np.add.reduceat(self.weights[flat], starts, axis=0)
                first = len(known)
                known.update(zip(new, range(first, first + len(new))))
                if len(known) > len(table):
                    table = np.concatenate((table, np.zeros((len(known), table.shape[1]), np.float32)))
                table[first:first + len(new)] = scores
            ids, lengths = chains([known[w] for x in words for w in (*x, "\n")], 0)
            counts = np.array([len(x) - x.count("\n") for x in words])
            return marginals(table[ids].astype(np.float64), lengths, self.transitions), counts

        return label


def fit(texts: list[str], languages: list[str], *, rounds: int = 40, rate: float = 0.3,
        penalty: float = 1e-6, seed: int = 7) -> LanguageModel:
    """Learn weights and transitions from texts in one language each.

    Stretches of 3 to 20 words are shuffled and strung together, so that the chains
    switch languages and the transitions can be learned. The likelihood of the true
    labels is climbed with adaptive steps over all chains.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    known: dict[str, int] = {}
    stretches = []
    for text, language in zip(texts, languages):
        ids = [known.setdefault(w, len(known)) for w in TOKEN.findall(text.lower()) if w != "\n"]
        cuts = np.cumsum(random.integers(3, 21, len(ids) // 3 + 1))
        stretches += [(part, names.index(language)) for part in np.split(np.array(ids, np.int64), cuts[cuts < len(ids)])
                      if len(part)]
    stretches = [stretches[i] for i in random.permutation(len(stretches))]
    if not stretches:
        return LanguageModel(names, np.zeros((WEIGHTS, len(names))), np.zeros((len(names),) * 2))
    ids = np.concatenate([part for part, _ in stretches])
    truth = np.repeat([k for _, k in stretches], [len(part) for part, _ in stretches])
    lengths = np.full(-(-len(ids) // CHAIN_WORDS), CHAIN_WORDS)
    lengths[-1] = len(ids) - CHAIN_WORDS * (len(lengths) - 1)

    k = len(names)
    inside = np.arange(1, len(ids)) % CHAIN_WORDS != 0
    moves = np.zeros((k, k))
    np.add.at(moves, (truth[:-1][inside], truth[1:][inside]), 1)
    flat, starts = feature_table(list(known))
    owner = np.repeat(np.arange(len(known)), np.diff(starts, append=len(flat)))
    seen = np.stack([np.bincount(ids[truth == c], minlength=len(known)) for c in range(k)], axis=1)
    weights, transitions = np.zeros((WEIGHTS, k)), np.zeros((k, k))
    squares, move_squares = np.full((WEIGHTS, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[flat], starts, axis=0)
        pairs = np.zeros((k, k))
        chance = marginals(scores[ids], lengths, transitions, pairs)
        gap = seen - np.stack([np.bincount(ids, chance[:, c], len(known)) for c in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, gap[owner, c], WEIGHTS) for c in range(k)], axis=1) / len(ids)
        slope -= penalty * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
        slope = (moves - pairs) / len(ids)
        move_squares += slope ** 2
        transitions += rate * slope / np.sqrt(move_squares)
    return LanguageModel(names, weights, transitions)


def fit_on_rows(labelled: DataFrame, *, text: str = "text", language: str = "lang", order: str = "doc_id",
                max_rows: int = 400) -> LanguageModel:
    """Fit on at most ``max_rows`` different rows with text and language.

    Rows are picked by a hash of their id and text, from each language in turn, so that
    rare languages are learned too.
    """
    usable = (labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
              .select(F.xxhash64(order, text).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")))
    turn = F.row_number().over(Window.partitionBy("language").orderBy("key"))
    picked = (usable.select("key", "language").distinct().withColumn("turn", turn).where(F.col("turn") <= max_rows)
              .orderBy("turn", "key", "language").limit(max_rows).select("key", "language"))
    rows = usable.join(F.broadcast(picked), ["key", "language"]).groupBy("key", "language").agg(F.min("text").alias("text"))
    rows = sorted(rows.collect())
    return fit([row.text for row in rows], [row.language for row in rows])


def detect_languages(docs: DataFrame, model: LanguageModel, *, keep: list[str], text: str = "text",
                     words: bool = False) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and ``score`` of every whole text.

    The language is the one with the largest summed probability over the text's words
    and the score its mean probability. With ``words`` also ``word_langs``, the likeliest
    language of each run of letters, for texts that switch. A text that is null or has no
    letter gets ``und``, score 0 and no words.
    """
    def make():
        label = model.scorer()
        names = np.array([*model.languages, UNKNOWN])

        def detect(texts):
            chance, counts = label(texts)
            ends = np.cumsum(counts)
            sums = np.concatenate((np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)))
            means = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None]
            best = np.where((counts > 0) & (len(names) > 1), means.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            columns = [names[best].tolist(), np.clip(means.max(axis=1, initial=0), 0, 1).tolist()]
            if words:
                each = names[chance.argmax(axis=1)] if len(chance) else names[:0]
                columns.append([x.tolist() for x in np.split(each, ends[:-1])])
            return columns

        return detect

    fields = {"lang_pred": StringType(), "score": DoubleType()}
    return map_texts(docs, keep, text, fields | ({"word_langs": ArrayType(StringType())} if words else {}), make)
