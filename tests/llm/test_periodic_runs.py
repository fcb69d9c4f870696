"""Runs of repeated words against a brute-force search; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from retailstar.llm import periodic_runs


def all_runs(words, least):
    """Every run by trying each period at each place."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(2 * period, least):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up(rng):
    """A text of few words in which stretches repeat, also within each other."""
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(4)):
        a, b = sorted(rng.randrange(len(words) + 1) for _ in range(2))
        words[a:b] = (words[a:b] * rng.randrange(1, 5))[:200]
    return words[:300]


def test_runs_match_brute_force():
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(1500)] + [["a"] * 500, ["a", "b"] * 200 + ["a"] * 99, []]
    for least in (2, 12):
        codes = np.array([ord(word) for words in texts for word in words])
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        first = np.cumsum([0] + [len(words) for words in texts])
        got = [[] for _ in texts]
        for place, length, period in zip(*(x.tolist() for x in periodic_runs.find_runs(codes, owner, least))):
            got[owner[place]].append((place - int(first[owner[place]]), length, period))
        for words, runs in zip(texts, got):
            assert runs == all_runs(words, least), words


def test_collapse_whole_texts(spark, odd_docs):
    rng = random.Random(5)
    made = spark.createDataFrame([(i, "\t".join(made_up(rng))) for i in range(200)], "doc_id long, text string")
    for frame in (made, odd_docs.where("text is null or length(text) < 10000")):
        rows = periodic_runs.collapse_runs(frame, keep=["doc_id", "text"]).collect()
        assert len(rows) == frame.count()
        for row in rows:
            words = [word.decode() for word in (row["text"] or "").encode().split()]
            runs = all_runs(words, 12)
            assert (row.n_words, [tuple(run) for run in row.runs], row.collapsed) == (len(words), runs, collapsed(words, runs))
    long = {row.doc_id: row for row in periodic_runs.collapse_runs(odd_docs, keep=["doc_id"]).collect()}
    assert [tuple(run) for run in long[12].runs] == [(0, 30_000, 1)] and long[12].collapsed == "word"
    assert periodic_runs.collapse_runs(odd_docs.limit(0), keep=["doc_id"]).count() == 0
