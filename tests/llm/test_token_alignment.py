"""Aligned tokens against an alignment of whole texts in one go; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from pyspark.sql.types import LongType

from retailstar.llm import token_alignment
from retailstar.llm.texts import map_texts

PARTS = ["word", "Words", "don't", "naïve", "Straße", "漢字", "😀", "123", "4567", "<|endoftext|>", "<s>", "--", "...", "'s", "▁", "\xa0", "　",
         "\x1c", "\x00", " ", "tokenization", "x" * 40, "é", "é", "ﬁ", "﻿", "​"]
BLANKS = [" "] * 12 + ["  ", "   ", "\n", "\n\n", "\t", " \n", "\n ", "\r\n", "", " \xa0 ", "　 "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up(rng):
    text = "".join(rng.choice(PARTS) + rng.choice(BLANKS) for _ in range(rng.randrange(12)))
    return rng.choice(["", "", " ", "\n", "  "]) + text


def expected(texts, files):
    """Groups and links of every text, found over the whole text at once."""
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = token_alignment.letter_tokens(first.get_vocab())
    pieces = token_alignment.piece_tokens(second)
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        ends = [[0], [0]]
        for side, ids, known in ((0, a, letters), (1, b, pieces)):
            for i in ids:
                ends[side].append(ends[side][-1] + len(known[i]))
        whole = text and b"".join(letters[i] for i in a) == b"".join(pieces[i] for i in b) == (" " + text).encode()
        cuts = sorted(set(ends[0]) & set(ends[1])) if whole else []
        groups = [([i for i, end in zip(a, ends[0][1:]) if lo < end <= hi], [i for i, end in zip(b, ends[1][1:]) if lo < end <= hi])
                  for lo, hi in zip(cuts, cuts[1:])]
        links = Counter((x, y) for mine, theirs in groups for x in mine for y in theirs)
        held.update(links.keys())
        rows.append((len(a) if whole else 0, len(b) if whole else 0, len(groups), ";".join(
            ",".join(map(str, mine)) + "|" + ",".join(map(str, theirs)) for mine, theirs in groups), links))
    return rows, held


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_alignment_matches_whole_texts(spark, files, frequent, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rng = random.Random(8)
    texts = [None, "", " ", "a ", "  "] + [made_up(rng) for _ in range(3000)] + ["the same text"] * 400
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, links string")
    rows, held = expected(texts, files)
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    aligned = token_alignment.align_tokens(docs, *files, keep=["doc_id"])
    got = token_alignment.rate_links(aligned, token_alignment.same_ids(*files)).collect()
    assert sorted(row.doc_id for row in got) == list(range(len(texts)))
    for row in got:
        n_a, n_b, n_groups, groups, links = rows[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, n_groups, groups), texts[row.doc_id]
        assert row.n_links == sum(links.values())
        assert row.count_sum == sum(n * held[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if held[pair] == best[pair[0]])


def test_odd_documents(spark, odd_docs, files):
    same = token_alignment.same_ids(*files)
    got = token_alignment.rate_links(token_alignment.align_tokens(odd_docs, *files, keep=["doc_id", "size"]), same)
    assert got.count() == odd_docs.count()
    assert token_alignment.rate_links(token_alignment.align_tokens(odd_docs.limit(0), *files, keep=["doc_id"]), same).count() == 0


def test_new_words_are_tokenised_in_parts(files, monkeypatch):
    """However many words are new, few are tokenised at once, and the alignment stays the same."""
    texts, parts = [made_up(random.Random(i)) for i in range(60)], []
    one, other = (token_alignment.Aligner(*map(token_alignment._read, files)) for _ in range(2))
    monkeypatch.setattr(token_alignment, "AT_ONCE", 7)
    add = other._add
    monkeypatch.setattr(other, "_add", lambda first, second: (parts.append(len(first)), add(first, second)))
    got = other.align(texts)
    monkeypatch.undo()
    assert max(parts) == 7 and len(parts) > 5
    assert [list(column) for column in got] == [list(column) for column in one.align(texts)]


def test_texts_are_aligned_in_small_slices(spark, files, monkeypatch):
    """A task holds the units and links of one slice at a time, so a slice must not grow with the table."""
    seen = []
    monkeypatch.setattr(token_alignment, "map_texts", lambda docs, keep, text, fields, make, slice_bytes: seen.append(slice_bytes))
    token_alignment.align_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), *files, keep=["doc_id"])
    assert seen == [1 << 20]
    docs = spark.createDataFrame([(i, "x" * 10) for i in range(8)], "doc_id long, text string").coalesce(1)
    sizes = map_texts(docs, ["doc_id"], "text", {"n": LongType()}, lambda: lambda part: [[len(part)] * len(part)], 25)
    assert max(row.n for row in sizes.collect()) == 2
