"""Exact shard sizes, and a shuffle in which every order is equally likely."""

from __future__ import annotations

import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from retailstar.llm import queries, sharding


@pytest.mark.parametrize("good, bad, drawn", [(5, 7, 4), (3, 2, 5), (0, 4, 2), (4, 0, 2), (9, 9, 0), (30, 300, 50)])
def test_draws_follow_the_distribution(good, bad, drawn):
    rng, rounds = np.random.default_rng(1), 20_000
    got = Counter(sharding.hypergeometric(rng, good, bad, drawn) for _ in range(rounds))
    for x in range(drawn + 1):
        share = comb(good, x) * comb(bad, drawn - x) / comb(good + bad, drawn)
        assert abs(got[x] / rounds - share) < 5 * (share * (1 - share) / rounds) ** 0.5 + 1e-9


def test_draws_from_very_many_rows():
    rng = np.random.default_rng(2)
    draws = [sharding.hypergeometric(rng, 10**12, 3 * 10**12, 10**6) for _ in range(300)]
    assert abs(np.mean(draws) - 250_000) < 5 * 433 / 300 ** 0.5 and 380 < np.std(draws) < 490


def test_matrix_keeps_all_sums():
    rng = np.random.default_rng(3)
    rows, sizes = [7, 0, 100, 3, 50], [54, 53, 53]
    for _ in range(200):
        matrix = sharding.communication_matrix(rows, sizes, rng)
        assert matrix.sum(axis=1).tolist() == rows and matrix.sum(axis=0).tolist() == sizes and matrix.min() >= 0


@pytest.mark.parametrize("part_rows", [100_000, 40])
def test_shards_are_exact_and_whole(spark, part_rows, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", part_rows)
    frame = spark.range(0, 5003, 1, 7).selectExpr("id", "id % 3 as shard", "id as `a.b`")
    rows = sharding.shard_rows(frame, 24).collect()
    assert sorted(row.id for row in rows) == list(range(5003)) and all(row.id == row["a.b"] for row in rows)
    sizes = Counter(row.shard for row in rows)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(row.shard, row.slot) for row in rows} == {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    neighbours = {row.id: (row.shard, row.slot) for row in rows}
    assert sum(neighbours[i][0] == neighbours[i + 1][0] for i in range(5002)) < 5002 / 24 * 1.5


def test_every_order_is_equally_likely(spark):
    frame = spark.range(0, 4, 1, 2)
    seen = Counter(tuple(row.id for row in sorted(sharding.shard_rows(frame, 2, seed=seed * 10).collect(), key=lambda r: (r.shard, r.slot)))
                   for seed in range(30))
    assert len(seen) >= 12  # 24 orders: 30 fair draws show 17 on average


def test_odd_documents(spark, odd_docs):
    rows = sharding.shard_rows(odd_docs, 5).collect()
    assert Counter(row.text for row in rows) == Counter(row.text for row in odd_docs.collect())
    assert sharding.shard_rows(odd_docs.limit(0), 5).columns == [*odd_docs.columns, "shard", "slot"]
    assert sharding.shard_rows(odd_docs.limit(0), 5).count() == 0
    assert {row.shard for row in sharding.shard_rows(odd_docs.limit(3), 5).collect()} == {0, 1, 2}


def test_whole_documents_are_shuffled(spark, scratch, monkeypatch):
    """Documents made up for the test; the figures of each are those of the text that arrives in its shard."""
    docs = spark.createDataFrame([(i, "é" * i if i else None, "en") for i in range(50)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    dealt, shard_rows = [], sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda rows, *rest: dealt.append(rows.columns) or shard_rows(rows, *rest))
    got = {row.doc_id: (row["size"], row.text_crc32) for row in queries.shard_documents(spark, scratch).collect()}
    assert dealt == [docs.columns]
    assert got == {i: (2 * i + 8, zlib.crc32(("é" * i).encode())) for i in range(50)}
