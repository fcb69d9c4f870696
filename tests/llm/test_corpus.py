"""Operators on whole corpora, against brute force, and the pipeline."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from retailstar.llm import components, line_dedup, mixing, queries, simhash, vectors


def groups(nodes, links):
    """Smallest node reachable from each, by plain search."""
    next_to = defaultdict(set)
    for a, b in links:
        next_to[a].add(b)
        next_to[b].add(a)
    found = {}
    for node in sorted(nodes):
        stack = [] if node in found else [node]
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = node
                stack += next_to[at]
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 259), (5, 5)]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {row.node: row.component for row in components.connected_components(frame).collect()}
    assert got == groups({x for link in links if link[0] != link[1] for x in link}, links)
    assert components.connected_components(frame.limit(0)).count() == 0


def test_fingerprint_matches_bitwise_count():
    text = "The quick brown fox jumps over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) & (1 << 64) - 1 == expected
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(b" \n", 4) == 0


def test_golay_keys_meet_for_all_close_fingerprints():
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    flips = np.zeros(3000, np.uint64)
    for _ in range(4):
        flips |= np.uint64(1) << random.integers(0, 64, 3000).astype(np.uint64)
    keys = [defaultdict(set), defaultdict(set)]
    for found, side in zip(keys, (values, values ^ flips)):
        for row, key in zip(*simhash.golay_keys(side.view(np.int64))):
            found[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(3000))


def test_simhash_groups_match_all_pairs(spark, data_root, odd_docs):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for frame in (documents, odd_docs.where("doc_id is not null")):
        rows = simhash.simhash_groups(frame).collect()
        assert len(rows) == frame.count()
        marks = {row.doc_id: row.fingerprint for row in rows}
        links = [(a, b) for a in marks for b in marks if a < b]
        links = [(a, b) for a, b in links if ((marks[a] ^ marks[b]) & (1 << 64) - 1).bit_count() <= 4]
        assert {row.doc_id: row.component_id for row in rows} == groups(marks, links)
    assert simhash.simhash_groups(odd_docs).count() == odd_docs.count()
    assert simhash.simhash_groups(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 16])
def test_near_vectors_match_all_pairs(spark, data_root, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    nan, zero = float("nan"), [0.0] * 64
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = [tuple(row) for row in table.select("vec_id", "embedding", "label").collect()]
    rows += [(10_000 + i, v, label) for i, (v, label) in enumerate([
        (rows[0][1], rows[0][2]), (rows[0][1], rows[0][2]), ([2 * x for x in rows[0][1]], rows[0][2]), (rows[0][1], None),
        (None, 1), (zero, 1), (zero, 1), ([nan] * 64, 1), ([nan] * 64, 1), ([None] * 64, 1), ([], 1), ([1.0, 0.0], 1), ([1.0, 0.1], 1)])]
    got = {row.vec_id: (row.n_links, row.component_id)
           for row in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    links, counts = [], defaultdict(int)
    units = {}
    for i, v, label in rows:
        norm = math.sqrt(sum(x * x for x in v)) if v and None not in v else 0
        units[i] = np.array(v, float) / norm if norm > 0 and math.isfinite(norm) else None
    for n, (i, _, label) in enumerate(rows):
        for j, _, other in rows[:n]:
            if label is not None and label == other and units[i] is not None and units[j] is not None \
                    and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.93:
                links.append((i, j))
                counts[i] += 1
                counts[j] += 1
    root = groups([row[0] for row in rows], links)
    assert got == {i: (counts[i], root[i]) for i, _, _ in rows}


def without_repeats(rows, similarity=0.8):
    """Line removal by comparing every line with all before it."""
    seen, out = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = frozenset(re.split("[ \t\x0b\x0c\r]", line)) - {""}
            if not line.strip(" \t\x0b\x0c\r"):
                kept.append(line)
                continue
            if not any(len(words & other) >= similarity * len(words | other) - 1e-9 for other in seen):
                kept.append(line)
            seen.append(words)
        out[doc] = "\n".join(kept)
    return out


def test_line_removal_matches_all_pairs(spark, data_root, odd_docs):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for frame in (documents, odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        frame = frame.where("text is not null")
        got = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(frame).collect()}
        assert got == without_repeats([(row.doc_id, row.text) for row in frame.collect()])
    rows = line_dedup.remove_repeated_lines(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.n_removed <= row.n_lines for row in rows)
    assert line_dedup.remove_repeated_lines(odd_docs.limit(0)).count() == 0


def test_line_removal_with_null_and_repeated_ids(spark):
    """Texts made up for the test: similar lines of different length at one number, and real repeats."""
    near = " ".join(f"near{i}" for i in range(10))
    texts = [(7, f"{near}\nonly here"), (7, f"{near} more\nanother line"), (None, "first of all\nunique words"), (3, "another line"),
             (None, "quite different\nunique words\nfirst of all"), (7, f"{near}\nonly here"), (None, None), (3, "a last one\nonly here")]
    frame = spark.createDataFrame([(doc, number, text) for number, (doc, text) in enumerate(texts)], "doc_id long, number int, text string")
    got = {row.number: row.text for row in line_dedup.remove_repeated_lines(frame).collect()}
    assert got.pop(6) is None
    expected = without_repeats([((doc is not None, doc or 0, number), text) for number, (doc, text) in enumerate(texts) if text])
    assert got == {number: text for (_, _, number), text in expected.items()}


def test_line_removal_with_tabs_and_carriage_returns(spark):
    """Texts made up for the test: copies with other line ends, and near copies of a table's line."""
    cells = [f"cell{i}" for i in range(12)]
    rows = [(1, "three short words\r\nanother line\r"), (2, "three short words\nanother line"),
            (3, "\t".join(cells)), (4, "\t".join(cells[:-1] + ["new"])), (5, "\x0b".join(cells) + "\x0cmore\r\n\t\r")]
    got = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == without_repeats(rows)
    assert [got[2], got[4], got[5]] == ["", "", "\t\r"]


def test_line_removal_in_a_large_group_of_near_copies(spark, monkeypatch):
    """Lines made up for the test: many share their rare words, and not all are similar to the first."""
    monkeypatch.setattr(line_dedup, "HOT_LINES", 3)
    base = [f"word{i}" for i in range(20)]
    rows = [(i, " ".join(base[:i % 7] + [f"new{i}"] * (i % 5 > 0) + base[i % 7 + i % 4:])) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(frame).collect()}
    assert got == without_repeats(rows)


def test_line_removal_counts_the_words_of_all_rows(spark, monkeypatch):
    """Lines made up for the test: every row adds a word of its own to the frequencies, and twelve lines share ten words."""
    shared = " ".join(f"shared{i}" for i in range(10))
    docs = spark.createDataFrame([(i, f"{shared}\n" + f"own{i} " * 16) for i in range(12)], "doc_id long, text string")
    rows = line_dedup._numbered(docs, "doc_id", "text", ["doc_id"])
    steps = rows.select(line_dedup._rarity(rows).alias("steps")).first().steps
    slots = {row.slot for row in spark.range(12).selectExpr(f"xxhash64(concat('own', id)) & {line_dedup.SLOTS - 1} as slot").collect()}
    assert all(steps[slot] >> line_dedup.STEP_BITS >= 16 for slot in slots)

    monkeypatch.setattr(line_dedup, "HOT_LINES", 11)
    near = spark.createDataFrame([(i, f"{shared} new{i}") for i in range(12)], "doc_id long, text string")
    rows = line_dedup._numbered(near, "doc_id", "text", ["doc_id"])
    lines = line_dedup._stage(line_dedup.distinct_lines(rows, 0.8).selectExpr("*", "place.doc as number"), "lines")
    pairs = {tuple(row) for row in line_dedup._near_first(lines, 0.8).collect()}
    assert pairs == {(0, i) for i in range(1, 12)}


def shares(sizes, weights):
    """Targets by handing out the excess of full sources again and again."""
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [3.0 * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if targets[i] > 3 * s}
        if not over:
            return targets
        full |= over


def test_mix_meets_targets(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = queries.mix_sources(spark, folder).collect()
    assert sorted(rows) == sorted(queries.mix_sources(spark, folder).collect())
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    expected = shares([sum(r.size for r in by_source[n]) for n in names], [1 + i % 3 for i in range(len(names))])
    for name, target in zip(names, expected):
        own = by_source[name]
        assert all(math.isclose(row.target, target) and row.taken <= 3 * row.size for row in own)
        assert abs(sum(row.taken for row in own) - target) <= max(row.size for row in own)


def test_mix_of_odd_rows(spark, odd_docs):
    mixed = mixing.mix_sources(odd_docs, weights=[1, 50])
    assert mixed.count() == odd_docs.count() and mixed.where("copies is null or copies > 3").count() == 0
    assert mixing.mix_sources(odd_docs.limit(0), weights=[1]).count() == 0


def test_mix_and_pipeline_take_names_with_dots(spark, data_root):
    docs = spark.createDataFrame([(i, f"line {i}\nfine words here", "a", i) for i in range(9)],
                                 "doc_id long, text string, source string, `n.lines` long")
    assert mixing.mix_sources(docs, weights=[1]).where("`n.lines` = doc_id").count() == 9
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, f"{data_root}/sf0.001").columns == docs.columns


def test_good_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "fine words here")
                                    .otherwise("### *** $$$").alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    mixed = mixing.mix_sources(docs, weights=[1, 3])
    taken = {row.good: row.n for row in mixed.where("source = '0'").groupBy((F.col("doc_id") < 2000).alias("good"))
             .agg(F.sum("copies").alias("n")).collect()}
    assert taken[True] > 2 * taken[False]


def test_pipeline_stages_on_odd_rows(spark, data_root, odd_docs, scratch):
    documents = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        for frame in (documents.limit(0), documents):
            path = f"{scratch}/{number}-{frame is documents}"
            stage(spark, frame, f"{data_root}/sf0.001").write.parquet(path)
        result = spark.read.parquet(path)
        assert number == 4 or result.columns == documents.columns, name
        documents = result
    assert documents.count() > 0


def test_near_duplicates_when_files_are_split_anew(spark, scratch):
    """Texts made up for the test; the result is read with other file splits than the groups were."""
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(30))) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        texts = [row.text for row in kept.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(texts) == sorted({text for _, text in rows})


def test_pipeline_keeps_one_of_each_group(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.where(F.size("ids") != F.col("n_tokens")).count() == 0
    texts = result.select("doc_id", "text").distinct()
    assert texts.count() == texts.select("doc_id").distinct().count() == texts.select("text").distinct().count()
