"""Operators on single texts, against the libraries or plain Python."""

from __future__ import annotations

import itertools
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken

from retailstar.llm import byte_bpe, language_crf, licenses, quality_classifier, quality_rules, queries, token_counts

RANKS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (queries.BYTE_RANKS, queries.PIECE_MODEL))
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def texts_of(*frames):
    return [(row.doc_id, row.text) for frame in frames for row in frame.select("doc_id", "text").collect()]


def test_byte_bpe_matches_library_and_decodes_to_the_text(spark, documents, odd_docs):
    library = byte_bpe.ByteBpe(open(RANKS, "rb").read()).split
    for frame in (documents, odd_docs):
        rows = byte_bpe.decode_ids(byte_bpe.encode_texts(frame, RANKS, keep=["doc_id", "text"]), RANKS).collect()
        assert len(rows) == frame.count()
        for row in rows:
            assert bytes(row.decoded) == (row.text or "").encode()
            assert row.ids == library.encode_ordinary(row.text or "")


def test_byte_bpe_encodes_a_million_blanks():
    bpe = byte_bpe.ByteBpe(open(RANKS, "rb").read())
    text = "a" + " " * 1_000_000 + "b\n" + "\n" * 5000
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_byte_digests(spark, data_root, documents):
    library: tiktoken.Encoding = byte_bpe.ByteBpe(open(RANKS, "rb").read()).split
    expected = {}
    for doc, text in texts_of(documents):
        ids = library.encode_ordinary(text or "")
        expected[doc] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest())
    got = {row[0]: tuple(row[1:]) for row in queries.encode_bytes(spark, f"{data_root}/sf0.001").collect()}
    assert got == expected


def test_token_counts_match_library(documents, odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for frame in (documents, odd_docs):
        for row in token_counts.count_tokens(frame, PIECES, keep=["text"], prefixes=True).collect():
            text = row.text or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
            for end, tokens in list(zip(row.ends, row.tokens))[:20]:
                assert tokens == len(library.encode(text[:end]))


@pytest.mark.parametrize("text", ["a  b", " lead", "trail  ", "▁x ▁", "漢字 kanji", "<s> </s>", "line\nbreak", "naïve café"])
def test_token_count_of_every_prefix(text):
    counter = token_counts.PrefixCounter(open(PIECES, "rb").read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert counter.prefix_table(text) == [len(library.encode(text[:n])) for n in range(len(text) + 1)]


def test_cut_to_budget(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in token_counts.cut_to_budget(odd_docs, PIECES, 5, keep=["doc_id"]).collect():
        assert row.text is None or len(library.encode(row.text)) <= 5


def test_prefix_counts_inside_long_words():
    """Texts made up for the test: long words without blanks, rare characters and runs of blanks."""
    counter = token_counts.PrefixCounter(open(PIECES, "rb").read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(list(letters), 150)) for letters in ("ab", "etaoinshr", "aA1+/=", "的一是不了人我在", "é😀漢x\n", "the  ", " ")]
    for text in [*texts, "function(){return" * 8, "internationalization" * 6, "x" * 90]:
        table = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert counter.prefix_table(text) == table
        for budget in (0, 1, 2, 7, 30, 1000):
            assert counter.fitting(text, budget) == max(n for n, count in enumerate(table) if count <= budget)


def test_cut_and_counts_of_a_text_without_blanks(spark):
    """A sentence made up for the test, longer than its budget."""
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    text = "今天天气很好我们去公园散步" * 5
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    cut = token_counts.cut_to_budget(docs, PIECES, 20, keep=[]).first().text
    assert cut and text.startswith(cut) and len(library.encode(cut)) <= 20
    counts = [row.char_tokens for row in token_counts.count_tokens(docs, PIECES, keep=[], prefixes=True).collect()]
    assert counts == [[len(library.encode(text[:n])) for n in range(1, len(text) + 1)], []]


def test_window_is_cut_by_the_counts_of_all_prefixes(spark, scratch, monkeypatch):
    """Texts made up for the test: one fits into the window, one ends it inside a long word."""
    monkeypatch.setattr(queries, "WINDOW_TOKENS", 12)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = ["a few words", "one two  three " + "internationalization" * 4 + " and more", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {row.doc_id: (row.n_tokens, row.over_limit, row.window_chars) for row in queries.count_tokens(spark, scratch).collect()}
    for doc, text in enumerate(text or "" for text in texts):
        counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert got[doc] == (counts[-1], counts[-1] > 12, max(n for n, count in enumerate(counts) if count <= 12))


def rule_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_match_plain_counts(documents, odd_docs):
    for frame in (documents, odd_docs):
        for row in quality_rules.apply_rules(frame, keep=["text"]).collect():
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == rule_counts(row.text)
            assert row.kept in (True, False)


def test_license_phrases_match_plain_search(documents, odd_docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {tuple(k.split()): v for k, v in licenses.PHRASES.items()}
    for frame in (documents, odd_docs):
        for row in licenses.scan_licenses(frame, keep=["text"]).collect():
            text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row.text or "")
            words = word.findall(text)
            places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items()
                      if tuple(words[i:i + len(phrase)]) == phrase]
            assert (row.n_words, row.n_base) == (len(words), len(places))
            assert row.first_word == min((i for i, _ in places), default=None)
            assert row.last_word == max((i for i, _ in places), default=None)
            assert row.base_labels == ",".join(sorted({label for _, label in places}))
            assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_license_names_win_over_what_they_contain():
    scanner = licenses.LicenseScanner()
    found = scanner.detections(b" licensed under cc by nc sa 4 0 and the gnu general public license version 3 ")
    assert [d.label for d in found] == ["cc-by-nc-sa-4.0", "gpl-3.0"]


def variants(parsed):
    """Texts that a parsed pattern matches: every alternative, and repeated parts at their least and, if optional, once."""
    found = [""]
    for kind, value in parsed:
        if str(kind) == "LITERAL":
            parts = [chr(value)]
        elif str(kind) == "ANY":
            parts = ["."]
        elif str(kind) == "IN":
            parts = [chr(item if str(name) == "LITERAL" else item[0]) for name, item in value]
        elif str(kind) == "BRANCH":
            parts = [text for branch in value[1] for text in variants(branch)]
        elif str(kind) == "SUBPATTERN":
            parts = variants(value[-1])
        else:
            assert str(kind) == "MAX_REPEAT"
            parts = [text * n for n in {value[0], max(value[0], 1)} for text in variants(value[2])]
        found = [text + part for text in found for part in parts]
    return found


def test_every_license_pattern_holds_its_keyword():
    for line in licenses.SIGNATURES.strip().splitlines():
        _, keyword, pattern = line.split(" | ", 2)
        assert [text for text in variants(re._parser.parse(pattern)) if keyword not in text] == [], line


@pytest.mark.parametrize("name, label", [("bsd zero clause license", "0bsd"), ("ms pl", "ms-pl"), ("ms rl", "ms-rl"), ("open rail", "openrail-m"),
                                         ("png reference library license", "libpng-2.0"), ("gnu general public license", "gpl")])
def test_license_found_by_its_name_alone(name, label):
    assert [d.label for d in licenses.LicenseScanner().detections(f" {name} ".encode())] == [label]


def test_languages_of_unseen_documents(spark, data_root):
    truth = {row.doc_id: row.lang for row in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = [row for row in queries.detect_languages(spark, f"{data_root}/sf0.01").collect() if row.held_out and truth[row.doc_id]]
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in rows]) > 0.97


def test_rare_languages_are_learned(spark):
    """Texts made up for the test: one language has nearly all rows, many of them with one id."""
    rows = [(i % 500, f"the cat and dog number {i}", "en") for i in range(1000)] + [(1, "der hund und die katze", "de"), (None, "le chat et le chien", "fr")]
    model = language_crf.fit_on_rows(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_rows=20)
    assert sorted(model.languages) == ["de", "en", "fr"]


def test_language_switches_within_a_text_and_odd_texts(odd_docs, spark):
    model = language_crf.fit(["the cat and the dog went to the house with them"] * 9 + ["der hund und die katze gingen zu dem haus"] * 9,
                             ["en"] * 9 + ["de"] * 9)
    mixed = spark.createDataFrame([("the dog and the house der hund und die katze",)], "text string")
    row = language_crf.detect_languages(mixed, model, keep=["text"], words=True).first()
    assert row.word_langs == ["en"] * 5 + ["de"] * 5
    for row in language_crf.detect_languages(odd_docs, model, keep=["text"]).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_quality_of_unseen_documents(spark, data_root):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    rows = [row for row in queries.score_quality(spark, f"{data_root}/sf0.01").collect() if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) > 0.93


def test_quality_of_odd_texts(odd_docs, spark):
    labels = spark.createDataFrame([(6, 1), (5, 1), (10, 0)], "doc_id long, quality int")
    model = quality_classifier.fit_on_rows(odd_docs, labels)
    scores = [row.score for row in quality_classifier.score_quality(odd_docs, model, keep=["doc_id"]).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score <= 1 for score in scores)
    assert quality_classifier.fit_on_rows(odd_docs, labels.limit(0)) is None


def test_quality_sample_is_bounded_with_repeated_ids(spark, monkeypatch):
    """Texts made up for the test: most rows have one id."""
    docs = spark.createDataFrame([(max(0, i - 90), f"some text number {i}") for i in range(100)], "doc_id long, text string")
    monkeypatch.setattr(quality_classifier, "fit", lambda good, unlabelled, prior: (len(good), len(unlabelled)))
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert quality_classifier.fit_on_rows(docs, labels, max_rows=10) == (1, 10)


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    assert byte_bpe.encode_texts(none, RANKS, keep=["doc_id"]).count() == 0
    assert token_counts.count_tokens(none, PIECES, keep=["doc_id"]).count() == 0
    assert quality_rules.apply_rules(none, keep=["doc_id"]).count() == 0
    assert licenses.scan_licenses(none, keep=["doc_id"]).count() == 0
    assert language_crf.detect_languages(none, language_crf.fit_on_rows(none), keep=["doc_id"]).count() == 0
    assert quality_classifier.score_quality(none, None, keep=["doc_id"]).count() == 0


def test_tasks_of_one_process_share_the_words_they_met(spark):
    first, second = (token_counts._counter(spark, PIECES)() for _ in range(2))
    first.prefix_table("shared words")
    assert second.known.keys() >= {" shared", " words"}


def test_token_counts_of_texts_that_end_in_a_blank():
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counter = token_counts.PrefixCounter(open(PIECES, "rb").read())
    random = np.random.default_rng(4)
    parts = ["In", "2019", "we", "7", "漢字", "shops.", "", "\n", "é"]
    texts = ["In 2019 we sold 33 units to 7 shops. ", "漢字 ", " ", "7 "] + [
        "".join(part + " " * random.integers(1, 3) for part in random.choice(parts, random.integers(1, 7))) for _ in range(2000)]
    assert [sum(counter.unit_counts(counter.units(text))) for text in texts] == [len(library.encode(text)) for text in texts]


def test_every_letter_is_a_feature():
    words = ["a" * 30 + "b" + "a" * 30, "a" * 30 + "c" + "a" * 30, "ab"]
    hashes, starts = language_crf.feature_table(words)
    features = [sorted(part.tolist()) for part in np.split(hashes, starts[1:])]
    assert features[0] != features[1] and [len(part) for part in features] == [1 + 62 + 61] * 2 + [1 + 3 + 2]


def test_forward_backward_matches_all_label_paths():
    random = np.random.default_rng(6)
    scores, transitions, lengths = random.normal(size=(9, 3)), random.normal(size=(3, 3)), np.array([4, 1, 4])
    expected, pairs = np.zeros_like(scores), np.zeros((3, 3))
    for start, length in zip((0, 4, 5), lengths):
        paths = list(itertools.product(range(3), repeat=int(length)))
        weights = np.array([np.exp(sum(scores[start + i, label] for i, label in enumerate(path))
                                   + sum(transitions[a, b] for a, b in zip(path, path[1:]))) for path in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for i, label in enumerate(path):
                expected[start + i, label] += weight
            for a, b in zip(path, path[1:]):
                pairs[a, b] += weight
    counted = np.zeros((3, 3))
    assert np.allclose(language_crf.marginals(scores, lengths, transitions, counted), expected) and np.allclose(counted, pairs)


def test_quality_risk_slopes_match_differences():
    random = np.random.default_rng(3)
    good, other = random.normal(1, 1, 6), random.normal(0, 1, 9)
    for risk in (quality_classifier.contrast_risk, lambda a, b: quality_classifier.unbiased_risk(a, b, 0.4)):
        _, *slopes = risk(good, other)
        for which, slope in enumerate(slopes):
            for at in range(len(slope)):
                ends = []
                for step in (1e-5, -1e-5):
                    logits = [good.copy(), other.copy()]
                    logits[which][at] += step
                    ends.append(risk(*logits)[0])
                assert abs((ends[0] - ends[1]) / 2e-5 - slope[at]) < 1e-6


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_share_of_good_rows_is_estimated_without_bad_ones(share):
    random = np.random.default_rng(5)

    def rows(n, centre):
        return np.column_stack((random.normal(centre, 1, (n, 3)), np.full((n, quality_classifier.PIECE_SLOTS), 1 / 256)))

    unlabelled = random.permutation(np.concatenate((rows(int(6000 * share), 2), rows(int(6000 * (1 - share)), -2))))
    assert abs(quality_classifier.class_prior(rows(3000, 2), unlabelled) - share) < 0.06


def test_bad_texts_are_rejected_with_good_labels_alone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = queries.quality_model(docs, labels.where("quality = 1"))
    quality = {row.doc_id: row.quality for row in labels.collect()}
    scores = quality_classifier.score_quality(docs, model, keep=["doc_id"]).collect()
    for mark in (0, 1):
        assert np.mean([(row.score >= queries.GOOD_SCORE) == mark for row in scores if quality.get(row.doc_id) == mark]) > 0.9


def test_stop_words_are_asked_only_of_texts_in_latin_letters(spark):
    """Texts made up for the test: 60 different words in Cyrillic letters, in Latin letters without stop words, and of digits."""
    def words(first):
        return " ".join("".join(chr(ord(first) + (i * k) % 20) for k in (1, 3, 7, 11)) + chr(ord(first) + 20 + i % 3) for i in range(1, 61))

    docs = spark.createDataFrame([("cyrillic", words("а")), ("latin", words("a")), ("digits", " ".join(map(str, range(1000, 1060))))], "name string, text string")
    assert {row.name: row.kept for row in quality_rules.apply_rules(docs, keep=["name"]).collect()} == {"cyrillic": True, "latin": False, "digits": False}
