"""Licence notices in texts, by ordered signature rules."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from retailstar.llm.license_rules import PHRASES, SIGNATURES
from retailstar.llm.texts import map_texts

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: A detection of a phrase alone, of a licence's name, and of a notice of eight words or more.
PHRASE_SCORE, NAME_SCORE, NOTICE_SCORE, NOTICE_WORDS = 0.6, 0.8, 1.0, 8

SPAN = StructType().add("label", StringType()).add("first_word", LongType()).add("last_word", LongType())


class Detection(NamedTuple):
    """A label and the characters it was found at, in the plain text."""

    start: int
    end: int
    label: str


class LicenseScanner:
    """Finds licence notices in the plain form of a text: words with one blank between and around them."""

    def __init__(self, signatures: str = SIGNATURES, phrases: dict[str, str] = PHRASES):
        self.by_keyword: dict[bytes, list[tuple[int, str, re.Pattern]]] = {}
        for priority, line in enumerate(signatures.strip().splitlines()):
            label, keyword, pattern = line.split(" | ", 2)
            self.by_keyword.setdefault(keyword.encode(), []).append(
                (priority, label, re.compile(b"(?<= )(?:%s)(?= )" % pattern.encode())))
        self.phrases = [(b" %s " % phrase.encode(), label) for phrase, label in phrases.items()]

    def places(self, plain: bytes) -> list[Detection]:
        """Every place of every phrase, also where places overlap."""
        found = []
        for phrase, label in self.phrases:
            at = plain.find(phrase)
            while at >= 0:
                found.append(Detection(at + 1, at + len(phrase) - 1, label))
                at = plain.find(phrase, at + 1)
        return found

    def detections(self, plain: bytes) -> list[Detection]:
        """Detections of the rules; one that lies inside another of higher priority is left out."""
        hits = []
        for keyword, rules in self.by_keyword.items():
            if keyword in plain:
                hits += [(match.start(), match.end(), priority, label) for priority, label, pattern in rules
                         for match in pattern.finditer(plain)]
        kept: list[Detection] = []
        open_now: list[tuple[int, int]] = []
        for start, end, priority, label in sorted(hits, key=lambda hit: (hit[0], -hit[1], hit[2])):
            open_now = [(until, rank) for until, rank in open_now if until > start]
            if not any(until >= end and rank < priority for until, rank in open_now):
                kept.append(Detection(start, end, label))
            open_now.append((end, priority))
        return kept


def word_positions(plain: bytes, characters: list[int]) -> dict[int, int]:
    """The number of the word that begins at each character of the plain text."""
    found, words, before = {}, -1, 0
    for at in sorted(set(characters)):
        words += plain.count(b" ", before, at)
        found[at], before = words, at
    return found


def scan_licenses(docs: DataFrame, *, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and what licence notices every whole text holds.

    ``n_words`` counts its words; ``n_base``, ``first_word`` and ``last_word`` the places of
    the fixed phrases and the positions of the first and last, ``base_labels`` their labels
    and ``labels`` those of the rules too, sorted and comma-joined. ``spans`` lists the
    rules' detections with their words. ``score`` is 0 without any, 0.6 for a phrase, 0.8
    for a licence's name and 1 for a longer notice. A null or empty text has no words.
    """
    def make():
        scanner = LicenseScanner()

        def scan(texts):
            rows = []
            for t in texts:
                words = (t or b"").translate(PLAIN).split(b" ")
                words = [word for word in words if word]
                plain = b" " + b" ".join(words) + b" "
                places, found = scanner.places(plain), scanner.detections(plain)
                word = word_positions(plain, [d.start for d in places + found] + [d.end + 1 for d in found])
                starts = [word[place.start] for place in places]
                spans = [(d.label, word[d.start], word[d.end + 1] - 1) for d in found]
                base = {place.label for place in places}
                score = max([0.0, *[PHRASE_SCORE for _ in places[:1]],
                             *[NOTICE_SCORE if last - first >= NOTICE_WORDS - 1 else NAME_SCORE for _, first, last in spans]])
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | {d.label for d in found})), score,
                             [dict(zip(SPAN.names, span)) for span in spans]))
            return list(zip(*rows)) if rows else [[]] * 8

        return scan

    fields = {"n_words": LongType(), "n_base": LongType(), "first_word": LongType(), "last_word": LongType(),
              "base_labels": StringType(), "labels": StringType(), "score": DoubleType(), "spans": ArrayType(SPAN)}
    return map_texts(docs, keep, text, fields, make)
