"""Rule-based quality filter: a table of thresholds compiled into one projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: the blank and the controls tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to a in is that it was for der die und von zu das den mit ist nicht "
              "de la le et les des un une que est pour el en y los se las del con por").split()


class Rule(NamedTuple):
    """A text fails when the measure is below ``least`` or above ``most``; a measure that is null says nothing."""

    measure: str
    least: float | None = None
    most: float | None = None


#: The usual rules. Limits are loose: lists, tables of contents and short notices pass.
RULES = (
    Rule("n_words", least=50, most=1_000_000),
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbol_ratio", most=0.3),
    Rule("stop_word_ratio", least=0.01),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("repeated_word_ratio", most=0.5),
)

#: Words in the windows whose repeats are counted.
WINDOW = 3

ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def measured(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    """Count words, characters, symbols, lines and repeats of every whole text with built-in functions.

    For the repeats, windows of words are hashed and sorted with their positions, so that
    equal ones become neighbours; each repeated window then adds the words that the next
    one does not cover. Each step is a projection of its own, because a column that an
    array function reads for each element must be computed before.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    steps = docs.select(
        *keep,
        F.filter(F.split(whole, f"[{BLANKS}]+"), lambda word: word != "").alias("words"),
        F.length(F.translate(whole, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.octet_length(whole) - F.length(whole)).cast("long").alias("extra_bytes"),
        lines.alias("lines"))

    windows = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                          lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("h"),
                                             i.alias("i")))
    steps = steps.select(
        *keep, F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "extra_bytes",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.when(F.size("words") > WINDOW, F.sort_array(windows)).alias("windows"))

    def equal(i: Column, j: Column) -> Column:
        return F.coalesce(F.get("windows", i)["h"] == F.get("windows", j)["h"], F.lit(False))

    repeated = F.filter("windows", lambda window, i: equal(i, i - 1) | equal(i, i + 1))
    steps = steps.withColumn("starts", F.sort_array(F.transform(repeated, lambda window: window["i"]))).drop("windows")
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                          lambda a: a["n"])
    return steps.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def ratios() -> dict[str, Column]:
    """The measures that rules can name, over the counts of ``measured``.

    The stop words are in Latin letters, so their share is null for a text that is mostly in
    another script: one whose characters take half a byte or more each beyond the first.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"n_words": F.col("n_words"), "mean_word_chars": F.col("word_chars") / words,
            "symbol_ratio": F.col("n_symbols") / words, "stop_word_ratio": F.when(2 * F.col("extra_bytes") <= F.col("word_chars"), F.col("n_stop_words") / words),
            "duplicate_line_ratio": F.col("n_dup_lines") / lines, "repeated_word_ratio": F.col("n_repeat_words") / words}


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition that holds when a text breaks none of the rules."""
    measures = ratios()
    limits = [measures[rule.measure] >= rule.least for rule in rules if rule.least is not None]
    limits += [measures[rule.measure] <= rule.most for rule in rules if rule.most is not None]
    return reduce(Column.__and__, [F.coalesce(limit, F.lit(True)) for limit in limits], F.lit(True))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns, the counts of every whole text and ``kept``, the verdict of the rules.

    A null or empty text has no words. Repeated rows get equal results; an empty table
    gives an empty one. Only built-in functions run, row by row and without a shuffle.
    """
    return measured(docs, keep, text).select(*keep, *ADDED, passes(rules).alias("kept"))
