"""Remove lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join over the words of lines, with built-in functions only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast
from retailstar.session import new_work_dir

#: Slots in which word frequencies are summed. The order of words by rarity uses the
#: frequency of their slot, so the table of frequencies has the same size for any corpus.
SLOTS = 1 << 16

#: Bits of a word's code below its step of frequency.
STEP_BITS = 54

#: Words at the end of a prefix by which large groups of near copies are found. Words that
#: only one copy has are rare and come first, so the copies share the last ones.
GROUP_WORDS = 6

#: Lines with one rare word in common, from which they are first compared with the earliest of them alone.
HOT_LINES = 128

#: Characters that separate words and do not make a line visible.
BLANKS = " \t\x0b\x0c\r"


def _spaced(text: str) -> Column:
    """The text with a space for every other blank."""
    return reduce(lambda column, blank: F.replace(column, F.lit(blank), F.lit(" ")), BLANKS[1:], F.col(text))


def _stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, so that no later step redoes it."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Broadcast a staged table of places or words when it was measured small; a larger one is joined by a shuffle."""
    flat = rows.select("place.*") if "place" in rows.columns else rows
    return F.broadcast(rows) if fits_broadcast(flat) else rows


def _numbered(docs: DataFrame, doc: str, text: str, others: list[str]) -> DataFrame:
    """The stored rows: id as ``doc``, a unique ``row`` number, ``text``, and the columns ``others`` in ``rest``.

    The numbers tell rows with one id apart. They are stored because another scan could
    number the rows differently.
    """
    return _stage(docs.select(F.col(doc).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"),
                              F.struct(*[docs[f"`{name}`"] for name in others]).alias("rest")), "numbered-rows")


def _lines(rows: DataFrame) -> DataFrame:
    """Every line with a visible character: its place (id, row, number from 0) and text, with spaces as its only blanks."""
    lines = rows.select("doc", "row", F.posexplode(F.split(_spaced("text"), "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").select(F.struct("doc", "row", "line_no").alias("place"), "line")


def _rarity(rows: DataFrame) -> Column:
    """A constant array that has, for each slot, a step number that grows with its words' frequency, in the top bits."""
    words = rows.select(F.explode(F.split(F.replace(_spaced("text"), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(SLOTS - 1).alias("slot")).count()
    steps = dict(counts.select("slot", F.shiftleft(F.floor(4 * F.log2("count")), STEP_BITS)).collect())
    return F.split(F.lit(",".join(str(steps.get(slot, 0)) for slot in range(SLOTS))), ",").cast("array<bigint>")


def _ceil(value: Column) -> Column:
    return F.ceil(value - 1e-9).cast("int")


def distinct_lines(rows: DataFrame, similarity: float) -> DataFrame:
    """One row per set of words that makes up a line: its first place, size, prefix and bitmap.

    ``prefix`` has the rarest words, enough of them that two similar lines share one;
    ``bits`` and ``more`` are a 128-bit map that every word flips one bit of.
    """
    rarity = _rarity(rows)

    def code(word: Column) -> Column:
        """The word's hash below its step of frequency, so that rare words come first.

        It is declared never null, since Spark sorts such numbers much faster.
        """
        step = F.get(rarity, word.bitwiseAND(SLOTS - 1).cast("int"))
        return F.coalesce(step.bitwiseOR(F.shiftrightunsigned(word, 10)), F.lit(0).cast("long"))

    hashes = F.array_remove(F.array_distinct(F.transform(F.split("line", " "), lambda word: F.xxhash64(word))), F.xxhash64(F.lit("")))
    ordered = _lines(rows).select("place", F.sort_array(F.transform(hashes, code)).alias("words"))

    def bitmap(half: int) -> Column:
        """A 64-bit map of the words whose hash has the given seventh bit; the others shift a 0."""
        def flip(bits: Column, word: Column) -> Column:
            mark = F.shiftright(word, 6).bitwiseXOR(F.lit(1 - half)).bitwiseAND(F.lit(1).cast("long"))
            return bits.bitwiseXOR(F.call_function("shiftleft", mark, word.bitwiseAND(63).cast("int")))
        return F.aggregate("words", F.lit(0).cast("long"), flip)

    size = F.size("words")
    placed = ordered.select(
        "place", F.xxhash64("words").alias("key"), size.alias("size"),
        F.slice("words", 1, size - _ceil(similarity * size) + 1).alias("prefix"),
        bitmap(0).alias("bits"), bitmap(1).alias("more"))
    return placed.groupBy("key", "size", "bits", "more").agg(F.min("place").alias("place"), F.first("prefix").alias("prefix"))


def _band(similarity: float) -> Column:
    """Step of a line's size; steps are a little wider than the sizes of similar lines can differ."""
    return F.floor(F.log("size") / F.log(F.lit((1 + 1e-6) / similarity))).cast("int")


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Whether the sizes and bitmaps of two lines allow the similarity."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    total = sizes[0] + sizes[1]
    differing = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("bits", "more"))
    return ((F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-9)
            & (differing <= total - 2 * _ceil(similarity / (1 + similarity) * total)))


def _verified(pairs: DataFrame, lines: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The later places of those pairs ``(a, b)`` of line numbers whose lines are similar, written to shared storage."""
    pairs = _stage(pairs.distinct(), "line-pairs")
    numbers = _stage(pairs.select(F.col("a").alias("number")).union(pairs.select("b")).distinct(), "paired-lines")
    places = _stage(lines.join(_broadcast_if_few(numbers), "number", "left_semi").select("number", "place"), "paired-places")
    words = F.array_remove(F.array_distinct(F.transform(F.split("line", " "), lambda word: F.xxhash64(word))), F.xxhash64(F.lit("")))
    texts = rows.join(_broadcast_if_few(places.select("place.row").distinct()), "row", "left_semi")
    sets = _lines(texts).join(_broadcast_if_few(places), "place").select("number", F.struct("place", words.alias("words")).alias("line"))
    checked = (pairs.join(sets.select(F.col("number").alias("a"), F.col("line").alias("one")), "a")
               .join(sets.select(F.col("number").alias("b"), F.col("line").alias("other")), "b"))
    common = F.size(F.array_intersect("one.words", "other.words"))
    similar = checked.where(common / (F.size("one.words") + F.size("other.words") - common) >= similarity)
    return _stage(similar.select(F.greatest("one.place", "other.place").alias("place")).distinct(), "similar-lines")


def _near_first(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a line and the earliest line of its size with one of its last prefix words, where very many lines share it.

    In a large group of near copies most lines are similar to the first one. That is
    enough to remove them, without listing all pairs of the group.
    """
    last = F.slice("prefix", F.greatest(F.size("prefix") - GROUP_WORDS + 1, F.lit(1)), GROUP_WORDS)
    postings = lines.select("number", "place", "size", "bits", "more", _band(similarity).alias("band"), F.explode(last).alias("word"))
    # A word that so many lines hold is at least that frequent, which its code tells before anything is counted.
    frequent = postings.where(F.shiftrightunsigned("word", STEP_BITS) >= int(4 * math.log2(HOT_LINES + 1) - 1e-9))
    hot = _stage(frequent.groupBy("word", "band").count().where(F.col("count") > HOT_LINES).select("word", "band"), "hot-words")
    shared = postings.join(_broadcast_if_few(hot), ["word", "band"], "left_semi")
    firsts = shared.groupBy("word", "band").agg(F.min(F.struct("place", "number", "size", "bits", "more")).alias("first")).select("word", "band", "first.*")
    return (shared.alias("l").join(firsts.alias("f"), ["word", "band"])
            .where((F.col("f.place") < F.col("l.place")) & _may_match("f", "l", similarity))
            .select(F.col("f.number").alias("a"), F.col("l.number").alias("b")))


def _near_any(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines that can be similar, without those whose later line is ``settled``.

    Lines are joined on the words of their prefixes. Joined pairs are dropped when their
    sizes, the positions of the shared word or the bitmaps rule the similarity out.
    """
    prefix = lines.select("number", F.col("place.doc").alias("doc"), "size", "settled", "bits", "more", F.posexplode("prefix").alias("at", "word"))
    # Both sides read all columns, packed into few bytes, so that they share one shuffle.
    mark = F.shiftleft(F.col("size").cast("long"), 32) + 2 * F.col("at").cast("long") + F.col("settled").cast("long")
    shuffled = prefix.select("word", "number", "doc", mark.alias("mark"), "bits", "more").repartition("word")
    postings = shuffled.select("word", "number", "doc", "bits", "more", F.shiftright("mark", 32).cast("int").alias("size"),
                               F.shiftright("mark", 1).bitwiseAND((1 << 31) - 1).cast("int").alias("at"), (F.col("mark") % 2).alias("settled"))
    # A row's number is never below 0. As it is known only when rows are read, both filters stay above the shared shuffle.
    row = F.monotonically_increasing_id()
    left, right = postings.where((F.col("settled") == 0) | (row < 0)).alias("l"), postings.where(row >= 0).alias("r")
    rest = [F.col(f"{side}.size") - F.col(f"{side}.at") for side in "lr"]
    needed = similarity / (1 + similarity) * (F.col("l.size") + F.col("r.size")) - 1e-9
    earlier = F.coalesce(F.col("r.doc") <= F.col("l.doc"), F.lit(True))  # null ids are told apart when pairs are verified
    pairs = left.join(right, (F.col("l.word") == F.col("r.word")) & earlier & (F.col("l.number") != F.col("r.number"))
                      & (F.least(*rest) >= needed) & _may_match("l", "r", similarity))
    return pairs.select(F.least("l.number", "r.number").alias("a"), F.greatest("l.number", "r.number").alias("b"))


def _similar_later(lines: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Places of the distinct lines that are similar to one with an earlier place."""
    settled = _verified(_near_first(lines, similarity), lines, rows, similarity)
    marked = (lines.join(_broadcast_if_few(settled.withColumn("found", F.lit(True))), "place", "left")
              .withColumn("settled", F.col("found").isNotNull()).drop("found"))
    return settled.union(_verified(_near_any(marked, similarity), lines, rows, similarity))


def remove_repeated_lines(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                          similarity: float = 0.8) -> DataFrame:
    """Remove from every text the lines that repeat an earlier line; add ``n_lines`` and ``n_removed``.

    Lines are sets of words separated by blanks, tabs and carriage returns included. A line goes when a line before it, in the
    order of ids, rows and line numbers, has a Jaccard similarity of at least ``similarity``;
    it does not matter whether that one stays itself. Lines without a visible character
    stay and match nothing. A text can end up empty; its row stays. ``n_lines`` counts the
    lines with a visible character and ``n_removed`` those taken out.

    Null texts stay null. Null ids come first. Rows with a null or repeated id are texts of
    their own, in the order in which they are read. An empty table gives an empty result.
    Columns of ``docs`` with one of the added names are replaced.
    """
    others = [name for name in docs.columns if name not in ("n_lines", "n_removed")]
    rows = _numbered(docs, id_column, text, [name for name in others if name != text])
    lines = _stage(distinct_lines(rows, similarity).withColumn("number", F.monotonically_increasing_id()), "distinct-lines")
    repeats = _similar_later(lines, rows, similarity)
    kept = _stage(lines.join(_broadcast_if_few(repeats), "place", "left_anti").groupBy("place.row")
                  .agg(F.collect_set("place.line_no").alias("kept_lines")), "kept-lines")

    size = kept.agg(F.sum(48 + 8 * F.size("kept_lines"))).first()[0] or 0
    split = (rows.join(F.broadcast(kept) if size <= DEFAULT_BROADCAST_LIMIT else kept, "row", "left")
             .select("rest", "kept_lines", F.split("text", "\n").alias("lines")))
    blank = F.filter(F.transform("lines", lambda line, i: F.when(F.trim(line, F.lit(BLANKS)) == "", i)), lambda i: i.isNotNull())
    counted = split.select("rest", "lines", blank.alias("blank"), F.coalesce("kept_lines", F.array().cast("array<int>")).alias("kept"))
    stay = F.sort_array(F.concat("blank", "kept"))
    return (counted.withColumn("stay", F.filter(stay, lambda i: i < F.size("lines")))
            .select(*[F.when(F.col("stay").isNotNull(), F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n")).alias(name)
                      if name == text else F.col("rest")[name].alias(name) for name in others],
                    F.coalesce(F.size("lines") - F.size("blank"), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).cast("long").alias("n_removed")))
