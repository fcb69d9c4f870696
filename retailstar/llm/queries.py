"""The operators with their usual settings, applied to the tables of a folder.

Every function takes the session and the folder and reads whole tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label). Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (byte_bpe, language_crf, licenses, line_dedup, mixing, periodic_runs, quality_classifier,
                            quality_rules, sharding, simhash, token_alignment, token_counts, vectors)
from retailstar.llm.texts import held_out

#: Source weights, given in turn to the sources in order of their names.
SOURCE_WEIGHTS = [1, 2, 3]

#: Least quality score of a text that counts as good.
GOOD_SCORE = 0.3

#: Tokens that fit into one training window.
WINDOW_TOKENS = 4096

#: One document in so many is held out, by a hash of its id: fold 0 for quality, fold 2 for languages.
QUALITY_FOLDS, LANGUAGE_FOLDS = 5, 4

BYTE_RANKS, BYTE_LEVEL, PIECE_MODEL = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Shards of the shuffled corpus.
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes, at most three times each."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents"), weights=SOURCE_WEIGHTS, max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label: links, group and the one vector of it that stays."""
    found = vectors.near_vectors(_read(spark, folder, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel | None:
    """The quality model, learned without the held-out fold."""
    return quality_classifier.fit_on_rows(docs.where(~held_out(F.col("doc_id"), QUALITY_FOLDS, 0)), labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = _read(spark, folder, "documents")
    model = quality_model(docs, _read(spark, folder, "labels"))
    return quality_classifier.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id"), QUALITY_FOLDS, 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many were removed."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, similarity=0.8)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(_read(spark, folder, "documents"), keep=["doc_id"])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds one training window, and how many of its characters fit into one.

    All come from the token counts of every prefix of the text.
    """
    counted = token_counts.count_tokens(_read(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), keep=["doc_id"], prefixes=True)
    over = F.col("n_tokens") > WINDOW_TOKENS
    fitting = F.array_max(F.transform("char_tokens", lambda tokens, i: F.when(tokens <= WINDOW_TOKENS, i + 1)))
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"),
                          F.when(over, F.coalesce(fitting, F.lit(0))).otherwise(F.size("char_tokens")).cast("long").alias("window_chars"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules.

    A document fails outright with fewer than 50 words or when more than half of them lie
    in repeated three-word windows.
    """
    ruled = quality_rules.apply_rules(_read(spark, folder, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _read(spark, folder, "documents")
    model = language_crf.fit_on_rows(docs.where(~held_out(F.col("doc_id"), LANGUAGE_FOLDS, 2)))
    return language_crf.detect_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id"), LANGUAGE_FOLDS, 2).alias("held_out"), "lang_pred", "score")


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes they decode to."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_texts(_read(spark, folder, "documents"), ranks, keep=["doc_id"])
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Repeated stretches of words of every document: their number, the longest one, and digests of all and of the rest."""
    found = periodic_runs.collapse_runs(docs, keep=["doc_id"], min_length=12)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of every document by two tokenizers, and how common their links are in the corpus."""
    files = tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECE_MODEL)
    aligned = token_alignment.align_tokens(_read(spark, folder, "documents"), *files, keep=["doc_id"])
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), token_alignment.same_ids(*files))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in a uniform shuffle into shards whose row counts differ by at most one.

    Whole documents are shuffled; sizes and checksums are those of the texts as they arrive in their shards.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shard_rows(_read(spark, folder, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
