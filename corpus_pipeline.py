"""Prepare a training corpus: filter, deduplicate, mix and tokenise the documents of a folder.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. All but the last return documents with the columns they got.

Null and empty texts are scored by the quality classifier like a text without words. One that passes
stays as it is until the last stage, where it has no tokens and an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import byte_bpe, line_dedup, mixing, quality_classifier, queries, simhash
from retailstar.llm.texts import whole_row
from retailstar.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select(whole_row(docs).alias("doc"), "text")
    scored = quality_classifier.score_quality(scored, model, keep=["doc"])
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out of every text the lines that repeat an earlier line; no document is dropped."""
    cleaned = line_dedup.remove_repeated_lines(docs, similarity=0.8)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[f"`{name.replace('`', '``')}`" for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints within four bits.

    Rows are told apart by a number, so that exactly one stays also where ids are missing
    or repeated. The numbered rows are stored, since another scan could number them differently.
    """
    numbered = docs.select(whole_row(docs).alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered.write.option("compression", "zstd").parquet(path := new_work_dir(spark, "numbered-documents"))
    stored = spark.read.schema(numbered.schema).parquet(path)
    groups = simhash.simhash_groups(stored.select("row", "doc.text"), id_column="row", shingle_words=4, max_bits=4)
    first = groups.where("row = component_id").select("row")
    return stored.join(first, "row", "left_semi").select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    rows = docs.select(whole_row(docs).alias("doc"), "doc_id", "text", "source")
    mixed = mixing.mix_sources(rows, weights=queries.SOURCE_WEIGHTS, max_epochs=3)
    return (mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids; ``text`` is what the ids decode to."""
    ranks = queries.tokenizer_file(queries.BYTE_RANKS)
    encoded = byte_bpe.encode_texts(docs, ranks, keep=["doc_id", "lang", "source"])
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("byte bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
