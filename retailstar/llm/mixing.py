"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.texts import whole_row
from retailstar.operators.joins import fits_broadcast
from retailstar.session import shared_dir

#: A word is a run of characters other than blanks and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Slices of the key range in which sizes are summed before the cut is placed.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when it is null or empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight in (0, 1]: halved when one character in twenty is a symbol, and so on down."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>!{}=", ""))
    return F.coalesce(1 / (1 + 20 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def cycled_weights(sources: DataFrame, source: str, weights: list[int]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.lit(weights), rank % len(weights)))


def source_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Share the summed size of all sources by weight and add each source's ``target``.

    ``sources`` has one row per source with ``source_size`` and ``weight``. No target
    exceeds ``max_epochs`` times its source's size; what a capped source cannot take is
    shared again among the others by weight. Ordered by size per weight, the capped
    sources come first, so running sums over the list of sources find them all at once.
    """
    cap = F.lit(max_epochs) * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source_size"), F.col("weight"))
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (total - before) / open_weight
    marked = sources.withColumn("level", F.when(cap / F.col("weight") > level, level))
    return (marked.withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(cap.cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), cap.cast("double"))))
            .drop("level"))


def _per_source(sources: DataFrame) -> DataFrame:
    """Broadcast a table with one row per source when it was measured small, so that a large source stays in many tasks."""
    return F.broadcast(sources) if fits_broadcast(sources) else sources


def mix_sources(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", source: str = "source",
                quality: Column | None = None, weights: list[int], max_epochs: int = 3,
                seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every document.

    A source whose target exceeds its size is first taken whole, as many times as it
    fits. For the rest of its budget every document draws an exponential key divided by
    its quality weight (``text_weight`` unless given); keys are taken in ascending order
    until their summed sizes reach the budget, to the nearest document. ``copies`` says
    how often the mix holds a document and ``taken`` is that times its size in words.

    Keys come from a hash of id and text, so a rerun takes the same documents, and rows
    equal in both are taken together. A null source is a source of its own; null and
    empty texts have size 0. An empty table gives an empty result. Columns of ``docs``
    with one of the added names are replaced.
    """
    shared_dir(docs.sparkSession)
    text_column = F.col(text)
    draw = (F.pmod(F.xxhash64(F.col(id_column), text_column, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(draw) / (text_weight(text_column) if quality is None else quality)
    size = word_count(text_column)
    sizes = docs.select(F.col(source).alias("mix_source"), size.alias("size"), key.alias("mix_key"))
    sizes = sizes.withColumn("slot", F.floor(SLOTS * (1 - F.exp(-F.col("mix_key"))))).checkpoint()

    slots = sizes.groupBy("mix_source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("mix_source").agg(F.sum("slot_size").alias("source_size"))
    plan = source_targets(cycled_weights(sources, "mix_source", weights), max_epochs)
    plan = plan.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint()

    upto = Window.partitionBy("mix_source").orderBy("slot")
    running = slots.withColumn("before", F.sum("slot_size").over(upto) - F.col("slot_size"))
    border = (running.join(plan, running["mix_source"].eqNullSafe(plan["mix_source"]))
              .where("before <= rest and before + slot_size > rest")
              .select(running["mix_source"].alias("border_source"), F.col("slot").alias("border_slot"), "before", "rest"))
    inside = sizes.join(_per_source(border), sizes["mix_source"].eqNullSafe(border["border_source"])
                        & (sizes["slot"] == border["border_slot"]))
    upto = Window.partitionBy("border_source").orderBy("mix_key").rangeBetween(Window.unboundedPreceding, 0)
    cut = (inside.withColumn("reached", F.col("before") + F.sum("size").over(upto) - F.col("size") / 2)
           .groupBy("border_source", "border_slot")
           .agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("mix_key"))).alias("cut")))
    plan = (plan.join(cut, plan["mix_source"].eqNullSafe(cut["border_source"]), "left")
            .select("mix_source", "source_size", "target", "epochs", "border_slot", "cut").checkpoint())

    added = ("size", "source_size", "target", "copies", "taken")
    kept = [name for name in docs.columns if name not in added]
    sized = docs.select(whole_row(docs).alias("doc"),
                        F.col(source).alias("own_source"), size.alias("size"), key.alias("mix_key"))
    chosen = ((F.floor(SLOTS * (1 - F.exp(-F.col("mix_key")))) < F.col("border_slot"))
              | (F.col("mix_key") <= F.col("cut")))
    return (sized.join(_per_source(plan), F.col("own_source").eqNullSafe(F.col("mix_source")))
            .withColumn("copies", F.least(F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("int"),
                                          F.lit(max_epochs)).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[F.col("doc")[name].alias(name) for name in kept], *added))
