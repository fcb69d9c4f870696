"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosine checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from retailstar.llm.cells import in_cells, runs
from retailstar.llm.components import connected_components
from retailstar.session import shared_dir

#: Most vectors of a bucket that are compared in one piece; a larger bucket is cut into a grid of pieces.
BLOCK = 1024


def bucket_codes(units: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One 64-bit bucket code for each unit vector and table.

    A table adds a random shift to random Gaussian projections, cuts them into steps of
    ``width`` and mixes the step numbers into one code.
    """
    random = np.random.default_rng([seed, units.shape[1]])
    directions = random.normal(size=(units.shape[1], tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    mix = random.integers(1 << 62, size=projections, dtype=np.int64) * 2 + 1
    steps = np.floor((units @ directions + shifts) / width).astype(np.int64)
    return (steps.reshape(len(units), tables, projections) * mix).sum(axis=2)


def unit_vectors(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers of the usable vectors grouped by length, and the vectors at length 1, in double precision.

    Null vectors, zero vectors and those with a null or non-finite component are not usable.
    """
    sizes = np.array([-1 if n is None else n for n in pc.list_value_length(column).to_pylist()])
    rows, units = [], []
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        values = column.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        values = values.reshape(-1, size)
        values = values / np.maximum(np.abs(values).max(axis=1, keepdims=True), np.finfo(float).tiny)
        length = np.linalg.norm(values, axis=1)
        good = np.isfinite(length) & (length > 0)
        rows.append(at[good])
        units.append(values[good] / length[good, None])
    return rows, units


def compare(first: dict[str, np.ndarray], second: dict[str, np.ndarray] | None, threshold: float):
    """Links within one piece, or between two: node, new links and smallest node connected here.

    A pair counts in the first table in which it shares a bucket, so that no pair counts
    twice. Links are not listed one by one: for the components it is enough to tie every
    vector to the smallest one that it is connected with.
    """
    other = first if second is None else second
    near = first["unit"] @ other["unit"].T >= threshold
    if second is None:
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    table = first["table"][0]
    new = ~(first["codes"][a, :table] == other["codes"][b, :table]).any(axis=1)
    a, b = a[new], b[new]
    nodes, copies = first["node"], first["copies"]
    if second is not None:
        b = b + len(nodes)
        nodes, copies = (np.concatenate((first[k], second[k])) for k in ("node", "copies"))
    links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    root, before = nodes.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    hit = links > 0
    return nodes[hit], links[hit].astype(np.int64), root[hit]


def _arrays(piece: pa.Table, tables: int) -> dict[str, np.ndarray]:
    columns = {name: piece.column(name).to_numpy() for name in ("node", "copies", "table")}
    vectors = piece.column("vector").combine_chunks()
    rows, units = unit_vectors(vectors)
    columns["codes"] = piece.column("codes").combine_chunks().flatten().to_numpy().reshape(-1, tables)
    return {name: value[rows[0]] for name, value in columns.items()} | {"unit": units[0]}


def near_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.93, tables: int = 18, projections: int = 8, width: float = 2.0,
                 seed: int = 7) -> DataFrame:
    """Return id, ``n_links`` and ``component_id`` of every vector.

    Vectors with the same label are linked when their cosine reaches ``threshold``.
    ``n_links`` counts the other vectors linked directly and ``component_id`` is the
    smallest id reachable over links, the vector's own included. With the usual settings
    a pair right at a cosine of 0.93 shares a bucket in at least one of the tables with a
    chance of 99.6 %, closer pairs almost surely. Every pair that shares a bucket is
    checked by its exact cosine, in double precision.

    Equal vectors of a label are compared once, whatever their number, and a large
    bucket is compared in pieces by many tasks. Vectors link with nothing when their id,
    label or vector is null, or when the vector is zero, or holds a null or a number that
    is not finite. Repeated rows count as vectors of their own. An empty table gives an
    empty result.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = rows.where("id is not null and label is not null and vector is not null")
    distinct = (usable.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()))

    def place(batches):
        for batch in batches:
            codes = [[] for _ in range(batch.num_rows)]
            for at, units in zip(*unit_vectors(batch.column(batch.schema.get_field_index("vector")))):
                for row, code in zip(at, bucket_codes(units, tables, projections, width, seed)):
                    codes[row] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "codes"])

    schema = distinct.schema.add("codes", ArrayType(LongType()))
    placed = distinct.checkpoint().mapInArrow(place, schema).checkpoint()

    bucket = ["label", "table", "code"]
    spread = placed.select("*", F.posexplode("codes").alias("table", "code"))
    cells = (in_cells(spread, bucket, "node", BLOCK)
             .select("cell", "own", "within", "table", "node", "copies", "vector", "codes")
             .repartition("cell").sortWithinPartitions("cell", "own"))

    def check(batches):
        for piece in runs(batches, "cell"):
            own = piece.column("own").to_numpy()
            middle = int(np.searchsorted(own, own[0], side="right"))
            if not piece.column("within")[0].as_py():
                if middle == len(own):
                    continue
                found = compare(_arrays(piece.slice(0, middle), tables), _arrays(piece.slice(middle), tables), threshold)
            else:
                found = compare(_arrays(piece, tables), None, threshold)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "links", "root"])

    found = cells.mapInArrow(check, "node long, links long, root long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    ties = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (placed.select("node", "label", "vector", "first_id", "copies", (F.size("codes") > 0).alias("usable"))
             .join(counts, "node", "left").join(ties, "node", "left")
             .withColumn("root", F.coalesce("component", "node")))
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = (nodes.where("usable").join(smallest, "root")
             .select(F.col("label").alias("of_label"), F.col("vector").alias("of_vector"), "component_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = rows.join(nodes, (rows["label"] == nodes["of_label"]) & (rows["vector"] == nodes["of_vector"])
                       & rows["id"].isNotNull(), "left")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id"))
