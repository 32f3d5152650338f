"""Near-duplicate embeddings by counting collisions of projections.

Vectors are projected onto many random lines. Two vectors collide on a line if
the other lies in a window around the one. Linked vectors collide on most
lines; the least number that all but one in ten thousand of them reach is the
threshold for comparing the vectors themselves.

The vectors are sorted along the first line and cut into blocks. Only blocks
that lie closer there than linked vectors can are searched together. A search
returns each vector's number of links and its group within the two blocks,
not the pairs. Unless the data spread wide along the line, most blocks meet,
and the work grows with the square of the number of different vectors. The
space doesn't: every task reads its blocks from the written table, so that
no block is copied to disk for each block that it meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from vehiclemarket.llm.components import connected_components
from vehiclemarket.operators.groups import materialize

LINES = 48
BLOCK = 4096
RUN = 64  # vectors compared with a block at a time, so that the counts stay in the processor's cache
MISSED = 1e-4
# Projections in steps of 0.01, kept in one byte whose differences fit in one.
STEPS = 100
_LARGEST = 63


def lines(dimensions: int) -> np.ndarray:
    """Random directions of length 1, the same in every run."""
    found = np.random.default_rng(20_011).standard_normal((LINES, dimensions))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def window_and_count(dimensions: int, least_cosine: float) -> tuple[int, int]:
    """Half a window's width in steps, and the collisions that a pair at
    ``least_cosine`` reaches but for a chance of ``MISSED``."""
    spread = sqrt(2 - 2 * least_cosine) / sqrt(dimensions)
    width = max(1, round(spread * STEPS))
    chance = erf(width / STEPS / spread / sqrt(2))  # rounding to steps only adds collisions
    below, count = 0.0, 0
    while count < LINES:
        below += comb(LINES, count) * chance**count * (1 - chance) ** (LINES - count)
        if below > MISSED:
            break
        count += 1
    return width + 1, count


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a sorted partition, each as one row, with their vectors' places on
    all lines."""
    from pyspark import TaskContext

    number, read = TaskContext.get().partitionId(), list(batches)
    if not read:
        return
    table = pa.Table.from_batches(read)
    for k, at in enumerate(range(0, table.num_rows, BLOCK)):
        rows = table.slice(at, BLOCK).combine_chunks()
        along = rows.column("along").to_numpy()
        vectors, lengths = np.stack(rows.column("embedding").to_numpy()), rows.column("length").to_numpy().astype("<f8")
        steps = np.floor(vectors.astype("<f8") / lengths[:, None] @ lines(vectors.shape[1]).T * STEPS)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": (number << 20) + k,
                    "low": float(along.min()),
                    "high": float(along.max()),
                    "ids": rows.column("id").to_numpy().astype("<i8").tobytes(),
                    "copies": rows.column("copies").to_numpy().astype("<i8").tobytes(),
                    "lengths": lengths.tobytes(),
                    "steps": np.clip(steps, -_LARGEST, _LARGEST).astype(np.int8).T.tobytes(),
                    "vectors": vectors.astype(vectors.dtype.newbyteorder("<")).tobytes(),
                }
            ]
        )


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least one that it reaches over links."""
    least = np.arange(n)
    while True:
        now = least.copy()
        np.minimum.at(now, a, least[b])
        np.minimum.at(now, b, least[a])
        now = now[now]
        if (now == least).all():
            return least
        least = now


def _collisions(near: np.ndarray, far: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For runs of ``near``'s vectors, the first one's place and on how many
    lines each collides with each of ``far``. The counts are overwritten by the
    next run's."""
    width = min(width, 2 * _LARGEST + 1)
    # Without a sign, a difference below -width wraps round to more than 2 * width.
    near, far = near.view(np.uint8) + np.uint8(width), far.view(np.uint8)
    apart, counts = np.empty((2, RUN, far.shape[1]), np.uint8)
    hits = np.empty(apart.shape, bool)
    for at in range(0, near.shape[1], RUN):
        n = min(RUN, near.shape[1] - at)
        counts[:n] = 0
        for one, other in zip(near, far, strict=True):
            np.subtract(one[at : at + n, None], other, out=apart[:n])
            np.less_equal(apart[:n], np.uint8(2 * width), out=hits[:n])
            np.add(counts[:n], hits[:n].view(np.uint8), out=counts[:n])
        yield at, counts[:n]


def _search(least_cosine: float, component: str):
    def unit(vectors: bytes, lengths: bytes) -> np.ndarray:
        length = np.frombuffer(lengths, "<f8")[:, None]
        return np.frombuffer(vectors, component).reshape(len(length), -1).astype("<f8") / length

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                same = row["block"] == row["block_b"]
                ids, others = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["ids_b"], "<i8")
                weights, other_weights = np.frombuffer(row["copies"], "<i8"), np.frombuffer(row["copies_b"], "<i8")
                left = unit(row["vectors"], row["lengths"])
                right = unit(row["vectors_b"], row["lengths_b"])
                width, least_count = window_and_count(left.shape[1], least_cosine)
                near, far = (np.frombuffer(row[c], np.int8).reshape(LINES, -1) for c in ("steps", "steps_b"))
                links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
                found_a, found_b = [], []
                for at, collisions in _collisions(near, far, width):
                    a, b = np.nonzero(collisions >= least_count)
                    a += at
                    if same:
                        a, b = a[a < b], b[a < b]
                    for part in range(0, len(a), 65_536):
                        i, j = a[part : part + 65_536], b[part : part + 65_536]
                        linked = np.einsum("ij,ij->i", left[i], right[j]) >= least_cosine
                        i, j = i[linked], j[linked]
                        links += np.bincount(i, other_weights[j], len(ids)).astype(np.int64)
                        other_links += np.bincount(j, weights[i], len(others)).astype(np.int64)
                        group = _groups(len(ids) + len(others), i, len(ids) * (not same) + j)
                        tied = np.flatnonzero(group != np.arange(len(group)))
                        found_a.append(tied), found_b.append(group[tied])
                both = ids if same else np.concatenate([ids, others])
                counts = links + other_links if same else np.concatenate([links, other_links])
                if not found_a:
                    continue
                group = _groups(len(both) + len(others) * same, np.concatenate(found_a), np.concatenate(found_b))[: len(both)]
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(both[some]), pa.array(both[group[some]]), pa.array(counts[some])], ["a", "b", "links"])

    return search


def near_duplicate_vectors(embeddings: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """For each row of ``embeddings`` (``vec_id``, ``embedding``): ``vec_id``,
    ``n_links`` (other rows with a cosine of at least ``least_cosine``),
    ``component_id`` (least vector reachable over links, itself included) and
    ``kept`` (it is that one).

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and nor do vectors of different lengths with each
    other. Repeated rows link with each other. Other columns are ignored.
    """
    kind = embeddings.schema["embedding"].dataType.elementType
    embedding = F.col("embedding") if isinstance(kind, FloatType) else F.col("embedding").cast("array<double>")
    vector = embedding.cast("array<double>")
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    rows = embeddings.select("vec_id", F.when(sound, embedding).alias("embedding"), F.when(sound, length).alias("length"))
    usable = rows.where("length > 0 and vec_id is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("length").alias("length"))
    # Two hashes, 128 bits, stand for a vector where rows are joined with their class.
    key = F.when(F.col("length") > 0, F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))).alias("key")
    distinct = materialize(usable.select("id", "copies", "embedding", "length", key), "vector-classes")
    found = [
        _linked(distinct.where(F.size("embedding") == row["n"]), row["n"], row["count"], least_cosine)
        for row in distinct.groupBy(F.size("embedding").alias("n")).count().collect()  # one row for each length of vectors
    ]
    own = distinct.select(F.col("id").alias("a"), F.col("id").alias("b"), (F.col("copies") - 1).alias("links"))
    for part in found:
        own = own.unionByName(part)
    links = materialize(own.groupBy("a", "b").agg(F.sum("links").alias("links")), "vector-links")
    joined = connected_components(links, "vector-components").withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    classes = distinct.select("key", "id").join(counts, "id").join(joined, "id", "left")
    out = rows.select("vec_id", key).join(classes, "key", "left")
    component = F.coalesce("component_id", "id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def _linked(distinct: DataFrame, dimensions: int, count: int, least_cosine: float) -> DataFrame:
    first = F.array(*[F.lit(float(x)) for x in lines(dimensions)[0]])
    along = F.aggregate(F.zip_with("embedding", first, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x) / F.col("length")
    ordered = distinct.select("id", "copies", "embedding", "length", along.alias("along")).repartitionByRange(-(-count // BLOCK), "along")
    blocks = materialize(
        ordered.sortWithinPartitions("along", "id").mapInArrow(_blocks, "block long, low double, high double, ids binary, copies binary, lengths binary, steps binary, vectors binary"), "vector-blocks"
    )
    # No two linked vectors lie further apart on any line than in space.
    apart = sqrt(2 - 2 * least_cosine) + 1e-9
    other = blocks.select(*[F.col(c).alias(f"{c}_b") for c in blocks.columns])
    near = (F.col("block") <= F.col("block_b")) & (F.col("low_b") <= F.col("high") + apart) & (F.col("low") <= F.col("high_b") + apart)
    component = "<f4" if isinstance(distinct.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    # A shuffle would write every block once for each block that it meets.
    pairs = blocks.hint("shuffle_replicate_nl").join(other, near)
    return pairs.mapInArrow(_search(least_cosine, component), "a long, b long, links long")
