"""Near-duplicate documents by circulant MinHash.

Every text becomes a set of five-word shingles. Texts with equal sets form a
class, and one signature stands for the class. Classes that agree in a band of
their signatures are compared on the full sets, and links of 75 % similarity
or more are joined into components.

A band's bucket never expands into all its pairs. First each class is compared
with the least class of its bucket, which already joins most of a large group
of near copies. Only buckets that still hold several components are searched
further, in blocks, for links between those components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.llm.components import connected_components
from vehiclemarket.llm.wordsets import band_keys, circulant_signature, shingle_set
from vehiclemarket.operators.groups import materialize

BANDS = 32
ROWS = 4  # at a similarity of 0.75 no band agrees for one pair in 190,000
SIMILARITY_PERCENT = 75
# Signatures of linked texts agree in fewer than 60 % of 128 coordinates for
# about one pair in 25,000.
LEAST_AGREEMENT = 0.6
BLOCK = 512


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, coordinates, bands = [], [], [], []
        for text in batch.column("text"):
            members = shingle_set(text.as_py())
            sizes.append(len(members))
            if len(members) == 0:
                names.append(None), coordinates.append(None), bands.append(None)
                continue
            signature = circulant_signature(members, BANDS * ROWS)
            names.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
            coordinates.append(signature.astype(np.uint8).tobytes())
            bands.append(band_keys(signature, ROWS))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(names, pa.binary()),
                pa.array(coordinates, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_name", "signature", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [shingle_set(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(members, pa.list_(pa.int64()))], ["id", "members"])


def _missing_links(group: pa.Table) -> pa.Table:
    """Links between a bucket's two blocks (or within one) that join different
    components: of classes whose signatures agree often enough, the likeliest
    first, compared on their full sets. Two classes are compared only in the
    first band in which they agree, and not if a link found before already
    joins them."""
    side = group.column("block").to_numpy()
    ids = group.column("id").to_numpy()
    component = group.column("component_id").to_numpy().copy()
    signature = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
    bands = np.stack(group.column("bands").to_numpy())
    members = group.column("members").to_numpy()
    key = group.column("key")[0].as_py()
    first, second = group.column("block_a")[0].as_py(), group.column("block_b")[0].as_py()
    left, right = np.flatnonzero(side == first), np.flatnonzero(side == second)
    links = []
    for i in left:
        others = right[(component[right] != component[i]) & ((first != second) | (ids[right] > ids[i]))]
        agreement = (signature[others] == signature[i]).mean(axis=1)
        others = others[np.argsort(-agreement, kind="stable")[: int((agreement >= LEAST_AGREEMENT).sum())]]
        others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == key]
        for j in others:
            if component[i] == component[j]:
                continue
            shared = len(np.intersect1d(members[i], members[j], assume_unique=True))
            if 100 * shared >= SIMILARITY_PERCENT * (len(members[i]) + len(members[j]) - shared):
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    one = sets.select(F.col("id").alias("a"), F.col("members").alias("of_a"))
    other = sets.select(F.col("id").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def _open_buckets(buckets: DataFrame, joined: DataFrame, leading: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their
    signatures, once for each pair of blocks that their block belongs to."""
    labelled = materialize(
        buckets.select("key", "id")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id")),
        "near-labelled",
    )
    open_keys = (
        labelled.groupBy("key")
        .agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count("*").alias("n"))
        .where("low < high")
        .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    return (
        labelled.join(open_keys, "key")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "id", "component_id", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
        .join(leading.select("id", "signature", "bands"), "id")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` (size of the text's set), ``component_id`` (least document
    reachable over links, itself included) and ``kept`` (it is that one).

    Null, empty and wordless texts have no shingles and link with nothing.
    Repeated rows give repeated results. Rows that share a ``doc_id`` but not
    a text count as one document with both texts' links. A null ``doc_id`` links
    with nothing, has a null component and is kept. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    base = materialize(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_name binary, signature binary, bands array<long>"),
        "near-signatures",
    )
    named = base.where("doc_id is not null and set_name is not null")
    classes = materialize(named.groupBy("set_name").agg(F.min("doc_id").alias("id")), "near-classes")
    leading = named.join(classes, "set_name").where("doc_id = id").dropDuplicates(["doc_id", "set_name"])

    # Buckets of at least two classes, each with its least class.
    in_bands = leading.select("id", F.explode("bands").alias("key"))
    shared = in_bands.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    buckets = materialize(in_bands.join(shared.select("key", "least"), "key"), "near-buckets")

    meeting = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(texts.join(meeting, "doc_id").dropDuplicates(["doc_id", "text"]).mapInArrow(_sets, "id long, members array<long>"), "near-sets")
    pairs = buckets.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_confirmed(pairs, sets), "near-links")
    joined = connected_components(links, "near-components")

    # Buckets that still hold several components.
    searched = _open_buckets(buckets, joined, leading).join(sets, "id")
    more = searched.groupBy("key", "block_a", "block_b").applyInArrow(_missing_links, "a long, b long")
    stars = joined.select(F.col("node").alias("a"), F.col("component_id").alias("b"))
    joined = connected_components(stars.unionByName(more), "near-components")

    of_class = classes.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "set_name", F.coalesce("component_id", "id").alias("component_id")
    )
    found = base.select("doc_id", "n_shingles", "set_name").join(of_class, "set_name", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
