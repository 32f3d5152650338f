"""Token ids of a corpus as binary files, and their reader.

A file holds the documents of one range of ids, in ascending order. Ids are
replaced by their rank of frequency in the corpus, so that the commonest 256
take one byte. The format, all numbers little-endian:

    8 bytes   "TOKRANK1"
    uint64    number of documents, number of ids, bytes of data (three numbers)
    int64     id of each document
    uint64    number of ids of each document
    bytes     control: two bits for each id, four ids a byte, lowest bits
              first: bytes of the rank, less one
    bytes     data: the ranks, in one to four bytes each

Control and data lie apart, so a reader looks up the lengths of four ids at a
time in a table of 256 rows. The file ``ranks.bin`` beside them lists the ids
by rank as uint32.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vehiclemarket.llm.encoding import TextEncoder, small_batches
from vehiclemarket.operators.groups import materialize
from vehiclemarket.settings import new_scratch_dir

MAGIC = b"TOKRANK1"
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
FILE_ROWS = 10_000
# Ids decoded at a time; a multiple of four.
STRIDE = 1 << 20


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ``ranks``."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks behind control and data bytes."""
    ranks = np.zeros(count, np.uint32)
    controls, padded, at = np.frombuffer(control, np.uint8), np.frombuffer(data + b"\0\0\0", np.uint8), 0
    for first in range(0, count, STRIDE):
        part = ranks[first : first + STRIDE]
        lengths = _LENGTHS[controls[first // 4 : (first + STRIDE) // 4]].reshape(-1)[: len(part)]
        starts = at + np.cumsum(lengths, dtype=np.int64) - lengths
        for k in range(4):
            part |= np.where(lengths > k, padded[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
        at = int(starts[-1]) + int(lengths[-1])
    return ranks


def _encoder(tokenizer: str, end_id: int, kind: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        for whole in batches:
            for batch in small_batches(whole):
                ids, lengths = encoder.encode(batch.column("text"))
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype(kind)
                upto = np.concatenate([[0], np.cumsum(lengths + 1)]) * ids.itemsize
                raw = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(upto), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), raw.cast(pa.binary())], ["doc_id", "ids"])

    return encode


def _id_counter(kind: str, vocabulary: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in (part for whole in batches for part in small_batches(whole, "ids", 4 << 20)):
            counts += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=vocabulary)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    return count


def _write(folder: str, ranks: np.ndarray, kind: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        number = TaskContext.get().partitionId()
        docs, lengths, controls, data, pending, total = [], [], [], [], np.zeros(0, np.uint32), 0
        for batch in (part for whole in batches for part in small_batches(whole, "ids", 4 << 20)):
            docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            raw = [np.frombuffer(x.as_buffer(), kind) for x in batch.column("ids")]
            lengths.append(np.fromiter(map(len, raw), np.uint64, len(raw)))
            pending = np.concatenate([pending, *(ranks[x] for x in raw)])
            total += int(lengths[-1].sum())
            whole = len(pending) // 4 * 4
            control, part = pack_ranks(pending[:whole])
            controls.append(control), data.append(part)
            pending = pending[whole:]
        if not docs:
            return
        control, part = pack_ranks(pending)
        controls.append(control), data.append(part)
        # Each attempt writes a file of its own; the list that this task
        # returns names the one that counts.
        name = f"{root}/{number:06d}-{uuid.uuid4().hex[:12]}.tok"
        with store.open_output_stream(name) as out:
            out.write(MAGIC)
            out.write(np.array([sum(map(len, docs)), total, sum(map(len, data))], "<u8").tobytes())
            out.write(np.concatenate(docs).astype("<i8").tobytes())
            out.write(np.concatenate(lengths).astype("<u8").tobytes())
            for part in (*controls, *data):
                out.write(part)
        yield pa.RecordBatch.from_pylist([{"file_no": number, "path": name, "n_tokens": total}])

    return write


def read_file(store: fs.FileSystem, path: str, by_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of ids and all ids of one file."""
    with store.open_input_stream(path) as f:
        if f.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        docs, count, size = (int(x) for x in np.frombuffer(f.read(24), "<u8"))
        doc_ids = np.frombuffer(f.read(8 * docs), "<i8")
        lengths = np.frombuffer(f.read(8 * docs), "<u8").astype(np.int64)
        control = f.read(-(-count // 4))
        return doc_ids, lengths, by_rank[unpack_ranks(control, f.read(size), count)]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) and write their ids, each
    text's followed by ``end_id``, to files in ``folder``, a URI that all
    executors reach. Returns the list of files: ``file_no`` (ascending with
    the documents' ids), ``path``, ``n_tokens`` and ``start``, the ids in all
    files before.

    A null text counts as empty and has the end id only; a document without
    an id is an error, as its place in the order is undefined. Repeated
    documents are written as often as they come.
    """
    named = documents.select(F.when(F.col("doc_id").isNull(), F.raise_error(F.lit("a document has no doc_id"))).otherwise(F.col("doc_id")).cast("long").alias("doc_id"), "text")
    vocabulary = max(TextEncoder.of(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    encoded = materialize(named.mapInArrow(_encoder(tokenizer, end_id, kind), "doc_id long, ids binary"), "token-ids")
    # At most one row for each id of the vocabulary.
    counts = encoded.select("ids").mapInArrow(_id_counter(kind, vocabulary), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values(["n", "id"], ascending=[False, True])
    by_rank = counts["id"].to_numpy(np.uint32)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/ranks.bin") as out:
        out.write(by_rank.astype("<u4").tobytes())
    parts = max(1, -(-encoded.count() // FILE_ROWS))
    ordered = encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(_write(folder, ranks, kind), "file_no long, path string, n_tokens long"), "token-files")
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row for each document in ``files``, as listed by
    :func:`write_token_files`: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as
    little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{root}/ranks.bin") as f:
            by_rank = np.frombuffer(f.read(), "<u4")
        for batch in batches:
            for row in batch.to_pylist():
                docs, lengths, ids = read_file(store, row["path"], by_rank)
                upto = np.concatenate([[0], np.cumsum(lengths)])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(upto[:-1], upto[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(row["start"] + upto[:-1]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.repartition(max(1, files.count()), "file_no").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(spark: SparkSession) -> str:
    """A new folder for one run's files, on storage that all executors share."""
    folder = new_scratch_dir(spark, "token-files")
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")
