"""Token ids of whole texts, encoding every distinct piece of text once.

Byte-pair tokenizers never join a character that is not white space to white
space that follows it. Texts are cut there, each distinct piece is encoded
once per worker, and the pieces' ids are put together by numpy. The ids equal
those of encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

# Pieces a worker remembers before it starts anew: about 100 MB.
REMEMBERED_PIECES = 2_500_000
BATCH_PIECES = 4_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions of white space after a character that surely is none.

    The character before is ASCII, or has two bytes of which the first is
    above 0xC2; Unicode's other white space has neither form.
    """
    space = _SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    before = data[at - 1]
    two = data[np.maximum(at - 2, 0)]
    plain = (before < 0x80) & ((before < 0x1C) | (before > 0x1F))
    return at[plain | ((before >= 0x80) & (two >= 0xC3) & (two <= 0xDF))]


class TextEncoder:
    """Encodes texts with the tokenizer file ``path``; kept by a worker from
    task to task. Strings of special tokens in a text count as plain text."""

    _open: dict[str, TextEncoder] = {}

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.divider = next(iter(sorted(self.tokenizer.get_added_tokens_decoder().items(), reverse=True)))
        self._forget()

    @classmethod
    def of(cls, path: str) -> TextEncoder:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _forget(self) -> None:
        # Pieces by Python's 64-bit hash, in ascending order, with the place
        # and number of their ids in the pool.
        self.hashes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint16)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the hashes stand among the remembered ones, and which do."""
        at = np.searchsorted(self.hashes, hashes)
        if len(self.hashes) == 0:
            return at, np.zeros(len(hashes), bool)
        return at, self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes

    def _remember(self, names: list[str], hashes: np.ndarray) -> None:
        """Encode the pieces that are new."""
        at, known = self._find(hashes)
        new = np.flatnonzero(~known)
        if len(new) == 0:
            return
        ids, lengths = self._encode_pieces([names[k] for k in new])
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        order = np.argsort(hashes[new])
        at = at[new][order]
        self.hashes = np.insert(self.hashes, at, hashes[new][order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.lengths = np.insert(self.lengths, at, lengths[order])
        self.pool = np.concatenate([self.pool, ids.astype(self.pool.dtype if ids.max(initial=0) < 65_536 else np.uint32)])

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in order, and each piece's number of ids. Pieces
        are encoded together, with a special token between them, which divides
        texts before anything else."""
        number, mark = self.divider[0], self.divider[1].content
        found, lengths = [], []
        for at in range(0, len(pieces), BATCH_PIECES):
            batch = pieces[at : at + BATCH_PIECES]
            joined = mark.join(batch)
            if joined.count("<|") == len(batch) - 1:
                self.tokenizer.encode_special_tokens = False
                ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
                divided = np.flatnonzero(ids == number)
                lengths.append(np.diff(divided, prepend=-1, append=len(ids)) - 1)
                found.append(np.delete(ids, divided))
            else:  # a piece may look like a special token
                self.tokenizer.encode_special_tokens = True
                each = [x.ids for x in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
                lengths.append(np.fromiter(map(len, each), np.int64, len(each)))
                found += [np.array(x, np.uint32) for x in each]
        return np.concatenate(found), np.concatenate(lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array in order, and each text's number of ids.
        Null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        base, end = int(offsets[0]), int(offsets[-1])
        if end == base:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        raw = texts.buffers()[2].slice(base, end - base)
        bounds = offsets - base
        edges = np.sort(np.concatenate([bounds, _cuts(np.frombuffer(raw, np.uint8))]), kind="stable")
        edges = edges[np.diff(edges, prepend=-1) > 0]
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), raw])
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self.hashes) > REMEMBERED_PIECES:
            self._forget()
        hashes = np.fromiter(map(hash, names), np.int64, len(names))
        self._remember(names, hashes)
        at, _ = self._find(hashes)
        of_piece = coded.indices.to_numpy()
        lengths = self.lengths[at][of_piece]
        upto = np.cumsum(lengths, dtype=np.int64)
        places = np.repeat(self.starts[at][of_piece] - (upto - lengths), lengths)
        places += np.arange(len(places))
        ids = self.pool[places].astype(np.uint32)
        upto = np.concatenate([[0], upto])
        return ids, np.diff(upto[np.searchsorted(edges, bounds)])


def small_batches(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 8 << 20):
    """Slices of ``batch`` whose texts take about ``most_bytes`` at most; a
    longer text comes alone."""
    import pyarrow.compute as pc

    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, before + most_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end
