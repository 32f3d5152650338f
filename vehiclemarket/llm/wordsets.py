"""Word-shingle sets of texts and their circulant MinHash signatures, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's set holds its distinct
runs of five words; a text with fewer words has its whole word sequence as
the only member, and a text without words has an empty set. Members are kept
as 64-bit hashes: two different members share a hash with a chance of about
2^-64, so sizes and overlaps are those of the sets themselves.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CHUNK = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _mix32(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit integers, computed in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.full(_CHUNK, _ODD, np.uint64))
# The inverse of an odd number modulo 2^64, by Newton's iteration.
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_INVERSE_POWERS = np.cumprod(np.full(_CHUNK, _INVERSE, np.uint64))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of data[start:end], from one running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _POWERS[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _INVERSE_POWERS[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes, breaks: np.ndarray = _SPACE) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order. ``breaks`` tells of
    each byte, after A-Z became a-z, whether it stands between words."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    edge = np.diff(np.concatenate(([True], breaks[data], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if len(data) <= _CHUNK:
        return _hash_words(data, starts, ends)
    parts, done = [], 0
    while done < len(starts):  # whole words at a time, so that long texts need no longer tables
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + _CHUNK, side="right")))
        if ends[done] - base > _CHUNK:  # one word longer than the tables: fold the hashes of its pieces
            cuts = np.arange(base, ends[done], _CHUNK)
            pieces = [_hash_words(data[c : min(c + _CHUNK, ends[done])], np.array([0]), np.array([min(_CHUNK, ends[done] - c)])) for c in cuts]
            value = np.zeros(1, np.uint64)
            for piece in pieces:
                value = mix64(value * _ODD + piece)
            parts.append(value)
        else:
            piece = data[base : ends[upto - 1]]
            parts.append(_hash_words(piece, starts[done:upto] - base, ends[done:upto] - base))
        done = upto
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """The text's set as sorted 64-bit hashes; empty for null and wordless texts."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if len(words) == 0:
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    value = np.full(n, np.uint64(width))
    for k in range(width):
        value = value * _ODD + words[k : k + n]
    return np.unique(mix64(value))


def circulant_signature(members: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a non-empty set.

    A first permutation places each member on a circle of 2^32 positions. A
    second one ranks the positions; turned by one position for each
    coordinate, it gives that coordinate's least rank over the set.
    """
    placed = (mix64(members ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    out = np.full(coordinates, np.uint32(0xFFFFFFFF))
    turns = np.arange(coordinates, dtype=np.uint32)[:, None]
    for at in range(0, len(placed), 2048):
        part = placed[None, at : at + 2048]
        step = max(1, 32768 // part.shape[1])
        for k in range(0, coordinates, step):
            ranks = _mix32(part + turns[k : k + step])
            np.minimum(out[k : k + step], ranks.min(axis=1), out=out[k : k + step])
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit key for each band of ``rows`` coordinates."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix64(keys * _ODD + bands[:, k])
    return keys.view(np.int64)
