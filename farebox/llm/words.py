"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow batches.

A word is a longest run of characters other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z count as a-z unless a caller asks otherwise. All functions look at
every byte of every text and treat a null text as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in chunks of about this many bytes (one text at least), so
#: that working memory doesn't follow the size of the Arrow batch.
CHUNK_BYTES = 250_000

_SPACES = (0x20, *range(0x09, 0x0E))
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _byte_codes(fold: bool) -> np.ndarray:
    codes = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@cache
def _kinds(punctuation: bool) -> np.ndarray:
    """By byte: 0 for white space, 2 for ASCII punctuation if that counts apart, else 1."""
    kinds = np.ones(256, dtype=np.uint8)
    if punctuation:
        kinds[[b for b in range(128) if not chr(b).isalnum()]] = 2
    kinds[list(_SPACES)] = 0
    return kinds


_powers: list[np.ndarray] = []


def _powers_of(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``length`` of each."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base)])) for base in (_ODD, inverse)]
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of some texts: ``hashes[starts[i]:starts[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    #: First byte and end byte of each word within ``data``.
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Where each text begins in ``data``.
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and where each begins (with the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together, one text at least."""
    sizes = np.cumsum([0, *(n or 0 for n in pc.binary_length(texts).to_pylist())])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + size, side="right")) - 1)
        yield first, last
        first = last


def split_words(texts: pa.Array, punctuation: bool = False, fold: bool = True) -> Words:
    """Find and hash all words of the texts.

    With ``punctuation``, runs of ASCII punctuation are words of their own.
    Without ``fold``, words that differ in case have different hashes.
    """
    data, offsets = text_bytes(texts)
    kind = _kinds(punctuation)[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    begins = np.flatnonzero(edge[:-1] & (kind > 0))
    ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    powers, inverses = _powers_of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(fold)[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverses[begins])
    return Words(hashes, np.searchsorted(begins, offsets), begins, ends, data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words gives one hash, of its whole sequence; a text
    without words gives none.
    """
    counts = np.diff(words.starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(starts[-1]) - np.repeat(starts[:-1] - words.starts[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = length.astype(np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    short = bool((counts < size).any())
    for k in range(size):
        term = padded[first + k]
        total = mix(total * _ODD + (np.where(k < length, term, np.uint64(0)) if short else term))
    return total, starts
