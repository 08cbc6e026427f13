"""Words and word shingles as 64-bit hashes, computed for whole Arrow batches at once.

A word is a maximal run of bytes that are not separators; A-Z count as a-z, other
bytes as they are, so any UTF-8 text works. Hashes are polynomial in a random value
per byte, modulo 2**64, then mixed. They depend only on the word, never on the
machine or the batch, so they can be joined and grouped across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION_AND_BLANKS = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {int(_BASE): np.ones(1, np.uint64), int(_BASE_INVERSE): np.ones(1, np.uint64)}


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 64, 256, np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (True, False)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls and grown as needed."""
    known = _powers.get(int(base), np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * (known[-1:] * base)])
    _powers[int(base)] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: int | str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `max_bytes` of text; one row is never cut."""
    offsets = _offsets(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    found = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    return found.astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after the other, and where each text starts and the last ends."""
    ends = _offsets(texts)
    size = int(ends[-1] - ends[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(ends[0])) if size else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def word_hashes(texts: pa.Array, separators: bytes = BLANKS, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the index of each text's first word.

    The second array has one entry more than there are texts. Null and blank texts have no words.
    """
    data, starts = text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    inside = ~is_separator[data]
    new_text = np.zeros(n + 1, bool)
    new_text[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | new_text[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new_text[1:n]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[lower][data] * powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[last + 1] - sums[first]) * powers(_BASE_INVERSE, n)[first])
    return hashes, np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, and the index of each text's first one.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(starts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rolled = np.zeros(len(words), np.uint64)
    ahead = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + ahead[k: k + len(words)]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[text])
        for word in words[starts[text]: starts[text + 1]]:
            value = np.uint64((int(value) * 0xA0761D6478BD642F + int(word)) & 0xFFFFFFFFFFFFFFFF)
        rolled[starts[text]] = value
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], made)
    return mix(rolled[at]), first


def cleaning_table(separators: bytes, lower: bool = True) -> bytes:
    """A table for `bytes.translate` that turns separators into blanks and, with `lower`, A-Z into a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = table[97:123]
    for byte in separators:
        table[byte] = 32
    return bytes(table)


def split_words(text: bytes, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that cover about `size` bytes each."""
    start = 0
    while start < len(text):
        # Only separators may end a piece, so no word is cut.
        cleaned = text[start: start + size].translate(table)
        stop = start + len(cleaned)
        while stop < len(text) and table[text[stop]] != 32:
            stop += 1
        yield (cleaned + text[start + len(cleaned): stop].translate(table)).split()
        start = stop
