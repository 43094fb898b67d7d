"""Words of many texts at once, as 64-bit hashes, for code that runs inside tasks.

A batch of texts is one byte buffer with offsets, which is how Arrow holds it. Words are
found and hashed for the whole buffer with array operations, so no Python code runs per
word. The letters A-Z are lower-cased; all other bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PART_BYTES = 1 << 20

_SPACES = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
_BYTES = np.arange(256)

#: Kinds of bytes: 0 separates words, any other value runs on in one word.
WORDS = np.where(np.isin(_BYTES, _SPACES), 0, 1).astype(np.uint8)
#: The same with runs of ASCII punctuation as words of their own.
WORDS_AND_MARKS = np.where(
    WORDS == 0, 0, np.where((_BYTES < 128) & ~np.char.isalnum(np.array([chr(b) for b in _BYTES])), 2, 1)
).astype(np.uint8)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used on their own."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_LETTER_CODES = mix((_LOWERED + 1).astype(np.uint64) * _STEP)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Words:
    """The words of a batch, in order: their hashes and the text each belongs to."""

    hashes: np.ndarray
    text: np.ndarray
    prefixes: list[np.ndarray]
    n_texts: int

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch | pa.Table | pa.Array, texts: pa.Array | pa.ChunkedArray) -> Iterator:
    """``batch`` in parts whose ``texts`` take about PART_BYTES; a longer text is a part alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield batch.slice(low, high - low)
        low = high


def words(
    texts: pa.Array | pa.ChunkedArray, kinds: np.ndarray = WORDS, prefixes: tuple[int, ...] = ()
) -> Words:
    """Find and hash the words of a batch of texts.

    ``prefixes`` asks for hashes of the first so many bytes of every word as well; words
    that are not longer give their own hash there."""
    data, offsets = text_buffer(texts)
    if len(data) == 0:
        none = np.empty(0, np.uint64)
        return Words(none, np.empty(0, np.int64), [none for _ in prefixes], len(offsets) - 1)
    kind = kinds[data]
    new = np.empty(len(data), dtype=bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    stops = [np.minimum(ends, starts + n) for n in prefixes] + [ends]
    hashes = [np.empty(len(starts), np.uint64) for _ in stops]
    first, step, back = 0, _powers(_STEP, 1), _powers(_STEP_INVERSE, 1)
    while first < len(starts):
        # A block of whole words; only a single longer word makes it larger than BLOCK_BYTES.
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        size = int(ends[last - 1] - low)
        if len(step) < size:
            step, back = _powers(_STEP, size), _powers(_STEP_INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_LETTER_CODES[data[low : low + size]] * step[:size], out=sums[1:])
        at = starts[first:last] - low
        for stop, found in zip(stops, hashes, strict=True):
            found[first:last] = (sums[stop[first:last] - low] - sums[at]) * back[at]
        first = last
    text = np.searchsorted(offsets, starts, side="right") - 1
    *short, whole = [mix(h) for h in hashes]
    return Words(whole, text, short, len(offsets) - 1)
