"""Arrow batches in pieces of bounded size, for the operators that work on whole texts in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from .merges import mixed

PIECE_BYTES = 4 << 20


def text_sizes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for null."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most`` bytes, or one longer text alone."""
    for batch in batches:
        ends = np.cumsum(text_sizes(batch.column(text)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts, with the end of the last."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(text_sizes(texts), out=starts[1:])
    return np.frombuffer(b"".join(t for t in texts.cast(pa.binary()).to_pylist() if t), np.uint8), starts


_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte, end and text number of each word: bytes between blanks, line ends and control characters.

    ``text`` and ``starts`` are those of ``joined``; no word goes from one text into the next.
    """
    inside = np.zeros(len(text) + 1, bool)
    inside[:-1] = text > 32
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    borders = starts[1:-1][(starts[1:-1] < len(text))]
    opens[borders] = inside[borders]
    begin = np.flatnonzero(opens)
    if not len(begin):
        return np.zeros(0, np.uint64), begin, begin, begin
    closes = inside[:-1] & ~inside[1:]
    closes[borders[borders > 0] - 1] |= inside[borders[borders > 0] - 1]
    end = np.flatnonzero(closes) + 1
    place = np.arange(len(text)) - np.repeat(np.r_[0, begin], np.diff(np.r_[0, begin, len(text)]))
    powers = np.cumprod(np.full(int((end - begin).max()) + 1, _STEP))
    value = _LETTERS[text] * powers[np.minimum(place, len(powers) - 1)]
    value[~inside[:-1]] = 0
    return mixed(np.add.reduceat(value, begin)), begin, end, np.searchsorted(starts, begin, side="right") - 1
