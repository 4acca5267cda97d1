"""Words of a batch of texts as 64-bit hashes, computed with numpy.

Operators that compare word sequences need a hash for every word and every run
of words.  Python loops over words are too slow for that, so a whole batch of
texts is hashed at once from prefix sums of a polynomial over its bytes; the
hash of any slice is a difference of two prefix sums.  All arithmetic is modulo
2**64.  Word boundaries are single ASCII bytes, which never occur inside a
multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 18

SPACES = bytes([0x20, *range(0x09, 0x0E)])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ALNUM_BREAKS = bytes(b for b in range(0x80) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse for i below ``n``, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, BATCH_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        have = _powers[base] = (tables[0], tables[1])
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """A hash of ``values[start:end]``, order included, for each pair of bounds."""
    up, down = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; word ``w`` is
    ``data[start[w]:end[w]]`` and hashes to ``hash[w]``.
    """

    def __init__(self, data: bytes, text_ends: np.ndarray, breaks: bytes, lower: bool):
        # A byte is added after each text so that no word runs into the next text.
        self.data, self.text_ends = data, text_ends
        raw = np.frombuffer(data.translate(LOWER) if lower else data, np.uint8)
        is_break = np.zeros(256, bool)
        is_break[list(breaks)] = True
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = ~is_break[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.concatenate([[0], np.searchsorted(self.start, text_ends)])
        self.hash = slice_hashes(_BYTE_VALUES[raw], self.start, self.end, _BYTE_BASE)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and which of them lie in one text.

        Entry ``w`` is the run that begins at word ``w``.
        """
        total = len(self.hash)
        if total < n:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        starts = np.arange(total - n + 1)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return slice_hashes(self.hash, starts, starts + n), text[starts] == text[starts + n - 1]

    def without(self, text: int, removed: np.ndarray) -> str:
        """The given text without some of its words.

        ``removed`` has a flag for each word of the text.  What follows a word, up
        to the next one, goes or stays with it.
        """
        a, b = self.first[text], self.first[text + 1]
        begin, end = self.text_ends[text - 1] if text else 0, self.text_ends[text] - 1
        owned = np.concatenate([[begin], self.start[a + 1 : b], [end]])
        turns = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
        return b"".join(self.data[owned[i] : owned[j]] for i, j in zip(turns[::2], turns[1::2])).decode()


def removed_words(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Flags for ``total`` words, set for those inside any of the given runs."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def count_per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set among the words of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])


def word_batches(
    texts: pa.Array | pa.ChunkedArray, breaks: bytes = SPACES, lower: bool = False
) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for runs of rows of about ``BATCH_BYTES``.

    NULL texts have no words.  A text longer than that is a batch of its own.
    """
    values = texts.cast(pa.large_binary()).to_pylist()
    begin = 0
    while begin < len(values):
        parts, size, end = [], 0, begin
        while end < len(values) and (end == begin or size + len(values[end] or b"") < BATCH_BYTES):
            parts.append((values[end] or b"") + b" ")
            size += len(parts[-1])
            end += 1
        yield begin, end, Words(b"".join(parts), np.cumsum([len(p) for p in parts]), breaks, lower)
        begin = end
