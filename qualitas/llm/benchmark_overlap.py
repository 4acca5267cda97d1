"""Removal of benchmark passages from training documents.

A benchmark item is cut into windows of ``n`` consecutive words.  The windows'
hashes form a set that is broadcast to the tasks, which slide over every document
once.  A hit is confirmed on the words themselves.

The set is broadcast in blocks of at most ``BLOCK`` windows, with one scan of the
documents for each block, so its size in memory is bounded however large the
benchmarks are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import shared_dir
from .frames import beside_text, map_batches, with_columns_back
from .words import ALNUM_BREAKS, LOWER, Words, count_per_text, removed_words, slice_hashes, word_batches

BLOCK = 1_000_000
FILTER_BITS = 22


def _window_text(words: Words, start: int, length: int) -> bytes:
    spans = zip(words.start[start : start + length], words.end[start : start + length])
    return b" ".join(words.data[a:b] for a, b in spans).translate(LOWER)


def _item_windows(n: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, words in word_batches(batch["text"], ALNUM_BREAKS, lower=True):
            count = np.diff(words.first)
            length = np.minimum(count, n)
            windows = np.where(count > 0, count - length + 1, 0)
            item = np.repeat(np.arange(end - begin), windows)
            ordinal = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
            start, length = words.first[item] + ordinal, length[item]
            yield {
                "hash": slice_hashes(words.hash, start, start + length).view(np.int64),
                "length": length,
                "words": [_window_text(words, s, k) for s, k in zip(start, length)],
                "item": batch["item"].take(pa.array(begin + item)),
            }

    return rows


class WindowSet:
    """Item windows by hash, with a bit filter that passes few other hashes."""

    def __init__(self, rows: list):
        self.items: dict[tuple[int, bytes], set[str]] = {}
        for hash_, length, text, item in rows:
            self.items.setdefault((length, bytes(text)), set()).add(item)
        self.lengths = sorted({r[1] for r in rows})
        self.hashes = {k: np.unique(np.array([r[0] for r in rows if r[1] == k], np.int64).view(np.uint64)) for k in self.lengths}
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        for hashes in self.hashes.values():
            self.filter[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """(start, length, items) of each occurrence of a window in the texts."""
        for length in self.lengths:
            hashes, inside = words.windows(length)
            maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)] & inside)
            for start in maybe[np.isin(hashes[maybe], self.hashes[length])]:
                items = self.items.get((length, _window_text(words, start, length)))
                if items:
                    yield int(start), length, items


def _marked(windows, last: bool):
    """Add the hits of one block; after the last one, cut the texts and count."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, words in word_batches(batch["text"], ALNUM_BREAKS, lower=True):
            marks = [dict.fromkeys(map(tuple, m)) for m in batch["marks"].slice(begin, end - begin).to_pylist()]
            items = [set(i) for i in batch["items"].slice(begin, end - begin).to_pylist()]
            for start, length, found in windows.value.hits(words):
                text = int(np.searchsorted(words.first, start, "right")) - 1
                marks[text][start - int(words.first[text]), length] = None
                items[text] |= found
            out = {"rest": batch["rest"].slice(begin, end - begin), "items": [sorted(i) for i in items]}
            if not last:
                yield out | {"text": batch["text"].slice(begin, end - begin), "marks": [list(map(list, m)) for m in marks]}
                continue
            runs = np.array([(words.first[t] + s, k) for t, m in enumerate(marks) for s, k in m], np.int64).reshape(-1, 2)
            hit = removed_words(runs[:, 0], runs[:, 1], len(words.hash))
            n_hit = count_per_text(hit, words.first)
            texts = batch["text"].slice(begin, end - begin).to_pylist()
            for t in np.flatnonzero(n_hit):
                texts[t] = words.without(t, hit[words.first[t] : words.first[t + 1]])
            yield out | {"text": texts, "n_words": np.diff(words.first), "n_hit": n_hit}

    return rows


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """``documents`` without the words that lie in a window of a benchmark item.

    Words are runs of ASCII letters and digits and of all other characters
    outside ASCII, with A-Z lower-cased.  A window is ``n`` consecutive words of
    an item; an item with fewer words, but not none, is one window.

    Returns every input row and column with the shortened text, and adds
    ``n_words`` (before removal), ``n_hit`` (words removed) and ``items`` (ids,
    as sorted strings, of the items that have a window in the text); input
    columns of those names are replaced.  To drop whole documents instead, keep
    rows with ``n_hit = 0``.

    NULL and empty texts have no words.  Items without an id take part under the
    id ``''``.  Repeated items count once.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(f"`{item_id_col}`").cast("string"), F.lit("")).alias("item"),
        F.col(f"`{item_text_col}`").cast("string").alias("text"),
    )
    windows = map_batches(items, _item_windows(n), "hash long, length int, words binary, item string").distinct()
    blocks = max(1, -(-windows.count() // block))
    hits = beside_text(
        documents,
        text_col,
        text_col,
        F.array().cast("array<array<int>>").alias("marks"),
        F.array().cast("array<string>").alias("items"),
    ).drop("id")
    for k in range(blocks):
        rows = windows.where(F.pmod("hash", F.lit(blocks)) == k).collect()
        part = spark.sparkContext.broadcast(WindowSet(rows))
        last = k == blocks - 1
        out = T.StructType([hits.schema["rest"], hits.schema["text"], hits.schema["items"]])
        out = out.add("n_words", "long").add("n_hit", "long") if last else out.add(hits.schema["marks"])
        hits = map_batches(hits, _marked(part, last), out)
        if not last:
            shared_dir(spark)
            hits = hits.checkpoint()
    return with_columns_back(hits, documents.columns, text_col, ["n_words", "n_hit", "items"])
