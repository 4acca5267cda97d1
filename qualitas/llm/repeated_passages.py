"""Removal of passages that already occur earlier in a corpus.

A window is a run of ``n`` consecutive words of one document.  Every word that
lies in a window whose word sequence also starts earlier (in a document with a
smaller id, or earlier in the same document) is removed.

Repeated windows are found by doubling.  First come runs of half the length: of
the half-length runs inside a window, the one with the smallest hash stands for
the window, so equal windows choose equal runs and about one run in six has to be
compared.  Only windows whose chosen run occurs more than once are extended to
the full length and compared again, and those that are still repeated are
removed.  Longer runs need no look: they consist of repeated windows.

Both comparisons are counts by hash with partial aggregation, so a passage that
a third of all documents share is merged before it is shuffled.  What goes back
to a document is what is *not* repeated, one small list per document.  Exact
copies are recognised by a hash of all their words and take no part in the
second comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import beside_text, map_batches, with_columns_back
from .words import Words, count_per_text, removed_words, slice_hashes, word_batches

WHOLE = -1


def _chosen(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(half-length hashes, smallest of them per window, which windows lie in one text)."""
    half = n // 2
    runs, _ = words.windows(half)
    _, inside = words.windows(n)
    least = runs[: len(inside)].copy()
    for shift in range(1, n - half + 1):
        np.minimum(least, runs[shift : shift + len(inside)], out=least)
    return runs, least, inside


def _long_texts(words: Words, n: int) -> np.ndarray:
    return np.flatnonzero(np.diff(words.first) >= n)


def _half_runs(n: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch["id"]
        for begin, end, words in word_batches(batch["text"]):
            runs, least, inside = _chosen(words, n)
            chosen = np.zeros(len(runs), bool)
            for shift in range(n - n // 2 + 1):
                span = slice(shift, shift + len(inside))
                chosen[span] |= inside & (runs[span] == least)
            at = np.flatnonzero(chosen)
            text = np.searchsorted(words.first, at, "right") - 1
            whole = _long_texts(words, n)
            copies = slice_hashes(words.hash, words.first[whole], words.first[whole + 1])
            yield {
                "hash": np.concatenate([runs[at], copies]).view(np.int64),
                "id": ids.take(pa.array(begin + np.concatenate([text, whole]))),
                "place": np.concatenate([at - words.first[text], np.full(len(whole), WHOLE)]).astype(np.int32),
            }

    return rows


def _candidates(words: Words, single: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window starts whose chosen run is repeated, their hashes, texts that repeat an earlier text).

    ``single`` has, per text, the places of runs that occur once in the corpus.
    """
    runs, least, inside = _chosen(words, n)
    count = np.diff(single.offsets.to_numpy()) if len(single) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(single)), count)
    place = single.flatten().to_numpy(zero_copy_only=False)
    unseen = np.zeros(len(words.first) - 1, bool)
    unseen[text[place == WHOLE]] = True
    copies = np.setdiff1d(_long_texts(words, n), np.flatnonzero(unseen))
    once = np.zeros(len(runs), bool)
    once[(words.first[text] + place)[place != WHOLE]] = True
    wanted = inside.copy()
    for shift in range(n - n // 2 + 1):
        span = slice(shift, shift + len(inside))
        wanted &= ~(once[span] & (runs[span] == least))
    for t in copies:
        wanted[words.first[t] : words.first[t + 1]] = False
    at = np.flatnonzero(wanted)
    return at, slice_hashes(words.hash, at, at + n), copies


def _lists(column: pa.Array, begin: int, end: int) -> pa.Array:
    part = column.slice(begin, end - begin)
    return pa.concat_arrays([part.fill_null(pa.scalar([], part.type))])


def _full_windows(n: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch["id"]
        for begin, end, words in word_batches(batch["text"]):
            at, hashes, _ = _candidates(words, _lists(batch["single"], begin, end), n)
            text = np.searchsorted(words.first, at, "right") - 1
            yield {"hash": hashes.view(np.int64), "id": ids.take(pa.array(begin + text))}

    return rows


def _without_repeats(n: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, words in word_batches(batch["text"]):
            at, hashes, copies = _candidates(words, _lists(batch["single"], begin, end), n)
            later = [np.zeros(0, np.int64)]
            first_here = _lists(batch["first_here"], begin, end)
            texts = np.searchsorted(words.first, at, "right") - 1
            for t in np.unique(texts):
                mine = slice(*np.searchsorted(texts, [t, t + 1]))
                known = first_here[int(t)].values.to_numpy(zero_copy_only=False).view(np.uint64)
                order = np.argsort(hashes[mine], kind="stable")
                ranked = hashes[mine][order]
                again = np.concatenate([[False], ranked[1:] == ranked[:-1]]) | ~np.isin(ranked, known)
                later.append(at[mine][order[again]])
            removed = removed_words(np.concatenate(later), n, len(words.hash))
            for t in copies:
                removed[words.first[t] : words.first[t + 1]] = True
            n_removed = count_per_text(removed, words.first)
            texts_out = batch["text"].slice(begin, end - begin).to_pylist()
            for t in np.flatnonzero(n_removed):
                texts_out[t] = words.without(t, removed[words.first[t] : words.first[t + 1]])
            yield {
                "rest": batch["rest"].slice(begin, end - begin),
                "text": texts_out,
                "n_words": np.diff(words.first),
                "n_removed": n_removed,
            }

    return rows


KEY = ["id_value", "id_missing"]


def _key(id_col: str, id_type: str) -> list[Column]:
    """Columns to group and join on that are never NULL, also where the id is."""
    id_ = F.col(f"`{id_col}`")
    return [F.coalesce(id_, F.lit(0).cast(id_type)).alias(KEY[0]), id_.isNull().alias(KEY[1])]


def remove_repeated_passages(
    documents: DataFrame, n: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` without words in passages of ``n`` words that start earlier in the corpus.

    Words are runs of bytes other than ASCII white space.  Returns every input
    row and column with the shortened text, and adds ``n_words`` (before
    removal) and ``n_removed``; input columns of those names are replaced.
    White space between kept words stays as it was, and a text that loses
    nothing is returned unchanged.

    NULL and empty texts have no words.  Texts of fewer than ``n`` words never
    change.  A NULL id counts as the largest id.  Rows that share an id are
    one document and are not compared with each other.
    """
    if n < 2:
        raise ValueError("a window needs at least two words")
    columns = documents.columns
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = beside_text(documents, id_col, text_col, *_key(id_col, id_type))
    single = (
        map_batches(texts.select("id", "text"), _half_runs(n), f"hash long, id {id_type}, place int")
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.min("place").alias("place"))
        .where((F.col("n") == 1) | (F.col("place") == WHOLE))
        .groupBy(*_key("id", id_type))
        .agg(F.collect_list("place").alias("single"))
    )
    # Places are those of one row.  Rows that share an id look at all of their windows instead.
    shared = texts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    places = F.when(F.col("rows").isNotNull(), F.array(F.lit(WHOLE))).otherwise(F.col("single"))
    # Both uses of this join read the same columns, so Spark shuffles the texts once.
    joined = texts.join(single, KEY, "left").join(shared, KEY, "left").withColumn("single", places).drop("rows")
    first_here = (
        map_batches(joined, _full_windows(n), f"hash long, id {id_type}")
        .groupBy("hash")
        .agg(F.min("id").alias("id"))
        .groupBy(*_key("id", id_type))
        .agg(F.collect_list("hash").alias("first_here"))
    )
    out = T.StructType([texts.schema["rest"], texts.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    cleaned = map_batches(joined.join(first_here, KEY, "left"), _without_repeats(n), out)
    return with_columns_back(cleaned, columns, text_col, ["n_words", "n_removed"])
