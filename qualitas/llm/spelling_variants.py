"""Words of a corpus that differ by one letter, and the form that each is a variant of.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Their letter counts then differ by a squared distance of one (lengths differ by one) or two
(equal lengths).  All squared distances within a block of words come from one product of the
matrix of their letter counts with itself; only pairs at a distance of at most two are looked
at letter by letter.

Comparing all words of two adjacent lengths would take time that grows with the square of the
vocabulary.  Letters are therefore dealt into ``classes``.  One edit changes the counts of two
letters at most, so that the counts of all but two classes stay as they are: near words meet in
a block of words with equal counts there.  A block that is too large for one task is cut into
tiles that hold two chunks of it each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import shared_dir
from .frames import map_batches
from .words import LOWER, mix

FIRST_ACCENTED, LAST_ACCENTED = 0xC0, 0xFF
CALL_ROWS = 8192
RUN = re.compile(f"[A-Za-z{chr(FIRST_ACCENTED)}-{chr(LAST_ACCENTED)}]+")


def lower_ascii(text: str) -> str:
    return text.encode().translate(LOWER).decode()


def count_words(documents: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """(word, n) for words of ``min_length`` letters or more that occur ``min_count`` times or more.

    Words are maximal runs of Latin letters with A-Z lower-cased.  NULL and empty texts have none.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        found: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            found.update(m[0] for m in RUN.finditer(lower_ascii(text or "")))
        words = [w for w in found if len(w) >= min_length]
        yield {"word": words, "n": [found[w] for w in words]}

    texts = documents.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    counted = map_batches(texts, rows, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one inserted or replaced letter turns ``short`` into ``long``."""
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and short[at + (len(short) == len(long)) :] == long[at + 1 :]


def letter_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(counts, letters): how often each word has each letter that occurs in any of them."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, column = np.unique(codes, return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * len(letters) + column, minlength=len(words) * len(letters))
    # Sums of squares stay exact: below 2**24 for words of up to 4096 letters, else in double precision.
    exact = np.float32 if max(map(len, words), default=0) <= 4096 else np.float64
    return counts.reshape(len(words), len(letters)).astype(exact), letters


def _runs(cell: np.ndarray, least: int = 128) -> Iterator[tuple[int, int]]:
    """Bounds of runs of whole blocks, so that small ones share a matrix."""
    at = 0
    for end in [*(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]:
        if end - at >= least or end == len(cell):
            yield at, end
            at = end


def _close(counts: np.ndarray) -> np.ndarray:
    """Pairs of rows at a squared distance of one or two."""
    squares = (counts * counts).sum(axis=1)
    distance = counts @ counts.T
    distance *= -2
    distance += squares[:, None]
    distance += squares
    return np.stack(np.nonzero((distance > 0) & (distance <= 2)))


def _near_in_block(classes: int):
    kept = list(combinations(range(classes), classes - 2))
    first_kept = np.array([[next(i for i, k in enumerate(kept) if not {a, b} & {*k}) for b in range(classes)] for a in range(classes)])

    def near(block: pa.Table) -> pa.Table:
        block = block.sort_by("cell")
        words = block["word"].to_pylist()
        n, cell, kind, shortest, chunk, mixed = (
            block[c].to_numpy() for c in ("n", "cell", "kind", "shortest", "chunk", "mixed")
        )
        counts, letters = letter_counts(words)
        pairs = [at + _close(counts[at:end]) for at, end in _runs(cell)]
        a, b = np.concatenate(pairs, axis=1)
        length = np.array([len(w) for w in words])
        wanted = (a < b) & (cell[a] == cell[b]) & (kind[a] == kind[b]) & (shortest[a] == shortest[b])
        wanted &= (np.minimum(length[a], length[b]) == shortest[a]) & (~mixed[a] | (chunk[a] != chunk[b]))
        a, b = a[wanted], b[wanted]
        # One edit leaves the first or the last half of a word as it was.
        halves = [(hash(w[: s // 2]), hash(w[len(w) - s + s // 2 :])) for w, s in zip(words, shortest.tolist())]
        head, tail = np.array(halves, np.int64).T
        wanted = (head[a] == head[b]) | (tail[a] == tail[b])
        a, b = a[wanted], b[wanted]
        # A pair can meet in several blocks; it counts in the first.
        changed = counts[a] != counts[b]
        one, two = changed.argmax(axis=1), len(letters) - 1 - changed[:, ::-1].argmax(axis=1)
        first = first_kept[letters[one] % classes, letters[two] % classes] == kind[a]
        pairs = [(i, j) if length[i] <= length[j] else (j, i) for i, j in zip(a[first].tolist(), b[first].tolist())]
        pairs = np.array([p for p in pairs if one_edit_apart(words[p[0]], words[p[1]])], np.int64).reshape(-1, 2)
        one, two = np.concatenate([pairs, pairs[:, ::-1]]).T
        word = block["word"].combine_chunks()
        return pa.table({"word": word.take(pa.array(one)), "near": word.take(pa.array(two)), "near_n": n[two]})

    return near


def _members(classes: int):
    """Every word once for each block that it belongs to.

    A block has words of two adjacent lengths, the shorter of which is ``shortest``, and is named by
    a hash: the sum of a number per letter, over the letters of the classes that must stay as they are.
    """
    kept = list(combinations(range(classes), classes - 2))

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        words = batch["word"].to_pylist()
        length = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        value = mix(codes.astype(np.uint64))
        starts = np.cumsum(length) - length
        for kind, classes_kept in enumerate(kept):
            letters = np.add.reduceat(value * np.isin(codes % classes, classes_kept), starts)
            for shortest in (length, length - 1):
                cell = mix(letters + mix((shortest * len(kept) + kind).astype(np.uint64)))
                yield {
                    "word": batch["word"], "n": batch["n"], "kind": np.full(len(words), kind),
                    "shortest": shortest, "cell": cell.view(np.int64),
                }

    return rows


def near_words(words: DataFrame, classes: int = 4, chunk_rows: int = 1024) -> DataFrame:
    """(word, near, near_n) for every word of ``words`` (word, n) and every word near it.

    ``words`` has one row per word.  More ``classes`` of letters make more but smaller blocks,
    which suits larger vocabularies.
    """
    if classes < 3:
        raise ValueError("near words only meet for sure with three or more classes of letters")
    members = map_batches(words.select("word", "n"), _members(classes), "word string, n long, kind int, shortest int, cell long")
    sizes = members.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.min(F.char_length("word") - F.col("shortest")).alias("longer"))
    chunks = F.ceil(F.col("size") / chunk_rows).cast("int").alias("chunks")
    members = members.join(sizes.where("size > 1 and longer = 0").select("cell", chunks), "cell")
    members = members.withColumn("chunk", F.pmod(F.xxhash64("word"), "chunks").cast("int"))
    tiles = members.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    tile = F.xxhash64("cell", F.least("chunk", "other"), F.greatest("chunk", "other"))
    # Small blocks share a task's call; each tile of a large one has its own.
    shared = F.pmod("cell", F.lit(words.count() * classes * (classes - 1) // CALL_ROWS + 1))
    tiles = tiles.select(
        "word", "n", "cell", "kind", "shortest", "chunk", (F.col("chunk") != F.col("other")).alias("mixed"),
        F.when(F.col("chunks") == 1, shared).otherwise(tile).alias("call"),
    )
    return tiles.groupBy("call").applyInArrow(_near_in_block(classes), "word string, near string, near_n long")


def group_spellings(words: DataFrame, classes: int = 4, chunk_rows: int = 1024) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words`` (word, n).

    ``form`` is the near word that occurs most often (the first in code-point order among equals),
    if it occurs at least twice as often as the word, else NULL.  ``root`` is where the chain of
    forms ends, the word itself if it has no form.  ``n_near`` counts the near words.

    Rows of one word are added up.  NULL and empty words are left out; a NULL ``n`` adds nothing.
    """
    shared_dir(words.sparkSession)
    words = words.where(F.col("word") != "").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).checkpoint()
    most = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near")))
    near = near_words(words, classes, chunk_rows).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("most.minus_n"))
    has_form = F.col("form_n") >= 2 * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("most.near")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    return found.join(_roots(found.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """(word, root): ``steps`` (word, root) followed to their ends; each round doubles the steps taken.

    A form occurs at least twice as often as its word, so no chain is longer than a count has bits.
    """
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = longer.checkpoint()
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps
