"""Groups of documents that share most of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of distinct
``size``-word shingles reaches a threshold; groups are the connected components.

1. Each document is reduced to ``MINIMA`` minima of universal hash functions
   over its shingles.  Documents with equal sets become one class, so exact
   copies cost nothing from here on.
2. Runs of ``BAND`` minima form bands.  Classes that agree on a band are
   candidates.  At a similarity of 0.75 a pair agrees on no band with a
   probability of about 5 in a million.
3. In each band group every class is compared with the smallest one.  That joins
   real groups of copies with a number of pairs that grows with the group, not
   with its square.
4. Many documents can agree on bands only because they share one long passage.
   Band groups that still hold several components are therefore searched by their
   rare shingles: two sets that are similar enough share a shingle that leaves room
   for the overlap they need among the more frequent ones.  Again every class is
   first compared with the smallest one that has the shingle, and only pairs that
   are in different components after that are compared in full.
5. Candidates whose minima agree too seldom are dropped, and every link is
   confirmed on the two complete shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import shared_dir
from .components import connected_components
from .frames import map_batches
from .words import Words, mix, slice_hashes, word_batches

MINIMA, BAND, SEED = 128, 4, 20240229

_random = np.random.default_rng(SEED)
_FACTORS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)
_BAND_SEEDS = mix(np.arange(1, MINIMA // BAND + 1, dtype=np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): ``hashes[bounds[i]:bounds[i + 1]]`` are the distinct shingles of text i, sorted.

    A text with fewer words than ``size``, but not none, has its whole word
    sequence as its one shingle.
    """
    n = np.diff(words.first)
    hashes, inside = words.windows(size)
    text = np.repeat(np.arange(len(n)), n)[: len(hashes)]
    short = np.flatnonzero((n > 0) & (n < size))
    whole = slice_hashes(words.hash, words.first[short], words.first[short + 1])
    hashes = np.concatenate([hashes[inside], whole])
    text = np.concatenate([text[inside], short])
    order = np.argsort(text, kind="stable")
    hashes, text = hashes[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(n) + 1))
    for a, b in zip(bounds, bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _lists_of(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.ravel()))


def _sketch(size: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, words in word_batches(batch["text"], lower=True):
            hashes, bounds = shingles(words, size)
            full = np.flatnonzero(np.diff(bounds))
            low = (hashes >> np.uint64(32)).astype(np.uint32)
            minima = np.zeros((end - begin, MINIMA), np.uint32)
            sums = np.zeros((2, end - begin), np.uint64)
            if len(full):
                for k in range(MINIMA):
                    minima[full, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], bounds[full])
                sums[0, full] = np.add.reduceat(hashes, bounds[full])
                sums[1, full] = np.add.reduceat(mix(hashes), bounds[full])
            bands = np.zeros((end - begin, MINIMA // BAND), np.uint64) + _BAND_SEEDS
            for k in range(BAND):
                bands = mix(bands + minima[:, k::BAND])
            nibbles = (minima & np.uint32(15)).astype(np.uint8)
            yield {
                "id": batch["id"].slice(begin, end - begin),
                "n_shingles": np.diff(bounds),
                "print_a": sums[0].view(np.int64),
                "print_b": sums[1].view(np.int64),
                "bands": _lists_of(bands.view(np.int64)),
                "nibbles": _lists_of((nibbles[:, ::2] | nibbles[:, 1::2] << 4).view(np.int64)),
            }

    return rows


def _postings(size: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, words in word_batches(batch["text"], lower=True):
            hashes, bounds = shingles(words, size)
            of = np.repeat(np.arange(begin, end), np.diff(bounds))
            yield {"id": batch["id"].take(pa.array(of)), "shingle": hashes.view(np.int64)}

    return rows


def _rare_shingles(texts: DataFrame, size: int, percent: int, id_type: str) -> DataFrame:
    """(id, n_shingles, shingle, room) for the shared shingles that can begin an overlap.

    ``texts`` has (id, n_shingles, text).  Shingles are ordered from rare to frequent, and
    ``room`` counts those of the text from this one on.  The first shingle that two texts have
    in common has at least as much room in both as they have shingles in common.
    """
    postings = map_batches(texts.select("id", "text"), _postings(size), f"id {id_type}, shingle long")
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    frequent_first = Window.partitionBy("id").orderBy(F.desc("holders"), "shingle")
    room = postings.join(shared, "shingle").withColumn("room", F.row_number().over(frequent_first)).drop("holders")
    return room.join(texts.select("id", "n_shingles"), "id").where(100 * F.col("room") >= percent * F.col("n_shingles"))


def _confirmed(size: int, percent: int):
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, left in word_batches(batch["text_a"], lower=True):
            a, of_a = shingles(left, size)
            part = batch["text_b"].slice(begin, end - begin)
            linked = np.zeros(end - begin, bool)
            for start, stop, right in word_batches(part, lower=True):
                b, of_b = shingles(right, size)
                for i in range(start, stop):
                    one, two = a[of_a[i] : of_a[i + 1]], b[of_b[i - start] : of_b[i - start + 1]]
                    shared = len(np.intersect1d(one, two, assume_unique=True))
                    linked[i] = 100 * shared >= percent * (len(one) + len(two) - shared)
            at = pa.array(begin + np.flatnonzero(linked))
            yield {"a": batch["a"].take(at), "b": batch["b"].take(at)}

    return rows


def _agreement(a: str, b: str) -> Column:
    """How many of the minima of two rows agree in their last four bits."""

    def different(i: int) -> Column:
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    return F.lit(MINIMA) - reduce(Column.__add__, [different(i) for i in range(MINIMA // 16)])


def least_agreement(percent: int) -> int:
    """A bound that a pair at the threshold falls below once in some million cases (five deviations)."""
    equal = percent / 100 + (1 - percent / 100) / 16
    return math.floor(MINIMA * equal - 5 * math.sqrt(MINIMA * equal * (1 - equal)))


def near_duplicate_groups(
    documents: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``documents``.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    ``component_id`` is the smallest id in the row's group and ``kept`` marks
    the row that has this id.

    NULL and empty texts have no shingles and are linked with nothing.  A row
    with a NULL id is kept and linked with nothing.  Rows that share an id are
    one document: they get the same component.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    sketch_type = f"id {id_type}, n_shingles long, print_a long, print_b long, bands array<long>, nibbles array<long>"
    sketches = map_batches(texts, _sketch(size), sketch_type).checkpoint()
    prints = ["n_shingles", "print_a", "print_b"]
    comparable = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = comparable.groupBy(*prints).agg(F.min("id").alias("class")).checkpoint()

    heads = comparable.join(classes, [*prints]).where(F.col("id") == F.col("class"))
    seats = heads.select("id", F.explode("bands").alias("band"))
    crowded = seats.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    seats = seats.join(crowded.select("band", "head"), "band").checkpoint()
    candidates = heads.join(seats.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    signatures = candidates.select("id", "n_shingles", "nibbles").checkpoint()
    texts = texts.join(signatures.select("id", "n_shingles"), "id").dropDuplicates(["id"]).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        for table, column in ((signatures, "nibbles"), (texts, "text")):
            for k in "ab":
                pairs = pairs.join(table.select(F.col("id").alias(k), F.col(column).alias(f"{column}_{k}")), k)
            if column == "nibbles":
                pairs = pairs.where(_agreement("nibbles_a", "nibbles_b") >= least_agreement(percent)).select("a", "b")
        return map_batches(pairs, _confirmed(size, percent), f"a {id_type}, b {id_type}").checkpoint()

    def unsettled(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        """``members`` with their component, for the keys whose members are in several."""
        placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "id"))
        span = placed.groupBy(key).agg(F.min("component").alias("least"), F.max("component").alias("most"))
        return placed.join(span.where("least < most").select(key), key)

    found = links(seats.where("head < id").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct())
    groups = connected_components(found)

    mixed = unsettled(seats, groups, "band").select("id").distinct()
    rare = _rare_shingles(texts.join(mixed, "id", "left_semi"), size, percent, id_type).checkpoint()
    for to_first in (True, False):
        holders = unsettled(rare, groups, "shingle").checkpoint()
        one, two = (holders.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in holders.columns if c != "shingle")) for k in "ab")
        if to_first:
            one = holders.groupBy("shingle").agg(F.min(F.struct("id", "component", "n_shingles", "room")).alias("first"))
            one = one.select("shingle", *(F.col(f"first.{c}").alias(f"{c}_a") for c in ("id", "component", "n_shingles", "room")))
        enough = (100 + percent) * F.least("room_a", "room_b") >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
        apart = F.col("component_a") != F.col("component_b")
        pairs = one.join(two, "shingle").where((F.col("id_a") < F.col("id_b")) & apart & enough)
        found = found.union(links(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()))
        groups = connected_components(found)

    classes = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        *prints, F.coalesce("component", "class").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", *prints)
        .join(classes, prints, "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(f"`{id_col}`") == F.col("component_id"), F.lit(True)))
    )
