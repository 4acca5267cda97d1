"""Training sequences of power-of-two lengths.

A document's token ids are cut into pieces of the maximum length and, for what
remains, one piece for each binary digit of its length.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of equal length form a bucket, from which a trainer draws batches.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .frames import beside_text, map_batches
from .token_counts import byte_letters

#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level vocabulary as an encoder that gives the same ids several times faster.

    The encoder takes ids as merge ranks, so the vocabulary must number its
    merges in order; any other is refused.
    """
    settings = json.loads(tokenizer_json)
    model, splitter = settings["model"], settings["pre_tokenizer"]
    number = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in settings["added_tokens"]}
    ranks = {bytes(number[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    merged = [ranks[bytes(number[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
    if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or settings["normalizer"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level vocabulary with its merges numbered in order")
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of whole texts."""

    def __init__(self, tokenizer_json: str):
        self.fast, self.json = byte_pair_encoding(tokenizer_json), tokenizer_json

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            # Its pattern search gives up on about a million blanks in a row.
            return Tokenizer.from_str(self.json).encode(text, add_special_tokens=False).ids


_encoders: dict[int, TextEncoder] = {}


def binary_pieces(total: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of pieces whose lengths are powers of two up to ``longest``, longest first."""
    start, length = 0, longest
    while start < total:
        while length > total - start:
            length //= 2
        yield start, length
        start += length


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    longest: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per sequence: (id, start, ids, length, doc_tokens, sequence_id).

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers,
    ``start`` the position of the first of them in the document and
    ``doc_tokens`` the document's number of ids.  A document's ids are those of
    its text followed by ``end_id``.  ``longest`` must be a power of two.

    NULL and empty texts consist of ``end_id`` alone.  Every input row is packed,
    also one that repeats another or has a NULL id.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    shared, key = documents.sparkSession.sparkContext.broadcast(content), zlib.crc32(content.encode())

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        if key not in _encoders:  # kept for the tasks that a worker process serves later
            _encoders[key] = TextEncoder(shared.value)
        found = []
        for row, text in enumerate(batch["text"].to_pylist()):
            ids = [*_encoders[key].ids(text or ""), end_id]
            data = np.array(ids, "<u4").tobytes()
            found += [(row, s, n, len(ids), data[4 * s : 4 * (s + n)]) for s, n in binary_pieces(len(ids), longest)]
        row, start, length, total, pieces = zip(*found)
        yield {id_col: batch["id"].take(pa.array(row)), "start": start, "length": length, "doc_tokens": total, "ids": pieces}

    out = T.StructType([T.StructField(id_col, documents.schema[id_col].dataType)])
    out = out.add("start", "long").add("length", "long").add("doc_tokens", "long").add("ids", "binary")
    texts = beside_text(documents, id_col, text_col).select("id", "text")
    return map_batches(texts, rows, out).withColumn("sequence_id", F.monotonically_increasing_id())
