"""Token counts by byte-pair merging, without producing token ids.

For a word-based byte-pair vocabulary the tokens of a text are the tokens of its
words, so each distinct word is merged once and its count is remembered.  A word
starts as one symbol per byte.  A heap holds its adjacent pairs that the
vocabulary can merge, a linked list its symbols; the pair with the lowest rank is
merged until the heap is empty.  Every merge leaves one symbol less.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .frames import beside_text, map_batches, with_columns_back

REMEMBERED = 600_000
LONG = 100


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 as it is, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeTable:
    """What a tokenizer file says about splitting and merging lower-cased words."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {tuple(p): rank for rank, p in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in settings["added_tokens"]]
        kinds = [n["type"] for n in (settings.get("normalizer") or {}).get("normalizers", [])]
        splits = [p for p in (settings["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        if kinds != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not self.word_end:
            raise ValueError("not a vocabulary of lower-cased words with word ends")
        self.pattern = splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair can be merged."""
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    left, right = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
    heapq.heapify(heap)
    count = len(symbols)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = right[i]
        if j < 0 or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j], right[i] = pair[0] + pair[1], "", right[j]
        if right[i] >= 0:
            left[right[i]] = i
        count -= 1
        for a, b in ((left[i], i), (i, right[i])):
            if a >= 0 and b >= 0 and (new := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[new], a, new))
    return count


class Remembered(dict):
    """A function of a string with its results for short strings, forgotten when there are too many."""

    def __init__(self, function: Callable[[str], int]):
        self.function = function

    def __missing__(self, key: str) -> int:
        value = self.function(key)
        if len(key) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens of texts; remembers pieces between blanks and, without their punctuation, words."""

    def __init__(self, table: MergeTable):
        self.table, self.letters = table, byte_letters()
        self.words = regex.compile(table.pattern)
        self.special = regex.compile("|".join(map(regex.escape, table.special)) or r"(?!)")
        self.by_word, self.by_piece = Remembered(self.word), Remembered(self.piece)

    def word(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.table.word_end
        return merged_length(symbols, self.table.ranks)

    def piece(self, piece: str) -> int:
        if piece.isascii() and piece.isalpha():
            return self.by_word[piece.lower()]
        parts = self.special.split(piece)
        count = len(parts) - 1
        for part in parts:
            # Letter by letter: a capital sigma at a word's end has no special form here.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            count += sum(map(self.by_word.__getitem__, self.words.findall(part)))
        return count

    def text(self, text: str | None) -> int:
        return sum(map(self.by_piece.__getitem__, (text or "").replace("\n", " ").split(" ")))


_counts: dict[int, TokenCounter] = {}


def count_tokens(documents: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer_file`` is a JSON file of a byte-pair vocabulary over lower-cased
    words; it is read here and sent to the tasks.  The count is that of the text
    alone, without begin and end tokens.  A special token's string inside a text
    counts as that one token.

    NULL texts count as empty: no bytes, no tokens.  Input columns with the names
    of the added ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    table, key = documents.sparkSession.sparkContext.broadcast(MergeTable(content)), zlib.crc32(content.encode())
    df = beside_text(documents, text_col, text_col).drop("id")

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        # A worker process serves many tasks and keeps what it has counted.
        if key not in _counts:
            _counts.clear()
            _counts[key] = TokenCounter(table.value)
        count = _counts[key].text
        yield {
            "rest": batch["rest"],
            "text": batch["text"],
            "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0),
            "n_tokens": [count(t) for t in batch["text"].to_pylist()],
        }

    out = T.StructType([df.schema["rest"], df.schema["text"]]).add("n_bytes", "long").add("n_tokens", "long")
    return with_columns_back(map_batches(df, rows, out), documents.columns, text_col, ["n_bytes", "n_tokens"])
