"""Toxicity scores from how well a text compresses with two dictionaries.

One zstandard dictionary holds what toxic texts repeat, the other what ordinary
texts repeat.  A window of a few words that compresses better with the toxic
dictionary contains toxic language.  Both dictionaries end with the same common
words, so ordinary wording compresses alike with either and does not disturb the
difference.

Toxic texts are mostly ordinary words, so the toxic dictionary is made of those
word beginnings that clearly more toxic than ordinary documents contain.  They
also cover inflected forms.  Letters are written so that a beginning is only
matched at the beginning of a word.  A logistic curve turns the number of better
compressed windows into a probability; it is fitted on documents that the
dictionaries used for it have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import beside_text, map_batches, with_columns_back

WINDOW = 8
#: Letters of the shortest word beginning that is compared, with the blank before it.
SHORTEST = 5
#: A text uses a word beginning often if at least one of so many words has it.
OFTEN = 200
COMMON_BYTES = 4000
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SETTINGS = {
    "window_log": 17,
    "chain_log": 12,
    "hash_log": 14,
    "search_log": 3,
    "min_match": SHORTEST,
    "target_length": 0,
    "strategy": zstandard.STRATEGY_LAZY,
    "write_content_size": False,
    "write_checksum": False,
    "write_dict_id": False,
}


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def _word_pairs(text: str | None) -> set[tuple[bytes, bytes]]:
    words = normal_words(text)
    return set(zip([b"", *words], words))


def _beginnings(texts: Sequence[set[tuple[bytes, bytes]]], wanted: Container[bytes] | None = None) -> Iterator[tuple[list, int]]:
    """Per text: the ``wanted`` beginnings of each word that has any, and the number of words.

    Words that follow the same word as in an earlier text are left out, so a
    passage that was copied between documents counts once.
    """
    seen = set()
    for pairs in texts:
        new = pairs - seen
        seen |= new
        padded = (b" " + w + b" " for _, w in new)
        words = ([w[:n] for n in range(SHORTEST, len(w) + 1) if wanted is None or w[:n] in wanted] for w in padded)
        yield [w for w in words if w], len(new)


def _text_counts(texts: Iterable[tuple[list, int]]) -> Counter:
    """In how many texts each word beginning occurs, and in how many it occurs often."""
    texts_with = Counter()
    for words, length in texts:
        count = Counter(chain.from_iterable(words))
        texts_with.update((b, False) for b in count)
        texts_with.update((b, True) for b, n in count.items() if n >= max(2, length / OFTEN))
    return texts_with


def _surprise(toxic: int, ordinary: int, share: float) -> float:
    """Minus the logarithm of a bound on the chance that so many of these texts are toxic, if ``share`` of all are."""
    part = toxic / (toxic + ordinary)
    if part <= share:
        return 0.0
    rest = (1 - part) * log((1 - part) / (1 - share)) if part < 1 else 0.0
    return (toxic + ordinary) * (part * log(part / share) + rest)


def toxic_beginnings(toxic: Sequence[set], ordinary: Sequence[set]) -> list[bytes]:
    """Word beginnings that clearly more toxic than ordinary texts contain, or contain often; the clearest last.

    They are taken one after the other, and words with one of them no longer
    count for the next.  What chance alone would bring about among so many
    beginnings is not taken.
    """
    share = len(toxic) / (len(toxic) + len(ordinary))
    in_toxic = _text_counts(_beginnings(toxic))
    in_ordinary = _text_counts(_beginnings(ordinary, {b for b, _ in in_toxic}))
    least = log(len(in_toxic) + 1)
    clear = {use[0] for use, n in in_toxic.items() if _surprise(n, in_ordinary[use], share) > least}
    del in_toxic, in_ordinary
    groups = [list(_beginnings(texts, clear)) for texts in (toxic, ordinary)]
    chosen = []
    while True:
        in_toxic, in_ordinary = (_text_counts(texts) for texts in groups)
        ranked = ((_surprise(n, in_ordinary[use], share), len(use[0]), use[0]) for use, n in in_toxic.items())
        surprise, _, best = max(ranked, default=(0.0, 0, b""))
        if surprise <= least:
            return chosen[::-1]
        chosen.append(best)
        groups = [[([w for w in words if best not in w], n) for words, n in texts] for texts in groups]


def by_beginning(words: bytes) -> bytes:
    """Words between blanks, with each letter replaced by a checksum of its word up to there.

    So equal bytes mean words that begin alike, and the end of one word does not
    match the middle of another.
    """
    letters = np.frombuffer(words, np.uint8)
    at = np.arange(len(letters))
    blank = np.maximum.accumulate(np.where(letters == 32, at, 0))
    total = np.cumsum(letters * (2 * (at - blank) + 37))
    return (total - total[blank] + 32).astype(np.uint8).tobytes()


class Dictionaries:
    """The two dictionaries, trained on the word pairs of toxic and ordinary texts."""

    def __init__(self, toxic: Sequence[set], ordinary: Sequence[set]):
        count = Counter(w for pairs in ordinary for _, w in pairs)
        common = sorted(count, key=lambda w: (count[w], w))
        self.ordinary = (b" " + b" ".join(common) + b" ")[-COMMON_BYTES:]
        self.toxic = b"".join(toxic_beginnings(toxic, ordinary)) + self.ordinary

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(by_beginning(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            )
            for content in (self.ordinary, self.toxic)
        ]


def windows(words: list[bytes]) -> list[bytes]:
    """``words`` in windows, coded by their beginnings, a thousand windows at a time."""
    found = []
    for k in range(0, len(words), 1000 * WINDOW):
        text = b" " + b" ".join(words[k : k + 1000 * WINDOW]) + b" "
        blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        bounds, coded = [*blanks[:-1:WINDOW], blanks[-1]], by_beginning(text)
        found += [coded[begin : end + 1] for begin, end in zip(bounds, bounds[1:])]
    return found


def features(texts: Sequence[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: a constant, how many windows there are, how many the toxic dictionary shortens, and their share."""
    out = np.zeros((len(texts), 4))
    out[:, 0] = 1
    for i, text in enumerate(texts):
        words = normal_words(text)
        if not words:
            continue
        parts = windows(words)
        plain, toxic = ([len(c) for c in z.multi_compress_to_buffer(parts, threads=1)] for z in compressors)
        shorter = np.greater(plain, toxic)
        out[i, 1:] = np.log1p(len(parts)), np.log1p(shorter.sum()), np.sqrt(shorter.mean())
    return out


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries | None
    weights: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        if self.dictionaries is None:
            return np.full(len(texts), self.weights[0])
        return _probability(features(texts, self.dictionaries.compressors()) @ self.weights)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic_fit(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights by Newton's method, until they stand still.  Row i counts ``counts[i]`` times."""
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    while True:
        p = _probability(x @ weights)
        step = np.linalg.solve(x.T * (counts * p * (1 - p)) @ x + penalty, x.T @ (counts * (y - p)) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            return weights


def fit_toxicity(
    texts: Sequence[str | None], toxic: Sequence[int], stands_for: tuple[float, float] = (1.0, 1.0)
) -> ToxicityModel:
    """Train on labelled texts.  With labels of one class only, every score is that class's smoothed share.

    ``stands_for`` tells for how many labelled texts an ordinary and a toxic one
    of a sample stand, so that scores are probabilities among all of them.
    """
    y = np.asarray(toxic)
    if len(set(toxic)) < 2:
        return ToxicityModel(None, np.array([(y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.0]))
    words = [_word_pairs(t) for t in texts]

    def trained(on: np.ndarray) -> Dictionaries:
        return Dictionaries(*([words[i] for i in np.flatnonzero(on & (y == k))] for k in (1, 0)))

    half = np.zeros(len(y), bool)
    for k in (0, 1):
        half[np.flatnonzero(y == k)[::2]] = True
    x = np.zeros((len(y), 4))
    for fold in (half, ~half):
        if all((fold & (y == k)).any() for k in (0, 1)):
            x[~fold] = features([texts[i] for i in np.flatnonzero(~fold)], trained(fold).compressors())
    x[:, 0] = 1
    counts = np.asarray(stands_for, float)[y]
    return ToxicityModel(trained(np.ones(len(y), bool)), _logistic_fit(x, y, counts / counts.mean()))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    per_class: int = 1500,
    longest: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``per_class`` documents of each label, picked by a hash of their id.

    ``usable`` restricts the rows of ``labels`` that may be learned from.  The
    bound keeps the training set small enough for one machine, and so does
    ``longest``: texts of more characters are scored but not learned from.  Where it leaves
    out documents of a label, the others count for them, so a score means the same
    for any number of labels.  NULL labels and ids are left out, and an id counts once, with the
    smallest of its texts.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    labelled = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    stands_for = tuple(max(1.0, labelled.get(k, 0) / per_class) for k in (0, 1))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    texts = texts.where(F.coalesce(F.char_length("text"), F.lit(0)) <= longest)
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    rows = rows.orderBy(F.xxhash64("id"), "id").collect()
    return fit_toxicity([r.text for r in rows], [r.label for r in rows], stands_for)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``documents`` with the probability, from 0 to 1, that a text is toxic.

    Only the text is looked at, all of it.  NULL and empty texts get the score of
    a text without toxic language.  An input column named ``score_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = documents.columns
    df = beside_text(documents, text_col, text_col).drop("id")

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        scores = shared.value.scores(batch["text"].to_pylist())
        yield {"rest": batch["rest"], "text": batch["text"], score_col: scores}

    out = T.StructType([df.schema["rest"], df.schema["text"]]).add(score_col, "double")
    return with_columns_back(map_batches(df, rows, out), columns, text_col, [score_col])
