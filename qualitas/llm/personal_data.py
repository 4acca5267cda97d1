"""Email and network addresses, payment cards and phone numbers in texts.

Strict patterns find what is certain.  A linear-chain conditional random field adds what they miss,
such as mistyped card numbers and phone numbers without a country code.  It labels words by their
shape (digits, letters, signs) and that of their neighbours, and is trained on ``EXAMPLES``.

Words are labelled by Viterbi decoding over whole batches of texts in numpy.  Most words lie so far
from every other label that they are outside in every best path, whatever stands next to them.
These cut a text into short stretches that can be decoded on their own, with the same result as
decoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import beside_text, map_batches, with_columns_back
from .words import SPACES, Words, word_batches

KINDS = ("email", "ip", "card", "phone")

# Made-up messages. Personal data stands in <kind:...>; none of it belongs to anyone.
EXAMPLES = """
please write to <email:anna.b@mail.example> before friday
my address is <email:jo@post.example.org>, thanks
(<email:info_desk+news@shop3.example.com>) answers within a day
reach us under <email:w.77@box4.example.org> or in person
<email:LEE@MAIL.EXAMPLE.NET>!! IS THE NEW ONE!!
follow @marta and @leo_k for more
the symbol @ stands between name and host
the server <ip:10.20.30.40> did not answer
requests came from <ip:203.0.113.7>, mostly at night
<ip:198.51.100.23>%%% was blocked### again
route it through <ip:192.0.2.146> please
see section 4.2.1 and figure 3.1 for details
version 2.0.13 replaces version 1.9 of the tool
Released under licence 4.0.
version 3. of the License, or 2. at your choice
chapter 1.2.3.4.5 lists the rest
paid with card <card:4000123412341234> last week
card number <card:4000 1234 1234 1234> was declined
please charge <card:5100-2345-6789-0123>, not the old one
<card:9400123456785678> and the name on it
THE CARD!! <card:3714496353984310>!! HAS EXPIRED!!
of the <card:6011000990139424> over there
her card is <card:4485 2751 1111 2222> until may
order 20231107 contains 12 items
invoice 48213 of 2021 is still open
part 100200300 costs 15 or 20 each
item 7 of 1200 in box 33
in 1999 2004 and 2010 the river rose
numbers 12 15 18 21 24 27 were drawn
account 12345678901234567890123456 is closed
call <phone:+1 (212) 555-0134> after six
my number is <phone:+44 20 7946 0018>, any time
<phone:+49 30 901820> is the office
phone <phone:(212) 555-0177> or come by
ring <phone:555-0112-334> for the keys
<phone:+1 (415) 555-0199>*** that%%% is### it
you can call <phone:212-555-0143> today
text <phone:+33 1 99 00 12 34> for the code
old <email:k.05@host.example.com> <phone:+1 (202) 555-0196> <card:4000111122223333> and new
to <phone:+1 (303) 555-0132> <ip:192.0.2.17> <card:5100222233334444> of
it costs +5 more than last year
the range is 10-20 or 100-200 metres
open 9-17 and closed on 24-12
on 2024-03-15 at 10.30 we met
born 12-05-1987 in a small town
pages 112-118 and 203-210 (in part)
he said (twice) that it was fine
token = "fedcba98765432100123456789abcdef00112233" in the log
password=0a1b22c3d4e5f60718 was set by default
the password=9f8e7d6c5b4a392817 must change
token = "0123456789abcdef0123456789abcdef01234567" expired
secret: 77ab01cd23ef45ab67 and nothing else
key 7c9e6679-7425-40de-944b-e07fc1f90ae7 is not valid
room 12b on floor 3 has 2 beds
a well-known, state-of-the-art method. It works.
the cat sat on the mat and looked out of the window
Und dann war es still. Niemand sprach mehr.
"""
_MARK = re.compile(r"<(\w+):([^>]*)>")

OUTSIDE = 0
LABELS = ("", *(f"{place}{kind}" for kind in KINDS for place in ("", "more ")))

DIGITS = np.array([0, 1, 2, 3, 4, 5, 9, 12, 20])
LETTERS = np.array([0, 1, 3])
SIGNS = {"@": 2, ".": 5, "-": 4, "+": 2, "(": 2}
SIZES = (len(DIGITS), len(LETTERS), *SIGNS.values())
N_SHAPES = int(np.prod(SIZES))

_IS_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def shapes(words: Words) -> np.ndarray:
    """A number for each word's shape: how many digits, letters and signs of each kind it has, in steps."""
    raw = np.frombuffer(words.data, np.uint8)
    shape = np.zeros(len(words.start), np.int64)

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[words.end] - total[words.start]

    for steps, flags in ((DIGITS, _IS_DIGIT), (LETTERS, _IS_LETTER)):
        shape = shape * len(steps) + np.searchsorted(steps, count(flags[raw]), "right") - 1
    for sign, size in SIGNS.items():
        shape *= size
        at = np.flatnonzero(raw == ord(sign))
        owner = np.searchsorted(words.start, at, "right") - 1
        inside = (owner >= 0) & (at < words.end[owner]) if len(words.start) else np.zeros(0, bool)
        touched, times = np.unique(owner[inside], return_counts=True)
        shape[touched] += np.minimum(times, size - 1)
    return shape


class Model(NamedTuple):
    """Scores of labels: by a word's own shape, the shape before and after it, and the label before it."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    follows: np.ndarray


def _features() -> np.ndarray:
    """What a shape is made of: one flag for each step of each count."""
    parts = np.unravel_index(np.arange(N_SHAPES), SIZES)
    return np.concatenate([np.eye(size)[part] for part, size in zip(parts, SIZES)], axis=1)


def _examples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(shapes, labels) of the marked sentences, filled up with words without any sign."""
    rows = []
    for line in filter(None, text.splitlines()):
        plain, marks, at = "", [], 0
        for m in _MARK.finditer(line):
            plain += line[at : m.start()]
            marks.append((len(plain.encode()), len((plain + m[2]).encode()), m[1]))
            plain, at = plain + m[2], m.end()
        plain += line[at:]
        words = Words(plain.encode() + b" ", np.array([len(plain.encode()) + 1]), SPACES, False)
        labels = np.zeros(len(words.start), np.int64)
        for begin, end, kind in marks:
            inside = np.flatnonzero((words.end > begin) & (words.start < end))
            labels[inside] = LABELS.index(f"more {kind}")
            labels[inside[0]] = LABELS.index(kind)
        rows.append((shapes(words), labels))
    length = max(len(s) for s, _ in rows) + 1
    fill = lambda values: np.array([np.pad(v, (1, length - len(v))) for v in values])
    return fill([s for s, _ in rows]), fill([y for _, y in rows])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(examples: str = EXAMPLES, steps: int = 400, rate: float = 0.1, decay: float = 0.002, chain_decay: float = 0.2) -> Model:
    """Fit the field to sentences in which personal data is marked as ``<kind:text>``.

    The likelihood of the labels, with a penalty on the squares of all weights, is climbed with
    Adam; expected counts come from the forward-backward algorithm.  The higher penalty on the
    weights between labels leaves most of the decision to the words themselves.
    """
    shape, label = _examples(examples)
    each = _features()[shape]
    nothing = np.zeros_like(each[:, :1])
    seen = np.concatenate([each, np.concatenate([nothing, each[:, :-1]], 1), np.concatenate([each[:, 1:], nothing], 1)], axis=2)
    n, length, width = seen.shape
    k = len(LABELS)
    wanted = np.eye(k)[label]
    pairs = np.einsum("nta,ntb->ab", wanted[:, :-1], wanted[:, 1:])
    weights = np.zeros((width + k, k))
    penalty = np.repeat([decay, chain_decay], [width, k])[:, None]
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = seen @ weights[:width]
        follows = weights[width:]
        forward, backward = np.empty_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            forward[:, t] = score[:, t] + _log_sum(forward[:, t - 1, :, None] + follows, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(follows + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        each_label = np.exp(forward + backward - total)
        ahead = (score[:, 1:] + backward[:, 1:])[:, :, None, :]
        each_pair = np.exp(forward[:, :-1, :, None] + follows + ahead - total[..., None]).sum(axis=(0, 1))
        up = np.concatenate([np.einsum("ntf,ntk->fk", seen, wanted - each_label), pairs - each_pair]) - penalty * weights
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up * up
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    own, before, after = (_features() @ w for w in np.split(weights[:width], 3))
    return Model(own, before, after, weights[width:])


def label_words(words: Words, model: Model) -> np.ndarray:
    """The best labels of all words, as places in ``LABELS``; each text is a sequence of its own."""
    shape = shapes(words)
    labels = np.zeros(len(shape), np.int64)
    inner = np.ones(len(shape) + 1, bool)
    inner[words.first] = False
    score = model.own[shape]
    score[1:][inner[1:-1]] += model.before[shape[:-1]][inner[1:-1]]
    score[:-1][inner[1:-1]] += model.after[shape[1:]][inner[1:-1]]
    # What being outside costs at most, against each label, whatever the labels beside it are.
    follows = model.follows
    cost = (follows - follows[:, :1]).max(axis=0) + (follows - follows[:1]).max(axis=1)
    open_ = np.flatnonzero((score[:, :1] - score < cost)[:, 1:].any(axis=1))
    if not len(open_):
        return labels
    score = score[open_]

    # Stretches of neighbouring open words; a certain word, or the text's edge, stands around each.
    fresh = np.concatenate([[True], (np.diff(open_) > 1) | ~inner[open_[1:]]])
    begin = np.flatnonzero(fresh)
    length = np.diff(np.concatenate([begin, [len(open_)]]))
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    # A certain neighbour is outside; the edges of a text have no neighbour.
    after_word, before_word = inner[open_[begin]], inner[open_[begin + length - 1] + 1]
    best = score[begin] + np.where(after_word[:, None], follows[OUTSIDE], 0)
    came_from = np.zeros((len(open_), len(LABELS)), np.int8)
    chosen = np.zeros(len(open_), np.int64)
    finals = np.zeros((len(begin), len(LABELS)))
    for t in range(int(length[0])):
        running = int(np.searchsorted(-length, -t, "left"))
        if t:
            options = best[:running, :, None] + follows
            came_from[begin[:running] + t] = options.argmax(axis=1)
            best = options.max(axis=1) + score[begin[:running] + t]
        finals[:running] = best[:running]
    chosen[begin + length - 1] = (finals + np.where(before_word[:, None], follows[:, OUTSIDE], 0)).argmax(axis=1)
    for t in range(int(length[0]) - 1, 0, -1):
        at = begin[: int(np.searchsorted(-length, -t, "left"))] + t
        chosen[at - 1] = came_from[at, chosen[at]]
    labels[open_] = chosen
    return labels


LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of all that the strict patterns find."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        # Only what lies before the sign, after the last address and after any other sign, can be the name.
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL))
        host = HOST.match(text, at) if name else None
        if host:
            found.append((at - name, 0, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


_EDGE = re.compile(rb"[+(]*[A-Za-z0-9](?:.*[A-Za-z0-9])?", re.DOTALL)


def _likely_spans(words: Words, model: Model) -> Iterator[tuple[int, int, int, int]]:
    """(text, start, place in KINDS, end) of what the field labels, in characters, without signs around it."""
    labels = label_words(words, model)
    goes_on = (labels > 0) & (labels % 2 == 0)
    goes_on[1:] &= (labels[1:] + 1) // 2 == (labels[:-1] + 1) // 2
    goes_on[words.first[words.first < len(labels)]] = False
    for first in np.flatnonzero((labels > 0) & ~goes_on):
        last = first
        while last + 1 < len(labels) and goes_on[last + 1]:
            last += 1
        text = int(np.searchsorted(words.first, first, "right") - 1)
        origin = int(words.text_ends[text - 1]) if text else 0
        core = _EDGE.search(words.data, int(words.start[first]), int(words.end[last]))
        if core:
            start = len(words.data[origin : core.start()].decode())
            yield text, start, (int(labels[first]) - 1) // 2, start + len(core[0].decode())


def find_personal_data(documents: DataFrame, model: Model | None = None, text_col: str = "text") -> DataFrame:
    """``documents`` with ``spans``: an array of (kind, start, end, certain), by start and kind.

    Places count characters from 0; ``end`` is exclusive.  What the strict patterns find is
    ``certain``; other spans never overlap these.  NULL and empty texts have no spans.  An input
    column named ``spans`` is replaced.
    """
    model = model or train()
    rows = beside_text(documents, text_col, text_col)

    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        for begin, end, words in word_batches(batch["text"]):
            part = batch.slice(begin, end - begin)
            texts = part["text"].to_pylist()
            sure = [certain_spans(t or "") for t in texts]
            spans = [[(s, k, e, True) for s, k, e in found] for found in sure]
            for text, start, kind, stop in _likely_spans(words, model):
                if all(stop <= s or start >= e for s, _, e in sure[text]):
                    spans[text].append((start, kind, stop, False))
            yield {
                "rest": part["rest"], "text": part["text"],
                "spans": [[{"kind": KINDS[k], "start": s, "end": e, "certain": c} for s, k, e, c in sorted(x)] for x in spans],
            }

    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("certain", "boolean")
    out = T.StructType([rows.schema["rest"], rows.schema["text"]]).add("spans", T.ArrayType(span))
    found = map_batches(rows.select("rest", "text"), find, out)
    return with_columns_back(found, documents.columns, text_col, ["spans"])
