"""Personal data against plain patterns and plain Viterbi decoding. All addresses, cards and numbers are made up."""

import re

import numpy as np
import pyarrow as pa
import pytest

from qualitas.llm.personal_data import EXAMPLES, KINDS, LABELS, certain_spans, find_personal_data, label_words, shapes, train
from qualitas.llm.words import word_batches

TEXTS = [
    "write a.b@c.example or x@y@z.example.org., a@b.c_d@e.f, @no.name and me@host",
    "hosts 10.0.0.1 and 1.2.3.4.5.6.7.8, 256.1.1.1, 010.001.000.255 but 1.2.3",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1111, 4111111111111112, 5500000000000004.",
    "call +1 (212) 555-0134 or +49 30 123456, not +12 or +123456789012345678",
    "new +1 (202) 555-0177 4000123412341234 10.20.30.40 Ünïcode ß mail@host.example",
    "+" * 50 + "1" * 30 + " " + "9" * 5000,
    "a" * 200_000 + "@",
    "",
    None,
]


@pytest.fixture(scope="module")
def model():
    return train()


def plain_spans(text):
    """The patterns as they are read, one after the other."""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), KINDS.index(k), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found)


def test_certain_spans():
    for text in TEXTS:
        if text is not None and len(text) < 10_000:
            assert certain_spans(text) == plain_spans(text), text
    assert certain_spans(TEXTS[6]) == []


def test_stretches_give_the_labels_of_whole_texts(model):
    lines = re.sub(r"<\w+:([^>]*)>", r"\1", EXAMPLES).splitlines()
    texts = [" ".join(lines), *lines, "12 34 " * 40, "+1 (2) 3-4 5@6.7 " * 20, ""]
    for _, _, words in word_batches(pa.array(texts)):
        shape, expected = shapes(words), []
        for a, b in zip(words.first, words.first[1:]):
            if a == b:
                continue
            score = model.own[shape[a:b]].copy()
            score[1:] += model.before[shape[a : b - 1]]
            score[:-1] += model.after[shape[a + 1 : b]]
            best, steps = score[0], []
            for t in range(1, b - a):
                options = best[:, None] + model.follows
                steps.append(options.argmax(axis=0))
                best = options.max(axis=0) + score[t]
            path = [int(np.argmax(best))]
            for step in reversed(steps):
                path.append(int(step[path[-1]]))
            expected += reversed(path)
        assert label_words(words, model).tolist() == expected


def test_sentences_left_out_of_training_are_labelled():
    marked = [line for line in EXAMPLES.splitlines() if line]
    right = total = missed = 0
    for fold in range(4):
        model = train("\n".join(line for i, line in enumerate(marked) if i % 4 != fold))
        for line in marked[fold::4]:
            text = re.sub(r"<\w+:([^>]*)>", r"\1", line)
            kinds = {m for m in re.findall(r"<(\w+):", line)}
            for _, _, words in word_batches(pa.array([text])):
                found = {LABELS[k].removeprefix("more ") for k in label_words(words, model) if k}
            total += 1
            right += found == kinds
            missed += bool(kinds - found)
    assert right >= 0.8 * total and missed <= 0.15 * total


def test_documents(shared_spark, model):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x")]
    documents = shared_spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = find_personal_data(documents, model).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        sure = [(s.start, KINDS.index(s.kind), s.end) for s in r.spans if s.certain]
        assert sure == certain_spans(text)
        for s in r.spans:
            assert 0 <= s.start < s.end <= len(text)
            assert s.certain or all(s.end <= a or s.start >= b for a, _, b in sure)
        if r.doc_id == 4:
            # The strict pattern takes phone, card and address for one number, which is too long.
            assert [(s.kind, text[s.start : s.end], s.certain) for s in r.spans] == [
                ("phone", "+1 (202) 555-0177", False), ("card", "4000123412341234", False),
                ("ip", "10.20.30.40", True), ("email", "mail@host.example", True),
            ]
    assert find_personal_data(documents.where("false"), model).count() == 0
