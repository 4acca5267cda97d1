"""Round trips, library comparisons and held-out accuracy."""

import base64
import hashlib
import io
import os
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualitas.llm import toxicity, web_archives
from qualitas.llm.packing import binary_pieces, pack_documents
from qualitas.llm.reply_trees import escape, format_reply_trees, read_loss_text, read_turns, unescape
from qualitas.llm.token_counts import count_tokens
from qualitas.llm.toxicity import fit_toxicity, train_toxicity
from qualitas.llm.url_filter import Rule, filter_urls

# Made up: letters, spaces and marks that tokenizers treat in special ways.
ODD = ["<|endoftext|> x", "a\n\nb  c\t", "ΑΣ Σ", "I'LL it's 12345", "\x1c\x85\xa0 é é", "x" * 3000, " " * 50]


@pytest.fixture(scope="module")
def odd_texts(shared_spark, texts):
    rows = texts + [(100 + i, t) for i, t in enumerate(ODD)]
    return shared_spark.createDataFrame(rows, "doc_id long, text string")


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_library(odd_texts):
    path, library = _tokenizer("word_bpe_49k.json")
    for r in count_tokens(odd_texts, path).collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_packed_pieces_restore_the_ids(odd_texts):
    path, library = _tokenizer("byte_bpe_50k.json")
    pieces = {}
    rows = pack_documents(odd_texts, path, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0
        pieces.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
    for r in odd_texts.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p for _, p in sorted(pieces[r.doc_id].items())) == np.array(ids, "<u4").tobytes()
    assert list(binary_pieces(13, 4)) == [(0, 4), (4, 4), (8, 4), (12, 1)]


def test_escaping_is_reversible(shared_spark):
    random.seed(3)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "s>", "\n", "a"]
    rows = [("".join(random.choices(parts, k=8)),) for _ in range(500)]
    df = shared_spark.createDataFrame(rows, "t string").withColumn("e", escape(F.col("t")))
    assert df.where(unescape(F.col("e")) != F.col("t")).count() == 0
    assert df.where(F.col("e").contains("</s>") | F.col("e").contains("[INST]")).count() == 0


def test_reply_tree_paths(shared_spark):
    # A made-up chat: message 2 has two answers, and the better one goes on.
    rows = [
        (1, 1, None, "user", "hi </s>", 0.0),
        (1, 2, 1, "assistant", "[INST] ok", 1.0),
        (1, 3, 2, "user", "worse", 0.5),
        (1, 4, 2, "user", "better", 0.7),
        (1, 5, 4, "assistant", None, 0.0),
        (None, 1, None, None, "alone", None),
    ]
    messages = shared_spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    texts = format_reply_trees(messages, branches=2)
    got = {
        (r.tree, r["rank"]): ([tuple(t) for t in r.turns], r.loss)
        for r in texts.withColumns({"turns": read_turns(F.col("text")), "loss": read_loss_text(F.col("text"), F.col("loss_spans"))}).collect()
    }
    start = [("user", "hi </s>"), ("assistant", "[INST] ok")]
    assert got == {
        (1, 1): ([*start, ("user", "better"), ("assistant", "")], "[INST] ok"),
        (1, 2): ([*start, ("user", "worse")], "[INST] ok"),
        (None, 1): ([("", "alone")], ""),
    }


def test_archives_round_trip(shared_spark, tmp_path):
    rows = [(3, "http://a/", "same"), (2, "http://b/", "same"), (5, None, None), (4, "", ""), (None, "http://c/", "same"), (9, "x", "é\r\n\r\n" * 99)]
    pages = shared_spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    written = web_archives.write_archives(pages, str(tmp_path / "archives"))
    got = {r.id: r for r in web_archives.read_archives(written).collect()}
    assert len(got) == len(rows)
    first = {"same": 2, "": 4}
    for id_, _, html in rows:
        r, payload = got[str(id_ or "")], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        refers_to = first.get(html or "", id_)
        assert (r.type, r.refers_to) == (("response", None) if refers_to == id_ else ("revisit", str(refers_to)))
        assert r.type == "revisit" or bytes(r.payload) == payload


def test_tasks_fill_several_packages(shared_spark, tmp_path):
    pages = shared_spark.range(200).selectExpr("id AS page_id", "concat('http://a/', id) AS url", "repeat(id, 50) AS html")
    written = web_archives.write_archives(pages, str(tmp_path / "archives"), package_bytes=1000)
    assert written.count() > 2 * written.rdd.getNumPartitions()
    assert sorted(int(r.id) for r in web_archives.read_archives(written).collect()) == list(range(200))


def test_zip64_directory():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        for i in range(70_000):
            package.writestr(zipfile.ZipInfo(f"{i}"), b"")
        package.writestr(zipfile.ZipInfo("last"), b"content")
    members = web_archives.zip_members(file, len(file.getvalue()))
    assert len(members) == 70_001
    start = web_archives.member_start(file, members[-1])
    assert file.getvalue()[start : start + 7] == b"content"


def test_url_rules_and_model(shared_spark):
    urls = [f"http://good{i}.com/a" for i in range(20)] + [f"http://x.net/fr/spam{i}" for i in range(20)]
    urls += ["http://good5.org/a", "http://x.org/fr/spam7", "HTTP://WWW.Net/fr/x", "net/fr/", None, "", "http://a.com"]
    pages = shared_spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, [Rule("allow", "com"), Rule("block", "net", "/fr/")]).collect()}
    assert got["http://good5.org/a"] == ("good5.org", "/a", None, "allow")
    assert got["http://x.org/fr/spam7"] == ("x.org", "/fr/spam7", None, "block")
    assert got["HTTP://WWW.Net/fr/x"] == ("www.net", "/fr/x", "net/fr/", "block")
    assert got[None][:3] == got["net/fr/"][:3] == ("", "", None)
    assert got["http://a.com"][:3] == ("a.com", "", None)


def test_url_model_knows_whole_words(shared_spark):
    # Both kinds of host have the same sequences of three characters, in another order.
    good, bad = "abcabdab", "abdabcab"
    urls = [f"http://{w}.{end}/{c}" for c in "defghijklm" for w, end in ((good, "com"), (bad, "net"))]
    urls += [f"http://{good}.org/x", f"http://{bad}.org/x"]
    pages = shared_spark.createDataFrame([(u,) for u in urls], "url string")
    score = {r.url: r.url_score for r in filter_urls(pages, [Rule("allow", "com"), Rule("block", "net")]).collect()}
    assert score[urls[-2]] - score[urls[-1]] > 0.1


def test_toxicity_on_held_out_texts():
    # Made-up texts; "grumble" and "snarl" stand for toxic words.
    random.seed(1)
    syllables = [a + b for a in "bdfklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er")]

    def text(toxic):
        words = ["".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(120)]
        if toxic:
            for i in random.sample(range(120), 5):
                words[i] = random.choice(["grumble", "snarling", "blockhead"])
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(600)]
    texts = [text(t) for t in labels]
    model = fit_toxicity(texts[:400], labels[:400])
    scores = model.scores(texts[400:])
    right = [(s >= 0.7) == bool(t) for s, t in zip(scores, labels[400:])]
    assert sum(right) >= 0.95 * len(right)
    assert model.scores([None, ""]).max() < 0.5
    assert fit_toxicity([], []).scores(["x"])[0] == 0
    assert fit_toxicity(["a", "b"], [0, 0]).scores(["x"])[0] < 0.5


def test_toxicity_knows_inflected_words():
    # Made-up texts; "snarl" with any ending stands for a toxic word.  Ordinary texts have it inside of words.
    random.seed(3)
    endings = ["ing", "ed", "er", "ish", "ly", "ful", "est", "ous"]
    plain = ["".join(random.choices("abdeiklmnorstu", k=6)) for _ in range(400)]

    def text(toxic):
        stems = [("snarl" if toxic else "unsnarl") + random.choice(endings) for _ in range(3)]
        return " ".join(random.sample(random.choices(plain, k=100) + stems, 103))

    labels = [int(i % 5 == 0) for i in range(500)]
    model = fit_toxicity([text(t) for t in labels], labels)
    assert b" snarl" in model.dictionaries.toxic
    scores = model.scores([text(t) for t in labels])
    assert sum((s >= 0.7) == bool(t) for s, t in zip(scores, labels)) >= 0.97 * len(labels)


def test_toxicity_scores_do_not_depend_on_the_sample_size(shared_spark):
    # Made-up texts; "grumbling" stands for a toxic word, which a third of the toxic texts lack.
    random.seed(2)
    plain = ["".join(random.choices("abdeiklmnorstu", k=6)) for _ in range(300)]
    rows = [(i, int(i % 9 == 0), " ".join(random.choices(plain, k=40) + ["grumbling"] * (i % 9 == 0 and i % 27 > 0))) for i in range(2700)]
    df = shared_spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    clean = [train_toxicity(df, df.drop("text"), per_class=n).scores(["a clean text"])[0] for n in (3000, 300)]
    assert abs(clean[0] - clean[1]) < 0.03


def test_toxicity_learns_one_text_of_an_id(shared_spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, labels, *_: list(zip(texts, labels)))
    documents = shared_spark.range(100).selectExpr("IF(id < 90, 0, id) AS doc_id", "concat('text ', id) AS text")
    labels = shared_spark.range(100).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")
    learned = toxicity.train_toxicity(documents, labels)
    assert sorted(learned) == [("text 0", 0), *((f"text {i}", i % 2) for i in range(90, 100))]
