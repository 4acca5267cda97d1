"""Named jobs that apply the operators of this package to the tables of a folder.

Each takes a session and the folder that holds the tables as Parquet and returns one row per
document, page or conversation, with digests of long results in place of the results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import job_dir
from .benchmark_overlap import remove_benchmark_passages
from .conversation_repair import repair_conversations
from .frames import digests_in_order
from .near_duplicates import near_duplicate_groups
from .packing import pack_documents
from .personal_data import KINDS, find_personal_data
from .quality_rules import SPACE, judge_quality
from .repeated_passages import remove_repeated_passages
from .reply_trees import format_reply_trees, read_loss_text, read_turns
from .token_counts import count_tokens
from .toxicity import score_toxicity, train_toxicity
from .url_filter import Rule, filter_urls
from .web_archives import read_archives, write_archives

TOXIC_FROM = 0.7
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    cleaned = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE}]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document in a lower-case vocabulary, and whether it exceeds a context of 2048."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels and open to a test on the rest."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(documents, _table(spark, root, "labels"), usable=~held_out)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    packed = pack_documents(documents, tokenizer_path("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation, summed up by what can be read back from it."""
    texts = format_reply_trees(messages).withColumn("turns", read_turns(F.col("text")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = read_loss_text(F.col("text"), F.col("loss_spans"))
    return texts.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to three quarters or more."""
    return near_duplicate_groups(_table(spark, root, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to packaged web archives and read back from them."""
    pages = _table(spark, root, "pages")
    records = read_archives(write_archives(pages, job_dir(spark, "web-archives", root)))
    id_type = pages.schema["page_id"].dataType
    as_id = {c: F.when(F.col(c) != "", F.col(c)).cast(id_type) for c in ("id", "refers_to")}
    return records.select(
        as_id["id"].alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), as_id["refers_to"].alias("refers_to")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and whether it passes all rules."""
    judged = judge_quality(_table(spark, root, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("broken_limits") == 0)).alias("kept"), "broken_limits",
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    cleaned = remove_benchmark_passages(documents, _table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character model."""
    judged = filter_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def repaired_conversations(ids: DataFrame, messages: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``ids``, and a digest of its repaired turns."""
    turns, report = repair_conversations(messages)
    digests = digests_in_order(turns, "conversation", ["block", "step"], F.concat("role", F.lit(":"), "text"))
    found = ids.select("conv_id").distinct().join(report.join(digests, "conversation", "left").withColumnRenamed("conversation", "conv_id"), "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of what is certain, and all places."""
    found = find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(certain), 256).alias("base_sha256"), listed("spans").alias("spans"))
