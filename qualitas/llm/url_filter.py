"""URL filter: explicit rules first, a character model for the rest.

URLs that a rule accepts and URLs that a rule rejects each train a Markov model
over characters.  The model of order two falls back smoothly on orders one and
zero where a context is rare.  A URL is judged by the difference of its two log
likelihoods per character.

Within a word, such as a part of the host or path, the context is the whole word
so far, as long as other URLs have it too; else the model of order two decides.
Characters are reduced to an alphabet of fixed size, so the model of order two is
a table of at most ``len(ALPHABET) ** 3`` chances.  The words are a table in Spark
that grows with the URLs.
Everything runs as DataFrame expressions and aggregates.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import shared_dir

#: ``0`` stands for any digit, ``~`` for any character not listed and for the time before the first one.
ALPHABET = "~0" + string.ascii_lowercase + "./-_?=&#%:"
SMOOTHING = 2.0
#: Characters before the last one that a context reaches back in a very long word.
LONGEST = 32


@dataclass(frozen=True)
class Rule:
    """Accepts or blocks a host with its subdomains, for paths that begin with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty for NULL and for text without ``://``."""
    colon = F.instr(url, "://")
    after = F.when(colon > 0, F.substr(url, colon + 3))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _known(url: Column) -> Column:
    """Two unknown characters and then the URL, in characters of the alphabet."""
    known = F.regexp_replace(F.regexp_replace(_lower(url), "[0-9]", "0"), "[^0a-z./_?=&#%:-]", "~")
    return F.concat(F.lit("~~"), known)


def _place(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character) - 1


def _codes(places: Column) -> Column:
    """For each character the number of the three-character sequence that it ends.

    ``places`` must be a plain column: the function refers to it for every element.
    """
    size = len(ALPHABET)
    triples = F.transform(places, lambda c, i: (F.get(places, i - 2) * size + F.get(places, i - 1)) * size + c)
    return F.slice(triples, 3, F.greatest(F.size(triples) - 2, F.lit(0)))


def _chances(codes: DataFrame) -> dict[str, list[float]]:
    """Per sequence, P(character | two before it) among accepted and among rejected URLs; 1 if no URL has it.

    ``codes`` has (codes, action).  Spark counts the sequences; the counts are a
    table of fixed size, from which the smoothed chances are worked out here.
    """
    size = len(ALPHABET)
    counts = codes.select(F.explode("codes").alias("code"), "action").groupBy("code")
    counts = counts.agg(*(F.count(F.when(F.col("action") == a, 1)).alias(a) for a in ("allow", "block"))).collect()
    chances = {}
    for action in ("allow", "block"):
        chances[action] = [1.0] * size**3
        seen = {r.code: r[action] for r in counts}
        pairs, befores, contexts, lasts = Counter(), Counter(), Counter(), Counter()
        for code, n in seen.items():
            lasts[code % size] += n
            pairs[code % size**2] += n
            befores[code // size % size] += n
            contexts[code // size] += n
        total = sum(lasts.values())
        for code, n in seen.items():
            chance = (lasts[code % size] + 1) / (total + size)
            chance = (pairs[code % size**2] + SMOOTHING * chance) / (befores[code // size % size] + SMOOTHING)
            chance = (n + SMOOTHING * chance) / (contexts[code // size] + SMOOTHING)
            chances[action][code] = chance
    return chances


def _table(numbers: Iterable[float]) -> Column:
    return F.split(F.lit(" ".join(f"{n:.4g}" for n in numbers)), " ").cast("array<double>")


def _longer_contexts(urls: DataFrame, chances: dict[str, list[float]]) -> DataFrame:
    """(known, longer): what contexts of three and more characters add to the log-likelihood difference of a URL.

    ``urls`` has (known, action).  Each word is taken with the separators around
    it.  One occurrence of each sequence is left out of the counts, so that a URL
    the model learned from does not vouch for itself.
    """
    parts = F.split(F.regexp_replace("known", "([./_?=&#%:-])", "$1 $1"), " ")
    word = F.explode(F.filter(parts, lambda w: F.length(w) > 3)).alias("word")
    urls = urls.groupBy("known").agg(*(F.count_if(F.col("action") == a).alias(a) for a in chances))
    words = urls.select("known", *chances, word)
    counted = words.groupBy("word").agg(*(F.sum(a).alias(a) for a in chances))
    ends = counted.select("word", *chances, F.explode(F.sequence(F.lit(4), F.length("word"))).alias("end"))
    start = F.greatest(F.lit(1), F.col("end") - LONGEST)
    ends = ends.withColumn("sequence", F.substring("word", start, F.col("end") - start + 1))
    seen = ends.groupBy("sequence").agg(*(F.greatest(F.sum(a) - 1, F.lit(0)).alias(a) for a in chances))
    seen = seen.withColumn("context", F.expr("left(sequence, length(sequence) - 1)"))
    contexts = seen.groupBy("context").agg(*(F.sum(a).alias(f"all_{a}") for a in chances))
    contexts = contexts.where(" + ".join(f"all_{a}" for a in chances) + " > 0")
    code = F.lit(0)
    for back in (-3, -2, -1):
        code = code * len(ALPHABET) + _place(F.substring("sequence", back, 1))
    gain = {
        a: F.log((F.col(a) / F.get(_table(chances[a]), F.col("code")) + SMOOTHING) / (F.col(f"all_{a}") + SMOOTHING))
        for a in chances
    }
    gains = seen.withColumn("code", code).join(contexts, "context").select("sequence", (gain["allow"] - gain["block"]).alias("gain"))
    per_word = ends.select("word", "sequence").join(gains, "sequence").groupBy("word").agg(F.sum("gain").alias("gain"))
    return words.select("known", "word").join(per_word, "word").groupBy("known").agg(F.sum("gain").alias("longer"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` (allow or block).

    The longest fitting rule decides and is named in ``rule``.  Where none fits,
    the URL is allowed if its score, the log-likelihood difference per
    character, reaches a threshold.  The threshold lies between the average
    scores of accepted and rejected URLs, nearer to the one that varies less.

    NULL and empty URLs have no score and are allowed, as is every URL without a
    rule when the rules fit no URL of one kind.  Input columns with the names of
    the added ones are replaced.
    """
    added = ["host", "path", "rule", "url_score", "verdict"]
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added or c == url_col]
    df = pages.select(F.struct(*kept).alias("_row"), F.col(f"`{url_col}`").cast("string").alias("_url"))
    host, path = url_parts(F.col("_url"))
    df = df.withColumns({"host": host, "path": path})
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fitting = [(r, r.fits(F.col("host"), F.col("path"))) for r in ordered]
    df = df.withColumns(
        {
            "rule": F.coalesce(F.lit(None).cast("string"), *(F.when(fits, F.lit(r.name)) for r, fits in fitting)),
            "action": F.coalesce(F.lit(None).cast("string"), *(F.when(fits, F.lit(r.action)) for r, fits in fitting)),
            "known": _known(F.col("_url")),
        }
    )
    df = df.withColumn("places", F.transform(F.split("known", ""), _place)).withColumn("codes", _codes(F.col("places")))
    chances = _chances(df.select("codes", "action"))
    table = _table(math.log(a / b) for a, b in zip(chances["allow"], chances["block"]))
    total = F.aggregate("codes", F.lit(0.0), lambda sum_, code: sum_ + F.get(table, code))
    shared_dir(pages.sparkSession)
    longer = _longer_contexts(df.select("known", "action"), chances).checkpoint()
    df = df.withColumn("total", total).join(longer, "known", "left")
    df = df.withColumn("url_score", F.try_divide(F.col("total") + F.coalesce("longer", F.lit(0.0)), F.size("codes")))
    bound = _threshold(df.where(F.col("action").isNotNull()))
    by_model = F.when(F.col("url_score") < bound, F.lit("block")).otherwise(F.lit("allow"))
    return df.withColumn("verdict", F.coalesce("action", by_model)).select("_row.*", *added)


def _threshold(scored: DataFrame) -> float:
    columns = [
        f(F.when(F.col("action") == a, F.col("url_score"))) for a in ("allow", "block") for f in (F.avg, F.stddev_pop)
    ]
    allow, allow_spread, block, block_spread = scored.agg(*columns).first()
    if allow is None or block is None:
        return -math.inf
    spread = allow_spread + block_spread
    return (allow * block_spread + block * allow_spread) / spread if spread else (allow + block) / 2
