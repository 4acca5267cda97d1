"""Quality rules from a threshold table, evaluated as built-in Spark expressions.

The table lists limits on length, symbols, stop words and lines.  It is compiled
into the columns of one projection; no user function runs and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \\t-\\r"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that with de la le les et un une des du der die das und den mit ist zu el los las en que y"
).split()

#: Expressions over the measured counts that a limit can apply to.
RATIOS = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
}


@dataclass(frozen=True)
class Limit:
    """A text fails when the ratio lies outside ``least`` to ``most``; None is open."""

    ratio: str
    least: float | None = None
    most: float | None = None


LIMITS = (
    Limit("chars_per_word", least=3, most=10),
    Limit("symbols_per_word", most=0.1),
    Limit("stop_word_share", least=0.05),
    Limit("repeated_line_share", most=0.3),
)


def _measures(text: Column) -> list[dict[str, Column]]:
    """Columns in steps; each step refers to columns of the steps before it."""
    words, runs, placed, places = (F.col(c) for c in ("_words", "_runs", "_placed", "_places"))

    def is_repeated(run: Column, i: Column) -> Column:
        before, after = F.get(placed, i - 1), F.get(placed, i + 1)
        return (i > 0) & (run["hash"] == before["hash"]) | F.coalesce(run["hash"] == after["hash"], F.lit(False))

    def has_word(line: Column) -> Column:
        return F.btrim(line, F.lit(SPACES)) != ""

    return [
        {
            "_words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
            "_lines": F.filter(F.split(text, "\n"), has_word),
            "word_chars": F.char_length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        },
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            "_runs": F.slice(
                F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                1,
                F.greatest(F.size(words) - 2, F.lit(0)),
            ),
        },
        {
            # Sorting brings equal runs together; a text without any needs no sorting.
            "_placed": F.when(
                F.size(F.array_distinct(runs)) < F.size(runs),
                F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))),
            )
        },
        {"_places": F.transform(F.filter(placed, is_repeated), lambda run: run["place"])},
        {
            "n_repeat_words": F.coalesce(
                F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))), F.lit(0)
            ).cast("long")
        },
    ]


def _broken(limit: Limit) -> Column:
    """True outside the limits; a ratio without a value breaks none."""
    ratio = F.try_divide(*(F.col(c) for c in RATIOS[limit.ratio].split(" / ")))
    sides = [ratio < limit.least] if limit.least is not None else []
    sides += [ratio > limit.most] if limit.most is not None else []
    return F.coalesce(reduce(Column.__or__, sides, F.lit(False)), F.lit(False))


def judge_quality(documents: DataFrame, limits: tuple[Limit, ...] = LIMITS, text_col: str = "text") -> DataFrame:
    """``documents`` with the counts that the rules use, and ``broken_limits``.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line), ``n_stop_words``, ``n_repeat_words`` (words in runs of three that the
    text has more than once) and ``broken_limits``, the ratios outside their
    limits.  Input columns with these names are replaced.

    NULL texts count as empty; a text without words breaks no limit.  Runs of
    three words are compared by a 64-bit hash within their text.
    """
    steps = _measures(F.coalesce(F.col("_text"), F.lit("")))
    added = [c for step in steps for c in step if not c.startswith("_")] + ["broken_limits"]
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in added or c == text_col]
    df = documents.select(F.col(f"`{text_col}`").cast("string").alias("_text"), F.struct(*rest).alias("_row"))
    for step in steps:
        df = df.withColumns(step)
    broken = F.array_compact(F.array(*(F.when(_broken(x), F.lit(x.ratio)) for x in limits)))
    return df.withColumn("broken_limits", broken).select("_row.*", *added)
