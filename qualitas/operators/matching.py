"""Probabilistic matching of patient registrations (Fellegi-Sunter).

The model learns, per compared field, how often two registrations of one
person agree (``m``) and how often two different people agree by chance
(``u``), and scores candidate id pairs with a match probability:

* ``m`` comes from known matches: re-extracts of one patient id, each older
  row compared with that id's latest registration (one pair per row).
* ``u`` comes from value frequencies: two random registrations agree on a
  field with probability ``sum(p_v ** 2)`` over its values.
* On exact agreement the chance is that of the agreed value itself, so a
  common name counts for less than a rare one.
* The chance that a random pair of ids is one person is fitted by EM over all
  id pairs (pairs outside the candidates count as non-matches), from a
  histogram of candidate pair weights, with ``m`` and ``u`` held fixed.

Candidates come from several exact blocking keys, taken from every registration
of an id, also earlier ones.  All ids that share a key are paired.  Each key holds
three fields, so that a placeholder birth date or a common name alone pairs nobody;
a field that may be misspelled takes part with its first or its last letter, since
one typo leaves one of them as it was.

Value frequencies, known-match agreement and the weight histogram are Spark
aggregates; only their few summary numbers reach the driver, and every pair
is scored in parallel by column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.operators.patients import latest_registrations, name_key, present
from qualitas.sources.storage import shared_dir

FIELDS = ("given_name", "family_name", "birth_date", "sex", "postcode")
# Blocking keys: registrations sharing all fields of a key become candidates.
BLOCKS = (
    ("birth_date", "family_name", "first of given_name"),
    ("birth_date", "family_name", "last of given_name"),
    ("birth_date", "family_name", "postcode"),
    ("birth_date", "given_name", "first of family_name"),
    ("birth_date", "given_name", "last of family_name"),
    ("birth_date", "given_name", "postcode"),
    ("given_name", "family_name", "postcode"),
)
# Names agree within this many single-character edits (typos); a family name
# also agrees with itself extended by a suffix.
NAME_EDITS = 1


def comparable_registrations(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """One normalized row per id, from its latest registration."""
    return _normalized(latest_registrations(patients, key), key)


def candidate_pairs(regs: DataFrame, key: str = "pnum", blocks: Sequence[Sequence[str]] = BLOCKS) -> DataFrame:
    """Distinct id pairs ``(id_a < id_b)`` sharing at least one blocking key."""
    def part(field: str) -> Column:
        side, _, name = field.rpartition(" of ")
        return {"": F.col(name), "first": F.left(name, F.lit(1)), "last": F.right(name, F.lit(1))}[side]

    keys = []
    for number, block in enumerate(blocks):
        filled = reduce(Column.__and__, [part(f).isNotNull() for f in block])
        keys.append(F.when(filled, F.xxhash64(F.lit(number), *map(part, block))))
    members = regs.select(key, F.explode(F.array_compact(F.array(*keys))).alias("block")).distinct()
    one, two = (members.withColumnRenamed(key, name) for name in ("id_a", "id_b"))
    return one.join(two, "block").where("id_a < id_b").select("id_a", "id_b").distinct()


def compare_pairs(
    pairs: DataFrame,
    regs: DataFrame | None,
    key: str = "pnum",
    left: DataFrame | None = None,
    right: DataFrame | None = None,
) -> DataFrame:
    """Agreement per field: 1 agree, 0 disagree, NULL when either side is missing.

    ``pairs`` holds ``id_a`` and ``id_b``; attributes come from ``regs`` (one
    row per id) or, for comparing rows that are not one per id, from ``left``
    (already keyed ``id_a``, joined row for row) and ``right`` (keyed by id).
    """
    if left is not None:
        a = left.select("id_a", *[F.col(c).alias(f"a_{c}") for c in FIELDS])
        joined = a.withColumn("id_b", F.col("id_a"))
    else:
        a = regs.select(F.col(key).alias("id_a"), *[F.col(c).alias(f"a_{c}") for c in FIELDS])
        joined = pairs.join(a, "id_a")
    source = right if right is not None else regs
    b = source.select(F.col(key).alias("id_b"), *[F.col(c).alias(f"b_{c}") for c in FIELDS])
    joined = joined.join(b, "id_b")

    def agree(field: str):
        left, right = F.col(f"a_{field}"), F.col(f"b_{field}")
        if field == "family_name":
            # A surname registered again with a suffix still agrees.
            extended = (F.length(left) >= 3) & (F.length(right) >= 3) & (left.startswith(right) | right.startswith(left))
            same = (F.levenshtein(left, right, NAME_EDITS) != -1) | extended
        elif field == "given_name":
            same = F.levenshtein(left, right, NAME_EDITS) != -1
        else:
            same = left == right
        return F.when(left.isNull() | right.isNull(), F.lit(None)).otherwise(same.cast("int"))

    return joined.select(
        "id_a",
        "id_b",
        *[agree(f).alias(f) for f in FIELDS],
        *[(F.col(f"a_{f}") == F.col(f"b_{f}")).alias(f"exact_{f}") for f in FIELDS],
        *[F.col(f"a_{f}").alias(f"value_{f}") for f in FIELDS],
    )


def _normalized(df: DataFrame, key: str) -> DataFrame:
    def text(col: str):
        return F.when(present(F.col(col)), F.col(col))

    return df.select(
        key,
        name_key(text("given_name")).alias("given_name"),
        name_key(text("family_name")).alias("family_name"),
        F.trim(text("birth_date")).alias("birth_date"),
        F.upper(F.trim(text("sex"))).alias("sex"),
        F.trim(text("postcode")).alias("postcode"),
    )


def known_match_agreement(patients: DataFrame, key: str = "pnum") -> dict[str, float]:
    """``m`` per field from re-extracts of one id against its latest registration.

    Laplace smoothing keeps every estimate inside (0, 1); a field never
    compared gets 0.5 from the smoothing alone.
    """
    rows = patients.where(F.col(key).isNotNull())
    latest = latest_registrations(rows, key).select(key, F.col("updated_at").alias("_latest"))
    older = rows.join(latest, key).where(F.col("updated_at") < F.col("_latest"))
    pairs = older.select(F.col(key).alias("id_b"), *[F.col(c) for c in FIELDS]).withColumnRenamed("id_b", key)
    a = _normalized(pairs, key).withColumnRenamed(key, "id_a")
    b = comparable_registrations(rows, key)
    compared = compare_pairs(a.select(F.col("id_a"), F.col("id_a").alias("id_b")), None, key, a, b)
    stats = compared.agg(
        *[F.count(F.col(f)).alias(f"seen_{f}") for f in FIELDS],
        *[F.sum(F.col(f)).alias(f"agree_{f}") for f in FIELDS],
    ).collect()[0]
    return {f: ((stats[f"agree_{f}"] or 0) + 1.0) / ((stats[f"seen_{f}"] or 0) + 2.0) for f in FIELDS}


def chance_agreement(regs: DataFrame) -> dict[str, float]:
    """``u`` per field: the probability that two random registrations agree."""
    parts = []
    for f in FIELDS:
        counts = regs.where(F.col(f).isNotNull()).groupBy(f).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(F.lit(f).alias("field"), F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("sq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    eps = 1e-6
    result = {}
    for r in out.collect():
        total = r["total"] or 0
        u = (r["sq"] / (total * total)) if total else 0.5
        result[r["field"]] = min(max(u, eps), 1 - eps)
    return result


def fit_prior(weight_counts: Mapping[float, int], all_pairs: float) -> float:
    """EM estimate of the chance that a random pair of ids is one person.

    ``weight_counts`` maps a binned log2 likelihood ratio to its count of
    candidate pairs.  Pairs outside the candidates (``all_pairs`` in total)
    share no blocking key and count as non-matches.
    """
    if all_pairs <= 0 or not weight_counts:
        return 0.5
    lam = 1.0 / all_pairs
    before = 0.0
    while abs(lam - before) > 1e-9 * lam:
        before = lam
        matched = sum(n * lam / (lam + (1.0 - lam) * 2.0 ** (-w)) for w, n in weight_counts.items())
        lam = min(max(matched / all_pairs, 1e-12), 1 - 1e-6)
    return lam


def value_frequencies(regs: DataFrame, field: str, total: int) -> DataFrame:
    """Share of the ``total`` registrations holding each value of ``field``."""
    counts = regs.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col(field).alias(f"value_{field}"), (F.col("n") / F.lit(float(max(total, 1)))).alias(f"p_{field}")
    )


def field_weight(field: str, m: float, u: float):
    """log2 evidence of one field: frequency-adjusted on exact agreement."""
    agree, exact, p = F.col(field), F.col(f"exact_{field}"), F.col(f"p_{field}")
    u_agree = F.when(exact & p.isNotNull(), p).otherwise(F.lit(u))
    return (
        F.when(agree.isNull(), F.lit(0.0))
        .when(agree == 1, F.log2(F.lit(m) / u_agree))
        .otherwise(F.lit(math.log2((1 - m) / (1 - u))))
    )


def match_model(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """Candidate id pairs with field agreement and match probability.

    Columns: the id pair, one agreement column per field (1, 0, NULL when
    missing), ``match_weight`` (log2 likelihood ratio including the prior),
    ``match_probability``, and the fitted ``m`` and average ``u`` per field as
    maps, so a reader sees how far registrations of one person may differ.
    """
    # The normalized registrations (one row per id) feed every later step;
    # checkpointing them to the shared folder computes the name normalization
    # once and cuts the lineage.
    shared_dir(patients.sparkSession)
    regs = comparable_registrations(patients, key).checkpoint()
    # Keys come from every registration, so a person is also found by an earlier name.
    everyone = _normalized(patients.where(F.col(key).isNotNull()), key)
    compared = compare_pairs(candidate_pairs(everyone, key), regs, key)
    sizes = regs.agg(F.count(F.lit(1)).alias("ids"), *[F.count(f).alias(f) for f in FIELDS]).collect()[0]
    for f in FIELDS:
        compared = compared.join(value_frequencies(regs, f, sizes[f]), f"value_{f}", "left")
    m = known_match_agreement(patients, key)
    u = chance_agreement(regs)
    llr = sum((field_weight(f, m[f], u[f]) for f in FIELDS), F.lit(0.0))
    scored = compared.withColumn("_llr", llr)
    # Half-bit bins keep the prior fit on a bounded histogram of pair weights.
    bins = scored.groupBy(F.round(F.col("_llr") * 2) / 2).count().collect()
    all_pairs = sizes["ids"] * (sizes["ids"] - 1) / 2.0
    prior = fit_prior({r[0]: r[1] for r in bins}, all_pairs)
    weight = F.col("_llr") + F.lit(math.log2(prior / (1 - prior)))
    m_map = F.create_map(*[x for f in FIELDS for x in (F.lit(f), F.lit(float(m[f])))])
    u_map = F.create_map(*[x for f in FIELDS for x in (F.lit(f), F.lit(float(u[f])))])
    return scored.select(
        F.col("id_a").alias(f"{key}_a"),
        F.col("id_b").alias(f"{key}_b"),
        *FIELDS,
        weight.alias("match_weight"),
        (F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(2.0), -weight))).alias("match_probability"),
        m_map.alias("m"),
        u_map.alias("u"),
    )
