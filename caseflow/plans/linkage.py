"""People recorded more than once, although their names or birth dates were typed differently.

Pairs that agree on parts of two fields are compared field by field.  How much an
agreement says is learnt from the records themselves: how often unrelated people
agree, from pairs drawn at random, and how often one person's records do, by
expectation maximisation over the compared pairs.  Only the number of pairs per
pattern of agreement reaches the driver, at most a few hundred rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many pairs drawn at random tell how often unrelated people agree.
RANDOM_PAIRS = 1_000_000
#: Names shared by more people than this in a group are compared only where birth dates are alike too.
MAX_GROUP = 2_000
_ROUNDS = 50
FIELDS = ["first_name", "middle_name", "last_name", "dob"]
_ACCENTS = ("áàâäãåéèêëíìîïóòôöõúùûüñç", "aaaaaaeeeeiiiiooooouuuunc")


def _plain(column: str) -> Column:
    """Text without case, accents or outer spaces, null if nothing is left."""
    text = F.regexp_replace(F.lower(F.trim(F.col(column).cast("string"))), r"\p{M}", "")
    return F.nullif(F.translate(text, *_ACCENTS), F.lit(""))


def _prepared(records: DataFrame) -> DataFrame:
    return records.select(F.col("case_id").alias("id"), *[_plain(c).alias(c) for c in FIELDS])


def _agreement(field: str) -> Column:
    """2 for equal texts, 1 for close ones, 0 for others, -1 if one is missing.

    Close texts differ by one letter or by two swapped ones, and long ones by any two.
    """
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    errors, letters = F.levenshtein(a, b), lambda text: F.array_sort(F.split(text, ""))
    two_allowed = (F.least(F.length(a), F.length(b)) > 5) | (letters(a) == letters(b))
    compared = F.when(a == b, 2).when((errors == 1) | ((errors == 2) & two_allowed), 1).otherwise(0)
    return F.when(a.isNull() | b.isNull(), -1).otherwise(compared).alias(field)


def _candidates(people: DataFrame) -> DataFrame:
    """Pairs of ids that share one field and the start or end of another."""
    start, end = lambda c: F.left(c, F.lit(2)), lambda c: F.right(c, F.lit(2))
    first, last, born = F.col("first_name"), F.col("last_name"), F.col("dob")
    by_name = [(first, start(last)), (first, end(last)), (last, start(first)), (last, end(first))]
    by_birth = [(born, start(first)), (born, end(first)), (born, start(last))]
    # A missing part makes the whole key null.
    keys_of = lambda pairs: F.posexplode(F.array(*[F.concat(a, F.lit("\n"), b) for a, b in pairs]))
    named = people.select("id", "dob", keys_of(by_name).alias("kind", "key")).where("key IS NOT NULL")
    births = people.select("id", keys_of(by_birth).alias("kind", "key")).where("key IS NOT NULL")
    sizes = named.groupBy("kind", "key").agg(F.count("*").alias("size"))
    dates = F.array(start(born), F.concat(F.lit("*"), end(born)))
    parts = F.when(F.col("size") > MAX_GROUP, dates).otherwise(F.array(F.lit("")))
    names = named.join(sizes, ["kind", "key"]).select("id", "kind", "key", F.explode(parts).alias("part"))
    keys = names.where("part IS NOT NULL").unionByName(
        births.select("id", (F.col("kind") + len(by_name)).alias("kind"), "key", F.lit("").alias("part"))
    )
    other = keys.withColumnRenamed("id", "other")
    return keys.join(other, ["kind", "key", "part"]).where("id < other").select("id", "other").distinct()


def _compared(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """The agreement of each pair in every field."""
    return (
        pairs.join(people.alias("a"), F.col("a.id") == pairs["id"])
        .join(people.alias("b"), F.col("b.id") == pairs["other"])
        .select(pairs["id"], pairs["other"], *[_agreement(field) for field in FIELDS])
    )


def _random_pairs(people: DataFrame, n: int) -> DataFrame:
    """About ``RANDOM_PAIRS`` pairs of different records, the same ones on every run."""
    buckets = F.lit(max(1, n * n // RANDOM_PAIRS))
    dealt = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), buckets).alias("bucket")
    left = people.select("id", dealt(1))
    right = people.select(F.col("id").alias("other"), dealt(2))
    return left.join(right, "bucket").where("id != other").select("id", "other")


def _shares(counts: dict[tuple, float], field: int) -> dict[int, float]:
    """The share of each agreement in a field among pairs where it is known."""
    totals = {level: 0.5 for level in (0, 1, 2)}
    for pattern, n in counts.items():
        if pattern[field] >= 0:
            totals[pattern[field]] += n
    return {level: total / sum(totals.values()) for level, total in totals.items()}


def _probabilities(candidates: dict[tuple, int], random: dict[tuple, int], n: int) -> dict[tuple, float]:
    """The chance that a pair with each pattern of agreement is one person."""
    unrelated = [_shares(random, field) for field in range(len(FIELDS))]
    same = [{0: 0.05, 1: 0.15, 2: 0.8} for _ in FIELDS]
    all_pairs = max(1.0, n * (n - 1) / 2)
    people = 1.0
    for _ in range(_ROUNDS):
        found = {}
        for pattern in candidates:
            odds = math.log(people / all_pairs)
            for field, level in enumerate(pattern):
                odds += math.log(same[field][level] / unrelated[field][level]) if level >= 0 else 0
            found[pattern] = 1 / (1 + math.exp(-odds))
        expected = {pattern: candidates[pattern] * chance for pattern, chance in found.items()}
        people = min(max(1.0, sum(expected.values())), all_pairs / 2)
        same = [_shares(expected, field) for field in range(len(FIELDS))]
    return found


def link_people(records: DataFrame) -> DataFrame:
    """Pairs of case ids compared, with the probability that both are one person.

    ``records`` has a unique ``case_id`` and the ``FIELDS``; empty texts count as
    missing.  Returns (case_id_a, case_id_b, match_probability), the smaller id
    first.  Pairs with three or more fields typed differently may not be
    compared, nor are people with a very common name whose birth dates differ or
    are missing: nothing could tell whether they are one.
    """
    people = _prepared(records)
    n = people.count()
    compared = _compared(_candidates(people), people)
    counts = lambda pairs: {tuple(row)[:-1]: row["count"] for row in pairs.groupBy(*FIELDS).count().collect()}
    chances = _probabilities(counts(compared), counts(_compared(_random_pairs(people, n), people)), n)
    schema = ", ".join(f"{field} int" for field in FIELDS) + ", match_probability double"
    patterns = people.sparkSession.createDataFrame([(*k, v) for k, v in chances.items()], schema)
    # One row per pattern of agreement.
    return compared.join(F.broadcast(patterns), FIELDS).select(
        F.col("id").alias("case_id_a"), F.col("other").alias("case_id_b"), "match_probability"
    )


def linkage_quality(pairs: DataFrame) -> DataFrame:
    """Precision and recall of ``is_linked`` against ``is_planted``, in one row."""
    linked, planted = F.count_if("is_linked"), F.count_if("is_planted")
    both = F.count_if(F.col("is_linked") & F.col("is_planted"))
    return pairs.agg(
        linked.alias("n_linked"),
        planted.alias("n_planted"),
        F.try_divide(both, linked).alias("precision"),
        F.try_divide(both, planted).alias("recall"),
    )
