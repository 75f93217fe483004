"""Judging web addresses by site rules and by the words they hold.

Site rules allow or block a host with its subdomains below a path.  An address
that no rule fits is judged by a weighted vocabulary: one strict term, or
several different soft terms, block it.  All terms are found in one pass with
an Aho-Corasick automaton, and count only as whole words.  The vocabulary in
``url_terms.txt`` covers English, German, French and Spanish.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.batches import texts_of


class SiteRule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def listed_terms(weight: str) -> tuple[str, ...]:
    """The ``strict`` or ``soft`` terms of all languages in ``url_terms.txt``."""
    lines = files("caseflow.llm").joinpath("url_terms.txt").read_text("utf-8").splitlines()
    found = [line.split()[2:] for line in lines if line.startswith(weight + " ")]
    return tuple(sorted({term for terms in found for term in terms}))


SOFT_LIMIT = 2


def vocabulary(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """An automaton over lower-case terms; each leads to (term, whether it is strict)."""
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def plain_letters(url: str) -> str:
    """An address in lower case, with escaped characters decoded and accents removed."""
    letters = unicodedata.normalize("NFKD", unquote(url).lower())
    return "".join(c for c in letters if not unicodedata.combining(c))


def terms_in(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft terms stand in an address as whole words."""
    url = url.lower() if url.isascii() and "%" not in url else plain_letters(url)
    found = set()
    for last, (term, strict) in automaton.iter(url):
        first = last - len(term) + 1
        if not url[first - 1 : first].isalpha() and not url[last + 1 : last + 2].isalpha():
            found.add((term, strict))
    n_strict = sum(strict for _, strict in found)
    return n_strict, len(found) - n_strict


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: list[SiteRule],
    strict: tuple[str, ...] | None = None,
    soft: tuple[str, ...] | None = None,
    soft_limit: int = SOFT_LIMIT,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every address, one row per page.

    The longest rule that fits decides; ``rule`` is its host and path, or null
    where the vocabulary decided.  ``strict`` and ``soft`` replace the listed
    terms; they are in lower case and without accents.  ``n_strict`` and ``n_soft`` count the terms
    found.  A null address holds no terms and is allowed.  Repeated rows stay
    repeated, and other columns are left out.
    """
    strict = listed_terms("strict") if strict is None else strict
    soft = listed_terms("soft") if soft is None else soft
    id_type = pages.schema[id_column].dataType.simpleString()

    def count_terms(batches) -> Iterator[pa.RecordBatch]:
        automaton = vocabulary(strict, soft)
        for batch in batches:
            counts = [terms_in(url, automaton) for url in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([n for n, _ in counts], pa.int64()),
                    pa.array([n for _, n in counts], pa.int64()),
                ],
                names=[id_column, "_url", "n_strict", "n_soft"],
            )

    counted = pages.select(id_column, F.col(url_column).cast("string")).mapInArrow(
        count_terms, f"`{id_column}` {id_type}, _url string, n_strict long, n_soft long"
    )
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        host = F.col("host")
        fits = ((host == site.host) | host.endswith("." + site.host)) & F.col("path").startswith(
            site.path
        )
        rule = F.when(fits, F.lit(site.host + site.path)).otherwise(rule)
        ruled = F.when(fits, F.lit(site.verdict)).otherwise(ruled)
    blocked = (F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit)
    return (
        counted.withColumns({"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))})
        .withColumns(
            {
                "rule": rule,
                "verdict": F.coalesce(ruled, F.when(blocked, "block").otherwise("allow")),
            }
        )
        .select(id_column, "host", "path", "rule", "verdict", "n_strict", "n_soft")
    )
