"""Quality rules for texts, and lines that too many documents of a source share.

Words are what white space (space, tab, line ends, form feeds) separates.  All
rules are column expressions.  Texts are read once; counting lines across
documents works on a narrow written table of line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import written

MIN_WORDS = 50
#: A text fails when more than this percentage of its words stand in repeated runs.
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate in more documents of a source than this, however large the source.
MAX_LINE_DOCUMENTS = 50
#: Shorter lines, such as headings, are never boilerplate.
MIN_LINE_WORDS = 5
#: A document with less than this share of its characters outside boilerplate is rejected.
MIN_OWN_SHARE = 0.2
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_LONG_LINE = rf"([^ \t-\r]++[ \t-\r]++){{{MIN_LINE_WORDS - 1}}}[^ \t-\r]"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACE))


def _repeated_words(runs: Column) -> Column:
    """Words in runs that occur again, given the (hash, place) of every run, sorted by hash."""
    pairs = F.zip_with(
        runs,
        F.slice(runs, F.lit(2), F.size(runs)),
        lambda x, y: F.when(x["run"] == y["run"], F.array(x["at"], y["at"])),
    )
    places = F.flatten(F.array_compact(pairs))
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))


def text_profiles(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The measures of every whole text and the hashes of its lines, one row per document.

    Returns the id and the ``MEASURES``: words, characters in them, symbols,
    lines with a word that equal an earlier line, and words in runs of three
    that occur twice or more.  For comparing documents there are ``source``,
    ``row`` (a hash of the whole row), ``text_hash`` (exact copies agree in it)
    and ``lines``, the distinct lines as (hash with the source, characters,
    whether it has ``MIN_LINE_WORDS``).
    A null text counts as empty.
    """
    base = docs.select(
        F.col(id_column).alias("_id"),
        F.col(source_column).cast("string").alias("_source"),
        F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
    )
    text, words = F.col("_text"), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != "")
    split = base.withColumns(
        {
            "_words": F.when(
                _trimmed(text) != "", F.split(_trimmed(text), r"[ \t-\r]+")
            ).otherwise(F.array().cast("array<string>")),
            "_lines": lines,
        }
    )
    run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    hashed = split.withColumn(
        "_runs",
        F.when(F.size(words) > 2, F.transform(F.sequence(F.lit(0), F.size(words) - 3), run)),
    )
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    with_places = F.transform(F.col("_runs"), lambda h, i: F.struct(h.alias("run"), i.alias("at")))
    marked = hashed.withColumn("_sorted", F.when(repeats, F.sort_array(with_places)))
    keyed = lambda line: F.struct(
        F.xxhash64(F.col("_source"), F.lower(_trimmed(line))).alias("line"),
        F.length(line).alias("chars"),
        line.rlike(_LONG_LINE).alias("long"),
    )
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(text, _SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(_repeated_words(F.col("_sorted")), F.lit(0)),
    }
    return marked.select(
        F.col("_id").alias(id_column),
        *[measures[name].cast("long").alias(name) for name in MEASURES],
        F.col("_source").alias("source"),
        F.xxhash64("_id", "_source", "_text").alias("row"),
        F.xxhash64("_text").alias("text_hash"),
        F.array_distinct(F.transform("_lines", keyed)).alias("lines"),
    )


def boilerplate_lines(profiles: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Lines that too many documents of a source share, as (line, first_id).

    Lines of fewer than ``MIN_LINE_WORDS`` don't count, nor do case and outer white
    space matter.  Every distinct text counts, so
    only exact copies count once.  ``first_id`` is the smallest id with the
    line; that document keeps it.
    """
    long = F.filter("lines", lambda line: line["long"])
    lines = profiles.select("source", "text_hash", id_column, F.explode(long["line"]).alias("line"))
    return (
        lines.groupBy("line", "text_hash", "source")
        .agg(F.min(id_column).alias("first_id"))
        .groupBy("line", "source")
        .agg(F.count("*").alias("n"), F.min("first_id").alias("first_id"))
        .where(F.col("n") > MAX_LINE_DOCUMENTS)
        .select("line", "first_id")
    )


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """Measures and verdict of every whole text, one row per document.

    ``base_failed`` marks texts of few words or with many repeated ones.
    ``kept`` is false for those, and for documents that consist almost only of
    ``boilerplate``, the hashes of lines that too many documents of their source
    share.  Null and empty texts fail.  Repeated rows stay repeated and are
    judged alike; other columns are left out, but for ``row``, a hash of the
    document.
    """
    profiles = written(text_profiles(docs, id_column, text_column, source_column), "text-profiles")
    shared = boilerplate_lines(profiles, id_column)
    long = F.filter("lines", lambda line: line["long"])
    lines = profiles.select("row", F.col(id_column).alias("_id"), F.explode(long).alias("_line"))
    lost = (
        lines.select("row", "_id", "_line.line", "_line.chars")
        .join(shared, "line")
        .where(~F.col("_id").eqNullSafe(F.col("first_id")))
        .distinct()
        .groupBy(F.col("row").alias("_row"), "_id")
        .agg(F.sum("chars").alias("_lost"), F.collect_set("line").alias("boilerplate"))
    )
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    own = all_chars - F.coalesce("_lost", F.lit(0))
    same = (F.col("row") == F.col("_row")) & F.col(id_column).eqNullSafe(F.col("_id"))
    return profiles.join(lost, same, "left").select(
        id_column,
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & (own >= MIN_OWN_SHARE * all_chars)).alias("kept"),
        "row",
        "boilerplate",
    )


def clean_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The documents that pass ``judge_quality``, without their boilerplate lines."""
    judged = judge_quality(docs, id_column, text_column, source_column)
    verdicts = (
        judged.where("kept")
        .select("row", F.col(id_column).alias("_id"), F.col("boilerplate").alias("_boilerplate"))
        .dropDuplicates(["row", "_id"])
        .withColumnRenamed("row", "_row")
    )
    source = F.col(source_column).cast("string")
    row = F.xxhash64(id_column, source, F.coalesce(text_column, F.lit("")))
    same = (row == F.col("_row")) & F.col(id_column).eqNullSafe(F.col("_id"))
    is_own = lambda line: ~F.array_contains(
        F.col("_boilerplate"), F.xxhash64(source, F.lower(_trimmed(line)))
    )
    own_lines = F.array_join(F.filter(F.split(F.col(text_column), "\n"), is_own), "\n")
    text = F.when(F.col("_boilerplate").isNull(), F.col(text_column)).otherwise(own_lines)
    return docs.join(verdicts, same).withColumn(text_column, text).select(docs.columns)
