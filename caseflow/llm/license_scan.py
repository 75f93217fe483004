"""Licence notices in texts, found through their rarest words.

An index lists where each word stands in the notices of known licences.  A text
is first looked up by the words that are rarest over all texts, which say what
notices it may hold.  Words that stand in the text as far apart as in a notice point to the same
start; where enough of them agree, the notice's key phrase must stand in its
place.  All steps are column expressions, and texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import written

#: Label and words of phrases that name a licence by themselves.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
#: Label, notice and key phrase of known licences.
NOTICES = [
    ("agpl", "gnu affero general public license version 3", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("artistic", "released under the artistic license 2 0", "artistic license"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "binary forms",
    ),
    ("bsd", "licensed under the 3 clause bsd license", "bsd license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by", "creative commons attribution 4 0 international", "commons attribution 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0", "attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0", "attribution sharealike"),
    ("cc0", "creative commons cc0 1 0 universal", "commons cc0"),
    ("epl", "made available under the eclipse public license 2 0", "eclipse public license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "licensed under the gnu gpl version 3", "gnu gpl"),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "use copy modify",
    ),
    ("lgpl", "gnu lesser general public license version 3", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "hereby granted free",
    ),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released"),
]
#: Words of notices that are too common to index.
COMMON = "a and any are for in into is of or person purpose terms the this to under v with without".split()
#: A text is looked up by so many words of each notice, the rarest over all texts.
RARE_WORDS = 4
#: So many of them must agree on where the notice starts, with this share of all its indexed words.
MIN_RARE, MIN_SHARE = 2, 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _postings() -> list[dict]:
    """Every indexed word of every notice: the notice's number, its place, and whether it is key."""
    found = []
    for number, (_, notice, key) in enumerate(NOTICES):
        words, key_words = notice.split(), key.split()
        keys = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
        found += [
            {"notice": number, "word": word, "at": at, "key": keys <= at < keys + len(key_words)}
            for at, word in enumerate(words)
            if word not in COMMON
        ]
    return found


def licence_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, a number for its row, its words, and which of the index stand where."""
    indexed = sorted({posting["word"] for posting in _postings()})
    text = F.translate(F.coalesce(text_column, F.lit("")), _UPPER, _LOWER)
    hit = lambda word, at: F.when(word.isin(indexed), F.struct(at.alias("at"), word.alias("word")))
    return docs.select(
        F.col(id_column), F.array_remove(F.split(text, _BETWEEN_WORDS), "").alias("_words")
    ).select(
        id_column,
        F.monotonically_increasing_id().alias("row"),
        F.size("_words").cast("long").alias("n_words"),
        F.array_compact(F.transform("_words", hit)).alias("hits"),
    )


def _starts(phrase: str) -> Column:
    """Where the words of a phrase stand one after another."""
    starts = None
    for i, word in enumerate(phrase.split()):
        of_word = F.filter("hits", lambda hit: hit["word"] == word)
        shifted = F.transform(of_word, lambda hit: hit["at"] - i)
        starts = shifted if starts is None else F.array_intersect(starts, shifted)
    return starts


def _notices(found: DataFrame) -> DataFrame:
    """The notices that each row of ``licence_words`` holds, as (row, label, share)."""
    postings = _postings()
    # One count per word of the index.
    counts = found.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    documents = dict(counts.collect())
    literals = lambda values: F.array(*[F.lit(value) for value in values])
    agreeing = []
    for number in range(len(NOTICES)):
        own = [p for p in postings if p["notice"] == number]
        known = sorted({p["word"] for p in own} & documents.keys(), key=lambda w: (documents[w], w))
        rare = known[:RARE_WORDS]
        for posting in own:
            posting["rare"] = posting["word"] in rare
        if len(rare) >= MIN_RARE:
            held = F.size(F.array_intersect(literals(rare), F.col("hits.word")))
            agreeing.append(F.when(held >= MIN_RARE, number))
    possible = F.array_compact(F.array(*agreeing)).cast("array<int>")
    index = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in p.items()]) for p in postings])
    of_hit = F.filter(
        index,
        lambda p: (p["word"] == F.col("hit.word")) & F.array_contains("possible", p["notice"]),
    )
    size = literals([len([p for p in postings if p["notice"] == n]) for n in range(len(NOTICES))])
    keys = literals([len(key.split()) for _, _, key in NOTICES])
    share = F.col("in_place") / F.get(size, F.col("notice"))
    return (
        found.where(F.size("hits") >= MIN_RARE)
        .select("row", "hits", possible.alias("possible"))
        .where(F.size("possible") > 0)
        .select("row", "possible", F.explode("hits").alias("hit"))
        .select("row", "hit", F.explode(of_hit).alias("posting"))
        .groupBy("row", "posting.notice", (F.col("hit.at") - F.col("posting.at")).alias("start"))
        .agg(
            F.count("*").alias("in_place"),
            F.count_if("posting.key").alias("key_words"),
            F.count_if("posting.rare").alias("rare_words"),
        )
        .where((F.col("rare_words") >= MIN_RARE) & (share >= MIN_SHARE))
        .where(F.col("key_words") == F.get(keys, F.col("notice")))
        .select("row", F.get(literals([n[0] for n in NOTICES]), F.col("notice")).alias("label"), share.alias("share"))
    )


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences that every whole text names, one row per document.

    Words are runs of letters and digits; A-Z match a-z.  Returns the id and

    - ``n_words``, and ``n_base``, how often one of the ``PHRASES`` stands there;
    - ``first_word`` and ``last_word``: the smallest and the largest start of
      such a phrase, in words from 0, null if there is none;
    - ``base_labels``: the labels of those phrases, and ``labels``: these and the
      labels of all ``NOTICES`` found, both distinct, sorted and comma-joined;
    - ``score``: the greatest share of a notice's words that stand in place, 0
      without a label, and at least 0.5 with a phrase.

    A null text counts as empty.  Repeated rows stay repeated; other columns are
    left out.
    """
    found = written(licence_words(docs, id_column, text_column), "licence-words")
    notices = _notices(found).groupBy(F.col("row").alias("_row")).agg(
        F.collect_set("label").alias("_labels"), F.max("share").alias("_share")
    )
    starts = {label: f"_{label}" for label in PHRASES}
    places = F.concat(*starts.values())
    named = F.array_compact(F.array(*[F.when(F.size(c) > 0, label) for label, c in starts.items()]))
    listed = lambda labels: F.array_join(F.sort_array(labels), ",")
    is_named = F.when(F.size(places) > 0, 0.5).otherwise(0.0)
    none = F.array().cast("array<string>")
    return (
        found.withColumns({column: _starts(PHRASES[label]) for label, column in starts.items()})
        .join(notices, F.col("row") == F.col("_row"), "left")
        .select(
            id_column,
            "n_words",
            F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"),
            F.array_max(places).cast("long").alias("last_word"),
            listed(named).alias("base_labels"),
            listed(F.array_union(named, F.coalesce("_labels", none))).alias("labels"),
            F.greatest(F.coalesce("_share", F.lit(0.0)), is_named).alias("score"),
        )
    )
