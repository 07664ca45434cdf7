"""Find licence notices in documents by a positional index of their rarest words.

Each notice is a template: its words with their positions. A file's licence words are looked up from the rarest in the
corpus to the most common one. Where they stand at the template's relative positions, the notice is there, provided
that its key phrases are, word for word. Everything here is column expressions, so no row leaves its task.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, functions as F

#: Licence notices: label, usual wording, and the phrases without which the wording doesn't count.
NOTICES = [
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
     ["gnu affero general public license"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     ["redistribution and use in source and binary forms"]),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution 4 0"]),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
     ["gnu general public license", "version 2"]),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
     ["gnu general public license", "version 3"]),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ["gnu general public license version 3"]),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
     ["with or without fee is hereby granted"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     ["permission is hereby granted free of charge"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license v 2 0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]
#: Names of licences that count wherever they stand.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Words of a notice that are looked up in a file, and the share of them (and of the notice's different words) that must be found.
LOOKED_UP, SHARE = 8, 0.75
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The only letters beyond ASCII whose lower case has an ASCII letter: the Kelvin sign and I with a dot.
_TO_ASCII = ("\u212a", "\u0130")


def _words_of(notice: str) -> list[str]:
    return [w for w in re.split(_OTHER, notice.lower()) if w]


def split_words(text: Column) -> Column:
    """Letters, digits and all beyond ASCII, in lower case; an empty word stands before and after where the text has anything else."""
    text = F.coalesce(text, F.lit(""))
    for letter in _TO_ASCII:
        text = F.replace(text, F.lit(letter), F.lit("\ufffd"))
    return F.split(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), _OTHER)


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def document_frequency(texts: DataFrame, column: str, vocabulary: list[str]) -> dict[str, int]:
    """How many texts hold each word of the vocabulary; one row per word comes back."""
    counts = texts.select(F.explode(F.array_intersect(_strings(vocabulary), split_words(F.col(column)))).alias("word")).groupBy("word").count()
    return {r.word: r["count"] for r in counts.collect()}


def _template(label: str, notice: list[str], phrases: list[str], rarity: list[str]) -> Column:
    """A notice as a constant: ``rare`` has its different words from the rarest on, ``at`` where each stands first."""
    rare = [w for w in rarity if w in notice]
    return F.struct(
        F.lit(label).alias("label"), _strings(notice).alias("notice"), _strings([f" {p} " for p in phrases]).alias("phrases"), _strings(rare).alias("rare"),
        F.array(*[F.lit(notice.index(w)) for w in rare]).alias("at"), F.lit(math.ceil(SHARE * len(rare))).alias("enough"),
        F.lit(math.ceil(SHARE * min(LOOKED_UP, len(rare)))).alias("needed"))


def _places(words: Column, known: Column, t: Column) -> Column:
    """Where in ``words`` template ``t`` begins: the file's rarest words of it stand at its relative positions."""
    postings = F.transform(F.slice(F.array_intersect(t.rare, known), 1, LOOKED_UP), lambda w: F.struct(
        w.alias("word"), F.element_at(t["at"], F.array_position(t.rare, w).cast("int")).alias("at")))
    starts = lambda p: F.transform(F.filter(F.transform(words, lambda w, i: F.when(w == p.word, i)), lambda i: i.isNotNull()), lambda i: i - p["at"])
    return F.filter(F.array_distinct(F.flatten(F.transform(postings, starts))),
                    lambda s: F.size(F.filter(postings, lambda p: F.get(words, s + p["at"]) == p.word)) >= t.needed)


def _complete(words: Column, start: Column, t: Column) -> Column:
    """Whether the words from ``start`` on hold all key phrases of the template."""
    near = F.concat(F.lit(" "), F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(t.notice) + 2), " "), F.lit(" "))
    return F.forall(t.phrases, lambda p: near.contains(p))


def _in_place(words: Column, start: Column, t: Column) -> Column:
    """The share of the notice's words that stand where it has them."""
    same = F.transform(t.notice, lambda w, i: F.when(F.get(words, start + i) == w, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda a, x: a + x) / F.size(t.notice)


def scan_licenses(docs: DataFrame, notices: list = NOTICES, names: dict[str, str] = NAMES, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, but with the licences that it names or carries a notice of.

    Adds ``n_words``; ``n_base``, the number of places where one of ``names`` stands, with the first and last of them
    (``first_word``, ``last_word``, counted from 0; null if there is none); ``base_labels`` from these names; ``labels``,
    which has those of notices too; and ``score``: the share of the best notice's words that stand in place, or 0.5 if that is less and a
    licence is named. Labels are distinct, sorted and comma-joined. A null text has no words. Columns of these names are replaced.
    No name may begin with another one. Notices are short; their words' frequencies are counted over all of ``docs``.
    """
    if any(a != b and f"{a} ".startswith(f"{b} ") for a in names for b in names):
        raise ValueError("a licence name must not begin with another one")
    templates = [(label, _words_of(notice), phrases) for label, notice, phrases in notices]
    vocabulary = sorted({w for _, words, _ in templates for w in words})
    seen = document_frequency(docs, text_column, vocabulary)
    rarity = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))

    table = F.array(*[_template(label, words, phrases, rarity) for label, words, phrases in templates])

    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [F.col(c) for c in docs.columns if c != text_column and c not in added]
    # Words and known words are columns of their own and used twice, so that no expression over every word splits the text again.
    words, known = F.col("words"), F.col("known")
    rows = docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), split_words(F.col(text_column)).alias("words"))
    rows = rows.select("row", "words", F.array_intersect(_strings(rarity), words).alias("known"), F.array_join("words", " ").alias("spaced"))
    likely = F.when(F.size(known) > 0, F.filter(table, lambda t: F.size(F.array_intersect(t.rare, known)) >= t.enough))
    hit = lambda t: F.struct(t.label.alias("label"), F.array_max(F.transform(
        F.filter(_places(words, known, t), lambda s: _complete(words, s, t)), lambda s: _in_place(words, s, t))).alias("share"))
    starts = "|".join(map(re.escape, names))
    rows = rows.select(
        "row", "spaced", (F.size(words) - 2).cast("bigint").alias("n_words"),
        F.coalesce(F.filter(F.transform(likely, hit), lambda h: h.share.isNotNull()), F.array().cast("array<struct<label:string,share:double>>")).alias("hits"),
        (F.split("spaced", f" (?=(?:{starts}) )") if names else F.array("spaced")).alias("pieces"))
    n_words, n_base = F.col("n_words"), (F.size("pieces") - 1).cast("bigint")
    named = F.array_compact(F.array(*[F.when(F.col("spaced").contains(f" {name} "), F.lit(label)) for name, label in names.items()]).cast("array<string>"))
    rows = rows.select("row", "hits", n_words, n_base.alias("n_base"),
                       F.when(n_base > 0, _spaces(F.get("pieces", F.lit(0)))).alias("first_word"),
                       F.when(n_base > 0, n_words - _spaces(F.element_at("pieces", -1))).alias("last_word"),
                       F.when(n_base > 0, named).otherwise(_strings([])).alias("named"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.greatest(F.coalesce(F.array_max(F.transform("hits", lambda h: h.share)), F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != text_column and c not in added],
                       "n_words", "n_base", "first_word", "last_word", joined(F.col("named")).alias("base_labels"),
                       joined(F.concat("named", F.transform("hits", lambda h: h.label))).alias("labels"), score.alias("score"))
