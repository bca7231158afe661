"""Find licence notices in texts with DataFrame functions alone.

Every run of GRAM words of a text is joined by its hash to the places where it
stands in the notices below.  Where a notice is quoted, the hits share one
diagonal: the place in the text minus the place in the notice.  Votes are
counted by diagonal, neighbouring diagonals are merged to bridge words put in
or left out, and a span counts if enough of its runs agree with the notice and
it holds enough of the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of a run.
GRAM = 4

#: Diagonals at most so far apart belong to one quotation.
DRIFT = 3

#: Names that stand for a licence wherever they occur, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening words of the usual notices, in lower case and without marks.
NOTICES = {
    "agpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-nc-nd": "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license",
    "cc-by-nc-sa": "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nd": "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "epl": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at",
    "unlicense": "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means",
    "zlib": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
}

#: Other versions of notices, by label.
VERSIONS = [(label, text.replace("4 0 international", "3 0 unported")) for label, text in NOTICES.items() if label.startswith("cc-")]

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter alone.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(chr(0x212A)), F.lit(chr(0x2126))))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _places(words: Column, line: Column, phrase: str) -> Column:
    parts = phrase.split()
    matches = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
    return F.when(F.contains(line, F.lit(f" {phrase} ")), matches).otherwise(F.array().cast("array<int>"))


def _notice_runs(docs: DataFrame) -> DataFrame:
    """The runs of all notices, (run, notice, label, notice_at, own, notice_runs); a fixed table of under a thousand rows.

    ``own`` tells that no notice of another label has the run.
    """
    runs = [(n, label, at, text.split()[at : at + GRAM], len(text.split()) - GRAM + 1) for n, (label, text) in enumerate([*NOTICES.items(), *VERSIONS]) for at in range(len(text.split()) - GRAM + 1)]
    labels: dict[tuple[str, ...], set[str]] = {}
    for _, label, _, words, _ in runs:
        labels.setdefault(tuple(words), set()).add(label)
    rows = [(*r, len(labels[tuple(r[3])]) == 1) for r in runs]
    table = docs.sparkSession.createDataFrame(rows, "notice int, label string, notice_at int, words array<string>, notice_runs int, own boolean")
    return table.withColumn("run", F.xxhash64("words")).drop("words")


def _runs(rows: DataFrame, key: str) -> DataFrame:
    last = F.size("words") - GRAM
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("words", i + 1, GRAM))))
    return rows.select(key, F.posexplode(runs).alias("at", "run"))


def quoted_notices(texts: DataFrame, share: float = 0.6, least_share: float = 0.5) -> DataFrame:
    """Rows (id, notice, first, last, score) of quotations in ``texts`` (id, words); ``notice`` is the label.

    ``score`` is the share of the span's runs that stand in the notice in the
    same order; at least ``share`` of them must.  The span must also hold the
    share ``least_share`` of the notice's runs, or a common phrase would pass,
    and one that no other licence's notice has, as some differ in one word.
    """
    hits = _runs(texts, "id").join(F.broadcast(_notice_runs(texts)), "run").withColumn("diagonal", F.col("at") - F.col("notice_at"))
    notice = ["id", "notice", "label", "notice_runs"]
    votes = hits.groupBy(*notice, "diagonal").agg(F.collect_set("notice_at").alias("found"), F.max("own").alias("own"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy("id", "notice").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = votes.withColumn("new", new).withColumn("span", F.sum(F.col("new").cast("int")).over(along))
    spans = merged.groupBy(*notice, "span").agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"), F.max("own").alias("own"), F.min("first").alias("first"), F.max("last").alias("last"))
    score = F.least(F.lit(1.0), F.col("votes") / (F.col("last") - F.col("first") + 1))
    whole = F.col("own") & (F.col("votes") >= least_share * F.col("notice_runs"))
    return spans.withColumn("score", score).filter(whole & (F.col("score") >= share)).select("id", F.col("label").alias("notice"), "first", (F.col("last") + GRAM - 1).alias("last"), "score")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named or quoted in every whole text.

    Returns (``id_col``, n_words, n_base, first_word, last_word, base_labels,
    labels, score): how often and where a licence is named by PHRASES, the
    labels of those names, and all labels with those of quoted notices, sorted
    and joined by commas.  ``score`` is 1 for a name, else that of the best
    quotation, else 0.  A null text counts as empty.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), words_of(F.col(text_col).cast("string")).alias("words"))
    lined = texts.withColumn("line", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    places = [_places(F.col("words"), F.col("line"), phrase).alias(phrase) for phrase in PHRASES]
    named = lined.select("id", F.size("words").cast("long").alias("n_words"), *places)
    every = F.concat(*(F.col(f"`{p}`") for p in PHRASES))
    label = F.array_compact(F.array(*(F.when(F.size(f"`{p}`") > 0, name) for p, name in PHRASES.items())))
    base = named.select("id", "n_words", F.size(every).cast("long").alias("n_base"), F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"), label.alias("base"))
    quoted = quoted_notices(texts).groupBy("id").agg(F.collect_set("notice").alias("quoted"), F.max("score").alias("quote_score"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    both = F.concat("base", F.coalesce("quoted", F.array().cast("array<string>")))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("quote_score", F.lit(0.0)))
    out = base.join(quoted, "id", "left").select("id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"), joined(both).alias("labels"), score.alias("score"))
    return out.withColumnRenamed("id", id_col)
