"""Find licence notices by known sentences and ordered rules.

Texts are cut into sentences, and each sentence is reduced to lower-case words.
A map gives the sentences that licences are made of their identifiers; all others
drop out.  Abbreviations, semicolons and wrapped lines look like sentence ends
too, so a piece is also looked up together with the pieces that follow it.
What is left of a text is a short sequence of identifiers, which ordered rules
turn into licences.  A rule uses up the identifiers it matched, so a licence
that adds a sentence to another one stands before it.  Only column functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier of each known sentence, with the sentence as lower-case words.
SENTENCES = {
    "all rights reserved": "rights",
    "licensed under the apache license version 2 0": "apache2",
    "licensed under the apache license version 2 0 the license": "apache2",
    "you may not use this file except in compliance with the license": "comply",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "obtain",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "grant",
    "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software": "include",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted provided that the above copyright notice and this permission notice "
    "appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "redistribute",
    "redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer": "retain",
    "redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided "
    "with the distribution": "reproduce",
    "neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission": "endorse",
    "this work is licensed under the gnu general public license version 3": "gpl3",
    "this program is licensed under the gnu general public license version 3": "gpl3",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation either version 3 of "
    "the license or at your option any later version": "gpl3later",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation either version 2 of "
    "the license or at your option any later version": "gpl2later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2",
    # A "v." that starts a wrapped line is dropped like a list number.
    "this source code form is subject to the terms of the mozilla public license 2 0": "mpl2",
    "mozilla public license version 2 0": "mpl2",
    "apache license version 2 0 january 2004": "apache2",
    "gnu general public license version 3 29 june 2007": "gpl3",
    "gnu general public license version 2 june 1991": "gpl2",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license version 2 as published by the free software foundation": "gpl2",
    "gnu lesser general public license version 2 1 february 1999": "lgpl21",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3",
    "this library is free software you can redistribute it and or modify it under the terms of the "
    "gnu lesser general public license as published by the free software foundation either version "
    "2 1 of the license or at your option any later version": "lgpl21later",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu lesser general public license as published by the free software foundation either version "
    "3 of the license or at your option any later version": "lgpl3later",
    "gnu affero general public license version 3 19 november 2007": "agpl3",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu affero general public license as published by the free software foundation either version "
    "3 of the license or at your option any later version": "agpl3later",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0 universal": "cc0",
    "licensed under cc0 1 0": "cc0",
    "licensed under cc by 4 0": "ccby4",
    "licensed under cc by sa 4 0": "ccbysa4",
    "licensed under cc by nc 4 0": "ccbync4",
    "this work is licensed under a creative commons attribution 4 0 international license": "ccby4",
    "this work is licensed under a creative commons attribution sharealike 4 0 international "
    "license": "ccbysa4",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international "
    "license": "ccbync4",
}

# Licence of each sequence of sentence identifiers, in the order in which they are tried.
RULES = (
    ("BSD-3-Clause", ("redistribute", "retain", "reproduce", "endorse")),
    ("BSD-2-Clause", ("redistribute", "retain", "reproduce")),
    ("MIT", ("grant", "include")),
    ("MIT", ("mit",)),
    ("ISC", ("isc",)),
    ("Apache-2.0", ("apache2", "comply", "obtain")),
    ("Apache-2.0", ("apache2",)),
    ("GPL-3.0-or-later", ("gpl3later",)),
    ("GPL-3.0-only", ("gpl3",)),
    ("GPL-2.0-or-later", ("gpl2later",)),
    ("GPL-2.0-only", ("gpl2",)),
    ("LGPL-2.1-or-later", ("lgpl21later",)),
    ("LGPL-2.1-only", ("lgpl21",)),
    ("LGPL-3.0-or-later", ("lgpl3later",)),
    ("LGPL-3.0-only", ("lgpl3",)),
    ("AGPL-3.0-or-later", ("agpl3later",)),
    ("AGPL-3.0-only", ("agpl3",)),
    ("MPL-2.0", ("mpl2",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-BY-4.0", ("ccby4",)),
    ("CC-BY-SA-4.0", ("ccbysa4",)),
    ("CC-BY-NC-4.0", ("ccbync4",)),
    ("All-Rights-Reserved", ("rights",)),
)

# Sentences end at these marks before white space, at blank lines, and at a
# line end when the next line starts with an upper-case letter.  A colon ends
# one only at the end of a line.  List numbers before a clause are dropped.
SENTENCE_END = r"[.!?;](?=\s|$)|:[ \t]*\n|\n(?=\s*\n|[\s#*/;-]*\p{Lu})"
LIST_NUMBER = r"(?m)^[ \t#*/;-]*\(?(\d|[a-z])[.)][ \t]+"


# Most pieces that a known sentence may be cut into.
MOST_PIECES = 12


def _sentence_ids(pieces: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences that start at each piece, in text order."""
    ids = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    starts = F.lit("|" + "|".join(sentences))

    def at(piece: Column, place: Column) -> Column:
        joined = [F.array_join(F.slice(pieces, place + 1, n), " ") for n in range(MOST_PIECES, 1, -1)]
        # Hardly any piece begins a known sentence, so few are joined and looked up.
        return F.when(starts.contains(F.concat(F.lit("|"), piece)),
                      F.coalesce(*[ids[text] for text in [*joined, piece]]))

    return F.array_compact(F.transform(pieces, at))


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Find licences in every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, licences (distinct, in the order of ``rules``) and
    sentence_ids (identifiers of the licence sentences, in text order), one
    row for each input row, repeated rows included.  Null and empty texts have
    empty lists; an empty table gives an empty table; other columns are ignored.
    """
    marked = F.regexp_replace(F.regexp_replace("text", LIST_NUMBER, ""), SENTENCE_END, "\u0001")
    words = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}\u0001]+", " ")
    pieces = F.filter(F.split(F.trim(words), r" *\x01 *"), lambda piece: piece != "")
    found = (docs.select("doc_id", pieces.alias("_pieces"))
             .select("doc_id", F.coalesce(_sentence_ids(F.col("_pieces"), sentences),
                                          F.array().cast("array<string>")).alias("sentence_ids")))
    # Each identifier is wrapped in bars, and a used-up sequence leaves a gap.
    found = found.withColumn("_left", F.array_join(
        F.transform("sentence_ids", lambda i: F.concat(F.lit("|"), i, F.lit("|"))), ""))
    names = []
    for n, (licence, sequence) in enumerate(rules):
        pattern = F.lit("".join(f"|{i}|" for i in sequence))
        found = found.withColumn(f"_{n}", F.when(F.col("_left").contains(pattern), F.lit(licence)))
        found = found.withColumn("_left", F.replace("_left", pattern, F.lit(" ")))
        names.append(F.col(f"_{n}"))
    return found.select("doc_id", F.array_distinct(F.array_compact(F.array(*names))).alias("licences"),
                        "sentence_ids")
