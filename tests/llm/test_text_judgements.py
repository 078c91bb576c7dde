"""Language, quality, licences and addresses: held-out accuracy and small exact cases."""

from __future__ import annotations

import textwrap

import pytest
from pyspark.sql import functions as F

from farebox.llm import jobs
from farebox.llm.corpus import table
from farebox.llm.licences import RULES, scan_licences
from farebox.llm.quality import score_quality
from farebox.llm.url_rules import Rule, judge_urls
from farebox.sources.scratch import Scratch
from tests.conftest import data_root


def test_language_on_held_out_documents(spark, medium_dir):
    found = jobs.document_languages(spark, medium_dir).join(
        table(spark, medium_dir, "documents"), "doc_id")
    held = found.where("held_out AND lang IS NOT NULL AND text RLIKE '[\\\\p{L}]'")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    assert found.where("text IS NULL AND (lang_pred != 'und' OR NOT rejected)").count() == 0
    assert found.where("score < 0 OR score > 1").count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_against_labels_it_never_saw(spark, size):
    folder = str(data_root() / size)
    found = jobs.document_quality(spark, folder).withColumnRenamed("quality", "score").join(
        table(spark, folder, "labels"), "doc_id")
    right = found.groupBy("quality").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double")).alias("share"))
    shares = {r.quality: r.share for r in right.collect()}
    assert shares[1] > 0.97 and shares[0] > 0.95, shares


def test_quality_of_odd_rows(spark):
    prose = "The river runs past the old mill, and nobody has counted its fish. Some say there are none. "
    texts = [None, "", " \n", prose * 3, "again " * 300_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows * 2, "doc_id long, text string, pattern string, quality int")
    got = score_quality(df, Scratch(spark, "test")).collect()
    assert len(got) == 10 and all(r.quality == 0 and not r.kept for r in got if r.doc_id < 3)
    assert len({(r.doc_id, r.quality) for r in got}) == 5
    assert score_quality(df.limit(0), Scratch(spark, "test")).collect() == []


def test_licences(spark):
    # Notices made up from well-known licence texts.
    texts = [None, "", "Intro text.\nReleased under the MIT License.",
             "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this "
             "file except in compliance with the License.\n",
             "All rights reserved. This work is licensed under the GNU General Public License, version 3.",
             "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met:\n\n1. Redistributions of source "
             "code must retain the above copyright notice, this list of conditions and the following "
             "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, "
             "this list of conditions and the following disclaimer in the documentation and/or other "
             "materials provided with the distribution.\n", "The MIT License is mentioned here only."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in scan_licences(df).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["Apache-2.0"],
                   4: ["GPL-3.0-only", "All-Rights-Reserved"], 5: ["BSD-2-Clause"], 6: []}


GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
         "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
         "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
         "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
         "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
         "included in all copies or substantial portions of the Software.")
BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
         "that the following conditions are met:\n\n1. Redistributions of source code must retain the above "
         "copyright notice, this list of conditions and the following disclaimer.\n\n2. Redistributions in binary "
         "form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
         "the documentation and/or other materials provided with the distribution.")
GPL = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General "
       "Public License as published by the Free Software Foundation{} either version {} of the License, or (at your "
       "option) any later version.")
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
# The standard notice of each rule, in the order of the rules.
NOTICES = [
    ("BSD-3-Clause", BSD_2 + "\n\n3. Neither the name of the copyright holder nor the names of its contributors may "
     "be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", BSD_2), ("MIT", GRANT), ("MIT", "This project is licensed under the MIT License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at\n\n"
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-or-later", GPL.format(":", ",", 3)),
    ("GPL-3.0-only", "This program is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE\n\nVersion 2, June 1991"),
    ("LGPL-2.1-or-later", GPL.format(";", ";", 2.1).replace("program", "library").replace("GNU", "GNU Lesser")),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE\n\nVersion 2.1, February 1999"),
    ("LGPL-3.0-or-later", GPL.format(":", ",", 3).replace("GNU", "GNU Lesser")),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE\n\nVersion 3, 29 June 2007"),
    ("AGPL-3.0-or-later", GPL.format(":", ",", 3).replace("GNU", "GNU Affero")),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE\n\nVersion 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
     "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n"),
    ("CC-BY-4.0", CC.format("")), ("CC-BY-SA-4.0", CC.format("-ShareAlike")),
    ("CC-BY-NC-4.0", CC.format("-NonCommercial")), ("All-Rights-Reserved", "All rights reserved."),
]


def test_every_rule_finds_its_standard_notice_however_it_is_wrapped(spark):
    assert [name for name, _ in NOTICES] == [name for name, _ in RULES]
    rows = []
    for n, (_, notice) in enumerate(NOTICES):
        for width in (0, *range(40, 81)):
            lines = [line for part in notice.split("\n\n")
                     for line in (*(textwrap.wrap(part, width) if width else [part]), "")]
            rows.append((n, "int x;\n\n" + "\n".join(f" * {line}" if width % 2 else line for line in lines)))
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        name, rule = RULES[row.doc_id]
        assert (row.licences, row.sentence_ids) == ([name], list(rule))


def test_longest_url_rule_wins(spark):
    urls = {"http://a.net/x": ("net/", "block"), "https://m.Example.NET/en/1?q=/de/": ("example.net/en/", "allow"),
            "http://badexample.com/de/": (None, "allow"), "http://example.com/de/#x": ("example.com/de/", "block"),
            "http://a.net": (None, "allow"), "http://com/x.net/": (None, "allow"), "a.net/x": (None, "allow"),
            "http://b.org/frog": ("org/fr", "block"), None: (None, "allow"), "": (None, "allow")}
    rules = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
             Rule("org/fr", "block"))
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.", "x", "y")], "doc_id long, text string, _left string, sentence_ids string")
    assert [r.licences for r in scan_licences(docs).collect()] == [["All-Rights-Reserved"]]
    assert scan_licences(docs.limit(0)).collect() == []


def test_addresses_match_a_trial_of_every_rule(spark):
    """All rules tried on all of some made-up addresses, with rules that share tokens."""
    rules = tuple(Rule(f"{host}/{path}", verdict) for host, verdict in
                  (("com", "allow"), ("b.com", "block"), ("a.b.com", "allow")) for path in ("", "x", "x/y", "x/y/"))
    urls = [f"http{s}://{host}{path}" for s in ("", "s") for host in ("com", "b.com", "ab.com", "B.com", "a.b.com", "c.a.b.com", "com.b")
            for path in ("", "/", "/x", "/xy/", "/x/y", "/x/y/z", "?/x", "/X", "#x")] + ["b.com/x", "", None]

    def judge(url):
        if url is None or "://" not in url:
            return None, "allow"
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [r for r in rules if ("." + host).endswith("." + r.pattern.split("/")[0])
                and (slash + path).startswith("/" + r.pattern.split("/", 1)[1])]
        best = max(fits, key=lambda r: (len(r.pattern), r.pattern.index("/")), default=Rule(None, "allow"))
        return best.pattern, best.verdict

    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert judge_urls(df.limit(0), rules).collect() == []
