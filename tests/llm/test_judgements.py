"""Quality rules, toxicity and licence scans on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import licenses, quality, toxicity
from tests.llm.conftest import document_table


@pytest.mark.parametrize(
    ("text", "kept"),
    [
        ("This is a plain paragraph with enough words in it to be kept.", True),
        ("Too short to keep.", False),
        ("one two three four five six seven " * 4, False),
        ("Home | News | Sport | Weather | Travel | Shop | Help | About | Contact | More", False),
        ("BUY!! NOW!! CHEAP!! WATCHES!! FOR!! ALL!! OF!! YOU!! TODAY!! ONLY!! HERE!!", False),
        ("the$$$ price### is%%% very&&& low*** and$$$ you### should%%% buy&&& it$$$ now###", False),
    ],
)
def test_verdicts(text, kept):
    assert quality.clean_text(text)[1].kept is kept


@pytest.mark.parametrize("line", ["Sales rose 5% last year.", "It costs $20.", "Research & development", "# Heading", "### Details", "* First item", "AT&T grew.", "We are #1 again.", "Weather | The Daily"])
def test_short_clean_lines_may_hold_a_symbol(line):
    assert quality.line_passes(line, quality.Rules())


@pytest.mark.parametrize("line", ["win$ now", "## $$ ##", "Home | News | Sport", "Home > News > Sport", "buy *** this", "<div> text"])
def test_short_lines_of_odd_punctuation_fail(line):
    assert not quality.line_passes(line, quality.Rules())


@pytest.mark.parametrize("line", ["He likes to read more books every year.", "I could not log in yesterday.", "They sign up.", "She read the privacy policy twice.", "All rights of tenants are reserved in the new law."])
def test_sentences_may_mention_what_pages_say(line):
    assert quality.line_passes(line, quality.Rules())


@pytest.mark.parametrize("line", ["Read more »", "Log in | Sign up", "Click here to subscribe to our newsletter", "Privacy Policy", "(c) 2020 Acme. All rights reserved.", "Powered by Acme", "Lorem ipsum dolor sit"])
def test_buttons_and_notices_fail(line):
    assert not quality.line_passes(line, quality.Rules())


def test_failing_lines_go_and_the_rest_stays(spark):
    body = "A first paragraph that reads like a text and says one thing or another, at some length, as they do."
    text = f"{body}\nAll rights reserved.\n\n{body}"
    cleaned, report = quality.clean_text(text)
    assert cleaned == f"{body}\n\n{body}"
    assert (report.n_dup_lines, report.n_failed_lines, report.n_symbols) == (1, 1, 0)
    good = "Ten words at least are needed for a text to be kept here, and\nAll rights reserved.\nhere are some more of them, so that little is lost."
    documents = document_table(spark, [(1, good, "a"), (1, good, "a"), (2, None, "b"), (3, "", None), (None, good, "a")])
    kept = quality.clean_documents(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "None"]
    assert kept.filter(F.col("text").contains("reserved") | (F.col("n_chars") != F.length("text"))).count() == 0
    assert quality.quality_reports(documents).filter("kept").count() == 3
    assert quality.quality_reports(documents.limit(0)).count() == 0


def test_severity_orders_held_out_texts(spark, prose):
    # Made-up insults stand for words that only graded documents have.
    rows, grades = [], []
    for i in range(600):
        grade = i % 3
        words = [*prose(i, 30, "abcd").split(), *([], ["blorp"], ["blorp", "snarfle"])[grade]]
        rows.append((i, " ".join(words), "a"))
        grades.append((i, grade))
    documents, labels = document_table(spark, [*rows, (None, None, None), (900, "", "a")]), spark.createDataFrame(grades, "doc_id long, grade int")
    model = toxicity.fit_on(documents, labels.filter("doc_id < 300"))
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.severity(documents, model)
    held_out = found.filter("doc_id >= 300 AND doc_id < 600")
    means = {r["g"]: r["m"] for r in held_out.groupBy((F.col("doc_id") % 3).alias("g")).agg(F.avg("expected_severity").alias("m")).collect()}
    assert means[0] < 0.3 < 0.7 < means[1] < 1.4 < means[2]
    assert held_out.filter(F.col("toxic") != (F.col("doc_id") % 3 > 0)).count() < 6
    assert found.count() == 602 and not found.filter("doc_id IS NULL OR doc_id = 900").filter("toxic").count()
    nothing = toxicity.fit_on(documents.limit(0), labels)
    assert toxicity.severity(documents, nothing).filter("toxic OR expected_severity <> 0").count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution."""
ENDORSE = """
   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
GNU = """
# {name} is free software{mark} you can redistribute it and/or modify
# it under the terms of the GNU {kind} Public License as published by
# the Free Software Foundation{mark2} either version {version} of the License, or
# (at your option) any later version.
#
# {name} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {kind} Public License for more details."""
APACHE = """ * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0"""


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (f"Copyright (c) 2021 Jane Doe\n\n{MIT}", ["MIT"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + ENDORSE, ["BSD-3-Clause"]),
        (APACHE, ["Apache-2.0"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
        ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
        (GNU.format(name="This program", kind="General", version=3, mark=":", mark2=","), ["GPL-3.0-or-later"]),
        (GNU.format(name="Frobnicate", kind="General", version=2, mark=";", mark2=";"), ["GPL-2.0-or-later"]),
        (GNU.format(name="This library", kind="Lesser General", version="2.1", mark=";", mark2=";"), ["LGPL-2.1-or-later"]),
        (GNU.format(name="This program", kind="Affero General", version=3, mark=":", mark2=","), ["AGPL-3.0-or-later"]),
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", ["GPL-2.0-only"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>", ["GPL-3.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
        ("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\nTHE SOFTWARE IS", ["0BSD"]),
        ("This software is provided 'as-is', without any express or implied\nwarranty.  In no event will the authors be held liable for any damages\narising from the use of this software.\n\nPermission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:", ["Zlib"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
        ("This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
        ("To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to This Work.", ["CC0-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Released under the MIT licence. All rights reserved.", ["MIT", "All rights reserved"]),
        ("Released under the 3-Clause BSD License", ["BSD-3-Clause"]),
        ("This text is about licences, and released under pressure. Redistributions of source code are rare.", []),
    ],
)
def test_published_licences_are_named(text, found):
    assert licenses.LicenseRules().licenses(text) == found


def test_licence_scan_of_a_table(spark):
    rows = [(1, f"{BSD}{ENDORSE} {MIT}", "a"), (1, f"{BSD}{ENDORSE} {MIT}", "a"), (2, None, "b"), (3, "", None), (None, "word " * 300_000 + MIT * 2, "a")]
    found = licenses.license_scan(document_table(spark, rows))
    assert sorted((str(r["doc_id"]), r["licenses"], r["n_matches"]) for r in found.collect()) == [
        ("1", ["BSD-3-Clause", "MIT"], 2), ("1", ["BSD-3-Clause", "MIT"], 2), ("2", [], 0), ("3", [], 0), ("None", ["MIT"], 2),
    ]
    assert licenses.license_scan(document_table(spark, rows).limit(0)).count() == 0
