"""Recognition of licence texts and notices by their sentences.

Known sentences have identifiers. They may have variable parts, such as the name of the holder
or a version. A document becomes the sequence of the known sentences in it, and ordered rules
over identifiers name the licence: three sentences are common to all BSD licences, those that
follow tell which it is. A rule with more sentences wins over a shorter one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Variable parts of sentences, as patterns over normalised words.
PARTS = {
    "name": r"(?:[a-z0-9]+ ){0,14}?[a-z0-9]+",
    "verb": "licensed|released|distributed|available|published|provided",
    "version": r"(?:version |v )?v?(?P<version>[0-9](?: [0-9])?)",
    "gnu": r"(?P<gnu>general|lesser general|library general|affero general)",
    "cc": r"(?P<cc>attribution(?: non ?commercial)?(?: share ?alike| no ?deriv(?:ative)?s)?)",
    "by": r"(?P<cc>by(?: nc)?(?: sa| nd)?)",
    "clauses": r"(?P<clauses>[234])",
}

#: Sentences of common licences and of the notices that refer to them, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-older": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "free-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-endorse": "Neither the name of {name} may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the {name} may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-short": "{verb} under the BSD {clauses}-Clause License",
    "bsd-named": "{verb} under the {clauses}-Clause BSD License",
    "apache-notice": "Licensed under the Apache License, {version} (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-short": "{verb} under the Apache License, {version}",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gnu-later": "free software: you can redistribute it and/or modify it under the terms of the GNU {gnu} Public License as published by the Free Software Foundation, either {version} of the License, or (at your option) any later version.",
    "gnu-only": "free software: you can redistribute it and/or modify it under the terms of the GNU {gnu} Public License as published by the Free Software Foundation, {version}",
    "gnu-only-before": "free software: you can redistribute it and/or modify it under the terms of the GNU {gnu} Public License {version} as published by the Free Software Foundation.",
    "gnu-hope": "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gnu-short": "{verb} under the GNU {gnu} Public License, {version}",
    "gnu-short-later": "{verb} under the GNU {gnu} Public License, {version} or later",
    "gnu-title": "GNU {gnu} Public License {version}, {name} Copyright (C) {name} Free Software Foundation",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.",
    "mpl-short": "{verb} under the Mozilla Public License, {version}",
    "mpl-title": "Mozilla Public License Version {version} 1. Definitions",
    "epl-notice": "made available under the terms of the Eclipse Public License {version}",
    "epl-short": "{verb} under the Eclipse Public License {version}",
    "boost-notice": "Distributed under the Boost Software License, {version}.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "mit-short": "{verb} under the MIT License",
    "cc-short": "{verb} under CC {by} {version}",
    "cc-full": "{verb} under a Creative Commons {cc} {version}",
    "cc-the": "{verb} under the Creative Commons {cc} {version}",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-short": "{verb} under CC0 1.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}

#: Licence by the identifiers that must follow each other, with nothing known between them.
RULES = {
    ("mit-grant", "mit-notice", "as-is"): "MIT",
    ("mit-grant", "mit-notice"): "MIT",
    ("mit-short",): "MIT",
    ("isc-grant",): "ISC",
    ("isc-older",): "ISC",
    ("free-grant",): "0BSD",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse"): "BSD-4-Clause",
    ("bsd-short",): "BSD-{clauses}-Clause",
    ("bsd-named",): "BSD-{clauses}-Clause",
    ("apache-notice", "apache-copy"): "Apache-{version}",
    ("apache-notice",): "Apache-{version}",
    ("apache-short",): "Apache-{version}",
    ("apache-title",): "Apache-2.0",
    ("gnu-later", "gnu-hope"): "{gnu}-{version}-or-later",
    ("gnu-later",): "{gnu}-{version}-or-later",
    ("gnu-only", "gnu-hope"): "{gnu}-{version}-only",
    ("gnu-only",): "{gnu}-{version}-only",
    ("gnu-only-before", "gnu-hope"): "{gnu}-{version}-only",
    ("gnu-only-before",): "{gnu}-{version}-only",
    ("gnu-short",): "{gnu}-{version}-only",
    ("gnu-short-later",): "{gnu}-{version}-or-later",
    ("gnu-title",): "{gnu}-{version}",
    ("mpl-notice",): "MPL-{version}",
    ("mpl-short",): "MPL-{version}",
    ("mpl-title",): "MPL-{version}",
    ("epl-notice",): "EPL-{version}",
    ("epl-short",): "EPL-{version}",
    ("boost-notice",): "BSL-{version}",
    ("boost-title",): "BSL-1.0",
    ("zlib-as-is", "zlib-grant"): "Zlib",
    ("cc-short",): "CC-{cc}-{version}",
    ("cc-full",): "CC-{cc}-{version}",
    ("cc-the",): "CC-{cc}-{version}",
    ("cc0-waiver",): "CC0-1.0",
    ("cc0-title",): "CC0-1.0",
    ("cc0-short",): "CC0-1.0",
    ("unlicense",): "Unlicense",
    ("reserved",): "All rights reserved",
}

#: Words of a notice that a licence name has in another form.
SPELLINGS = {
    "general": "GPL", "lesser general": "LGPL", "library general": "LGPL", "affero general": "AGPL",
    "attribution": "BY", "non commercial": "NC", "noncommercial": "NC", "share alike": "SA", "sharealike": "SA",
    "no derivatives": "ND", "noderivatives": "ND", "no derivs": "ND", "noderivs": "ND",
}
_spelled = re.compile("|".join(sorted(SPELLINGS, key=len, reverse=True))).sub
_words = re.compile(r"[a-z0-9]+").findall
_word = re.compile(r"[a-z0-9]+").finditer


def normalised(sentence: str) -> str:
    """Words and numbers in lower case with one space between; British spelling made American."""
    return " ".join(_words(sentence.lower())).replace("licence", "license")


def _value(part: str, words: str) -> str:
    """A variable part as licence names write it: '2' and '2 0' give '2.0', 'by sa' gives 'BY-SA'."""
    if part == "version":
        return words.replace(" ", ".") if " " in words else f"{words}.0"
    return _spelled(lambda found: SPELLINGS[found[0]], words).upper().replace(" ", "-")


class LicenseRules:
    """Known sentences, and rules over their identifiers."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: dict[tuple[str, ...], str] = RULES):
        self.patterns, openings = [], set()
        for name, sentence in sentences.items():
            pieces = re.split(r"\{(\w+)\}", sentence)  # plain text and names of variable parts by turns
            words = [w for i, piece in enumerate(pieces) for w in ([f"(?:{PARTS[piece]})"] if i % 2 else normalised(piece).split())]
            self.patterns.append((name, re.compile(" ".join(words) + r"\b")))
            openings.add(tuple(words[:3]))
        gap = r"[^a-z0-9]+"
        self.opening = re.compile(r"\b(?:" + "|".join(gap.join(o).replace("license", "licen[sc]e") for o in sorted(openings)) + r")\b")
        self.longest = 2 * max(map(len, sentences.values())) + 200
        self.rules = sorted(rules.items(), key=lambda rule: -len(rule[0]))

    def known(self, text: str) -> list[tuple[str, dict[str, str]]]:
        """Identifiers and variable parts of the known sentences in the text, in order; line breaks don't matter."""
        found, end, text = [], 0, text.lower()
        for start in self.opening.finditer(text):
            if start.start() < end:
                continue
            part = text[start.start() : start.start() + self.longest]
            words = normalised(part)
            matches = [(match.end(), name, match) for name, pattern in self.patterns if (match := pattern.match(words))]
            if matches:
                length, name, match = max(matches, key=lambda m: m[0])
                found.append((name, {k: _value(k, v) for k, v in match.groupdict().items()}))
                last = words.count(" ", 0, length)
                end = start.start() + next(word.end() for n, word in enumerate(_word(part)) if n == last)
        return found

    def licenses(self, text: str) -> list[str]:
        """Licences that the rules find, in order of appearance."""
        known, found, at = self.known(text), [], 0
        ids = tuple(name for name, _ in known)
        while at < len(ids):
            length, name = next(((len(r), n) for r, n in self.rules if ids[at : at + len(r)] == r), (1, None))
            if name:
                found.append(name.format_map(known[at][1]))
            at += length
        return found


def license_scan(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[tuple[str, ...], str] = RULES) -> DataFrame:
    """Licences named or granted in every document, one row per input row.

    Returns doc_id, licenses (distinct, in order of appearance; empty if none) and n_matches.
    A null text has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LicenseRules(sentences, rules)
        for batch in batches:
            found = [known.licenses(text or "") for text in batch.column(1).to_pylist()]
            columns = [pa.array([list(dict.fromkeys(f)) for f in found], pa.list_(pa.string())), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "licenses", "n_matches"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, licenses array<string>, n_matches long")
