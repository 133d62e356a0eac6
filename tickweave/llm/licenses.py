"""License notices in texts, by the Dice coefficient over word bigrams.

Lines, paragraphs and windows as long as a template are compared with the
templates below after both are reduced to lower-case words. A passage can reach
the threshold only if it holds a certain number of the template's bigrams, so
only places with that many are compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.license_texts import LICENSE_TEXTS
from tickweave.llm.texts import whole

# SPDX identifier, or the family where the wording leaves the version open, and names in use.
NAMES = (
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ("GPL-3.0", "GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GPL v3",
     "GPLv3"),
    ("GPL-2.0", "GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GPL v2",
     "GPLv2"),
    ("GPL", "GNU General Public License"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL v3", "LGPLv3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL v2.1", "LGPLv2.1"),
    ("LGPL-2.0", "GNU Library General Public License, version 2", "GNU Lesser General Public License, version 2"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL v3", "AGPLv3"),
    ("AGPL", "GNU Affero General Public License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    ("MPL-1.1", "Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    ("EPL-2.0", "Eclipse Public License, version 2.0", "Eclipse Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0", "Eclipse Public License 1.0"),
    ("BSD", "BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("CC0-1.0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"),
    ("BSL-1.0", "Boost Software License, version 1.0", "Boost Software License 1.0"),
)
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU_HEADERS = (("GPL-2.0", "program", "General", "2"), ("LGPL-3.0", "library", "Lesser General", "3"),
               ("LGPL-2.1", "library", "Lesser General", "2.1"),
               ("LGPL-2.0", "library", "Library General", "2"), ("AGPL-3.0", "program", "Affero General", "3"))

# Identifier and wording: short notices, file headers, whole short licenses, and the paragraph that marks a longer one.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies."),
    *((names[0], f"{verb} under {the}{name}") for names in NAMES for name in names[1:]
      for verb, the in product(("Released", "Licensed", "Distributed", "Available"), ("the ", ""))
      if the or re.search(r"\d", name)),
    *((names[0], f"This {work} is licensed under the {names[1]}.") for names in NAMES for work in ("work", "project")),
    *((f"CC-{code}-{version}", wording) for (code, terms), version in product(
        CC_TERMS.items(), ("4.0", "3.0", "2.5", "2.0")) for wording in (
            f"Licensed under CC {code} {version}.",
            f"This work is licensed under a Creative Commons {terms} {version} "
            f"{'International' if version == '4.0' else 'Unported' if version == '3.0' else 'Generic'} License.")),
    *((name, f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{family} Public License as published by the Free Software Foundation, either version {version} of the "
             "License, or (at your option) any later version.") for name, kind, family, version in GNU_HEADERS),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License version 2 as published by the Free Software Foundation."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                "you may not use this file except in compliance with the License. You may obtain a copy of the "
                "License at http://www.mozilla.org/MPL/"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *LICENSE_TEXTS,
)
THRESHOLD = 0.8


def words(text: str) -> list[str]:
    """Lower-case words and numbers; ``2.0`` is one number, and the same as ``2``."""
    return re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", re.sub(r"(?:\.0)+\b(?!\.\d)", "", text.lower()))


def bigrams(found: list[str]) -> set[tuple[str, str]]:
    return set(zip(found, found[1:], strict=False))


def dice(one: set, other: set) -> float:
    return 2 * len(one & other) / (len(one) + len(other)) if one or other else 0.0


def passages(lines: list[list[str]]) -> Iterator[tuple[int, int]]:
    """First and last word of every line and of every paragraph; lines without words end a paragraph."""
    at = start = 0
    for found in (*lines, []):
        if found:
            yield at, at + len(found) - 1
        elif at > start:
            yield start, at - 1
        if not found:
            start = at
        at += len(found)


class Scanner:
    """Templates, and which of them each bigram belongs to."""

    def __init__(self, templates: tuple[tuple[str, str], ...], threshold: float):
        self.threshold = threshold
        self.names = [name for name, _ in templates]
        found = [words(wording) for _, wording in templates]
        self.marks = [bigrams(f) for f in found]
        self.lengths = [len(f) - 1 for f in found]
        # A license is named only where the numbers in its wording, such as the version, are there too.
        self.numbers = [{word for word in f if word[0].isdigit()} for f in found]
        # No passage with fewer of a template's bigrams reaches the threshold.
        self.least = [max(1, -int(-(threshold * len(mark) / (2 - threshold) - 1e-9) // 1)) for mark in self.marks]
        self.owners = defaultdict(list)
        for i, mark in enumerate(self.marks):
            for pair in mark:
                self.owners[pair].append(i)
        self.known = set(self.owners)

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """First line, number of lines, license and Dice coefficient of each notice."""
        found = words(text)
        shared = self.known.intersection(zip(found, found[1:], strict=False))
        held = Counter(i for pair in shared for i in self.owners[pair])
        likely = [i for i, count in held.items() if count >= self.least[i]]
        if not likely:
            return []
        lines = [words(line) for line in text.split("\n")]
        line_of = [number for number, line in enumerate(lines) for _ in line]
        pairs = list(zip(found, found[1:], strict=False))
        places = [(at, pair) for at, pair in enumerate(pairs) if pair in shared]
        blocks = sorted(set(passages(lines)))
        matches = []
        for i in likely:
            mark, least, length = self.marks[i], self.least[i], self.lengths[i]
            hits = [at for at, pair in places if pair in mark]
            spans = {(a, b) for a, b in blocks if bisect_left(hits, b) - bisect_left(hits, a) >= least}
            for first, last in zip(hits, hits[least - 1:], strict=False):
                spans.update((a, min(a + length, len(pairs))) for a in range(max(0, last - length + 1), first + 1))
            for a, b in spans:
                own = set(pairs[a:b])
                score = dice(own, mark)
                if score >= self.threshold and self.numbers[i].issubset(found[a:b + 1]):
                    # How many more bigrams agree than differ, so that a whole header goes before its first words.
                    agree = 3 * len(own & mark) - len(own) - len(mark)
                    matches.append((-agree, -score, i, a, b))
        taken, best = bytearray(len(found)), []
        for _, score, i, a, b in sorted(matches):
            if not any(taken[a:b + 1]):
                taken[a:b + 1] = b"\1" * (b + 1 - a)
                best.append((line_of[a], line_of[b] - line_of[a] + 1, self.names[i], -score))
        return sorted(best)


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
         threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that matches a template: ``doc_id, line, lines, license, dice``.

    ``line`` counts from 0. Of passages that overlap only the best is named, on a
    tie by the first template in the list. Null, empty and unlicensed texts give
    no row; repeated rows give their rows each. Other columns are ignored.
    """
    scanner = Scanner(templates, threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc.as_py(), *notice) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                     for notice in scanner.find(text.as_py())]
            columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    batch["doc_id"].type, pa.int32(), pa.int32(), pa.string(), pa.float64()), strict=True)],
                ["doc_id", "line", "lines", "license", "dice"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "line int, lines int, license string, dice double")
