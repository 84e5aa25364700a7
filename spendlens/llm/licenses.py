"""Find license texts and notices in documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from spendlens.llm.columns import quoted
from spendlens.llm.phrases import PhraseIndex, words_of

#: Public license notices, by SPDX identifier. One license can have several wordings.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

_SOURCE = TEMPLATES[[name for name, _ in TEMPLATES].index("BSD")][1]
_BINARY = (
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
TEMPLATES += [
    ("BSD-2-Clause", _SOURCE + _BINARY),
    ("BSD-3-Clause", _SOURCE + _BINARY + _NAMES),
    ("BSD-4-Clause", _SOURCE + _BINARY + _ADVERTISING + _NAMES),
]

for _id, _name, _versions in (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("AGPL", "GNU Affero General Public License", ("3",)),
):
    for _version in _versions:
        _full = f"{_id}-{_version if '.' in _version else _version + '.0'}"
        _terms = f"is free software: you can redistribute it and/or modify it under the terms of the {_name}"
        _published = "as published by the Free Software Foundation"
        TEMPLATES += [
            (_full, f"This work is licensed under the {_name}, version {_version}."),
            (_full, f"This work is licensed under the {_name} v{_version}."),
            (f"{_full}-or-later", f"This work is licensed under the {_name}, version {_version} or later."),
            (f"{_full}-or-later", f"This work is licensed under the {_name} v{_version} or later."),
            (f"{_full}-only", f"This program {_terms} version {_version} {_published}."),
            (f"{_full}-only", f"This program {_terms} {_published}, version {_version} of the License."),
            (f"{_full}-or-later", f"This program {_terms} {_published}, either version {_version} of the License, or (at your option) any later version."),
        ]
    # Without a version, any that was ever published can be chosen.
    _first = {"GPL": "1.0", "LGPL": "2.0", "AGPL": "1.0"}[_id]
    TEMPLATES.append((f"{_id}-{_first}-or-later", f"This work is licensed under the {_name}."))

for _id, _names in {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-No Derivative Works"],
}.items():
    for _version in (" 4.0 International", " 3.0 Unported", " 2.5 Generic", " 2.0 Generic", " 1.0 Generic", ""):
        _full = f"CC-{_id}-{_version[1:4]}".rstrip("-")
        TEMPLATES += [(_full, f"This work is licensed under a Creative Commons {_name}{_version} License.") for _name in _names]
        if _version:
            TEMPLATES.append((_full, f"Licensed under CC {_id}{_version[:4]}."))
# Short notices as people write them, and the lines that name a license by its identifier.
for _id, _names in {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU GPL v2 License", "GPLv2 License"],
    "GPL-3.0": ["GNU GPL v3 License", "GPLv3 License"],
    "LGPL-3.0": ["GNU LGPL v3 License", "LGPLv3 License"],
    "AGPL-3.0": ["GNU AGPL v3 License", "AGPLv3 License"],
}.items():
    for _name in _names:
        TEMPLATES += [(_id, f"{_start} the {_name}.") for _start in ("Licensed under", "Distributed under", "Distributed under the terms of")]
TEMPLATES += [("MIT", "MIT License Copyright (c)"), ("ISC", "ISC License Copyright (c)")]
TEMPLATES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in dict.fromkeys(name for name, _ in TEMPLATES) if _id != "BSD"]
TEMPLATES = list(dict.fromkeys(TEMPLATES))

#: Names that a notice must hold if its template does.
NAMES = {
    "mit": r"mit", "apache": r"apache", "bsd": r"bsd", "isc": r"isc", "mozilla": r"mozilla|mpl", "eclipse": r"eclipse|epl",
    "gnu": r"gnu|[al]?gpl(v\d)?", "cc": r"creative commons|cc", "cc0": r"cc0|waived all copyright",
}
#: What tells licenses with nearly the same notice apart: a notice holds it exactly if its template does.
TRAITS = {
    "affero": r"affero|agpl(v\d)?", "lesser": r"lesser|library general|lgpl(v\d)?", "later": r"(any|or) (later|newer)",
    "noncommercial": r"non ?commercial|nc", "noderivatives": r"no ?deriv\w*|nd", "sharealike": r"share ?alike|sa",
    "names": r"endorse or promote", "advertising": r"advertising materials",
}
_KNOWN = {key: re.compile(rf"\b(?:{pattern})\b") for key, pattern in (NAMES | TRAITS).items()}
_VERSION = re.compile(r"\b(?:version |v ?|[al]?gplv)?(\d+\.\d+)\b|\b(?:version |v ?|[al]?gplv)(\d+)\b")


def traits_of(text: str) -> tuple[set[str], set[str]]:
    """What a notice must share with its template: names and versions, and the traits of its license."""
    plain = " ".join(re.findall(r"v?\d+\.\d+|[^\W_]+", text.lower()))
    known = {key for key, pattern in _KNOWN.items() if pattern.search(plain)}
    versions = {(m[1] or m[2]).removesuffix(".0") for m in _VERSION.finditer(plain)}
    return known - TRAITS.keys() | versions, known & TRAITS.keys()


def winnow(index: PhraseIndex, window: int) -> None:
    """Keep of every template only the least hash in each run of ``window`` phrases.

    Any text that shares ``window`` phrases in a row with a template shares a kept one.
    """
    kept = np.zeros(len(index.sorted), bool)
    for text in range(len(index.texts)):
        own = np.flatnonzero(index.owner == text)
        own = own[np.argsort(index.place[own])]
        for at in range(max(1, len(own) - window + 1)):
            run = own[at : at + window]
            kept[run[np.argmin(index.sorted[run])] if len(run) else []] = True
    index.keep(kept)


def align(template: np.ndarray, text: np.ndarray, offset: int, band: int) -> tuple[int, int, int]:
    """``(matched words, first, end)`` of the best alignment of ``template`` with ``text`` near ``offset``.

    Template word ``i`` may only meet text words within ``band`` of ``offset + i``. Of
    alignments with the same number of matches the shortest stretch of text counts.
    """
    width = 2 * band + 1
    best = [(0, 0, 0)] * (width + 1)  # matches, minus the stretch's start and end: larger is better
    for i, word in enumerate(template.tolist()):
        row = [(0, 0, 0)] * (width + 1)
        for d in range(width):
            at = offset + i + d - band
            here = max(best[d + 1] if d + 1 < width else (0, 0, 0), row[d - 1] if d else (0, 0, 0))
            if 0 <= at < len(text) and text[at] == word:
                matches, start, _ = best[d]
                here = max(here, (matches + 1, start if matches else at, -(at + 1)))
            row[d] = here
        best = row
    matches, start, end = max(best)
    return matches, start, -end


def find_in_text(index: PhraseIndex, traits: list[tuple[set[str], set[str]]], text: str, coverage: float, band: int) -> list[tuple[int, float, int, int]]:
    """``(template, coverage, start, end)`` in characters; of overlapping finds the one with more words.

    ``traits`` has what ``traits_of`` gives for each template.
    """
    words, starts, ends = words_of(text)
    at, first = index.seeds(words)
    places = defaultdict(set)
    for t, f in zip(at.tolist(), first.tolist(), strict=True):
        for template, place in index.places(f):
            places[template].add(t - place)
    found, raw = [], text.encode("utf-8", "surrogatepass") if places else b""
    traits_in = cache(lambda start, end: traits_of(raw[starts[start] : ends[end - 1]].decode("utf-8", "surrogatepass")))
    for template, offsets in places.items():
        wanted, last = index.texts[template], None
        for offset in sorted(offsets):
            if last is not None and offset - last <= band:  # the same copy, with words put in or left out
                continue
            last = offset
            low, high = max(0, offset - band), min(len(words), offset + len(wanted) + band)
            if np.isin(wanted, words[low:high]).sum() < coverage * len(wanted) or not set.union(*traits[template]) <= set.union(*traits_in(low, high)):
                continue  # nothing near here can be enough
            matches, start, end = align(wanted, words, offset, band)
            if matches < coverage * len(wanted):
                continue
            needed, own = traits[template]
            there, others = traits_in(start, end)
            if needed <= there and own == others:
                found.append((matches, template, start, end))
    taken: list[tuple[int, float, int, int]] = []
    used = np.zeros(len(words), bool)
    for matches, template, start, end in sorted(found, key=lambda f: (-f[0], f[2], f[1])):
        if not used[start:end].any():
            used[start:end] = True
            taken.append((template, matches / len(index.texts[template]), start, end))
    place = lambda byte: len(raw[:byte].decode("utf-8", "surrogatepass"))
    return [(k, c, place(starts[a]), place(ends[b - 1])) for k, c, a, b in sorted(taken, key=lambda t: t[2])]


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 4,
    window: int = 4,
    coverage: float = 0.8,
    band: int = 8,
) -> DataFrame:
    """``(id, license, coverage, start, end)``: every license notice in every row of ``docs``.

    Fingerprints of the templates' ``n``-word phrases pick candidates. Each is aligned
    with the text around it, and reported if ``coverage`` of its words are found in order
    and the words that tell it from similar licenses agree, inserted ones included.
    ``start`` and ``end`` count characters. NULL, empty and short texts hold no notice.
    Repeated rows are searched and reported once each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    index, names = PhraseIndex([t for _, t in templates], n), [name for name, _ in templates]
    winnow(index, window)
    traits = [traits_of(t) for _, t in templates]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [
                (id_, names[k], share, start, end)
                for id_, text in zip(batch["id"], batch["text"], strict=True)
                for k, share, start, end in find_in_text(index, traits, text or "", coverage, band)
            ]
            yield pd.DataFrame(hits, columns=["id", "license", "coverage", "start", "end"])

    texts = docs.select(quoted(id_col).alias("id"), quoted(text_col).cast("string").alias("text"))
    return texts.mapInPandas(search, f"id {id_type}, license string, coverage double, start int, end int")
