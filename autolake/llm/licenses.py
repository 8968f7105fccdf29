"""License notices in texts, found by patience alignment with known wordings.

Words that occur once in the text and once in the template anchor the alignment. The longest series
of anchors in the same order in both is kept, and the gaps between anchors are aligned in the same
way, with the words that have become unique there. The share of the template that finds its place is
its coverage, so reflowed, trimmed or lightly edited notices are still found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cached_property
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.sources.tables import read_table

#: Least share of a template's words that must align, and of the words between the first and last of them.
MIN_COVERAGE = 0.8

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ADVERTISING = """All *advertising materials mentioning features or use of this software must display the following
*acknowledgement: This product includes software developed by the organization."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to *endorse or *promote
products derived from this software without specific prior written permission."""

_GNU = (
    ("GPL-2.0", "", "*2"), ("GPL-3.0", "", "*3"), ("LGPL-2.0", "*Library", "*2"), ("LGPL-2.0", "*Lesser", "*2"),
    ("LGPL-2.1", "*Lesser", "*2.*1"), ("LGPL-3.0", "*Lesser", "*3"), ("AGPL-3.0", "*Affero", "*3"),
)
_CREATIVE_COMMONS = (
    ("BY", "*Attribution"), ("BY-SA", "*Attribution-*ShareAlike"), ("BY-NC", "*Attribution-*NonCommercial"),
    ("BY-ND", "*Attribution-*NoDerivatives"), ("BY-NC-SA", "*Attribution-*NonCommercial-*ShareAlike"),
    ("BY-NC-ND", "*Attribution-*NonCommercial-*NoDerivatives"),
)

#: Common notices and short licenses, by SPDX identifier; several wordings may share one. Words after an asterisk tell
#: close wordings apart: without them a notice is another license's.
TEMPLATES = (
    ("MIT", "Released under the *MIT License."),
    ("MIT", "Licensed under the *MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""),
    ("Apache-2.0", "Licensed under the *Apache License, Version *2.0."),
    ("Apache-2.0", """Licensed under the *Apache License, Version *2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD} {_BSD_ADVERTISING} {_BSD_NAMES}"),
    *((name, f"""you can redistribute it and/or modify it under the terms of the *GNU {kind} General Public License as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""")
      for name, kind, version in _GNU),
    *((name, f"""you can redistribute it and/or modify it under the terms of the *GNU {kind} General Public License version
{version} as published by the Free Software Foundation.""") for name, kind, version in _GNU),
    *((name, f"This work is licensed under the *GNU {kind} General Public License, version {version}.") for name, kind, version in _GNU),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the *Mozilla Public License, v. *2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("EPL-1.0", """made available under the terms of the *Eclipse Public License *v1.0 which accompanies this distribution, and is
available at http://www.eclipse.org/legal/epl-v10.html"""),
    ("EPL-2.0", """made available under the terms of the *Eclipse Public License *2.0 which is available at
http://www.eclipse.org/legal/epl-2.0"""),
    ("BSL-1.0", "Distributed under the *Boost Software License, Version 1.0."),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be
misrepresented; you must not claim that you wrote the original software."""),
    ("Unlicense", """This is free and *unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""),
    ("CC0-1.0", "This work is licensed under *CC0 1.0 Universal."),
    ("CC0-1.0", """To the extent possible under law, the author has *waived all copyright and related or neighboring rights to
this work."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have *dedicated all copyright and related and neighboring
rights to this software to the public domain worldwide."""),
    *((f"CC-{code}-{version}.0", f"This work is licensed under a Creative *Commons {name} *{version}.0 {scope} License.")
      for code, name in _CREATIVE_COMMONS for version, scope in ((4, "International"), (3, "Unported"))),
    *((f"CC-{code}-{version}.0", f"Licensed under *CC *{code.replace('-', '-*')} *{version}.0.")
      for code, _ in _CREATIVE_COMMONS for version in (4, 3)),
)

_WORD = re.compile(r"\w+")


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs, given in order of their first place, whose second places rise too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        tops[pile : pile + 1] = [place]
        ends[pile : pile + 1] = [i]
        before.append(ends[pile - 1] if pile else -1)
    series, i = [], ends[-1] if ends else -1
    while i >= 0:
        series.append(pairs[i])
        i = before[i]
    return series[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of the same words in both lists, rising in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        found += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(found)


class _Template:
    def __init__(self, name: str, text: str) -> None:
        self.name = name
        self.words = _WORD.findall(text.lower())
        marked = re.finditer(r"(\*?)\b\w+", text)
        self.needed = {place for place, word in enumerate(marked) if word[1]}

    @cached_property
    def cues(self) -> list[str]:
        """Words of which a text with enough coverage must hold one: more than may be missing, the longest first."""
        allowed = int((1 - MIN_COVERAGE) * len(self.words) + 1e-9)
        count, cues = Counter(self.words), []
        for word in sorted(count, key=lambda w: (-len(w), w)):
            cues.append(word)
            allowed -= count[word]
            if allowed < 0:
                break
        return cues

    @cached_property
    def telling(self) -> set[str]:
        """Words that show whether the template may occur."""
        return {*self.cues, *(self.words[place] for place in self.needed)}

    def may_occur(self, present: set[str]) -> bool:
        """Whether a text with these of the telling words may hold the template."""
        return not present.isdisjoint(self.cues) and all(self.words[place] in present for place in self.needed)

    @cached_property
    def cue(self) -> re.Pattern:
        return re.compile(r"\b(?:" + "|".join(self.cues) + r")\b")

    def notices(self, lowered: str) -> list[dict]:
        """Where the template occurs, with its coverage and its place in characters."""
        found: list[dict] = []
        starts, ends = [0], [0]  # of the notices found so far, in order
        cues = list(self.cue.finditer(lowered))
        places: dict[str, list[int]] = {}
        for cue in cues:
            places.setdefault(cue[0], []).append(cue.start())
        single = {word for word in self.cues if self.words.count(word) == 1}
        for cue in sorted(cues, key=lambda c: (c[0] not in single, c.start())):
            at = bisect_right(starts, cue.start())
            low, high = ends[at - 1], starts[at] if at < len(starts) else len(lowered)
            if cue.start() < low:
                continue
            run = None
            if cue[0] in single and len(places[cue[0]]) > 1:
                # Each copy of a notice holds this word once, so between its neighbours lies one whole copy.
                same = places[cue[0]]
                i = bisect_left(same, cue.start())
                before = max(low, same[i - 1] + len(cue[0])) if i else low
                after = min(high, same[i + 1]) if i + 1 < len(same) else high
                run = self._run(lowered, cue, before, after, self.words.index(cue[0]))
            run = run or self._run(lowered, cue, low, high)
            if run:
                start, end, words = run
                at = bisect_right(starts, start)
                starts.insert(at, start)
                ends.insert(at, end)
                found.append({"license": self.name, "coverage": words / len(self.words), "start": start, "end": end})
        return found

    def _run(self, lowered: str, cue: re.Match, low: int, high: int, place: int | None = None) -> tuple[int, int, int] | None:
        """The notice around a cue: start, end and aligned words. With ``place``, the cue stands for that word of the template."""
        reach = 2 * len(self.words)
        before = [m.span() for m in _WORD.finditer(lowered, max(low, cue.start() - 12 * reach), cue.start())][-reach:]
        after = [m.span() for m in islice(_WORD.finditer(lowered, cue.start(), high), reach + 1)]
        spans = before + after
        words = [lowered[a:b] for a, b in spans]
        if place is None:
            pairs = align(words, self.words)
        else:
            middle = len(before)
            pairs = align(words[:middle], self.words[:place])
            pairs += [(i + middle, j + place) for i, j in align(words[middle:], self.words[place:])]
        # Stray common words far from the notice align too; the densest run of pairs is the notice.
        run = _densest(pairs)
        if len(run) < MIN_COVERAGE * len(self.words) or not self.needed <= {j for _, j in run}:
            return None
        return spans[run[0][0]][0], spans[run[-1][0]][1], len(run)


def _densest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The run of aligned words that gains most when each word between them costs as much as coverage allows."""
    best, best_gain, start, gain = (0, 0), 0.0, 0, 0.0
    cost = MIN_COVERAGE / (1 - MIN_COVERAGE) / 4
    for i, (at, _) in enumerate(pairs):
        gain -= cost * (at - pairs[i - 1][0] - 1) if i else 0
        if gain <= 0:
            start, gain = i, 0.0
        gain += 1
        if gain > best_gain:
            best, best_gain = (start, i + 1), gain
    return pairs[slice(*best)]


def find_notices(text: str | None, templates: list[_Template]) -> list[dict]:
    """Notices of all templates in order of place; where they overlap, the one that covers more words stays."""
    lowered = (text or "").lower()
    if len(lowered) != len(text or ""):  # a few letters grow when lower-cased; keep places right
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    present = {word for word in {w for t in templates for w in t.telling} if word in lowered}
    found = [
        n | {"words": round(n["coverage"] * len(t.words))} for t in templates if t.may_occur(present) for n in t.notices(lowered)
    ]
    kept: list[dict] = []
    for notice in sorted(found, key=lambda n: (-n["words"], -n["coverage"], n["start"], n["license"])):
        if all(notice["end"] <= k["start"] or notice["start"] >= k["end"] for k in kept):
            kept.append(notice)
    return sorted(({k: v for k, v in n.items() if k != "words"} for n in kept), key=lambda n: n["start"])


def license_notices(text: Column | str, templates=TEMPLATES) -> Column:
    """Array of the notices in a text column: license, coverage, start and end. Empty for null and empty texts."""
    known = [_Template(name, wording) for name, wording in templates]

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def notices(texts: pd.Series) -> pd.Series:
        return pd.Series([find_notices(text, known) for text in texts], dtype=object)

    return notices(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licenses that its notices name, and where they stand."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", license_notices("text").alias("notices"))
    return docs.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
