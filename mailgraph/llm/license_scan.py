"""Finding licence notices in texts.

Texts are read as overlapping windows of word shingles. MinHash bands over a
window retrieve the notices it may hold. Windows are at most four times as
long as the notices they look for, so the least similarity of a window that
holds a notice is known, and the number of bands follows from it: a notice is
missed with a probability of at most ``MISS``. Retrieved notices are then
checked exactly by the share of their shingles that the text has in that place.

Everyday notices of a few words are too short for that. Their windows are as
long as they are, which is one shingle, so one band finds each of them for certain.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.shingles import Shingler, mix, runs

MISS = 0.001
SHINGLE_WORDS = 5
TEXTS_AT_ONCE = 200

# Creative Commons licences by what stands between "CC-" and the version.
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# GNU licences and their versions, with the date in the title of the full text.
_GNU = [
    ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June"),
    ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June"), ("AGPL-3.0", "Affero General", "3", "19 November"),
]

# Wording of common licence notices and of passages that only one licence's full text has, by SPDX identifier.
# Wording that two licences share has both names, joined by OR. Words between bars tell a licence from its
# relatives: a text must have them as they are.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((name, f"|under the GNU {kind}| Public License, version |{version}|") for name, kind, version, _ in _GNU),
    *((name, f"|under the GNU {kind}| Public License |v{version}|") for name, kind, version, _ in _GNU),
    *((name, f"|GNU {kind}| Public License as published by the Free Software Foundation, either version |{version} of| the License") for name, kind, version, _ in _GNU),
    *((name, f"|GNU {kind}| Public License as published by the Free Software Foundation, |version {version}|") for name, kind, version, _ in _GNU),
    *((name, f"|GNU {kind}| Public License |Version {version}|, {date}") for name, kind, version, date in _GNU),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Creative Commons {kind} 4.0 International") for short, kind in _CREATIVE_COMMONS.items()),
    *((f"CC-{short}-3.0", f"Creative Commons {kind.replace('Derivatives', 'Derivs')} 3.0 Unported") for short, kind in _CREATIVE_COMMONS.items()),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "materials provided with the distribution. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. 3. Neither the name of"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC OR 0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"MPL-{version}", f"Mozilla Public License Version {version}") for version in ("1.1", "2.0")),
    *((f"EPL-{version}", f"{words}{version}") for version in ("1.0", "2.0") for words in (
        "the Eclipse Public License ", "Eclipse Public License v", "Eclipse Public License - v ", "Eclipse Public License, Version ")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    *((f"GFDL-{version}", f"GNU Free Documentation License, Version {version}") for version in ("1.1", "1.2", "1.3")),
    ("Artistic-2.0", "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed"),
]

_IDENTIFIERS = [
    "MIT", "ISC", "0BSD", "Unlicense", "Zlib", "WTFPL", "Apache-2.0", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "BSL-1.0", "CC0-1.0",
    "Artistic-2.0", *(f"BSD-{n}-Clause" for n in (2, 3, 4)), *(name for name, *_ in _GNU), *(f"GFDL-{v}" for v in ("1.1", "1.2", "1.3")),
    *(f"CC-{short}-{version}" for short in _CREATIVE_COMMONS for version in ("3.0", "4.0")),
]

# Everyday notices of a few words, which a text must have as they are.
SHORT_NOTICES = [
    *((name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS),
    *((name, f"{before} {name} License") for name in ("MIT", "ISC", "Zlib") for before in ("under the", "licensed under")),
    *((name, f"{name} License Copyright") for name in ("MIT", "ISC")),
    ("MIT", "The MIT License (MIT)"),
    *(("Apache-2.0", wording) for wording in ("Apache 2.0 License", "under the Apache License 2.0", "under Apache 2.0")),
    *((f"BSD-{n}-Clause", wording) for n in (2, 3, 4) for wording in (f"BSD {n}-Clause License", f"{n}-Clause BSD License")),
    *((f"{short}-{version}", f"{before} {short}{gap}v{version.removesuffix('.0')}")
      for short, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
      for before in ("licensed under", "under the", "under the GNU") for gap in ("", " ")),
    ("MPL-2.0", "Mozilla Public License 2.0"),
]

_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation and with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACED).split()


def seed_of(band: int) -> np.uint64:
    return np.uint64(0x9E3779B97F4A7C15 * (band + 1) & 0xFFFFFFFFFFFFFFFF)


def telling_shingles(wording: str, shingles: np.ndarray) -> list[np.ndarray]:
    """For each passage between bars the shingles, of the wording's in order, that hold all of it."""
    found, at = [], 0
    for k, part in enumerate(wording.split("|")):
        end = at + len(plain_words(part))
        if k % 2 and len(shingles):
            found.append(shingles[max(0, end - SHINGLE_WORDS) : at + 1])
        at = end
    return found


class NoticeFinder:
    """Finds ``notices`` (name, wording) of which a text holds at least the share ``containment`` and all telling words.

    Those in ``short`` a text must hold word for word.
    """

    def __init__(self, notices: list[tuple[str, str]], containment: float, short: list[tuple[str, str]] = ()):
        self.shingler, self.containment = Shingler(SHINGLE_WORDS), containment
        ordered = [self.shingler.sequence(plain_words(wording)) for _, wording in notices]
        self.notices = [(name, np.unique(shingles)) for (name, _), shingles in zip(notices, ordered)]
        self.telling = [telling_shingles(wording, shingles) for (_, wording), shingles in zip(notices, ordered)]
        self.short: dict[int, dict[int, str]] = defaultdict(dict)
        for name, wording in short:
            codes = self.shingler.codes(plain_words(wording))
            self.short[len(codes)][int(runs(codes, len(codes))[0])] = name
        self.sizes: dict[int, list[int]] = defaultdict(list)
        for i, (_, shingles) in enumerate(self.notices):
            if len(shingles):
                self.sizes[1 << (len(shingles) - 1).bit_length()].append(i)
        self.wanted = {step: [self.least(members, band) for band in range(self.bands(step))] for step, members in sorted(self.sizes.items())}

    def least(self, members: list[int], band: int) -> list[tuple[int, np.uint64]]:
        """Each notice with its MinHash in a band."""
        return [(i, mix(self.notices[i][1] ^ seed_of(band)).min()) for i in members]

    def bands(self, step: int) -> int:
        """Bands of one value each that a window of two steps needs to miss no more than ``MISS``."""
        fewest = min(len(self.notices[i][1]) for i in self.sizes[step])
        held = self.containment * fewest
        return math.ceil(math.log(MISS) / math.log(1 - held / (2 * step + fewest - held)))

    def find(self, texts: list[str | None]) -> list[tuple[int, str, int, float]]:
        """(index of the text, name, first word of the match's window, share found), each name once a text at its best place.

        The texts are searched as one row of shingles; only the exact check heeds where a text ends.
        """
        codes = [self.shingler.codes(plain_words(t)) for t in texts]
        parts = [runs(c, SHINGLE_WORDS) for c in codes]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        shingles = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        found: dict[tuple[int, str], tuple[float, int]] = {}
        near: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for band in range(max(map(len, self.wanted.values()), default=0) if len(shingles) else 0):
            least, width = mix(shingles ^ seed_of(band)), 1
            for step, wanted in self.wanted.items():
                if band < len(wanted):
                    if step > width:
                        least, width = np.minimum.reduceat(least, np.arange(0, len(least), step // width)), step
                    window = least.copy()
                    window[:-1] = np.minimum(least[:-1], least[1:])
                    for i, code in wanted[band]:
                        near[step].update((int(w), i) for w in np.flatnonzero(window == code))
        for step, windows in near.items():
            for window, i in windows:
                name, wanted = self.notices[i]
                # A notice may run on a little behind the window when words were added to it.
                start, stop = window * step, min((window + 3) * step, len(shingles))
                for text in range(int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop - 1, "right")) + 1):
                    begin = int(ends[text]) - len(parts[text])
                    own = shingles[max(start, begin) : min(stop, int(ends[text]))]
                    share = float(np.isin(wanted, own).mean())
                    if share >= self.containment and all(np.isin(t, own).any() for t in self.telling[i]):
                        best = found.get((text, name), (0.0, 0))
                        found[text, name] = max(best, (share, -max(0, start - begin)))
        for text, name, place in self.word_for_word(codes):
            found.setdefault((text, name), (1.0, -place))
        return [
            (text, name, -place, share) for (text, name), (share, place) in sorted(found.items())
            if " OR " not in name or not any((text, one) in found for one in name.split(" OR "))
        ]


    def word_for_word(self, texts: list[np.ndarray]) -> Iterator[tuple[int, str, int]]:
        """(index of the text, name, first word) of each short notice in the texts' word codes."""
        gap = np.zeros(1, np.uint64)  # keeps runs from crossing texts
        joined = np.concatenate([part for codes in texts for part in (codes, gap)]) if texts else gap
        starts = np.cumsum([0, *(len(codes) + 1 for codes in texts)])
        for size, wanted in self.short.items():
            windows = runs(joined, size)
            for at in np.flatnonzero(np.isin(windows, np.array(list(wanted), np.uint64))).tolist():
                text = int(np.searchsorted(starts, at, "right")) - 1
                if name := wanted.get(int(windows[at])):
                    yield text, name, at - int(starts[text])


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8, short: list[tuple[str, str]] = SHORT_NOTICES
) -> DataFrame:
    """One row for each document and licence found in its whole text: doc_id, license, word, containment.

    Wording that two licences share counts as "one OR other" unless the text
    also holds what tells them apart. ``word`` is where the matching window starts. Documents without a notice,
    and null or empty texts, give no row. Repeated rows are scanned separately.
    """

    def run(batches):
        finder = NoticeFinder(notices, containment, short)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = finder.find(batch.column(1).to_pylist())
            at, names, places, shares = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()),
                 pa.array(places, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "license", "word", "containment"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, license string, word long, containment double")
