"""Search for licence notices in texts by MinHash bands over text windows.

Texts and notices become pairs of adjacent words (lower case, without
punctuation and numbers). Windows of eight pairs, one at every fourth pair, get
a MinHash signature in bands of one row. Any five pairs in a row lie inside one
window, so a notice shares at least half of some window's pairs with a notice
window, and sixteen bands miss it with a probability under 2 ** -16. Shorter
notices fill too little of a window for that; their pairs are looked up one by
one. Texts with a likely window are then compared exactly: a notice is found
where a stretch of its length contains enough of its word pairs.
The version that a notice states is read from the notice or from right behind it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlekit.llm.arrays import LOWER, hash_spans, slices, text_buffers, window_hashes

#: Notices by which texts state their licence, and passages that only the whole
#: text of a licence holds.
NOTICES = {
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "Distributed under the terms of the MIT License"],
    "apache": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "agpl": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "all-rights-reserved": ["All rights reserved"],
}
NOTICES["mit"] += [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the Software), to deal in the Software without restriction"
]
NOTICES["apache"] += [
    "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, "
    "no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of"
]
NOTICES["gpl"] += [
    "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "the GNU General Public License is intended to guarantee your freedom to share and change free software",
]
NOTICES["lgpl"] += [
    "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"
]
NOTICES["agpl"] += [
    "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to "
    "ensure cooperation with the community"
]
NOTICES["mpl"] += [
    "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license under intellectual property rights "
    "(other than patent or trademark) Licensable by such Contributor"
]
NOTICES |= {
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "0bsd": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "The software is provided as is and the author disclaims all warranties"
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely"
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc0": [
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) "
        "upon the creator and subsequent owner(s)"
    ],
    "bsl-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license"
    ],
    "epl": ["The accompanying program is provided under the terms of this Eclipse Public License"],
}
for _short, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES[f"cc-{_short.lower()}"] = [
        f"Licensed under CC {_short} 4.0",
        f"licensed under a Creative Commons {_long} 4.0 International License",
        f"You accept and agree to be bound by the terms and conditions of this Creative Commons {_long} 4.0 International Public License",
    ]
#: Licences by the names that tags and short notices give them.
for _name, _tag, _title in [
    ("mit", "MIT", "the MIT License"),
    ("apache", "Apache", "the Apache License"),
    ("gpl", "GPL", "the GNU General Public License"),
    ("lgpl", "LGPL", "the GNU Lesser General Public License"),
    ("agpl", "AGPL", "the GNU Affero General Public License"),
    ("bsd", "BSD", "the BSD License"),
    ("mpl", "MPL", "the Mozilla Public License"),
    ("isc", "ISC", "the ISC License"),
    ("ofl", "OFL", "the SIL Open Font License"),
    ("artistic", "Artistic", "the Artistic License"),
]:
    NOTICES.setdefault(_name, []).extend([f"SPDX-License-Identifier: {_tag}", f"licensed under {_title}", f"is under {_title}"])
for _name in ("gpl", "lgpl", "agpl"):
    NOTICES[_name] += [f"licensed under {_name}v", f"licensed under the {_name}"]
#: A version: one or two digits, with further parts or behind "v", "version" or a hyphen.
VERSION = r"(?:(?:\bversion|\bv\.?|(?<=[A-Za-z])v|-)\s*(\d{1,2}(?:\.\d+)*)|\b(\d{1,2}(?:\.\d+)+))(?![\w.]*\d)"
WINDOW, STRIDE, BANDS = 8, 4, 16
CONTAINED = 0.8

_WORD_BYTES = np.zeros(256, dtype=bool)
_WORD_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every pair of adjacent words, with the first byte of the first
    word and the byte after the second. Numbers and punctuation only separate.
    Neither words nor pairs cross texts, which begin at ``offsets``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _WORD_BYTES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    text = np.searchsorted(offsets, starts, side="right")
    within = np.flatnonzero(text[1:] == text[:-1])
    return window_hashes(hash_spans(LOWER[data], starts, ends), 2)[within], starts[within], ends[within + 1]


def notice_pairs(notice: str) -> np.ndarray:
    data = np.frombuffer(notice.encode(), np.uint8)
    return word_pairs(data, np.array([0, len(data)]))[0]


def signatures(pairs: np.ndarray) -> np.ndarray:
    """MinHash values of all windows, one row for each band."""
    blocks = -(-max(len(pairs), 1) // STRIDE) + WINDOW // STRIDE - 1
    padded = np.full(blocks * STRIDE, pairs[-1] if len(pairs) else 0, np.uint64)
    padded[: len(pairs)] = pairs
    out = np.empty((BANDS, blocks - WINDOW // STRIDE + 1), np.uint32)
    for band, factor in enumerate(_FACTORS):
        least = ((padded * factor) >> np.uint64(32)).astype(np.uint32).reshape(-1, STRIDE).min(axis=1)
        out[band] = np.minimum(least[:-1], least[1:])
    return out


class Notices:
    """Word pairs of all notices, and the band values of their windows."""

    def __init__(self, notices: dict[str, list[str]]):
        texts = [(name, notice_pairs(x)) for name, texts in notices.items() for x in texts]
        every = self.every = np.unique(np.concatenate([pairs for _, pairs in texts]))
        #: Name, length, pairs needed, and which of ``every`` belong to it.
        self.notices = [(name, len(x), int(np.ceil(CONTAINED * len(np.unique(x)))), np.isin(every, x)) for name, x in texts]
        self.fewest = min(needed for _, _, needed, _ in self.notices)
        self.short = np.unique(np.concatenate([x for _, x in texts if len(x) <= STRIDE] or [every[:0]]))
        self.short_bits = np.zeros(1 << 16, dtype=bool)
        self.short_bits[self.short & np.uint64(0xFFFF)] = True
        # The least value of a window is that of one of its pairs, so the values
        # of single pairs stand for every window that a notice can have.
        self.bits = np.zeros((BANDS, 1 << 16), dtype=bool)
        self.values = []
        for band, factor in enumerate(_FACTORS):
            values = np.sort(((every * factor) >> np.uint64(32)).astype(np.uint32))
            self.bits[band, values & 0xFFFF] = True
            self.values.append(values)

    def windows(self, pairs: np.ndarray) -> np.ndarray:
        """Windows that share at least one band with a notice, or a pair with a
        short one, and hold as many pairs of notices as the shortest one needs."""
        found = signatures(pairs)
        hit = np.zeros(found.shape[1], dtype=bool)
        for band, row in enumerate(found):
            likely = np.flatnonzero(self.bits[band, row & 0xFFFF])
            hit[likely[np.isin(row[likely], self.values[band])]] = True
        likely = np.flatnonzero(self.short_bits[pairs & np.uint64(0xFFFF)])
        hit[likely[np.isin(pairs[likely], self.short)] // STRIDE] = True
        windows = np.flatnonzero(hit)
        held = np.zeros(len(pairs) + WINDOW + STRIDE, np.int64)
        for k in range(WINDOW):
            at = windows * STRIDE + k
            held[windows] += np.isin(pairs[np.minimum(at, len(pairs) - 1)], self.every) & (at < len(pairs))
        return windows[held[windows] >= min(self.fewest, STRIDE + 1)]

    def verify(self, pairs: np.ndarray) -> list[tuple[str, int, int]]:
        """Notices that a text contains: name, first pair and last pair, the best
        notice for each stretch of text."""
        place = np.minimum(np.searchsorted(self.every, pairs), len(self.every) - 1)
        known = np.flatnonzero(self.every[place] == pairs)
        place = place[known]
        found = []
        for name, length, needed, own in self.notices:
            at = known[own[place]]
            close = np.flatnonzero(at[needed - 1 :] - at[: max(0, len(at) - needed + 1)] <= length)
            after = 0
            for i in close.tolist():
                if i < after:
                    continue
                run = at[i : np.searchsorted(at, at[i] + length + 1)]
                if len(np.unique(pairs[run])) >= needed:
                    found.append((-len(run), int(run[0]), int(run[-1]), name))
                    after = i + len(run)
        best: list[tuple[str, int, int]] = []
        for _, first, last, name in sorted(set(found)):
            if all(last < a or b < first for _, a, b in best):
                best.append((name, first, last))
        return sorted(best, key=lambda x: x[1])


def stated_version(notice: str, behind: str) -> str | None:
    """The version in a notice, or at the start of the text behind it."""
    lead = re.match(r"[\s,;(]*", behind).end()
    # The notice's last word may be the "version" or "v" that the number needs.
    word = re.search(r"[A-Za-z]*$", notice).start()
    found = re.search(VERSION, notice, re.I) or re.match(VERSION, behind[lead:], re.I)
    found = found or re.match(r"[A-Za-z]*?" + VERSION, notice[word:] + behind, re.I)
    return found and (found[1] or found[2])


def find_licences(text: Column, notices: dict[str, list[str]] = NOTICES) -> Column:
    """Licence notices of each whole text as an array of ``licence, start, end, version``,
    places in characters, end exclusive; empty for null and empty texts. The version is
    null where the notice states none."""
    known = Notices(notices)

    @F.arrow_udf("array<struct<licence: string, start: int, end: int, version: string>>")
    def find(column: pa.Array) -> pa.Array:
        data, offsets = text_buffers(column)
        rows: list[list[dict]] = [[] for _ in range(len(column))]
        for a, b in slices(offsets):
            own = data[offsets[a] : offsets[b]]
            pairs, starts, ends = word_pairs(own, offsets[a : b + 1] - offsets[a])
            windows = known.windows(pairs) if len(pairs) else pairs
            if not len(windows):
                continue
            cuts = np.searchsorted(starts, offsets[a : b + 1] - offsets[a])
            texts = np.unique(np.concatenate([np.searchsorted(cuts, np.minimum(windows * STRIDE + k, len(pairs) - 1), side="right") - 1 for k in range(WINDOW)]))
            for i in texts.tolist():
                low, high = cuts[i], cuts[i + 1]
                first = int(offsets[a + i] - offsets[a])
                for name, p, q in known.verify(pairs[low:high]):
                    start, end = int(starts[low + p]), int(ends[low + q])
                    before = len(own[first:start].tobytes().decode())
                    notice = own[start:end].tobytes().decode()
                    last = int(offsets[a + i + 1] - offsets[a])
                    behind = own[end : min(end + 24, last)].tobytes().decode(errors="ignore")
                    rows[a + i].append({"licence": name, "start": before, "end": before + len(notice), "version": stated_version(notice, behind)})
        fields = [("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("version", pa.string())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find(text)
