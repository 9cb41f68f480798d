"""Licence notices in texts, by likeness to licence templates.

Templates are full licence texts, the standard headers of source files and short
notices. Runs of words of about a template's length, wherever they start and
whatever line breaks they cross, are compared with it by the Dice coefficient of
their sets of word bigrams. Case and punctuation do not count. Where a template
states a version, a notice must state the same one.
"""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.text import PUNCTUATION, hash_words, mix, slices
from ratewise.sources.tables import read_table

#: What short notices call a licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache License 2.0", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "the GPL v2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "the GPL v3", "GPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the GNU AGPL v3", "AGPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the GNU LGPL v3", "LGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Licensed under the terms of {}"]

_GNU = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version. {0} is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {1}General Public License for more details."
)
#: Standard headers of source files.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
    'to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    "GPL-2.0": _GNU.format("This program", "", "2"),
    "GPL-3.0": _GNU.format("This program", "", "3"),
    "AGPL-3.0": _GNU.format("This program", "Affero ", "3"),
    "LGPL-2.1": _GNU.format("This library", "Lesser ", "2.1"),
    "LGPL-3.0": _GNU.format("This library", "Lesser ", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}


def _full_texts() -> dict[str, str]:
    """Licence texts by name, without the advice on use that follows the terms."""
    found = sorted((f for f in files("ratewise.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8").split("END OF TERMS AND CONDITIONS")[0] for f in found}


def _templates() -> dict[str, list[str]]:
    texts = _full_texts()
    return {
        name: [*(n.format(called) for called in names for n in NOTICES), f"SPDX-License-Identifier: {name}"]
        + [known[name] for known in (HEADERS, texts) if name in known]
        for name, names in NAMES.items()
    }


TEMPLATES = _templates()
LEAST_DICE = 0.9
#: So many lengths of runs are tried for a template; up to 20 words these are all that can reach ``LEAST_DICE``.
LENGTHS = 9

#: A version, with its day if given: licences of one version can differ in that alone.
_VERSION = re.compile(r"\b(?:version|v\.)\s+\d+(?:\.\d+)*(?:, \d+ \w+ \d{4})?", re.IGNORECASE)


def _bigrams(text: str) -> np.ndarray:
    hashes = hash_words(pc.utf8_lower(pa.array([text], pa.large_string())), PUNCTUATION).hashes
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _previous(values: np.ndarray) -> np.ndarray:
    """Where each value last occurred before, or -1."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    before = np.full(len(values), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def _distinct(at: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` values, how many distinct ones are among those at places ``at``."""
    # A value counts in the runs that start after its previous occurrence.
    first = np.maximum(before[at], at - length) + 1
    steps = np.bincount(np.maximum(first, 0), minlength=len(before) + 1) - np.bincount(at + 1, minlength=len(before) + 1)
    return np.cumsum(steps)[: len(before) - length + 1]


class _Template:
    def __init__(self, license: str, text: str, least: float):
        bigrams, version = _bigrams(text), _VERSION.search(text)
        self.license, self.bigrams = license, np.unique(bigrams)
        self.version = np.unique(_bigrams(version.group())) if version else bigrams[:0]
        shortest, longest = np.ceil(len(bigrams) * least / (2 - least)), np.floor(len(bigrams) * (2 - least) / least)
        self.lengths = np.unique(np.append(np.linspace(shortest, longest, LENGTHS).round(), len(bigrams))).astype(int)
        self.least_shared = len(self.bigrams) * least / (2 - least)

    def runs(self, values: np.ndarray, before: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
        """Runs of bigrams more like the template than their neighbours: (bigrams shared, dice, start, length)."""
        every, shared, version = np.arange(len(values)), *(np.flatnonzero(np.isin(values, x)) for x in (self.bigrams, self.version))
        found = []
        for length in self.lengths[self.lengths <= len(values)]:
            common = _distinct(shared, before, length)
            dice = 2 * common / (_distinct(every, before, length) + len(self.bigrams))
            dice[_distinct(version, before, length) < len(self.version)] = 0
            around = np.concatenate([[0], dice, [0]])
            for s in np.flatnonzero((dice >= least) & (dice > around[:-2]) & (dice >= around[2:])):
                found.append((int(common[s]), float(dice[s]), int(s), int(length)))
        return found


def license_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Notices found: (doc_id, line, license, dice).

    ``line`` is the line on which the notice starts, from 0. Of notices that share
    words, the one with most in common with its template counts, and the first
    template in order among equals. Null and empty texts have none.
    """
    known = [_Template(name, text, least) for name, texts in templates.items() for text in texts]
    known = [t for t in known if len(t.bigrams)]
    every = np.unique(np.concatenate([t.bigrams for t in known]))
    belongs = np.array([np.isin(every, t.bigrams) for t in known])
    least_shared = np.array([t.least_shared for t in known])

    def notices(values: np.ndarray, likely: np.ndarray) -> list[tuple[int, str, float]]:
        """Notices of one text, given its bigrams: (first word, license, dice)."""
        before, free = _previous(values), np.ones(len(values) + 1, dtype=bool)
        runs = [(-common, -dice, i, start, length) for i in likely for common, dice, start, length in known[i].runs(values, before, least)]
        found = []
        for _, dice, i, start, length in sorted(runs):
            if free[start : start + length + 1].all():
                free[start : start + length + 1] = False
                found.append((start, known[i].license, -dice))
        return sorted(found)

    def scan(batches):
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for texts in slices(batch.column("text")):
                lower = pc.utf8_lower(texts)
                words = hash_words(lower, PUNCTUATION)
                rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
                values = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
                place = np.minimum(np.searchsorted(every, values), len(every) - 1)
                hit = (every[place] == values) & (rows[1:] == rows[:-1])
                # Only texts that share enough distinct bigrams with a template can hold its notice.
                row, place = np.divmod(np.unique(rows[:-1][hit] * len(every) + place[hit]), len(every))
                begins = np.flatnonzero(np.diff(row, prepend=-1))
                text_ends = np.cumsum(pc.binary_length(lower).to_numpy(zero_copy_only=False))
                found = []
                for begin, end in zip(begins, np.append(begins[1:], len(row))):
                    if end - begin < least_shared.min():
                        continue
                    likely = np.flatnonzero(belongs[:, place[begin:end]].sum(axis=1) >= least_shared)
                    if len(likely):
                        r = row[begin]
                        first, last = words.rows[r], words.rows[r + 1]
                        text_start = text_ends[r - 1] if r else 0
                        breaks = np.flatnonzero(words.data[text_start : text_ends[r]] == 10) + text_start
                        for start, license, dice in notices(values[first : last - 1], likely):
                            found.append((ids[at + r], int(np.searchsorted(breaks, words.starts[first + start])), license, dice))
                at += len(texts)
                if found:
                    columns = list(zip(*found))
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "line", "license", "dice"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, line long, license string, dice double")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return license_notices(read_table(spark, data_dir, "documents"))
