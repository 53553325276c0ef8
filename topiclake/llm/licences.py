"""Licences of the files in a source tree.

Every line, paragraph and whole text of a file, and every stretch as long as the
template, is compared with licence texts and notices by the cosine of sparse
TF-IDF vectors. Notices of related licences differ in a word or two, so those
words must be there. Files without a statement of their own take the licence of
the nearest directory above them that holds a licence file. Word frequencies are
counted over all files.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.llm.support import flat_bytes, slices, spread_join, written
from topiclake.llm.wordhash import NOT_ALPHANUMERIC, word_hashes, word_spans

# Notices and key passages of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See LICENSE in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: Redistributions of source code must retain the "
                     "above copyright notice. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    # What sets this licence's text apart from the GPL's.
    ("AGPL-3.0", "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other "
                 "provision of this License, if you modify the Program, your modified version must prominently offer all "
                 "users interacting with it remotely through a computer network (if your version supports such "
                 "interaction) an opportunity to receive the Corresponding Source of your version by providing access to "
                 "the Corresponding Source from a network server at no charge, through some standard or customary means "
                 "of facilitating copying of software."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
]
# Names that notices give the licences.
NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU LGPL v3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}
for _version, _kind in (("3.0", "Unported"), ("4.0", "International")):
    for _code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        _name = (_code.replace("BY", "Attribution").replace("NC", "NonCommercial").replace("SA", "ShareAlike")
                 .replace("ND", "NoDerivatives"))
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"Creative Commons {_name} {_version} {_kind} License",
                                           f"{_name} {_version} {_kind}"]
TEMPLATES += [(licence, f"{start} {name}") for licence, names in NAMES.items() for name in names
              for start in ("", "Licensed under the", "released under the terms of the")]
TEMPLATES += [(licence, f"SPDX-License-Identifier: {licence}{end}") for licence in NAMES
              for end in (("", "-only", "-or-later") if "GPL" in licence else ("",))]
TEMPLATES += [(licence, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                        f"{name} General Public License as published by the Free Software Foundation, either version 3 of "
                        "the License, or (at your option) any later version.")
              for licence, name in (("AGPL-3.0", "Affero"), ("LGPL-3.0", "Lesser"))]
TEMPLATES += [(text.name.removesuffix(".txt"), text.read_text(encoding="utf-8"))
              for text in sorted(package_files("topiclake.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
              if text.name.endswith(".txt")]
# Templates of fewer than NOTICE_WORDS words match only where all of these that they hold occur.
NOTICE_WORDS = 70
TELLING_WORDS = ("0 0bsd 1 2 3 4 affero agpl agplv3 apache artistic attribution boost bsd by cc cc0 clause eclipse general gpl "
                 "gplv2 gplv3 isc lesser lgpl lgplv2 lgplv3 license mit mozilla mpl nc nd new noncommercial noderivatives "
                 "sa sharealike simplified spdx unlicense v2 v3 waived zero zlib")
BLOCK_WORDS = 1 << 20
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([-_.].*)?$"


def _template_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all words in the templates, and their counts per template."""
    words, rows = word_hashes(*flat_bytes(pa.array([text for _, text in TEMPLATES])), NOT_ALPHANUMERIC)
    vocabulary, place = np.unique(words, return_inverse=True)
    counts = np.zeros((len(TEMPLATES), len(vocabulary)))
    np.add.at(counts, (np.repeat(np.arange(len(TEMPLATES)), np.diff(rows)), place), 1)
    return vocabulary, counts


def _known(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's place in the vocabulary, or -1."""
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[place] == words, place, -1)


def _file_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many files of a batch each template word occurs; -1 counts the files."""
    vocabulary, _ = _template_words()
    for batch in batches:
        totals = np.zeros(len(vocabulary), np.int64)
        for part in slices(batch, "text"):
            words, rows = word_hashes(*flat_bytes(part.column("text")), NOT_ALPHANUMERIC)
            place = _known(words, vocabulary)
            pairs = np.unique(np.repeat(np.arange(len(rows) - 1), np.diff(rows))[place >= 0] * len(vocabulary)
                              + place[place >= 0])
            totals += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))),
                                          pa.array(np.append(batch.num_rows, totals))], ["word", "n"])


def _telling_words(vocabulary: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    """For each template, the places in the vocabulary of the words that its matches must hold."""
    words, _ = word_hashes(*flat_bytes(pa.array([TELLING_WORDS])), NOT_ALPHANUMERIC)
    telling = np.isin(vocabulary, words)
    return [np.flatnonzero(telling & (row > 0)).tolist() if row.sum() < NOTICE_WORDS else [] for row in counts]


def _lengths(words: np.ndarray, squares: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length of the TF-IDF vector of each stretch of words, given every word's squared weight."""
    out = np.zeros(len(begins))
    sizes = np.cumsum(ends - begins)
    at = 0
    while at < len(begins):
        stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_WORDS, side="right")))
        size = ends[at:stop] - begins[at:stop]
        owner = np.repeat(np.arange(stop - at), size)
        place = np.arange(len(owner)) + np.repeat(begins[at:stop] - np.cumsum(size) + size, size)
        order = np.lexsort((words[place], owner))
        place, owner = place[order], owner[order]
        first = np.flatnonzero(np.append(True, (np.diff(owner) > 0) | (words[place[1:]] != words[place[:-1]])))
        times = np.diff(np.append(first, len(place)))
        out[at:stop] = np.bincount(owner[first], times ** 2 * squares[place[first]], stop - at)
        at = stop
    return np.sqrt(out)


def _stretches(near: np.ndarray, bound: np.ndarray, size: int) -> np.ndarray:
    """Of each run of neighbouring starts in ``near``, the most promising one and others at small steps."""
    run = np.cumsum(np.diff(near, prepend=near[:1]) > 1)
    first = np.flatnonzero(np.diff(run, prepend=-1))
    order = np.lexsort((-bound, run))
    return np.union1d(near[order[first]], near[(near - near[first][run]) % max(1, size // 16) == 0])


def _best_matches(words: np.ndarray, place: np.ndarray, file: np.ndarray, begins: np.ndarray, ends: np.ndarray,
                  weights: np.ndarray, unknown: float, counts: np.ndarray, telling: list[list[int]], threshold: float
                  ) -> dict[int, tuple[float, int]]:
    """The best cosine of each file that reaches the threshold, and minus the number of its template.

    ``begins`` and ``ends`` bound the lines, paragraphs and whole texts. A
    stretch's product with a template is a sum over its words, so running sums
    give it for all stretches. So is a lower bound of its length, and only
    stretches that may reach the threshold by it are measured exactly.
    """
    squares = np.append(weights, unknown)[place] ** 2
    total = np.append(0.0, np.cumsum(squares))
    sizes, norms = counts.sum(axis=1).astype(int), np.sqrt((counts ** 2) @ weights ** 2)
    where: dict[int, np.ndarray] = {}
    found = []
    for number, needed in enumerate(telling):
        for word in needed:
            if word not in where:
                where[word] = np.flatnonzero(place == word)
        if any(len(where[word]) == 0 for word in needed):
            continue
        size = int(sizes[number])
        table = np.append(counts[number] * weights ** 2 / norms[number], 0.0)
        products = np.append(0.0, np.cumsum(table[place]))
        starts = np.arange(max(len(words) - size + 1, 0))
        if needed:
            rarest = where[min(needed, key=lambda word: len(where[word]))]
            starts = np.unique(rarest[:, None] - np.arange(size))
            starts = starts[(starts >= 0) & (starts + size <= len(words))]
        starts = starts[file[starts] == file[starts + size - 1]]
        least = threshold * (1 - 1e-9)
        bound = (products[starts + size] - products[starts]) / np.sqrt(total[starts + size] - total[starts])
        near = bound >= least
        starts = _stretches(starts[near], bound[near], size) if near.any() else starts[:0]
        given = np.flatnonzero(products[ends] - products[begins] >= least * np.sqrt(total[ends] - total[begins]))
        a, b = np.append(starts, begins[given]), np.append(starts + size, ends[given])
        for word in needed:
            held = np.searchsorted(where[word], b) > np.searchsorted(where[word], a)
            a, b = a[held], b[held]
        if len(a):
            found.append((a, b, np.full(len(a), number), products[b] - products[a]))
    best: dict[int, tuple[float, int]] = {}
    if found:
        a, b, number, product = map(np.concatenate, zip(*found))
        pairs, back = np.unique(np.stack([a, b]), axis=1, return_inverse=True)
        scores = np.minimum(product / _lengths(words, squares, *pairs)[back.reshape(-1)], 1.0).round(9)
        good = scores >= threshold
        for owner, score, template in zip(file[a[good]].tolist(), scores[good].tolist(), number[good].tolist()):
            best[owner] = max(best.get(owner, (0.0, 0)), (score, -template))
    return best


def _match(weights: np.ndarray, unknown: float, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = _template_words()
        telling = _telling_words(vocabulary, counts)
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = flat_bytes(part.column("text"))
                words, rows = word_hashes(data, bounds, NOT_ALPHANUMERIC)
                starts, _, _ = word_spans(data, bounds, NOT_ALPHANUMERIC)
                place = _known(words, vocabulary)
                file = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                lines = np.flatnonzero(data == 10)
                breaks = lines[1:][np.diff(lines) == 1]
                begins = []
                for cuts in (lines, breaks, lines[:0]):
                    # Segments are numbered in the order of the text and never cross files.
                    edge = np.searchsorted(cuts, starts) + file
                    begins.append(np.flatnonzero(np.diff(edge, prepend=-1) > 0))
                ends = [np.append(b[1:], len(words))[:len(b)] for b in begins]
                best = _best_matches(words, place, file, np.concatenate(begins), np.concatenate(ends), weights, unknown,
                                     counts, telling, threshold)
                hits = [best.get(i) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([
                    part.column("file_id"), part.column("path"),
                    pa.array([h and TEMPLATES[-h[1]][0] for h in hits], pa.string()),
                    pa.array([h and h[0] for h in hits], pa.float64())], ["file_id", "path", "own_licence", "score"])
    return run


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/*[^/]*$", "")


def scan_licences(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The licence of every row of ``files`` (``file_id``, ``path``, ``text``).

    Returns ``file_id``, ``path``, ``licence``, ``score`` (cosine of the file's own
    best match, null if none reaches ``threshold``) and ``inherited_from``, the
    directory whose licence file decided where the file states no licence itself.
    ``licence`` is null where nothing decides. Paths use ``/``; the top directory
    is empty. Of several licence files in a directory the best match counts, then
    the first by licence name. Null or empty texts state nothing, and files
    without a path inherit nothing.
    """
    spark = files.sparkSession
    files = files.select(F.col("file_id").cast("long").alias("file_id"), F.make_valid_utf8("path").alias("path"),
                         F.make_valid_utf8("text").alias("text"))
    vocabulary, _ = _template_words()
    # One number per template word.
    counted = dict(map(tuple, files.select("text").mapInArrow(_file_counts, "word long, n long")
                       .groupBy("word").agg(F.sum("n")).collect()))
    total = counted.get(-1, 0)
    weights = np.array([np.log((total + 1) / (counted.get(i, 0) + 1)) + 1 for i in range(len(vocabulary))])
    unknown = float(np.log(total + 1) + 1)
    own = written(files.mapInArrow(_match(weights, unknown, threshold),
                                   "file_id long, path string, own_licence string, score double")
                  .withColumn("directory", _directory(F.col("path"))), "own-licences")

    holders = written(own.where(F.col("own_licence").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
                      .groupBy(F.col("directory").alias("above"))
                      .agg(F.min(F.struct((-F.col("score")).alias("order"), "own_licence")).alias("best"))
                      .select("above", F.col("best.own_licence").alias("licence")), "licence-files")
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    paths = written(own.where("path is not null").select("directory").distinct()
                    .select("directory", F.explode(F.array_distinct(above)).alias("above")), "directories")
    nearest = written(spread_join(paths, holders, "above").groupBy("directory")
                      .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "licence")).alias("nearest"))
                      .select("directory", "nearest.above", "nearest.licence"), "inherited")
    return spread_join(own, nearest, "directory", "left").select(
        "file_id", "path", F.coalesce("own_licence", "licence").alias("licence"), "score",
        F.when(F.isnull("own_licence"), F.col("above")).alias("inherited_from"))
