"""Find licence texts by the digest of their canonical form.

Texts are compared whole: a document, each of its paragraphs and lines, and
each run of lines as long as a known text that starts the same way.  Their
canonical forms ignore case, punctuation, copyright lines, list marks, white
space and equivalent spellings, so one hash join against the digests of known
licences recognises them however they are laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm.common import table

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Notices in common use, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "This work is licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This work is licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
        "IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
        "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD-2-Clause": [BSD_CONDITIONS + BSD_DISCLAIMER],
    "BSD-3-Clause": [BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "GPL-3.0-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "GPL-2.0-or-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ],
    "LGPL-2.1-or-later": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
    ],
    "GPL-2.0-only": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 2.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

# Long licences as ``fingerprints`` gives them (first letters, number of letters, digest): the
# whole file as published, and its terms alone.
FULL_TEXTS = {
    "Apache-2.0": [
        ("apachelicenseversion20january2004httpwww", 8225, "1dc0e6a7ccea4afedcad269bc92b09915d3931b6dc04ac3f8dfe405ec5255cf0"),
        ("termsandconditionsforusereproductionandd", 7300, "caca43c962756d6b81af8e44070d6bb604cf0b4d90feafd2b4bfb151ac7c7228"),
    ],
    "CC0-1.0": [
        ("creativecommonslegalcodecc010universalcr", 5598, "e56e9eb5c1a6fc790bd3eb0e228042f093c7b5bd8662225ceea6e2c3567fe2b2"),
    ],
    "GPL-2.0-only": [
        ("gnugeneralpubliclicenseversion2june19915", 14119, "6400d4deb447264fddae595a49324dabbee62428a864f0936cf7e0db9c61de10"),
        ("everyoneispermittedtocopyanddistributeve", 11848, "810b46829ab9e1d85166ed49e32d41d2fa232b56018ede84025c91c8c59618d4"),
    ],
    "GPL-3.0-only": [
        ("gnugeneralpubliclicenseversion329june200", 27565, "a659bcb383deda3b41c730794caa905f09ef9dceab38a638f9b119ae92b404f5"),
        ("everyoneispermittedtocopyanddistributeve", 25506, "7afde58dff2c61b67451e93eea3d9e1a142ecc1efd4e11de3e4fe2299569f4e5"),
    ],
    "LGPL-2.1-only": [
        ("gnulessergeneralpubliclicenseversion21fe", 20730, "064067fbf48b2eaa85ae89ea002871bb562c2eaeff7d5cdcf0be6a1f74fb28ca"),
        ("everyoneispermittedtocopyanddistributeve", 19146, "81c93027a9c6c08bf72b53aadf2199f5cb3f67ce274f99100f9ea532b797a470"),
    ],
    "LGPL-3.0-only": [
        ("gnulessergeneralpubliclicenseversion329j", 5854, "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ],
    "MPL-2.0": [
        ("mozillapubliclicenseversion20definitions", 11837, "c6425da3ac29c86893dbef2de84b4fa6d59e37f03b8ceff7899ec9c7e9c85d5d"),
    ],
}

# Spellings that licence texts use for one another.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "owner": "holder",
    "owners": "holder",
    "holders": "holder",
    "https": "http",
}

# A line that names the copyright holder, not one where a sentence on copyright goes on.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n(©]*(copyright\b(?!\W+(notice|holder|owner|law|licen[cs]e|permission|and|or)s?\b)|\(c\)|©).*$|^all rights reserved\W*$"
)
LIST_MARK = r"(?im)^[^\p{L}\p{N}\n]*(\d{1,2}|[a-z])[.)][^\S\n]"
# The licence leaves this name to its user.
HOLDER_NAME = r"neitherthenameof.{1,100}?northenamesof(its|the|any)?contributors"
ANY_HOLDER = "neitherthenameofthecopyrightholdernorthenamesofitscontributors"

START = 40  # letters by which a text may be one of the known ones
LONG_TEXT = 100  # letters from which a known text is looked for over several lines; shorter ones stand on one
MOST_STARTS = 10_000  # different starts of known texts


def canonical_lines(text: Column) -> Column:
    """``text`` in lower case and one spelling, without copyright lines, list marks or punctuation, line breaks kept.

    Every word has a space of its own on either side, so that a spelling can
    be replaced by plain search.
    """
    unified = F.regexp_replace(text, r"\r\n?", "\n")
    unmarked = F.regexp_replace(F.regexp_replace(unified, COPYRIGHT_LINE, ""), LIST_MARK, "")
    plain = F.regexp_replace(F.lower(unmarked), r"[^\p{L}\p{N}\n]+", "  ")
    words = F.concat(F.lit(" "), F.replace(plain, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return words


def _letters(lines: Column) -> Column:
    return F.replace(F.replace(lines, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))


def digest(lines: Column) -> Column:
    """The digest of canonical lines, however their words are spaced or broken into lines; null without a word."""
    letters = _letters(lines)
    return F.when(letters != "", F.sha2(letters, 256))


def fingerprints(texts: DataFrame) -> DataFrame:
    """What ``find_licences`` compares of known texts (``licence``, ``text``).

    Returns ``licence``, ``start`` (the first letters of the canonical form),
    ``size`` (its number of letters) and ``digest``.  Texts without a word or
    without a name are left out.
    """
    letters = texts.select("licence", F.regexp_replace(_letters(canonical_lines(F.col("text"))), HOLDER_NAME, ANY_HOLDER).alias("letters"))
    letters = letters.where("licence IS NOT NULL AND letters != ''")
    return letters.select("licence", F.substring("letters", 1, START).alias("start"), F.length("letters").alias("size"), F.sha2("letters", 256).alias("digest")).distinct()


def known_notices(spark: SparkSession) -> DataFrame:
    """The fingerprints of all notices and licences listed above."""
    notices = spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "licence string, text string")
    full = [(name, *text) for name, texts in FULL_TEXTS.items() for text in texts]
    return fingerprints(notices).union(spark.createDataFrame(full, "licence string, start string, size int, digest string"))


def _longer_texts(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Known texts that begin with a line of a document, wherever they end: ``t1``, ``t2``, ``whole`` and ``licence``."""
    known = known.where(F.col("size") >= LONG_TEXT)
    bounds = known.groupBy("start").agg(F.max("size").alias("size")).limit(MOST_STARTS + 1).collect()
    if len(bounds) > MOST_STARTS:
        raise ValueError(f"the known texts start in more than {MOST_STARTS} ways")
    if not bounds:
        return lines.select("t1", "t2", F.lit(False).alias("whole"), F.lit("").alias("licence")).where("false")
    longest = max(b["size"] for b in bounds) + 200  # room for the holder's name
    rows = F.filter(F.transform(F.split("lines", "\n"), _letters), lambda row: row != "")
    # Exploding an array of one keeps Spark from splitting the text again for each use.
    rows = lines.select("t1", "t2", F.explode(F.array(rows)).alias("rows"))
    starts = F.zip_with("rows", F.slice("rows", 2, F.size("rows")), lambda row, after: F.substring(F.concat(row, F.coalesce(after, F.lit(""))), 1, START))
    starts = F.transform(starts, lambda start, i: F.struct(start.alias("start"), (i + 1).alias("line")))
    starts = F.filter(starts, lambda s: s["start"].isin([b["start"] for b in bounds]))
    begun = rows.select("t1", "t2", "rows", F.inline(starts))
    rest = F.regexp_replace(F.substring(F.array_join(F.slice("rows", F.col("line"), F.lit(longest)), ""), 1, longest), HOLDER_NAME, ANY_HOLDER)
    titled = (F.col("line") == 2) & F.get("rows", F.lit(0)).contains("license") & (F.length(F.get("rows", F.lit(0))) <= START)
    begun = begun.select("t1", "t2", "start", ((F.col("line") == 1) | titled).alias("first"), rest.alias("rest")).join(known, "start")
    same = begun.where(F.sha2(F.expr("substring(rest, 1, size)"), 256) == F.col("digest"))
    return same.select("t1", "t2", (F.col("first") & (F.length("rest") == F.col("size"))).alias("whole"), "licence")


def find_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences stated by each document; ``known`` holds the ``fingerprints`` to look for.

    Returns one row per row of ``docs``: ``key``; ``whole_text_licence``, the
    licence that the document consists of, with or without its title, or null;
    ``licences``, the sorted names of all licences that the document, a
    paragraph or a line of it states.  A known text of 100 or more letters is
    also found where it starts with a line and goes on over several lines or
    paragraphs.  Where known texts have one canonical form, all their names
    are given, and the first as ``whole_text_licence``.  Null and empty texts
    match nothing.  Other columns are ignored.
    """
    digests = known.select("licence", "digest").distinct()
    # Equal texts state the same licences, so a text stands for all its copies.
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    named = rows.select("key", F.xxhash64("text").alias("t1"), F.crc32(F.col("text").cast("binary")).alias("t2"))
    lines = rows.select(F.xxhash64("text").alias("t1"), F.crc32(F.col("text").cast("binary")).alias("t2"), canonical_lines(F.col("text")).alias("lines"))
    parts = F.concat(F.split("lines", "\n"), F.when(F.col("lines").rlike(r"\n *\n"), F.split("lines", r"\n *\n")).otherwise(F.array().cast("array<string>")))
    units = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("lines")).alias("digest"))),
        F.transform(parts, lambda part: F.struct(F.lit(False).alias("whole"), digest(part).alias("digest"))),
    )
    found = lines.select("t1", "t2", F.inline(units)).where("digest IS NOT NULL").join(digests, "digest")
    found = found.select("t1", "t2", "whole", "licence").union(_longer_texts(lines, known))
    stated = found.groupBy("t1", "t2").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("whole_text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )
    out = named.join(stated, ["t1", "t2"], "left")
    return out.select(F.col("key").alias(key), "whole_text_licence", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences stated by every document."""
    return find_licences(table(spark, tables_dir, "documents"), known_notices(spark))
