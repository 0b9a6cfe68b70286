"""Licences of source files, from their own notices or their nearest licensed directory.

An SPDX identifier names a file's licence.  Otherwise every line that speaks of
licensing is compared with known notices by the cosine of their TF-IDF vectors,
and the comments at a file's head, or the whole of a licence file, with the
standard licence texts.  Files without a notice inherit the licence of the
licence file in the nearest directory above them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachflow.llm.scratch import stored
from reachflow.session import ship_package

MIN_COSINE = 0.6

#: Notices by SPDX identifier: the usual short forms and the first lines of the licence texts.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
)

_TERM = re.compile(rb"[a-z]+|[0-9]+")
_MENTION = re.compile(rb"licen[cs]e|public domain|creative commons", re.IGNORECASE)
_SPDX = re.compile(
    rb"SPDX-License-Identifier:[ \t]*(\(*[a-z0-9][\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9][\w.+:-]*\)*)*)",
    re.IGNORECASE,
)
#: Every standard licence text has one of these.
_LEGAL = re.compile(rb"licen[cs]e|warrant", re.IGNORECASE)
_COMMENT = re.compile(rb"""\s*(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:\#|//|--|;|%)[^\n]*)""", re.DOTALL)
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def licence_texts() -> tuple[tuple[str, str], ...]:
    """Standard licence texts by SPDX identifier."""
    folder = Path(__file__).parent / "license_texts"
    texts = {path.stem: path.read_text() for path in sorted(folder.glob("*.txt"))}
    # The Affero licence is version 3 of the general one under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)\bGNU (?=General Public License)", "GNU Affero ", texts["GPL-3.0"])
    return tuple(texts.items())


def head_comments(text: bytes) -> Iterator[bytes]:
    """Comments before the first code of a file; those without an empty line between them are one."""
    begin = end = 0
    while comment := _COMMENT.match(text, end):
        if end and re.match(rb"[ \t\r]*\n[ \t\r]*\n", text[end : end + 100]):
            yield text[begin:end]
            begin = end
        end = comment.end()
    if end:
        yield text[begin:end]


class NoticeVectors:
    """TF-IDF vectors of known notices; the rarity of terms is taken over these.

    Terms are runs of ``size`` words.  Long texts share most single words with
    any other English text, but few pairs.
    """

    def __init__(self, notices: tuple[tuple[str, str], ...], size: int = 1):
        self.size = size
        terms = [(name, self._terms(text.encode())) for name, text in notices]
        spread = Counter(term for _, counts in terms for term in counts)
        self.rarity = {term: 1 + math.log((1 + len(terms)) / (1 + n)) for term, n in spread.items()}
        self.unknown = 1 + math.log(1 + len(terms))
        self.notices = [(name, self._vector(counts)) for name, counts in terms]

    def _terms(self, text: bytes) -> Counter:
        words = _TERM.findall(text.lower())
        return Counter(zip(*(words[place:] for place in range(self.size))))

    def _vector(self, counts: Counter) -> dict[tuple[bytes, ...], float]:
        weights = {term: n * self.rarity.get(term, self.unknown) for term, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {term: w / norm for term, w in weights.items()}

    def nearest(self, text: bytes) -> tuple[float, str | None]:
        """Highest cosine of a text with any notice, and its licence; ties go to the first name."""
        vector = self._vector(self._terms(text))
        scored = ((sum(w * vector.get(t, 0) for t, w in known.items()), name) for name, known in self.notices)
        return min(scored, key=lambda x: (-x[0], x[1]), default=(0.0, None))


def _own_licence(notices: tuple[tuple[str, str], ...]):
    vectors, texts = NoticeVectors(notices), NoticeVectors(licence_texts(), 2)
    remembered: dict[bytes, tuple[float, str | None]] = {}

    def judge(text: bytes | None, is_licence: bool | None) -> dict:
        text = text or b""
        if named := _SPDX.search(text):
            return {"license": named[1].decode(), "cosine": 1.0}
        best, end = (0.0, None), 0
        for block in [text] if is_licence else head_comments(text):
            if _LEGAL.search(block):
                best = max(best, texts.nearest(block), key=lambda x: x[0])
        if best[0] < MIN_COSINE:  # a text that is none of these counts by its lines alone
            best = (0.0, None)
        while mention := _MENTION.search(text, end):
            begin = text.rfind(b"\n", 0, mention.start()) + 1
            end = text.find(b"\n", mention.end())
            end = len(text) if end < 0 else end
            line = text[begin:end]
            if line not in remembered:
                if len(remembered) >= 10_000:
                    remembered.clear()
                remembered[line] = vectors.nearest(line)
            best = max(best, remembered[line], key=lambda x: x[0])
        return {"license": best[1] if best[0] >= MIN_COSINE else None, "cosine": best[0]}

    @arrow_udf("struct<license:string,cosine:double>")
    def licences(texts: pa.Array, are_licences: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("cosine", pa.float64())])
        return pa.array(map(judge, texts.to_pylist(), are_licences.to_pylist()), kind)

    return licences


def scan_licenses(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Add ``license``, ``cosine`` and ``license_from`` to every file (``path``, ``text``).

    ``license_from`` is ``notice`` for a file's own notice, the licence file's
    directory for an inherited licence, and NULL where none applies.  Own
    notices win over inherited ones; several licence files of one directory
    give its first licence by name.  NULL and empty texts, and files without a
    path, have no notice, and the latter inherit nothing.  Columns of ``files``
    with the new names are replaced.
    """
    ship_package(files.sparkSession)
    text = F.col("text").cast("binary")
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    # Columns of the files travel as one struct, so that their names meet none used here.
    kept = F.struct(*(F.col(f"`{c}`") for c in files.columns if c not in ("text", "license", "cosine", "license_from")))
    own = _own_licence(notices)(text, F.col("path").rlike(_LICENCE_FILE))
    scanned = stored(files.select(kept.alias("file"), "path", own.alias("own"), directory.alias("directory")))
    given = (
        scanned.where(F.col("path").rlike(_LICENCE_FILE) & F.col("own.license").isNotNull())
        .groupBy("directory")
        .agg(F.min("own.license").alias("inherited"))
    )
    # Directories, not files, look for what lies above them: a hot directory asks once.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    asking = scanned.where("own.license is null and path is not null").select("directory").distinct()
    nearest = stored(
        asking.select(F.col("directory").alias("below"), F.explode(F.array_distinct(above)).alias("directory"))
        .join(given, "directory")
        .groupBy("below")
        .agg(F.max_by(F.struct("inherited", "directory"), F.length("directory")).alias("found"))
    )
    noticed = F.col("own.license").isNotNull()
    return scanned.join(nearest, scanned["directory"] == nearest["below"], "left").select(
        "file.*",
        F.coalesce("own.license", "found.inherited").alias("license"),
        "own.cosine",
        F.when(noticed, "notice").otherwise(F.col("found.directory")).alias("license_from"),
    )
