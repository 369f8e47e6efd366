"""Find licences: TF-IDF cosine of notices to templates, then directory inheritance.

A window of each template's length slides over the words around every mention
of a licence, so a notice is found inside a paragraph and across line breaks.
Short declarations (licence links, SPDX lines, ``License: MIT``, "MIT licensed")
are first spelled out as the notice they stand for.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.session import ship_package, stored

# Creative Commons licences by what follows CC in their short names.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices by SPDX identifier, as works carry them in headers, and the passages
# by which the full licence texts are known.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        # Here the disclaimer follows the second condition; elsewhere a third one does.
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. This software is provided by the copyright holders and "
        "contributors as is and any express or implied warranties",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Licensed under the BSD 3-Clause License.",
    ),
    "GPL-1.0-or-later": ("This work is licensed under the GNU General Public License.",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor",
    ),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.", "Licensed under CC0 1.0.", "CC0 1.0 Universal"),
}
for _id, _name, _version, _date in (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
):
    TEMPLATES[_id] = (
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"under the terms of the GNU {_name} Public License as published by the Free Software "
        f"Foundation, either version {_version} of the License",
        f"GNU {_name} Public License Version {_version}, {_date}",
    )
for _version, _date in (("1.2", "November 2002"), ("1.3", "3 November 2008")):
    TEMPLATES[f"GFDL-{_version}"] = (
        f"Licensed under the GNU Free Documentation License, version {_version}.",
        f"GNU Free Documentation License Version {_version}, {_date}",
    )
for _id, _name in COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_id}-{_version}"] = (
            f"Licensed under CC {_id} {_version}.",
            f"Creative Commons {_name} {_version} International License.",
        )

MIN_COSINE = 0.75
# Characters read on either side of a cue; the longest template is shorter.
REACH = 600

TOKEN = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
CUE = re.compile(
    r"licen[cs]|permission is hereby|redistributions? (?:and|in)\b|creative commons|\bcc0\b|\bcc[ -]by\b|gpl", re.I
)
TAG = re.compile(r"<[^<>]*>")
SPLIT_WORD = re.compile(r"\b(share|non|no)[ -]+(alike|commercial|derivatives)\b")
SHORT_COMMONS = re.compile(r"\bcc[ -](by(?:[ -](?:nc|sa|nd))*)\b")
# Short declarations: a link with rel="license", a field, and "... licensed".
LINK = re.compile(r"<(?=[^<>]*\brel\s*=\s*[\"']?license\b)[^<>]*\bhref\s*=\s*[\"']?([^\"'\s<>]+)[^<>]*>", re.I)
FIELD = re.compile(
    r"(?:\bSPDX-License-Identifier|(?:^|[\n\r>#*/])[ \t]*licen[cs]e)[ \t]*:[ \t]*([^\n\r<>*,;]{1,60})", re.I
)
ADJECTIVE = re.compile(r"((?:\b[\w.+-]+ ){0,2}\b[\w.+-]+)[ -]licen[cs]ed\b", re.I)
COMMONS_LINK = re.compile(r"creativecommons\.org/(?:licenses/([a-z-]+)|publicdomain/zero)/([0-9.]+)", re.I)
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|legal)([._-][a-z0-9._-]*)?$"

# Words that notices have or lack without a change of meaning, other words for
# "licensed", and short names.
FILLERS = frozenset("a an the this is are of terms conditions and or to gnu version v work".split())
GRANTS = "licenced released distributed available published provided offered issued shared covered"
SAME = dict.fromkeys(GRANTS.split(), ("licensed",)) | {
    "licence": ("license",),
    "by": ("attribution",),
    "nc": ("noncommercial",),
    "sa": ("sharealike",),
    "nd": ("noderivatives",),
}
for _short, _name in (("gpl", "general"), ("lgpl", "lesser general"), ("agpl", "affero general"), ("mpl", "mozilla")):
    SAME[_short] = SAME[f"{_short}v"] = (*_name.split(), "public", "license")
# Just before a notice these say that it does not hold.
DENIALS = frozenset("not never longer formerly previously".split())

NOTICE = pa.struct([("license", pa.string()), ("cosine", pa.float64())])


def notice_words(text: str) -> list[str]:
    """The words that matter in a notice, in one spelling, without tags."""
    text = SHORT_COMMONS.sub(lambda m: f"creative commons {m[1]}", SPLIT_WORD.sub(r"\1\2", TAG.sub(" ", text).lower()))
    return [
        same
        for w in TOKEN.findall(text)
        if w not in FILLERS
        for same in SAME.get(w, (w.removesuffix(".0"),))
    ]


class Template:
    """A notice as a sparse TF-IDF vector of length one."""

    def __init__(self, name: str, words: list[str], weight: Callable[[str], float]):
        self.name, self.size = name, len(words)
        raw = {w: n * weight(w) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        self.vector = {w: x / norm for w, x in raw.items()}
        # Another version is another licence, and a licence that nothing is "under" is only mentioned.
        self.needed = {w for w in words if w[0].isdigit() or w == "under"}
        # It names a licence that has versions, but no version.
        self.unversioned = self.needed <= {"under"} and words[-1] == "license" and any(map(str.isdigit, name))


class Templates:
    """All templates, and the search for the nearest one."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        texts = [(k, notice_words(t)) for k, ts in templates.items() for t in ts]
        seen = Counter(w for _, words in texts for w in set(words))
        self.idf = {w: math.log((len(texts) + 1) / n) for w, n in seen.items()}
        self.unseen = math.log(len(texts) + 1)
        self.known = [Template(k, words, self.weight) for k, words in texts]
        # In a licence file a line with no more than the licence's name declares it.
        self.titles = {
            frozenset(words) - {"licensed", "under"}: k for k, words in texts if words[:2] == ["licensed", "under"]
        }

        self.full = {k.lower(): max(ts, key=len) for k, ts in templates.items()}

    def declared(self, name: str) -> str | None:
        """The full notice of a licence by its SPDX identifier or its name."""
        name = name.strip(" \t\"'().").lower()
        words = frozenset(notice_words(name))
        title = self.titles.get(words) or self.titles.get(words | {"license"}) or ""
        bare = re.sub(r"(-only|-or-later|\+)$", "", name)
        return next((self.full[k] for k in (name, bare, title.lower()) if k in self.full), None)

    def spelled_out(self, text: str) -> str:
        """The text with every short declaration of a known licence as a notice."""

        def by_link(m: re.Match) -> str:
            commons = COMMONS_LINK.search(m[1])
            if commons:
                names = [f"CC {commons[1]} {commons[2]}" if commons[1] else f"CC0 {commons[2]}"]
            else:
                page = re.sub(r"\.(html?|txt|php)$", "", m[1].rstrip("/").rsplit("/", 1)[-1])
                site = re.search(r"([\w-]+)\.\w+/", m[1])
                names = [page, f"{site[1]} {page}" if site else page]
            return first(names, m[0])

        def by_field(m: re.Match) -> str:
            return first([m[1], m[1].split(" ")[0]], m[0])

        def by_adjective(m: re.Match) -> str:
            words = m[1].split(" ")
            for i in range(len(words)):
                if notice_of := self.declared(" ".join(words[i:])):
                    return " ".join([*words[:i], notice_of])
            return m[0]

        def first(names: list[str], otherwise: str) -> str:
            found = next(filter(None, map(self.declared, names)), None)
            return f"\n{found}\n" if found else otherwise

        return ADJECTIVE.sub(by_adjective, FIELD.sub(by_field, LINK.sub(by_link, text)))

    def weight(self, word: str) -> float:
        return self.idf.get(word, self.unseen)

    def cosine(self, words: list[str], t: Template) -> float:
        """The highest cosine of ``t`` to a window of its length.

        A window must hold the words that the template needs, and no denial may
        stand at its start.
        """
        best = dot = square = 0.0
        inside: Counter[str] = Counter()
        for i, w in enumerate(words):
            x = self.weight(w)
            dot += t.vector.get(w, 0.0) * x
            square += (2 * inside[w] + 1) * x * x
            inside[w] += 1
            if i >= t.size:
                old = words[i - t.size]
                x = self.weight(old)
                inside[old] -= 1
                dot -= t.vector.get(old, 0.0) * x
                square -= (2 * inside[old] + 1) * x * x
            if i < t.size - 1 and i < len(words) - 1 or dot <= best * math.sqrt(max(square, 1e-9)):
                continue
            begin = max(0, i - t.size + 1)
            denied = any(w in DENIALS and w not in t.vector for w in words[max(0, begin - 2) : begin + 2])
            versioned = t.unversioned and re.fullmatch(r"[0-9](\.[0-9])?", "".join(words[i + 1 : i + 2]))
            if not denied and not versioned and all(inside[w] for w in t.needed):
                best = dot / math.sqrt(square)
        return min(1.0, best)

    def nearest(self, passage: str, min_cosine: float) -> tuple[float, int, float, str]:
        """Rounded cosine, length, cosine and name of the nearest template.

        Of about equally near ones the longest counts, then the first by name.
        """
        words = notice_words(self.spelled_out(passage))
        held = set(words)
        # No window is nearer than the template's own part that the passage holds.
        able = [
            t for t in self.known
            if t.needed <= held and sum(x * x for w, x in t.vector.items() if w in held) >= min_cosine**2 - 1e-9
        ]
        found = [(c, t) for c, t in ((self.cosine(words, t), t) for t in able) if c >= min_cosine]
        ranked = [(round(c, 1), t.size, round(c, 9), t.name) for c, t in found]
        return max(ranked, key=by_rank, default=(0.0, 0, 0.0, ""))

    def title(self, text: str) -> str | None:
        """The licence that a line of the text names and nothing else."""
        lines = (self.titles.get(frozenset(notice_words(x))) for x in re.split(r"[\n\r]|<[^<>]*>", text))
        return next(filter(None, lines), None)


def by_rank(found: tuple[float, int, float, str]) -> tuple:
    return (*found[:3], [-ord(c) for c in found[3]])


def passages(text: str) -> Iterator[str]:
    """The parts of a text within ``REACH`` characters of a cue; close ones are one part."""
    begin = end = 0
    for cue in CUE.finditer(text):
        if cue.start() - REACH > end:
            if end:
                yield text[begin:end]
            begin = cue.start() - REACH
        end = cue.end() + REACH
    if end:
        yield text[begin:end]


def notice(text: str | None, templates: Templates, min_cosine: float, licence_file: bool = False) -> dict | None:
    """The notice in a text that is nearest to a template, if it is near enough."""
    best = max((templates.nearest(p, min_cosine) for p in passages(text or "")), key=by_rank, default=None)
    if best and best[3]:
        return {"license": best[3], "cosine": best[2]}
    title = templates.title(text or "") if licence_file else None
    return {"license": title, "cosine": 1.0} if title else None


def scan_licenses(
    files: DataFrame,
    id_column: str,
    path_column: str,
    text_column: str,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """The licence of every file: its own notice, or its nearest directory's.

    A directory is licensed by a licence file in it (``LICENSE``, ``COPYING.txt``
    and the like) or by the notice on its index page (a path that ends with a
    slash). Files without a notice inherit from the nearest licensed directory
    above them, on the same host. Returns one row per file: ``id_column``,
    ``path_column``, ``own_license``, ``cosine``, ``license`` and
    ``inherited_from`` (the directory, null for an own notice). Null texts carry
    no notice, null paths inherit nothing, and repeated rows are kept.
    """
    ship_package(files.sparkSession)
    names = [id_column, path_column]
    # host/a/b.html lies in the directories host/, host/a/; a query or fragment is no part of it.
    bare = F.regexp_replace(F.regexp_replace(path_column, r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    is_licence_file = F.element_at(F.split(bare, "/+"), -1).rlike(LICENCE_FILE)
    table = files.select(
        *(F.col(c) for c in names),
        F.col(text_column).cast("string").alias("_t"),
        F.coalesce(is_licence_file, F.lit(False)).alias("_licence_file"),
    )
    kinds = {f.name: f.dataType.simpleString() for f in table.schema}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for b in batches:
            texts = zip(b.column(2).to_pylist(), b.column(3).to_pylist(), strict=True)
            found = pa.array([notice(t, known, min_cosine, whole) for t, whole in texts], NOTICE)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), found], [*names, "own"])

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names) + ", own struct<license:string,cosine:double>"
    parts = F.split(F.col("_bare"), "/+")
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
    )
    rows = stored(
        table.mapInArrow(read, schema)
        .withColumn("_bare", bare)
        .withColumn("_dirs", F.when(F.size(parts) > 1, above))
        .withColumn("_file", F.element_at(parts, -1))
        .withColumn("_row", F.monotonically_increasing_id())
        .drop("_bare"),
        "licence-notices",
    )
    rules = rows.where(F.col("own").isNotNull() & ((F.col("_file") == "") | F.col("_file").rlike(LICENCE_FILE)))
    directories = stored(
        rules.groupBy(F.element_at("_dirs", -1).alias("directory"))
        .agg(F.max_by(F.col("own.license"), F.struct("own.cosine", "own.license")).alias("inherited"))
        .where("directory is not null"),
        "licensed-directories",
    )
    nearest = (
        rows.where("own is null")
        .select("_row", F.posexplode("_dirs").alias("depth", "directory"))
        .join(directories, "directory")
        .groupBy("_row")
        .agg(F.max(F.struct("depth", "directory", "inherited")).alias("up"))
    )
    return rows.join(nearest, "_row", "left").select(
        *names,
        F.col("own.license").alias("own_license"),
        F.col("own.cosine").alias("cosine"),
        F.coalesce("own.license", "up.inherited").alias("license"),
        F.col("up.directory").alias("inherited_from"),
    )
