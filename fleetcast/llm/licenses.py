"""Licence scans by canonical digest.

A text and the known licences are brought to one canonical form: lower case, no
punctuation, no copyright lines, one spelling for words with several. Equal
forms have equal digests, so the scan is a hash join of whole texts with the
known digests. Both the whole document and each of its lines are looked up, since
short notices stand on a line of their own.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import durable, let

#: Words with several spellings, each brought to the second form.
SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("organisation", "organization"),
    ("authorisation", "authorization"), ("non commercial", "noncommercial"), ("copyright holder", "copyright owner"),
    ("merchantibility", "merchantability"), ("per cent", "percent"), ("https", "http"), ("gnu gpl", "gnu general public license"),
    ("creative commons", "cc"), ("version ", "v"), (" v ", " v"),
)

#: Names of licences in notices, by SPDX identifier.
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "GPL-2.0-only": ("the GNU General Public License, version 2",),
    "GPL-3.0-only": ("the GNU General Public License, version 3",),
    "LGPL-2.1-only": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
}
NOTICES = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This software is licensed under")
#: Longest name that a licence may forbid to advertise with.
LONGEST_NAME = 1000
#: Most known digests that are broadcast; more are joined by shuffle.
BROADCAST_DIGESTS = 1_000_000
OPTIONAL = re.compile(r"<optional>\n(.*?)</optional>\n", re.DOTALL)


def known_texts() -> list[tuple[str, str]]:
    """``license_id, text`` of all notices and of the full texts in the folder
    ``license_texts``, with and without their optional parts and item numbers."""
    found = {(id, f"{notice} {name}") for id, names in NAMES.items() for name in names for notice in NOTICES}
    for file in files("fleetcast.llm").joinpath("license_texts").iterdir():
        parts = OPTIONAL.split(file.read_text("utf-8"))
        for chosen in product(*[(part, "") if i % 2 else (part,) for i, part in enumerate(parts)]):
            text = "".join(chosen)
            found |= {(file.name.removesuffix(".txt").split("_")[0], t) for t in (text, re.sub(r"(?m)^\s*\d+\. ", "", text))}
    return sorted(found)


def canonical(text: Column) -> Column:
    """The canonical form of a text; its line breaks remain."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(copyright\b.*(\d{4}|yyyy|\(c\)|©)|\(c\)|©|all rights reserved\W*$).*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelled, same in SPELLINGS:
        text = F.replace(text, F.lit(spelled), F.lit(same))
    return text


def digest(form: Column) -> Column:
    """SHA-256 of a canonical form, with all white space alike and without the name
    that a licence forbids to advertise with."""
    words = F.trim(F.regexp_replace(form, r"\s+", " "))
    return F.sha2(F.regexp_replace(words, f"neither the names? .{{1,{LONGEST_NAME}}}? nor the names of", "neither the name nor the names of"), 256)


def known_digests(known: DataFrame) -> DataFrame:
    """``license_id, digest`` of known licences given as ``license_id, text``."""
    return known.where(F.col("text").rlike(r"\w")).select("license_id", digest(canonical(F.col("text"))).alias("digest")).distinct()


def built_in(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame(known_texts(), "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, line, license_id`` for every known licence that a row of ``docs`` has.

    ``line`` is null where the whole text is the licence, else the 0-based number
    of the line. ``known`` has ``license_id, text`` and defaults to
    :func:`known_texts`. Null and empty texts match nothing; repeated rows and rows with
    null ids are scanned like any other.
    """
    numbered = lambda form: F.transform(F.split(form, "\n"), lambda line, i: F.struct(i.alias("line"), digest(line).alias("digest")))
    whole = lambda form: F.array(F.struct(F.lit(None).cast("int").alias("line"), digest(form).alias("digest")))
    units = let(canonical(F.col(text)), lambda form: F.when(F.instr(form, "\n") > 0, F.concat(whole(form), numbered(form))).otherwise(numbered(form)))
    digests = durable(known_digests(built_in(docs) if known is None else known))
    return (
        docs.select(F.col(id).alias("id"), F.inline(units))
        .join(F.broadcast(digests) if digests.count() <= BROADCAST_DIGESTS else digests, "digest")
        .select(F.col("id").alias(id), "line", "license_id")
    )
