"""Recognising licence texts and notices by the digest of what is left when wording that doesn't matter is removed.

Case, punctuation, white space, copyright lines and variant spellings don't
change a licence.  With these normalised, a text is a known licence if its
digest is known, which takes one hash join however many texts and licences there are.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import materialize
from barsmith.llm.simhash import row_key
from barsmith.sources.tables import read_table

# Words that licence texts spell in several ways, and the spelling compared.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
    "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor", "labour": "labor",
    "noncommercial": "non commercial", "sub license": "sublicense", "copyright holder": "copyright owner", "copyright holders": "copyright owners",
}
# What follows "copyright" where a licence's own sentence goes on in a new line.
SENTENCE = ("notices?|holders?|owners?|ownership|licenses?|laws?|treaty|interest|disclaimer|line|statement|permission|doctrines|patent|and|or|on|of|if|is|are|as|also|"
            "like|resulting|those|including|more|then|the (?:software|library)(?: and| ?$)")
# A line that names a copyright's year or owner.
COPYRIGHT_LINE = rf"(?m)^ ?(?:copyright (?:copyright )?(?!(?:{SENTENCE})\b|copyright|$)|c \d{{4}})[^\n]*$"
# Parts of longer licences that name their owner or publisher, and the wording compared.
NAMED = [
    (r"\b\d\s+(?=redistributions\b|neither\b)", ""),
    (r"\bneither\s+the\s+names?\s+of\s[^.]{1,200}?\snor\s+the\s+names\s+of\s+(?:its|their|any)\s", "neither the name of the owner nor the names of its "),
    (r"\bsoftware\s+is\s+provided\s+by\s.{1,200}?\sas\s+is\b", "software is provided by the owner as is"),
    (r"\bin\s+no\s+event\s+shall\s.{1,200}?\sbe\s+liable\b", "in no event shall the owner be liable"),
    (r"\b(?:51\s+franklin\s+st|59\s+temple\s+place)[\w\s]{1,60}?\susa\b", ""),
]
WARRANTY = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
            "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
            "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
AUTHOR = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
          "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
          "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
          "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
# Whole texts of short public licences, without titles and copyright lines.
TEXTS = {
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
           "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
           "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n" + WARRANTY,
    "ISC": PERMISSION + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + AUTHOR,
    "0BSD": PERMISSION + ".\n" + AUTHOR,
}
# Longer licences, as published.
FULL_TEXTS = {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
# Usual headings of licences whose text has none.
HEADINGS = {
    "MIT": ["MIT License", "MIT License (MIT)", "Expat License"], "ISC": ["ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "BSD License"],
}
# Names under which one-line notices refer to licences.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"], "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"], "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"], "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"], "CC-BY-4.0": ["CC BY 4.0"], "CC-BY-SA-4.0": ["CC BY-SA 4.0"], "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
OPENINGS = [f"{subject}{verb} under {the}" for subject in ("", "this work is ", "this software is ", "this project is ") for verb in ("licensed", "released", "distributed") for the in ("", "the ", "the terms of the ")]


def whole_texts() -> list[tuple[str, str]]:
    """``license, text`` of all licences that are known in full, in the forms in which they are handed on."""
    texts = [*TEXTS.items(), *FULL_TEXTS.items()]
    texts.append(("BSD-2-Clause", re.sub(r"3\. Neither.*?permission\.", "", FULL_TEXTS["BSD-3-Clause"], flags=re.S)))
    for name, text in FULL_TEXTS.items():
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:  # without the advice on how to apply them
            texts += [(name, terms), (name, terms + end)]
        parts = re.split(r"(?m)^=+$", text)
        if name.startswith("CC-BY"):  # without the publisher's remarks before and after
            texts += [(name, part) for part in parts if "Section 1" in part]
    return texts + [(name, f"{the}{heading}\n{text}") for name, text in texts for heading in HEADINGS.get(name, ()) for the in ("", "The ")]


def known_licences(spark: SparkSession) -> DataFrame:
    """``license, text`` of the licences and notices that the library knows."""
    notices = [(name, opening + form) for name, forms in NAMES.items() for form in forms for opening in OPENINGS]
    return spark.createDataFrame([*whole_texts(), *notices], "license string, text string")


def normalized(text: Column) -> Column:
    """Lower-case words parted by single spaces, without copyright lines and owners' names; line feeds stay."""
    lower = F.replace(F.replace(F.lower(text), F.lit("©"), F.lit(" copyright ")), F.lit("https:"), F.lit("http:"))
    plain = F.regexp_replace(lower, r"[^\p{L}\p{N}\n]+", " ")
    plain = F.regexp_replace(F.regexp_replace(plain, COPYRIGHT_LINE, ""), r"\ball rights reserved\b", "")
    words = "|".join(sorted(map(re.escape, SPELLINGS), key=len, reverse=True))
    spelled = plain
    for variant, common in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{variant}\b", common)
    plain = F.when(plain.rlike(rf"\b(?:{words})\b"), spelled).otherwise(plain)

    def same_names(words: Column) -> Column:
        found = words
        for varies, common in NAMED:
            found = F.regexp_replace(found, f"(?s){varies}", common)
        return F.when(words.contains("redistributions") | words.contains("boston"), found).otherwise(words)

    return F.transform(F.array(plain), same_names)[0]  # so that the wording before is worked out once


def digest(plain: Column) -> Column:
    return F.md5(F.trim(F.regexp_replace(plain, r"\s+", " ")).cast("binary"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every text of ``docs(doc_id, text)``, whole and line by line, among ``known(license, text)``.

    Returns for every row ``doc_id, license`` (the whole text is this licence,
    the first by name if several have equal texts; else null) and ``notices``, the
    sorted licences that single lines are or refer to.  Null and empty texts have
    none.  Equal rows get equal results.  Other columns aren't read.
    """
    found = F.trim(normalized(F.col("text")))
    keyed = docs.select("doc_id", row_key().alias("row_key"), found.alias("plain"))
    lines = F.filter(F.array_distinct(F.split("plain", "\n")), lambda x: F.length(F.trim(x)) > 0)
    digests = materialize(keyed.select("doc_id", "row_key", digest(F.col("plain")).alias("whole"), F.transform(lines, digest).alias("lines")))
    names = known.select(digest(normalized(F.col("text"))).alias("digest"), "license").where(F.col("digest") != F.md5(F.lit(b""))).groupBy("digest").agg(F.min("license").alias("license"))
    names = materialize(names)
    notices = (
        digests.select("row_key", F.explode("lines").alias("digest")).join(names, "digest")
        .groupBy("row_key").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    whole = names.select(F.col("digest").alias("whole"), "license")
    return digests.drop("lines").join(whole, "whole", "left").join(notices, "row_key", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences and notices in all landed documents."""
    return find_licences(read_table(spark, root, "documents", ["doc_id", "text"]), known_licences(spark))
