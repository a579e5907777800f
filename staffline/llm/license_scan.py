"""Recognising licences by the digest of their canonical text.

Wording that makes no legal difference is removed before the digest: case,
punctuation, spacing, copyright statements and equivalent spellings. Whole documents and
each of their lines are then looked up among the digests of known licence texts and
notices (``known_licenses.txt``).
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pairs of spellings that count as one, after punctuation has gone. Articles do not count.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense",
             "non infringement": "noninfringement", "merchantibility": "merchantability", "organisation": "organization",
             "version": "", "v": "", "the": "", "a": "", "all rights reserved": "", "https": "http", "creative commons": "cc", "attribution": "by", "noncommercial": "nc"}


# Names under which licences are cited, and that stand above their texts, with their versions.
NAMES = {
    "MIT": (["MIT", "MIT License", "MIT License (MIT)", "MIT License (Expat)", "Expat License"], []),
    "ISC": (["ISC", "ISC License", "ISC License (ISC)", "ISC License (ISCL)"], []),
    "0BSD": (["0BSD", "BSD Zero Clause License", "Zero-Clause BSD"], []),
    "BSD-2-Clause": (["BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"], []),
    "BSD-3-Clause": (["BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                      "BSD License", "BSD"], []),
    "Apache-2.0": (["Apache License", "Apache", "Apache Software License"], ["2.0", "2"]),
    "GPL-1.0": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "1"]),
    "GPL-2.0": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "2", "2.0 only", "2 or later", "2.0 or later", "2 or any later version"]),
    "GPL-3.0": (["GNU General Public License", "GNU GPL", "GPL"], ["3.0", "3", "3.0 only", "3 or later", "3.0 or later", "3 or any later version"]),
    "AGPL-3.0": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0", "3", "3.0 only", "3 or later", "3.0 or later"]),
    "LGPL-2.0": (["GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2", "2 or later", "2.0 or later"]),
    "LGPL-2.1": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "2.1 only", "2.1 or later", "2.1 or any later version"]),
    "LGPL-3.0": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["3.0", "3", "3.0 only", "3 or later", "3.0 or later"]),
    "MPL-1.1": (["Mozilla Public License", "MPL"], ["1.1"]),
    "MPL-2.0": (["Mozilla Public License", "MPL"], ["2.0", "2"]),
    "GFDL-1.2": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.2", "1.2 or later", "1.2 or any later version"]),
    "GFDL-1.3": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.3", "1.3 or later", "1.3 or any later version"]),
    "Artistic-1.0": (["Artistic License"], ["1.0"]),
    "BSL-1.0": (["Boost Software License", "BSL"], ["1.0"]),
    "Zlib": (["zlib", "zlib License"], []),
    "Unlicense": (["Unlicense"], []),
    "CC0-1.0": (["CC0", "Creative Commons Zero", "Creative Commons CC0"], ["1.0", "1.0 Universal"]),
} | {
    f"CC-{short}-{version}": ([f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}"], [version, f"{version} {area}"])
    for short, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
    for version, area in [("4.0", "International"), ("3.0", "Unported")]
}

# What stands before the name in a notice of one sentence, and may stand after it.
LEADS = ["License", "SPDX-License-Identifier"] + [
    f"{subject} {verb} under {terms}"
    for subject in ["", *(f"This {thing} is" for thing in ("work", "project", "software", "program", "code", "file", "document"))]
    for verb in ("licensed", "released", "distributed", "available", "published") for terms in ("", "the terms of")]
TAILS = ["see LICENSE for details", "see the LICENSE file for details", "see the [LICENSE](LICENSE) file for details",
         "see the [LICENSE](LICENSE.md) file for details", "see the [LICENSE.md](LICENSE.md) file for details"]
TAILED_LEADS = ["Licensed under", "This project is licensed under"]
TERMS_END = "END OF TERMS AND CONDITIONS"  # advice on using the licence follows and is often left out

# What differs between copies of one BSD text: the holder's name and the marks of its list.
HOLDERS = (r"(neither the name of ).{1,150}?( nor the names of )|(software is provided by ).{1,150}?( as is )"
           r"|(in no event shall ).{1,150}?( be liable )|( )\w (?=redistributions |neither the name of |the name of the author )")


# A copyright statement: the word or sign with a year, "(c)" or a place for them, and the holder's
# name. The name ends with its line or sentence, or where licence wording begins; after a
# comma or a joining word it goes on in the next line. Abbreviations do not end it.
COPYRIGHT = (r"(?:copyright[\s:,]*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year))|©|\(c\)\s*(?:copyright\s*)?\d{4})"
             r"(?:(?!\b(?:permission (?:is|to)|redistribution and|all rights reserved|everyone is permitted|(?:dual[- ])?licen[sc]ed under"
             r"|(?:released|distributed|available|published) under|this (?:work|project|software|program|library|code|file|document|source)\b))"
             r"(?:[^.\n]|\.(?=[^\s])|(?<=\b(?:inc|ltd|co|corp|jr|sr|al|dr|st|\p{L}))\.|(?<=(?:,|\band|\bof|\bthe|\bby|&) {0,3}\r?)\n))*+\.?")


def canonical(text: Column) -> Column:
    """``text`` in lower case, as words with single blanks, without copyright statements."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}.]+|\.(?!\d)", " ")), F.lit(" "))
    text = F.regexp_replace(F.regexp_replace(text, " +", " "), HOLDERS, "$1$2$3$4$5$6$7")
    return F.trim(reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} " if pair[1] else " ")), SPELLINGS.items(), text))


def _names(license: str) -> list[str]:
    names, versions = NAMES.get(license, ([], []))
    return [form for name in names for v in versions
            for form in (f"{name} {v}", f"{name} v{v}", f"{name}v{v}", f"{name} {v} License")] or names


def known_licenses(spark: SparkSession, text: str | None = None) -> DataFrame:
    """``license`` and ``digest`` of the texts that the catalogue lists, each on its own
    and below a heading with the licence's name, and of the usual notices of one sentence."""
    text = text or resources.files(__package__).joinpath("known_licenses.txt").read_text()
    texts = []
    for entry in text.removeprefix("= ").split("\n= "):
        name, body = entry.split("\n", 1)
        terms, end, _ = body.partition(TERMS_END)
        texts += [(name, part, ["", "License", *_names(name)]) for part in {body, terms, terms + end}]
    names = [(license, name) for license in NAMES for name in _names(license)]
    notices = spark.createDataFrame(names, "license string, text string")
    tails = notices.select("license", F.explode(F.array(*map(F.lit, TAILS))).alias("tail"), "text").select(
        "license", F.concat_ws(" ", "text", "tail").alias("text"), F.array(*map(F.lit, TAILED_LEADS)).alias("leads"))
    parts = (spark.createDataFrame(texts, "license string, text string, leads array<string>")
             .union(notices.withColumn("leads", F.array(*map(F.lit, LEADS)))).union(tails))
    parts = parts.select("license", canonical(F.col("text")).alias("body"), F.explode("leads").alias("lead"))
    return parts.select("license", F.md5(F.trim(F.concat_ws(" ", canonical(F.col("lead")), "body"))).alias("digest")).distinct()


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document or line that is a known licence text: the id, ``license``
    and ``line`` (from 1; 0 for the whole document).

    Null and empty texts have no licence. Repeated rows and rows with a null id give
    results like any others; a document of one line gives both. ``licenses`` is a
    catalogue of ``license`` and ``digest``. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(F.col(id_col), F.posexplode(F.concat(F.array(text), F.split(text, "\r?\n"))).alias("line", "part"))
    return (parts.where("part <> ''").select(id_col, "line", F.md5(canonical(F.col("part"))).alias("digest"))
            .join(F.broadcast(licenses), "digest").select(id_col, "license", "line"))
