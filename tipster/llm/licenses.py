"""Licence texts in documents, found by looking up canonical digests.

Texts are normalised (case, punctuation, copyright lines, equivalent spellings) and
hashed.  A whole document, or a run of its paragraphs, that equals a known licence text then
has its digest, however it was wrapped or spelt.  Full texts are in ``license_texts``, as
<SPDX name>.txt or <SPDX name>_<variant>.txt, each with its title as the first paragraph.
Of CC-BY-4.0 and CC-BY-NC-4.0 only notices are known.
"""

from __future__ import annotations

import re
from hashlib import sha256
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices that licences ask for or that their users put in a text's place, by SPDX name.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This project is licensed under the Apache License 2.0."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the MIT License.", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# Pattern and what stands for it in the canonical text, in the order of use; none spans lines.
CANONICAL = [(re.compile(pattern, re.M), plain) for pattern, plain in [
    (r"^[^\w\n]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|\byyyy\b|\byear\b)[^\n]*$", ""),
    (r"^[^\w\n]*all rights reserved[^\w\n]*$", ""),
    (r"https?://\S+", " "),
    (r"licence", "license"),
    (r"sub-license", "sublicense"),
    (r"non-(?=commercial|infringement)", "non"),
    (r"share-alike", "sharealike"),
    (r"copyright owner", "copyright holder"),
    (r"\bv(?:ersion|er)?\.? ?(?=\d)", " "),
    (r"\.0\b", " "),
    (r"[^\w\n]+|_+", " "),
]]

# The same spellings where a line ended inside them; a line break now stands between paragraphs.
REJOINED = [(re.compile(pattern), plain) for pattern, plain in [
    (r"\bsub (?=license)", "sub"),
    (r"\bnon (?=commercial|infringement)", "non"),
    (r"\bshare alike", "sharealike"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bv(?:ersion|er)?([ \n])(?=\d)", r"\1"),
    (r" {2,}", " "),
]]
END = "END OF TERMS AND CONDITIONS"  # what follows it in a licence is advice, and often left out


def canonical(text: str) -> str:
    """The text's canonical form, line by line."""
    text = text.lower()
    for pattern, plain in CANONICAL:
        text = pattern.sub(plain, text)
    return text


def paragraphs(text: str | None) -> list[list[str]]:
    """The canonical lines of each blank-line separated paragraph, where any word is left."""
    found: list[list[str]] = [[]]
    for line, plain in zip((text or "").split("\n"), canonical(text or "").split("\n")):
        if not line.strip():
            found.append([])
        elif plain.strip():
            found[-1].append(plain.strip())
    return [p for p in found if p]


def _rejoined(text: str) -> list[str]:
    for pattern, plain in REJOINED:
        text = pattern.sub(plain, text)
    return [part.strip() for part in text.split("\n") if part.strip()]


def canonical_paragraphs(parts: list[list[str]]) -> list[str]:
    """Each paragraph as one canonical text, wherever its lines ended."""
    return _rejoined("\n".join(" ".join(p) for p in parts))


def passages(text: str | None, lengths: dict[str, list[int]]) -> list[tuple[bool, str]]:
    """(whether it is the whole text, digest) of the text, its lines, and its runs of paragraphs.

    ``lengths`` has the lengths of the licence texts by their first word; other runs are none.
    """
    parts = paragraphs(text)
    joined = canonical_paragraphs(parts)
    whole = " ".join(joined)
    starts = [0]
    for part in joined:
        starts.append(starts[-1] + len(part) + 1)
    ends = {start - 1 for start in starts[1:]}
    found = [(True, whole)] if joined else []
    found += [(False, plain) for p in parts if len(p) > 1 for line in p for plain in _rejoined(line)]
    found += [(False, whole[start: start + n]) for start, part in zip(starts, joined)
              for n in lengths.get(part.split(" ", 1)[0], ()) if start + n in ends]
    return [(is_whole, sha256(p.encode()).hexdigest()) for is_whole, p in found]


def digests(text: Column, lengths: dict[str, list[int]]) -> Column:
    """The digests of each text's passages."""
    kind = pa.list_(pa.struct([("whole", pa.bool_()), ("digest", pa.string())]))

    def column(texts: pa.Array) -> pa.Array:
        return pa.array([[{"whole": w, "digest": d} for w, d in passages(t.as_py(), lengths)] for t in texts], kind)
    return F.arrow_udf(column, "array<struct<whole: boolean, digest: string>>")(text)


def full_texts() -> list[tuple[str, str]]:
    """(SPDX name, text) of the full licences, with and without their titles and closing advice."""
    found = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8").strip()
        terms, end, _ = text.partition(END)
        for form in dict.fromkeys([text, terms + end, terms]):
            name = file.name.removesuffix(".txt").split("_")[0]
            found += [(name, form), (name, re.split(r"\n\s*\n", form, maxsplit=1)[1])]
    return found


def known_licenses(spark) -> DataFrame:
    """``license`` and ``license_text`` of the notices above and the full texts."""
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(notices + full_texts(), "license string, license_text string")


def licensed_documents(docs: DataFrame, licenses: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and licence found in it.

    ``whole_text`` says whether the document is the licence text alone, ``n_passages``
    counts the lines and runs of paragraphs that are one, a text inside a longer one too.
    Null and empty texts have none; rows that share an id are counted together.
    """
    plain = F.arrow_udf(lambda texts: pa.array([" ".join(canonical_paragraphs(paragraphs(t.as_py()))) for t in texts],
                                               pa.string()), "string")
    texts = licenses.select("license", plain(F.col("license_text")).alias("plain")).where("plain <> ''")
    known = texts.select("license", F.sha2(F.col("plain").cast("binary"), 256).alias("digest")).dropna().distinct()
    lengths: dict[str, list[int]] = {}
    for word, n in texts.select(F.substring_index("plain", " ", 1), F.length("plain")).distinct().collect():
        lengths.setdefault(word, []).append(n)
    parts = docs.select(F.col(id_column).alias("id"), F.explode(digests(F.col(text), lengths)).alias("p")).select("id", "p.*")
    return parts.join(known, "digest").groupBy(F.col("id").alias(id_column), "license").agg(
        F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_passages"))
