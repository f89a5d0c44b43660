"""Find known licence texts by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings carry no meaning in
a licence. With these removed, a copy has the same digest as the original, so
known texts are found with a hash join. A text is looked up as a whole and by
each of its lines, since notices often stand on a line of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import add_columns, read_table

# Spellings that licence texts use for one another, after lower-casing.
EQUIVALENTS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "organisations": "organizations",
    "authorisation": "authorization",
    "authorised": "authorized",
    "merchantibility": "merchantability",
    "https": "http",
}
PHRASES = {
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "non commercial": "noncommercial",
}
# Parts that name a holder or an address, by a word that they contain, and what
# stands for them. They apply to canonical words.
NAMED_PARTS = {
    "franklin": (r"51 franklin st(reet)?( fifth floor)? boston ma 02110( 1301)?( usa)?", ""),
    "temple": (r"59 temple place( suite 330)? boston ma 02111( 1307)?( usa)?", ""),
    "675": (r"675 mass(achusetts)? ave(nue)? cambridge ma 02139( usa)?", ""),
    "neither": (r"neither the names? of .{1,200}? nor the names of", "neither the name of the holder nor the names of"),
    "provided": (r"software is provided by .{1,200}? as is and any express", "software is provided as is and any express"),
    "event": (r"in no event shall .{1,200}? be liable", "in no event shall anyone be liable"),
}
_NAMED = {hint: re.compile(rf"\b{pattern}\b") for hint, (pattern, _) in NAMED_PARTS.items()}
WORD = re.compile(r"[^\W_]+")
# A line that names a holder or a year, not one that speaks of copyright.
COPYRIGHT_LINE = re.compile(
    r"(?i)[\W_]*(?:copyright\b.*(?:\(c\)|©|\b\d{4}\b|\byyyy\b)|\(c\)\s|©|all rights reserved\b)")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Entire texts, named by SPDX identifier and, after "_", by version of the wording.
TEXTS = Path(__file__).with_name("licences")
# Many copies stop here and leave out how to apply the licence.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
TITLES = {"BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}

# Short licence texts and one-line notices by SPDX identifier.
KNOWN = (
    ("MIT", MIT),
    ("MIT", "MIT License " + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License " + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def canonical(line: str) -> str:
    """Lower-case words in their usual spelling, single spaces between them."""
    if COPYRIGHT_LINE.match(line):
        return ""
    return " ".join([EQUIVALENTS.get(w, w) for w in WORD.findall(line.lower())])


def digest(words: str) -> bytes:
    """The digest of canonical words; phrases are brought together first."""
    for phrase, usual in PHRASES.items():
        if phrase in words:
            words = re.sub(rf"\b{phrase}\b", usual, words)
    for hint, (_, usual) in NAMED_PARTS.items():
        if hint in words:
            words = _NAMED[hint].sub(usual, words)
    words = " ".join(words.split())
    return hashlib.sha256(words.encode()).digest()


def digests(text: str) -> list[bytes]:
    """The digest of the whole text, then one for each line with words."""
    lines = [line for line in map(canonical, text.split("\n")) if line]
    return [digest(" ".join(lines)), *map(digest, lines)]


def entire_texts() -> Iterator[tuple[str, str]]:
    """The stored licence texts, each in the forms in which copies are common."""
    for path in sorted(TEXTS.glob("*.txt")):
        licence, text = path.stem.split("_")[0], path.read_text(encoding="utf-8")
        yield licence, text
        if licence in TITLES:
            yield licence, f"{TITLES[licence]}\n{text}"
        terms, end, _ = text.partition(END_OF_TERMS)
        if end:
            yield licence, terms
            yield licence, terms + end


def known_digests(spark: SparkSession, known=None) -> DataFrame:
    """The catalogue as (digest, licence), its texts brought into canonical form."""
    rows = {(digests(text)[0], licence) for licence, text in known or (*KNOWN, *entire_texts())}
    return spark.createDataFrame([(bytearray(d), name) for d, name in sorted(rows)],
                                 "digest binary, licence string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The known licences of every document.

    Returns (id, licence, whole_text, n_lines), a row per document and licence:
    whether the entire text is that licence, and on how many lines it stands
    alone. NULL, empty and unknown texts give no row. ``known`` is a hand-kept
    catalogue and is sent to all executors.
    """
    def start():
        return lambda texts: [[digests(t.decode("utf-8", "replace")) for t in texts]]
    hashed = add_columns(docs.where(F.col(text_col).isNotNull()).select(id_col, text_col), text_col, {
        "__digests": (T.ArrayType(T.BinaryType()), pa.list_(pa.binary()))}, start)
    found = (hashed.select(id_col, F.posexplode("__digests").alias("at", "digest"))
             .join(F.broadcast(known), "digest").withColumn("whole", F.col("at") == 0))
    return found.groupBy(id_col, "licence").agg(
        F.max("whole").alias("whole_text"), F.sum((~F.col("whole")).cast("long")).alias("n_lines"))


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The known licences found in the documents."""
    return find_licences(read_table(spark, source_dir, "documents"), known_digests(spark))
