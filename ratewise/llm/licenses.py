"""Known licences by canonical digest.

A text is put into canonical form: lower case, no punctuation, no copyright
statements, one spelling for equivalent words.  Its digest is then looked up among
those of known licences.  Whole documents are looked up, and each of their
lines, which finds notices; a text that only resembles a licence is not found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from ratewise.llm.license_texts import EQUIVALENT_WORDS, LICENSE_TEXTS
from ratewise.llm.texts import slices, strings, text_bytes
from ratewise.sources.tables import load

_COPYRIGHT = re.compile(r"(copyright|\(c\)|©)\W*(\(c\)|©|\d|copyright|by\b|yyyy\b|year\b)|all rights reserved\W*$")
#: Words with which a licence goes on after a copyright statement on the same line.
_TERMS = re.compile(
    r"\b(permission (is hereby granted|to use)|redistribution and use|(this \w+ is )?(licensed|released|distributed) under"
    r"|everyone is permitted|this program is free software|this software is provided)\b"
)
_WORD = re.compile(r"[^\W_]+")


def _without_copyright(line: str) -> str:
    """A lower-case line without copyright statements: empty if it starts with one and no licence text follows."""
    kept, at = [], 0
    while found := _COPYRIGHT.search(line, at):
        terms = _TERMS.search(line, found.end())
        if not terms:
            if not _WORD.search("".join(kept) + line[at:found.start()]):
                return ""
            break
        kept.append(line[at:found.start()])
        at = terms.start()
    return "".join(kept) + line[at:]


def canonical(line: str) -> str:
    """The canonical form of one line; empty for a copyright line."""
    line = line.lower()
    if "copyright" in line or "(c)" in line or "©" in line or "all rights reserved" in line:
        line = _without_copyright(line)
    return " ".join([EQUIVALENT_WORDS.get(word, word) for word in _WORD.findall(line)])


def digests(text: str) -> list[tuple[int, bytes]]:
    """Digests of the whole text (line 0) and of its lines (from 1); lines without words have none."""
    lines = [(number, form) for number, line in enumerate(text.split("\n"), 1) if (form := canonical(line))]
    whole = [(0, " ".join(form for _, form in lines))] if lines else []
    return [(number, xxh3_128_digest(text_bytes(form))) for number, form in whole + lines]


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """Every place where a document, or a line of it, is a known licence text or notice.

    ``known`` lists (name, text).  Returns doc_id, line (0: the whole document)
    and license; a document of a single line that matches is reported as a whole
    and as a line.  Null and empty texts and copyright lines match nothing; rows
    that repeat an id are each reported; an empty table gives an empty result.
    """
    catalogue = {found[0][1]: name for name, text in reversed(known) if (found := digests(text))}
    names = docs.sparkSession.createDataFrame(list(catalogue.items()), "digest binary, license string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = [(row, *d) for row, text in enumerate(strings(piece.column("text"))) for d in digests(text)]
                rows, lines, hashes = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(lines, pa.int32()),
                     pa.array(hashes, pa.binary())],
                    ["doc_id", "line", "digest"],
                )

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("line", T.IntegerType()), T.StructField("digest", T.BinaryType()),
    ])
    # The catalogue is as long as ``known``.
    return docs.select("doc_id", "text").mapInArrow(run, schema).join(F.broadcast(names), "digest").select(
        "doc_id", "line", "license"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in the documents of the corpus."""
    return find_licenses(load(spark, tables_dir, "documents"))
