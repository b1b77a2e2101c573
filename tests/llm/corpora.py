"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou".split(),
    "de": "sch ein ung ich cht der gen ber ver keit heit zu ü ö ä tz pf lich ach ge".split(),
    "fr": "eau oi ment tion eux aux é è ç ou que ier elle ré tre ai le vi pa ê".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "result",
        "salt",
        "root",
        "node",
        "count",
        "draw",
        "grade",
        "score",
        "keep",
        "kept",
    ),
    *(
        "matches",
        "spans",
        "address",
        "docs",
        "tile",
        "prompt",
        "start",
        "ids",
        "own",
        "rank",
    ),
)


def words(seed, count, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, word_count, language="en"):
    return " ".join(words(seed, word_count, language))


def lowercase_words(text):
    """Split the text on ASCII whitespace into byte strings, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark, rows, partitions=3):
    """Create a ``(doc_id, text)`` DataFrame with extra null columns to expose name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"text": pa.array(texts, pa.string()), "doc_id": pa.array(ids, pa.int64())}
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(None).cast("string"))
    return (
        spark.createDataFrame(table).withColumns(extra_columns).repartition(partitions)
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "x"),
    (9005, "naïve 😀 中文 İstanbul ΟΔΟΣ é \x00   done"),
    (9006, generate_text("long", 30_000)),
    (9007, "a" * 20_000),
    (9008, generate_text("twice", 30)),
    (9008, generate_text("twice", 30)),
    (None, generate_text("nameless", 30)),
    (-(2**63), generate_text("lowest", 20)),
    (2**63 - 1, generate_text("highest", 20)),
]
