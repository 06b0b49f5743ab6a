"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a raw-content dictionary is put together from labelled documents, up to
``DICTIONARY_BYTES``; every text is compressed whole with each of them, and the
smallest result names its language. When the runner-up comes within
``MIN_MARGIN``, the answer is marked as not accepted.

Texts without any letter, null ones included, are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 1 << 16
# Documents drawn per language, and bytes taken of each, to fill its dictionary.
DICTIONARY_DOCS = 100
EXCERPT_BYTES = 1 << 11
LEVEL = 6
MIN_MARGIN = 0.02
UNKNOWN = "und"


def learn(docs: DataFrame) -> dict[str, bytes]:
    """Dictionary content by language, from rows whose ``lang`` and ``text`` are not null.

    About ``DICTIONARY_DOCS`` distinct texts of each language are drawn, so that
    copies of one text do not fill a dictionary.
    """
    known = docs.select("lang", F.col("text").cast("string").alias("text")).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("count")).collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, DICTIONARY_DOCS / n))))
    draw = F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1_000_003)) / 1_000_003
    drawn = known.where(draw <= share[F.col("lang")]).select("lang", F.substring("text", 1, EXCERPT_BYTES).alias("text")).distinct()
    content = {lang: b"" for lang in sorted(counts)}
    for row in drawn.orderBy("lang", F.xxhash64("text"), "text").collect():
        content[row["lang"]] += row["text"].encode() + b"\n"
    return {lang: text[:DICTIONARY_BYTES] for lang, text in content.items() if text}


def _compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, content in dictionaries.items():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)
    return out


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct ``lang, score, accepted`` for a text column; the score is the runner-up's excess in size."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            rows = []
            for text in texts:
                if not compressors or not text or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                data = text.encode()
                sizes = sorted((len(c.compress(data)), lang) for lang, c in compressors.items())
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], margin, margin >= MIN_MARGIN))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return run(text.cast("string"))
