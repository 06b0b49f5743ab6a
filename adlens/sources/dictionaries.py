"""Side inputs: the app name dictionary and the keyword stop list.

Both arrive as text. The app dictionary holds one app per line with fields
separated by single whitespace characters; field 1 is the display name and
field 4 the app id. When an id appears on several lines the later line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import split_drop_trailing, split_keep_empty

# One separator per whitespace character: space, tab, LF, VT, FF, CR.
APP_FIELD_SEPARATOR = r"[ \t\n\x0B\f\r]"
APP_NAME_FIELD = 1
APP_ID_FIELD = 4


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no, line``, where ``line_no`` orders lines.

    ``line_no`` is a struct of the file path, the split's start offset and a
    per-split increasing id, which sorts lines in file order without a
    shuffle or a single-task numbering pass.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )


def app_dictionary(lines: DataFrame, keep_trailing: bool = False) -> DataFrame:
    """One ``appid, appname`` row per app id from ``line_no, line`` rows.

    Lines split into fewer than five fields give nothing. ``keep_trailing``
    keeps empty fields at the end of a line, so a line ending in a separator
    after four fields maps the id ''. The line with the largest ``line_no``
    wins for each id. Neither field is trimmed.
    """
    split = split_keep_empty if keep_trailing else split_drop_trailing
    fields = split(F.col("line"), APP_FIELD_SEPARATOR)
    return (
        lines.select(F.col("line_no"), fields.alias("f"))
        .where(F.size("f") > APP_ID_FIELD)
        .select(
            F.col("f")[APP_ID_FIELD].alias("appid"),
            F.col("f")[APP_NAME_FIELD].alias("appname"),
            F.col("line_no"),
        )
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def stop_words(words: DataFrame, column: str = "word") -> DataFrame:
    """The distinct, untrimmed stop words; null is not a word, '' is."""
    return words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_app_dictionary(spark: SparkSession, path: str, keep_trailing: bool = False) -> DataFrame:
    """The app dictionary from its text files: ``appid, appname``, the later line winning."""
    return app_dictionary(read_text_lines(spark, path), keep_trailing=keep_trailing)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The stop list from text files, one whole untrimmed line per word."""
    return stop_words(spark.read.text(path), column="value")
