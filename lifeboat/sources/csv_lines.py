"""Landed passenger CSV files, parsed line by line with Spark's own functions.

Each physical line is one record. A leading byte-order mark and a trailing
carriage return are dropped; lines then equal to the header, and empty lines,
are skipped. Fields are comma-separated; a double-quoted field may hold commas,
and two double quotes inside it stand for one. Unquoted empty, ``NA``, ``nan``
and ``N/A`` are null; other text is kept exactly. A line is quarantined when
it has other than the expected number of fields, an unbalanced or stray quote,
or a value that does not convert to its column's type.

Tokenising is one regular expression (possessive quantifiers, so long quoted
notes cannot exhaust the regex stack) and every conversion is a ``try_cast``,
so parsing stays inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.functions.recipe import RAW_SCHEMA

# Unquoted field values that mean "missing".
NULL_TOKENS = ["", "NA", "nan", "N/A"]

_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE = rf'^(?:,(?:{_FIELD}))*+$'
_TOKEN = rf',({_FIELD})'

# A number is digits with an optional sign, fraction and exponent; casts alone would also take type suffixes.
_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

LINE_COLUMNS = ["file_name", "line_no", "line"]


def header_text(schema: T.StructType = RAW_SCHEMA) -> str:
    return ",".join(f.name for f in schema.fields)


def _file_name(path: Column, folder: str) -> Column:
    # File paths come percent-encoded; a plus sign in a name stands for itself.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://)?" + re.escape(folder.rstrip("/")) + "/", "")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of every file under ``folder``: file_name (relative), line_no (from 1), line.

    Large files are read in blocks, by many tasks. A line's number is its place in its block plus the lines of the
    blocks before, which are counted first. A final line feed ends the last line rather than starting an empty one, and a
    byte-order mark at the start of a file is dropped.
    """
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    # The ids rise by one from line to line of a block.
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).select(
        "path", "block", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("offset"))
    return lines.join(blocks, ["path", "block"]).select(
        _file_name(F.col("path"), folder).alias("file_name"), (F.col("id") + F.col("offset")).alias("line_no"), "line")


def lines_of_files(files: DataFrame, folder: str) -> DataFrame:
    """Split whole-file rows ``(path, value)``, as a stream of small files gives them, into physical lines."""
    pieces = files.select(
        _file_name(F.col("path"), folder).alias("file_name"),
        F.split(F.col("value"), "\n").alias("_pieces"),
        F.col("value").endswith("\n").alias("_ends"),
    )
    exploded = pieces.select("file_name", "_ends", F.size("_pieces").alias("_n"),
                             F.posexplode("_pieces").alias("_pos", "line"))
    return exploded.where(~(F.col("_ends") & (F.col("_pos") == F.col("_n") - 1))).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def _cleaned(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), r"\r\z", "")


def classify(lines: DataFrame, schema: T.StructType = RAW_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """Each line with ``kind`` ('header', 'blank', 'good', 'bad'), the typed fields of good lines, and the columns ``keep``."""
    text = _cleaned(F.col("line"))
    padded = F.concat(F.lit(","), text)
    # Tokenise once per line. The one-element generator keeps the optimizer from
    # inlining the regex into every field expression below.
    tokens = lines.select(*LINE_COLUMNS, *keep, F.inline(F.array(F.struct(
        text.alias("_text"),
        F.regexp_extract_all(padded, F.lit(_TOKEN), 1).alias("_fields"),
        padded.rlike(_LINE).alias("_shape_ok"),
    ))))
    values, oks = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_fields"), i)
        unquoted = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
        value = F.when(raw.startswith('"'), unquoted).when(raw.isin(*NULL_TOKENS), F.lit(None)).otherwise(raw)
        typed = value if isinstance(f.dataType, T.StringType) else F.when(value.rlike(_NUMBER), value.try_cast(f.dataType))
        values.append(typed.alias(f.name))
        oks.append(value.isNull() | typed.isNotNull())
    all_ok = F.col("_shape_ok") & (F.size("_fields") == len(schema.fields))
    for ok in oks:
        all_ok = all_ok & ok
    kind = (F.when(F.col("_text") == F.lit(header_text(schema)), F.lit("header"))
            .when(F.col("_text") == F.lit(""), F.lit("blank"))
            .when(all_ok, F.lit("good")).otherwise(F.lit("bad")))
    return tokens.select(*LINE_COLUMNS, *keep, kind.alias("kind"), *values)


def split_classified(classified: DataFrame, schema: T.StructType = RAW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines) of classified lines."""
    good = classified.where(F.col("kind") == "good").select("file_name", "line_no", *[f.name for f in schema.fields])
    bad = classified.where(F.col("kind") == "bad").select(*LINE_COLUMNS)
    return good, bad


def parse(lines: DataFrame, schema: T.StructType = RAW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(good rows: file_name, line_no and typed fields; quarantined lines: file_name, line_no, line)."""
    return split_classified(classify(lines, schema), schema)


def audit(lines: DataFrame, label: str = "Survived", schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Per file: physical lines, headers, blanks, good and quarantined lines, and labelled good lines."""
    k = F.col("kind")
    return classify(lines, schema).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(k == "header").alias("n_header"),
        F.count_if(k == "blank").alias("n_blank"), F.count_if(k == "good").alias("n_good"),
        F.count_if(k == "bad").alias("n_bad"), F.count_if((k == "good") & F.col(label).isNotNull()).alias("labelled"))
