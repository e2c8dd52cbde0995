"""Raw delimited files: every field is read as text, an empty field as NULL.

Files of one folder may differ in layout. ``csv_scan_tagged`` expects one layout
and refuses files with another header; ``csv_scan_by_name`` reads each file by
its own header.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class UnknownHeader(ValueError):
    """A delimited file lacks columns that it must have."""


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    columns: Sequence[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read delimited text with a header line, all columns as strings.

    No types are inferred and nothing is trimmed; quoted fields may hold the
    separator and doubled quotes. Empty fields become NULL. Give ``columns``
    (the header's names) to skip reading headers for the schema, and set
    ``multiline`` False when no quoted field holds a line break, so large
    files can be split across tasks. A file whose header differs from the first
    one's, or from ``columns``, fails the job.
    """
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
    )
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def csv_scan_tagged(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    columns: Sequence[str] | None = None,
    multiline: bool = False,
    file_column: str = "source_file",
    arrival_column: str | None = None,
) -> DataFrame:
    """Read every delimited file of a folder and tag each row with its file name.

    ``arrival_column`` names a further column for the time when the file was stored, in UTC.
    """
    return csv_scan(spark, path, sep, columns, multiline).select("*", *_tags(file_column, arrival_column))


def _tags(file_column: str, arrival_column: str | None) -> list[Column]:
    # The metadata hold the name as in a URL; there a plus sign stands for itself. Most names have nothing to decode.
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    tags = [F.when(F.contains(name, F.lit("%")), decoded).otherwise(name).alias(file_column)]
    if arrival_column:
        stored = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        tags.append(F.convert_timezone(F.current_timezone(), F.lit("UTC"), stored).alias(arrival_column))
    return tags


def headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Every distinct first line of a folder's files, with the files that begin with it.

    Only the first block of each file is looked through. First lines are told
    apart by hashes of 30 bits, as finding each file's as text would sort all
    lines; the text is then read from one file for each hash.
    """
    start = spark.read.text(path).filter("_metadata.file_block_start = 0")
    file, line = F.col("_metadata.file_path"), F.monotonically_increasing_id()
    place = F.shiftleft(line.bitwiseAND(F.lit((1 << 33) - 1)), 30)  # that of the line in its task
    low = F.lit((1 << 30) - 1)
    lines = start.select(file.alias("file"), place.bitwiseOR(F.xxhash64("value").bitwiseAND(low)).alias("line"))
    first = lines.groupBy("file").agg(F.min("line").alias("line"))
    alike = {min(r["files"]): r["files"] for r in first.groupBy(F.col("line").bitwiseAND(low)).agg(F.collect_list("file").alias("files")).collect()}
    texts = start.filter(file.isin(list(alike))).select(file.alias("file"), line.alias("line"), "value")
    found: dict[str, list[str]] = {}
    for r in texts.groupBy("file").agg(F.min_by("value", "line").alias("header")).collect():
        found.setdefault(r["header"].lstrip("\ufeff"), []).extend(alike[r["file"]])
    return found


def csv_scan_by_name(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, Sequence[str]],
    required: Sequence[str] = (),
    seps: Sequence[str] = (";", ","),
    file_column: str = "source_file",
    arrival_column: str | None = None,
) -> DataFrame:
    """Read a folder of delimited files whose layouts differ, finding columns by the names in each file's header.

    ``columns`` gives the wanted columns and under which names files may have
    them, whatever the case. A column that a file lacks is NULL, others than the
    wanted ones are ignored. Files whose header lacks a ``required`` column are
    refused with an ``UnknownHeader`` before any row is read. A file's separator
    is that of ``seps`` which cuts its header into the most wanted columns.
    Files of one layout are read together. The driver gets the files' names, as
    it does whenever Spark lists a folder, and the layouts.
    """
    wanted = {name.lower(): column for column, names in columns.items() for name in (column, *names)}
    layouts, refused = [], []
    for header, files in headers(spark, path).items():
        cuts = [(sep, next(csv.reader([header], delimiter=sep), [])) for sep in seps]
        sep, names = max(cuts, key=lambda cut: sum(n.lower() in wanted for n in cut[1]))
        place = {wanted[n.lower()]: i for i, n in reversed(list(enumerate(names))) if n.lower() in wanted}
        if not place or not set(required) <= set(place):
            refused.append(f"{unquote(min(files))} ({len(files)} files): {header[:200]!r}")
        layouts.append((sep, names, place, files))
    if refused:
        raise UnknownHeader("files with unknown headers: " + "; ".join(sorted(refused)))
    parts = []
    for sep, names, place, files in layouts:
        rows = csv_scan(spark, path, sep, names, multiline=False)
        if len(layouts) > 1:  # Spark opens only the files that are named
            rows = rows.filter(F.col("_metadata.file_path").isin(files))
        found = [(F.col(f"`{names[place[c]]}`") if c in place else F.lit(None).cast("string")).alias(c) for c in columns]
        parts.append(rows.select(*found, *_tags(file_column, arrival_column)))
    if not parts:
        raise UnknownHeader(f"{path} holds no file with a header")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
