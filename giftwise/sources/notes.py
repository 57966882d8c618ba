"""Note bodies stored as files, some of them packed in zip archives.

The legacy system wrote every note as a file `NT<number>.<ext>` in a
single-byte code page, and older notes were archived in zip files. Loose
files are handled entirely in the JVM; only the archives go through
`mapInPandas`, which opens each archive inside the task that holds it and
emits one row per member, so archives are expanded in parallel and never
pass through the driver.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwise.functions.text import digits_value

NOTE_NAME = r"\ANT([0-9]+)\.[^./]+\z"
SEED_NOTE_ID = 0
SEED_NOTE_TEXT = "eerste notitie"
MEMBER_SCHEMA = "path string, member string, content binary"

# The note corpus is in code page 437. Spark decodes Latin-1 natively; its
# upper half is then mapped character by character to the code page 437
# characters of the same bytes (the lower half is ASCII in both).
_UPPER_BYTES = bytes(range(0x80, 0x100))
LATIN1_UPPER = _UPPER_BYTES.decode("latin-1")
CP437_UPPER = _UPPER_BYTES.decode("cp437")


def read_note_files(spark: SparkSession, folder: str) -> DataFrame:
    """Note files of a folder tree as (path, content), read in parallel by Spark."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def _expand(batches: Iterable[pd.DataFrame], exclude: frozenset[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows: list[tuple[str, str, bytes]] = []
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    name = info.filename.rsplit("/", 1)[-1]
                    if name in exclude:
                        continue
                    rows.append((path, name, archive.read(info)))
            # One archive at a time, so that a task never holds the members of several.
            yield pd.DataFrame(rows, columns=["path", "member", "content"])


def expand_archives(archives: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """One row per member of each zip archive: (archive path, member name, bytes).

    Members named in `exclude` are skipped; empty members are kept.
    """
    skip = frozenset(exclude)
    return archives.select("path", "content").mapInPandas(lambda it: _expand(it, skip), MEMBER_SCHEMA)


def decode_cp437(content: Column) -> Column:
    return F.translate(F.decode(content, "ISO-8859-1"), LATIN1_UPPER, CP437_UPPER)


def note_text(content: Column) -> Column:
    """Decoded body: backslash-quote becomes a quote, spaces at the very end are removed."""
    return F.rtrim(F.replace(decode_cp437(content), F.lit("\\'"), F.lit("'")))


def note_members(files: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Loose files and archive members as (path, member, name, content)."""
    is_zip = F.lower(F.col("path")).endswith(".zip")
    loose = files.filter(~is_zip).select(
        "path", F.lit("").alias("member"), F.regexp_extract("path", r"([^/]*)\z", 1).alias("name"), "content"
    )
    excluded = list(exclude)
    if excluded:
        loose = loose.filter(~F.col("name").isin(*excluded))
    packed = expand_archives(files.filter(is_zip), exclude).select(
        "path", "member", F.col("member").alias("name"), "content"
    )
    return loose.unionByName(packed)


def _numbered_notes(files: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """(id, path, member, notitie) of every note file, plus the seed note 0."""
    members = note_members(files, exclude).filter(F.col("name").rlike(NOTE_NAME))
    notes = members.select(
        digits_value(F.regexp_extract("name", NOTE_NAME, 1)).alias("id"),
        "path", "member", note_text(F.col("content")).alias("notitie"),
    )
    seed = files.sparkSession.createDataFrame([(SEED_NOTE_ID, "", "", SEED_NOTE_TEXT)], notes.schema)
    return notes.unionByName(seed)


def _last_of_each(notes: DataFrame, value: str) -> DataFrame:
    last = notes.groupBy("id").agg(F.max(F.struct("path", "member", value)).alias("_n"))
    return last.select("id", F.col(f"_n.{value}").alias(value))


def ingest_notes(files: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """One decoded body per note number, plus the seed note 0.

    When a number occurs twice, the row whose (path, member) sorts last wins.
    """
    return _last_of_each(_numbered_notes(files, exclude), "notitie")


def notes_with_text(files: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """(id, has_text) of the notes that `ingest_notes` returns, without moving their bodies."""
    flagged = _numbered_notes(files, exclude).withColumn("has_text", F.coalesce(F.col("notitie") != "", F.lit(False)))
    return _last_of_each(flagged, "has_text")
