"""A landing folder on a file system or object store, read into the landing tables.

Spark's file readers skip names that begin with an underscore or a dot, and files without bytes. In a
landing folder each of these may be a batch that has to be judged, so the folder is listed and read here:
`listing` gives one row for every file, and the reading functions cut the files they are given into
splits of SPLIT_BYTES, which tasks read line by line. A file of any size is read by many tasks, and files
that a plan has filtered out of the listing are never opened.

Files are opened through Arrow, which knows local paths and the addresses of the common object stores.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytide.sources import tables

#: Bytes of a file that one task reads, and bytes it holds at once.
SPLIT_BYTES, CHUNK_BYTES = 128 << 20, 8 << 20

_LINES = "object_key string, split long, place long, line string"


def key_prefix(root: str, prefix: str | None) -> str:
    """What object keys begin with in place of the folder's own path."""
    return f"{root.rstrip('/')}/" if prefix is None else prefix


def listing(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """object_key, size_bytes, last_modified, etag for every file under root, in all its folders.

    A key is the file's path, or prefix and the path below root. Times are in UTC. The tag is a hash of
    key, size and time, so it changes when a file is replaced; contents are not read.
    """
    files, folder = fs.FileSystem.from_uri(root)
    found = [x for x in files.get_file_info(fs.FileSelector(folder, recursive=True)) if x.type == fs.FileType.File]
    rows = [(key_prefix(root, prefix) + x.path[len(folder.rstrip("/")) + 1 :], x.size,
             x.mtime.astimezone(_dt.timezone.utc).replace(tzinfo=None) if x.mtime else None) for x in found]
    names = spark.createDataFrame(rows, "object_key string, size_bytes long, last_modified timestamp_ntz")
    tag = F.md5(F.concat_ws("|", "object_key", F.col("size_bytes").cast("string"), F.col("last_modified").cast("string")))
    return names.withColumn("etag", tag)


def lines_between(source: pa.NativeFile, start: int, end: int) -> Iterator[list[bytes]]:
    """The lines that begin at a byte from start to end, in lists of about CHUNK_BYTES, without their line feeds."""
    at, rest, inside = max(start - 1, 0), b"", start > 0
    source.seek(at)
    while at < end:
        chunk = source.read(CHUNK_BYTES)
        data = rest + chunk
        if inside:  # the line that began before start belongs to the split before
            cut = data.find(b"\n") + 1
            inside, data, at = not cut, data[cut:] if cut else b"", at + (cut or len(data))
        *lines, rest = data.split(b"\n")
        if not chunk and rest:
            lines.append(rest)
        begun = 0
        for line in lines:
            if at >= end:
                break
            at += len(line) + 1
            begun += 1
        yield lines[:begun]
        if not chunk:
            return


def read_splits(root: str, skipped: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (object_key, split, end) to the lines of each split. skipped: length of the keys' prefix."""

    def text(lines: list[bytes]) -> pa.Array:
        try:
            return pa.array(lines, pa.binary()).cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are not UTF-8
            return pa.array([x.decode(errors="replace") for x in lines], pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(root)
        for split in (row for batch in batches for row in batch.to_pylist()):
            place = 0
            with files.open_input_file(f"{folder.rstrip('/')}/{split['object_key'][skipped:]}") as source:
                for lines in lines_between(source, split["split"], split["end"]):
                    n = len(lines)
                    columns = [pa.array([split["object_key"]] * n, pa.string()), pa.array([split["split"]] * n, pa.int64()),
                               pa.array(range(place, place + n), pa.int64()), text(lines)]
                    yield pa.RecordBatch.from_arrays(columns, ["object_key", "split", "place", "line"])
                    place += n

    return read


def _split_lines(spark: SparkSession, root: str, files: DataFrame, prefix: str | None, split_bytes: int) -> DataFrame:
    """object_key, split, place, line: the first byte of a line's split, and its place there."""
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = files.where("size_bytes > 0").select("object_key", begins.alias("split"))
    splits = splits.withColumn("end", F.col("split") + split_bytes)
    dealt = splits.repartition(max(1, min(splits.count(), 100_000)))
    return dealt.mapInArrow(read_splits(root, len(key_prefix(root, prefix))), _LINES)


def ordered_lines(spark: SparkSession, root: str, files: DataFrame, prefix: str | None = None,
                  split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """object_key, line_no, line for every line of the given files (object_key, size_bytes of a listing).

    line_no grows along a file and is 0 for its first line alone, which is all that the gate and the loader
    need; it has gaps where a file was split. The files are read once, and nothing is shuffled.
    """
    lines = _split_lines(spark, root, files, prefix, split_bytes)
    return lines.select("object_key", (F.col("split") + F.col("place")).alias("line_no"), "line")


def lines(spark: SparkSession, root: str, prefix: str | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """object_key, line_no, line for every line of every file under root, numbered without gaps.

    Carriage returns before line feeds are removed with them; ordered_lines leaves them to the parser.
    The files are read twice: once to count the lines of each split.
    """
    found = _split_lines(spark, root, listing(spark, root, prefix), prefix, split_bytes)
    before = Window.partitionBy("object_key").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = found.groupBy("object_key", "split").agg(F.count("*").alias("n"))
    offsets = counts.select("object_key", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = found.join(offsets, ["object_key", "split"])
    return tables.conform(numbered.select("object_key", (F.col("offset") + F.col("place")).alias("line_no"),
                                          F.regexp_replace("line", "\r$", "").alias("line")), tables.LANDING_LINES_SCHEMA)
