"""Near-duplicate documents by SimHash: fingerprints that differ in few bits share whole blocks of bits.

A document's fingerprint holds the majority of each bit over the hashes of its shingles, so texts with
most of their shingles in common get fingerprints that differ in few bits. The 64 bits are cut into
DISTANCE + 2 blocks. DISTANCE flipped bits spoil at most as many blocks, so two close fingerprints agree
in at least two whole blocks: each fingerprint is posted under every pair of its blocks, with the bits
they hold, and only fingerprints under the same posting are compared bit by bit.

Equal fingerprints are one row throughout. Postings of any length are cut into blocks of rows, and
every two blocks meet in a task of their own, so no pair is left out and no task grows with a posting.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.graph import components
from paytide.llm.near_duplicates import edges_of, groups, in_blocks, spread, starts_of
from paytide.session import freeze

#: Fingerprints under one posting that one block of rows holds.
POSTING_BLOCK = 20_000

#: Shingles hashed at once.
STEP = 1 << 16

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def fingerprint(text: bytes, n: int, seed: int = 42) -> int:
    """Majority of each bit over the 64-bit hashes of all n-word shingles of a UTF-8 text.

    Words are separated by white space, A-Z count as a-z, and repeated shingles count each time. Fewer
    than n words are one shingle. Without words the fingerprint is 0.
    """
    text = text.translate(_FOLD).strip(b" ")
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    begin, end = np.append(0, gaps + 1), np.append(gaps, len(text))
    begin, end = begin[: max(len(begin) - n + 1, 1)], end[min(n, len(end)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begin), STEP):
        spans = zip(begin[at : at + STEP].tolist(), end[at : at + STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(begin), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (id, text as binary) to (id, print)."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py() or b"", n) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, pa.int64())], ["id", "print"])

    return take


def block_masks(distance: int) -> list[int]:
    """As signed 64-bit masks: every pair of distance + 2 blocks that cover all bits."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [(a | b) - ((a | b) >> 63 << 64) for a, b in itertools.combinations(blocks, 2)]


def match_prints(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: links (a, b) that join all fingerprints of a posting within the distance."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["mask", "bits", "i", "j"]
        for table in groups(batches, keys):
            ids, prints, cuts = table["id"].to_numpy(), table["print"].to_numpy(), starts_of(table, keys)
            root = np.repeat(cuts[:-1], np.diff(cuts))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    own = prints[a:b]
                    root[a:b] = a + spread(b - a, lambda i, rest: np.bitwise_count(own[rest].view(np.uint64) ^ own[i : i + 1].view(np.uint64)) <= distance)
            far = root != np.arange(len(ids))
            yield edges_of(ids[far], ids[root[far]])

    return match


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, distance: int = 3) -> DataFrame:
    """Groups of documents with close fingerprints: (id_col, fingerprint, component_id) for every row.

    Documents are linked if their fingerprints differ in at most distance bits. component_id is the
    smallest id reachable over links. fingerprint is in 16 lower-case hexadecimal digits.

    A null or blank text has the fingerprint 0 and is linked like any other. Rows that share an id each
    keep a row and are placed by their own text. A row without an id is kept, with a null component.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = freeze(rows.mapInArrow(fingerprints(shingle), "id long, print long"))
    classes = freeze(known.where("id is not null").groupBy("print").agg(F.min("id").alias("id")))

    masks = F.explode(F.array(*(F.lit(m).cast("long") for m in block_masks(distance))))
    posts = classes.select("id", "print", masks.alias("mask")).withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
    lengths = posts.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = in_blocks(posts.join(lengths, ["mask", "bits"]), F.ceil(F.col("n") / POSTING_BLOCK), ["mask", "bits"]).drop("n")
    linked = components(shared.mapInArrow(match_prints(distance), "a long, b long"))

    found = classes.join(linked.withColumnRenamed("node", "id"), "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return known.join(found, "print", "left").select(F.col("id").alias(id_col), digits.alias("fingerprint"), F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))
