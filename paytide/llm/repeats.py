"""Repeated passages: word windows that an earlier document already has, found by seed and extend.

Every window of `length` words has one anchor: the smallest hash among the SEED-word runs inside
it. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so there are far
fewer anchors than windows.

1. Documents are dealt into parts of bounded size. Each part sends its distinct anchors, and learns
   which of them other parts have too.
2. Only around those anchors are matches extended to whole windows. A part sends each such window
   once, with its smallest document id, and learns which ones have a smaller id elsewhere.
3. Each part marks the words of repeated windows. Touching windows merge into maximal repeats, and
   the other words stay.

What is sent is sorted by hash and packed into one row for each pair of part and hash range. A passage
that very many documents share costs a part one entry, however many copies it holds, and no pairs of
documents are ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.words import Words, chunks, mix, runs, split_words

#: Words of a seed. Longer ones are shared by chance less often, but leave more anchors.
SEED = 5

#: Bytes of text in a part at least, and bytes that a packed row should hold in very large tables.
PART_BYTES, ROW_BYTES = 8 << 20, 6_000

#: Bytes of text whose windows are computed at once: they take some 30 times as much memory.
WINDOW_BYTES = 1 << 20

_SENT = "range int, part int, keys binary, low binary"


def part_count(docs: DataFrame, text_col: str) -> int:
    """Parts for all texts: PART_BYTES each, or more where rows between parts would get too small."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return int(total / max(PART_BYTES, (total * ROW_BYTES) ** 0.5)) + 1


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of every window of length words, and the word that the window starts at."""
    seed = min(SEED, length)
    low, starts = runs(words, seed)
    span, width = length - seed + 1, 1
    while width < span:  # the smallest of the next `width` seeds, for growing widths
        step = min(width, span - width)
        low = np.minimum(low[: len(low) - step], low[step:]) if len(low) > step else low[:0]
        width += step
    count = len(low)
    whole = starts[span - 1 :][:count] - starts[:count] == span - 1
    return mix(low[whole]), starts[:count][whole]


def range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers that a column of packed rows holds, and the row of each."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), kind)
    return values, np.repeat(np.arange(len(rows)), [len(x) // values.itemsize for x in rows])


def packed(part: int, ranges: np.ndarray, keys: np.ndarray, low: np.ndarray | None) -> pa.Table:
    """One row for each range; ranges ascend."""
    cuts = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges)) if len(ranges) else np.zeros(1, int)
    cut = lambda x: [x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    columns = [ranges[cuts[:-1]] if len(ranges) else [], [part] * (len(cuts) - 1), cut(keys), [None] * (len(cuts) - 1) if low is None else cut(low)]
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["range", "part", "keys", "low"])


def smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the smallest id of each."""
    if not keys.size:
        return keys, ids
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.minimum.reduceat(ids, first)


def windows(docs: pa.Table, length: int) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a part: its rows, words, windows' starts, anchors, hashes and document ids."""
    for batch in chunks(iter(docs.combine_chunks().to_batches()), "text", WINDOW_BYTES):
        words = split_words(batch["text"])
        anchor, starts = anchors(words, length)
        ids = batch["id"].to_numpy()[np.searchsorted(words.bounds, starts, "right") - 1]
        yield batch, words, starts, anchor, runs(words, length)[0], ids


def send_anchors(length: int, parts: int) -> Callable[[pa.Table], pa.Table]:
    def send(docs: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([x[3][np.append(True, x[3][1:] != x[3][:-1])] if len(x[3]) else x[3] for x in windows(docs, length)]))
        return packed(docs["part"][0].as_py(), range_of(found, parts), found.astype(np.uint32), None)

    return send


def shared_anchors(sent: pa.Table) -> pa.Table:
    """Of one range: each part's anchors that another part has too."""
    keys, rows = joined(sent["keys"], np.uint32)
    order = np.argsort(keys, kind="stable")
    twice = np.zeros(len(keys), bool)
    same = keys[order][1:] == keys[order][:-1]
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cut = [keys[twice & (rows == i)] for i in range(sent.num_rows)] if sent.num_rows < 8 else np.split(keys[twice], np.searchsorted(rows[twice], np.arange(1, sent.num_rows)))
    return pa.table([sent["range"], sent["part"], pa.array([x.tobytes() for x in cut], pa.binary()), sent["low"]], names=["range", "part", "keys", "low"])


def send_windows(length: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return packed(0, np.empty(0, int), np.empty(0), None)
        keys, rows = joined(shared["keys"], np.uint32)
        known = np.sort((shared["range"].to_numpy().astype(np.uint64)[rows] << np.uint64(32)) | keys)
        found = []
        for _, _, _, anchor, hashes, ids in windows(docs, length):
            hit = is_in((range_of(anchor, parts) << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF)), known)
            found.append(smallest(hashes[hit], ids[hit]))
        keys, low = smallest(*(np.concatenate(x) for x in zip(*found)))
        return packed(docs["part"][0].as_py(), range_of(keys, parts), keys, low)

    return send


def earlier_windows(sent: pa.Table) -> pa.Table:
    """Of one range: each part's windows that a document with a smaller id has in another part."""
    (keys, rows), (low, _) = joined(sent["keys"], np.uint64), joined(sent["low"], np.int64)
    names, least = smallest(keys, low)
    late = low > least[np.searchsorted(names, keys)]
    cut = np.split(keys[late], np.searchsorted(rows[late], np.arange(1, sent.num_rows)))
    return pa.table([sent["range"], sent["part"], pa.array([x.tobytes() for x in cut], pa.binary()), pa.nulls(sent.num_rows, pa.binary())], names=["range", "part", "keys", "low"])


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones."""
    if not known.size:
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def kept_text(words: Words, row: int, gone: np.ndarray) -> str:
    """A text without the words marked as gone; what stays between them is joined by one space."""
    a, b = words.bounds[row], words.bounds[row + 1]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]])))
    return b" ".join(words.raw[words.begin[a + i] : words.end[a + j - 1]].tobytes() for i, j in zip(edge[::2], edge[1::2])).decode()


def cut_repeats(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(docs: pa.Table, late: pa.Table) -> pa.Table:
        known, done = np.sort(joined(late["keys"], np.uint64)[0]), []
        pieces = [smallest(x[4], x[5]) for x in windows(docs, length)] if docs.num_rows else []
        names, least = smallest(*(np.concatenate(x) for x in zip(*pieces))) if pieces else (None, None)
        for batch, words, starts, _, hashes, ids in windows(docs, length) if docs.num_rows else ():
            starts = starts[(ids > least[np.searchsorted(names, hashes)]) | is_in(hashes, known)] if len(starts) else starts
            gone = np.zeros(len(words.hashes), bool)
            for k in range(length):
                gone[starts + k] = True
            total = np.append(0, np.cumsum(gone))
            removed = total[words.bounds[1:]] - total[words.bounds[:-1]]
            texts = batch["text"].to_pylist()
            for row in np.flatnonzero(removed):
                texts[row] = kept_text(words, row, gone)
            counts = (pa.array(x.astype(np.int64)) for x in (np.diff(words.bounds), removed))
            done.append(pa.RecordBatch.from_arrays([batch["row"], *counts, pa.array(texts, pa.string())], ["row", "n_words", "n_removed", "text"]))
        return pa.Table.from_batches(done) if done else pa.schema([docs.schema.field("row"), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]).empty_table()

    return cut


def cut_documents(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """(row, n_words, n_removed, text): row is a struct of all columns but the text."""
    parts = part_count(docs, text_col)
    row_id = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    part = F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).cast("int")
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), row_id.alias("id"), F.col(text_col).alias("text"), part.alias("part"))
    dealt = rows.groupBy("part")
    shared = dealt.applyInArrow(send_anchors(length, parts), _SENT).groupBy("range").applyInArrow(shared_anchors, _SENT)
    sent = dealt.cogroup(shared.groupBy("part")).applyInArrow(send_windows(length, parts), _SENT)
    late = sent.groupBy("range").applyInArrow(earlier_windows, _SENT)
    return dealt.cogroup(late.groupBy("part")).applyInArrow(cut_repeats(length), f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, text string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Every row's text without repeated passages: (id_col, n_words, n_removed, text_col).

    A word goes if it lies in a window of `length` words that also starts in a document with a smaller
    id. Windows are those of the given texts, not of what is left. A text that loses nothing stays as
    it is; in others, the stretches that stay keep their own white space and are joined by one space.

    A null text stays null and has no words. Texts shorter than a window lose nothing. Rows with the
    same id are one document and don't cut each other; rows without an id come after all others. Other
    columns are ignored. An empty table gives an empty result.
    """
    cut = cut_documents(docs.select(id_col, text_col), id_col, text_col, length)
    return cut.select(F.col("row")[id_col].alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """The rows of docs with their texts cut as by remove_repeats, other columns unchanged."""
    cut = cut_documents(docs, id_col, text_col, length)
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
