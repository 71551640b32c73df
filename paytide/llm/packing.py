"""Packing token sequences of a fixed length with as little slack as possible.

Documents are tokenized, and only those longer than a sequence are cut. How many pieces there are of
each length is a table of at most `size` rows, whatever the input. On that table, sequences are filled
one kind at a time: the longest piece left, then the lengths that fill the rest best, found by
subset-sum over a bitset. The combination is taken as often as the pieces last and then removed. The
outcome says which ranks of each length go to which sequences, and every piece looks up its own place.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.running import earlier_sum
from paytide.llm.words import LOWER, WHITE, chunks, slice_hashes
from paytide.session import freeze

#: Distinct pieces of words whose ids a worker remembers, and how many the tokenizer gets in one call.
REMEMBERED, CALL_PIECES = 1_000_000, 10_000

#: Characters of text that are tokenized at once, unless one text is longer.
TEXT_BYTES = 1 << 20

_SEPARATOR = "<|endoftext|>"
_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = _KIND[97:123] = 1
_KIND[list(b'.,!?;:"()%&*$#-')] = 2


def slices(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[str]:
    """The strings raw[begin:end], none of which is empty or holds a line feed; raw goes on after each."""
    size = end - begin + 1
    total = np.cumsum(size)
    data = raw[np.repeat(begin - total + size, size) + np.arange(total[-1])]
    data[total - 1] = 10
    return data.tobytes().decode().split("\n")[:-1]


class WordIds:
    """Token ids of texts, for a tokenizer that never joins characters across white space.

    A text is cut at white space and between letters and common ASCII marks, where the tokenizer cuts
    anyway. Each distinct piece is tokenized once and then remembered.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closing = np.array([bool(suffix) and self.tokenizer.id_to_token(i).endswith(suffix) for i in range(self.tokenizer.get_vocab_size())], bool)
        self.forget()

    def forget(self) -> None:
        self.known, self.start, self.length, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.uint32)

    def ids_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ids_of, for pieces of letters alone.

        Where the tokenizer marks the last token of each word, the words are told apart by these marks.
        That takes half the time of a separator between them.
        """
        if self.closing.any():
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(words) and ends[-1] == len(ids):
                return ids, np.diff(ends, prepend=0)
        return self.ids_of(words)

    def ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        plain = [x if "<" not in x else " " for x in pieces]
        ids = np.array(self.tokenizer.encode(_SEPARATOR.join(plain), add_special_tokens=False).ids, np.uint32)
        parts = np.split(ids, np.flatnonzero(ids == self.separator))
        parts = [parts[0], *(x[1:] for x in parts[1:])]
        for i in [i for i, x in enumerate(pieces) if "<" in x]:  # these may hold the separator itself
            parts[i] = np.array(self.tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(x) for x in parts], np.int64)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remember pieces, whose hashes are new."""
        letters = np.array([x.isalpha() for x in pieces], bool)
        order = np.argsort(~letters, kind="stable")
        hashes, pieces, words = hashes[order], [pieces[i] for i in order], int(letters.sum())
        found = [self.ids_of_words(pieces[i : min(i + CALL_PIECES, words)]) for i in range(0, words, CALL_PIECES)]
        found += [self.ids_of(pieces[i : i + CALL_PIECES]) for i in range(words, len(pieces), CALL_PIECES)]
        length = np.concatenate([x[1] for x in found]).astype(np.int32)
        start = (len(self.ids) + np.cumsum(length) - length).astype(np.int32)
        self.ids = np.concatenate([self.ids, *(x[0] for x in found)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.start, self.length = known[order], np.concatenate([self.start, start])[order], np.concatenate([self.length, length])[order]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin and end."""
        data = [(x or "").encode() for x in texts]
        ends = np.cumsum([0, *(len(x) + 1 for x in data)])
        raw = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
        if not any(b"<|" in x for x in data):  # special tokens keep their case
            raw = LOWER[raw]
        inside, kind = ~WHITE[raw], _KIND[raw]
        cut = (kind[1:] | kind[:-1]) == 3
        angle = np.flatnonzero(raw == 60)
        if angle.size:  # a word with "<" stays whole
            white = np.flatnonzero(~inside)
            for a, b in {(int(white[i - 1]) if i else 0, int(white[i])) for i in np.searchsorted(white, angle)}:
                cut[a:b] = False
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut
        last[:-1] &= ~inside[1:] | cut
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        names, at, which = np.unique(slice_hashes(raw, begin, end), return_index=True, return_inverse=True)
        if len(self.known) + len(names) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.known, names)
        new = np.ones(len(names), bool)
        if self.known.size:
            new = self.known[np.minimum(place, len(self.known) - 1)] != names
        if new.any():
            self.learn(names[new], slices(raw, begin[at[new]], end[at[new]]))
            place = np.searchsorted(self.known, names)
        start, length = self.start[place][which], self.length[place][which]
        total = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(start - total[:-1], length) + np.arange(total[-1])] if len(which) else np.empty(0, np.uint32)
        return ids, total[np.searchsorted(begin, ends)]


_READY: dict[int, WordIds] = {}


def pieces(tokenizer: str, size: int, end_id: int, keep_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (id, text) to (id, piece, start, length, ids_crc32[, ids])."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(tokenizer.encode())
        if key not in _READY:
            _READY.clear()
            _READY[key] = WordIds(tokenizer)
        for batch in chunks(batches, "text", TEXT_BYTES):
            ids, bounds = _READY[key].encode(batch["text"].to_pylist())
            rows = []
            for doc, a, b in zip(batch["id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(own), size)):
                    part = own[start : start + size]
                    rows.append((doc, k, start, len(part), zlib.crc32(part), part if keep_ids else None))
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return cut


def fullest(left: dict[int, int], size: int) -> dict[int, int]:
    """Lengths and counts that fill a sequence best, the longest one left among them."""
    longest = max(left)
    room, reach, steps = size - longest, 1, []
    full, mask = 1 << room, (1 << room + 1) - 1
    for length in sorted((x for x in left if x <= room), reverse=True):
        for _ in range(min(left[length] - (length == longest), room // length)):
            wider = reach | (reach << length & mask)
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
            if reach & full:
                break
        if reach & full:
            break
    chosen, at = {longest: 1}, reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + 1
            at -= length
    return chosen


def layout(counts: dict[int, int], size: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): later ranks go to later sequences."""
    left, used, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        chosen, offset = fullest(left, size), 0
        times = min(left[x] // n for x, n in chosen.items())
        for length, n in chosen.items():
            for _ in range(n):
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place(plan: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function that adds sequence_id and offset to pieces with a rank."""
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = plan[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1]
            kept = [x for x in batch.schema.names if x != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], [*kept, "sequence_id", "offset"])

    return look_up


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The place of every piece of every document in sequences of at most size tokens.

    (id_col, piece, start, length, ids_crc32, sequence_id, offset[, ids])

    A document is its token ids and end_id. Documents longer than size are cut every size tokens.
    ids_crc32 is the checksum of the piece's ids as little-endian 32-bit numbers; keep_ids adds the ids.
    tokenizer_path names a tokenizer file that the driver can read; its pre-tokenizer must cut at white
    space and between letters and marks.

    A null or empty text is end_id alone. Rows with repeated or null ids are packed like others. Other
    columns are ignored. An empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    schema = "id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    columns = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    cut = freeze(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces(tokenizer, size, end_id, keep_ids), schema).select(*columns))
    counts = {x["length"]: x["count"] for x in cut.groupBy("length").count().collect()}
    ranked = earlier_sum(cut.withColumn("one", F.lit(1)), "length", ["id", "piece", "ids_crc32"], "one", "rank").drop("one")
    placed = ranked.mapInArrow(place(layout(counts, size)), ", ".join(f"{c} {t}" for c, t in ranked.drop("rank").dtypes) + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col).select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids)
