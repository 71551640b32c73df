"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is learned one document at a time with FTRL-proximal: each weight has its own learning rate,
and an L1 penalty leaves most weights at exactly zero. What remains is a short list of weights that
travels with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.sampling import held_out, labelled_sample
from paytide.llm.words import chunks, mix, split_words

BUCKETS = 1 << 20

#: Documents of each label that are learned from at most.
DOCUMENTS_PER_LABEL = 6000

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_BETWEEN = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word, pair of neighbours and pair with one word between, and their texts."""
    words = split_words(texts, lower=True, white=_BETWEEN)
    h, text = words.hashes, np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    found, owner = [h], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(h[:-gap] * np.uint64(3 + 2 * gap) + h[gap:])[same])
        owner.append(text[gap:][same])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owner)


def learn(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0) -> np.ndarray:
    """Weight of each bucket, and the intercept at the end. rows: the distinct buckets of each document."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for turn in range(rounds):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            i = np.append(rows[k], BUCKETS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None))


def score(buckets: np.ndarray, values: np.ndarray, intercept: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (id, held_out, text) to (id, held_out, score, predicted)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(BUCKETS)
        weight[buckets] = values
        for batch in chunks(batches, "text"):
            found, owner = features(batch["text"])
            used = weight[found] != 0
            pairs = np.unique(owner[used] * BUCKETS + found[used])
            total = intercept + np.bincount(pairs // BUCKETS, weight[pairs % BUCKETS], minlength=batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], ["id", "held_out", "score", "predicted"])

    return look


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """How likely every whole text is toxic: (id_col, held_out, score, predicted).

    labels has id_col and label_col, 1 for toxic and 0 for not. At most DOCUMENTS_PER_LABEL documents of
    each label are learned from, never held out ones, and scores depend on the text alone.

    A null or empty text gets the score of a text without words. Without labels every score is 0.5.
    Rows with repeated or null ids are scored one by one. Other columns are ignored. An empty table
    gives an empty result.
    """
    sample = labelled_sample(labels, id_col, label_col, DOCUMENTS_PER_LABEL)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found, owner = features(batch["text"])
            pairs = np.unique(owner * BUCKETS + found)
            cuts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * BUCKETS)
            rows = [(pairs[a:b] % BUCKETS).astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["learn_id"], batch["label"], pa.array(rows, pa.binary())], ["id", "label", "x"])

    texts = docs.select(F.col(id_col).alias("learn_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "learn_id").select(F.col("learn_id").cast("long"), F.col("learn_label").cast("double").alias("label"), "text")
    known = texts.mapInArrow(gather, "id long, label double, x binary").toArrow().sort_by("id")
    weight = learn([np.frombuffer(x, np.int32) for x in known["x"].to_pylist()], known["label"].to_numpy())
    used = np.flatnonzero(weight[:-1])
    rows = docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score(used, weight[used], float(weight[-1])), f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col)
