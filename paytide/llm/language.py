"""Language identification in two steps: the language family, then the language within it.

Texts are counted as hashed three-byte letter sequences. Linear support vector machines, one for each
two classes, vote first on the family and then on the languages of that family only. So closely related
languages are told apart by machines that have seen nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.sampling import held_out, labelled_sample
from paytide.llm.words import chunks, mix, split_words

BUCKETS = 4096

#: Documents of each language that are learned from at most.
DOCUMENTS_PER_LANGUAGE = 1000

#: Families of common language codes; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}

#: Bytes that are no letters count as spaces; A-Z count as a-z.
_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_counts(texts: pa.Array) -> np.ndarray:
    """One row of unit length for each text: the roots of its letter sequences' counts by bucket."""
    words = split_words(texts)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if a == b:
            continue
        x = _LETTERS[np.concatenate([[32], words.raw[words.begin[a] : words.end[b - 1]], [32]])]
        grams = (x[:-2] << np.uint64(16)) | (x[1:-1] << np.uint64(8)) | x[2:]
        grams = grams[x[1:-1] != 32]
        out[i] = np.sqrt(np.bincount((mix(grams) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def machine(x: np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; y is 1 or -1."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.5 * (decay * ahead - 2 * (share * y * slack) @ x)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def vote(x: np.ndarray, names: list[str], machines: dict[tuple[str, str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that wins most duels in each row, and how sure its closest duel is."""
    won, least = np.zeros((len(x), len(names))), np.full((len(x), len(names)), 30.0)
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        margin = x @ machines[a, b]
        for k, m in ((i, margin), (j, -margin)):
            won[:, k] += (m > 0) + 1e-3 * np.tanh(m)
            least[:, k] = np.minimum(least[:, k], m)
    best = won.argmax(1) if names else np.zeros(len(x), int)
    return best, 1 / (1 + np.exp(-4 * least[np.arange(len(x)), best]))


def learn(x: np.ndarray, languages: np.ndarray, families: dict[str, list[str]]) -> dict[str, object]:
    """Machines for each two families, and for each two languages of a family."""
    family = {code: name for name, codes in families.items() for code in codes}
    tree: dict[str, list[str]] = {}
    for code in sorted(set(languages)):
        tree.setdefault(family.get(code, code), []).append(code)
    groups = np.array([family.get(code, code) for code in languages])

    def duels(names: list[str], of: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
        return {(a, b): machine(x[own], np.where(of[own] == a, 1, -1).astype(np.float32)) for a, b in combinations(names, 2) for own in [np.isin(of, [a, b])]}

    return {"tree": tree, "families": duels(list(tree), groups), "languages": {name: duels(codes, languages) for name, codes in tree.items()}}


def predict(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (id, held_out, letters, text) to (id, held_out, lang_pred, score)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(model["tree"])
        for batch in chunks(batches, "text"):
            x = letter_counts(batch["text"])
            group, sure = vote(x, names, model["families"])
            languages, score = np.full(len(x), "und", object), np.zeros(len(x))
            readable = batch["letters"].to_numpy(zero_copy_only=False)
            for i, name in enumerate(names):
                rows = np.flatnonzero((group == i) & readable)
                if rows.size:
                    best, own = vote(x[rows], model["tree"][name], model["languages"][name])
                    languages[rows], score[rows] = np.array(model["tree"][name], object)[best], np.minimum(own, sure[rows])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], pa.array(languages, pa.string()), pa.array(score)], ["id", "held_out", "lang_pred", "score"])

    return look


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", families: dict[str, list[str]] = FAMILIES) -> DataFrame:
    """The language of every whole text: (id_col, held_out, lang_pred, score).

    Learns from lang_col of at most DOCUMENTS_PER_LANGUAGE documents of each language, never from held
    out ones, and predicts from the text alone. score is the certainty of the closest duel.

    A text that is null or has no letter is `und` with score 0, and so is every text if no document has
    a language. Rows with repeated or null ids are judged one by one. Other columns are ignored. An
    empty table gives an empty result.
    """
    docs = docs.select(id_col, text_col, lang_col)
    sample = labelled_sample(docs.where(F.col(text_col).rlike(r"\p{L}")), id_col, lang_col, DOCUMENTS_PER_LANGUAGE)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = [x.tobytes() for x in letter_counts(batch["text"]).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch["learn_label"], pa.array(rows, pa.binary())], ["lang", "x"])

    known = docs.select(F.col(id_col).alias("learn_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "learn_id").select("learn_label", "text").mapInArrow(features, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(known["x"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    model = learn(x, np.array(known["lang"].to_pylist(), object), families)
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), letters.alias("letters"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict(model), f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col)
