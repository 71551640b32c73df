"""Quality counts and scores against plain Python, on random texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from paytide.llm.quality import good_documents, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    parts = [*"abcde", "né", "#", "a|b", "<x>", "𝒳y", " z"]
    return [None, "", "\n\n", "a a a", *("".join(rng.choice(parts) + rng.choice([" ", " ", "\n", "\t", "  ", " \n"]) for _ in range(rng.choice([3, 60, 400]))) for _ in range(80)), "x y z " * 30_000]


def test_counts_equal_plain_python(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x for x in judge_quality(docs, docs.where("doc_id % 2 = 0")).collect()}
    for i, text in enumerate(texts):
        x = found[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == plain_counts(text), i
        assert x.base_failed == (x.n_words < 50 or 100 * x.n_repeat_words > 50 * x.n_words)


def test_scores_follow_the_trusted_documents(spark):
    """Two vocabularies: the score of a text is close to the mean log ratio of its own words and pairs."""
    rng = random.Random(2)
    good = [" ".join(rng.choices([f"g{i}" for i in range(20)], k=100)) for _ in range(60)]
    other = [" ".join(rng.choices([f"r{i}" for i in range(20)], k=100)) for _ in range(60)]
    docs = spark.createDataFrame([(i, x, 1, 1) for i, x in enumerate(good + other)], "doc_id long, text string, trusted_id int, id int")
    trusted = docs.where("doc_id < 30").select("doc_id", "text")
    found = {x.doc_id: x for x in judge_quality(docs, trusted.union(trusted), least_score=-1).collect()}
    assert sorted(i for i in found if found[i].kept) == list(range(60))
    counts, sure = Counter(), Counter()
    for i, text in enumerate(good + other):
        words = text.split()
        grams = [*words, *zip(words, words[1:] + [None])]
        counts.update(grams)
        sure.update(grams if i < 30 else [])
    total = math.log((counts.total() + 65536) / (sure.total() + 65536))
    words = good[40].split()
    score = sum(math.log((sure[x] + 1) / (counts[x] + 1)) + total for x in [*words, *zip(words, words[1:] + [None])]) / 200
    assert abs(found[40].score - score) < 0.05  # hashed n-grams rarely share a bucket
    kept = good_documents(docs, trusted, least_score=-1)
    assert kept.columns == docs.columns and kept.count() == 60
