"""Document quality: a few plain rules, then the likelihood of a text's words under trusted text.

Words and pairs of neighbouring words are hashed into BUCKETS. Two multinomial distributions over the
buckets are counted: one over all documents, one over the trusted ones. A document's
score is the mean log-likelihood ratio of its n-grams, and it is kept from a fixed score upwards.
Everything runs as built-in column expressions; only trusted texts leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.llm.words import WORD
from paytide.session import freeze

BUCKETS = 1 << 16

#: Lowest mean log-likelihood ratio of a kept document.
LEAST_SCORE = -0.2

#: Longs of the bitmap that keeps untrusted documents out of the join: 2 MB.
FILTER_WORDS = 1 << 18


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once per row however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more among words.

    Each window is one number: its position in as many low bits as the text needs, its hash in the others.
    """
    window = lambda i: [F.get(words, i + k) for k in range(3)]

    def count(low: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            equal = x.bitwiseOR(low) == y.bitwiseOR(low)
            for a, b in zip(window(x.bitwiseAND(low).cast("int")), window(y.bitwiseAND(low).cast("int"))):
                equal = equal & (a == b)
            return F.coalesce(equal, F.lit(False))

        marked = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda _, i: F.xxhash64(*window(i)).bitwiseOR(low).bitwiseXOR(low).bitwiseOR(i.cast("long")))
        again = let(F.sort_array(marked), lambda m: F.transform(F.filter(m, lambda x, i: same(x, F.get(m, i - 1)) | same(x, F.get(m, i + 1))), lambda x: x.bitwiseAND(low).cast("int")))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(F.sort_array(again), start, lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    return let(F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + 1.0))).cast("long") - 1, count)


def buckets_of(words: Column) -> Column:
    """Buckets of all words and all pairs of neighbours; the last word has no right neighbour."""
    bucket = lambda *x: F.pmod(F.xxhash64(*x), F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform(words, lambda x: bucket(x)), F.transform(words, lambda x, i: bucket(x, F.get(words, i + 1))))


def bits_of(ids: DataFrame) -> DataFrame:
    """One row: a bitmap of FILTER_WORDS longs with the bits of all hashed ids (a column id) set."""
    spot = ids.select(F.pmod(F.xxhash64("id"), F.lit(64 * FILTER_WORDS)).alias("spot"))
    words = spot.groupBy(F.shiftright("spot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits"))
    every = ids.sparkSession.range(FILTER_WORDS).join(words, F.col("id") == F.col("word"), "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all")).select("all.bits")


def bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    """How often each bucket occurs in a column text: (bucket, name)."""
    return texts.select(F.explode(let(words_of(F.col("text")), buckets_of)).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row: for each bucket, log of its share in trusted documents over its share in all.

    trusted has a column id_col. Counts start at 1, so a bucket never seen weighs little.

    All documents are counted where they are read. To count the trusted ones again, a bitmap of fixed size
    first drops nearly all others; only what is left is shuffled and joined with the trusted ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    spot = F.pmod(F.xxhash64("id"), F.lit(64 * FILTER_WORDS))
    marked = texts.withColumn("bits", freeze(bits_of(known)).scalar()).withColumn("spot", spot)
    likely = marked.where(F.get("bits", F.shiftright("spot", 6).cast("int")).bitwiseAND(F.expr("shiftleft(1L, cast(spot & 63 as int))")) != 0)
    good = bucket_counts(likely.select("id", "text").join(known.hint("merge"), "id", "left_semi"), "good")
    counts = bucket_counts(texts, "n").join(good, "bucket", "left")
    every = docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left").select("id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "n")))
    table = every.agg(F.sort_array(F.collect_list(F.struct("id", F.log((F.col("good") + 1) / (F.col("n") + 1)).alias("ratio")))).alias("table"), F.log((F.sum("n") + BUCKETS) / (F.sum("good") + BUCKETS)).alias("total"))
    return table.select(F.transform("table.ratio", lambda x: x + F.col("total")).alias("log_ratios"))


def judged(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, least_score: float) -> DataFrame:
    """The rows of docs as a struct, with their counts, score and verdict."""
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    ratios = freeze(log_ratios(docs, trusted, id_col, text_col))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def measures(words: Column) -> Column:
        total = F.aggregate(buckets_of(words), F.lit(0.0), lambda a, b: a + F.get("log_ratios", b))
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"), (total / F.greatest(F.lit(1), 2 * F.size(words))).alias("score"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        return F.struct(*(m[c].alias(c) for c in ("n_words", "n_repeat_words", "score")), failed.alias("base_failed"), (~failed & (m["score"] >= least_score)).alias("kept"))

    # The verdict is one expression: a filter on it then counts the words once, not once for each rule.
    return docs.select(F.struct("*").alias("row"), ratios.scalar().alias("log_ratios")).select(
        "row",
        let(words_of(text), lambda words: let(measures(words), verdict)).alias("m"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Counts, score and verdict of every document.

    (id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept)

    A document fails the plain rules with fewer than 50 words, or if more than half of its words lie
    in repeated 3-word windows. Of the others, those with a score of at least least_score are kept.
    trusted names trusted documents in a column id_col. Without any, every score is about 0.

    A null or blank text has no words and fails. Rows with repeated or null ids are judged one by one.
    Other columns are ignored. An empty table gives an empty result.
    """
    found = judged(docs.select(id_col, text_col), trusted, id_col, text_col, least_score)
    return found.select(F.col("row")[id_col].alias(id_col), "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", "m.base_failed", "m.score", "m.kept")


def good_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of docs that judge_quality keeps, unchanged."""
    return judged(docs, trusted, id_col, text_col, least_score).where("m.kept").select("row.*")
