"""Near-duplicate documents by MinHash: an inverted join on signature coordinates, confirmed on whole sets.

1. Every document becomes the set of its n-word shingles and a signature: for each of COORDINATES
   hash functions, the smallest hash of the set. Two sets agree in a coordinate with a probability
   equal to their similarity. Documents with equal sets form one class, and one of them goes on.
2. Classes are posted under each coordinate-value pair. Pairs that occur once cannot match and are
   dropped; so is a class with fewer than MATCHES others. Of the m left, the m - MATCHES + 1 rarest
   are enough to meet every class that agrees in MATCHES coordinates, so only these are joined. Very
   common values, such as those of a licence text, therefore hardly ever bring documents together.
3. Within a posting list, matching coordinates are counted. Those with enough matches end up in one
   family. A class that already hangs in a family is skipped, so a list of n copies costs n rows.
4. Within a family, links are decided on the whole shingle sets, and connected links make a group.

Lists and families beyond a fixed size are cut into blocks, and every two blocks meet in a task of
their own: no task holds more than two blocks, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.llm.graph import components
from paytide.llm.words import chunks, mix, runs, split_words
from paytide.session import freeze

#: Coordinates of a signature, and how many must agree. Two sets with a similarity of 0.85 agree in
#: fewer than 17 of 32 with a probability of about 3 in a million; of 0.8, about 5 in 100,000.
COORDINATES, MATCHES = 32, 17

#: Members of a posting list, and shingles of a family, that one block holds.
LIST_BLOCK, FAMILY_BLOCK = 20_000, 2_000_000

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text, ascending: text i has values[bounds[i]:bounds[i + 1]].

    A text of fewer than n words has one shingle, the whole sequence; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, starts = runs(words, n)
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    counts = np.diff(words.bounds)
    for k in range(1, n):  # whole sequences of k words
        short = np.flatnonzero(counts == k)
        if short.size:
            few, first = runs(words, k)
            hashes = np.append(hashes, few[np.searchsorted(first, words.bounds[short])])
            owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(hashes.size, bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: (id, text) to (id, size, digest, signature)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            values, bounds = shingles(batch["text"], n)
            sizes, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            low, digest = np.zeros((len(sizes), COORDINATES), np.uint64), np.zeros((2, len(sizes)), np.uint64)
            if full.size:
                for k, factor in enumerate(_FACTORS):
                    low[full, k] = np.minimum.reduceat(values * factor, bounds[full])
                low = mix(low + np.arange(COORDINATES, dtype=np.uint64))  # the coordinate is part of the value
                for k in (0, 1):
                    digest[k, full] = np.add.reduceat(mix(values + np.uint64(k)), bounds[full])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES), pa.array(low.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes), *(pa.array(x.view(np.int64)) for x in digest), lists], ["id", "size", "digest", "digest2", "signature"])

    return sign


def spread(count: int, link: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of the connected group of each of count members.

    link(i, others) says which of others are linked with member i. Members that were reached are
    never compared again, so one large group costs about one comparison each.
    """
    root, rest = np.arange(count), np.arange(1, count)
    waiting, first = [0] if count else [], 0
    while waiting:
        i = waiting.pop()
        if rest.size:
            hit = link(i, rest)
            found, rest = rest[hit], rest[~hit]
            root[found] = first
            waiting.extend(found.tolist())
        if not waiting and rest.size:
            first, rest = int(rest[0]), rest[1:]
            waiting = [first]
    return root


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows that come sorted by keys, cut into tables that hold whole groups only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch[k][batch.num_rows - 1] for k in keys]
        same = np.ones(batch.num_rows, bool)
        for k, x in zip(keys, last):
            same &= batch[k].to_numpy(zero_copy_only=False) == x.as_py()
        cut = batch.num_rows - int(same.sum())
        if cut or (held and any(held[-1][k][held[-1].num_rows - 1] != x for k, x in zip(keys, last))):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def starts_of(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every group, and the number of rows."""
    new = np.ones(table.num_rows, bool)
    new[1:] = False
    for k in keys:
        x = table[k].to_numpy()
        new[1:] |= x[1:] != x[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def edges_of(ids: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(other, pa.int64())], ["a", "b"])


def match_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join all members of each posting list that agree in MATCHES coordinates."""
    keys = ["key", "i", "j"]
    for table in groups(batches, keys):
        ids, cuts = table["id"].to_numpy(), starts_of(table, keys)
        values = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        first = np.repeat(cuts[:-1], np.diff(cuts))
        near = np.empty(len(ids), bool)
        for a in range(0, len(ids), 10_000):
            near[a : a + 10_000] = (values[a : a + 10_000] == values[first[a : a + 10_000]]).sum(1) >= MATCHES
        near[cuts[:-1]] = True
        root = first.copy()
        for a, b in zip(cuts[:-1], cuts[1:]):
            if not near[a:b].all():  # not everyone matches the first member: compare the others too
                own = values[a:b]
                root[a:b] = a + spread(b - a, lambda i, rest: (own[rest] == own[i]).sum(1) >= MATCHES)
        far = root != np.arange(len(ids))
        yield edges_of(ids[far], ids[root[far]])


def match_sets(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batch function: links (a, b) between texts of one family whose shingle sets are similar enough."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["family", "i", "j"]
        for table in groups(batches, keys):
            parts = [shingles(x["text"], n) for x in chunks(iter(table.select(["text"]).to_batches()), "text")]
            everything, counts = np.concatenate([x[0] for x in parts]), np.concatenate([np.diff(x[1]) for x in parts])
            ends = np.append(0, np.cumsum(counts))
            cuts = starts_of(table, keys)
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids, sizes = table["id"].slice(a, b - a).to_numpy(), counts[a:b]
                names, values = np.unique(everything[ends[a] : ends[b]], return_inverse=True)
                ids, sizes = ids[sizes > 0], sizes[sizes > 0]
                at, mark = np.append(0, np.cumsum(sizes)), np.zeros(len(names), bool)
                state = {"rest": np.arange(len(ids)), "values": values, "sizes": sizes}

                def link(i: int, rest: np.ndarray) -> np.ndarray:
                    if len(rest) < 0.7 * len(state["rest"]):  # forget the sets of those already reached
                        kept = np.isin(state["rest"], rest, assume_unique=True)
                        state.update(rest=rest, values=state["values"][np.repeat(kept, state["sizes"])], sizes=state["sizes"][kept])
                    mark[:] = False
                    mark[values[at[i] : at[i + 1]]] = True
                    common = np.add.reduceat(mark[state["values"]], np.append(0, np.cumsum(state["sizes"])[:-1]), dtype=np.int64)
                    common = common[np.searchsorted(state["rest"], rest)]
                    return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

                root = spread(len(ids), link)
                far = root != np.arange(len(ids))
                yield edges_of(ids[far], ids[root[far]])

    return match


def in_blocks(rows: DataFrame, blocks: Column, keys: list[str]) -> DataFrame:
    """Rows once for every two blocks that include their own, as columns i <= j, sorted by group.

    blocks: how many blocks the row's group has. The id decides the row's own block.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = rows.withColumn("blocks", blocks.cast("int")).withColumn("own", own)
    other = F.explode(F.expr("transform(sequence(0, blocks - 1), x -> struct(least(own, x) as i, greatest(own, x) as j))"))
    return dealt.withColumn("other", other).select(*rows.columns, "other.i", "other.j").repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j", "id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: (id_col, n_shingles, component_id, kept) for every row.

    Two documents are linked if 100 * |A and B| >= percent * |A or B| for their sets of
    shingle-word shingles (A-Z lower-cased). component_id is the smallest id reachable over links,
    and kept marks the row that has it as its own id.

    A null or blank text has an empty set and is linked with nothing. Ids should be unique; rows that
    share one each keep a row and are placed by their own text. A row without an id is kept, with a
    null component. Other columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = freeze(rows.mapInArrow(signatures(shingle), "id long, size long, digest long, digest2 long, signature array<long>"))
    key = ["size", "digest", "digest2"]
    classes = freeze(known.where("size > 0 and id is not null").groupBy(*key).agg(F.min(F.struct("id", "signature")).alias("low")).select(*key, "low.*"))

    posts = classes.select("id", F.explode("signature").alias("key"))
    counts = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = posts.join(counts, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared")).where(F.size("shared") >= MATCHES)
    prefix = F.expr(f"slice(shared, 1, size(shared) - {MATCHES - 1})")
    lists = shared.select("id", F.explode(prefix).alias("x")).select("id", "x.n", "x.key").join(classes.select("id", "signature"), "id")
    links = in_blocks(lists, F.ceil(F.col("n") / LIST_BLOCK), ["key"]).drop("n").mapInArrow(match_lists, "a long, b long")
    families = components(links).select(F.col("node").alias("id"), F.col("component").alias("family"))

    families = freeze(families.join(classes.select("id", "size"), "id").distinct())
    sizes = families.groupBy("family").agg(F.sum("size").alias("total"))
    members = families.join(sizes, "family").select("family", "id", "total")
    texts = in_blocks(rows.join(members, "id"), F.ceil(F.col("total") / FAMILY_BLOCK), ["family"]).drop("total")
    linked = components(texts.mapInArrow(match_sets(shingle, percent), "a long, b long"))

    found = freeze(classes.join(linked.withColumnRenamed("node", "id"), "id", "left").select(*key, F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return known.join(found, key, "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id")).withColumn("kept", F.col("component_id").isNull() | (F.col("component_id") == F.col(id_col)))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs, unchanged, with one document of each near-duplicate group: the smallest id.

    Of rows that share an id, one stays. Rows without an id all stay.
    """
    gone = near_duplicates(docs, id_col, text_col, shingle, percent).where("not kept").select(id_col).distinct()
    first = F.row_number().over(Window.partitionBy(id_col).orderBy(text_col))
    numbered = docs.join(gone, id_col, "left_anti").select(F.struct(*docs.columns).alias("row"), F.when(F.col(id_col).isNull(), 1).otherwise(first).alias("copy"))
    return numbered.where("copy = 1").select("row.*")
