"""Training-data operators against brute-force versions, on small rows made up for these tests."""

import gzip
import itertools
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paytide.llm.html_text import article_parts, extract_text
from paytide.llm.language import identify_languages
from paytide.llm.mixing import mix_sources, mixed_documents
from paytide.llm.near_duplicates import near_duplicates, without_near_duplicates
from paytide.llm.neighbours import nearest_neighbours
from paytide.llm.packing import WordIds, pack_documents
from paytide.llm.quality import good_documents, judge_quality, log_ratios
from paytide.llm.repeats import remove_repeats, windows, without_repeats
from paytide.llm.toxicity import score_toxicity
from paytide.llm.warc import derive_records, derived, headers, write_warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, id string"


def texts():
    """Random sentences, copies with changed words, shared passages, and empty, null, short and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(400)]
    draw = lambda n: rng.choices(words, k=n)
    shared, found = draw(40), []
    for _ in range(12):
        base = draw(rng.randint(30, 120))
        found += [" ".join(x if rng.random() > rate else rng.choice(words) for x in base) for rate in (0, 0, 0.01, 0.03, 0.1)]
        found.append(" ".join(draw(20) + shared + draw(20)))
    return [*found, None, "", " \n", "one", "one two", "One  two", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "en", f"s{i % 3}" if i % 4 else None, None, i, "x") for i, x in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def known(docs):
    return {x.doc_id: WORD.findall(x.text or "") for x in docs.collect() if x.doc_id is not None}


def test_near_duplicate_groups_equal_all_pairs(docs, known):
    def grams(words):
        words = [x.lower() for x in words]
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()

    sets, low = {i: grams(w) for i, w in known.items()}, {i: i for i in known}
    for _ in known:
        for a, b in itertools.combinations(known, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
        if all(low[low[i]] == low[i] for i in low):
            break
    found = near_duplicates(docs, shingle=3, percent=85).collect()
    assert len(found) == docs.count()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found if x.doc_id is not None} == {i: (len(sets[i]), low[i]) for i in known}
    assert without_near_duplicates(docs, shingle=3, percent=85).count() == len(set(low.values())) + 1


def test_repeated_windows_equal_a_dictionary_of_all_windows(docs, known):
    first, want = {}, {}
    for i in sorted(known):
        words, gone = known[i], set()
        for a in range(len(words) - 12):
            if first.setdefault(tuple(words[a : a + 13]), i) < i:
                gone.update(range(a, a + 13))
        want[i] = [x for k, x in enumerate(words) if k not in gone]
    found = remove_repeats(docs).collect()
    assert {x.doc_id: WORD.findall(x.text or "") for x in found if x.doc_id is not None} == want
    assert all(x.n_words - x.n_removed == len(want[x.doc_id]) for x in found if x.doc_id is not None)
    assert without_repeats(docs).columns == docs.columns


def test_mix_meets_its_targets(docs):
    found = mix_sources(docs).collect()
    assert len(found) == docs.count() and all(0 <= x.taken <= 2 * x.size for x in found)
    by_source = {}
    for x in found:
        by_source.setdefault((x.source_size, x.target), []).append(x.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    assert abs(sum(t for _, t in by_source) - 1.5 * sum(s for s, _ in by_source)) < 1e-6
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and sum(len(WORD.findall(x.text)) for x in mixed.collect()) == sum(x.taken for x in found)


def test_quality_counts_and_verdicts(spark, docs):
    clean = "\n".join(" ".join(f"word{i * k % 97}" for i in range(2, 12)) for k in range(1, 13))
    more = spark.createDataFrame([(1000, clean), (1001, "# a | b\nx\nx\n\nx y z x y z")], "doc_id long, text string")
    found = {x.doc_id: x for x in judge_quality(more, more.where("doc_id = 1000")).collect()}
    assert found[1000].kept and not found[1001].kept
    assert tuple(found[1001])[1:7] == (12, 12, 2, 1, 6, True)
    assert judge_quality(docs, docs.limit(0)).count() == docs.count()
    assert good_documents(docs, docs.limit(0)).columns == docs.columns


def test_all_trusted_documents_count(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"))
    assert set(log_ratios(docs, docs, "doc_id", "text").first().log_ratios) == {0.0}  # trusted and all are the same


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(2000, "It's <|endoftext|>'ll!'re a<b> É é 12ab… THE,the")], "doc_id long, text string"))
    found = pack_documents(odd, path, size=256, keep_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 256
    bins = []  # first-fit decreasing
    for length in sorted(found.length, reverse=True):
        at = next((i for i, used in enumerate(bins) if used + length <= 256), len(bins))
        bins[at : at + 1] = [(bins[at] if at < len(bins) else 0) + length]
    assert found.sequence_id.nunique() <= len(bins)
    for x in odd.where("doc_id > 60 or doc_id = 3").collect():
        ids = [*tokenizer.encode(x.text or "", add_special_tokens=False).ids, 0]
        own = found[found.doc_id == x.doc_id].sort_values("piece")
        assert [i for part in own.ids for i in part] == ids
        assert own.ids_crc32.iloc[0] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[:256]))


def test_words_of_letters_need_no_separator(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    separated, plain = [], WordIds.ids_of
    monkeypatch.setattr(WordIds, "ids_of", lambda self, pieces: separated.extend(pieces) or plain(self, pieces))
    text = "Plain wörter stra\u00dfe \u00c9t\u00e9 \u65e5\u672c\u8a9e \u043c\u0438\u0440 x it's e\u0301t 12ab end, plain"
    found, _ = WordIds(tokenizer).encode([text])
    assert found.tolist() == Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
    assert separated and not any(x.isalpha() for x in separated)
    odd = text + " \u0130x \u0958 \u1e9e"  # letters that lower-casing or composing turns into several characters
    assert WordIds(tokenizer).encode([odd])[0].tolist() == Tokenizer.from_str(tokenizer).encode(odd, add_special_tokens=False).ids


def test_windows_of_long_parts_are_found_piece_by_piece():
    texts = pa.table({"id": [1, 2, 3], "text": ["one two three " * 50_000] * 3})
    assert [x[0].num_rows for x in windows(texts, 13)] == [1, 1, 1]


def test_corpus_ends_as_token_sequences(spark, docs):
    found = corpus_pipeline.pack_sequences(spark, docs, "").toPandas()
    assert (found.ids.map(len) == found.length).all()
    assert all(zlib.crc32(b"".join(int(i).to_bytes(4, "little") for i in x.ids)) == x.ids_crc32 for x in found.itertuples())


def test_languages_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    vocabulary = {"en": "the and with from which house water", "de": "und der nicht werden straße haus wasser", "fr": "les avec être maison eau après pour", "es": "los casa agua niño porque para más"}
    rows = [(i, " ".join(rng.choices(vocabulary[lang].split(), k=12) + ["Dreck!"] * (i % 3 == 0)), lang, int(i % 3 == 0)) for i in range(400) for lang in [rng.choice(list(vocabulary))]]
    docs = spark.createDataFrame([*rows, (900, None, "en", None), (901, "12 !!", None, None), (None, "the water", "en", 1)], "doc_id long, text string, lang string, toxic int")
    found = {x.doc_id: x for x in identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows if found[i].held_out)
    assert found[900].lang_pred == found[901].lang_pred == "und" and len(found) == docs.count()
    scores = {x.doc_id: x for x in score_toxicity(docs, docs).collect()}
    assert all(scores[i].predicted == toxic for i, *_, toxic in rows if scores[i].held_out)
    assert all(0 <= x.score <= 1 for x in scores.values())


def test_nearest_neighbours_against_all_distances(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(30)]  # many equal vectors
    bad = [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8), (1000, [None] * 8)]
    vectors = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>")
    vectors = vectors.withColumn("list", F.lit(1))
    exact = {x.vec_id: x.embedding for x in vectors.collect() if x.vec_id < 700}
    found = {}
    for x in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(x.query_id, {})[x.rank] = x.vec_id
    assert set(found) == {0, 100, 200, 300, 400, 500, 600}
    hits = 0
    for q, got in found.items():
        want = sorted((sum((a - b) ** 2 for a, b in zip(v, exact[q])), i) for i, v in exact.items() if i != q)[:10]
        hits += len({i for _, i in want} & set(got.values()))
    assert hits >= 0.9 * 70 and [found[0][k] for k in range(1, 11)] == list(range(600, 610))


def test_article_text_of_one_template(spark):
    page = "<html><head><title>t</title></head><body><div class='top'>Every page says this</div><ul class='menu'><li>Home</ul><div><h2>Story {0}</h2><p>Fish &amp; chips\n {0}<p>Thanks for reading</div><div class=comments>Nice</div><script>x('</p>')</script></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + [(9, None, None), (10, "http://h.example/a", "")]
    found = {x.page_id: x.text for x in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\n\nFish & chips 3\n\nThanks for reading"  # repeated paragraphs are slots
    assert found[9] == found[10] == ""


def test_templates_of_a_busy_host(spark):
    kinds = ["<div class=top{1}><span>Kind {1}</span></div><div class=x{1}><ul><li>Start<li>Shop {1}</ul></div><div class=text><h2>Story {0}</h2><p>Fish {0}</div>".replace("{1}", x) for x in "abc"]
    rows = [(i, f"http://h.example/{i}", f"<body>{kinds[i % 3].format(i)}</body>") for i in range(30)]
    rows += [(100 + i, f"http://h.example/copy/{i}", rows[0][2]) for i in range(300)]  # many copies of one article
    found = {x.page_id: x.text for x in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i if i < 100 else 0}\n\nFish {i if i < 100 else 0}" for i, *_ in rows}


def test_constants_inside_an_article_are_template(spark):
    page = "<body><article id=post-{0}><h1>Story {0}</h1><div class=box>Get our letter every week</div><p>Fish {0}</p><p>{1}</p><div class=end>{1}</div></article></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i, "It rained." if i < 4 else f"Sun {i}.")) for i in range(10)]
    found = {x.page_id: x.text for x in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Story 2\n\nFish 2\n\nIt rained.\n\nIt rained."  # repeated, but not on most pages
    assert found[7] == "Story 7\n\nFish 7\n\nSun 7.\n\nSun 7."


def test_names_and_repeats_inside_an_article_do_not_drop_its_text(spark):
    page = "<body><article><h1>Story {0}</h1><section id='related-work'><p>Work {0}</p></section><div class='share-price'><p>Price {0}</p></div><p class='social-policy'>Policy {0}</p><p>As ever, I thank my readers.</p><div class='ad'>Buy {0}</div><div class='story-notice'>Read on in print</div></article></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)]
    found = {x.page_id: x.text for x in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[4] == "Story 4\n\nWork 4\n\nPrice 4\n\nPolicy 4\n\nAs ever, I thank my readers."


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><div class=sidebar>Links</div>{}</body>",
        "<body><main class='no-sidebar'>{}</main><div class=menu>Home</div></body>",
        "<body><article class='social-post'>{}</article></body>",
        "<body><form id=page><ul class=menu><li>Home<li>News</ul>{}</form><footer>All rights reserved</footer></body>",
        "<body><div class='with-sidebar'><article>{}</article><div class=sidebar>Links</div></div><p>All rights reserved</body>",
        "<body><div class='comments-open'>{}</div></body>",
        "<body><div>{}</div><div id=comments><article>I have much more to say about ships than the author of this page, and I say it at length, again and again.</article></div></body>",
    ],
)
def test_names_around_an_article_do_not_drop_it(page):
    article = "<h1>Ships</h1><p>The harbour was full of ships that morning.</p>"
    assert "\n\n".join(text for _, text in article_parts(page.format(article))[1]) == "Ships\n\nThe harbour was full of ships that morning."


def test_derived_records_refer_to_their_response(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>Hello <a href='/x'>you</a></p>"
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/b\r\nContent-Length: %d\r\n\r\n" % len(http)
    records = derive_records(spark.createDataFrame([(head + http,), (None,), (b"WARC/1.1\r\nWARC-Type: request\r\n\r\n",)], "record binary"))
    found = {x.warc_type: x for x in records.collect()}
    assert set(found) == {"metadata", "conversion"} and {x.refers_to for x in found.values()} == {"<urn:uuid:1>"}
    assert headers(bytes(found["conversion"].record))[2] == b"Hello you"
    assert b"outlink: http://a.example/x" in found["metadata"].record
    write_warc(records.coalesce(1), f"{scratch}/out")
    data = b"".join(bytes(x.content) for x in spark.read.format("binaryFile").load(f"{scratch}/out").collect())
    assert gzip.decompress(data) == b"".join(bytes(x.record) + b"\r\n\r\n" for x in records.collect())


def test_encoded_responses_keep_their_headers_and_text():
    page = b"<p>Hello <a href='/x'>you</a></p>" * 9
    raw = zlib.compressobj(wbits=-15)
    chunks = lambda data: b"".join(b"%x;a=b\r\n%s\r\n" % (len(x), x) for x in (data[:20], data[20:])) + b"0\r\n\r\n"
    bodies = [
        (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks(gzip.compress(page))),
        (b"Transfer-Encoding: chunked", chunks(page)),
        (b"Content-Encoding: deflate", zlib.compress(page)),
        (b"Content-Encoding: deflate", raw.compress(page) + raw.flush()),
        (b"Content-Encoding: gzip", gzip.compress(page[:99]) + gzip.compress(page[99:])),
        (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),  # stored decoded
        (b"Content-Encoding: br", page),
    ]
    for names, body in bodies:
        http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n" + names + b"\r\n\r\n" + body
        head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\nWARC-Target-URI: http://a.example/b\r\nContent-Length: %d\r\n\r\n" % len(http)
        metadata, conversion = (x[-1] for x in derived(head + http + b"\r\n\r\n"))
        assert headers(conversion)[2] == b"\n".join([b"Hello you"] * 9)
        assert b"source-set-cookie: a=1\r\nsource-set-cookie: b=2\r\n" in metadata and metadata.count(b"outlink: http://a.example/x") == 9
        assert all(("warc-source-payload-digest", "sha1:ABC") in headers(x)[1] for x in (metadata, conversion))
    assert derived((head + http).replace(page, b"\x8b\x03\x80"))[1][-1].endswith(b"\r\n\r\n")  # unknown encoding: no text


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    for frame in (near_duplicates(none), remove_repeats(none), mix_sources(none), judge_quality(none, none), pack_documents(none, path), identify_languages(none), score_toxicity(none, labels)):
        assert frame.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_clashing_column_names_and_mixed_vector_lengths(spark):
    texts = ["the water and the house", "das wasser und das haus"]
    rows = [(i, texts[i % 2], ("en", "de")[i % 2], i % 2, "x", 1, 1.0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, learn_id string, learn_label int, label double")
    assert all(x.lang_pred == ("en", "de")[x.doc_id % 2] for x in identify_languages(docs).collect())
    assert {x.doc_id: x.predicted for x in score_toxicity(docs, docs).collect()} == {i: i % 2 for i in range(60)}
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)] + [(i, [1.0, float(i), 2.0]) for i in range(20, 25)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id in (3, 20, 21, 22)"), k=2).collect()
    assert {(x.query_id, x.vec_id) for x in found} == {(3, 2), (3, 4)}
