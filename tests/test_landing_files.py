"""Reading a landing folder of real CSV files into the landing tables, then gating it."""

import os

from pyarrow import fs

from paytide import jobs
from paytide.operators import quality
from paytide.plans import load
from paytide.sources import landing, landing_files, tables
from tests.test_landing import GOOD, HEADER


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_gate_on_files(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    crlf = "\r\n".join([HEADER] + [GOOD.replace("t1", f"t{i}") for i in range(1000)]) + "\r\n"
    _write(folder, "generated_transactions_2026-01-01.csv", crlf)
    _write(folder, "generated_transactions_2026-01-02.csv", HEADER + "\n")
    _write(folder, "generated_transactions_2026-01-03.csv", f"{HEADER}\n{GOOD}\n{GOOD.replace('Visa', 'visa')}\n")
    _write(folder, "notes.csv", "note,author\n")
    objects = landing_files.listing(spark, folder)
    lines = landing_files.lines(spark, folder, split_bytes=8192)  # several splits per file
    assert lines.select("object_key", "line_no").distinct().count() == lines.count() == 1001 + 1 + 3 + 1
    assert objects.count() == 4
    numbered = {(r.object_key.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    assert all(numbered[("generated_transactions_2026-01-01.csv", i + 1)] == GOOD.replace("t1", f"t{i}")
               for i in range(1000))
    assert numbered[("generated_transactions_2026-01-01.csv", 0)] == HEADER
    assert numbered[("generated_transactions_2026-01-01.csv", 1000)] == GOOD.replace("t1", "t999")
    verdicts = {r.object_key.rsplit("/", 1)[1]: r.first_failure
                for r in quality.quality_gate(objects, lines).collect()}
    assert verdicts == {"generated_transactions_2026-01-01.csv": None,
                        "generated_transactions_2026-01-02.csv": "check_non_empty",
                        "generated_transactions_2026-01-03.csv": "check_card_type"}
    assert landing.batch_files(objects).count() == 3


def test_gate_on_copied_and_empty_files(spark, scratch):
    folder = os.path.join(scratch, "copies")
    os.makedirs(folder)
    _write(folder, "generated_transactions_2026-01-01 (1).csv", f"{HEADER}\n{GOOD}\n")
    _write(folder, "generated_transactions_2026-01-02+a%20b.csv", f"{HEADER}\n{GOOD}\n")
    _write(folder, "generated_transactions_2026-01-03.csv", "")
    objects, lines = landing_files.listing(spark, folder), landing_files.lines(spark, folder)
    sizes = {r.object_key.rsplit("/", 1)[1]: r.size_bytes for r in objects.collect()}
    assert set(sizes) == set(os.listdir(folder)) and sizes["generated_transactions_2026-01-03.csv"] == 0
    assert {r.object_key for r in lines.collect()} < {r.object_key for r in objects.collect()}
    failures = {r.object_key.rsplit("/", 1)[1]: r.first_failure for r in quality.quality_gate(objects, lines).collect()}
    assert failures["generated_transactions_2026-01-01 (1).csv"] is None
    assert failures["generated_transactions_2026-01-03.csv"] is not None


def test_any_split_finds_every_line_once(spark, scratch):
    text = f"{HEADER}\n\n{GOOD}\r\n\n" + "é" * 50 + "\nlast"
    with open(os.path.join(scratch, "f"), "w", newline="") as f:
        f.write(text)
    for size in (1, 2, 7, 40, 1000):
        found = []
        with fs.LocalFileSystem().open_input_file(os.path.join(scratch, "f")) as source:
            for start in range(0, len(text.encode()), size):
                found += [x.decode() for part in landing_files.lines_between(source, start, start + size) for x in part]
        assert found == text.split("\n")


def test_gate_and_load_a_folder_with_odd_names(spark, scratch):
    folder = os.path.join(scratch, "root", "bucket", "feed [a]")
    os.makedirs(folder)
    good = ["_generated_transactions_2026-01-01.csv", ".generated_transactions_2026-01-02.csv", "transactions_ é [1].csv"]
    for i, name in enumerate(good):
        _write(folder, name, "\n".join([HEADER] + [GOOD.replace("t1", f"{i}-{k}") for k in range(300)]) + "\n")
    _write(folder, "_transactions_2026-01-03.csv", "")
    _write(folder, "generated_transactions_2026-01-04.csv", f"{HEADER}\n{GOOD}\n{GOOD.replace('Visa', 'visa')}\n")
    _write(folder, "_SUCCESS", "")
    root, key = os.path.join(scratch, "root"), "s3://bucket/feed [a]/"
    found = {r.object_key: r.first_failure for r in jobs.landing_folder_gate(spark, root, "s3://").collect()}
    assert found == {**{key + x: None for x in good}, key + "_transactions_2026-01-03.csv": "check_non_empty",
                     key + "generated_transactions_2026-01-04.csv": "check_card_type"}

    store = load.Store(f"{scratch}/raw", f"{scratch}/ledger", f"{scratch}/rejects")
    load.init_store(spark, store, None, spark.createDataFrame([(1, key + good[0], None, "LOADED", 1, 1, None)], tables.LEDGER_SCHEMA))
    rows = load.load_folder(spark, store, root, "s3://")
    assert {(r.source_file, r["count"]) for r in rows.groupBy("source_file").count().collect()} == {(key + x, 300) for x in good[1:]}
    assert load.load_folder(spark, store, root, "s3://").count() == 0
