"""Landing parsing and the quality gate, against Python's csv module and hand-made defects."""

import csv
import datetime as dt

import pytest

from paytide import config
from paytide.operators import quality
from paytide.sources import landing, tables

# Made-up batch lines for the tests; the defective variants below are corrupted on purpose.
HEADER = ",".join(config.RAW_COLUMNS)
GOOD = "t1,00123456,2026-04-05 23:59:50,42.5,GBP,Tesco,Groceries,Visa"


def _landing(spark, files):
    """Landing tables from {name: [lines] or None for a zero-byte object}."""
    objects, lines = [], []
    for name, body in files.items():
        key = f"s3://bucket/feed/{name}"
        size = 0 if body is None else sum(len(x) + 1 for x in body)
        objects.append((key, size, dt.datetime(2026, 1, 2), "0" * 32))
        for i, line in enumerate(body or []):
            lines.append((key, i, line))
    return (spark.createDataFrame(objects, tables.LANDING_OBJECTS_SCHEMA),
            spark.createDataFrame(lines, tables.LANDING_LINES_SCHEMA))


def _batch(day):
    return f"generated_transactions_2026-01-{day:02d}.csv"


# Each defect is one change to a good file; the expected first failure follows it.
DEFECTS = [
    ([HEADER], "check_non_empty"),
    (None, "check_non_empty"),
    ([HEADER.upper(), GOOD], "check_header"),
    ([HEADER + ",channel", GOOD + ",web"], "check_header"),
    ([HEADER, GOOD.replace("00123456", "")], "check_mandatory"),
    ([HEADER, GOOD.replace("Tesco", "NA")], "check_mandatory"),
    ([HEADER, GOOD.replace("42.5", "abc")], "check_numeric"),
    ([HEADER, GOOD.replace("42.5", "1d")], "check_numeric"),
    ([HEADER, GOOD.replace("2026-04-05", "2026-02-30")], "check_timestamp"),
    ([HEADER, GOOD.replace("42.5", "0.00")], "check_non_zero"),
    ([HEADER, GOOD.replace("Visa", "visa")], "check_card_type"),
    ([HEADER, GOOD.replace(",Visa", ",")], "check_card_type"),
    ([HEADER, GOOD.replace("Groceries", "Travel")], "check_category"),
    ([HEADER, GOOD.replace("42.5", "0").replace("Visa", "visa")], "check_non_zero"),
    ([HEADER + "\r", GOOD + "\r", GOOD.replace("t1", "t1") + "\r"], None),
    ([HEADER, GOOD.replace("42.5", "-5").replace("GBP", "USD")], None),
]


def test_gate_first_failures(spark):
    files = {_batch(i + 1): body for i, (body, _) in enumerate(DEFECTS)}
    files["notes.csv"] = ["note,author"]
    files["generated_transactions_2026-01-30.csv.tmp"] = [HEADER, GOOD[:20]]
    objects, lines = _landing(spark, files)
    got = {r.object_key.rsplit("/", 1)[1]: r for r in quality.quality_gate(objects, lines).collect()}
    assert len(got) == len(DEFECTS)
    for i, (_body, first) in enumerate(DEFECTS):
        r = got[_batch(i + 1)]
        assert r.first_failure == first, (i, r)
        assert r.passed == (first is None)
        assert r.batch_date == dt.date(2026, 1, i + 1)


def test_report_counts_every_check(spark):
    bad = GOOD.replace("Visa", "visa").replace("42.5", "0").replace("Tesco", "")
    objects, lines = _landing(spark, {_batch(1): [HEADER, bad, bad, GOOD]})
    report = {r.check_name: r for r in quality.quality_report(objects, lines).collect()}
    assert [report[c].check_order for c in config.GATE_CHECKS] == list(range(1, 9))
    assert report["check_mandatory"].violations == 2
    assert report["check_non_zero"].violations == 2
    assert report["check_card_type"].violations == 2
    assert report["check_header"].violations == 0 and report["check_header"].passed


def test_csv_fields_match_python_csv(spark):
    tricky = [
        GOOD,
        't2,u,2026-01-01 00:00:00,1.0,GBP,"""Best"" Buys, Ltd",Shopping,Visa',
        't3,u,2026-01-01 00:00:00,1.0,GBP,"x ""y"", z",Shopping,Visa\r',
        't4,u,2026-01-01 00:00:00,,"",NULL,Shopping',
        't5,u,2026-01-01 00:00:00,1.0,GBP,Café Amélie,Dining,Visa,extra',
        ',,,,,,,',
    ]
    objects, lines = _landing(spark, {_batch(1): [HEADER] + tricky})
    rows = {r.line_no: r for r in landing.csv_rows(lines).collect()}
    for i, line in enumerate(tricky, start=1):
        expected = next(csv.reader([line.removesuffix("\r")]))
        r = rows[i]
        assert r.field_count == len(expected)
        values = [r[c] for c in config.RAW_COLUMNS]
        assert values == (expected + [None] * 8)[:8], line


def test_typed_scan_marks_first_bad_field(spark):
    body = [HEADER,
            GOOD.replace("2026-04-05", "2026-02-30").replace("42.5", "abc"),
            GOOD.replace("42.5", "1d"),
            GOOD.replace("Tesco", "NULL").replace("GBP", '""'),
            GOOD.replace("42.5", "-1.5e2")]
    objects, lines = _landing(spark, {_batch(1): body})
    rows = {r.line_no: r for r in landing.typed_rows(landing.csv_rows(lines)).collect()}
    assert rows[1].bad_field == "timestamp" and rows[1].timestamp is None and rows[1].amount is None
    assert rows[2].bad_field == "amount" and rows[2].amount is None
    assert rows[3].merchant is None and rows[3].currency is None and rows[3].bad_field is None
    assert rows[4].amount == -150.0
    assert rows[4].timestamp == dt.datetime(2026, 4, 5, 23, 59, 50)


def test_batch_select(spark):
    objects, _ = _landing(spark, {_batch(1): [HEADER], "notes.csv": ["x"], "_SUCCESS": None,
                                  "generated_transactions_2026-01-03.csv.tmp": [HEADER]})
    got = landing.batch_files(objects).collect()
    assert [r.object_key.rsplit("/", 1)[1] for r in got] == [_batch(1)]
    assert got[0].feed_folder == "s3://bucket/feed/"
    assert landing.batch_files(objects, "2026-01-02").count() == 0


def _brute_report(lines_by_key):
    """Every check's violations per batch file, computed line by line in plain Python."""
    import re
    number = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    stamp = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    tokens = set(config.GATE_NULL_TOKENS)

    def valid_time(text):
        if not stamp.match(text):
            return False
        try:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False

    out = {}
    for key, lines in lines_by_key.items():
        parsed = [next(csv.reader([text.removesuffix("\r")])) for _, text in sorted(lines)]
        header, data = (parsed[0] if parsed else None), parsed[1:]
        counts = dict.fromkeys(config.GATE_CHECKS, 0)
        counts["check_non_empty"] = int(not data)
        counts["check_header"] = int(header != list(config.RAW_COLUMNS))
        for fields in data:
            v = dict(zip(config.RAW_COLUMNS, fields + [None] * 8))
            null = {c: v[c] is None or v[c] in tokens for c in config.RAW_COLUMNS}
            counts["check_mandatory"] += sum(null[c] for c in config.MANDATORY_COLUMNS)
            numeric = not null["amount"] and bool(number.match(v["amount"]))
            counts["check_numeric"] += int(not null["amount"] and not numeric)
            counts["check_timestamp"] += int(not null["timestamp"] and not valid_time(v["timestamp"]))
            counts["check_non_zero"] += int(numeric and float(v["amount"]) == 0)
            counts["check_card_type"] += int(null["card_type"] or v["card_type"] not in config.CARD_TYPES)
            counts["check_category"] += int(null["merchant_category"] or v["merchant_category"] not in config.CATEGORIES)
        out[key] = counts
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_report_matches_brute_force_on_landed_files(spark, data_root, folder):
    import os
    from collections import defaultdict
    base = os.path.join(data_root, folder)
    objects, lines = tables.landing_objects(spark, base), tables.landing_lines(spark, base)
    keys = [r.object_key for r in landing.batch_files(objects).collect()]
    by_key = defaultdict(list)
    for r in landing.batch_lines(lines).collect():
        by_key[r.object_key].append((r.line_no, r.line))
    want = _brute_report({k: by_key.get(k, []) for k in keys})
    got = defaultdict(dict)
    for r in quality.quality_report(objects, lines).collect():
        got[r.object_key][r.check_name] = r.violations
    assert dict(got) == want
    assert any(sum(v.values()) for v in want.values())


def test_typed_scan_and_quarantine_match_brute_force(spark, sf001):
    import re
    from collections import defaultdict

    from paytide.operators import quarantine
    number = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    objects, lines = tables.landing_objects(spark, sf001), tables.landing_lines(spark, sf001)
    files = landing.batch_files(objects)
    by_key = defaultdict(list)
    for r in landing.batch_lines(lines).collect():
        by_key[r.object_key].append((r.line_no, r.line))
    typed = {(r.source_file, r.line_no): r for r in landing.typed_rows(landing.csv_rows(lines)).collect()}
    reasons = {(r.source_file, r.line_no): r.reason for r in
               quarantine.quarantine_rows(quality.line_reasons(lines, files)).collect()}
    brute_report = _brute_report(dict(by_key))
    for key, rows in by_key.items():
        header_ok = brute_report[key]["check_header"] == 0
        for line_no, text in sorted(rows):
            if line_no == 0:
                continue
            fields = next(csv.reader([text.removesuffix("\r")])) + [None] * 8
            v = {c: (None if fields[i] in ("", "NULL") else fields[i]) for i, c in enumerate(config.RAW_COLUMNS)}
            r = typed[(key, line_no)]
            amount = float(v["amount"]) if v["amount"] is not None and number.match(v["amount"]) else None
            assert r.amount == amount and r.merchant == v["merchant"] and r.user_id == v["user_id"]
            one = _brute_report({key: [(0, HEADER), (1, text)]})[key]
            first = next((c for c in config.GATE_CHECKS[2:] if one[c] > 0), None)
            expected = "check_header" if not header_ok else first
            assert reasons.get((key, line_no)) == expected, (key, line_no)


def test_random_fields_round_trip_through_the_splitter(spark):
    import io
    import random
    rnd = random.Random(11)
    alphabet = ['a', 'B', ' ', ',', '"', 'é', '1', '-', '.']
    rows = []
    for _ in range(300):
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 7))) for _ in range(rnd.randrange(1, 11))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        rows.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(rows)], "i int, line string")
    from pyspark.sql import functions as F

    from paytide.functions import csvtext
    got = {r.i: r.f for r in df.select("i", csvtext.fields_of(F.col("line")).alias("f")).collect()}
    for i, (line, fields) in enumerate(rows):
        assert got[i] == fields, line


def test_gate_and_report_match_sql_on_defects(spark):
    import duckdb
    import pandas as pd

    from tests.helpers import bag

    # Made-up lines: the defect files above plus quoted, short and over-long rows.
    files = {_batch(i + 1): body for i, (body, _) in enumerate(DEFECTS)}
    files[_batch(20)] = [HEADER, 't2,"0012,3456",2026-04-05 10:00:00,"1e3",GBP,"Tesco ""Metro""",Groceries,Amex',
                         't3,u9,2026-04-05 10:00:01,+.5,GBP,"",Dining,Mastercard', "t4,u9", ""]
    files[_batch(21)] = ['"transaction_id",user_id,timestamp,amount,currency,merchant,merchant_category,card_type',
                         GOOD.replace("42.5", "-0"), GOOD.replace("2026-04-05", "0000-04-05")]
    objects, lines = _landing(spark, files)
    con = duckdb.connect()
    con.register("landing_objects", pd.DataFrame(objects.collect(), columns=objects.columns))
    con.register("landing_lines", pd.DataFrame(lines.collect(), columns=lines.columns))
    for sql, got in [(landing.LANDING_CSV_SCAN_SQL, landing.csv_rows(lines)),
                     (landing.LANDING_TYPED_SCAN_SQL, landing.typed_rows(landing.csv_rows(lines))),
                     (quality.LANDING_QUALITY_GATE_SQL, quality.quality_gate(objects, lines)),
                     (quality.LANDING_QUALITY_REPORT_SQL, quality.quality_report(objects, lines))]:
        from collections import Counter
        from tests.helpers import norm
        cur = con.execute(sql)
        assert [d[0] for d in cur.description] == got.columns
        assert bag(got) == Counter(tuple(norm(v) for v in row) for row in cur.fetchall())
