"""Generic operators against brute-force Python versions on seeded random data."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import MICROS_PER_DAY, micros_between, plus_micros, round_half_up
from shelfwatch.operators.intervals import _bucketed, latest_before_each_end, merge_intervals, overlap_join, overlap_time
from shelfwatch.operators.series import BLOCK, ordered_scan, with_blocks
from shelfwatch.periods import PERIOD_INDEX, PeriodGrid

BASE = datetime(2024, 1, 1)


def ledger_rows(seed=7, n_keys=6, hot_rows=3000):
    """Rows (key, entry_id, ts, qty): one hot key holding most rows, late rows and exact copies."""
    rng = random.Random(seed)
    rows = []
    eid = 0
    for key in range(n_keys):
        count = hot_rows if key == 0 else rng.randint(0, 30)
        for _ in range(count):
            eid += rng.randint(1, 3)
            ts = BASE + timedelta(minutes=eid + rng.choice([0, 0, 0, -500, 300]))
            rows.append((key, eid, ts, float(rng.randint(-1, 5))))
    rows += rng.sample(rows, 50)  # exact copies
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module", autouse=True)
def keep_range_partitions(spark):
    """Keep every range partition, so a hot key is really cut into several blocks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, "true")


@pytest.fixture(scope="module")
def ledger_df(spark):
    return spark.createDataFrame(ledger_rows(), "key long, entry_id long, ts timestamp_ntz, qty double")


def test_hot_key_spans_several_blocks(ledger_df):
    tagged = with_blocks(ledger_df, ["key"], ["entry_id"])
    assert tagged.filter(F.col("key") == 0).select(BLOCK).distinct().count() > 1


def test_ordered_scan_matches_python(ledger_df):
    got = ordered_scan(
        ledger_df, ["key"], ["entry_id"], next_of="ts", next_as="next_ts", prior_max_of="ts", prior_max_as="prior", dedupe_on=["entry_id"]
    ).collect()
    series = {}
    for key, eid, ts, qty in set(ledger_rows()):
        series.setdefault(key, []).append((eid, ts))
    want = {}
    for key, rows in series.items():
        rows.sort()
        running = None
        for i, (eid, ts) in enumerate(rows):
            nxt = rows[i + 1][1] if i + 1 < len(rows) else None
            want[eid] = (nxt, running)
            running = ts if running is None else max(running, ts)
    assert len(got) == len(want)
    for r in got:
        assert (r["next_ts"], r["prior"]) == want[r["entry_id"]]


def test_latest_before_each_end_matches_python(ledger_df):
    grid = PeriodGrid(BASE + timedelta(days=1), timedelta(hours=6), 5)
    got = {
        (r["key"], r[PERIOD_INDEX]): r["entry_id"]
        for r in latest_before_each_end(ledger_df, ["key"], "entry_id", "ts", ["qty"], grid).collect()
    }
    rows = set(ledger_rows())
    want = {}
    for p, period in enumerate(grid.periods()):
        for key in {r[0] for r in rows}:
            ids = [eid for k, eid, ts, _ in rows if k == key and ts < period.end]
            if ids:
                want[(key, p)] = max(ids)
    assert got == want


def random_spans(rng, n, keys=3):
    out = []
    for _ in range(n):
        start = BASE + timedelta(minutes=rng.randint(0, 5000))
        out.append((rng.randint(0, keys - 1), start, start + timedelta(minutes=rng.randint(-30, 900))))
    return out


def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(3)
    left, right = random_spans(rng, 120), random_spans(rng, 80)
    left += [(k, s, s + timedelta(days=400 * k + 9)) for k, s, _ in left[:20]]  # long ones, past the widest bucket too
    right += [(k, s, s + timedelta(days=3000 * k + 1)) for k, s, _ in right[:20]]
    schema = "key long, start_ts timestamp_ntz, end_ts timestamp_ntz"
    got = overlap_join(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["key"], bucket_micros=3_600_000_000)
    got_rows = sorted((r["key"], r["start_ts"], r["end_ts"], r["micros"]) for r in got.collect())
    want = []
    for k1, s1, e1 in left:
        for k2, s2, e2 in right:
            lo, hi = max(s1, s2), min(e1, e2)
            if k1 == k2 and lo < hi:
                want.append((k1, lo, hi, int((hi - lo).total_seconds() * 1_000_000)))
    assert got_rows == sorted(want)


def test_long_intervals_make_few_rows(spark):
    year = spark.createDataFrame([(BASE, BASE + timedelta(days=365))], "s timestamp_ntz, e timestamp_ntz")
    widths = [MICROS_PER_DAY * 8**n for n in range(6)]
    assert _bucketed(year, "s", "e", widths, BASE).count() <= 12


def test_overlap_time_is_that_of_all_pairs(spark):
    rng = random.Random(9)
    left = [(*span, rng.randint(0, 4)) for span in random_spans(rng, 400)]
    right = random_spans(rng, 3000, keys=2)
    right += right[:10]  # copies count twice
    schema = "key long, start_ts timestamp_ntz, end_ts timestamp_ntz"
    a, b = spark.createDataFrame(left, f"{schema}, store long"), spark.createDataFrame(right, schema)
    got = {(r["key"], r["store"]): r["micros"] for r in overlap_time(a, b, ["key"], ["store"]).collect()}
    want = {}
    for k1, s1, e1, store in left:
        for k2, s2, e2 in right:
            length = (min(e1, e2) - max(s1, s2)).total_seconds()
            if k1 == k2 and length > 0 and s1 < e1 and s2 < e2:
                want[k1, store] = want.get((k1, store), 0) + int(length * 1_000_000)
    assert got == want


@pytest.mark.parametrize("open_end", [False, True])
def test_merge_intervals_matches_brute_force(spark, open_end):
    rng = random.Random(11)
    spans = [s for s in random_spans(rng, 300) if s[2] >= s[1]]
    spans += spans[:20]  # copies
    if open_end:
        spans += [(0, BASE + timedelta(minutes=4000), None), (1, BASE + timedelta(minutes=100), None)]
        spans += [(7, BASE, datetime(9999, 12, 31, 23, 59, 59))]  # a real end, however late
    df = spark.createDataFrame(spans, "key long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = sorted(
        (r["key"], r["start_ts"], r["end_ts"], r["n_merged"]) for r in merge_intervals(df, ["key"], open_end=open_end).collect()
    )
    far = datetime.max
    want = []
    for key in sorted({s[0] for s in spans}):
        items = sorted((s, e if e is not None else far) for k, s, e in spans if k == key)
        cur_s, cur_e, n = None, None, 0
        for s, e in items:
            if cur_s is not None and s <= cur_e:
                cur_e, n = max(cur_e, e), n + 1
            else:
                if cur_s is not None:
                    want.append((key, cur_s, None if cur_e == far else cur_e, n))
                cur_s, cur_e, n = s, e, 1
        want.append((key, cur_s, None if cur_e == far else cur_e, n))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_time_helpers_are_exact(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 31, 1, 59, 59, 999999), datetime(2024, 3, 31, 3, 0, 0, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(
        micros_between("a", "b").alias("d"),
        plus_micros(F.col("a"), 2).alias("p"),
        round_half_up(F.lit(1.005), 2).alias("r"),
        round_half_up(F.lit(-2.675), 2).alias("n"),
    ).first()
    assert row["d"] == 3_600_000_002
    assert row["p"] == datetime(2024, 3, 31, 2, 0, 0, 1)
    assert (row["r"], row["n"]) == (1.01, -2.68)


def test_search_for_the_next_row_leaves_out_copies_without_grouping(spark, capsys):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (1, 2, "b"), (1, 3, None), (2, None, "c"), (2, None, "c"), (2, 5, "d"), (3, None, "e")]
    df = spark.createDataFrame(rows, "k int, n int, v string")
    scanned = ordered_scan(df, ["k"], ["n"], next_of="v", next_as="next", dedupe_on=["n"])
    scanned.explain()
    assert "first(" not in capsys.readouterr().out  # grouping would hold every row of a task in memory once more
    assert sorted(map(tuple, scanned.collect()), key=str) == sorted(
        [(1, 1, "a", "b"), (1, 2, "b", None), (1, 3, None, None), (2, None, "c", "d"), (2, 5, "d", None), (3, None, "e", None)], key=str
    )
