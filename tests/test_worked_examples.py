"""Hand-derived examples of PSB, PV and the correction factor on tiny inputs.

Unless stated: the period is hours [0, 10) of one day; stores 1 and 2 are
active (N = 2); one eligible product is listed in store 1 only; thresholds are 1.
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import at, base_rows, ledger, tables
from shelfwatch.periods import Period
from shelfwatch.plans import correction, ledgers, psb, pv

PERIOD = Period(at(0), at(10))


def psb_of(spark, store=(), hub=(), hub_offer_of=None, **overrides):
    rows = base_rows(**overrides)
    rows["store_stock"] = ledger(store, item_id=11)
    hub_rows = ledger(hub, first_id=100, provider_product_id=21)
    for i, offer in (hub_offer_of or {}).items():
        hub_rows[i]["provider_product_id"] = offer
    rows["hub_stock"] = hub_rows
    out = psb.psb_report(tables(spark, **rows), PERIOD).collect()
    assert len(out) == 1
    return out[0]["psb"]


@pytest.mark.parametrize(
    "store, hub, expected",
    [
        ([(-1, 5), (2, 0), (6, 5)], [(-1, 5), (4, 0), (8, 5)], 90.0),  # partial overlap
        ([(-1, 5), (2, 0), (6, 5)], [(-1, 5)], 100.0),  # the hub covers the store
        ([(-5, 0)], [(-3, 0)], 50.0),  # opening level carried in
        ([(-1, 5), (2, 0), (4, 5)], [(-1, 5), (4, 0), (8, 5)], 100.0),  # touching spans do not overlap
        ([], [(-1, 5)], 50.0),  # no store ledger: both sides out all period
        ([], [(-1, 5), (4, 0), (5, 5)], 95.0),  # no store ledger, short hub stock-out
        ([(-1, 5), (2, 0), (6, 5)], [], 80.0),  # no hub ledger
        ([], [(-3, 0), (0, 5)], 100.0),  # a hub stock-out ending at the start suppresses the fill
        ([(-1, None)], [(-1, 0)], 50.0),  # a NULL level makes no span but counts as 0 in the fill
        ([(3, 0)], [(-1, 0)], 65.0),  # time before the first entry counts as in stock
    ],
)
def test_psb_cases(spark, store, hub, expected):
    assert psb_of(spark, store, hub) == pytest.approx(expected)


def test_psb_gram_thresholds(spark):
    items = [
        dict(item_id=11, product_id=1, store_id=1, provider_id=100, is_active=True, is_sellout=False,
             dimension_type=1, unit_id=2, weight=500.0)
    ]
    hub = [dict(hub_record_id=31, product_id=1, dimension_type=1, unit_id=2, weight=500.0, is_actual=True)]
    value = psb_of(spark, [(-1, 0.5), (3, 0.4), (7, 2)], [(-1, 0.4)], store_items=items, hub_records=hub)
    assert value == pytest.approx(80.0)


def test_psb_second_item_does_not_multiply_loss(spark):
    items = [
        dict(item_id=11, product_id=1, store_id=1, provider_id=100, is_active=True, is_sellout=False),
        dict(item_id=12, product_id=1, store_id=1, provider_id=100, is_active=True, is_sellout=False),
    ]
    value = psb_of(spark, [(-1, 5), (2, 0), (6, 5)], [(-1, 5), (4, 0), (8, 5)], store_items=items)
    assert value == pytest.approx(90.0)


def test_psb_hub_offers_interleave(spark):
    # The hour-4 entry belongs to the product's other (inactive) offer; it still counts.
    value = psb_of(spark, [(-1, 0)], [(-1, 5), (4, 0), (6, 5)], hub_offer_of={1: 22})
    assert value == pytest.approx(90.0)


def test_as_of_takes_highest_id_not_latest_time(spark):
    rows = base_rows()
    rows["store_stock"] = ledger([(12, 7), (3, 0)], item_id=11)
    t = tables(spark, **rows)
    (row,) = ledgers.store_stock_as_of(t, F.lit("2024-01-10 10:00:00").cast("timestamp_ntz")).collect()
    assert (row["last_ts"], row["last_qty"]) == (at(3), 0.0)


def test_reversed_span_fails_naming_the_product(spark):
    rows = base_rows()
    rows["store_stock"] = ledger([(6, 0), (2, 5)], item_id=11)
    rows["hub_stock"] = ledger([(-1, 0)], first_id=100, provider_product_id=21)
    t = tables(spark, **rows)
    with pytest.raises(PySparkException, match="product 1"):
        psb.psb_report(t, PERIOD).collect()
    (bad,) = psb.reversed_stockout_spans(t, PERIOD).collect()
    assert (bad["side"], bad["start_ts"], bad["end_ts"]) == ("store", at(6), at(2))


def test_period_must_be_ordered():
    with pytest.raises(ValueError):
        Period(at(10), at(0))
    with pytest.raises(ValueError):
        Period(at(1), at(1))


# PV ------------------------------------------------------------------------------------------


def pv_of(spark, periods, samples=(), period=PERIOD, items=None, providers=None, extra_stores=()):
    rows = base_rows(store_items=items, extra_stores=extra_stores)
    if providers is not None:
        rows["providers"] = providers
    rows["sale_periods"] = [
        dict(period_id=40 + i, item_id=11, start_ts=at(s), end_ts=None if e is None else at(e))
        for i, (s, e) in enumerate(periods)
    ]
    rows["status_samples"] = [dict(item_id=item, ts=at(h), ab=ab, instant=False) for item, h, ab in samples]
    (row,) = pv.pv_report(tables(spark, **rows), period).collect()
    return row["pv_ab"], row["pv"]


def test_pv_without_samples(spark):
    assert pv_of(spark, [(2, 7)]) == (25.0, None)


def test_pv_subtracts_flagged_time(spark):
    assert pv_of(spark, [(2, 7)], [(11, 1 + i / 4, True) for i in range(4)]) == (25.0, 20.0)


def test_pv_clips_both_ends(spark):
    assert pv_of(spark, [(-3, None)], [(11, 1, False)]) == (50.0, 50.0)


def test_pv_drops_period_ending_at_to(spark):
    assert pv_of(spark, [(-3, 10)]) == (0.0, None)


def test_pv_adds_overlapping_periods(spark):
    assert pv_of(spark, [(0, 6), (4, 10)]) == (60.0, None)


def test_pv_floors_at_zero(spark):
    assert pv_of(spark, [(2, 3)], [(11, 1 + i / 4, True) for i in range(8)]) == (5.0, 0.0)


def test_pv_off_hour_from_drops_straddling_period(spark):
    assert pv_of(spark, [(-3, 5)], period=Period(at(0.5), at(10.5))) == (0.0, None)


def test_pv_off_hour_to_gives_negative_length(spark):
    assert pv_of(spark, [(10.25, None)], period=Period(at(0), at(10.5))) == (-1.19, None)


def test_pv_counts_samples_of_inactive_stores(spark):
    items = [
        dict(item_id=11, product_id=1, store_id=1, provider_id=100, is_active=True, is_sellout=False),
        dict(item_id=13, product_id=1, store_id=3, provider_id=100, is_active=True, is_sellout=False),
    ]
    inactive = [dict(store_id=3, name="S3", is_active=False)]
    got = pv_of(spark, [(2, 7)], [(13, 1 + i / 4, True) for i in range(4)], items=items, extra_stores=inactive)
    assert got == (25.0, 20.0)


def test_pv_requires_active_provider(spark):
    assert pv_of(spark, [(2, 7)], providers=[dict(provider_id=100, name="P", is_active=False)]) == (0.0, None)


def test_pv_rounds_ties_up(spark):
    week = Period(at(0), at(168))
    assert pv_of(spark, [(-1, None)], [(11, 5, True)], period=week) == (50.0, 49.93)


def test_pv_product_filter(spark):
    rows = base_rows()
    rows["products"].append(dict(product_id=2, name="Product two", deleted=None))
    rows["product_items"].append(dict(item_id=21, product_id=2, store_id=2, provider_id=100, is_active=True))
    rows["provider_products"].append(dict(provider_product_id=23, product_id=2, provider_id=100, is_active=True))
    rows["sale_periods"] = [dict(period_id=1, item_id=11, start_ts=at(2), end_ts=at(7))]
    t = tables(spark, **rows)
    everything = {r["product_id"]: r for r in pv.pv_report(t, PERIOD).collect()}
    only = pv.pv_report(t, PERIOD, product_ids=[1]).collect()
    assert set(everything) == {1, 2}
    assert [r.asDict() for r in only] == [everything[1].asDict()]


# Correction ------------------------------------------------------------------------------


def k_of(spark, rows):
    df = spark.createDataFrame(rows, "supply double, psb double, pwo double, rpr double, days double")
    steps = correction.with_capped_correction(correction.with_raw_correction(correction.with_estimate(df)))
    return [r["k"] for r in steps.collect()]


def test_correction_examples(spark):
    assert k_of(spark, [(90.0, 60.0, 5.0, 0.0, 100.0)]) == [pytest.approx(1.5)]
    caps = k_of(spark, [(100.0, 25.0, 5.0, 0.0, d) for d in (3.0, 90 / 24, 19.0, 38.0)] + [(100.0, 25.0, 5.0, 0.0, None)])
    assert caps == [2.0, 2.5, 3.0, 3.5, 3.5]
    gates = k_of(spark, [(90.0, 60.0, p, r, 100.0) for p, r in ((12.0, 200.0), (12.0, 199.0), (16.0, 500.0), (None, 500.0))])
    assert gates == [pytest.approx(1.5), 1.0, 1.0, 1.0]
    assert k_of(spark, [(0.0, 60.0, 5.0, 0.0, 100.0), (90.0, 0.0, 5.0, 0.0, 100.0)]) == [1.0, 1.0]
    assert k_of(spark, [(50.0, 100.0, 5.0, 0.0, 100.0)]) == [0.5]
    assert k_of(spark, [(90.0, None, 5.0, 0.0, 100.0)]) == [None]


def test_supply_rate_lines(spark):
    week = Period(at(0), at(168))
    lines = [
        dict(line_id=1, product_id=1, delivered_at=at(1), fact=8.0, purchase_nominal=2.0, package_count=5.0, count_original=99.0),
        dict(line_id=2, product_id=1, delivered_at=at(2), fact=4.0, purchase_nominal=None, package_count=3.0, count_original=6.0),
        dict(line_id=3, product_id=2, delivered_at=at(2), fact=4.0, purchase_nominal=0.0, package_count=3.0, count_original=6.0),
    ]
    t = tables(spark, supply_lines=lines)
    got = {r["product_id"]: r["supply"] for r in correction.supply_rate(t, week).collect()}
    assert got == {1: pytest.approx(75.0), 2: None}


def test_statements_and_bulk_update(spark):
    corrections = spark.createDataFrame(
        [(1, 3.0, 2.0), (1, 38.0, 3.5), (2, 100.0, None), (3, 100.0, 1.2345675)],
        "product_id bigint, shelf_life_days double, k double",
    )
    requests = {(r["product_id"], r["k"]): r["request"] for r in correction.correction_statements(corrections).collect()}
    assert requests[(1, 2.0)] == "update hub_products set correction_coef = 2.000000 where product_id = 1;"
    assert requests[(2, None)] is None
    assert requests[(3, 1.2345675)].endswith("= 1.234568 where product_id = 3;")
    hub = tables(
        spark,
        hub_products=[
            dict(hub_record_id=1, product_id=1, is_actual=True, correction_coef=1.0),
            dict(hub_record_id=2, product_id=1, is_actual=False, correction_coef=None),
            dict(hub_record_id=3, product_id=2, is_actual=True, correction_coef=None),
        ],
    ).hub_products
    once = correction.apply_corrections(hub, corrections)
    twice = correction.apply_corrections(once, corrections)
    coef = {r["hub_record_id"]: r["correction_coef"] for r in once.collect()}
    assert coef == {1: 2.0, 2: 2.0, 3: None}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    changes = {r["hub_record_id"]: (r["old_coef"], r["new_coef"]) for r in correction.correction_changes(hub, corrections).collect()}
    assert changes == {1: (1.0, 2.0), 2: (None, 2.0)}
