"""Ready-made runs over a folder of source tables.

Each function takes a SparkSession and the folder holding the twelve Parquet
tables and returns a lazy DataFrame (jobs that must persist something write
it under :func:`shelfwatch.jobs.output_root` first and return what they wrote).

The runs use the chain's reporting calendar: weeks run Sunday 21:00 to Sunday
21:00; the report week is the last of eight, and the weekly correction runs on
the Monday after each week.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import jobs, snapshots
from shelfwatch.periods import Period, PeriodGrid
from shelfwatch.plans import catalog, correction, ledgers, losses, psb, pv, reports
from shelfwatch.sources.schemas import TABLE_NAMES
from shelfwatch.sources.tables import Tables, load_tables, table_row_counts

# The report week, the run date of its correction and the eight-week history.
REPORT_WEEK = Period(datetime(2024, 4, 21, 21), datetime(2024, 4, 28, 21))
RUN_DATE = date(2024, 4, 29)
HISTORY_WEEKS = PeriodGrid(datetime(2024, 3, 3, 21), timedelta(days=7), 8)
HISTORY_DAYS = PeriodGrid(datetime(2024, 3, 4), timedelta(days=1), 56)
FIRST_RUN_DATE = date(2024, 3, 11)


def _t(spark: SparkSession, source_dir: str) -> Tables:
    jobs.spread_shuffles(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES])
    return load_tables(spark, source_dir)


def _out(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of a job; a stream's does not depend on the files that have arrived."""
    tag = jobs.input_tag(spark, source_dir, content=not job.startswith("streaming"))
    return f"{jobs.output_root(spark)}/{job}/{tag}"


# Sources and catalogue ----------------------------------------------------------------


def load_tables_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_row_counts(_t(spark, source_dir))


def eligible_assortment(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.eligible_assortment(_t(spark, source_dir))


def active_store_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.active_store_count(_t(spark, source_dir))


def store_unit_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.store_unit_threshold(_t(spark, source_dir))


def hub_unit_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.hub_unit_threshold(_t(spark, source_dir))


def shelf_life_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.shelf_life_days(_t(spark, source_dir))


def valid_sale_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.valid_sale_periods(_t(spark, source_dir))


def duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.duplicate_listings(_t(spark, source_dir))


def hub_record_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.hub_record_conflicts(_t(spark, source_dir))


def weekly_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_feed_gaps(_t(spark, source_dir), HISTORY_WEEKS)


# Ledgers -----------------------------------------------------------------------------------


def store_stock_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.store_stock_spans(_t(spark, source_dir), REPORT_WEEK)


def hub_stock_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.hub_stock_spans(_t(spark, source_dir), REPORT_WEEK)


def store_stock_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.store_stock_as_of(_t(spark, source_dir), F.lit(REPORT_WEEK.end.isoformat(sep=" ")).cast("timestamp_ntz"))


def hub_stock_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.hub_stock_as_of(_t(spark, source_dir), F.lit(REPORT_WEEK.end.isoformat(sep=" ")).cast("timestamp_ntz"))


def store_ledger_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.store_ledger_clean_job(_t(spark, source_dir), _out(spark, source_dir, "ledgers"))


def hub_ledger_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.hub_ledger_clean_job(_t(spark, source_dir), _out(spark, source_dir, "ledgers"))


def daily_closing_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.daily_closing_levels(_t(spark, source_dir), HISTORY_DAYS)


def opening_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's last store entry before each of the eight weeks, kept as ledger snapshots."""
    folder = _out(spark, source_dir, "ledger_snapshots")
    return snapshots.opening_levels(_t(spark, source_dir), folder, [p.start for p in HISTORY_WEEKS.periods()])


def sample_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.sample_stock_levels(_t(spark, source_dir))


# PSB ------------------------------------------------------------------------------------------


def store_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.store_stockouts(_t(spark, source_dir), REPORT_WEEK)


def hub_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.hub_stockouts(_t(spark, source_dir), REPORT_WEEK)


def closing_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.closing_stock(_t(spark, source_dir), REPORT_WEEK)


def filled_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.filled_stockouts(_t(spark, source_dir), REPORT_WEEK)


def clipped_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.clipped_stockouts(_t(spark, source_dir), REPORT_WEEK)


def reversed_stockout_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.reversed_stockout_spans(_t(spark, source_dir), REPORT_WEEK)


def joint_stockout_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.joint_stockout_spans(_t(spark, source_dir), REPORT_WEEK)


def joint_stockout_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.joint_stockout_time(_t(spark, source_dir), REPORT_WEEK)


def store_psb_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.store_psb_share(_t(spark, source_dir), REPORT_WEEK)


def store_psb(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.store_psb(_t(spark, source_dir), REPORT_WEEK)


def hub_stockout_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.hub_stockout_time(_t(spark, source_dir), REPORT_WEEK)


def psb_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.psb_report_job(_t(spark, source_dir), REPORT_WEEK, _out(spark, source_dir, "reports"))


def psb_weekly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.psb_series(_t(spark, source_dir), HISTORY_WEEKS, label="week_start")


def psb_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.psb_series(_t(spark, source_dir), HISTORY_DAYS, label="day", as_date=True)


def top_stockout_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_stockout_products(_t(spark, source_dir), REPORT_WEEK)


def store_lost_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_lost_time(_t(spark, source_dir), REPORT_WEEK)


def stockout_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stockout_episodes(_t(spark, source_dir), REPORT_WEEK)


def stockout_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.stockout_attribution(_t(spark, source_dir), REPORT_WEEK)


def psb_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return psb.psb_restatements(_t(spark, source_dir), HISTORY_WEEKS)


def lost_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return losses.lost_sales(_t(spark, source_dir), HISTORY_WEEKS)


def phantom_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return losses.phantom_stock(_t(spark, source_dir), REPORT_WEEK)


def approx_stockout_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_stockout_duration_quantiles(_t(spark, source_dir), REPORT_WEEK)


def approx_psb_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_psb_quantiles(_t(spark, source_dir), REPORT_WEEK)


# PV ---------------------------------------------------------------------------------------------


def clip_sale_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.clip_sale_periods(_t(spark, source_dir), REPORT_WEEK)


def on_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.on_sale_time(_t(spark, source_dir), REPORT_WEEK)


def store_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.store_availability(_t(spark, source_dir), REPORT_WEEK)


def product_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.product_availability(_t(spark, source_dir), REPORT_WEEK)


def store_sample_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.store_sample_share(_t(spark, source_dir), REPORT_WEEK)


def product_ab_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.product_ab_share(_t(spark, source_dir), REPORT_WEEK)


def pv_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.pv_report_job(_t(spark, source_dir), REPORT_WEEK, _out(spark, source_dir, "reports"))


def pv_weekly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.pv_series(_t(spark, source_dir), HISTORY_WEEKS, label="week_start")


def samples_on_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return pv.samples_on_sale(_t(spark, source_dir), REPORT_WEEK)


def sale_period_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sale_period_overlaps(_t(spark, source_dir))


def sale_period_coalescing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sale_period_coalescing(_t(spark, source_dir))


def duplicate_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_samples(_t(spark, source_dir))


def approx_daily_flagged_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_daily_flagged_items(_t(spark, source_dir))


# Correction ------------------------------------------------------------------------------------


def supply_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction.supply_rate(_t(spark, source_dir), REPORT_WEEK)


def weekly_supply_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    df = correction.supply_rate_grid(t, HISTORY_WEEKS)
    return df.select(HISTORY_WEEKS.start_col().alias("week_start"), "product_id", "delivered", "ordered_total", "supply")


def correction_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction.correction_inputs(_t(spark, source_dir), REPORT_WEEK)


def estimated_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction.estimated_availability(_t(spark, source_dir), REPORT_WEEK)


def raw_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction.raw_correction(_t(spark, source_dir), REPORT_WEEK)


def purchase_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction.purchase_correction(_t(spark, source_dir), RUN_DATE)


def purchase_correction_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.purchase_correction_job(_t(spark, source_dir), RUN_DATE, _out(spark, source_dir, "correction"))


def hub_coefficient_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.hub_coefficient_update_job(_t(spark, source_dir), RUN_DATE, _out(spark, source_dir, "correction"))


def correction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return correction.correction_changes(t.hub_products, correction.purchase_correction(t, RUN_DATE))


def correction_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction.correction_effect(_t(spark, source_dir), HISTORY_WEEKS)


def weekly_correction_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.weekly_correction_backfill_job(
        _t(spark, source_dir), FIRST_RUN_DATE, HISTORY_WEEKS.count, _out(spark, source_dir, "backfill")
    )


def availability_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.availability_scorecard(_t(spark, source_dir), REPORT_WEEK, RUN_DATE)


def period_sql(template: str, period: Period = REPORT_WEEK) -> str:
    """Fill a reference-SQL template with a period's bounds, hour floors and length.

    Templates that embed other reports (``{psb_sql}``, ``{pv_sql}``,
    ``{correction_sql}``) get them for the same period; ``{days_start}``,
    ``{days_end}`` and ``{week_starts}`` come from the history calendar.
    """
    from shelfwatch.functions.timecols import floor_to_hour
    from shelfwatch.plans.correction import PURCHASE_CORRECTION_SQL
    from shelfwatch.plans.psb import PSB_REPORT_SQL
    from shelfwatch.plans.pv import PV_REPORT_SQL

    fmt = "%Y-%m-%d %H:%M:%S"
    values = {
        "start": period.start.strftime(fmt),
        "end": period.end.strftime(fmt),
        "start_hour": floor_to_hour(period.start).strftime(fmt),
        "end_hour": floor_to_hour(period.end).strftime(fmt),
        "length_us": period.length_micros,
        "days_start": HISTORY_DAYS.base.strftime(fmt),
        "days_end": HISTORY_DAYS.periods()[-1].end.strftime(fmt),
        "week_starts": ", ".join(f"TIMESTAMP '{p.start.strftime(fmt)}'" for p in HISTORY_WEEKS.periods()),
    }
    values["psb_sql"] = PSB_REPORT_SQL.format(**values)
    values["pv_sql"] = PV_REPORT_SQL.format(**values)
    values["correction_sql"] = PURCHASE_CORRECTION_SQL.format(**values)
    return template.format(**values)


def series_sql(template: str, grid: PeriodGrid, label: str, columns: str, as_date: bool = False) -> str:
    """Reference SQL of a per-period report run alone on every period of ``grid``, stacked."""
    parts = []
    for p in grid.periods():
        start = f"TIMESTAMP '{p.start:%Y-%m-%d %H:%M:%S}'"
        lit = f"CAST({start} AS DATE)" if as_date else start
        parts.append(f"SELECT {lit} AS {label}, {columns} FROM ({period_sql(template, p)})")
    return "\nUNION ALL\n".join(parts)


def followup_sql() -> dict[str, str]:
    """Reference SQL of the reports that build on others over the weekly calendar."""
    weeks = HISTORY_WEEKS

    def as_published(p: Period) -> str:
        """psb_report on ledgers without the entries booked after the period closed."""
        sql = period_sql(psb.PSB_REPORT_SQL, p)
        for ledger in ("store_stock", "hub_stock"):
            close = f"SELECT coalesce(min(entry_id), 9223372036854775807) FROM {ledger} WHERE ts >= TIMESTAMP '{p.end}'"
            sql = sql.replace(f"FROM {ledger} ", f"FROM (SELECT * FROM {ledger} WHERE entry_id < ({close})) ")
        return sql.split("ORDER BY p.product_id")[0]

    restated = [
        f"SELECT TIMESTAMP '{p.start}' AS week_start, * FROM ("
        + psb.PSB_RESTATEMENTS_SQL.format(now=period_sql(psb.PSB_REPORT_SQL, p), first=as_published(p)) + ")"
        for p in weeks.periods()
    ]
    starts = ", ".join(f"TIMESTAMP '{p.start}'" for p in weeks.periods())
    episodes = series_sql(psb.STOCKOUT_EPISODES_SQL, weeks, "week_start", "product_id, store_id, micros")
    return {
        "opening_levels": "\nUNION ALL\n".join(
            f"({snapshots.OPENING_LEVELS_SQL.format(opening=p.start)})" for p in weeks.periods()
        ),
        "psb_restatements": "\nUNION ALL\n".join(restated),
        "lost_sales": losses.LOST_SALES_SQL.format(week_starts=starts, episodes=episodes),
        "phantom_stock": losses.PHANTOM_STOCK_SQL.format(
            episodes=period_sql(psb.STOCKOUT_EPISODES_SQL), start=REPORT_WEEK.start, end=REPORT_WEEK.end
        ),
        "correction_effect": correction.CORRECTION_EFFECT_SQL.format(
            correction=series_sql(correction.PURCHASE_CORRECTION_SQL, weeks, "week_start", "product_id, k"),
            psb=series_sql(psb.PSB_REPORT_SQL, weeks, "week_start", "product_id, psb"),
        ),
    }


# Streaming -------------------------------------------------------------------------------------
# Each run drains the table files present in the folder (available-now trigger)
# through its streaming job, then returns the job's current output table. A
# second run resumes from the checkpoint and only sees files added since.


def _drain(query) -> None:
    query.awaitTermination()


def streaming_store_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.streaming import ledger_streams as ls

    out = _out(spark, source_dir, "streaming_store_levels")
    _drain(ls.store_stock_levels_stream(spark, source_dir, out))
    return ls.read_versioned(spark, f"{out}/levels", ls.STORE_LEVEL_SCHEMA)


def streaming_hub_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.streaming import ledger_streams as ls

    out = _out(spark, source_dir, "streaming_hub_levels")
    _drain(ls.hub_stock_levels_stream(spark, source_dir, _t(spark, source_dir).provider_products, out))
    return ls.read_versioned(spark, f"{out}/levels", ls.HUB_LEVEL_SCHEMA)


def streaming_store_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.streaming import ledger_streams as ls

    out = _out(spark, source_dir, "streaming_ledger_ingest")
    _drain(ls.store_ledger_ingest_stream(spark, source_dir, _t(spark, source_dir).product_items, out))
    return ls.read_appended(spark, f"{out}/clean", ls.CLEAN_SCHEMA)


def streaming_stockout_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.streaming import ledger_streams as ls

    out = _out(spark, source_dir, "streaming_alerts")
    _drain(ls.stockout_alerts_stream(spark, source_dir, _t(spark, source_dir), out))
    return ls.read_versioned(spark, f"{out}/alerts", ls.ALERT_SCHEMA)


def streaming_flagged_slot_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.streaming import ledger_streams as ls

    out = _out(spark, source_dir, "streaming_slot_counts")
    _drain(ls.flagged_slot_counts_stream(spark, source_dir, _t(spark, source_dir).product_items, out))
    return ls.flagged_slot_counts(spark, out)


def streaming_daily_psb(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.streaming import ledger_streams as ls

    out = _out(spark, source_dir, "streaming_daily_psb")
    _drain(ls.daily_psb_stream(spark, source_dir, _t(spark, source_dir), HISTORY_DAYS, out))
    return ls.read_versioned(spark, f"{out}/daily_psb", ls.DAILY_PSB_SCHEMA)


def stockout_risk_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwatch.plans import forecast

    return forecast.stockout_risk_forecast(_t(spark, source_dir), HISTORY_WEEKS)
