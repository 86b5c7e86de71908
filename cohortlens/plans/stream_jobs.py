"""Streaming jobs over the transaction feed, run to the end of the
available files (``availableNow``) and returning what their sinks hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import MonitorConfig, as_datetime
from cohortlens.operators import thresholds as TH
from cohortlens.sources.storage import cut_lineage, run_folder
from cohortlens.sources.tables import Tables
from cohortlens.sources.threshold_files import read_thresholds_csv, write_thresholds_csv
from cohortlens.streaming import ingest as I
from cohortlens.streaming import monitor as M
from cohortlens.streaming.feed import read_feed, run_to_end
from cohortlens.streaming.incidents import read_incidents, start_incidents

DEFAULT = MonitorConfig()


def txn_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the feed, each txn_id once, and return the accepted rows."""
    work = work_dir or run_folder(spark, "txn_ingest")
    feed = read_feed(spark, Tables(spark, tables_dir).feed_pattern(), max_files_per_trigger)
    I.ingest_to_end(spark, feed, f"{work}/transactions", f"{work}/checkpoint")
    return I.read_ingested(spark, f"{work}/transactions")


def stream_hourly_totals(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                         work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "stream_totals")
    feed = read_feed(spark, Tables(spark, tables_dir).feed_pattern(), max_files_per_trigger)
    run_to_end(M.start_hourly_totals(spark, feed, f"{work}/updates", f"{work}/checkpoint", cfg.lateness))
    return M.latest_totals(spark, f"{work}/updates")


def stream_alerts(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                  work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Calibrate thresholds in batch, save them, then run the live monitor
    against the saved table."""
    t = Tables(spark, tables_dir)
    work = work_dir or run_folder(spark, "stream_alerts")
    write_thresholds_csv(TH.thresholds(TH.calibration_hourly(t.unit_txns, cfg), cfg), f"{work}/thresholds")
    limits = read_thresholds_csv(spark, f"{work}/thresholds")
    feed = read_feed(spark, t.feed_pattern(), max_files_per_trigger)
    run_to_end(M.start_alerts(spark, feed, limits, f"{work}/alerts", f"{work}/checkpoint",
                              as_datetime(cfg.as_of), cfg.lateness))
    return M.read_alerts(spark, f"{work}/alerts")


def live_incidents(spark: SparkSession, tables_dir: str, cfg: MonitorConfig = DEFAULT,
                   work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the feed's overages as incidents that open, grow and close."""
    t = Tables(spark, tables_dir)
    work = work_dir or run_folder(spark, "live_incidents")
    limits = cut_lineage(spark, TH.thresholds(TH.calibration_hourly(t.unit_txns, cfg), cfg), "limits")
    feed = read_feed(spark, t.feed_pattern(), max_files_per_trigger)
    run_to_end(M.start_hourly_totals(spark, feed, f"{work}/updates", f"{work}/totals_checkpoint", cfg.lateness))
    run_to_end(start_incidents(spark, f"{work}/updates", limits, f"{work}/incidents", f"{work}/checkpoint", as_datetime(cfg.as_of), cfg.lateness))
    return read_incidents(spark, f"{work}/incidents").drop("state")


# --- DuckDB reference SQL --------------------------------------------------

TXN_STREAM_INGEST_SQL = """
SELECT DISTINCT txn_id, ts, metric, value, user_id, order_id, ingested_at FROM unit_txns
WHERE metric IN ('GMV', 'Discount', 'Credits', 'Cashback') AND value IS NOT NULL"""
