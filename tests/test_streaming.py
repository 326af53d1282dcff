"""Streaming ingestion and running totals over files arriving in waves,
with a stop and restart between the waves."""

from __future__ import annotations

import datetime as dt
import os

from cohortlens.sources import SCHEMAS
from cohortlens.streaming import (code_usage_monthly, current_state, ingest_distinct_lines,
                                  line_stream, physician_totals, start_state_updates)

JAN = dt.datetime(2025, 1, 31, 23, 0, 0, 1)
FEB = dt.datetime(2025, 2, 1, 1, 0, 0, 2)
MAR = dt.datetime(2025, 3, 15, 8, 30, 0, 3)

# Made-up billed lines: an exact repeat within a wave, a repeat across the
# restart, a re-sent copy with a later arrival time, NULLs, and a line
# arriving out of order in the second wave.
WAVE_1 = [
    (1000000004, "00412", "O", 12.0, 10.0, JAN),
    (1000000004, "00412", "O", 12.0, 10.0, JAN),
    (1000000004, "99213", None, 20.0, None, FEB),
    (1000000012, "99213", "F", 11.0, 11.0, FEB),
]
WAVE_2 = [
    (1000000004, "00412", "O", 12.0, 10.0, JAN),
    (1000000004, "00412", "O", 12.0, 10.0, MAR),
    (1000000012, "G0008", "O", -2.0, 0.0, JAN),
    (1000000020, "99213", "O", 30.0, 25.0, MAR),
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["provider_procedures"]).repartition(2).write.mode("append").parquet(folder)


def _two_waves(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    _land(spark, WAVE_1, landing)
    start(landing).awaitTermination()
    _land(spark, WAVE_2, landing)
    start(landing).awaitTermination()
    start(landing).awaitTermination()  # a restart with nothing new changes nothing


def test_ingest_keeps_each_distinct_line_once(spark, scratch):
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _two_waves(spark, scratch, lambda src: ingest_distinct_lines(
        spark, src, "provider_procedures", target, ckpt, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    expected = sorted(set(WAVE_1 + WAVE_2))
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert len(got) == 6


def test_physician_totals_count_distinct_lines(spark, scratch):
    target, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    _two_waves(spark, scratch, lambda src: start_state_updates(
        physician_totals(line_stream(spark, src, "provider_procedures", 1)), target, ckpt))
    got = {r.npi: (r.lines, r.services, r.patients) for r in current_state(spark, target, ["npi"]).collect()}
    assert got == {1000000004: (3, 44.0, 20.0), 1000000012: (2, 9.0, 11.0), 1000000020: (1, 30.0, 25.0)}


def test_code_usage_counts_every_arrival(spark, scratch):
    target, ckpt = os.path.join(scratch, "usage"), os.path.join(scratch, "ckpt")
    _two_waves(spark, scratch, lambda src: start_state_updates(
        code_usage_monthly(line_stream(spark, src, "provider_procedures", 1)), target, ckpt))
    got = {(r.hcpcs_code, r.month.month): (r.lines, r.physicians, r.services)
           for r in current_state(spark, target, ["hcpcs_code", "month"]).collect()}
    assert got == {("00412", 1): (3, 1, 36.0), ("00412", 3): (1, 1, 12.0), ("99213", 2): (2, 2, 31.0),
                   ("G0008", 1): (1, 1, -2.0), ("99213", 3): (1, 1, 30.0)}


def test_state_stays_off_the_heap_whatever_the_session_prefers(spark, scratch):
    store = "spark.sql.streaming.stateStore.providerClass"
    preferred = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(store)
    spark.conf.set(store, preferred)
    try:
        _land(spark, WAVE_1, f"{scratch}/arrived")
        query = ingest_distinct_lines(spark, f"{scratch}/arrived", "provider_procedures", f"{scratch}/lines", f"{scratch}/progress")
        query.awaitTermination()
        assert spark.conf.get(store) == preferred
    finally:
        spark.conf.set(store, before)
    state, = query.lastProgress["stateOperators"]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
