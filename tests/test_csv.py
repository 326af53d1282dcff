"""Extract CSV loading: typed rows, preserved text, quarantined bad lines."""

from __future__ import annotations

import datetime as dt
import os

from cohortlens.sources.csv import load_extract

# Made-up extract lines for the test, including deliberately broken ones.
PHYSICIANS_CSV = (
    'NPI,specialty\n'
    '1000000004,"Cardiology"\n'
    '1000000004,"Cardiology"\n'
    '1000000012,""\n'
    '1000000020,\n'
    '1000000038," Cardiology "\n'
    '1000000046,"Say ""hi"", ok"\n'
    'x1000000053,"bad number"\n'
    '1000000061,"too","many"\n'
)

CODES_CSV = (
    'HCPCS_CODE,HCPCS_DESCRIPTION\n'
    '"00412","Heart scan, with contrast"\n'
    '"A1234","  padded\ttext  "\n'
    '"00412","a later repeat"\n'
    '"99213",\n'
)

PROCEDURES_CSV = (
    'NPI,HCPCS_CODE,PLACE_OF_SERVICE,LINE_SRVC_CNT,BENE_UNIQUE_CNT,RECEIVED_AT\n'
    '1000000004,"00412","O",12.5,,"2025-03-01 10:11:12.123456"\n'
    '1000000004,"00412","O",-3.0,2.0,"2025-03-01 10:11:12.000001"\n'
    '1000000012,"412",,11.0,11.0,"2025-12-31 23:59:59.999999"\n'
    '1000000012,"412","F",11.0,11.0,"not a time"\n'
)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_physicians_keep_text_and_quarantine_bad_lines(spark, scratch):
    src = _write(scratch, "phys", PHYSICIANS_CSV)
    out = os.path.join(scratch, "out")
    rows = sorted((r.npi, r.specialty) for r in load_extract(spark, src, "physicians", out).collect())
    assert rows == [(1000000004, "Cardiology"), (1000000004, "Cardiology"), (1000000012, ""),
                    (1000000020, None), (1000000038, " Cardiology "), (1000000046, 'Say "hi", ok')]
    bad = spark.read.parquet(os.path.join(out, "physicians_quarantine")).collect()
    assert sorted(r.raw_line for r in bad) == ['1000000061,"too","many"', 'x1000000053,"bad number"']


def test_codes_stay_text_and_first_line_wins(spark, scratch):
    src = _write(scratch, "codes", CODES_CSV)
    out = os.path.join(scratch, "out")
    rows = {r.hcpcs_code: r.description for r in load_extract(spark, src, "procedure_codes", out).collect()}
    assert rows == {"00412": "Heart scan, with contrast", "A1234": "  padded\ttext  ", "99213": None}
    bad = spark.read.parquet(os.path.join(out, "procedure_codes_quarantine")).collect()
    assert len(bad) == 1 and "a later repeat" in bad[0].raw_line


def test_procedures_keep_microseconds_and_counts(spark, scratch):
    src = _write(scratch, "procs", PROCEDURES_CSV)
    out = os.path.join(scratch, "out")
    rows = sorted(load_extract(spark, src, "provider_procedures", out).collect(), key=lambda r: r.received_at)
    assert len(rows) == 3
    got = [(r.hcpcs_code, r.place_of_service, r.line_srvc_cnt, r.bene_unique_cnt,
            r.received_at.replace(tzinfo=None)) for r in rows]
    assert got[0] == ("00412", "O", -3.0, 2.0, dt.datetime(2025, 3, 1, 10, 11, 12, 1))
    assert got[1] == ("00412", "O", 12.5, None, dt.datetime(2025, 3, 1, 10, 11, 12, 123456))
    assert got[2] == ("412", None, 11.0, 11.0, dt.datetime(2025, 12, 31, 23, 59, 59, 999999))
