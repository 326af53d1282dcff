"""Place-of-service mix on hand-built rows, checked against a brute-force count.

All rows here are made up for the test.  They cover a NULL place, an
unexpected lower-case code, NULL and negative service counts, repeated
lines, a physician listed twice, a physician without lines and lines of a
provider number missing from the physician list.
"""

from __future__ import annotations

import datetime as dt

from cohortlens.operators import profiles
from cohortlens.sources import SCHEMAS

T0 = dt.datetime(2025, 1, 1)

PHYSICIANS = [(1, "Cardiology"), (2, "Oncology"), (2, "Oncology"), (3, None), (4, "Dermatology")]
LINES = [
    (1, "93000", "F", 10.0, 5.0, T0), (1, "93000", "F", 10.0, 5.0, T0),
    (1, "99213", "O", 5.0, 5.0, T0), (1, "99213", None, 2.0, 1.0, T0),
    (2, "99213", "f", 4.0, 4.0, T0), (2, "99213", "O", None, 1.0, T0),
    (3, "93010", "F", -3.0, 1.0, T0), (3, "93010", "O", 3.0, 1.0, T0),
    (9, "93000", "F", 7.0, 1.0, T0),
]


def _expected() -> dict[int, tuple]:
    out = {}
    for npi, specialty in PHYSICIANS:
        mine = [r for r in LINES if r[0] == npi]
        fac = [r for r in mine if r[2] == "F"]
        off = [r for r in mine if r[2] == "O"]
        other = [r for r in mine if r[2] not in ("F", "O")]
        s = lambda rows: float(sum(r[3] or 0.0 for r in rows))
        placed = s(fac) + s(off)
        out[npi] = (specialty, len(fac), len(off), len(other), s(fac), s(off), s(other),
                    s(fac) / placed if placed != 0 else None)
    return out


def test_place_of_service_mix(spark):
    physicians = spark.createDataFrame(PHYSICIANS, SCHEMAS["physicians"])
    lines = spark.createDataFrame(LINES, SCHEMAS["provider_procedures"])
    rows = profiles.place_of_service_mix(physicians, lines).collect()
    got = {r["npi"]: (r["specialty"], r["facility_lines"], r["office_lines"], r["unplaced_lines"],
                      r["facility_services"], r["office_services"], r["unplaced_services"],
                      r["facility_share"]) for r in rows}
    assert len(rows) == 4
    assert got == _expected()
    assert got[1][7] == 20.0 / 25.0
    assert got[3][7] is None
    assert got[4] == ("Dermatology", 0, 0, 0, 0.0, 0.0, 0.0, None)


def test_place_of_service_by_specialty(spark):
    physicians = spark.createDataFrame(PHYSICIANS, SCHEMAS["physicians"])
    lines = spark.createDataFrame(LINES, SCHEMAS["provider_procedures"])
    got = {r["specialty"]: (r["physicians"], r["facility_lines"], r["office_lines"], r["unplaced_lines"],
                            r["facility_services"], r["office_services"], r["unplaced_services"],
                            r["facility_share"])
           for r in profiles.place_of_service_by_specialty(physicians, lines).collect()}
    per_npi = _expected()
    want = {}
    for npi, specialty in set(PHYSICIANS):
        if specialty is None or not any(r[0] == npi for r in LINES):
            continue
        row = per_npi[npi]
        acc = want.get(specialty, (0, 0, 0, 0, 0.0, 0.0, 0.0))
        want[specialty] = (acc[0] + 1, *[a + b for a, b in zip(acc[1:], row[1:7])])
    want = {k: (*v, v[4] / (v[4] + v[5]) if v[4] + v[5] != 0 else None) for k, v in want.items()}
    assert got == want
    assert set(got) == {"Cardiology", "Oncology"}
