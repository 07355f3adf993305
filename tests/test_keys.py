"""Keys compare exactly: Unicode forms, letter case and surrounding spaces all count."""

from __future__ import annotations

import os
import unicodedata

from isotherm.plans import jobs
from isotherm.schema import HEADER

from rows_and_files import write_file

COMPOSED = unicodedata.normalize("NFC", "Århus")
DECOMPOSED = unicodedata.normalize("NFD", "Århus")


def test_forms_case_and_spaces_stay_apart(spark, workdir):
    # Made-up lines: one name in two Unicode forms, an upper-case twin and a name with spaces.
    folder = os.path.join(workdir, "in")
    write_file(
        folder,
        "a.csv",
        [
            HEADER,
            f"1900-01-01,1.0,0.5,{COMPOSED},Denmark,1N,1E",
            f"1900-01-01,2.0,0.5,{DECOMPOSED},Denmark,1N,1E",
            "1900-01-01,3.0,0.5,ÅRHUS,Denmark,1N,1E",
            '1900-01-01,4.0,0.5," Spaced ",Denmark,1N,1E',
        ],
    )
    want = {(COMPOSED, "Denmark"): 1.0, (DECOMPOSED, "Denmark"): 2.0, ("ÅRHUS", "Denmark"): 3.0, (" Spaced ", "Denmark"): 4.0}
    for job in (jobs.max_strict, jobs.max_strict_csv, jobs.max_permissive):
        result = job(spark, folder, os.path.join(workdir, job.__name__))
        assert {(r[0], r[1]): r[2] for r in result.collect()} == want
    lenient = jobs.max_lenient(spark, folder, os.path.join(workdir, "lenient"))
    got = {(r["group"]["City"], r["group"]["Country"]): r[1] for r in lenient.collect()}
    assert got == {**want, ("City", "Country"): None}
    zero = {(r[0], r[1]): r[2] for r in jobs.zero_fill_maxima(spark, folder).collect()}
    assert zero[('" Spaced "', "Denmark")] == 4.0 and zero[(DECOMPOSED, "Denmark")] == 2.0
