"""Small hand-written by-city files. All names, places and values are made up for the tests."""

from __future__ import annotations

from isotherm.schema import HEADER

# A golden file: a non-ASCII key, a gap, a sub-zero group with a gap, a group
# with no readings, one city name in two countries and a quoted comma.
GOLDEN = [
    HEADER,
    "1900-01-01,1.5,0.5,Århus,Denmark,57.05N,10.33E",
    "1900-02-01,,,Århus,Denmark,57.05N,10.33E",
    "1900-07-01,17.25,0.25,Århus,Denmark,57.05N,10.33E",
    "1900-01-01,-30.5,1.5,Frostby,Norland,69.92N,88.83E",
    "1900-02-01,,,Frostby,Norland,69.92N,88.83E",
    "1900-03-01,-12.25,1.0,Frostby,Norland,69.92N,88.83E",
    "1900-01-01,,,Blankton,Norland,66.00N,20.00E",
    "1900-07-01,18.0,0.5,London,United Kingdom,52.24N,0.00W",
    "1900-07-01,21.5,0.5,London,Canada,42.59N,80.73W",
    '1900-07-01,26.75,0.5,"Port, East",Sudland,5.63S,3.23W',
]

# Expected per-key maxima of the golden file under each policy; a missing key is an absent group.
STRICT_MAX = {
    ("Århus", "Denmark"): 17.25,
    ("Frostby", "Norland"): -12.25,
    ("Blankton", "Norland"): None,
    ("London", "United Kingdom"): 18.0,
    ("London", "Canada"): 21.5,
    ("Port, East", "Sudland"): 26.75,
}
LENIENT_MAX = {**STRICT_MAX, ("City", "Country"): None}
ZERO_FILL_MAX = {
    ("Århus", "Denmark"): 17.25,
    ("Frostby", "Norland"): 0.0,
    ("Blankton", "Norland"): 0.0,
    ("London", "United Kingdom"): 18.0,
    ("London", "Canada"): 21.5,
    ('"Port', ' East"'): 26.75,
    ("City", "Country"): 0.0,
}
DROP_MISSING_MAX = {k: v for k, v in STRICT_MAX.items() if v is not None}
STRICT_AVG = {
    ("Århus", "Denmark"): 9.375,
    ("Frostby", "Norland"): -21.375,
    ("Blankton", "Norland"): None,
    ("London", "United Kingdom"): 18.0,
    ("London", "Canada"): 21.5,
    ("Port, East", "Sudland"): 26.75,
}
ZERO_FILL_AVG = {
    ("Århus", "Denmark"): 6.25,
    ("Frostby", "Norland"): -14.25,
    ("Blankton", "Norland"): 0.0,
    ("London", "United Kingdom"): 18.0,
    ("London", "Canada"): 21.5,
    ('"Port', ' East"'): 26.75,
    ("City", "Country"): 0.0,
}

# One malformed or boundary line per case, each to be placed in its own file
# after the header. Per policy: the maximum of the line's group, or "error".
MALFORMED = {
    "non_numeric": ("d,abc,u,X,Y,1N,1E", {"strict": "error", "permissive": None, "lenient": None, "zero_fill": "error", "drop_missing": "error"}),
    "blank_measure": ("d, ,u,X,Y,1N,1E", {"strict": "error", "permissive": None, "lenient": None, "zero_fill": 0.0, "drop_missing": "error"}),
    "padded_measure": ("d, 1.5 ,u,X,Y,1N,1E", {"strict": 1.5, "permissive": 1.5, "lenient": 1.5, "zero_fill": 1.5, "drop_missing": 1.5}),
    "header_word": ("d,averagetemperature,u,X,Y,1N,1E", {"strict": "error", "permissive": None, "lenient": None, "zero_fill": 0.0, "drop_missing": "error"}),
    "too_few": ("d,1.5,u,X,Y", {"strict": "error", "permissive": 1.5, "lenient": 1.5, "zero_fill": "error", "drop_missing": 1.5}),
    "too_many": ("d,1.5,u,X,Y,1N,1E,z", {"strict": "error", "permissive": 1.5, "lenient": 1.5, "zero_fill": 1.5, "drop_missing": 1.5}),
    "empty_last": ("d,1.5,u,X,Y,,", {"strict": 1.5, "permissive": 1.5, "lenient": 1.5, "zero_fill": "error", "drop_missing": 1.5}),
    "tab_padded": ("d,\t-7.5 ,u,X,Y,1N,1E", {"strict": -7.5, "permissive": -7.5, "lenient": -7.5, "zero_fill": -7.5, "drop_missing": -7.5}),
}
