"""Small helpers shared by the tests."""

import json

from pyspark.sql import types as T

from typelens import schemas


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return sorted((tuple(norm(list(r))) for r in df.collect()), key=sort_key)


def log_line(name=None, time=None, **extra):
    """One recorder line; name and time are left out when None."""
    rec = {"event_type": "down", "scan_code": 1}
    if name is not None:
        rec["name"] = name
    if time is not None:
        rec["time"] = time
    rec.update(extra)
    return json.dumps(rec)


def keypress_log(spark, sessions):
    """A keypress log table from {session: [line, ...]}; line_no from 0."""
    rows = [(s, i, line) for s, lines in sessions.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.KEYPRESS_LOG)


def typed_log(spark, sessions, start=1767225600.0):
    """A log of {session: [(name, seconds after start), ...]}."""
    return keypress_log(spark, {s: [log_line(n, start + t) for n, t in evs]
                                for s, evs in sessions.items()})


CAPTURE_SCHEMA = schemas.CAPTURE_SESSIONS
LAYOUT_SCHEMA = schemas.LAYOUTS
STRING = T.StringType()
