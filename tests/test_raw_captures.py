"""Capture files taken in as text, on files written by these tests."""

import os

from typelens.streaming.raw_captures import ingest_captures, read_capture_stream
from helpers import log_line, rows_of

SESSIONS = ["file:///C:/logs/a b-05.00.json", r"C:\logs\ñ%41=1.json", "0012", "/home/x/k.json"]


def _put(folder, session, name, content):
    """Write a finished file: first under another ending, then renamed."""
    escaped = "".join(c if c.isalnum() or c in " .-" else f"%{ord(c):02X}" for c in session)
    path = f"{folder}/session={escaped}"
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}.part", "wb") as file:
        file.write(content)
    os.rename(f"{path}/{name}.part", f"{path}/{name}")


def _table(spark, out):
    return rows_of(spark.read.parquet(out).select("session", "time", "name", "corrupt_record"))


def test_line_ends_blank_lines_and_session_names(spark, scratch):
    a, b = log_line("a", 1.5), log_line("ñ", 2.5)
    for session in SESSIONS:
        _put(f"{scratch}/in", session, "x1.json", f"{a}\n{b}\r\n\r\n{a}\r{a}\n\n{{cut off".encode())
    with open(f"{scratch}/in/session=0012/growing.part", "w") as file:
        file.write(a)
    ingest_captures(read_capture_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
    want = [("a", 1.5, None)] * 3 + [("ñ", 2.5, None)] + [(None, None, "")] * 2 + [(None, None, "{cut off")]
    got = _table(spark, f"{scratch}/out")
    for session in SESSIONS:
        assert sorted([(n, t, c) for s, t, n, c in got if s == session], key=str) == sorted(want, key=str)
    assert len(got) == len(want) * len(SESSIONS)


def test_a_restart_loses_and_repeats_nothing(spark, scratch):
    for k in range(6):
        _put(f"{scratch}/in", SESSIONS[k % 2], f"{k}.json", "".join(log_line("a", k + j) + "\n" for j in range(3)).encode())

    def captures():
        return read_capture_stream(spark, f"{scratch}/in", max_files_per_trigger=1)

    query = ingest_captures(captures(), f"{scratch}/out", f"{scratch}/ckpt", available_now=False)
    while not query.lastProgress or query.lastProgress["batchId"] < 1:
        query.awaitTermination(0.1)
    query.stop()
    _put(f"{scratch}/in", SESSIONS[2], "late.json", f"{log_line('b', 9)}\n".encode())
    for _ in range(2):
        ingest_captures(captures(), f"{scratch}/out", f"{scratch}/ckpt")
    want = [(SESSIONS[k % 2], k + j, "a", None) for k in range(6) for j in range(3)] + [(SESSIONS[2], 9, "b", None)]
    assert _table(spark, f"{scratch}/out") == sorted(want, key=lambda r: (str(r[0]), r[1]))
