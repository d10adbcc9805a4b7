"""Streaming jobs over capture files that arrive one by one, with restarts."""

import os
import random

from pyspark.sql import functions as F

from typelens.operators import events as ev
from typelens.operators import frequency as fq
from typelens.operators.sessions import hourly_keypress_activity
from typelens.streaming import keypress_streams as ks
from helpers import keypress_log, log_line, rows_of

T0 = 1767225600.0


def _arrivals(spark, folder, n_files=4):
    """A log of three sessions, cut into ``n_files`` files whose lines are
    shuffled across files, so a session's neighbours arrive in different
    files; the last file repeats lines of the first (collected twice)."""
    random.seed(11)
    sessions = {}
    for s in ("s1", "s2", "kiosk"):
        t = T0
        lines = []
        for i in range(120):
            t += random.choice([0.05, 0.2, 0.4, 0.99, 1.0, 3.0, 86400.0 if i == 60 else 0.3])
            lines.append(log_line(random.choice(["a", "b", "shift", "T", "space", None]), t))
        lines.insert(30, "{cut off")
        sessions[s] = lines
    log = keypress_log(spark, sessions)
    rows = log.collect()
    random.shuffle(rows)
    chunks = [rows[i::n_files] for i in range(n_files)]
    chunks[-1] = chunks[-1] + chunks[0][:10]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, log.schema).coalesce(1).write.parquet(f"{folder}/part{i}.parquet")
    return spark.createDataFrame([r for c in chunks for r in c], log.schema)


def _stage(folder, i):
    """Move arrival file i into the watched folder."""
    src = f"{folder}/staged/part{i}.parquet"
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(f"{src}/{name}", f"{folder}/in/part{i}-{name}")


def _run_in_two_stops(spark, scratch, job, n_files=4):
    staged = f"{scratch}/staged"
    whole = _arrivals(spark, staged, n_files)
    os.makedirs(f"{scratch}/in")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(2):
        _stage(scratch, i)
    job(ks.read_log_stream(spark, f"{scratch}/in", max_files_per_trigger=1), out, ckpt)
    # Stopped; more files arrive, and the job restarts from its checkpoint.
    for i in range(2, n_files):
        _stage(scratch, i)
    job(ks.read_log_stream(spark, f"{scratch}/in", max_files_per_trigger=1), out, ckpt)
    # A restart with nothing new changes nothing.
    job(ks.read_log_stream(spark, f"{scratch}/in", max_files_per_trigger=1), out, ckpt)
    return whole, out


def test_ingest_restart_adds_no_duplicates(spark, scratch):
    whole, out = _run_in_two_stops(spark, scratch, ks.ingest_keypress_stream)
    from typelens.sources.keypress_log import read_keypress_log
    assert rows_of(spark.read.parquet(out)) == rows_of(read_keypress_log(whole))


def test_quarantine_holds_only_corrupt_lines(spark, scratch):
    whole, out = _run_in_two_stops(spark, scratch, ks.quarantine_corrupt_stream)
    got = rows_of(spark.read.parquet(out))
    assert len(got) == 3 and all(r[2] == "{cut off" for r in got)


def test_running_key_counts_equal_batch_counts(spark, scratch):
    whole, out = _run_in_two_stops(spark, scratch, ks.stream_key_counts)
    assert rows_of(ks.read_latest(spark, out)) == rows_of(fq.key_counts(ev.keypress_events(whole)))


def test_hourly_activity_counts_late_rows(spark, scratch):
    whole, out = _run_in_two_stops(spark, scratch, ks.stream_hourly_activity)
    assert rows_of(ks.read_latest(spark, out)) == \
        rows_of(hourly_keypress_activity(ev.keypress_events(whole)))


def test_cleaned_pairs_across_batches_equal_batch_counts(spark, scratch):
    whole, out = _run_in_two_stops(spark, scratch, ks.stream_cleaned_bigram_counts)
    got = rows_of(ks.read_cleaned_bigram_counts(spark, out))
    want = rows_of(fq.cleaned_bigram_counts(ev.keypress_events(whole)))
    assert got == want and sum(r[4] for r in got) > 100
