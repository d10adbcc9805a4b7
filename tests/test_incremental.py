"""Merging key counts of session batches into a standing table."""

from typelens.operators import events as ev
from typelens.operators import frequency as fq
from typelens.plans.incremental import current_key_counts, merge_key_counts
from helpers import rows_of, typed_log


def test_merge_in_any_order_and_twice_equals_whole_counts(spark, scratch):
    sessions = {f"s{i}": [("a", 0.1 * j) if j % 3 else ("Shift", 0.1 * j) for j in range(i + 3)]
                for i in range(6)}
    log = typed_log(spark, sessions)
    batches = [log.where(log.session_file.isin(names)) for names in
               (["s0", "s1"], ["s2"], ["s3", "s4", "s5"])]
    state = f"{scratch}/state"
    versions = [merge_key_counts(b, state) for b in (batches[2], batches[0], batches[2], batches[1],
                                                     batches[0])]
    assert versions == [0, 1, 1, 2, 2]
    assert rows_of(current_key_counts(spark, state)) == rows_of(fq.key_counts(ev.keypress_events(log)))
