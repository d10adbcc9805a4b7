"""Repair the turns of conversations with the cheapest edits, and say which they were.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, beginning with the user and ending with the assistant; or it is empty. Turns are kept, given another role,
deleted or inserted. What the rest of a conversation costs depends on its next turns
only through one of four states, so a turn is a small matrix of costs between states.
Equal turns in a row share their matrix, and its powers take a whole run at once.

The turns are sorted over all tasks, so a conversation of any length is dealt out in
pieces. Their matrices tell each piece what follows it, and then what comes before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.llm.counts import broadcast_if_small
from typelens.session import ensure_checkpoint_dir

# Turns, and characters of text, after which a conversation goes on in another piece.
PIECE_TURNS, PIECE_CHARS = 4096, 4 << 20

# Repeated turns up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_REPEATS = 1_000_000

DELETE, REROLE, INSERT, CUT_SHORT = 3, 2, 2, 1

WHITE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system, after the user, after the assistant. From each, the state after the turn due next.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = ("su", "ua", "au")

_FAR = 1 << 40

_PIECE = ("conv_id long, piece long, whole boolean, symbols binary, roles array<string>, texts array<string>, "
          "n_blank long, n_duplicate long, n_truncated long, n_illegal long, first_role string, last_role string, "
          "first_turn long, last_turn long, n_turns long")
_REPAIRED = ("conv_id long, piece long, whole boolean, audit string, cost long, roles array<string>, texts array<string>, "
             "n_blank long, n_duplicate long, n_truncated long, n_illegal long, first_role string, last_role string, "
             "first_turn long, last_turn long, n_turns long")
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
_COUNTS = ("n_blank", "n_duplicate", "n_truncated", "n_illegal")


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs of a step with costs ``a`` followed by one with costs ``b``."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def _inserted() -> np.ndarray:
    costs = np.full((4, 4), _FAR)
    for state in range(4):
        to = state
        for n in range(4):
            costs[state, to] = min(costs[state, to], n * INSERT)
            to = DUE[to]
    return costs


_INSERTED = _inserted()

# What is still to pay at the end of a conversation, by state.
END = _then(_INSERTED, np.array([[0], [_FAR], [_FAR], [0]]))


def symbol(role: str, truncated: bool, lost: bool) -> int:
    """What counts of a turn: 0 if it must go, else its role and whether it is cut short."""
    return 0 if lost else 1 + 2 * ("sua".find(role[:1] or "?") % 4) + truncated


def _kept(state: int, turn: int) -> int | None:
    """State after keeping ``turn``, if that is sound."""
    to = (turn - 1) // 2 + 1
    if turn and (to == DUE[state] or (to, state) == (SYSTEM, START)):
        return to
    return None


@cache
def run_costs(turn: int, k: int) -> np.ndarray:
    """Least costs between states over 2^k turns of the symbol ``turn``, with insertions before each."""
    if k:
        return _then(run_costs(turn, k - 1), run_costs(turn, k - 1))
    step = np.full((4, 4), _FAR)
    for state in range(4):
        step[state, state] = DELETE
        if turn:
            cut = (turn - 1) % 2 * CUT_SHORT
            step[state, DUE[state]] = min(step[state, DUE[state]], REROLE + cut)
            to = _kept(state, turn)
            if to is not None:
                step[state, to] = min(step[state, to], cut)
    return _then(_INSERTED, step)


def before_run(turn: int, n: int, after: np.ndarray) -> np.ndarray:
    """Costs before ``n`` turns of one symbol, from those ``after`` them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = _then(run_costs(turn, k), after)
    return after


def _runs(symbols: bytes) -> list[tuple[int, int]]:
    return [(turn, len(list(own))) for turn, own in groupby(symbols)]


def before_all(symbols: bytes, after: np.ndarray) -> np.ndarray:
    for turn, n in reversed(_runs(symbols)):
        after = before_run(turn, n, after)
    return after


@lru_cache(maxsize=4096)
def edits(symbols: bytes, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Cheapest edits of turns from ``state`` on, one letter each, and the state they lead to.

    D deletes a turn, I inserts the one due, K keeps a turn and R gives it the role due.
    Of equally cheap lists of edits, the first in ASCII order. ``after`` is what
    the turns that follow cost, by state.
    """
    runs, ends = _runs(symbols), [np.array(after)[:, None]]
    for turn, n in reversed(runs[1:]):
        ends.append(before_run(turn, n, ends[-1]))
    audit = []
    for (turn, n), end in zip(runs, reversed(ends)):
        # Column j: costs with j turns of the run left. Each power doubles the known columns.
        costs, k = end, 0
        while costs.shape[1] <= n:
            costs = np.hstack([costs, _then(run_costs(turn, k), costs)])
            k += 1
        left = costs.T.tolist()
        for j in range(n, 0, -1):
            now, then = left[j], left[j - 1]
            while now[state] != DELETE + then[state] and now[state] == INSERT + now[DUE[state]]:
                audit.append("I")
                state = DUE[state]
            if now[state] == DELETE + then[state]:
                audit.append("D")
                continue
            to = _kept(state, turn)
            keeps = to is not None and now[state] == (turn - 1) % 2 * CUT_SHORT + then[to]
            audit.append("K" if keeps else "R")
            state = to if keeps else DUE[state]
    return "".join(audit), state


def _repaired(row: dict, state: int, after: tuple[int, ...], last: bool) -> dict:
    """The piece ``row`` with its turns as they are after the edits; the last piece is brought to a sound end."""
    symbols = row.pop("symbols")
    audit, end = edits(symbols, state, after)
    while last and end not in (START, ASSISTANT):
        audit, end = audit + "I", DUE[end]
    roles, texts, cost, i = [], [], 0, 0
    for edit in audit:
        if edit == "I":
            role, text = NAMES[DUE[state]], ""
            cost += INSERT
        else:
            role, text, turn = row["roles"][i], row["texts"][i], symbols[i]
            i += 1
            if edit == "D":
                cost += DELETE
                continue
            cost += (turn - 1) % 2 * CUT_SHORT
            if edit == "R":
                role = NAMES[DUE[state]]
                cost += REROLE
        state = SYSTEM if edit == "K" and role[:1] == "s" else DUE[state]
        roles.append(role)
        texts.append(text)
    return row | {"audit": audit, "cost": cost, "roles": roles, "texts": texts}


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(), "int": pa.int32(),
             "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _in_batches(rows: Iterator[dict], ddl: str, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some thousand rows, fewer if their texts are long."""
    schema, held, size = _arrow_schema(ddl), [], 0
    for row in rows:
        held.append(row)
        size += 500 + sum(map(len, row.get("texts") or ()))
        if size > chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _pieces(rows: Iterator[dict], most: int) -> Iterator[dict]:
    """Pieces of conversations, of at most ``most`` turns, from their turns in order.

    ``whole`` says that a piece is all of its conversation. The first and the
    last conversation of a task may go on in its neighbours, so theirs never are.
    """
    number, piece, before, size = TaskContext.get().partitionId() << 33, None, {}, 0
    for row in rows:
        role, text, same = row["role"], row["text"], piece is not None and row["conv_id"] == before["conv_id"]
        if not same or size > PIECE_CHARS or len(piece["roles"]) == most:
            if piece:
                piece["whole"] &= not same
                yield piece
            number, size = number + 1, 0
            piece = dict.fromkeys(_COUNTS, 0) | {
                "conv_id": row["conv_id"], "piece": number, "whole": piece is not None and not same, "symbols": bytearray(),
                "roles": [], "texts": [], "first_role": role[:1], "first_turn": None, "last_turn": None, "n_turns": 0}
        duplicate = not row["blank"] and (row["again"] or same and all(
            row[c] == before[c] for c in ("turn", "role", "text")))
        truncated = row["truncated"] and not row["blank"] and not duplicate
        piece["n_blank"] += row["blank"]
        piece["n_duplicate"] += duplicate
        piece["n_truncated"] += truncated
        piece["n_illegal"] += bool(piece["roles"]) and before["role"][:1] + role[:1] not in SOUND_PAIRS
        if row["turn"] is not None and row["turn"] != piece["last_turn"]:
            piece["n_turns"] += 1
            piece["last_turn"] = row["turn"]
            if piece["first_turn"] is None:
                piece["first_turn"] = row["turn"]
        piece["symbols"].append(symbol(role, truncated, row["blank"] or duplicate))
        piece["roles"].append(role)
        piece["texts"].append(text)
        piece["last_role"] = role[:1]
        size += len(text)
        before = row
    if piece:
        yield piece | {"whole": False}


def _costs(batches):
    for row in _rows(batches):
        costs = before_all(row["symbols"], np.where(np.eye(4, dtype=bool), 0, _FAR))
        yield pa.RecordBatch.from_pylist([{"conv_id": row["conv_id"], "piece": row["piece"], "costs": costs.ravel().tolist()}],
                                         _arrow_schema("conv_id long, piece long, costs array<long>"))


def _what_follows(pieces: pa.Table) -> pa.Table:
    """For each piece of a conversation, what all later ones cost by state, and whether it is the last."""
    after, out = END, []
    for row in pieces.sort_by([("piece", "descending")]).to_pylist():
        out.append({"piece": row["piece"], "after": after.ravel().tolist(), "last": not out})
        after = _then(np.reshape(row["costs"], (4, 4)), after)
    return pa.Table.from_pylist(out, _arrow_schema("piece long, after array<long>, last boolean"))


def _ends(batches):
    for row in _rows(batches):
        ends = [edits(row["symbols"], state, tuple(row["after"]))[1] for state in range(4)]
        yield pa.RecordBatch.from_pylist([{"conv_id": row["conv_id"], "piece": row["piece"], "ends": ends}],
                                         _arrow_schema("conv_id long, piece long, ends array<long>"))


def _what_precedes(pieces: pa.Table) -> pa.Table:
    """For each piece of a conversation, the state that all earlier ones lead to."""
    state, out = START, []
    for row in pieces.sort_by("piece").to_pylist():
        out.append({"piece": row["piece"], "state": state})
        state = row["ends"][state]
    return pa.Table.from_pylist(out, _arrow_schema("piece long, state long"))


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repair each conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    Turns are taken in ascending order of turn, role and text, null turns first. The first letter of a
    role is what counts of it: s, u or a. A turn's first fault counts: blank (white space only), duplicate
    (role and text seen earlier in the conversation), truncated (not ended by one of . ! ?). Blank
    and duplicate turns must go. Deleting costs 3, another role 2, inserting an empty turn 2, and a
    truncated turn that stays 1. Of equally cheap repairs, the audit that is first in ASCII order is made.

    Returns the repaired conversations in pieces, in the order of ``piece``; all but very long
    ones (over ``piece_turns``), and a few on the borders of tasks, are one piece: conv_id, piece, whole (whether it is all
    of its conversation), audit (a letter per edit: D, I, K, R), cost, roles and
    texts of the repaired turns, counts of faults, and what ``conversation_report`` needs to
    add up pieces. Null roles and texts count as empty, equal rows as
    repetitions, rows without conv_id as one conversation. Other columns are ignored.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    content = F.rtrim("text", F.lit(WHITE))
    rows = rows.withColumn("text_hash", F.xxhash64("text")).withColumn("blank", content == "").withColumn(
        "truncated", ~F.right(content, F.lit(1)).isin(".", "!", "?"))
    repeats = rows.groupBy("conv_id", "role", "text_hash").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first"))
    repeats = broadcast_if_small(repeats.where("n > 1").select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("text_hash").alias("_text"), "first"), BROADCAST_REPEATS)
    rows = rows.join(repeats, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
                     & (F.col("text_hash") == F.col("_text")), "left")
    again = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    # Rows that agree in the beginning of their text stay in one task, which puts them in order.
    ordered = (rows.select("conv_id", "turn", "role", "text", "blank", "truncated", again.alias("again"))
               .repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    pieces = ordered.mapInArrow(lambda b: _in_batches(_pieces(_rows(b), piece_turns), _PIECE), _PIECE).checkpoint()

    parts = pieces.where("NOT whole")
    symbols = parts.select("conv_id", "piece", "symbols")
    after = symbols.mapInArrow(_costs, "conv_id long, piece long, costs array<long>").groupBy("conv_id").applyInArrow(
        _what_follows, "piece long, after array<long>, last boolean").checkpoint()
    state = symbols.join(after, "piece").mapInArrow(_ends, "conv_id long, piece long, ends array<long>").groupBy(
        "conv_id").applyInArrow(_what_precedes, "piece long, state long")
    end = F.array(*(F.lit(int(cost)) for cost in END.ravel()))
    alone = pieces.where("whole").select("*", end.cast("array<long>").alias("after"), F.lit(True).alias("last"),
                                         F.lit(START).cast("long").alias("state"))
    known = parts.join(after, "piece").join(state, "piece").select(alone.columns)

    def repair(batches):
        return _in_batches((_repaired(row, row.pop("state"), tuple(row.pop("after")), row.pop("last"))
                            for row in _rows(batches)), _REPAIRED)

    return alone.unionByName(known).mapInArrow(repair, _REPAIRED)


def _reports(pieces: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation from its pieces in order."""
    for _, own in groupby(pieces, lambda piece: piece["conv_id"]):
        total, audit, text, last = dict.fromkeys((*_COUNTS, "n_turns", "cost"), 0), [], hashlib.sha256(), None
        first_turn = last_turn = None
        begun = False
        for piece in own:
            for name in total:
                total[name] += piece[name]
            if last is not None:
                total["n_illegal"] += last + piece["first_role"] not in SOUND_PAIRS
            last = piece["last_role"]
            if piece["first_turn"] is not None:
                total["n_turns"] -= piece["first_turn"] == last_turn
                first_turn = piece["first_turn"] if first_turn is None else first_turn
                last_turn = piece["last_turn"]
            audit.append(piece["audit"])
            for role, content in zip(piece["roles"], piece["texts"]):
                text.update(f"{chr(10) * begun}{role}:{content}".encode())
                begun = True
        gaps = 0 if first_turn is None else last_turn - first_turn + 1 - total["n_turns"]
        yield {"conv_id": piece["conv_id"], "gaps": gaps, "blank": total["n_blank"], "duplicate": total["n_duplicate"],
               "truncated": total["n_truncated"], "illegal": total["n_illegal"], "cost": total["cost"],
               "audit": "".join(audit), "repaired_sha256": text.hexdigest()}


def conversation_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations`` on what ``repair_conversations`` found and did.

    Columns: conv_id, gaps (turn numbers missing between the smallest and the largest), blank, duplicate,
    truncated, illegal (neighbours whose roles do not follow each other in a sound conversation, before
    the repair), cost, audit, and repaired_sha256 (of the repaired ``role:text``, a line
    feed between two turns). Conversations without turns have zeros, an empty
    audit and the hash of an empty text.
    """
    def report(batches):
        return _in_batches(_reports(_rows(batches)), _REPORT)

    alone = repaired.where("whole").mapInArrow(report, _REPORT)
    parts = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(report, _REPORT)
    found = alone.unionByName(parts).withColumnRenamed("conv_id", "_conv")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    empty = {name: F.lit(0).cast("long") for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    empty |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", *(F.coalesce(F.col(name), value).alias(name) for name, value in empty.items()))
