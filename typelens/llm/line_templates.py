"""Drop lines that recur across documents with the same template.

A line takes a path of fixed depth through a tree: its number of words, its
leading words, then the rest in equal parts. Words with digits are variable
fields, and so may one whole part be, whatever it holds. Paths that many
documents share are templates, and the lines that follow them go.

Fields without digits may stand anywhere in lines of any length. They are found
among the lines of one node, which have their number of words and their leading
words in common: lines that also share their commonest words, each at its place,
follow one template if these make up half of the line. What other lines the node
holds does not matter.

Copies of a document share all of their lines without being templates, so all near
copies of one text count as a single document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typelens.llm.counts import broadcast_if_small
from typelens.llm.near_duplicates import copy_groups
from typelens.llm.tokens import blocks_of, string_buffers
from typelens.llm.words import LETTERS_DIGITS, RangeHashes, Words, find_words, mix
from typelens.session import ensure_checkpoint_dir

# Words at the start of a line that no variable part covers, and equal parts of the rest.
LEADING, PARTS = 2, 4

# Templates up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

# Bytes of text whose lines a task holds in memory at once.
BLOCK_BYTES = 4 << 20

# Words in a line's fields that may be commoner in its node than the words of its template.
COMMON_FIELDS = 3

_VARIABLE = np.uint64(0x5851F42D4C957F2D)
_NODE = np.uint64(0x9FB21C651E98DF25)
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True


@dataclass
class Lines:
    """Lines with words: line i is number[i] of text[i] and has words first[i]:last[i]."""

    text: np.ndarray
    number: np.ndarray
    words: Words
    first: np.ndarray
    last: np.ndarray
    has_digit: np.ndarray
    has_letter: np.ndarray


def find_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Lines of the texts data[offsets[t]:offsets[t + 1]]."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([offsets[:-1], breaks]))
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, "right") - 1
    number = np.searchsorted(breaks, starts, "right") - np.searchsorted(breaks, offsets[text], "right")
    words = find_words(data, np.append(starts, len(data)))
    filled = np.flatnonzero(np.diff(words.of_text))
    # What follows a word up to the next one is white space, neither digit nor letter.
    has_digit, has_letter = (np.logical_or.reduceat(kind[data], words.starts) if len(words.starts) else np.zeros(0, bool)
                             for kind in (_DIGIT, LETTERS_DIGITS & ~_DIGIT))
    return Lines(text[filled], number[filled], words, words.of_text[:-1][filled], words.of_text[1:][filled],
                 has_digit, has_letter)


def line_paths(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, line number, path) of every path that a line takes.

    At least half of the words on a path are fixed. A line of mostly variable
    words has only itself as a path; one without words has none.
    """
    first, last, variable = lines.first, lines.last, lines.has_digit
    size = last - first
    n_variable = np.concatenate([[0], np.cumsum(variable)])
    ranges = RangeHashes(np.where(variable, _VARIABLE, lines.words.hashes))
    whole = ranges.between(first, last, first)
    fixed = size - (n_variable[last] - n_variable[first])
    plain = RangeHashes(lines.words.hashes).between(first, last, first)
    paths = [(np.arange(len(size)), np.where(2 * fixed >= size, whole, plain))]
    long = np.flatnonzero(size >= LEADING + 2 * PARTS)
    for part in range(PARTS):
        rest = size[long] - LEADING
        a = first[long] + LEADING + rest * part // PARTS
        b = first[long] + LEADING + rest * (part + 1) // PARTS
        left = fixed[long] - (b - a - (n_variable[b] - n_variable[a]))
        some = 2 * left >= size[long]
        at, a, b = long[some], a[some], b[some]
        paths.append((at, whole[at] - ranges.between(a, b, first[at]) + np.uint64(part + 1)))
    at = np.concatenate([at for at, _ in paths])
    path = mix(np.concatenate([path for _, path in paths]) + size[at].astype(np.uint64) * _VARIABLE)
    return lines.text[at], lines.number[at], path


def line_nodes(lines: Lines):
    """(line, node, form, words still needed, words) of the lines longer than their leading words.

    ``line`` counts in ``lines``, and ``words`` are those of all lines. Words with
    digits or without letters, such as the bars of a table, are all the same word,
    and lines of which half or more are such words are left out. Lines of equal words
    have one form. Beside its leading words, a line needs so many fixed ones to have half.
    """
    variable = lines.has_digit | ~lines.has_letter
    n_variable = np.concatenate([[0], np.cumsum(variable)])
    hashes = np.where(variable, _VARIABLE, lines.words.hashes)
    size = lines.last - lines.first
    line = np.flatnonzero((size > LEADING) & (2 * (n_variable[lines.last] - n_variable[lines.first]) < size))
    first, last, size = lines.first[line], lines.last[line], size[line]
    ranges = RangeHashes(hashes)
    node = mix(ranges.between(first, first + LEADING, first) + size.astype(np.uint64) * _NODE)
    leading = LEADING - (n_variable[first + LEADING] - n_variable[first])
    return line, node, mix(ranges.between(first, last, first) ^ node), np.maximum((size + 1) // 2 - leading, 1), hashes


def _blocks(batches):
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last in blocks_of(offsets, BLOCK_BYTES):
            yield batch, first, find_lines(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])


def _count(batches):
    """(path or node, number of documents that have it) for each block."""
    for _, _, lines in _blocks(batches):
        (text, _, path), (line, node, *_) = line_paths(lines), line_nodes(lines)
        text, path = np.concatenate([text, lines.text[line]]), np.concatenate([path, node])
        order = np.lexsort((text, path))
        text, path = text[order], path[order]
        new = np.ones(len(path), bool)
        new[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
        paths, n = np.unique(path[new], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), pa.array(n)], ["path", "n"])


def _among(values: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    """Which values are in ``wanted``, a sorted array; all if it is None."""
    if wanted is None or not len(wanted):
        return np.full(len(values), wanted is None)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _lines(batches, wanted: np.ndarray | None):
    """Lines with a path, and lines with a node and their words, where path or node is ``wanted``."""
    names = ["doc_id", "text_hash", "line", "path", "form", "needed", "words"]
    for batch, first_text, lines in _blocks(batches):
        text, number, path = line_paths(lines)
        keep = np.flatnonzero(_among(path.view(np.int64), wanted))
        take = pa.array(first_text + text[keep])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(take), batch.column("text_hash").take(take), pa.array(number[keep], pa.int32()),
             pa.array(path[keep].view(np.int64)), pa.nulls(len(keep), pa.int64()), pa.nulls(len(keep), pa.int32()),
             pa.nulls(len(keep), pa.list_(pa.int64()))], names)

        line, node, form, needed, hashes = line_nodes(lines)
        keep = np.flatnonzero(_among(node.view(np.int64), wanted))
        line, node, form, needed = line[keep], node[keep], form[keep], needed[keep]
        first, size = lines.first[line], lines.last[line] - lines.first[line]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)
        take = pa.array(first_text + lines.text[line])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(take), batch.column("text_hash").take(take), pa.array(lines.number[line], pa.int32()),
             pa.array(node.view(np.int64)), pa.array(form.view(np.int64)), pa.array(needed, pa.int32()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[at].view(np.int64)))], names)


def lines_on(texts: DataFrame, common: DataFrame) -> DataFrame:
    """Lines whose path or node is in ``common``; those with a node have their form and words."""
    schema = "doc_id long, text_hash long, line int, path long, form long, needed int, words array<long>"
    if common.count() > BROADCAST_ROWS:
        return texts.mapInArrow(lambda batches: _lines(batches, None), schema).join(common, "path", "left_semi").checkpoint()
    wanted = texts.sparkSession.sparkContext.broadcast(np.sort(common.toArrow().column("path").to_numpy()))
    return texts.mapInArrow(lambda batches: _lines(batches, wanted.value), schema).checkpoint()


def form_templates(forms: DataFrame, min_docs: int) -> DataFrame:
    """(form, path) of the templates that ``forms`` (path of the node, form, needed, words, n lines) follow.

    The words of a form are ranked by how many forms of the node have them at the
    same place. Neighbours in this ranking that give the line half of its words
    make a template; it starts at the commonest word or, since a field can hold a
    common word too, up to COMMON_FIELDS words later. So that chance does not make
    templates, two words must agree beside the leading ones, or one that most forms
    of the node have, and not only words that follow the leading ones at once.
    """
    number = int(_VARIABLE.astype(np.int64))
    varied = forms.groupBy("path").agg(F.count("*").alias("forms")).where("forms > 1")
    words = forms.join(broadcast_if_small(varied, BROADCAST_ROWS), "path").select(
        "path", "form", "forms", "needed", "n", F.posexplode("words").alias("at", "word")).where(
        f"at >= {LEADING} AND word <> {number}")
    # A word of a template is in as many lines as the template, and in several forms if any field varies.
    shared = words.groupBy("path", "at", "word").agg(F.count("*").alias("often"), F.sum("n").alias("lines")).where(
        f"often > 1 AND lines >= {min_docs}").drop("lines").checkpoint()
    ranked = (words.join(broadcast_if_small(shared, BROADCAST_ROWS), ["path", "at", "word"])
              .groupBy("path", "form", "forms", "needed", "n")
              .agg(F.sort_array(F.collect_list(F.struct("often", "at", "word")), asc=False).alias("ranked"))
              .withColumn("needs", F.greatest("needed", F.lit(2))))
    groups = F.expr(f"""concat(
        if(size(ranked) < needs, array(),
           transform(sequence(0, least({COMMON_FIELDS}, size(ranked) - needs)), skip -> slice(ranked, skip + 1, needs))),
        if(needed > 1, array(), transform(filter(ranked, w -> 2 * w.often > forms), w -> array(w))))""")
    found = ranked.select("path", "form", "n", F.explode(groups).alias("fixed")).where(
        f"exists(fixed, w -> w.at > {LEADING})").select("form", "n", F.xxhash64("path", "fixed").alias("path")).checkpoint()
    often = found.groupBy("path").agg(F.sum("n").alias("lines")).where(F.col("lines") >= min_docs).select("path")
    return found.join(broadcast_if_small(often, BROADCAST_ROWS), "path", "left_semi").select("form", "path")


def lines_with_fields(lines: DataFrame, min_docs: int) -> DataFrame:
    """(doc_id, text_hash, line, path) of those ``lines`` (with form and words) that may follow a template with fields."""
    forms = lines.groupBy("path", "form", "needed", "words").agg(F.count("*").alias("n")).checkpoint()
    templates = form_templates(forms, min_docs).checkpoint()
    return lines.select("doc_id", "text_hash", "line", "form").join(
        broadcast_if_small(templates, BROADCAST_ROWS), "form").drop("form").checkpoint()


def common_paths(texts: DataFrame, min_docs: int) -> DataFrame:
    """Paths and nodes that lines of at least ``min_docs`` documents take, copies included."""
    counted = texts.select("text").mapInArrow(_count, "path long, n long").groupBy("path").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_docs).select("path").checkpoint()


def line_templates(lines: DataFrame, texts: DataFrame, min_docs: int) -> DataFrame:
    """Paths of ``lines`` (text_hash, path) that at least ``min_docs`` texts share, near copies counted as one."""
    held = lines.select("text_hash", "path").distinct().checkpoint()
    # Only texts with a line that enough different texts share need a comparison.
    often = held.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("path")
    held = held.join(broadcast_if_small(often, BROADCAST_ROWS), "path", "left_semi").checkpoint()
    holders = broadcast_if_small(held.select("text_hash").distinct(), BROADCAST_ROWS)
    origins = held.join(copy_groups(texts.join(holders, "text_hash", "left_semi").select(texts.columns)), "text_hash")
    return origins.select("path", "origin").distinct().groupBy("path").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_docs).select("path").checkpoint()


def _drop(batches):
    for batch in batches:
        texts, sizes, dropped = [], [], []
        for text, lines in zip(batch.column("text"), batch.column("lines").to_pylist()):
            text = text.as_py()
            sizes.append(0 if not text else text.count("\n") + 1)
            dropped.append(len(lines or ()))
            if lines:
                gone = set(lines)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
            ["row", "text", "n_lines", "n_dropped"])


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Take out of each document the lines whose template at least ``min_docs`` documents share.

    Near copies of one text count as a single document.

    Returns one row per row of ``docs`` (doc_id, text and any other columns),
    with all its columns, ``text`` without those lines, and n_lines and n_dropped
    (lines before, and how many are gone), which replace columns of these names.
    Null and empty texts stay as they are; so do empty lines. All copies of a
    recurring line go, and a document of nothing else keeps an empty text. Rows
    of equal or null doc_id are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64("text").alias("text_hash"))
    found = lines_on(texts, common_paths(texts, min_docs))
    lines = found.where("words IS NULL").select("doc_id", "text_hash", "line", "path").unionByName(
        lines_with_fields(found.where("words IS NOT NULL"), min_docs))
    templates = broadcast_if_small(line_templates(lines, texts, min_docs), BROADCAST_ROWS)
    found = (lines.join(templates, "path", "left_semi")
             .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
             .agg(F.collect_set("line").alias("lines")))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    kept = rows.join(found, F.col("row.doc_id").cast("long").eqNullSafe(F.col("of_doc"))
                     & (F.xxhash64("text") == F.col("of_text")), "left").select("row", "text", "lines").mapInArrow(_drop, schema)
    return kept.select(*("text" if c == "text" else f"row.{c}" for c in docs.columns if c in (*others, "text")),
                       "n_lines", "n_dropped")


def without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document of ``documents`` before and after recurring ones are dropped, and the rest of its text."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.col("text").alias("kept_text"))
