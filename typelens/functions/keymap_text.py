"""Patterns for firmware keymap documents (device-tree syntax)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stripping every line and joining the lines with no separator: white space
# at either end of a line, and the line break itself, are removed.
_LINE_EDGE = r"[ \t\r\f\u000B]*\n[ \t\r\f\u000B]*|^[ \t\r\f\u000B]+|[ \t\r\f\u000B]+\z"
# The combos block: from the leftmost "combos {" to the last "};" that is
# followed by "behaviors".
COMBOS_BLOCK = r"(?s)combos\s*\{.*\};\s*behaviors"
# One position list and one binding; the shortest text up to ">;".
KEY_POSITIONS = r"(?s)key-positions\s*=\s*<(.*?)>;"
BINDINGS = r"(?s)bindings\s*=\s*<(.*?)>;"


def flatten_lines(text: Column) -> Column:
    """Strip each line of ``text`` and join the lines with no separator."""
    return F.coalesce(F.regexp_replace(text, _LINE_EDGE, ""), F.lit(""))
