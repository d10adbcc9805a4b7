"""Default constants: key classes, the quick-pair threshold, the stock layout."""

from __future__ import annotations

import string

# Key classes, tested in this order on the upper-cased key name; the first
# match wins and anything else (null included) is OTHERS.
LETTERS = tuple(string.ascii_letters)
DIGITS = tuple(string.digits)
PUNCTUATION = tuple(string.punctuation)
MODIFIERS = ("SHIFT", "CTRL", "ALT", "TAB", "LEFT WINDOWS", "RIGHT WINDOWS")
WHITESPACE = ("SPACE", "BACKSPACE", "DELETE", "ENTER")

KEY_CLASSES = (
    ("LETTER", LETTERS),
    ("NUMBER", DIGITS),
    ("SYMBOL", PUNCTUATION),
    ("MODIFIER", MODIFIERS),
    ("WHITESPACE", WHITESPACE),
)
OTHER_CLASS = "OTHERS"

# Two consecutive presses form a quick pair when the second follows the
# first by strictly less than this many microseconds.
FOLLOWUP_US = 1_000_000

# Keys removed before pairing in the cleaned bigram counts.
CLEANED_DROP = ("SHIFT",)

# Width of the time slices that split one capture session for sequence
# operators, so a session that runs for months is spread over many tasks.
SEQUENCE_SLICE_US = 60 * 1_000_000

# The stock 3 x 12 layout: grid rows top first, positions numbered 0-35 row
# by row.
DEFAULT_KEY_ROWS = ("1qwertyuiop4", "2asdfghjkl;5", "3zxcvbnm,./6")
# Its eight home keys with (move effort, press effort, hand); hand 0 is the
# left hand and 1 the right.
DEFAULT_FINGERS = (
    ("a", 6, 5, 0),
    ("s", 4, 3, 0),
    ("d", 2, 0, 0),
    ("f", 1, 0, 0),
    ("j", 1, 0, 1),
    ("k", 2, 0, 1),
    ("l", 4, 3, 1),
    (";", 6, 5, 1),
)
