"""The chat template as column expressions: ``<|im_start|>role``, a newline, ``text<|im_end|>``.

Every special token starts with ``<|``. Roles and texts are escaped by inserting a backslash between
those two characters wherever they are adjacent or separated only by backslashes. This prevents
text from injecting a turn, and removing one backslash restores the original exactly.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def turn_header(role: Column) -> Column:
    """Build the header of a turn. The role is percent-encoded to keep it on one line."""
    encoded_role = F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    return F.concat(F.lit(TURN_START), escape(encoded_role), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        encoded_role = unescape(F.substr(header, F.lit(len(TURN_START) + 1)))
        role = F.replace(
            F.replace(encoded_role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        )
        text = unescape(F.substr(turn, F.length(header) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
