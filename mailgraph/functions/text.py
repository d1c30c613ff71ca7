"""String expressions: white-space stripping, body cleaning and export buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end, plus the ASCII separator controls
# (0x1c-0x1f) that Python's str.strip also removes.
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _EDGE_WS, "")


def clean_body(col: Column) -> Column:
    """Clean a message body in four ordered steps.

    1. Every line that starts with ``>`` becomes an empty line (CR, LF and CRLF
       end lines, other Unicode separators do not).
    2. Cut at the first ``--… Original Message …--`` marker (case-sensitive).
    3. A newline, white space and another newline become exactly two
       newlines, repeatedly (a regex replace is applied to the longest runs).
    4. Strip white space at both ends.
    Null gives an empty string.
    """
    body = F.coalesce(col, F.lit(""))
    no_quotes = F.regexp_replace(body, r"(?<![^\r\n])>[^\r\n]*", "")
    # Everything from the first marker to the end goes; (?s) lets . span lines.
    cut = F.regexp_replace(no_quotes, r"(?sU)-{2,}\s*Original Message\s*-{2,}.*$", "")
    collapsed = F.regexp_replace(cut, r"(?U)\n(?:[^\S\n]*\n)+", "\n\n")
    return strip_ws(collapsed)


# First character of a source decides its export bucket: A-Z and 0-9 keep
# their own (upper-cased) bucket, anything else goes to 'misc'.
def source_bucket(col: Column) -> Column:
    first = F.substring(F.coalesce(col, F.lit("")), 1, 1)
    return F.when(first.rlike(r"^[A-Za-z0-9]$"), F.upper(first)).otherwise(F.lit("misc"))
