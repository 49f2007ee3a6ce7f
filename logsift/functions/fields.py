"""Column expressions that read the fields of one access-log line.

Every function here takes a string ``Column`` holding a raw line and returns a
``Column``. They are built only from Spark's own expressions (regular
expressions, casts, ``try_make_timestamp_ntz``), so they run inside whole-stage
code generation and never cross into Python.

The line format is the combined log format, optionally with one more quoted
field at the end::

    host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD target PROTO" status bytes "ref" "agent" "x"

Whitespace always means the six ASCII characters space, tab, LF, VT, FF and CR;
a non-breaking space or any other non-ASCII character is ordinary text.

The patterns avoid alternation inside repeated groups, so a 60,000-character
target does not exhaust the JVM stack, and every field is read independently:
a damaged line keeps whatever fields can still be read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters, and their complement.
WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"

# Host: the characters before the first whitespace character of the line.
HOST_PATTERN = rf"^({NON_WS}+){WS}"

# Stamp: the first '[dd/Mon/yyyy:HH:mm:ss +hhmm]'; group 1 is the fixed-width
# 'dd/Mon/yyyy:HH:mm:ss' part, group 2 the offset.
STAMP_PATTERN = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\]"

# Request path: right after the line's first quote, an upper-case method, a
# whitespace character and the target, up to the first whitespace run that is
# followed by a token starting with 'HTTP' that ends at a quote.
PATH_PATTERN = rf'(?s)^[^"]*"([A-Z]+{WS}.*?){WS}+HTTP[^ \t\n\x0B\f\r"]*"'

# Status and size: the earliest quote after the first one that is followed by
# whitespace, exactly three digits and whitespace or the end of the line.
# Group 1 is the tail after that quote: the whitespace, the status and the
# whitespace-separated token after it (e.g. ' 200 1696'). One pass over the
# line yields both fields; the short tail is then cut without patterns.
STATUS_SIZE_PATTERN = rf'(?s)^[^"]*".*?"({WS}+[0-9]{{3}}(?={WS}|\z){WS}*{NON_WS}*)'

# Referrer and agent: the quoted fields after the size. A quoted field ends at the first
# quote that no backslash precedes. Atomic groups keep a search that fails further on from
# taking a later status or a longer referrer instead. Group 1 is the field with its quotes.
_QUOTED = r'".*?(?<!\\)"'
_TO_REFERRER = rf'(?s)^(?>[^"]*".*?"{WS}+[0-9]{{3}}(?={WS}|\z)){WS}+(?:[0-9]+|-){WS}+'
REFERRER_PATTERN = rf"{_TO_REFERRER}({_QUOTED})"
AGENT_PATTERN = rf"{_TO_REFERRER}(?>{_QUOTED}){WS}+({_QUOTED})"

# The same six whitespace characters as a plain set, for trimming.
WS_CHARS = " \t\n\x0b\f\r"
DIGITS = "0123456789"

# English month abbreviations in calendar order, compared in lower case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def is_blank(line: Column) -> Column:
    """True when the line is empty or holds only ASCII whitespace (NULL counts as blank)."""
    return F.coalesce(~line.rlike(NON_WS), F.lit(True))


def host_of(line: Column) -> Column:
    """Client host: text before the first whitespace; '' if the line starts with
    whitespace, is empty or has no whitespace at all. Never NULL."""
    return F.regexp_extract(line, HOST_PATTERN, 1)


def stamp_of(line: Column) -> Column:
    """The 'dd/Mon/yyyy:HH:mm:ss' text of the first bracketed stamp, or ''."""
    return F.regexp_extract(line, STAMP_PATTERN, 1)


def wall_clock_of_stamp(stamp: Column) -> Column:
    """Turn 'dd/Mon/yyyy:HH:mm:ss' into a zone-free timestamp.

    The offset was already discarded, so neither the session time zone nor a
    daylight-saving gap can move the value. Unknown months and impossible
    dates or times (31 February, hour 24, second 60) give NULL.
    """
    months = F.array(*[F.lit(m) for m in MONTHS])
    month = F.nullif(F.array_position(months, F.lower(F.substring(stamp, 4, 3))), F.lit(0))
    second = F.substring(stamp, 19, 2).try_cast("int")
    return F.when(
        (F.length(stamp) == 20) & (second < 60),
        F.try_make_timestamp_ntz(
            F.substring(stamp, 8, 4).try_cast("int"),
            month.cast("int"),
            F.substring(stamp, 1, 2).try_cast("int"),
            F.substring(stamp, 13, 2).try_cast("int"),
            F.substring(stamp, 16, 2).try_cast("int"),
            second,
        ),
    )


def timestamp_of(line: Column) -> Column:
    """Wall-clock request time as TIMESTAMP_NTZ, or NULL when unreadable."""
    return wall_clock_of_stamp(stamp_of(line))


def offset_seconds_of(line: Column) -> Column:
    """Seconds by which the stamp's clock is ahead of UTC, or NULL without a stamp."""
    return seconds_of_offset(F.regexp_extract(line, STAMP_PATTERN, 2))


def seconds_of_offset(offset: Column) -> Column:
    """Turn an offset such as '+0100' into seconds; '' gives NULL."""
    seconds = F.substring(offset, 2, 2).try_cast("int") * 3600 + F.substring(offset, 4, 2).try_cast("int") * 60
    return F.when(offset.startswith("-"), -seconds).otherwise(seconds)


def path_of(line: Column) -> Column:
    """Method plus raw target, e.g. 'GET /a?x=1'; '' when no request is readable."""
    return F.regexp_extract(line, PATH_PATTERN, 1)


def status_tail_of(line: Column) -> Column:
    """The status and the token after it, as written (e.g. ' 200 1696'), or ''."""
    return F.regexp_extract(line, STATUS_SIZE_PATTERN, 1)


def _tail_fields(line: Column) -> tuple[Column, Column]:
    """(status text, size token) of a line: the tail without its leading
    whitespace starts with the three status digits, and what follows them,
    without its whitespace, is the size token."""
    tail = F.ltrim(status_tail_of(line), F.lit(WS_CHARS))
    return F.substring(tail, 1, 3), F.ltrim(F.substring(tail, 4, 1 << 30), F.lit(WS_CHARS))


def status_of(line: Column) -> Column:
    """HTTP status as INT, or NULL when no status can be read."""
    status, _ = _tail_fields(line)
    return status.try_cast("int")


def content_size_of(line: Column) -> Column:
    """Response size as BIGINT: the all-digit token after the status.

    NULL for '-', for a missing token or status, and for values beyond 64 bits.
    """
    _, token = _tail_fields(line)
    all_digits = (token != "") & (F.translate(token, DIGITS, "") == "")
    return F.when(all_digits, token.try_cast("bigint"))


def _unquoted(field: Column) -> Column:
    return F.when(field != "", F.substring(field, 2, F.length(field) - 2))


def referrer_of(line: Column) -> Column:
    """The linking page as written between its quotes; NULL if the line has no such field."""
    return _unquoted(F.regexp_extract(line, REFERRER_PATTERN, 1))


def agent_of(line: Column) -> Column:
    """The user agent as written between its quotes; NULL if the line has no such field."""
    return _unquoted(F.regexp_extract(line, AGENT_PATTERN, 1))
