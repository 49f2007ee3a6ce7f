"""A character-scanning parser of one access-log line, written from the field
rules without regular expressions, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt

WS = " \t\n\x0b\f\r"
DIGITS = "0123456789"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _digits(s: str) -> bool:
    return bool(s) and all(c in DIGITS for c in s)


def host(line: str) -> str:
    for i, c in enumerate(line):
        if c in WS:
            return line[:i]
    return ""


def timestamp(line: str):
    for i, c in enumerate(line):
        if c != "[":
            continue
        s = line[i + 1 : i + 28]
        if len(s) < 27:
            break
        shape = (
            _digits(s[0:2]) and s[2] == "/" and all(ch.isascii() and ch.isalpha() for ch in s[3:6])
            and s[6] == "/" and _digits(s[7:11]) and s[11] == ":" and _digits(s[12:14])
            and s[14] == ":" and _digits(s[15:17]) and s[17] == ":" and _digits(s[18:20])
            and s[20] == " " and s[21] in "+-" and _digits(s[22:26]) and s[26] == "]"
        )
        if not shape:
            continue
        month = s[3:6].lower()
        if month not in MONTHS:
            return None
        try:
            return dt.datetime(int(s[7:11]), MONTHS.index(month) + 1, int(s[0:2]),
                               int(s[12:14]), int(s[15:17]), int(s[18:20]))
        except ValueError:
            return None
    return None


def _skip_ws(line: str, i: int) -> int:
    while i < len(line) and line[i] in WS:
        i += 1
    return i


def path(line: str) -> str:
    q = line.find('"')
    if q < 0:
        return ""
    i = q + 1
    while i < len(line) and "A" <= line[i] <= "Z":
        i += 1
    if i == q + 1 or i >= len(line) or line[i] not in WS:
        return ""
    for j in range(i + 1, len(line)):
        if line[j] not in WS:
            continue
        p = _skip_ws(line, j)
        if line[p : p + 4] != "HTTP":
            continue
        k = p + 4
        while k < len(line) and line[k] not in WS and line[k] != '"':
            k += 1
        if k < len(line) and line[k] == '"':
            return line[q + 1 : j]
    return ""


def _status_end(line: str):
    q = line.find('"')
    if q < 0:
        return None
    for r in range(q + 1, len(line)):
        if line[r] != '"' or r + 1 >= len(line) or line[r + 1] not in WS:
            continue
        p = _skip_ws(line, r + 1)
        if _digits(line[p : p + 3]) and len(line[p : p + 3]) == 3 and (p + 3 == len(line) or line[p + 3] in WS):
            return p
    return None


def status(line: str):
    p = _status_end(line)
    return None if p is None else int(line[p : p + 3])


def content_size(line: str):
    p = _status_end(line)
    if p is None:
        return None
    u = _skip_ws(line, p + 3)
    k = u
    while k < len(line) and line[k] not in WS:
        k += 1
    token = line[u:k]
    if not _digits(token) or int(token) >= 2**63:
        return None
    return int(token)


def parse(line: str) -> tuple:
    return (host(line), timestamp(line), path(line), status(line), content_size(line))
