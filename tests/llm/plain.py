"""Plain one-machine versions of the text operators, to compare small results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    found = words((text or "").translate(UPPER))
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def near_duplicate_groups(rows: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked doc_id per doc_id, from all pairs."""
    sets = {i: shingles(text, width) for i, text in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    """Removed bytes, removed runs and digest of the rest, per text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of eight."""
    found = words(text)
    lines = Counter(line for line in (text or "").split("\n") if words(line))
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    seen, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            inside.update(range(i, i + 8))
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(inside))


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    text, found = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, "assign", m.end()))
    for place, kind, pattern, least in ((1, "access", r"AKIA[A-Z0-9]+", 18), (2, "hex", r"[0-9a-f]+", 16)):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]
