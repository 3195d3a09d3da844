"""Plain Python versions of what the operators find, for small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingle_set(text: str | None, words: int) -> set:
    found = WORD.findall(lower(text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def components(ids, links) -> dict:
    """The smallest id that each id reaches."""
    root = {k: k for k in ids}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {k: top(k) for k in root}


def similar_texts(rows, words: int, percent: int) -> list:
    """Pairs of ids whose sets of shingles are similar enough; ``rows`` are (id, text)."""
    sets = [(k, shingle_set(text, words)) for k, text in rows]
    holders = defaultdict(list)
    for n, (_, shingles) in enumerate(sets):
        for s in shingles:
            holders[s].append(n)
    shared = Counter((a, b) for own in holders.values() for i, b in enumerate(own) for a in own[:i])
    return [
        (sets[a][0], sets[b][0])
        for (a, b), n in shared.items()
        if 100 * n >= percent * (len(sets[a][1]) + len(sets[b][1]) - n)
    ]


def secrets(text: str | None) -> list:
    """(start, rank, end, kind) of the base kinds."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assign, 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    return sorted(
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern, group, least) in enumerate(rules)
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    )


def measures(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    runs = defaultdict(list)
    for k in range(len(words) - 4):
        runs[tuple(words[k : k + 5])].append(k)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({k + n for at in runs.values() if len(at) > 1 for k in at for n in range(5)}),
    }
