"""Plain, slow versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = {
    "assign": (re.compile(ASSIGN, re.I | re.A), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if k % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (
        re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        lambda m: all(int(p) <= 255 for p in m[0].split(".")),
    ),
    "card": (
        re.compile(r"[0-9]([\x20-]?[0-9])+"),
        lambda m: 13 <= len(only_digits(m[0])) <= 19 and luhn(only_digits(m[0])),
    ),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda m: 9 <= len(only_digits(m[0])) <= 15,
    ),
}


def base_spans(text: str | None, kinds: dict, by_start: bool) -> list[tuple[str, int, int]]:
    """Valid leftmost matches per kind, ordered by start then kind, or by kind then start."""
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(kinds.items()):
        for m in pattern.finditer(text or ""):
            if valid(m):
                found.append(((m.start(), rank) if by_start else (rank, m.start()), (kind, *m.span())))
    return [s for _, s in sorted(found)]


def digest(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def overlap(docs: dict, items: dict, width: int = 10) -> dict:
    """Per document: (words, words inside a benchmark window, sorted item ids)."""
    windows: dict[tuple, set[str]] = {}
    for item, text in items.items():
        words = WORD.findall((text or "").translate(UPPER))
        for k in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + width]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs.items():
        words = WORD.findall((text or "").translate(UPPER))
        hit, held = set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if (window := tuple(words[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    held |= windows[window]
        out[doc] = (len(words), len(hit), sorted(held))
    return out


def near_classes(docs: dict) -> dict:
    """Per document: (number of shingles, least id reachable over links of similarity 0.8)."""
    sets = {}
    for doc, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        width = min(4, len(words))
        sets[doc] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()
    holders: dict[tuple, list] = {}
    for doc in sorted(sets):
        for s in sets[doc]:
            holders.setdefault(s, []).append(doc)
    root = {doc: doc for doc in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sorted(sets):
        shared: dict = {}
        for s in sets[a]:
            for b in holders[s]:
                if b > a:
                    shared[b] = shared.get(b, 0) + 1
        for b, n in shared.items():
            if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}
