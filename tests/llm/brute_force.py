"""Plain Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def covered(words: list[str], width: int, hit) -> set[int]:
    """Places of words in windows for which ``hit`` holds."""
    return {k for start in range(len(words) - width + 1) if hit(tuple(words[start : start + width])) for k in range(start, start + width)}


def quality(text: str | None) -> tuple[int, ...]:
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
        len(covered(words, 8, lambda w: windows[w] > 1)),
    )


def repeats(rows: list[tuple[int, str | None]], width: int) -> list[tuple[int, int, int, str]]:
    first: dict[tuple, int] = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - width + 1):
            first[tuple(words[k : k + width])] = min(key, first.get(tuple(words[k : k + width]), key))
    out = []
    for key, text in rows:
        words = WORD.findall(text or "")
        gone = covered(words, width, lambda w, key=key: first[w] < key)
        out.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def components(rows: list[tuple[int, str | None]], width: int, percent: int) -> list[tuple[int, int, int, int]]:
    sets, parent, links = {}, {}, Counter()
    for key, text in rows:
        words = WORD.findall(lower_ascii(text))
        sets[key] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        parent[key] = key

    def root(key: int) -> int:
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
                links.update((a, b))
    return sorted((key, len(s), root(key), links[key]) for key, s in sets.items())


def hits(text: str | None, items: list[tuple[int, str | None]], width: int) -> tuple[int, int, list[int]]:
    words, gone, found = LETTERS.findall(lower_ascii(text)), set(), set()
    for item, phrase in items:
        parts = LETTERS.findall(lower_ascii(phrase))
        size = min(width, len(parts))
        windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if parts else set()
        here = covered(words, size, windows.__contains__) if windows else set()
        gone |= here
        found |= {item} if here else set()
    return len(words), len(gone), sorted(found)


def fingerprints(rows: list[tuple[int, str | None]], width: int, most: int) -> list[tuple[int, str, int]]:
    """Each row's SimHash in hexadecimal, and the smallest id that a chain of links reaches."""
    prints = []
    for _, text in rows:
        words = WORD.findall(lower_ascii(text))
        runs = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= most and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(key for (key, _), h in zip(rows, group) if h == g) for g in group}
    return sorted((key, f"{p:016x}", first[g]) for (key, _), p, g in zip(rows, prints, group))


def source_audit(rows: list[tuple[str | None, str | None, str | None]], least: int, top: int) -> list[tuple]:
    """Differences between the sources of each language, and the terms each overuses; rows are text, lang, source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: {t: c[t] for t in kept} for (of, s), c in counts.items() if of == lang}
        groups[None] = {t: sum(c[t] for c in groups.values()) for t in kept}
        shares = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in groups.items()}

        def differ(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        for source in groups.keys() - {None}:
            own, whole = shares[source], shares[None]
            pair = [(-sum(differ(own[t], shares[s][t]) for t in kept), s.encode()) for s in groups if s not in (None, source)]
            term = [(-differ(own[t], whole[t]), t.encode()) for t in kept if groups[source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def vector_codes(rows: list[tuple[int, list | None]], n_parts: int, n_entries: int, rounds: int) -> tuple[list[tuple[int, bytes, int]], list]:
    """Codes and errors of all whole vectors, and the final codebooks, in plain integers."""
    kept = [(k, [math.floor(4096 * x) for x in v]) for k, v in sorted(rows, key=lambda r: r[0]) if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // n_parts
    parts = [[v[p * size : (p + 1) * size] for _, v in kept] for p in range(n_parts)]
    books = [part[:n_entries] for part in parts]

    def distances(book: list, point: list) -> list[int]:
        return [sum((a - b) ** 2 for a, b in zip(entry, point)) for entry in book]

    for turn in range(rounds + 1):
        found = [[distances(book, point) for point in part] for book, part in zip(books, parts)]
        codes = [[d.index(min(d)) for d in part] for part in found]
        if turn < rounds:
            for p, part in enumerate(parts):
                for entry in set(codes[p]):
                    own = [v for v, code in zip(part, codes[p]) if code == entry]
                    books[p][entry] = [sum(c) // len(own) for c in zip(*own)]
    return [(key, bytes(c[n] for c in codes), sum(min(f[n]) for f in found)) for n, (key, _) in enumerate(kept)], books
