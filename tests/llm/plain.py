"""Plain single-process versions of the text operators, for comparison on small tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def deduplicated_lines(docs):
    """docs: [(doc_id, text)] -> [(doc_id, n_lines, n_dropped, kept text)]"""
    holders = defaultdict(set)
    split = [(d, (t or "").split("\n")) for d, t in docs]
    key = lambda line: ascii_lower(line.strip(SPACE))
    for d, lines in split:
        for line in lines:
            if len(key(line)) >= 10:
                holders[key(line)].add(d)
    first = {k: min((d for d in ids if d is not None), default=None) for k, ids in holders.items()}
    out = []
    for d, lines in split:
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == d]
        out.append((d, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def benchmark_matches(docs, items, window=10):
    """-> [(doc_id, n_words, hit positions, item ids)]"""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for s in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[s : s + window])].add(i)
    lengths = {len(w) for w in windows}
    out = []
    for d, t in docs:
        w, hit, found = words(t), set(), set()
        for n in lengths:
            for s in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[s : s + n]))) is not None:
                    hit |= set(range(s, s + n))
                    found |= ids
        out.append((d, len(w), sorted(hit), sorted(found)))
    return out


def quality_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


def fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(ids, fingerprints, bits=3):
    """The smallest id reachable over pairs of fingerprints that differ in at most ``bits`` bits."""
    parent = {f: f for f in fingerprints}

    def root(f):
        while parent[f] != f:
            f = parent[f] = parent[parent[f]]
        return f

    distinct = np.array(sorted(parent), np.uint64)
    for i, f in enumerate(distinct):
        for g in distinct[i + 1 :][np.bitwise_count(distinct[i + 1 :] ^ f) <= bits]:
            parent[root(int(g))] = root(int(f))
    least = {}
    for d, f in zip(ids, fingerprints, strict=True):
        if d is not None:
            least[root(f)] = min(d, least.get(root(f), d))
    return [least.get(root(f)) for f in fingerprints]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def known_secrets(text):
    """[(start, place of the kind, kind, end)] of the known credential forms, in order."""
    text, found = text or "", []
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for place, (kind, pattern, fits) in enumerate([
        ("assign", re.compile(assign, re.I | re.A), lambda m: len(m[2]) >= 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]):
        found += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text) if fits(m)]
    return sorted(found)


def exact_duplicates(docs):
    """docs: [(doc_id, text)] -> [(doc_id, keep_id, group_size, sha256 of the text without white space)]"""
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for d, t in docs:
        groups[bare(t)].append((-len(t or ""), d is None, d or 0, d))
    return [(d, min(groups[bare(t)])[3], len(groups[bare(t)]), sha256(bare(t))) for d, t in docs]


def ranked_documents(docs, items, k=10):
    """-> [(item_id, rank, doc_id, score)]"""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    length, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in items:
        scored = []
        for d, c in held:
            m = 100 - 90 + 90 * sum(c.values()) * len(held) // length
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, d is None, d or 0, d))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return out
