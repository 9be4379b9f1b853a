"""Small rows and brute-force results for near-duplicate tests."""

from __future__ import annotations

import random
import re


def component_of(ids, links):
    """Smallest id reachable from each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def runs(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, size, percent):
    """id → (n_shingles, component_id) by comparing all pairs."""
    sets = {i: runs(t, size) for i, t in rows}
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = component_of(sets, links)
    return {i: (len(s), label[i]) for i, s in sets.items()}


def edited_copies(seed, groups, copies, length=120):
    """Made-up texts: groups of copies with a few changed words each, in several spellings."""
    rnd = random.Random(seed)
    vocabulary = ["w%d" % k for k in range(3000)] + ["É", "ß", "x,y"]
    rows = []
    for _ in range(groups):
        base = [rnd.choice(vocabulary) for _ in range(length)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rnd.randrange(0, 7)):
                words[rnd.randrange(length)] = rnd.choice(vocabulary)
            rows.append(rnd.choice([" ", "\n", " \t"]).join(w.upper() if rnd.random() < 0.1 and w.isascii() else w for w in words))
    return rows
