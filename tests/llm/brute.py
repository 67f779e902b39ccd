"""Plain statements of what the corpus operators return, over lists of ``(id, text)``."""

import hashlib
import heapq
import re
import string

import xxhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def equal_texts(docs):
    groups = {}
    for key, text in docs:
        groups.setdefault(text or "", []).append(key)
    kept = {text: max((k for k in keys if k is not None), default=None) for text, keys in groups.items()}
    return sorted(
        (key, kept[text or ""], len(groups[text or ""]), key == kept[text or ""], hashlib.sha256((text or "").encode()).hexdigest())
        for key, text in docs)


def repeated_bytes(docs, length):
    data = [(key, (text or "").encode()) for key, text in docs]
    seen = {}
    for _, text in data:
        for at in range(len(text) - length + 1):
            part = text[at:at + length]
            seen[part] = seen.get(part, 0) + 1
    result = []
    for key, text in data:
        covered = [False] * len(text)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                covered[at:at + length] = [True] * length
        runs = sum(now and not before for before, now in zip([False, *covered], covered))
        result.append((key, len(text), runs, bytes(b for b, gone in zip(text, covered) if not gone)))
    return sorted(result)


def simhash(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_components(docs, shingle, radius):
    prints = [(key, simhash(text, shingle)) for key, text in docs]
    component = {key: key for key, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if component[b] < component[a] and (x ^ y).bit_count() <= radius:
                    component[a], changed = component[b], True
    return sorted((key, value, component[key]) for key, value in prints)


def benchmark_hits(docs, items, length):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - length + 1) if found else 0):
            windows.setdefault(tuple(found[at:at + length]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    result = []
    for key, text in docs:
        found, hit, named = words(text), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                if items_here := windows.get(tuple(found[at:at + size])):
                    hit.update(range(at, at + size))
                    named |= items_here
        result.append((key, len(found), len(hit), sorted(named)))
    return sorted(result)


def near_words(counts):
    """Pairs of words that one inserted, deleted or replaced character tells apart, from ``{word: n}``."""
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False

    words = sorted(counts)
    return {(a, b) for i, a in enumerate(words) for b in words[i + 1:] if near(a, b)}


def spelling_variants(words, shortest, least, times):
    counts = {w: words.count(w) for w in set(words) if w is not None and len(w) >= shortest}
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: [] for w in counts}
    for a, b in near_words(counts):
        near[a].append(b)
        near[b].append(a)
    best = {w: min(found, key=lambda v: (-counts[v], v), default=None) for w, found in near.items()}
    form = {w: b if b and counts[b] >= times * counts[w] else None for w, b in best.items()}
    result = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        result.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(result)


def repaired(turns):
    """Faults and cheapest repair of one conversation's ``(turn, role, text)`` in order, by searching all edits in order of cost."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    report = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
              sum(pair not in ("su", "ua", "au") for pair in pairs))
    going, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(going)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            lines = "\n".join(f"{role}:{text}" for role, text in kept)
            return (*report, cost, audit, hashlib.sha256(lines.encode()).hexdigest()), list(kept)
        role = "assistant" if last == "u" else "user"
        heapq.heappush(going, (cost + 2, audit + "I", at, role[0], (*kept, (role, ""))))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(going, (cost + 3, audit + "D", at + 1, last, kept))
            if faults[at] in ("", "truncated"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(going, (more + 2, audit + "R", at + 1, role[0], (*kept, (role, text))))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heapq.heappush(going, (more, audit + "K", at + 1, own[:1], (*kept, (own, text))))
