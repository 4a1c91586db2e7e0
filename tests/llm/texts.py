"""Small documents made up for the tests, and plain-Python versions of what the operators compute."""

import random
import re
from collections import Counter, defaultdict

SCHEMA = "doc_id long, text string, source string, id string, row int, hash string"  # the last three clash with inner names


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed=1):
    """Prose of invented words with exact and near copies, a shared passage, circles, and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 6)))
    prose = lambda n: [word() for _ in range(n)]
    passage = prose(50)
    texts = [None, "", " \t\n", "one", "One", "one two", "x " * 90, "p q " * 60, " ".join(prose(20_000))]
    for n in (8, 60, 200, 400):
        base = prose(n)
        texts += [" ".join(base), " ".join(base), "  ".join(base).upper().replace("É", "é")]
        for changes in (1, 2, 4, 8):
            near = list(base)
            for _ in range(changes):
                near[r.randrange(n)] = word()
            texts.append("\n".join(near))
    texts += [" ".join(prose(r.randint(0, 80)) + passage + prose(r.randint(0, 80))) for _ in range(12)]
    return texts


def words(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    text = text or ""
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text)


def components(texts):
    """Smallest linked document of each, comparing all pairs of shingle sets."""
    sets = []
    for t in texts:
        w = words(t, lower=True)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def without_repeats(texts, size=35):
    """Kept words of each text after removing every window that occurs twice."""
    cut = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in cut for i in range(len(w) - size + 1))
    out = []
    for w in cut:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def contamination(texts, items):
    """Covered words and matching items of each text."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    phrases = defaultdict(set)
    for name, t in items:
        w = words(t, pattern, lower=True)
        for i in range(max(len(w) - 12, min(len(w), 1))):
            phrases[tuple(w[i : i + 13])].add(str(name))
    out = []
    for t in texts:
        w, hit, found = words(t, pattern, lower=True), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if names := phrases.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out.append((len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def simhash(text):
    """Fingerprint by its definition, a bit at a time."""
    from xxhash import xxh64

    w = words(text, lower=True)
    shingles = [w[i : i + 3] for i in range(len(w) - 2)] or [w] * bool(w)
    hashes = [xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def phrases(rows, least, top):
    """The best phrases of each language from (text, lang) rows."""
    total, seen = Counter(), defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for n in range(1, 5):
                seen[lang or "und"].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in seen.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i : i + n]] = max(covered[p[i : i + n]], a)
        found = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def repaired(turns):
    """Faults and cheapest repair of one conversation's (turn, role, text) rows, trying every edit."""
    filled = lambda x: " " if x is None else x
    turns = sorted(((t is not None, t, filled(r), filled(x)) for t, r, x in turns), key=lambda t: (t[0], t[1] or 0, *t[2:]))
    faults, seen = [], set()
    for _, _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", ())}  # by the last initials: what it costs, edits, turns
    legal = re.compile("s?(ua)*u?")

    def offer(found, roles, way):
        key = roles if len(roles) < 2 else "…" + roles[-1] if roles[-1] in "ua" else roles
        if legal.fullmatch(key.replace("…u", "u").replace("…a", "ua")) and (key not in found or way < found[key]):
            found[key] = way

    def inserted(found):
        for _ in range(4):
            for key, (cost, edits, kept) in list(found.items()):
                for role in ("user", "assistant"):
                    if role[0] != key[-1:] and not (role[0] == "a" and key[-1:] != "u"):
                        offer(found, key + role[0], (cost + 5, edits + "I", (*kept, f"{role}:")))
        return found

    for (_, _, role, text), fault in zip(turns, faults):
        after = {}
        for key, (cost, edits, kept) in inserted(best).items():
            offer(after, key, (cost + 2, edits + "D", kept))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                for letter, price, name in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    start, initial = key[-1:], name[:1]
                    if (start, initial) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                        offer(after, key + initial, (cost + price + extra, edits + letter, (*kept, f"{name}:{text}")))
        best = after
    cost, edits, kept = min(way for key, way in inserted(best).items() if key[-1:] in ("", "a"))
    numbers = {t for _, t, _, _ in turns if t is not None}
    initials = [r[:1] for _, _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(x) for x in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, "\n".join(kept))
