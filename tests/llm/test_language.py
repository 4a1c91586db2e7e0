"""SimHash groups, phrases and conversation repair against plain Python."""

import hashlib
import random

import numpy as np
import pytest

from civitally.llm.collocations import PhraseCounts, collocations
from civitally.llm.conversations import conversation_report, repaired_turns
from civitally.llm.simhash import TEXT_BLOCK, covering_masks, fingerprint, simhash_duplicates

from . import texts as made


def test_masks_cover_every_pair_of_positions():
    masks = covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_simhash_groups_equal_all_pairs(spark):
    r = random.Random(5)
    texts = made.made_up_texts()
    base = made.words(texts[12])
    texts += [" ".join(base[:i] + [r.choice("abcde")] + base[i:]) for i in range(0, len(base), 9)]
    marks = [made.simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # the smallest label spreads over all links
        group = [min(group[b] for b in range(len(texts)) if (marks[a] ^ marks[b]).bit_count() <= 2) for a in range(len(texts))]
    found = simhash_duplicates(made.documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in found] == [(f"{m:016x}", g) for m, g in zip(marks, group)]
    assert len(set(group)) < len(set(marks))  # some links join different fingerprints


def test_simhash_of_odd_rows(spark):
    assert simhash_duplicates(made.documents(spark, ["x"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (7, "A b"), (7, None), (None, "lone text")], "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in simhash_duplicates(rows).collect()))) == ["7", "7", "7", "None"]
    long = "ab cde " * (TEXT_BLOCK // 3)  # read in several blocks
    assert fingerprint(long) == fingerprint("ab cde " * 1000)


def _prose(seed, n=700):
    """Made-up texts with set phrases, punctuation and odd rows."""
    r = random.Random(seed)
    fixed = ["New york city hall", "red é herring", "the the the the the", "once upon a time", "of the"]
    some = lambda: r.choice(fixed) if r.random() < 0.3 else r.choice(["the", "of", "a", "b", "Ça", "x-y", "d"])
    texts = [(" ".join(some() + r.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(r.randint(0, 30))), r.choice(["en", "de", None])) for _ in range(n)]
    return texts + [(None, "en"), ("", None), (" . ", "fr"), ("the of " * 300, "en")]


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_counting_all(spark, top):
    rows = _prose(1)
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, count int, words string")
    assert sorted(map(tuple, collocations(docs, top=top).collect())) == made.phrases(rows, 30, top)
    assert collocations(docs.limit(0)).count() == 0


def test_united_automata_equal_one():
    r = np.random.default_rng(1)
    windows = r.integers(1, 4, (500, 4)).astype(np.uint64)
    windows[::3, 3] = 0
    windows[::6, 2] = 0
    whole = PhraseCounts.from_windows(windows)
    pieces = [PhraseCounts.from_bytes(p.to_bytes()) for part in np.array_split(windows, 7) for _, p in PhraseCounts.from_windows(part).ranges(3)]
    for least in (1, 20):
        united = PhraseCounts.union(pieces, least)
        for (a, b), (c, d) in zip(PhraseCounts.union([whole], least).phrases(), united.phrases(), strict=True):
            assert (a == c).all() and (b == d).all()
        assert sum(len(a) for a, _ in united.phrases()) > 0


def test_conversation_repair_equals_trying_all_edits(spark):
    # chat turns made up for the test
    r = random.Random(2)
    texts = ["Hi.", "Hi.", "Why?", "well", "", " \n", None, "So:\nyes!", "é"]
    roles = ["user", "user", "assistant", "assistant", "system", None, "tool", ""]
    rows = {c: [(r.choice([None, *range(12)]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 11))] for c in range(400)}
    turns = spark.createDataFrame([(c, *t, 1) for c, own in rows.items() for t in own], "conv_id long, turn long, role string, text string, cost int")
    want = {c: made.repaired(own) for c, own in rows.items()}
    for row in conversation_report(turns).collect():
        *figures, text = want.pop(row.conv_id)
        assert tuple(row)[1:] == (*figures, hashlib.sha256(text.encode()).hexdigest())
    assert not want
    kept = repaired_turns(turns).where("conv_id = 3").orderBy("turn").collect()
    assert "\n".join(f"{t.role}:{t.text}" for t in kept) == made.repaired(rows[3])[-1]
    assert conversation_report(turns.limit(0)).count() == 0


def test_long_conversation_is_repaired(spark):
    turns = spark.range(60_001).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(repeat('ab ', 200), id, '.') as text")
    row = conversation_report(turns).first()
    assert (row.cost, row.audit) == (2, "K" * 60_000 + "D")
