"""Collocations, toxicity and conversation repair against plain Python. All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from lendwatch.llm import bpe, conversations, phrases, token_counts, toxicity

WORDS = [*"abcdefgh", "New", "york", "é", "x" * 400]


def best_phrases(rows, least, top):
    """Every phrase counted one by one, and scored in whole numbers."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            for size in (1, 2, 3):
                counts[lang].update(tuple(said[i : i + size]) for i in range(len(said) - size + 1))
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in frequent.items()):
                continue
            score, cut = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_brute_force(spark, top):
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(WORDS, random.integers(1, 60))) + random.choice([".", "", "\n", "!? "]) for _ in range(120)]
    rows = [(random.choice(["en", "de"]) if i % 9 else None, t + "New york City, " * (i % 3)) for i, t in enumerate(texts)]
    rows += [("en", None), ("en", ""), ("fr", "\t \n"), ("en", texts[0]), ("en", texts[0])]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, w1 int, n int")
    found = [tuple(r) for r in phrases.collocations(frame, least=5, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == set(best_phrases(rows, 5, top))
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_trie_keeps_all_counts_when_it_bursts_and_spills():
    random = np.random.default_rng(5)
    trie, wanted, spilled = phrases.PhraseTrie(burst=16), Counter(), Counter()
    for _ in range(40):
        batch = random.integers(1, 9, (200, 3)) @ np.array([1 << 42, 1 << 21, 1])
        wanted.update(batch.tolist())
        trie.add(*np.unique(batch, return_counts=True))
        if trie.entries > 150:
            for run, counts in trie.spill(60):
                assert (np.diff(run) > 0).all()
                spilled.update(dict(zip(run.tolist(), counts.tolist(), strict=True)))
            assert trie.entries <= 60
    for run, counts in trie.spill(0):
        spilled.update(dict(zip(run.tolist(), counts.tolist(), strict=True)))
    assert spilled == wanted and len(trie.containers) > 8


def test_toxicity_of_held_out_texts(spark):
    random = np.random.default_rng(7)
    rude = ["blorgish", "blorgen", "snarkface"]
    rows, labels = [], []
    for i in range(600):
        words = ["".join(random.choice([*"adeilnorst"], random.integers(2, 8))) for _ in range(random.integers(5, 80))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[random.integers(len(words))] = rude[i % 3]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, toxic if i % 50 else None))
    rows += [(None, "a", "x"), (1000, None, "x"), (1001, "", "x"), (1002, "!? 12", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels, (1, 7), (None, 1)], "doc_id long, toxic int")
    models = toxicity.learn_toxicity(docs, known.where("doc_id < 400"))
    found = toxicity.score_toxicity(docs, models, docs.columns).select("row.doc_id", "score").collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in found if r.doc_id and 400 <= r.doc_id < 600]
    assert np.mean(right) > 0.95
    assert len({r.score for r in found if r.doc_id and r.doc_id >= 1000}) == 1
    assert toxicity.learn_toxicity(docs, known.limit(0)) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None, []).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), models, ["doc_id"]).count() == 0


def cheapest_repair(roles, faults):
    """The least (cost, actions) that gives complete roles, by trying states in order of cost."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, actions, at, state = heapq.heappop(waiting)
        if at == len(roles) and state in ("", "a"):
            return cost, actions
        if (at, state) in done:
            continue
        done.add((at, state))
        ways = [(2, "I", 0, x) for x in "ua"]
        if at < len(roles):
            heapq.heappush(waiting, (cost + 3, actions + "D", at + 1, state))
            if faults[at] in (None, "truncated"):
                more = faults[at] is not None
                ways += [(more, "K", 1, roles[at][:1]), *[(2 + more, "R", 1, x) for x in "ua"]]
        for price, action, step, initial in ways:
            if state + initial in ("s", "u", "su", "ua", "au"):
                heapq.heappush(waiting, (cost + price, actions + action, at + step, initial))


def test_repairs_are_the_cheapest():
    kinds = [("system", "Be kind."), ("user", "Why?"), ("user", "why"), ("assistant", "So."), ("tool", "Hm.")]
    for size in range(6):
        for said in product(kinds, repeat=size):
            faults = [conversations.fault_of(text, (role, text) in said[:i]) for i, (role, text) in enumerate(said)]
            turns = [conversations.Turn(i, role, text, fault) for i, ((role, text), fault) in enumerate(zip(said, faults, strict=True))]
            found = [*conversations.repair(iter(turns))]
            cost, actions = cheapest_repair([r for r, _ in said], faults)
            assert (sum(t.cost for t in found), "".join(t.edit for t in found)) == (cost, actions)
            assert re.fullmatch("(s?(ua)+)?", "".join(t.repaired[0] for t in found if t.repaired is not None))


def test_long_conversations_are_repaired_in_pieces(monkeypatch):
    random = np.random.default_rng(11)
    turns = [conversations.Turn(i, str(random.choice(["user", "assistant", "system"], p=[0.5, 0.45, 0.05])), f"{i}.") for i in range(3000)]
    in_pieces = [*conversations.repair(iter(turns))]
    monkeypatch.setattr(conversations, "DECIDE", 1 << 30)
    assert in_pieces == [*conversations.repair(iter(turns))]


def test_conversation_reports(spark):
    rows = [
        (1, 0, "user", "Hello?", 1),
        (1, 1, "assistant", "Hello.", 1),
        (2, None, "user", None, 1),
        (2, 4, "assistant", "Yes.", 1),
        (2, 7, "assistant", "Yes.", 1),
        (2, 5, None, "No", 1),
        (None, 1, "user", "Who?", 1),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in conversations.conversation_reports(frame).collect()}
    assert found[1].audit == "KK" and found[1].cost == 0
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hello?\nassistant:Hello.").hexdigest()
    odd = found[2]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated, odd.illegal) == (1, 1, 1, 1, 2)
    assert (odd.cost, odd.audit) == cheapest_repair(["user", "assistant", " ", "assistant"], ["blank", None, "truncated", "duplicate"])
    assert found[None].audit == "KI"
    turns = conversations.repaired_turns(frame).where("id = 1").orderBy("place").collect()
    assert [(t.place, t.turn, t.edit, t.role, t.text) for t in turns] == [(1, 0, "K", "user", "Hello?"), (2, 1, "K", "assistant", "Hello.")]
    assert conversations.conversation_reports(frame.limit(0)).count() == 0


def test_chunks_never_join_at_a_separator_that_words_may_hold():
    library = token_counts.library_tokenizer(bpe.read_definition())
    text = "a " * 32700 + "\x1d'll" + "x" * 140000
    assert token_counts.count_in_chunks(library, text) == len(library.encode(text, add_special_tokens=False))
