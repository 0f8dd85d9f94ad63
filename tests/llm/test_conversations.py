"""Conversation repair against trying all edits. The turns are made up for the test."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from marquee.llm import conversations
from marquee.llm.conversations import Audits, audits, best_edits, find_edits, repaired, search, ways

SCHEMA = "conv_id long, turn long, role string, text string, ways string"
WORDS = re.compile(r"[^\x20\x09-\x0D]")


def brute_force(turns):
    """(cost, audit) by trying every list of edits with up to two inserts; ``turns`` as in ``search``."""
    best = None
    choices = [["D"] if t == "d" else ["D", "K", "Ru", "Ra"] for t in turns]
    for edits in itertools.product(*choices):
        for n_inserts in range(3):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n_inserts):
                for roles in itertools.product("ua", repeat=n_inserts):
                    cost, audit, initials = 5 * n_inserts, "", ""
                    for i in range(len(turns) + 1):
                        for place, role in zip(places, roles, strict=True):
                            if place == i:
                                audit, initials = audit + "I", initials + role
                        if i < len(turns):
                            edit, turn = edits[i], turns[i]
                            audit += edit[0]
                            cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + (5 if edit != "D" and turn.isupper() else 0)
                            initials += {"D": "", "K": turn.lower()}.get(edit, edit[1:])
                    if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best):
                        best = cost, audit
    return best


def test_search_equals_trying_all_edits():
    rng = random.Random(1)
    for n in range(6):
        for _ in range(12):
            turns = "".join(rng.choice("suauaUAxd") for _ in range(n))
            expected = brute_force(turns)
            for size in (n or 1, 1, 2):
                parts = [ways(turns[i : i + size]) for i in range(0, n, size)]
                cost, edits = best_edits(parts) if parts else (0, [])
                assert (cost, "".join(edits)) == expected, turns


def test_long_ties_are_decided_by_the_first_difference():
    # Users only: two ways of the same cost run side by side all along.
    for turns in ("u" * 300, "usa" * 100, "a" * 301):
        whole = min((cost, edits) for state, cost, edits in search(turns, 0) if state in conversations.COMPLETE)
        cost, edits = best_edits([ways(turns[i : i + 37]) for i in range(0, len(turns), 37)])
        assert (cost, "".join(edits)) == whole


def test_strings_share_nodes_and_collisions_are_told_apart(monkeypatch):
    for prime in (conversations.PRIME, 5):  # nearly everything collides modulo 5
        monkeypatch.setattr(conversations, "PRIME", prime)
        rng, strings = random.Random(2), Audits()
        nodes = {"": 0}
        for _ in range(400):
            text = rng.choice(list(nodes))
            letter = rng.choice("DIKR")
            node = strings.add(nodes[text], letter)
            assert nodes.setdefault(text + letter, node) == node and strings.text(node) == text + letter
        pairs = [rng.sample(list(nodes), 2) for _ in range(2000)]
        assert all(strings.less(nodes[a], nodes[b]) == (a < b) for a, b in pairs)


def expected(rows):
    """What the operator should find for one conversation's sorted rows."""
    seen, letters, counts = set(), "", dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    for _, role, text in rows:
        visible = WORDS.findall(text or "")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        letter = (role or " ")[0] if (role or " ")[0] in "sua" else "x"
        letters += "d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    initials = [(role or " ")[0] for _, role, _ in rows]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    turns = {t for t, _, _ in rows if t is not None}
    counts["gaps"] = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return counts, letters


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_conversations_come_out_repaired(spark, partitions):
    rng = random.Random(4)
    made = defaultdict(list)
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 9]) if conv else 700):
            if rng.random() < 0.85:
                role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
                made[conv].append((turn, role, f"Text {rng.randint(0, 2000)}{rng.choice(['.', '?', '! ', ''])}"))
                if rng.random() < 0.1:
                    made[conv].append(made[conv][-1])
    made[70] = [(None, None, None), (None, "user", "Hello."), (3, "tool", " \n\t")]
    made[71] = [(None, "", "Hm.")]
    made[72] = [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Hello!")]
    rows = [(conv, *r, "a column of the caller") for conv, part in made.items() for r in part]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
        edits = find_edits(turns)
        found = {r.conv_id: r for r in audits(edits).collect()}
        texts = defaultdict(list)
        for r in repaired(turns, edits).collect():
            texts[r.conv_id].append((r.role, r.text))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(found) == set(made)
    for conv, part in made.items():
        counts, letters = expected(part)
        r = found[conv]
        assert {k: r[k] for k in counts} == counts
        cost, audit = min((cost, edits) for state, cost, edits in search(letters, 0) if state in conversations.COMPLETE)
        assert (r.cost, r.audit) == (cost, audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in texts[conv]))
        kept = [text for (_, _, text), edit in zip(part, audit.replace("I", ""), strict=True) if edit != "D"]
        assert [text for _, text in texts[conv] if text] == kept
    assert find_edits(turns.limit(0)).count() == 0
