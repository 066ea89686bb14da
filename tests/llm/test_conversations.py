"""Repair of conversations against an alignment with every possible order of roles. All turns are made up for the test."""

import hashlib
import random
from functools import cache

from gavel.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, fault int"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def first_faults(rows):
    seen, found = set(), []
    for role, text in rows:
        solid = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else
                     "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_repair(rows, kinds):
    """Cheapest (cost, edits, repaired turns) over all role orders that a repair may lead to."""

    def align(target):
        @cache
        def rest(i, j):
            options = [(0, "", ())] if i == len(rows) and j == len(target) else []

            def take(cost, edit, turns, after):
                if after is not None:
                    options.append((cost + after[0], edit + after[1], turns + after[2]))
            if j < len(target) and target[j] != "s":
                take(3, "I", ((ROLES[target[j]], ""),), rest(i, j + 1))
            if i < len(rows):
                take(4, "D", (), rest(i + 1, j))
                if j < len(target) and kinds[i] not in ("blank", "duplicate"):
                    role, text = rows[i]
                    extra = 3 * (kinds[i] == "truncated")
                    if role[0] == target[j]:
                        take(extra, "K", ((role, text),), rest(i + 1, j + 1))
                    if target[j] != "s":
                        take(3 + extra, "R", ((ROLES[target[j]], text),), rest(i + 1, j + 1))
            return min(options, default=None)
        return rest(0, 0)

    targets = [""] + [start + "ua" * pairs for start in ("", "s") for pairs in range(1, len(rows) + 2)]
    return min(found for target in targets if (found := align(target)))


def made_up_conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " \n", "", "Why?  ", "Well. And", None]
    found = {number: [(turn, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]), rng.choice(texts + [f"{turn}."] * 8))
                      for turn in sorted(rng.choices(range(12), k=rng.randint(1, 9)))] for number in range(120)}
    found[500] = [(turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(10_000)]
    found[501] = [(None, "user", "First."), (3, "assistant", "Second."), (9, "user", "Third.")]
    return found


def test_repairs_are_cheapest(spark):
    data = made_up_conversations()
    rows = [(i, turn, role, text, "own column", 1) for i, turns in data.items() for turn, role, text in turns]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "No conversation.", None, None)], SCHEMA).repartition(5)
    plans = conversations.repair_plans(turns)
    found = {row.conv_id: row for row in plans.collect()}
    repaired = conversations.repaired_turns(turns, plans)
    digests = {row.conv_id: row.repaired_sha256 for row in conversations.transcript_digests(repaired).collect()}
    assert found.keys() == data.keys()
    for i, turns in data.items():
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert found[i].gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        if len({turn for turn, _, _ in turns}) < len(turns):  # turns of one number may be taken in another order
            continue
        rows = [(role or " ", " " if text is None else text) for _, role, text in turns]
        kinds = first_faults(rows)
        assert [found[i].blank, found[i].duplicate, found[i].truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert found[i].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        if len(rows) < 100:
            cost, audit, result = best_repair(rows, kinds)
        else:
            cost, audit, result = 0, "K" * len(rows), rows
        assert (found[i].cost, found[i].audit) == (cost, audit)
        text = "\n".join(f"{role}:{text}" for role, text in result)
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_conversations_with_one_ending_share_its_nodes():
    endings = conversations.Endings()
    endings.best("uaua")
    kept = endings.path[:4]
    endings.best("axua")
    assert all(old is new for old, new in zip(kept[:3], endings.path))
    assert endings.best("uaxua") == (4, "KKDKK")


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    plans = conversations.repair_plans(nothing)
    assert plans.isEmpty()
    assert conversations.repaired_turns(nothing, plans).isEmpty()
