"""Repairs against a search of all edits, on chat turns made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from rinkhouse.llm.conversation_repair import ConversationRepair

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """Least (cost, audit) and its turns, by trying every edit after every partly repaired conversation.

    ``turns`` has (role, text, fault).  Only the best way to each last role can be part of the best whole.
    """

    def follow(before, initial):
        return (before, initial) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def inserted(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                for role in ("user", "assistant"):
                    if follow(last, role[0]):
                        new = (cost + 2, audit + "I", [*out, f"{role}:"])
                        best[role[0]] = min(best.get(role[0], new), new)
        return best

    best = inserted({"": (0, "", [])})
    for role, text, fault in turns:
        after = {}
        for last, (cost, audit, out) in best.items():
            edits = [(last, (cost + 3, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                if follow(last, role[:1]):
                    edits.append((role[0], (more, audit + "K", [*out, f"{role}:{text}"])))
                edits += [(r[0], (more + 2, audit + "R", [*out, f"{r}:{text}"])) for r in ("user", "assistant") if follow(last, r[0])]
            for end, new in edits:
                after[end] = min(after.get(end, new), new)
        best = inserted(after)
    return min(best[end] for end in ("", "a") if end in best)


def expected(rows):
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn, role if role is not None else " ", text if text is not None else " "))
    out = {}
    for conv_id, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), hashlib.md5(t[2].encode()).hexdigest()))
        seen, judged = set(), []
        for _, role, text in turns:
            end = text.rstrip(SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [r[:1] for r, _, _ in judged]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        cost, audit, repaired = cheapest(judged)
        faults = [sum(f == k for _, _, f in judged) for k in ("blank", "duplicate", "truncated")]
        out[conv_id] = (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    return out


def test_equals_a_search_of_all_edits(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, "", "User"]
    texts = ["Yes.", "No!", "Why?", "so", " ", "", None, "ends. \n", "ends\t", "é.", "."]
    rows = []
    for conv_id in range(600):
        turn = 0
        for _ in range(rng.randrange(1, 10)):
            turn += rng.choice([0, 1, 1, 1, 2])
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), rng.choice(roles), rng.choice(texts)))
    for turn in range(5000):  # spans several batches
        rows.append((-1, turn // 2, rng.choice(roles[:5]), rng.choice([*texts, f"{turn}.", f"{turn}!"])))
    rows += [(-2, 3, "user", "again.")] * 3000 + [(-3, None, "assistant", "x" * 100_000)]
    frame = spark.createDataFrame([(*r, 0, "c") for r in rows], f"{SCHEMA}, n int, content string")
    repair = ConversationRepair(frame.repartition(7))
    got = {r.conv_id: tuple(r)[1:] for r in repair.report().collect()}
    want = expected(rows)
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {} and len(got) == len(want)
    turns = defaultdict(dict)
    for r in repair.repaired().collect():
        turns[r.conv_id][r.position] = r.role[0]
    for order in turns.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(order[i + 1] for i in range(len(order))))


def test_no_turns(spark):
    repair = ConversationRepair(spark.createDataFrame([], SCHEMA))
    assert repair.report().count() == repair.repaired().count() == 0
