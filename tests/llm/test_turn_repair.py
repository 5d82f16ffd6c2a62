"""The conversation repair against a search over all edits.  The chats are made up for the test."""

import hashlib
import heapq
import random
import re

from shopledger.llm.turn_repair import audit_conversations, conversation_repairs, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
SPACE = " \t\n\x0b\f\r"


def _search(turns):
    """Faults, then cost, audit and repaired turns of the cheapest edits, by uniform-cost search."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, turned = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, turned
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [(3, "I", at, ("user", "")), (3, "I", at, ("assistant", ""))]
        if at < len(turns):
            _, role, text = turns[at]
            options.append((4, "D", at + 1, None))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                options.append((extra, "K", at + 1, (role, text)))
                options += [(3 + extra, "R", at + 1, (r, text)) for r in ("user", "assistant")]
        for more, edit, after, turn in options:
            now = roles + ((turn[0][:1] or "-") if turn else "")
            if re.fullmatch("(s?(ua)*u?)?", now):
                heapq.heappush(queue, (cost + more, audit + edit, after, now, turned + ((turn,) if turn else ())))


def _order(turn):
    number, role, text = turn
    return number is not None, number or 0, hashlib.md5(f"{role}\0{text}".encode()).digest()


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(5)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "Well", " \n", "", "Why? ", "Ää "]
    chats = {c: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 9))] for c in range(150)}
    chats[150] = [(i, "user", f"Question {i}?") for i in range(300)]
    rows = [(c, *t, "clash") for c, turns in chats.items() for t in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*chats, 151, 151]], "conv_id long")
    found = {r.conv_id: r for r in conversation_repairs(turns, ids).collect()}
    assert sorted(found) == list(range(152))
    repaired = {}
    for r in repair_turns(turns, audit_conversations(turns)).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, chat in chats.items():
        chat, r = sorted(chat, key=_order), found[c]
        faults, cost, audit, expected = _search(chat)
        numbers = {t for t, _, _ in chat if t is not None}
        initials = [role[:1] for _, role, _ in chat]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.gaps, r.illegal) == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, illegal)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.cost, r.audit, repaired.get(c, [])) == (cost, audit, list(expected))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in expected).encode()).hexdigest()
    assert (found[151].cost, found[151].audit, found[151].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_nulls_and_an_empty_table(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi.", ""), (None, 2, None, None, ""), (None, 3, "assistant", "Hello.", "")], SCHEMA)
    r = conversation_repairs(turns).first()
    assert (r.conv_id, r.audit, r.blank, r.cost) == (None, "KDK", 1, 4)
    assert conversation_repairs(turns.limit(0)).count() == 0
