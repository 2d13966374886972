"""Repair of conversations and their prefix tree against plain searches over small made-up chats."""

import hashlib
import heapq
import random
import re

from tidemark.llm.conversation_repair import digest_repairs, repair_conversations
from tidemark.llm.prefix_trie import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """Cheapest edits by a search over all of them: (cost, edits, repaired turns)."""
    seen, marked = set(), []
    for role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, k, last, out = heapq.heappop(heap)
        if k == len(marked) and last in ("", "a"):
            return cost, audit, out, [f for _, _, f in marked]
        if (k, last) in done:
            continue
        done.add((k, last))
        follows = "a" if last == "u" else "u"
        new = {"u": "user", "a": "assistant"}[follows]
        heapq.heappush(heap, (cost + 2, audit + "I", k, follows, (*out, (new, ""))))
        if k < len(marked):
            role, text, fault = marked[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] == follows or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", k + 1, role[:1], (*out, (role, text))))
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", k + 1, follows, (*out, (new, text))))


def chats(count, longest, seed=5):
    chance = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "So", "", " \n", "Why? ", "a.\n\n"]
    return {
        c: [(chance.choices(roles, [8, 8, 2, 1, 1])[0], f"{chance.choice(texts)}{chance.choice(['', '?', str(k) + '.'])}") for k in range(chance.randint(1, longest))]
        for c in range(count)
    }


def test_repair_equals_a_search_over_all_edits_with_any_size_of_piece(spark):
    given = chats(60, 40)
    table = spark.createDataFrame([(c, k * 2, r, t) for c, rows in given.items() for k, (r, t) in enumerate(rows)], TURNS)
    results = [
        {r["conv_id"]: r for r in digest_repairs(repair_conversations(table.repartition(5), piece)).collect()} for piece in (3, 64)
    ]
    assert results[0] == results[1] and len(results[0]) == len(given)
    for c, rows in given.items():
        cost, audit, out, faults = cheapest([(r or "", t) for r, t in rows])
        got = results[0][c]
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out))
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(rows, rows[1:])
        assert got["illegal"] == sum((a or "")[:1] + (b or "")[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairs)
        assert got["gaps"] == len(rows) - 1


def test_repair_of_odd_rows(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
    odd = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (None, 3, None, None), (2, 5, "assistant", "x" * 300_000 + ".")]
    got = {r["conv_id"]: r for r in digest_repairs(repair_conversations(spark.createDataFrame(odd, TURNS))).collect()}
    assert (got[1]["audit"], got[1]["cost"], got[1]["duplicate"], got[1]["gaps"]) == ("KDI", 5, 1, 0)
    assert (got[None]["audit"], got[None]["blank"]) == ("D", 1)
    assert (got[2]["audit"], got[2]["cost"]) == ("IK", 2)


def tree(conversations):
    """Every beginning with its members, by listing them all."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(m[: len(n)] == n and len(m) > len(n) for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def test_prefix_tree_equals_a_list_of_all_beginnings(spark):
    chance = random.Random(2)
    given = {c * 7 % 101: [(chance.choice("ua"), chance.choice(["é", "bb"])) for _ in range(chance.randint(0, 9))] for c in range(90)}
    given |= {200 + c: [("u", "copied"), ("a", "x")] * 3 for c in range(40)}
    table = spark.createDataFrame([(c, k, r, t) for c, turns in given.items() for k, (r, t) in enumerate(turns)], TURNS)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    for batch, size in ((7, 20), (1000, 500_000)):
        got = [tuple(r) for r in prefix_tree(table.repartition(6), ids, batch, size).collect()]
        assert len(got) == len(set(got)) and set(got) == tree(given)


def test_prefix_tree_of_odd_rows(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
    odd = [(1, None, None, None), (1, 2, "u", "b"), (2, 0, "", ""), (2, 0, "", ""), (None, 1, "u", "x")]
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(odd, TURNS).selectExpr("*", "1 AS key", "2 AS depth")).collect()}
    assert got == tree({1: [("", ""), ("u", "b")], 2: [("", ""), ("", "")]})
