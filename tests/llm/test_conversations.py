"""The trie of shared openings and the repair of conversations, against plain Python on made-up chats."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from lifeboat.llm.prefix_trie import conversation_trie
from lifeboat.llm.radix_tree import RadixTree
from lifeboat.llm.repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, key int"


def plain_trie(talks: dict) -> set:
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
            if d:
                children[talks[c][: d - 1]].add(talks[c][:d])

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *below(node),
             hashlib.sha256(",".join(str(c) for c in m if talks[c] == node).encode()).hexdigest()) for node, m in list(members.items())}


def test_radix_tree_keeps_every_key_in_order():
    r = random.Random(1)
    keys = {bytes(r.choices(range(256), k=r.randint(0, 4))) for _ in range(3_000)} | {bytes([7, b]) for b in range(60)}
    keys |= {k + b"tail" for k in list(keys)[:500]} | {b"x" * 300, b"x" * 200}
    tree = RadixTree()
    for k in r.sample(sorted(keys), len(keys)):
        tree.put(k, [k])
    found = [(above + len(node.path), node.value[0]) for above, node in tree.walk() if node.value]
    assert [k for _, k in found] == sorted(keys) and all(depth == len(k) for depth, k in found)


def test_trie_equals_all_prefixes_however_runs_are_cut(spark):
    # Made-up chats: many begin alike, some are equal, one is long, one holds nothing but nulls.
    r = random.Random(2)
    talks = {}
    for c in range(-40, 260):
        talks[c] = tuple((("user", "assistant")[i % 2], f"turn {r.choice('aab')} {i}") for i in range(r.randint(1, 5)))
    talks[7] = tuple(("user", f"word {i} of many") for i in range(150))
    talks[8] = talks[7][:149]
    talks[9] = (("", ""),)
    rows = [(c, i, *turn, 0) for c, talk in talks.items() if c != 9 for i, turn in enumerate(talk)] + [(9, None, None, None, 0), (None, 1, "user", "lost", 0)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(500,), (501,), (500,), (3,), (None,)], "conv_id long")
    assert {tuple(x) for x in conversation_trie(turns).collect()} == plain_trie(talks)
    want = plain_trie(talks | {500: (), 501: ()})
    for size in (10_000, 17, 40):
        got = [tuple(x) for x in conversation_trie(turns, more, run_keys=size).collect()]
        assert len(got) == len(want) and set(got) == want
    assert conversation_trie(turns.limit(0)).count() == 0


def cheapest(turns: list, faults: list) -> tuple:
    """Cost, audit and repaired lines by Dijkstra's algorithm over whole edit strings."""
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(todo)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, lines
        role = "assistant" if last == "u" else "user"
        heapq.heappush(todo, (cost + 2, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(turns):
            own, text = turns[i]
            heapq.heappush(todo, (cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                more = faults[i] == "truncated"
                heapq.heappush(todo, (cost + 2 + more, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heapq.heappush(todo, (cost + more, audit + "K", i + 1, own[:1], (*lines, f"{own}:{text}")))


def test_repairs_are_the_cheapest(spark):
    # Made-up chats with every fault, null roles and texts, repeated and missing turn numbers.
    r = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?  ", "cut off", " \n", None, "Fine. And", "Ünd?"]
    talks = {}
    for c in range(300):
        talks[c] = [(r.choice((i, i, i, i + 1, None)), r.choices(roles, (8, 8, 3, 1, 1))[0], r.choice(texts)) for i in range(r.randint(1, 9))]
    rows = [(c, *t, 0) for c, talk in talks.items() for t in talk] + [(None, 1, "user", "Lost.", 0)]
    got = {x.conv_id: x for x in repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.range(301).withColumnRenamed("id", "conv_id")).collect()}
    assert sorted(got) == list(range(301))
    for c, talk in talks.items():
        talk = sorted((t is not None, t or 0, role or "", text or "") for t, role, text in talk)
        turns, faults = [x[2:] for x in talk], []
        for i, (role, text) in enumerate(turns):
            faults.append("blank" if not text.strip() else "duplicate" if (role, text) in turns[:i] else "" if text.strip()[-1] in ".!?" else "truncated")
        cost, audit, lines = cheapest(turns, faults)
        numbers = {t for known, t, *_ in talk if known}
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        want = (c, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert tuple(got[c]) == want
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
    assert tuple(got[300])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repair_of_a_long_conversation_and_of_none(spark):
    # A made-up chat in which the user speaks every time.
    turns = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "concat('Line ', id, '.') as text")
    long = repair_conversations(turns).first()
    assert long.cost == 20_000 and long.audit == "KR" * 10_000 and long.illegal == 19_999
    assert repair_conversations(turns.limit(0)).count() == 0
