"""The prefix trie of conversations against one built from whole rebuilt texts; all turns are made up for the tests."""

import hashlib
import random
import zlib

from cinelytics.llm import jobs, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def expected_trie(rows):
    own, members = {}, {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(said)] for conv, said in own.items()}
    rebuilt = {}
    for conv in turns:
        skip = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = tuple(turns.get(conv - conv % 20, [])[:skip] + turns[conv][skip:])
        for depth in range(len(rebuilt[conv]) + 1):
            members.setdefault(rebuilt[conv][:depth], []).append(conv)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        again = (len(held) - 1) * len((node[-1][1] if node else "").encode().split())
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += again
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if rebuilt[c] == node)
    return sorted(((min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends(node).encode()).hexdigest()) for node, held in members.items()))


def found_trie(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def test_trie_equals_one_of_whole_texts(spark):
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", "bot"]), draw.choice(["hi", "hi there you", "", "ok now"]), "x", "y")
            for c in range(90) if c != 40 for t in range(draw.randrange(1, 7))]
    rows += [(7, None, None, None, "x", "y"), (7, None, "user", "é ü", "x", "y"), (None, 1, "user", "lost", "x", "y"), *rows[:5]]
    rows += [(200, t, "user", f"long {t % 3}", "x", "y") for t in range(300)]
    assert found_trie(prefixes.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected_trie(rows)


def test_trie_of_copies_and_of_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "RUN", 7)
    rows = [(c, t, "user", "same words" if t else "first", "x", "y") for c in range(400) for t in range(2 + c // 390)]
    assert found_trie(prefixes.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected_trie(rows)
    assert prefixes.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_hashes_start_again(spark, monkeypatch):
    seen = []
    build = prefixes.build_trie
    monkeypatch.setattr(prefixes, "build_trie", lambda *a: seen.append(a[3]) or (None if len(seen) < 3 else build(*a)))
    rows = [(1, 0, "user", "a", "x", "y"), (2, 0, "user", "b", "x", "y")]
    assert found_trie(prefixes.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected_trie(rows) and seen == [0, 1, 2]


def test_trie_of_stored_conversations(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").collect()]
        assert found_trie(jobs.conversation_prefixes(spark, folder)) == expected_trie(rows)
