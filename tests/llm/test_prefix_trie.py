"""The trie of conversation beginnings against one built in plain Python, on made-up turns."""

import hashlib
import random
from collections import Counter, defaultdict

from shoplens.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, name long"


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, ids in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += k not in children
            saved[k[:d]] += (len(ids) - 1) * len(k[-1][1].encode()) if k else 0
    return sorted(((min(ids), len(k), min(members[k[:-1]]) if k else None, len(ids), children[k], leaves[k], saved[k],
                    digest(c for c in ids if len(conversations[c]) == len(k))) for k, ids in members.items()), key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_plain_trie(spark):
    rnd = random.Random(3)
    conversations = {c: [(rnd.choice(["user", ""]), rnd.choice(["hi", "é", ""])) for _ in range(rnd.choice([1, 2, 3, 9]))] for c in range(-5, 60)}
    conversations |= {c: [("user", "same")] * 5 for c in range(5000, 14000, 40)}  # a very common conversation
    conversations[70] = [("user", str(i)) for i in range(150)]
    conversations[71] = conversations[70][:130]
    # The first turn has no number, and empty values are null; two columns are named like the operator's own.
    rows = [(c, i or None, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], SCHEMA)
    assert found(prefix_trie(numbered_turns(turns))) == plain_trie(conversations)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 99, 100]], "conv_id long")
    assert found(prefix_trie(numbered_turns(turns), ids)) == plain_trie(conversations | {99: [], 100: []})


def test_few_conversations(spark):
    # made-up turns; a repeated row is a turn of its own
    one = spark.createDataFrame([(4, 1, "user", "a", "x", 1)] * 2 + [(4, 2, None, None, "x", 1)], SCHEMA)
    assert found(prefix_trie(numbered_turns(one))) == plain_trie({4: [("user", "a"), ("user", "a"), ("", "")]})
    assert prefix_trie(numbered_turns(one.where("false"))).count() == 0
