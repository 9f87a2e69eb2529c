"""The prefix tree against one built turn by turn; all conversations here are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from quarry.llm import prefix_tree, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    """Rows of all nodes, given ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])

    def ends(node):
        ids = sorted(x for x in members[node] if len(conversations[x]) == len(node))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return sorted((min(members[x]), len(x), min(members[x[:-1]]) if x else -1, len(members[x]), len(children[x]),
                   leaves[x], saved[x], ends(x)) for x in members)


def rows(found):
    return sorted((x[0], x[1], -1 if x[2] is None else x[2], *x[3:]) for x in map(tuple, found.collect()))


@pytest.mark.parametrize("block", [prefix_tree.BLOCK, 40, 7])
def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    draw = random.Random(block)
    kinds = [("user", "a"), ("user", "ü" * 5), ("system", "a"), ("", ""), ("assistant", "x,y")]
    talks = {i * 3 - 20: [draw.choice(kinds[:2 + i % 4]) for _ in range(draw.randrange(0, 6))] for i in range(150)}
    talks |= {1000 + i: kinds[:3] for i in range(60)}
    talks[5000] = kinds * 40
    full = {i: turns for i, turns in talks.items() if turns}
    turns = [(i, at, *turn) for i, talk in full.items() for at, turn in enumerate(talk)]
    lists = prefix_tree.turn_lists(spark.createDataFrame(turns, SCHEMA))
    silent = spark.createDataFrame([(i, []) for i in talks if i not in full], lists.schema)
    assert rows(prefix_tree.prefix_tree(lists.unionByName(silent))) == plain_tree(talks)


def test_range_minimum_extents():
    import numpy as np

    values = np.array([-1, 2, 2, 0, 1, 3, 3, 1])
    table = prefix_tree.RangeMinimum(values)
    for at in range(8):
        for floor in range(5):
            last = next((x - 1 for x in range(at + 1, 8) if values[x] < floor), 7)
            first = next((x for x in range(at, 0, -1) if values[x] < floor), 0)
            assert table.last_from(np.array([at]), np.array([floor]))[0] == last
            assert table.first_to(np.array([at]), np.array([floor]))[0] == first
        for to in range(at, 8):
            assert table.least(np.array([at]), np.array([to]))[0] == min(values[at:to + 1])


def test_order_of_turns_nulls_and_empty_tables(spark):
    turns = [(1, 2, "b", "z"), (1, None, None, None), (1, 2, "a", "z"), (2, 0, "", ""), (2, 5, "a", "z"), (2, 5, "b", "z"),
             (None, 1, "a", "z")]
    one, two = prefix_tree.turn_lists(spark.createDataFrame(turns, SCHEMA)).orderBy("conv_id").collect()
    assert one.turns == two.turns and len(one.turns) == 3
    assert prefix_tree.prefix_tree(prefix_tree.turn_lists(spark.createDataFrame([], SCHEMA))).collect() == []


@pytest.mark.parametrize("table", ["odd_dir", "small_dir"])
def test_forks_of_given_conversations(spark, request, table):
    folder = request.getfixturevalue(table)
    talks = defaultdict(list)
    for x in queries.load_table(spark, folder, "conversations").collect():
        talks[x.conv_id].append((x.turn is not None, x.turn or 0, x.role or "", x.text or ""))
    own = {i: [turn[2:] for turn in sorted(talk)] for i, talk in talks.items()}
    taken = {i: zlib.crc32(str(i).encode()) % 9 for i in own}
    forks = {i: own.get(i - i % 5, [])[:taken[i]] + own[i][taken[i]:] for i in own}
    assert rows(queries.shared_prefixes(spark, folder)) == plain_tree(forks)
