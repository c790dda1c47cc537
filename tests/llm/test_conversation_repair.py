"""The repair of conversations against a search through all edits, on conversations made up for the tests."""

import random
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from farewatch.llm import conversation_repair as cr

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_by_search(symbols):
    """Edits in the order of cost and alphabet, until one gives a sound conversation."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, last = heappop(queue)
        if at == len(symbols) and last in ("", "a", "end"):
            return edits
        added = "a" if last == "u" else "u"
        if edits[-3:] != "III":
            heappush(queue, (cost + 3, edits + "I", at, added))
        if at < len(symbols):
            symbol = symbols[at]
            heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if symbol != "x":
                role, extra = {"S": "s", "U": "u", "A": "a", "_": "-"}.get(symbol, symbol), 3 * (symbol in "SUA_")
                heappush(queue, (cost + 3 + extra, edits + "R", at + 1, added))
                if role in FOLLOWS[last]:
                    heappush(queue, (cost + extra, edits + "K", at + 1, role))


def cost_by_steps(symbols):
    """The least cost alone, row by row."""
    reached = cr.only(cr.START)
    for symbol in symbols:
        reached, _ = cr.advance(reached, cr.power(symbol, 0)[0])
    return min(at[0] + 3 * len(cr.CLOSING[s]) for s, at in enumerate(reached) if at)


def cost_of(symbols, edits):
    rows = [("c", 0, s, None, None, n, {"s": "system", "u": "user", "a": "assistant"}.get(s.lower(), "?"), "t", None)
            for n, s in enumerate(symbols)]
    return sum(row[-1] for row in cr.edited_rows(rows, edits, cr.START)) if rows else 3 * len(edits)


def test_edits_are_the_cheapest_and_alphabetically_first():
    rng = random.Random(5)
    for _ in range(400):
        symbols = "".join(rng.choices("suaSUA_-x", k=rng.randint(0, 6)))
        assert cr.cheapest_edits(symbols) == cheapest_by_search(symbols), symbols


def test_long_runs_cost_as_much_as_row_by_row():
    rng = random.Random(6)
    for _ in range(30):
        symbols = "".join(rng.choice("suaUx") * rng.choice((1, 2, 37, 400)) for _ in range(8))
        edits = cr.cheapest_edits(symbols)
        assert edits.count("I") + len(symbols) == len(edits)
        assert cost_of(symbols, edits) == cost_by_steps(symbols)


@pytest.fixture(scope="module")
def conversations(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "cut of", " \n", "", "A longer answer. ", None]
    rows = [
        (conv, rng.choice((None, *range(12))), rng.choice(("system", "user", "assistant", "tool", None)), rng.choice(texts), 1, "x")
        for conv in (None, *range(40)) for _ in range(rng.randint(1, 12))
    ]
    return spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, block int, start string")


def test_blocks_change_no_result(conversations):
    whole, cut = (cr.conversation_report(cr.repair_conversations(conversations, size)) for size in (1 << 16, 3))
    assert whole.count() == 41
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))


def test_repaired_conversations_are_sound(conversations):
    rows = cr.repair_conversations(conversations, 5).orderBy("block", "step").collect()
    texts = {}
    for row in rows:
        texts.setdefault(row.conv_id, "")
        if row.new_role:
            texts[row.conv_id] += row.new_role[0]
        if row.fault in ("blank", "duplicate"):
            assert row.action == "D"
    for roles in texts.values():
        assert roles == "" or roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_no_conversations(conversations):
    assert cr.conversation_report(cr.repair_conversations(conversations.where(F.lit(False)))).count() == 0
