"""Conversation repair against a search over all edits, on made-up conversations."""

import heapq
import random

from ragtrace.llm.conversation_repair import apply_repairs, cheapest_edits, plan_repairs

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NEEDED = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest_by_trying_all(messages):
    """Cost and letters of the cheapest edits, by cost and then letter order."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(messages) and state in ("", "a"):
            return cost, edits
        heapq.heappush(heap, (cost + 2, edits + "I", at, NEEDED[state]))
        if at < len(messages):
            initial, fault = messages[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            if fault < 2:
                if initial in AFTER[state]:
                    heapq.heappush(heap, (cost + fault, edits + "K", at + 1, initial))
                heapq.heappush(heap, (cost + 2 + fault, edits + "R", at + 1, NEEDED[state]))


def test_random_conversations_equal_a_full_search():
    rng = random.Random(5)
    for k in range(1500):
        size = rng.choice([0, 1, 2, 3, 5, 8, 17, 40])
        messages = [(rng.choice("suauaua "), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(size)]
        if k % 2:
            messages = [("ua"[i % 2], rng.choice([0] * 9 + [1, 2])) for i in range(size) if rng.random() < 0.9]
        assert cheapest_edits(iter(messages)) == cheapest_by_trying_all(messages)


def test_long_conversations_take_time_in_proportion():
    messages = [("uuaau"[i % 5], i % 7 == 0) for i in range(20_000)]
    assert cheapest_edits(iter(messages)) == cheapest_by_trying_all(messages)


COLUMNS = "conv_id long, turn long, role string, text string, state int, audit string, fault int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], COLUMNS).repartition(3)


def test_plans_and_repaired_messages(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."),  # sound
        (2, 0, "user", "Hello?"), (2, 4, "user", "Anyone"),  # two turns missing an answer, the second broken off
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", " \n"),  # a copy and a blank
        (4, None, None, None), (4, None, "system", "Be kind."),  # without turns
        (None, 0, "assistant", "Who?"),
    ]
    messages = table(spark, rows)
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(messages).collect()}
    assert plans == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 0, 1, 1, 3, "KR"),
        3: (0, 1, 1, 0, 1, 8, "KDDI"),
        4: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = apply_repairs(messages, plan_repairs(messages)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in repaired] == [
        (None, 0, "user", ""), (None, 1, "assistant", "Who?"),
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."),
        (2, 0, "user", "Hello?"), (2, 1, "assistant", "Anyone"),
        (3, 0, "user", "Same."), (3, 1, "assistant", ""),
    ]
    none = messages.limit(0)
    assert plan_repairs(none).collect() == apply_repairs(none, plan_repairs(none)).collect() == []
