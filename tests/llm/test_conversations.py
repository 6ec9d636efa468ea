"""Conversation repair against a plain search of all edits; the chats are made up for the tests."""
import hashlib
import random
from itertools import product

from signalframe.llm import conversations

BLANKS = " \t\n\x0b\x0c\r"


def cheapest(code: str) -> tuple[int, str]:
    """Least (cost, letters) by dynamic programming over complete strings."""
    follow = {"-": "u", "s": "u", "u": "a", "a": "u"}

    def offer(best, last, cost, letters):
        best[last] = min(best.get(last, (10**9, "")), (cost, letters))

    def with_inserted(best):
        for _ in range(4):
            for last, (cost, letters) in list(best.items()):
                offer(best, follow[last], cost + 3, letters + "I")
        return best

    best = {"-": (0, "")}
    for initial, fault in zip(code[::2], code[1::2]):
        onward: dict = {}
        for last, (cost, letters) in with_inserted(best).items():
            offer(onward, last, cost + 4, letters + "D")
            if fault in "03":
                stay = 3 if fault == "3" else 0
                offer(onward, follow[last], cost + 3 + stay, letters + "R")
                if last + initial in ("-s", "-u", "su", "ua", "au"):
                    offer(onward, initial, cost + stay, letters + "K")
        best = onward
    best = with_inserted(best)
    return min(best[last] for last in "-a" if last in best)


def test_repair_equals_a_search_of_all_edits():
    turns = ["".join(t) for t in product("sua?", "0123")]
    for length in range(3):
        for code in map("".join, product(turns, repeat=length)):
            assert conversations.cheapest_repair(code) == cheapest(code), code
    rng = random.Random(6)
    for length in (*range(3, 40), 200, 1000):
        code = "".join(rng.choice(turns if rng.random() < 0.3 else ["u0", "a0"]) for _ in range(length))
        assert conversations.cheapest_repair(code) == cheapest(code), code


def test_chats_with_every_fault(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
            (2, 0, "user", "One?"), (2, 4, "assistant", "cut off"), (2, 5, "assistant", "cut off"), (2, 6, "user", BLANKS),
            (3, None, None, None), (3, 3, "tool", "Done."), (3, 3, "tool", "Done."), (None, 1, "user", "Lost."), (None, None, "assistant", "Found.")]
    found = {r.conv_id: r for r in conversations.repaired(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello.", "assistant:Hi!"))
    assert tuple(found[2])[1:] == (3, 1, 1, 1, 1, 11, "KKDD", digest("user:One?", "assistant:cut off"))
    assert tuple(found[3])[1:] == (0, 1, 1, 0, 2, 12, "DDD", digest())
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 6, "IKKI", digest("user:", "assistant:Found.", "user:Lost.", "assistant:"))
    assert len(found) == 4


def test_a_long_chat_and_none(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000) if i % 50]
    found = conversations.repaired(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)).first()
    own = "".join(("u" if r[2] == "user" else "a") + "0" for r in rows)
    assert (found.cost, found.audit) == cheapest(own) and found.gaps == 99
    assert conversations.repaired(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
