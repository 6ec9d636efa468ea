"""Steps of tool calls against a plain walk through what they need, on made-up calls."""
import random

from signalframe.llm.toolcalls import steps


def walked(needs: dict[str, list[str | None]], call: str, above: tuple = ()) -> int | None:
    """The step of ``call``; None for circles and missing calls."""
    if call in above or call not in needs:
        return None
    own = [walked(needs, n, (*above, call)) for n in needs[call] if n is not None]
    return None if None in own else max(own, default=-1) + 1


def test_steps_of_chains_webs_circles_and_missing_calls(spark):
    rng = random.Random(9)
    chats = {
        "chain": {f"c{i}": [f"c{i - 1}"] * (i > 0) for i in range(40)},
        "web": {f"c{i}": [f"c{rng.randrange(i)}" for _ in range(rng.randint(0, 3))] if i else [] for i in range(14)},
        None: {"a": [], "b": ["a", "a", None], "c": ["b", "a"]},
        "circle": {"a": ["c"], "b": ["a"], "c": ["b"], "d": ["c"], "e": ["e"], "f": [], "g": ["f", "e"], "h": ["f"]},
        "missing": {"a": ["nobody"], "b": ["a"], "c": ["b", "d"], "d": []},
    }
    rows = [(chat, call, own) for chat, needs in chats.items() for call, own in needs.items()]
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("steps", "steps of made-up calls")
    found = {(r.conv_id, r.call_id): r.step for r in steps(spark.createDataFrame(rows, "conv_id string, call_id string, needs array<string>")).collect()}
    jobs = len(tracker.getJobIdsForGroup("steps"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    wanted = {(chat, call): walked(needs, call) for chat, needs in chats.items() for call in needs}
    assert found == {key: step for key, step in wanted.items() if step is not None}
    assert jobs < 40 * 3
