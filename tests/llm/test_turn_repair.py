"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from saleslake.llm.turn_repair import Turn, repair, repair_report

PATTERN = re.compile(r"(s?(ua)+)?")


def search(turns):
    """Cost and letters of the cheapest edits, from every sequence of up to two insertions per gap."""
    ways = {("", "")}
    costs = {("", ""): 0}
    def inserted(ways):
        for _ in range(2):
            for roles, edits in list(ways):
                for role in "ua":
                    new = (roles + role, edits + "I")
                    costs[new] = costs[roles, edits] + 3
                    ways.add(new)
        return {w for w in ways if re.fullmatch(r"s?(ua)*u?", w[0])}
    for turn in turns:
        after = set()
        for roles, edits in inserted(set(ways)):
            old = costs[roles, edits]
            options = [(roles, "D", 4)]
            if turn.fault in (None, "truncated"):
                more = 3 * (turn.fault == "truncated")
                options += [(roles + (turn.role[:1] or "?"), "K", more), (roles + "u", "R", 3 + more),
                            (roles + "a", "R", 3 + more)]
            for new_roles, edit, cost in options:
                if re.fullmatch(r"s?(ua)*u?", new_roles):
                    costs[new_roles, edits + edit] = old + cost
                    after.add((new_roles, edits + edit))
        ways = after
    return min((costs[w], w[1]) for w in inserted(set(ways)) if PATTERN.fullmatch(w[0]))


@pytest.mark.parametrize("seed", range(40))
def test_edits_are_the_cheapest_and_first(seed):
    rng = random.Random(seed)
    turns = [Turn(k, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), "x",
                  rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for k in range(rng.randint(0, 5))]
    edits = list(repair(turns))
    cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] + 3 * (t is not None and t.fault == "truncated" and e != "D")
               for t, e, _ in edits)
    assert (cost, "".join(e for _, e, _ in edits)) == search(turns)
    assert PATTERN.fullmatch("".join(role[0] for _, _, role in edits if role))
    assert [t for t, *_ in edits if t] == turns


def test_settled_turns_leave_memory():
    """A made-up conversation of 40,000 turns of 10,000 characters would need 400 MB."""
    rng = random.Random(1)
    def turns():
        for k in range(40_000):
            role = ("user", "assistant")[k % 2] if rng.random() > 0.05 else rng.choice(["system", "user", "tool"])
            yield Turn(k, role, str(k % 10) * 10_000, rng.choice([None] * 9 + ["blank"]))
    tracemalloc.start()
    assert sum(1 for _ in repair(turns())) >= 40_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_report_with_odd_rows(spark):
    # Made-up turns: nulls, a repeated row, a blank and a cut-off text, clashing columns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes"),
            (2, None, None, "A."), (2, None, "user", None), (None, 7, "user", "Só!"), (4, 3, "user", " \n "),
            (5, 0, "user", "long " * 100_000 + ".")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                               "conv_id long, turn long, role string, text string, audit string, cost int")
    ids = df.select("conv_id").union(spark.range(6, 7).select("id"))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in repair_report(df.repartition(3), ids).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", digest("system:Be kind.\nuser:Hi?\nassistant:Yes")),
        2: (0, 1, 0, 0, 1, 8, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Só!\nassistant:")),
        4: (0, 1, 0, 0, 0, 4, "D", digest("")),
        5: (0, 0, 0, 0, 0, 3, "KI", digest("user:" + "long " * 100_000 + ".\nassistant:")),
        6: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert repair_report(df.limit(0), df.limit(0)).isEmpty()
    assert repair_report(df.limit(0), ids).where(F.col("cost") == 0).count() == 6
