"""Conversation repair against a search over all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re
from itertools import groupby

from larkspur.llm import conversation_repair as repair


def cheapest(symbols):
    """The least (cost, edits) by trying every edit, cheapest first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        state = heapq.heappop(heap)
        cost, edits, at, roles = state
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        if edits.count("I") < 4:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(symbols):
            symbol = symbols[at]
            cut = 5 * (symbol in "SUA=")
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if symbol != "x":
                if symbol not in "-=":
                    heapq.heappush(heap, (cost + cut, edits + "K", at + 1, roles + symbol.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 1, edits + "R", at + 1, roles + role))


def test_cheapest_edits_equal_a_full_search():
    rng, repairer = random.Random(1), repair.Repairer()
    for _ in range(400):
        symbols = "".join(rng.choice("suaSUA-x=uauaua") for _ in range(rng.randint(0, 6)))
        runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
        assert repairer.cheapest(runs) == cheapest(symbols), symbols


def test_long_runs_are_crossed_by_powers():
    cost, edits = repair.Repairer().cheapest([("u", 1_000_000), ("a", 3)])
    assert cost == 500_001 + 1 and len(edits) == 1_000_003
    step = repair.Repairer()
    after = repair.AT_END
    for _ in range(37):
        after = step.before("U", 1, after)
    assert after == step.before("U", 37, repair.AT_END)


def test_audit_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "user", "Hello?"), (1, 4, "assistant", "Hi!"), (1, 5, "user", "And"),
        (2, None, "user", "One."), (2, 7, "tool", "Two."), (2, 7, "assistant", " \t"),
        (3, 0, None, None),
        (None, 1, "user", "Lost."), (None, 2, "assistant", "Found. \n"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    audits = repair.audit(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (1, 0, 1, 1, 1, 4, "KKDKD"),
        2: (0, 1, 0, 0, 1, 3, "KDR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    mended = {}
    for r in repair.repaired_turns(turns, audits).orderBy("turn").collect():
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert mended[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi!"] and mended[2] == ["user:One.", "assistant:Two."]
    digest = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, audits).collect()}
    assert digest == {k: hashlib.sha256("\n".join(mended.get(k, [])).encode()).hexdigest() for k in (1, 2, 3, None)}


def test_no_turns_give_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.audit(turns).count() == repair.repaired_turns(turns, repair.audit(turns)).count() == 0
