"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtidy.llm.conversation_repair import ConversationRepair, Rules
from railtidy.llm.trellis import Arcs, Trellis
from tests.support import assert_same_rows, frame, collect_rows

CONFLICTING_COLUMNS = (
    "key",
    "part",
    "position",
    "size",
    "digest",
    "seen",
    "turns",
    "cost",
    "entry",
    "edit",
)


def make_conversations_df(spark, rows):
    turns_df = frame(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    )
    return turns_df.coalesce(2).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def detect_turn_faults(turns):
    seen = set()
    for role, text in turns:
        ending = text.rstrip(" \t\n\v\f\r")[-1:]
        duplicate = "duplicate" if (role, text) in seen else None
        yield (
            "blank"
            if not ending
            else duplicate or (None if ending in ".!?" else "truncated")
        )
        seen.add((role, text))


def brute_force_repair(turns):
    """Search edit scripts in (cost, script) order until one yields a valid conversation."""
    faults = list(detect_turn_faults(turns))
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, script, n_read, initials, repaired = heapq.heappop(heap)
        if n_read == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_read, initials[-1:]) in visited
        ):
            continue
        visited.add((n_read, initials[-1:]))
        edits = [("I", 2, [(role, "")]) for role in ("user", "assistant")]
        for (role, text), fault in zip(turns[n_read : n_read + 1], faults[n_read:]):
            edits.append(("D", 3, []))
            if fault in (None, "truncated"):
                edits += [
                    ("R", 2 + bool(fault), [(new, text)])
                    for new in ("user", "assistant")
                ]
                edits += [("K", bool(fault), [(role, text)])] * bool(role)
        for edit, edit_cost, added in edits:
            new_initials = initials + "".join(role[0] for role, _ in added)
            position = n_read + (edit != "I")
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + edit,
                    position,
                    new_initials,
                    (*repaired, *added),
                ),
            )


def reference_reports(rows, expected_ids=()):
    by_id = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, *fields in rows:
        by_id[conv_id].append(
            (turn is not None, turn, *(" " if x is None else x for x in fields))
        )
    for conv_id, conv_rows in by_id.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        faults, (cost, script, repaired) = list(
            detect_turn_faults(turns)
        ), brute_force_repair(turns)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(turns)
            ),
            cost,
            script,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )


def generate_random_conversation(conv_id, n_turns):
    rng = random.Random(f"{conv_id}")
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    for _ in range(n_turns):
        texts = [
            f"Say {rng.randrange(n_turns)}{end}"
            for end in (".", "?\n", "! ", "", ".\xa0")
        ]
        turn = rng.choice([None, *range(-2, 2 * n_turns)])
        yield conv_id, turn, rng.choice(roles), rng.choice(
            [*texts, *texts, None, "", " \v"]
        )


def enumerate_paths(arcs, node, final_nodes):
    if node in final_nodes:
        yield 0, ()
    for source, target, label, cost in arcs:
        if source == node:
            suffixes = enumerate_paths(arcs, target, final_nodes)
            yield from (
                (cost + suffix_cost, (label, *labels))
                for suffix_cost, labels in suffixes
            )


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 5), st.randoms(use_true_random=False))
def test_ranks_break_ties_between_paths_with_common_prefix(n_steps, rng):
    arcs = [
        (
            3 * layer + state,
            3 * layer + 3 + target,
            rng.choice([1, 1, 3]),
            rng.choice([0, 0, 1]),
        )
        for layer, state, target in product(range(n_steps), range(3), range(3))
    ]
    arcs += [
        (3 * layer + n, 3 * layer + n + 1, 2, 1)
        for layer in (0, n_steps)
        for n in (0, 1)
    ]
    columns = Arcs(*np.array(arcs).T)
    trellis = Trellis(
        np.array([0, n_steps + 1]), np.array([[False, False, True]]), columns
    )
    optimal = [
        min(enumerate_paths(set(arcs), state, {3 * n_steps + 2})) for state in range(3)
    ]
    for state in range(3):
        path, _ = trellis.paths(np.array([state]))
        assert (columns.cost[path].sum(), tuple(columns.label[path])) == optimal[state]
        assert (trellis.ranks[state] < trellis.ranks[0]) == (
            optimal[state][1] < optimal[0][1]
        )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Good day."),
        (5, "assistant", " "),
        (6, "user", "And the"),
    ]
    repair = ConversationRepair.of(
        make_conversations_df(spark, [(7, *turn) for turn in turns])
    )
    assert collect_rows(
        repair.edits().orderBy("place").select("edit", "cost", "fault", "turn")
    ) == [
        ("K", 0, None, 0),
        ("K", 0, None, 1),
        ("D", 3, "duplicate", 1),
        ("I", 2, None, None),
        ("K", 0, None, 2),
        ("D", 3, "blank", 5),
        ("R", 3, "truncated", 6),
    ]
    assert collect_rows(repair.turns().orderBy("turn").select("role", "text"))[2:] == [
        ("assistant", ""),
        ("user", "Good day."),
        ("assistant", "And the"),
    ]
    # KKDRDKI also costs 11 but loses the lexicographic tie-break.
    assert collect_rows(repair.report().drop("repaired_sha256")) == [
        (7, 2, 1, 1, 1, 2, 11, "KKDIKDR")
    ]


def test_all_short_conversations_match_reference(spark):
    turn_types = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""])
    )
    conversations = [
        conv for length in range(1, 4) for conv in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conv in enumerate(conversations)
        for turn, (role, text) in enumerate(conv)
    ]
    report_df = ConversationRepair.of(make_conversations_df(spark, rows)).report()
    assert_same_rows(report_df, reference_reports(rows))


@pytest.mark.parametrize(
    "limits", [{}, {"part_turns": 7}, {"part_turns": 1, "part_bytes": 9}]
)
def test_edge_case_rows_with_and_without_chunking(spark, limits):
    sizes = {None: 20, -(2**63): 300, 2**63 - 1: 1, **{n: n for n in range(1, 16)}}
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in generate_random_conversation(conv_id, size)
    ]
    rows += [*rows[::9], (3, 1, "user", "Été 😀 " * 50_000)]
    expected_ids_df = make_conversations_df(
        spark, [(conv_id,) for conv_id in (*sizes, 99, 99)]
    )
    repair = ConversationRepair.of(make_conversations_df(spark, rows), **limits)
    assert bool(repair.in_parts) == bool(limits)
    assert_same_rows(repair.report(expected_ids_df), reference_reports(rows, [99]))


@pytest.mark.parametrize("part_turns", [100, 1])
def test_later_edits_break_tie_in_custom_grammar(spark, part_turns):
    transitions = (
        (0, "user", 1),
        (1, "assistant", 2),
        (2, "tool", 5),
        (5, "critic", 6),
    )
    transitions += (
        (0, "user", 3),
        (3, "assistant", 4),
        (4, "critic", 7),
        (7, "tool", 6),
    )
    rules = Rules(transitions, final_states=(0, 6), assignable_roles=("critic",))
    rows = [
        (1, n, role, "Yes.") for n, role in enumerate(["user", "assistant", "tool"])
    ]
    repair = ConversationRepair.of(
        make_conversations_df(spark, rows), rules, part_turns
    )
    script = collect_rows(repair.edits().orderBy("place").select("edit", "role"))
    assert script == list(zip("KKIK", ["user", "assistant", "critic", "tool"]))


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    repair = ConversationRepair.of(make_conversations_df(spark, []))
    assert repair.report().collect() == repair.turns().collect() == []
    for invalid_kwargs in ({"insert_cost": 0}, {"final_states": (3,)}):
        with pytest.raises(ValueError):
            Rules(**invalid_kwargs)
