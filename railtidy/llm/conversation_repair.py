"""Repair conversations with the minimum-cost edits that make their role sequence valid.

Each node of the edit graph pairs the number of turns consumed with a state of the role automaton,
and each arc is an edit: Delete, Insert, Keep or Rerole. A repair is a path through the graph, and
its *audit* string is the sequence of its edits' initials. :mod:`railtidy.llm.trellis` finds the
minimum-cost repair, breaking ties by the lexicographically smallest audit string.

A typical conversation is shuffled once and repaired whole. A long one is split into parts, each
summarized by its cost and audit rank for every pair of entry and exit states. The summaries form a
second trellis, whose shortest path fixes the boundary states used to repair each part independently.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railtidy.functions.sql import literal
from railtidy.llm.arrays import (
    lengths_to_bounds,
    dense_group_ids,
    to_list_array,
    concat_ranges,
)
from railtidy.llm.conversations import (
    MAX_PART_BYTES,
    MAX_PART_TURNS,
    collect_turns,
    split_by_size,
)
from railtidy.llm.corpus import limit_arrow_batch_size, build_lookup
from railtidy.llm.trellis import Arcs, Trellis
from railtidy.operators.frames import aggregate, assign, project, union_all
from railtidy.operators.lookup import hint_shuffle_join
from railtidy.sources.scratch import stage

_EDIT_OPS = "DIKR"
_FAULTS = ("blank", "duplicate", "truncated")
_BLANK, _DUPLICATE, _TRUNCATED, _SOUND = range(4)
_REPORT_METRICS = ("gaps", *_FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_LAST_CHAR_EXPR = (
    f"right(trim(TRAILING {literal(_WHITE_SPACE)} FROM text), 1) AS ending"
)
_REPORT_BATCH_SIZE = 1000

_EDIT_SCRIPT_SCHEMA = (
    "conv_id BIGINT, place BIGINT, edit STRING, cost BIGINT, fault STRING, turn BIGINT, "
    "given_role STRING, role STRING, text STRING"
)


@dataclass(frozen=True)
class Rules:
    """The valid role sequences and the cost of each edit.

    ``moves`` lists the (state, role, next state) transitions of an automaton that starts in state 0
    and may be nondeterministic. Roles are matched by their first character. By default, a valid
    conversation is either empty or an optional system turn followed by one or more user/assistant
    pairs.
    """

    moves: tuple[tuple[int, str, int], ...] = (
        (0, "system", 1),
        (0, "user", 2),
        (1, "user", 2),
        (2, "assistant", 3),
        (3, "user", 2),
    )
    final_states: tuple[int, ...] = (0, 3)
    assignable_roles: tuple[str, ...] = ("user", "assistant")
    delete_cost: int = 3
    insert_cost: int = 2
    rerole_cost: int = 2
    truncated_cost: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.delete_cost, self.insert_cost, self.rerole_cost) < 1
            or self.truncated_cost < 0
        ):
            raise ValueError("Every change must cost at least 1")
        if 0 not in self.final_states:
            raise ValueError(
                "The empty conversation must be legal, so that a repair always exists"
            )

    @property
    def n_states(self) -> int:
        return 1 + max(max(state, next_state) for state, _, next_state in self.moves)

    @property
    def is_final(self) -> np.ndarray:
        return np.isin(np.arange(self.n_states), self.final_states)

    @property
    def neighbours(self) -> set[tuple[str, str]]:
        """The pairs of role initials allowed in consecutive turns."""
        return {
            (role[0], next_role[0])
            for _, role, target_state in self.moves
            for state, next_role, _ in self.moves
            if state == target_state
        }

    @property
    def edits(self) -> list[tuple[str, int, str | None, int]]:
        """All arc types, as (edit initial, state, resulting role, next state) tuples."""
        assignable_moves = [
            move for move in self.moves if move[1] in self.assignable_roles
        ]
        return [
            *(("D", state, None, state) for state in range(self.n_states)),
            *(("K", *move) for move in self.moves),
            *((edit, *move) for edit in "IR" for move in assignable_moves),
        ]


def _as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class _EditGraphs:
    """Edit graphs for a batch of parts, with one layer before each turn and one after the last."""

    def __init__(
        self, parts: pa.ListArray, goal_mask: np.ndarray, rules: Rules
    ) -> None:
        self._turns, self._rules = parts.flatten(), rules
        self._sizes = _as_numpy(parts.value_lengths())
        self._faults = self._first_faults()
        self._bounds = lengths_to_bounds(self._sizes + 1)
        *arcs, self._kinds = map(np.concatenate, zip(*self._edit_arcs()))
        self._arcs = Arcs(*arcs)
        self.trellis = Trellis(self._bounds, goal_mask, self._arcs)

    def _first_faults(self) -> np.ndarray:
        content_ids = dense_group_ids(self._turns.field("digest"))
        part_idx = np.repeat(np.arange(len(self._sizes)), self._sizes)
        _, first_idx = np.unique(
            part_idx * len(content_ids) + content_ids, return_index=True
        )
        is_duplicate = np.ones(len(content_ids), bool)
        is_duplicate[first_idx] = _as_numpy(self._turns.field("seen"))[first_idx]
        last_char = self._turns.field("ending")
        is_blank = pc.equal(last_char, "")
        is_complete = pc.is_in(last_char, pa.array(list(".!?")))
        conditions = [_as_numpy(is_blank), is_duplicate, ~_as_numpy(is_complete)]
        return np.select(conditions, [_BLANK, _DUPLICATE, _TRUNCATED], _SOUND)

    def _edit_arcs(self) -> Iterator[list[np.ndarray]]:
        rules = self._rules
        n_states = self._rules.n_states
        turn_layers = concat_ranges(self._bounds[:-1], self._sizes)
        penalty = np.zeros(self._bounds[-1], np.int64)
        penalty[turn_layers[self._faults == _TRUNCATED]] = rules.truncated_cost
        can_keep = self._faults >= _TRUNCATED
        for arc_type, (edit, state, role, next_state) in enumerate(rules.edits):
            if edit == "D":
                layers, cost = turn_layers, rules.delete_cost
            elif edit == "I":
                layers = np.arange(self._bounds[-1])
                cost = rules.insert_cost
            else:
                has_role = _as_numpy(pc.starts_with(self._turns.field("role"), role[0]))
                layers = turn_layers[can_keep & (has_role == (edit == "K"))]
                cost = penalty[layers] + rules.rerole_cost * (edit == "R")
            endpoints = (
                layers * n_states + state,
                (layers + (edit != "I")) * n_states + next_state,
            )
            yield np.broadcast_arrays(
                *endpoints, 1 + _EDIT_OPS.index(edit), cost, arc_type
            )

    def script(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the edits along each part's shortest path from its ``entry`` state."""
        path, bounds = self.trellis.paths(_as_numpy(batch["entry"]))
        part_idx = np.repeat(np.arange(len(batch)), np.diff(bounds))
        edit_ops, _, roles, _ = zip(*self._rules.edits)
        edit = pa.array(edit_ops).take(self._kinds[path])
        is_insert = _as_numpy(pc.equal(edit, "I"))
        turn_idx = pa.array(
            self._arcs.source[path] // self._rules.n_states - part_idx, mask=is_insert
        )
        original_role = self._turns.field("role").take(turn_idx)
        new_role = pa.array(roles, original_role.type).take(self._kinds[path])
        return pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(part_idx),
                "place": concat_ranges(_as_numpy(batch["part"]) << 32, np.diff(bounds)),
                "edit": edit,
                "cost": self._arcs.cost[path],
                "fault": pa.array([*_FAULTS, None]).take(self._faults).take(turn_idx),
                "turn": self._turns.field("turn").take(turn_idx),
                "given_role": original_role,
                "role": pc.if_else(pc.equal(edit, "K"), original_role, new_role),
                "text": self._turns.field("text").take(turn_idx).fill_null(""),
            }
        )


def _repair_parts(
    batches: Iterator[pa.RecordBatch], rules: Rules
) -> Iterator[pa.RecordBatch]:
    """Yield each part's edit script. A part with a null ``exit`` may end in any final state."""
    for batch in filter(len, batches):
        exit_states = _as_numpy(batch["exit"].fill_null(-1))[:, None]
        goal_mask = np.where(
            exit_states < 0, rules.is_final, exit_states == np.arange(rules.n_states)
        )
        yield _EditGraphs(batch["turns"], goal_mask, rules).script(batch)


def _summarize_parts(
    batches: Iterator[pa.RecordBatch], rules: Rules
) -> Iterator[pa.RecordBatch]:
    """Yield each part's ``costs`` and audit ``ranks``, indexed by exit state, then entry state."""
    n_states = rules.n_states
    for part in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        copies = part["turns"].take([0] * n_states)
        trellis = _EditGraphs(copies, np.eye(n_states, dtype=bool), rules).trellis
        summary = part.drop_columns("turns")
        for name, values in (("costs", trellis.costs), ("ranks", trellis.ranks)):
            entry_values = values.reshape(n_states, -1)[:, :n_states].ravel()
            summary = summary.append_column(
                name, to_list_array(entry_values, [0, n_states**2])
            )
        yield summary


def _find_boundary_states(summaries: pa.Table, rules: Rules) -> pa.Table:
    """Return each part's entry and exit states in the optimal repair of one conversation."""
    summaries, n_states = summaries.sort_by("part"), rules.n_states
    costs, ranks = (
        pc.list_flatten(summaries[name]).to_numpy() for name in ("costs", "ranks")
    )
    part_idx, exits, entries = np.unravel_index(
        np.arange(len(costs)), (len(summaries), n_states, n_states)
    )
    arcs = Arcs(
        part_idx * n_states + entries,
        (part_idx + 1) * n_states + exits,
        ranks + 1,
        costs,
    )
    trellis = Trellis(np.array([0, len(summaries) + 1]), rules.is_final[None], arcs)
    path, _ = trellis.paths(np.zeros(1, np.int64))
    part_keys = summaries.select(["conv_id", "part"])
    return part_keys.append_column("entry", [entries[path]]).append_column(
        "exit", [exits[path]]
    )


def _assign_boundary_states(turns_df: DataFrame, rules: Rules) -> DataFrame:
    """Group the turns of long conversations into parts and add ``entry`` and ``exit`` states."""
    agg_exprs = {"first_part": "min(part)", "last_part": "max(part)"}
    duplicate_lookup = build_lookup(
        aggregate(turns_df, ["key", "digest"], agg_exprs).filter(
            "first_part < last_part"
        )
    )
    seen_expr = "coalesce(part > first_part, false) AS seen"
    parts_df = stage(
        collect_turns(
            duplicate_lookup.join_to(turns_df, ["key", "digest"]),
            seen_expr,
            _LAST_CHAR_EXPR,
        ),
        "parts",
    )

    def find_states(summaries: pa.Table) -> pa.Table:
        return _find_boundary_states(summaries, rules)

    key_schema = "conv_id BIGINT, part BIGINT"
    key_expr = "struct(conv_id, part) AS key"
    summaries_df = parts_df.mapInArrow(
        partial(_summarize_parts, rules=rules),
        f"{key_schema}, costs ARRAY<BIGINT>, ranks ARRAY<BIGINT>",
    )
    states_df = summaries_df.groupBy("conv_id").applyInArrow(
        find_states, f"{key_schema}, entry BIGINT, exit BIGINT"
    )
    state_lookup = build_lookup(states_df.selectExpr(key_expr, "entry", "exit"))
    return state_lookup.join_to(
        parts_df.selectExpr(key_expr, "*"), ["key"], "inner"
    ).drop("key")


def _build_conversation_report(
    edit_script: Iterable[dict], allowed_pairs: set[tuple[str, str]]
) -> tuple:
    """Compute one conversation's ``_REPORT_METRICS``, audit and digest, streaming turn by turn."""
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for row in edit_script:
        audit.append(ord(row["edit"]))
        counts["cost"] += row["cost"]
        counts[row["fault"]] += 1
        if row["turn"] is not None:
            counts["gaps"] += (
                0 if prev_turn is None else max(row["turn"] - prev_turn - 1, 0)
            )
            prev_turn = row["turn"]
        if row["edit"] != "I":
            pair = (prev_initial, row["given_role"][:1])
            counts["illegal"] += prev_initial is not None and pair not in allowed_pairs
            prev_initial = pair[1]
        if row["edit"] != "D":
            digest.update(f"{separator}{row['role']}:{row['text']}".encode())
            separator = "\n"
    return (
        *(counts[name] for name in _REPORT_METRICS),
        audit.decode(),
        digest.hexdigest(),
    )


def _build_report_batches(
    batches: Iterator[pa.RecordBatch], rules: Rules
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(b.to_pylist() for b in batches)
    allowed_pairs = rules.neighbours
    scripts = groupby(rows, itemgetter("conv_id"))
    reports = (
        (conv_id, *_build_conversation_report(script, allowed_pairs))
        for conv_id, script in scripts
    )
    numeric_fields = [(name, pa.int64()) for name in ("conv_id", *_REPORT_METRICS)]
    schema = pa.schema(
        [*numeric_fields, ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    for chunk in batched(reports, _REPORT_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), schema)


@dataclass(frozen=True)
class ConversationRepair:
    """The minimum-cost repair of each conversation, with ties broken by the smallest audit string.

    Each turn is flagged with the first fault that applies: ``blank`` (only ASCII whitespace),
    ``duplicate`` (the same role and text occurred earlier) or ``truncated`` (does not end in one of
    ``.!?``). Blank and duplicate turns are always deleted.

    A null role or text is replaced with a single space, and rows with a null ``conv_id`` form one
    conversation. Turns are sorted by ``turn`` (nulls first), then by role, text prefix and digest,
    so a duplicate row follows its original. Texts and conversations may be of any length, extra
    columns are ignored regardless of their names, and empty input produces empty results.
    """

    whole: DataFrame
    in_parts: tuple[DataFrame, ...]
    rules: Rules

    @classmethod
    def of(
        cls,
        conversations: DataFrame,
        rules: Rules = Rules(),
        part_turns: int = MAX_PART_TURNS,
        part_bytes: int = MAX_PART_BYTES,
    ) -> ConversationRepair:
        """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        Conversations that exceed ``part_turns`` or ``part_bytes`` are split across tasks. Splitting
        does not affect the cost or the audit string.
        """

        def repair(parts_df: DataFrame) -> DataFrame:
            return parts_df.mapInArrow(
                partial(_repair_parts, rules=rules), _EDIT_SCRIPT_SCHEMA
            )

        limit_arrow_batch_size(conversations.sparkSession)
        short_df, long_df = split_by_size(conversations, part_turns, part_bytes)
        boundary_exprs = {"entry": "0L", "exit": "bigint(NULL)"}
        whole = repair(
            assign(
                collect_turns(short_df, "false AS seen", _LAST_CHAR_EXPR),
                boundary_exprs,
            )
        )
        in_parts = (
            ()
            if long_df is None
            else (repair(_assign_boundary_states(long_df, rules)),)
        )
        return cls(whole, in_parts, rules)

    def edits(self) -> DataFrame:
        """Return one row per edit: ``conv_id``, ascending ``place``, ``edit`` initial and ``cost``.

        ``turn``, ``given_role`` and ``fault`` describe the input row, if there is one. ``role`` is
        null for deleted turns, and ``text`` is empty for inserted turns.
        """
        return union_all([self.whole, *self.in_parts])

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, a new ascending ``turn``, ``role``, ``text``."""
        retained_df = self.edits().filter("edit != 'D'")
        return retained_df.selectExpr("conv_id", "place AS turn", "role", "text")

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, or per distinct ``conv_id`` in ``expected_df`` if given.

        Each row counts the ``gaps`` in turn numbers, each fault type and the ``illegal`` role
        transitions. It also has the ``cost``, the ``audit`` string and ``repaired_sha256``, the
        digest of the ``role:text`` lines. An expected conversation with no rows is reported as
        empty. SHA-256 cannot be computed in parallel, so this is the only operation that streams
        a long conversation through a single task.
        """
        sorted_dfs = (
            edits_df.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            for edits_df in self.in_parts
        )
        numeric_schema = ", ".join(
            f"{name} BIGINT" for name in ("conv_id", *_REPORT_METRICS)
        )
        report_df = union_all(
            edits_df.mapInArrow(
                partial(_build_report_batches, rules=self.rules),
                f"{numeric_schema}, audit STRING, repaired_sha256 STRING",
            )
            for edits_df in (self.whole, *sorted_dfs)
        )
        if expected_df is None:
            return report_df
        key_expr = "struct(bigint(conv_id) AS conv_id) AS key"
        keyed_report_df = hint_shuffle_join(
            report_df.selectExpr(key_expr, "* EXCEPT (conv_id)")
        )
        joined_df = (
            expected_df.selectExpr(key_expr)
            .distinct()
            .join(keyed_report_df, "key", "left")
        )
        defaults = dict.fromkeys(_REPORT_METRICS, "0") | {
            "audit": "''",
            "repaired_sha256": "sha2('', 256)",
        }
        fill_exprs = {
            name: f"coalesce({name}, {value})" for name, value in defaults.items()
        }
        return project(joined_df, [], {"conv_id": "key.conv_id", **fill_exprs})
