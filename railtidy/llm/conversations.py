"""Collect conversation turns in order, split into parts small enough for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtidy.llm.corpus import build_lookup, sanitize_text
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.ordering import with_position

MAX_PART_TURNS = 4096
MAX_PART_BYTES = 4 << 20

# Unlike the full text, these columns are small enough to sample for range partition boundaries.
_TURN_SORT_KEYS = ("turn", "role", "opening", "digest")


def split_by_size(
    conversations: DataFrame,
    part_turns: int = MAX_PART_TURNS,
    part_bytes: int = MAX_PART_BYTES,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations within both limits, and those of oversized ones or None.

    Each turn has ``conv_id``, ``turn``, ``role`` and ``text``, a null-safe join ``key`` that wraps
    the id, a ``digest`` of role and text, and a ``part`` number, which is 0 for unsplit
    conversations. A null role or text is replaced with a single space.
    """
    text_exprs = {
        name: f"if({name} IS NULL, ' ', {sanitize_text(name)})"
        for name in ("role", "text")
    }
    numeric_exprs = {name: f"bigint({name})" for name in ("conv_id", "turn")}
    derived_exprs = {
        "key": "struct(conv_id)",
        "opening": "left(text, 64)",
        "digest": "unhex(sha2(concat_ws(':', length(role), role, text), 256))",
    }
    turns_df = assign(
        project(conversations, [], numeric_exprs | text_exprs), derived_exprs
    )
    size_ratios = f"count(*) / {part_turns}, sum(octet_length(text)) / {part_bytes}"
    sizes_df = aggregate(
        turns_df, ["key"], {"n_parts": f"ceil(greatest({size_ratios}))"}
    )
    long_lookup = build_lookup(sizes_df.filter("n_parts > 1"))
    short_df = project(
        long_lookup.join_to(turns_df, ["key"], "anti"), turns_df.columns, {"part": "0L"}
    )
    if long_lookup.is_empty:
        return short_df, None
    long_df = with_position(
        long_lookup.join_to(turns_df, ["key"], "inner"), ["key"], _TURN_SORT_KEYS
    )
    return short_df, project(
        long_df, turns_df.columns, {"part": "position DIV ceil(size / n_parts)"}
    )


def collect_turns(turns_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Collect a ``turns`` array per ``conv_id`` and ``part``, with ``extra_exprs`` as added fields.

    Turns are sorted by ``turn`` (nulls first), then by role, text prefix and digest.
    """
    turn_struct = f"struct({', '.join([*_TURN_SORT_KEYS, *extra_exprs])}, text)"
    return aggregate(
        turns_df,
        ["conv_id", "part"],
        {"turns": f"sort_array(collect_list({turn_struct}))"},
    )
