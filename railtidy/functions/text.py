"""SQL expressions for label normalization, match keys and string similarity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from railtidy.functions.sql import literal, literal_list

# The characters with the Unicode White_Space property. A plain ``trim`` removes only U+0020.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class KeyRules:
    """Rules for normalizing spelling variants of a name to a single match key."""

    look_alikes: Mapping[str, str] = field(default_factory=dict)
    ignored_characters: str = ""
    abbreviations: Mapping[str, str] = field(default_factory=dict)
    placeholders: tuple[str, ...] = ("",)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def upper_case(text: str) -> str:
    """Uppercase the text. The collation pins the root locale regardless of the JVM default."""
    return f"collate(upper(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def normalize_label(text: str) -> str:
    """Trim and uppercase the text, preserving inner whitespace and accents."""
    return upper_case(strip_whitespace(text))


def match_key(text: str, rules: KeyRules) -> str:
    """Normalize a name to its match key, or return null if the name is a placeholder."""
    source_chars = "".join(rules.look_alikes) + rules.ignored_characters
    replacement_chars = "".join(rules.look_alikes.values())
    key = f"translate({upper_case(text)}, {literal(source_chars)}, {literal(replacement_chars)})"
    key = f"trim(regexp_replace({key}, {literal(f'[{WHITE_SPACE}]+')}, ' '))"
    for abbreviation, expansion in rules.abbreviations.items():
        key = f"replace({key}, {literal(abbreviation)}, {literal(expansion)})"
    return (
        f"get(array_except(array({key}), array({literal_list(rules.placeholders)})), 0)"
    )


def character_tokens(text: str) -> str:
    """Encode each character as a distinct integer from its code point and occurrence number.

    ``ANNA`` gives "first A, second A, first N, second N", so the multiset intersection of two
    strings' characters reduces to the set intersection of their tokens.
    """
    code_points = f"sort_array(transform(split({text}, ''), letter -> ascii(letter)))"
    token = f"point + {_NUM_CODE_POINTS} * (place + 1 - array_position(points, point))"
    # The outer single-element ``transform`` binds the sorted array so it is evaluated only once.
    return (
        f"transform(array({code_points}), points -> "
        f"transform(points, (point, place) -> {token}))[0]"
    )


def similarity_score(left: str, right: str) -> str:
    """Compute the Dice coefficient of two non-empty strings' character multisets.

    The score is scaled to 0-100 and rounded down.
    """
    # Removing a character shortens a string by its occurrence count times its width in bytes.
    removed_bytes = (
        f"octet_length({t}) - octet_length(replace({t}, letter))" for t in (left, right)
    )
    min_count = f"least({', '.join(removed_bytes)}) DIV octet_length(letter)"
    overlap = f"aggregate(array_distinct(split({left}, '')), 0L, (n, letter) -> n + {min_count})"
    return f"int(200 * {overlap} DIV (length({left}) + length({right})))"
