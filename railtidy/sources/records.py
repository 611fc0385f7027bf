"""Parse delimited text into records and fields, using the same grammar for files of any size.

A quote opens a field only at the start of that field; elsewhere it is a literal character. Inside
a quoted field, a doubled quote is an escaped quote and line breaks are part of the value. The field
closes at the next unescaped quote, however far away. It is *malformed* if there is no such quote,
or if that quote is followed by anything other than a separator or line ending. Only the first line
of a record with a malformed field is rejected, and parsing resumes on the next line.

Resuming does not require a second pass. Any quote opened within the lines of a failed parse fails
at the same position, so each of those lines can be treated independently.

Two stray quotes can also form a valid quoted field, which *fuses* all records between them into
one. The grammar cannot detect this, but several of the lines will have a full record's field count.

Both readers return ``file_path``, ``line_no`` (the 1-based line where a record or malformed line
starts), ``text``, and ``is_header`` (true for the first row of each file). Empty lines are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from railtidy.functions.sql import case_when, literal
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import Lookup
from railtidy.operators.ordering import with_lag
from railtidy.sources.scratch import checkpoint

UNCLOSED_QUOTE = "quote is not closed at the end of a field"
TEXT_AFTER_QUOTE = "text follows a closing quote"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_SINGLE_LINE_QUOTED_PATTERN = r'(?:[^"\n]++|"")*+'
_LINE_END_PATTERN = r"(?![^\n])"
_EMPTY_LINE_VALUES = r"('', '\r')"
_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")


def _matches_expr(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(f'^{pattern}')})"


def strip_trailing_cr(text: str) -> str:
    """Return SQL that strips the trailing carriage return from a line or record."""
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


@dataclass(frozen=True)
class CsvGrammar:
    """Line-level regex patterns and record-level SQL expressions for a given separator."""

    sep: str

    @property
    def _sep(self) -> str:
        return f"\\x{{{ord(self.sep):x}}}"

    @property
    def _field(self) -> str:
        return rf'(?:"{_SINGLE_LINE_QUOTED_PATTERN}"|(?!")[^{self._sep}\n]*+)'

    @property
    def _last_fields(self) -> str:
        return rf"(?:{self._sep}{self._field})*+\r?+{_LINE_END_PATTERN}"

    @property
    def opening(self) -> str:
        """Pattern for a line that starts a record and ends inside a quoted field."""
        return f'(?:{self._field}{self._sep})*+"{_SINGLE_LINE_QUOTED_PATTERN}{_LINE_END_PATTERN}'

    @property
    def continuing(self) -> str:
        """Pattern for a line that starts in a quoted field and ends in the same or a later one."""
        return f'{_SINGLE_LINE_QUOTED_PATTERN}(?:{_LINE_END_PATTERN}|"{self._sep}{self.opening})'

    @property
    def closing(self) -> str:
        """Pattern for a line that starts inside a quoted field and completes a valid record."""
        return f'{_SINGLE_LINE_QUOTED_PATTERN}"{self._last_fields}'

    def fault(self, text: str) -> str:
        """Return SQL for the parse error in a reader's ``text``, or null for a valid record."""
        trivially_valid = rf"""NOT contains({text}, '"') OR contains({text}, '\n')"""
        return case_when(
            [
                (
                    f"{trivially_valid} OR {_matches_expr(text, self._field + self._last_fields)}",
                    "NULL",
                ),
                (_matches_expr(text, self.opening), literal(UNCLOSED_QUOTE)),
                ("true", literal(TEXT_AFTER_QUOTE)),
            ]
        )

    def n_full_lines(self, text: str, n_fields: int) -> str:
        """Return SQL that counts lines with enough separators for a full record (at least one)."""
        n_separators = f"length(line) - length(replace(line, {literal(self.sep)}))"
        is_full = f"{n_separators} >= {max(n_fields - 1, 1)}"
        return rf"size(filter(split({text}, '\n'), line -> {is_full}))"

    def fields(self, text: str) -> str:
        """Return SQL that splits a record into unquoted fields. Unclosed quotes are kept as is."""
        stripped = strip_trailing_cr(text)
        field_pattern = literal(
            f'{self._sep}((?:"{_QUOTED_TEXT_PATTERN}")?[^{self._sep}]*)'
        )
        unquote_pattern = literal(f'(?s)^(?:"({_QUOTED_TEXT_PATTERN})")?(.*)')
        unquoted = (
            f"""if(startswith(f, '"'), replace(regexp_extract(f, {unquote_pattern}, 1), '""', '"') """
            f"|| regexp_extract(f, {unquote_pattern}, 2), f)"
        )
        raw_fields = (
            f"regexp_extract_all({literal(self.sep)} || {stripped}, {field_pattern})"
        )
        simple_split = f"split({stripped}, {literal(self.sep if self.sep.isalnum() else f'\\{self.sep}')})"
        return f"""if(contains({text}, '"'), transform({raw_fields}, f -> {unquoted}), {simple_split})"""


def _finalize_records(records: DataFrame) -> DataFrame:
    non_empty_df = records.filter(f"text NOT IN {_EMPTY_LINE_VALUES}")
    return project(
        non_empty_df,
        ["file_path", "line_no", "text"],
        {"is_header": "line_no = header_no"},
    )


def _cut(text: str, grammar: CsvGrammar) -> str:
    """Return SQL for an array of the record or malformed line starting at each line of ``text``."""
    multiline_pattern = (
        rf"{grammar.opening}(?:\n{grammar.continuing})*+(?:\n{grammar.closing})?+"
    )
    run_pattern = literal(
        rf'([^"\n]*+{_LINE_END_PATTERN}|{multiline_pattern}|[^\n]*+)\n?+'
    )
    # Pad with an empty string per continuation line so that array positions map to line numbers.
    padded_record = r"array_prepend(array_repeat('', size(split(run, '\n')) - 1), run)"
    is_closed = _matches_expr(r"substring_index(run, '\n', -1)", grammar.closing)
    lines = case_when(
        [
            (r"NOT contains(run, '\n')", "array(run)"),
            (is_closed, padded_record),
            ("true", r"split(run, '\n')"),
        ]
    )
    return (
        f"flatten(transform(regexp_extract_all({text}, {run_pattern}), run -> {lines}))"
    )


def split_fused(records: DataFrame, grammar: CsvGrammar, n_fields: int) -> DataFrame:
    """Treat records with multiple full-width lines as malformed and reparse from their 2nd line."""
    is_fused = rf"contains(text, '\n') AND {grammar.n_full_lines('text', n_fields)} > 1"
    first_line = r"substring_index(text, '\n', 1)"
    remainder = r"substring(text, instr(text, '\n') + 1)"
    texts = f"if({is_fused}, array_prepend({_cut(remainder, grammar)}, {first_line}), array(text))"
    exploded_df = records.selectExpr(
        "file_path",
        "line_no",
        "if(is_header, line_no, 0) AS header_no",
        f"posexplode({texts}) AS (place, text)",
    )
    return _finalize_records(assign(exploded_df, {"line_no": "line_no + place"}))


def split_whole_files(files: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Split files that were each read as a single ``value`` into records, without a shuffle."""
    text = f"if(startswith(value, {_BYTE_ORDER_MARK}), substring(value, 2), value)"
    leading_newlines = rf"regexp_extract({text}, {literal(r'^(?:\r?\n)*+')}, 0)"
    split_df = files.selectExpr(
        "_metadata.file_path",
        rf"length(replace({leading_newlines}, '\r')) + 1 AS header_no",
        f"{_cut(text, grammar)} AS texts",
    )
    exploded_df = split_df.selectExpr(
        "file_path", "header_no", "posexplode(texts) AS (place, text)"
    )
    return _finalize_records(assign(exploded_df, {"line_no": "place + 1L"}))


def _compose_quote_states(
    transitions: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add ``after_outside`` and ``after_inside``, the cumulative quote state per initial state.

    Each row holds its own transition in ``from_outside`` and ``from_inside``, where true means it
    ends inside quotes. A transition resets, preserves or toggles the state, so only the last reset
    and the toggles after it matter.
    """
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    parity_df = assign(
        transitions,
        {"flipped": f"count_if(from_outside > from_inside) {window} % 2 = 1"},
    )
    last_reset = f"last(if(from_outside = from_inside, from_inside != flipped, NULL), true) {window}"
    return assign(
        parity_df,
        {
            "after_outside": f"coalesce({last_reset}, false) != flipped",
            "after_inside": f"coalesce({last_reset}, true) != flipped",
        },
    ).drop("flipped")


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``block``, ``text``, ``line_no`` and the file's ``header_no``."""
    indexed_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS id",
        "value AS text",
    )
    # Checkpoint to keep the blocks and IDs stable; a second scan might assign them differently.
    lines = checkpoint(indexed_df)
    block_aggs = {
        "n": "count(*)",
        "first": "min(id)",
        "filled": f"min(if(text IN {_EMPTY_LINE_VALUES}, NULL, id))",
    }
    blocks = assign(
        aggregate(lines, ["file_path", "block"], block_aggs),
        {
            "shift": "sum(n) OVER (PARTITION BY file_path ORDER BY block) - n - first + 1"
        },
    )
    header = {"header_no": "min(filled + shift) OVER (PARTITION BY file_path)"}
    offsets = Lookup.of(project(blocks, ["file_path", "block", "shift"], header))
    joined_df = offsets.join_to(lines, ["file_path", "block"], "inner")
    return project(
        joined_df,
        ["file_path", "block", "text", "header_no"],
        {"line_no": "id + shift"},
    )


def _find_multiline_record_lines(lines: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Map each ``line_no`` in a multiline record to the record's ``first`` line number."""
    patterns = {
        "opens": grammar.opening,
        "goes_on": grammar.continuing,
        "closes": grammar.closing,
    }
    line_types = project(
        lines.filter("""contains(text, '"')"""),
        ["file_path", "block", "line_no"],
        {
            line_type: _matches_expr("text", pattern)
            for line_type, pattern in patterns.items()
        },
    )
    # A line that invalidates the quoted field it starts in is reparsed as starting outside quotes.
    transitions = {
        "from_outside": "opens",
        "from_inside": "goes_on OR (opens AND NOT closes)",
    }
    line_states = checkpoint(
        _compose_quote_states(
            assign(line_types, transitions), "file_path, block", "line_no"
        )
    )
    exit_states = {
        f"from_{state}": f"max_by(after_{state}, line_no)"
        for state in ("outside", "inside")
    }
    blocks = _compose_quote_states(
        aggregate(line_states, ["file_path", "block"], exit_states),
        "file_path",
        "block",
    )
    entry_state = (
        "lag(after_outside, 1, false) OVER (PARTITION BY file_path ORDER BY block)"
    )
    entry_states = Lookup.of(
        project(blocks, ["file_path", "block"], {"entered_inside": entry_state})
    )

    ends_inside = "if(entered_inside, after_inside, after_outside)"
    previous_state = (
        f"lag({ends_inside}) OVER (PARTITION BY file_path, block ORDER BY line_no)"
    )
    states = assign(
        entry_states.join_to(line_states, ["file_path", "block"], "inner"),
        {"was_inside": f"coalesce({previous_state}, entered_inside)"},
    )
    # Keep lines that open or close a candidate record; each closing line then follows its opener.
    boundaries = states.filter(
        "if(was_inside, closes OR (opens AND NOT goes_on), opens)"
    )
    boundaries = project(
        boundaries, ["file_path", "line_no"], {"is_last": "was_inside AND closes"}
    )
    line_ranges = with_lag(
        checkpoint(boundaries), ["file_path"], ["line_no"], "line_no", "first"
    )
    explode_range = "explode(sequence(first, line_no)) AS line_no"
    return line_ranges.filter("is_last").selectExpr("file_path", explode_range, "first")


def assemble_records_from_lines(text_df: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Assemble records from files that were read line by line, one block per task.

    Each line containing a quote defines a state transition for both possible starting states. The
    transitions are composed within each block and then across blocks, without shuffling any text.
    """
    lines = _add_line_numbers(text_df)
    multiline_lookup = Lookup.of(_find_multiline_record_lines(lines, grammar))
    single_line_df, multiline_df = (
        multiline_lookup.join_to(lines, ["file_path", "line_no"], how)
        for how in ("anti", "inner")
    )
    concat_lines = (
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')"
    )
    assembled_df = aggregate(
        multiline_df, ["file_path", "header_no", "first"], {"text": concat_lines}
    )
    return _finalize_records(single_line_df).union(
        _finalize_records(assembled_df.withColumnRenamed("first", "line_no"))
    )
