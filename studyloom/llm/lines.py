"""Column expressions for manipulating lines of text and checking edit distance."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The automaton state uses (edits + 1) * (2 * edits + 2) bits and must fit in a signed 64-bit integer.
MAX_EDITS = 4

_UTF32_BYTES = 4


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, _let(F.split(text, "\n"), join_remaining)
    ).otherwise(text)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 for constant-time character access."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def count_code_points(code_points: Column) -> Column:
    """Count the characters in a value encoded by ``to_code_points``."""
    return (F.length(code_points) / _UTF32_BYTES).cast("int")


def slice_code_points(code_points: Column, start: Column, count: Column) -> Column:
    """Return ``count`` characters of a ``to_code_points`` value from zero-based index ``start``."""
    return F.substring(code_points, start * _UTF32_BYTES + 1, count * _UTF32_BYTES)


def within_edit_distance(left: Column, right: Column, edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``edits``.

    The common prefix and suffix are skipped. The remainder runs through a bit-parallel automaton
    that tracks only the diagonals within ``edits`` of the main diagonal.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits must be between 0 and {MAX_EDITS}")
    encoded_pair = F.array(to_code_points(left), to_code_points(right))
    return _let(
        encoded_pair, lambda pair: _code_points_within_distance(pair[0], pair[1], edits)
    )


def _code_points_within_distance(left: Column, right: Column, edits: int) -> Column:
    left_len = count_code_points(left)
    right_len = count_code_points(right)
    min_len = F.least(left_len, right_len)
    len_diff = right_len - left_len

    def prefixes_match(count: Column) -> Column:
        return slice_code_points(left, F.lit(0), count) == slice_code_points(
            right, F.lit(0), count
        )

    def suffixes_match(count: Column) -> Column:
        left_suffix = slice_code_points(left, left_len - count, count)
        return left_suffix == slice_code_points(right, right_len - count, count)

    def get_remaining_positions(prefix_len: Column) -> Column:
        suffix_start = left_len - _binary_search_max(
            suffixes_match, min_len - prefix_len
        )
        return F.array_remove(
            F.sequence(prefix_len - 1, suffix_start - 1), prefix_len - 1
        )

    positions = _let(
        _binary_search_max(prefixes_match, min_len), get_remaining_positions
    )
    return F.when(
        F.abs(len_diff) <= edits,
        _automaton_accepts(left, right, positions, len_diff, edits),
    ).otherwise(False)


def _automaton_accepts(
    left: Column, right: Column, positions: Column, len_diff: Column, edits: int
) -> Column:
    """Run the automaton over ``positions`` in ``left`` and check it ends on diagonal ``len_diff``.

    The state has one row of bits per edit count. Bit ``d + edits`` of a row is set if that many
    edits can turn the ``n`` characters read from ``left`` into ``n + d`` characters of ``right``.
    """
    row_width = 2 * edits + 2
    all_rows_mask = sum(1 << row_width * n_edits for n_edits in range(edits + 1))
    band_mask = all_rows_mask * ((1 << row_width - 1) - 1)

    def apply_insertions(state: Column) -> Column:
        return _bitwise_or_all(
            *(F.shiftleft(state, (row_width + 1) * count) for count in range(edits + 1))
        )

    def advance_state(state: Column, pos: Column) -> Column:
        left_char = slice_code_points(left, pos, F.lit(1))
        match_mask = sum(
            F.when(
                left_char == slice_code_points(right, pos + bit - edits, F.lit(1)),
                all_rows_mask << bit,
            )
            .otherwise(0)
            .cast("long")
            for bit in range(row_width - 1)
        )
        reachable = apply_insertions(state)
        substitutions = F.shiftleft(reachable, row_width)
        deletions = F.shiftleft(reachable, row_width - 1)
        next_state = _bitwise_or_all(
            reachable.bitwiseAND(match_mask), substitutions, deletions
        ).bitwiseAND(band_mask)
        return F.when(state == 0, state).otherwise(next_state)

    def is_accepting(state: Column) -> Column:
        shifted_state = F.call_function(
            "shiftright", apply_insertions(state), len_diff + edits
        )
        return shifted_state.bitwiseAND(all_rows_mask) != 0

    return F.aggregate(
        positions, F.lit(1 << edits).cast("long"), advance_state, is_accepting
    )


def _binary_search_max(predicate: Callable[[Column], Column], limit: Column) -> Column:
    """Find the largest count up to ``limit`` satisfying ``predicate``, by bitwise binary search."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    top_bit = F.length(F.bin(limit)) - 1
    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), try_set_bit)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _bitwise_or_all(*values: Column) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), values)
