"""Bounded edit distance as a column expression."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
)

from claimstar.llm.frames import let

# Most pairs over the threshold can be rejected within this many characters of their first mismatch.
_PREFILTER_LENGTH = 10


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""

    def binary_search(inputs: Column) -> Column:
        def extend_prefix(prefix_len: Column, step: Column) -> Column:
            is_match = substring(inputs["left"], prefix_len + 1, step) == substring(
                inputs["right"], prefix_len + 1, step
            )
            return when(
                (step <= inputs["most"] - prefix_len) & is_match, prefix_len + step
            ).otherwise(prefix_len)

        exponents = sequence(log2(inputs["most"] + 1).cast("int"), lit(0), lit(-1))
        steps = transform(
            exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
        )
        return aggregate(steps, lit(0), extend_prefix)

    max_prefix_len = least(length(left), length(right))
    return let(
        struct(left.alias("left"), right.alias("right"), max_prefix_len.alias("most")),
        binary_search,
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the character-level Levenshtein distance between two strings is at most ``max_edits``."""
    if not 0 <= max_edits <= 30:
        raise ValueError("a band of 64 bits serves 0 to 30 edits")
    min_len = least(length(left), length(right))

    def check_after_prefix(prefix_len: Column, num_cols: Column) -> Column:
        """Check the distance over ``num_cols`` matrix columns after the common prefix. A partial run is a lower bound."""
        left_chars, right_chars = (
            regexp_extract_all(
                substring(text, prefix_len + 1, num_cols + length(text) - min_len),
                lit("(?s)."),
                0,
            )
            for text in (left, right)
        )
        char_arrays = struct(left_chars.alias("rows"), right_chars.alias("columns"))
        return (
            let(
                char_arrays,
                lambda arrays: _banded_distance(
                    arrays["rows"], arrays["columns"], max_edits
                ),
            )
            <= max_edits
        )

    def check_with_prefilter(prefix_len: Column) -> Column:
        trimmed_len = greatest(
            min_len - prefix_len - common_prefix_length(reverse(left), reverse(right)),
            lit(0),
        )
        is_candidate = check_after_prefix(
            prefix_len, least(min_len - prefix_len, lit(_PREFILTER_LENGTH + max_edits))
        )
        return when(
            is_candidate,
            let(trimmed_len, lambda num_cols: check_after_prefix(prefix_len, num_cols)),
        ).otherwise(False)

    passes_length_filter = F.abs(length(left) - length(right)) <= max_edits
    return when(
        passes_length_filter,
        let(common_prefix_length(left, right), check_with_prefilter),
    ).otherwise(False)


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance between two arrays, or some value above ``max_edits`` if it exceeds that threshold.

    The array sizes must differ by at most ``max_edits``.

    Uses Myers' bit-vector recurrence on a diagonal band, following Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances" (2003). In column j of the distance matrix, bit b represents row
    j - max_edits + b; ``vert_pos`` and ``vert_neg`` mark cells with a delta of +1 or -1 from the cell above.
    The distance is tracked along the diagonal ending in the bottom-right cell, where it is non-decreasing.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    above_matrix_mask = (1 << max_edits) - 1
    diagonal = size(rows) - size(columns)

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def bitwise_nor(*masks: Column) -> Column:
        return bitwise_or(*masks).bitwiseXOR(band_mask)

    def build_state(vert_pos: Column, vert_neg: Column, distance: Column) -> Column:
        return struct(
            vert_pos.alias("rises"), vert_neg.alias("falls"), distance.alias("distance")
        )

    def process_column(state: Column, col_idx: Column) -> Column:
        vert_pos = state["rises"]
        vert_neg = state["falls"]

        def compute_diag_zero(match_mask: Column) -> Column:
            carry_mask = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(
                vert_pos
            )
            return bitwise_or(carry_mask, match_mask, vert_neg).bitwiseAND(band_mask)

        def advance_state(diag_zero: Column) -> Column:
            horiz_pos = bitwise_or(vert_neg, bitwise_nor(diag_zero, vert_pos))
            horiz_neg = diag_zero.bitwiseAND(vert_pos)
            diag_shifted = shiftright(diag_zero, 1)
            distance = state["distance"] + 1 - getbit(diag_zero, diagonal + max_edits)
            return build_state(
                bitwise_or(horiz_neg, bitwise_nor(diag_shifted, horiz_pos)),
                diag_shifted.bitwiseAND(horiz_pos),
                distance,
            )

        match_bits = (
            when(
                get(rows, col_idx - max_edits + bit) == columns[col_idx], 1 << bit
            ).otherwise(0)
            for bit in range(band_width)
        )
        return when(state["distance"] > max_edits, state).otherwise(
            let(let(bitwise_or(*match_bits), compute_diag_zero), advance_state)
        )

    initial_state = build_state(
        lit(band_mask ^ above_matrix_mask).cast("long"),
        lit(above_matrix_mask).cast("long"),
        F.abs(diagonal),
    )
    return aggregate(
        transform(columns, lambda _, col_idx: col_idx), initial_state, process_column
    )["distance"]
