"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single column expression, so it runs in the JVM without a shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    call_function,
    coalesce,
    concat,
    flatten,
    get,
    instr,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from claimstar.llm.frames import let


@dataclass(frozen=True)
class SecretPattern:
    """A rule that reports the entire ``pattern`` match if capture ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding ``window`` size and the minimum entropy, in ``bits``, that flags a window."""

    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)
ENTROPY = "entropy"

# Hexadecimal, Base32 and Base64 with its URL-safe variant. Random windows average 3.3, 3.8 and 4.2 bits.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^(?!.*(?:[0-9]|[A-Z]{2}))",  # words and identifiers
    r"^[A-Z_]+$",  # constant names
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^(?!.*[a-z0-9]{16})[a-z0-9/_-]+$",  # paths and slugs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i:example|placeholder|changeme|redacted|abcdefgh)|01234567",  # placeholders and sequential characters
)

# Fixed-point scale for entropy sums, so that floating-point error does not accumulate along a string.
_ENTROPY_SCALE = 1 << 30
_SPANS_DDL = "array<struct<start: int, end: int>>"


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    Positions are zero-based code point offsets with exclusive ends. Findings are sorted by start, then by kind
    in ``SECRET_PATTERNS`` order, with ``entropy`` last. An assignment spans its keyword through its value.

    Pattern matches are always reported. In addition, each long run of characters from ``classes`` is an
    entropy candidate unless it contains an ``allow_list`` match. A sliding window scans each single-class run
    within a candidate, and overlapping or adjacent high-entropy windows are merged into one finding.

    Rows are scanned independently, so duplicate rows get identical findings and other columns are ignored.
    A null or empty text has no findings, and empty input returns an empty DataFrame.
    """
    text = coalesce("text", lit(""))
    kinds = [*(rule.kind for rule in SECRET_PATTERNS), ENTROPY]
    spans = [
        *(_find_pattern_spans(text, rule) for rule in SECRET_PATTERNS),
        _find_high_entropy_spans(text, classes, allow_list),
    ]

    def get_sortable_spans(rank: int) -> Column:
        return transform(
            spans[rank],
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                span["end"].alias("end"),
            ),
        )

    def to_finding(span: Column) -> Column:
        kind = lit(kinds)[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = sort_array(
        concat(*(get_sortable_spans(rank) for rank in range(len(kinds))))
    )
    return docs.withColumn("secrets", transform(sorted_spans, to_finding))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    escaped_chars = "".join(
        rf"\x{{{ord(character):x}}}" for character in sorted(set(alphabet))
    )
    return f"[{escaped_chars}]{{{min_length},}}"


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would copy it for every element."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(levels, values.cast("array<int>"), add_shifted)


def _find_regex_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``start`` and ``end`` of each leftmost, non-overlapping match and the ``value`` of its ``group``.

    Spark does not expose the match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def build_match(match: Column, end: Column) -> Column:
        return struct(
            match.alias("value"), (end - length(match)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = let(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            _prefix_sums,
        )
        spans = zip_with(matches, ends, build_match)
        if group:
            values = regexp_extract_all(text, lit(pattern), group)
            spans = zip_with(
                spans, values, lambda match, value: match.withField("value", value)
            )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    return F.filter(
        _find_regex_matches(text, rule.pattern, rule.group),
        lambda match: length(match["value"]) >= rule.shortest,
    )


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    candidate_pattern = _build_run_pattern(
        "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    candidates = _find_regex_matches(text, candidate_pattern)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(allow_pattern)
        )

    def scan_candidate(candidate: Column, char_class: CharacterClass) -> Column:
        def scan_run(run: Column) -> Column:
            symbols = transform(
                split(run["value"], ""),
                lambda char: instr(lit(char_class.alphabet), char) - 1,
            )
            return let(
                symbols,
                lambda arr: _find_high_entropy_windows(
                    arr, candidate["start"] + run["start"], char_class
                ),
            )

        runs = _find_regex_matches(
            candidate["value"],
            _build_run_pattern(char_class.alphabet, char_class.window),
        )
        return flatten(transform(runs, scan_run))

    spans = transform(
        candidates,
        lambda candidate: concat(*(scan_candidate(candidate, c) for c in classes)),
    )
    # Pack each span into a long so array_distinct can use hashing to deduplicate spans found by several classes.
    packed = transform(
        flatten(spans),
        lambda span: shiftleft(span["start"].cast("long"), 32) + span["end"],
    )
    return transform(
        array_distinct(packed),
        lambda span: _span(
            shiftright(span, 32).cast("int"), span.bitwiseAND(0x7FFFFFFF).cast("int")
        ),
    )


def _find_high_entropy_windows(
    symbols: Column, base_offset: Column, char_class: CharacterClass
) -> Column:
    """Return the merged high-entropy windows in a symbol array that starts at ``base_offset`` in the text.

    A window of w symbols with counts c has entropy log2(w) - sum(c * log2(c)) / w. Each step changes two
    counts, so the sum is updated incrementally with two deltas from a lookup table.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _ENTROPY_SCALE)
        for count in range(window + 2)
    ]
    term_deltas = array(
        *(
            lit(terms[count + 1] - terms[count]).cast("long")
            for count in range(window + 1)
        )
    )
    max_total = (
        round(window * (math.log2(window) - char_class.bits) * _ENTROPY_SCALE) + window
    )

    def to_state(counts: Column, total: Column, closed: Column, last: Column) -> Column:
        return struct(
            counts.alias("counts"),
            total.alias("total"),
            closed.alias("closed"),
            last.alias("last"),
        )

    def get_spans(acc: Column) -> Column:
        return when(acc["last"].isNull(), acc["closed"]).otherwise(
            concat(acc["closed"], array(acc["last"]))
        )

    def slide_window(acc: Column, pos: Column) -> Column:
        entering = symbols[pos]
        leaving = coalesce(get(symbols, pos - window), lit(-1))
        counts = transform(
            acc["counts"],
            lambda count, i: count
            + (i == entering).cast("int")
            - (i == leaving).cast("int"),
        )
        leaving_delta = when(
            leaving >= 0, term_deltas[acc["counts"][leaving] - 1]
        ).otherwise(0)
        net_delta = when(
            entering != leaving, term_deltas[acc["counts"][entering]] - leaving_delta
        ).otherwise(0)
        start = base_offset + pos + 1 - window
        end = base_offset + pos + 1
        return let(
            acc["total"] + net_delta,
            lambda total: when(
                (pos < window - 1) | (total > max_total),
                to_state(counts, total, acc["closed"], acc["last"]),
            )
            .when(
                acc["last"]["end"] >= start,
                to_state(
                    counts, total, acc["closed"], _span(acc["last"]["start"], end)
                ),
            )
            .otherwise(to_state(counts, total, get_spans(acc), _span(start, end))),
        )

    empty_state = to_state(
        array_repeat(lit(0), len(char_class.alphabet)), lit(0), array(), lit(None)
    )
    initial_state = empty_state.cast(
        f"struct<counts: array<int>, total: long, closed: {_SPANS_DDL}, last: struct<start: int, end: int>>"
    )
    return aggregate(
        sequence(lit(0), size(symbols) - 1), initial_state, slide_window, get_spans
    )
