"""Detect credentials in text using only Spark built-in functions, in a single pass with no shuffle.

Three regex rules cover well-known formats. In addition, a long run of key characters is reported if any sliding
window reaches the entropy threshold for its character class, unless the run matches the allow-list.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from cartlake.llm.columns import (
    characters,
    find_all,
    let,
    locate_all,
    quoted_col,
    with_struct_fields,
)


@dataclass(frozen=True)
class Rule:
    """Regex rule that reports matches of `pattern` whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags runs of `alphabet` in which any `window` consecutive characters reach `min_bits`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

# About 97% of random strings one window long reach these entropy thresholds. Recall is higher for longer strings.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 16, 2.8),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 16, 3.2),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Known false positives: numbers, UUIDs, word-based names and paths, alphabet sequences, placeholders, checksums.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]{1,4}+(?![^/_-])|[/_+-])++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"^sha(?:1|256|384|512)-",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` column to `docs`: an array of `kind`, `start` and `end` structs (code points, end exclusive).

    Findings are sorted by start, then by the order of `RULES` and `classes`. Findings of different kinds may overlap.
    A rule finding spans the full match. Candidates containing a match for an `allow_list` pattern are excluded from
    entropy findings, but rule findings are always reported. Null and empty texts have no findings, and long texts
    are not truncated. Rows are processed independently, so duplicates are preserved.
    """
    text = coalesce(quoted_col(text_column).cast("string"), lit(""))
    findings = [_rule_findings(text, rule, rank) for rank, rule in enumerate(RULES)]
    if classes:
        findings.append(_entropy_findings(text, classes, allow_list))
    secrets = transform(
        sort_array(concat(*findings)),
        lambda finding: struct(
            *(finding[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy (bits) over all windows of a run of `alphabet`, or null if it is too short.

    A window's entropy is log2(window) - sum(c * log2(c)) / window over its character counts c. Sliding the window
    changes two counts, so the sum is updated incrementally instead of being recomputed.
    """
    count_terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = lit(
        [0.0, *(curr - prev for prev, curr in zip(count_terms, count_terms[1:]))]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = codes[index]
            outgoing = coalesce(get(codes, index - window), lit(-1))
            counts = transform(
                acc.counts,
                lambda count, code: count
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            increment = term_deltas[
                acc.counts[incoming] + (incoming != outgoing).cast("int")
            ]
            total = (
                acc.total
                + increment
                - term_deltas[coalesce(get(acc.counts, outgoing), lit(0))]
            )
            return make_state(
                counts, total, when(index >= window - 1, least(acc.least, total))
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            transform(codes, lambda _, index: index), initial_state, slide_window
        ).least

    codes = transform(
        characters(run), lambda character: position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - let(codes, compute_min_total) / window


def _finding_struct(match: Column, rank: int, kind: Column) -> Column:
    return struct(
        match.start.alias("start"),
        lit(rank).alias("rank"),
        match.end.alias("end"),
        kind.alias("kind"),
    )


def _rule_findings(text: Column, rule: Rule, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(locate_all(text, rule.pattern), is_long_enough)
    return transform(
        matches, lambda match: _finding_struct(match, rank, lit(rule.kind))
    )


def _entropy_findings(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Find high-entropy runs over the combined alphabets, labeling each with the first class that flags it."""

    def is_allowed(value: Column) -> Column:
        return (
            value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else lit(False)
        )

    def label_if_high_entropy(candidate: Column, charset: CharacterClass) -> Column:
        def is_likely_secret(run: Column) -> Column:
            return ~is_allowed(run) & (
                peak_entropy(run, charset.alphabet, charset.window) >= charset.min_bits
            )

        return when(
            exists(
                find_all(
                    candidate, _build_run_pattern(charset.alphabet, charset.window)
                ),
                is_likely_secret,
            ),
            charset.kind,
        )

    def classify_match(match: Column) -> Column:
        kind = when(
            ~is_allowed(match.value),
            coalesce(
                *(label_if_high_entropy(match.value, charset) for charset in classes)
            ),
        )
        return _finding_struct(match, len(RULES), kind)

    pattern = _build_run_pattern(
        "".join(charset.alphabet for charset in classes),
        min(charset.window for charset in classes),
    )
    return F.filter(
        transform(locate_all(text, pattern), classify_match),
        lambda finding: finding.kind.isNotNull(),
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex that matches maximal runs of at least `min_length` characters from `alphabet`."""
    char_class = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_class}){char_class}{{{min_length},}}+"
