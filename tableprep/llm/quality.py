"""Text quality rules, with results stored in a ledger of per-document failure bitmasks.

Scanning the text is the expensive part of filtering, and tuning thresholds takes many iterations.
:func:`build_ledger` therefore scans each text once and records its metrics and a bit per failed
rule. Policies and ablations then need only the stored ledger, which is a few bytes per document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import explode_rows, concat_flag_names, total
from tableprep.llm.frames import (
    apply_text_udf,
    text_or_empty,
    unwrap_row,
    with_struct_fields,
    wrap_row,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutter_words",
    "n_upper_words",
    "n_digits",
    "n_punctuation",
)
REPEAT_WINDOW = 8

# Character classes used by the metrics, as ASCII bytes.
_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
_PUNCTUATION = b"!\"'()+,-./:;=?@[\\]^_`{}~"


@dataclass(frozen=True)
class Rule:
    """A quality rule, defined by a SQL predicate on the metrics that is true when a text fails.

    Stored ledgers depend on the meaning of ``bit``, so a changed predicate needs a new rule and bit.
    """

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "stutter", "100 * n_stutter_words > 30 * n_words"),
    Rule(4, "shouting", "100 * n_upper_words > 60 * n_words"),
    Rule(5, "few_letters", "2 * (n_symbols + n_digits + n_punctuation) > word_chars"),
    Rule(6, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(7, "word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(8, "digits", "100 * n_digits > 25 * word_chars"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def accepts(self, failed_bits: Column, rules: Sequence[Rule] = RULES) -> Column:
        fatal_bits = failed_bits.bitwiseAND(build_rule_mask(self.fatal, rules))
        minor_bits = failed_bits.bitwiseAND(build_rule_mask(self.minor, rules))
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)


BASE_POLICY = QualityPolicy("v1", fatal=("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "v2",
    fatal=(*BASE_POLICY.fatal, "symbols", "stutter", "shouting", "few_letters"),
    minor=("repeated_lines", "word_length", "digits"),
    tolerated=1,
)


def build_rule_mask(rule_names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(rule_names))


def build_ledger(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` for each full text, plus ``failed_bits`` and ``checked_bits``.

    A null or empty text has all-zero metrics and fails ``too_short``. No shuffle is required.
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in METRIC_COLUMNS)}>"
    return evaluate_rules(
        with_struct_fields(docs, apply_text_udf(measure, text, return_type)), rules
    )


def evaluate_rules(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Recompute a ledger's bitmasks from its metrics, for example to try a new rule."""
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_masks = [
        F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    return ledger.withColumns(
        {
            "failed_bits": sum(failure_masks, F.lit(0).cast("bigint")),
            "checked_bits": F.lit(sum(1 << bit for bit in bits)).cast("bigint"),
        }
    )


def apply_policy(
    ledger: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the names of the ``failed_rules``.

    The job fails if the ledger was built without a rule that the policy requires, because the
    unset bit would otherwise be mistaken for a pass.
    """
    failed_bits = F.col("failed_bits")
    required_mask = build_rule_mask([*policy.fatal, *policy.minor], rules)
    has_required_rules = (
        F.col("checked_bits").bitwiseAND(required_mask) == required_mask
    )
    missing_rule_error = F.raise_error(
        F.lit(f"the ledger lacks a rule of policy {policy.version}")
    )
    return ledger.withColumns(
        {
            "kept": F.when(
                has_required_rules, policy.accepts(failed_bits, rules)
            ).otherwise(missing_rule_error),
            "policy": F.lit(policy.version),
            "failed_rules": concat_flag_names(
                {rule.name: _fails_rule(failed_bits, rule) for rule in rules}
            ),
        }
    )


def filter_accepted(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that the policy accepts, unchanged."""
    ledger = build_ledger(wrap_row(docs, text=text_or_empty(text)))
    return unwrap_row(apply_policy(ledger, policy).filter("kept"))


def compute_rule_ablations(
    ledger: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the effect of removing each rule, one row per ``rule`` even for an empty ledger.

    ``failed`` counts the documents that fail the rule. ``regained`` and ``regained_words`` count
    the additional documents and words the policy would accept without it. ``always_with`` is the
    bitmask of the other rules that fail whenever this one does (null if it never fails). All rules
    share a single aggregation by ``failed_bits``.
    """
    pattern_counts = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failed_bits = F.col("failed_bits")
    rule_stats = []
    for rule in rules:
        other_bits = failed_bits.bitwiseAND(~(1 << rule.bit))
        is_regained = ~policy.accepts(failed_bits, rules) & policy.accepts(
            other_bits, rules
        )
        rule_stats.append(
            {
                "rule": rule.name,
                "failed": total(
                    F.when(_fails_rule(failed_bits, rule), F.col("documents"))
                ),
                "regained": total(F.when(is_regained, F.col("documents"))),
                "regained_words": total(F.when(is_regained, F.col("words"))),
                "always_with": F.bit_and(
                    F.when(_fails_rule(failed_bits, rule), other_bits)
                ),
            }
        )
    return pattern_counts.select(explode_rows(rule_stats))


def compare_policies(
    ledger: DataFrame,
    old_policy: QualityPolicy,
    new_policy: QualityPolicy,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    failed_bits = F.col("failed_bits")
    return ledger.groupBy(
        old_policy.accepts(failed_bits, rules).alias("kept_before"),
        new_policy.accepts(failed_bits, rules).alias("kept_after"),
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))


def _fails_rule(failed_bits: Column, rule: Rule) -> Column:
    return failed_bits.bitwiseAND(1 << rule.bit) != 0


def measure(text: str) -> Mapping[str, int]:
    """Compute the ``METRIC_COLUMNS`` for one text, splitting words on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line. A stutter word
    equals the previous word. A word is uppercase if its ASCII letters are all uppercase.
    """
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line and not line.isspace()]

    def count_chars(characters: bytes) -> int:
        return len(encoded) - len(encoded.translate(None, characters))

    return {
        "n_words": len(words),
        "word_chars": len(text) - count_chars(_WHITESPACE),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": len(lines),
        "n_stutter_words": sum(map(eq, words, islice(words, 1, None))),
        "n_upper_words": sum(map(bytes.isupper, words)),
        "n_digits": count_chars(_DIGITS),
        "n_punctuation": count_chars(_PUNCTUATION),
    }


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    """Count words in repeated n-grams, comparing 64-bit hashes to save memory on long texts."""
    windows = zip(*[islice(words, start, None) for start in range(REPEAT_WINDOW)])
    hashes = np.fromiter(map(hash, windows), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
