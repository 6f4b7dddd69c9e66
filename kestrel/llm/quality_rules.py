"""Quality filtering by a learned decision list.

``with_statistics`` counts simple properties of each whole text in one scan.
``learn_rules`` covers the rejected documents of a labelled sample one rule at
a time: a rule grows by the threshold that gains most, loses conditions that do
not help on rows it was not grown on, and is kept if nearly all it covers there
is rejected.  ``verdict`` turns the list into one ordered conditional
expression that Spark evaluates with its other columns.

Null and empty texts have no words, so every count is 0 and every ratio 0.
Rows without a label are not learned from; with no rejected rows the list is
empty and rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import (
    WHITESPACE,
    counts_per_text,
    mixed,
    ngram_hashes,
    slices,
    text_bytes,
    with_columns,
    word_bounds,
    word_hashes,
    word_table,
)

#: Words in a window whose repetition within a text counts.
REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
)
#: What rules may test, as expressions over the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}

WORDS = word_table(WHITESPACE, lower=False)
LINES = word_table(b"\n", lower=False)


def _flags(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


#: Bytes that begin a character other than white space.
WORD_CHARS = ~_flags(WHITESPACE + bytes(range(0x80, 0xC0)))
SYMBOLS = _flags(b"#*$%&|<>")
UPPER = _flags(bytes(range(65, 91)))
DIGITS = _flags(b"0123456789")
MARKS = _flags(b"!?=~^_+@\\/{}[]")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``STATISTICS`` of each whole text (bigint).

    n_words counts runs of characters other than white space, word_chars their
    characters; n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts words inside eight-word windows that occur twice or
    more in the text.  Columns of these names in ``docs`` are replaced.
    """
    kept = docs.drop(*STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            columns = [pa.array(x, pa.int64()) for x in statistics(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], [*batch.schema.names, *STATISTICS]
            )

    added = ", ".join(f"{name} long" for name in STATISTICS)
    return kept.mapInArrow(measure, with_columns(kept.schema, added))


def statistics(texts: pa.Array) -> list[np.ndarray]:
    """The ``STATISTICS`` of some texts, one array for each."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_bounds(data, offsets, WORDS)
    words = word_hashes(data, starts, ends, WORDS)
    n_lines, n_dup_lines = _lines(data, offsets, starts)
    return [
        np.diff(firsts),
        counts_per_text(data, offsets, WORD_CHARS),
        counts_per_text(data, offsets, SYMBOLS),
        n_dup_lines,
        _repeated_words(words, firsts),
        n_lines,
        counts_per_text(data, offsets, UPPER),
        counts_per_text(data, offsets, DIGITS),
        counts_per_text(data, offsets, MARKS),
    ]


def _lines(data, offsets, word_starts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier one."""
    starts, ends, _ = word_bounds(data, offsets, LINES)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    row = np.searchsorted(offsets, starts, side="right") - 1
    keys = word_hashes(data, starts, ends, LINES) ^ mixed(row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    total = np.bincount(row, minlength=len(offsets) - 1)
    return total, total - np.bincount(row[first], minlength=len(offsets) - 1)


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Words of each text inside a window that occurs twice or more in it."""
    windows = ngram_hashes(words, REPEAT_WINDOW)
    at = np.arange(len(windows))
    row = np.searchsorted(firsts, at, side="right") - 1
    whole = at + REPEAT_WINDOW <= firsts[row + 1]
    at, row = at[whole], row[whole]
    keys = windows[whole] ^ mixed(row.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + REPEAT_WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(edges)[: len(words)] > 0)])
    return inside[firsts[1:]] - inside[firsts[:-1]]


@dataclass(frozen=True)
class Rule:
    """Reject if every condition (feature, ``>`` or ``<``, threshold) holds."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        held = np.ones(len(next(iter(values.values()))), bool)
        for name, sign, threshold in self.conditions:
            held &= values[name] > threshold if sign == ">" else values[name] < threshold
        return held

    def column(self) -> Column:
        held = F.lit(True)
        for name, sign, threshold in self.conditions:
            held &= F.expr(f"({FEATURES[name]}) {sign} {threshold!r}D")
        return held

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {at:.4g}" for name, sign, at in self.conditions)


def learn_rules(
    measured: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    precision: float = 0.98,
    max_rules: int = 12,
) -> list[Rule]:
    """Rules that reject what ``labels`` (doc_id, quality) marks 0.

    Learns from about ``max_rows`` labelled documents, chosen by a hash of
    doc_id.  ``precision`` is the least share of rejected documents among those
    that a rule covers outside the rows it was grown on.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (
        measured.join(F.broadcast(sample), "doc_id")
        .select("quality", *(F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()))
        .toPandas()
    )
    values = {name: rows[name].to_numpy() for name in FEATURES}
    return cover(values, rows["quality"].to_numpy() == 0, precision, max_rules)


def cover(
    values: dict[str, np.ndarray], reject: np.ndarray, precision: float, max_rules: int
) -> list[Rule]:
    """Sequential covering of the ``reject`` rows by rules over ``values``."""
    rules: list[Rule] = []
    left = np.ones(len(reject), bool)
    grown_on = np.arange(len(reject)) % 3 != 0
    while len(rules) < max_rules and (left & reject & grown_on).any():
        rule = _prune(_grow(values, reject, left & grown_on), values, reject, left & ~grown_on)
        covered = rule.covers(values) & left
        held_out = covered & ~grown_on
        if not rule.conditions or held_out.sum() < 3 or reject[held_out].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _grow(values, reject, rows, max_conditions: int = 3) -> Rule:
    """Add the threshold of most information gain until only rejected rows are covered."""
    rule = Rule(())
    while len(rule.conditions) < max_conditions and (rows & ~reject).any():
        before = np.log2(max(1, (rows & reject).sum()) / max(1, rows.sum()))
        best, best_gain = None, 1e-9
        for name, column in values.items():
            points = np.unique(np.quantile(column[rows], np.linspace(0, 1, 65)))
            for threshold in (points[1:] + points[:-1]) / 2:
                for sign, held in ((">", column > threshold), ("<", column < threshold)):
                    covered = rows & held
                    n_reject = (covered & reject).sum()
                    if n_reject:
                        gain = n_reject * (np.log2(n_reject / covered.sum()) - before)
                        if gain > best_gain:
                            best, best_gain = (name, sign, float(threshold)), gain
        if best is None:
            break
        rule = Rule((*rule.conditions, best))
        rows = rows & Rule((best,)).covers(values)
    return rule


def _prune(rule: Rule, values, reject, rows) -> Rule:
    """Drop last conditions while that does not lower the rule's worth on ``rows``."""

    def worth(conditions) -> float:
        covered = Rule(conditions).covers(values) & rows
        n_reject = (covered & reject).sum()
        return (2 * n_reject - covered.sum()) / max(1, covered.sum())

    conditions = rule.conditions
    while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
        conditions = conditions[:-1]
    return Rule(conditions)


def verdict(rules: list[Rule]) -> Column:
    """The first rule that holds, as text; null where none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.column(), F.lit(str(rule))).otherwise(found)
    return found


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
