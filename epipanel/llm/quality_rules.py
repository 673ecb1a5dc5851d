"""Quality rules for texts: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over the words and lines of one
text, and every rule bounds one measure, so the whole table becomes a single
``select`` without user functions or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "[ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine einer für im ist mit nicht sich und von zu "
    "au ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "como con del el es las lo los más no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds of one measure; a text outside them fails the rule of that name."""

    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        value = F.col(self.measure)
        low = F.lit(False) if self.least is None else value < self.least
        high = F.lit(False) if self.most is None else value > self.most
        return low | high


RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=2.5, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("duplicate_line_ratio", most=0.3),
    Rule("ellipsis_line_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("repeated_word_ratio", most=0.5),
)


def _repeated_words() -> Column:
    """Number of words that lie in a window seen twice or more, each counted once.

    ``_hashes`` holds each window's hash. Most texts have no repeated window,
    which a set of the hashes tells. In the others, equal windows stand side
    by side once sorted, and the gaps between their starting places, in order,
    add up to the words that they cover.
    """
    placed = "sort_array(transform(_hashes, (hash, at) -> struct(hash, at)))"
    again = "filter(w, (x, i) -> x.hash <=> get(w, i - 1).hash OR x.hash <=> get(w, i + 1).hash)"
    starts = f"aggregate(array({placed}), array(0), (none, w) -> sort_array(transform({again}, x -> x.at)))"
    covered = f"transform(s, (at, i) -> least({WINDOW}, coalesce(get(s, i + 1) - at, {WINDOW})))"
    words = f"aggregate(array({starts}), 0L, (n, s) -> aggregate({covered}, 0L, (m, c) -> m + c))"
    return F.expr(f"IF(size(array_distinct(_hashes)) = size(_hashes), 0L, {words})")


def measure_texts(rows: DataFrame) -> DataFrame:
    """Every count of the texts in (id, text), as (id, counts)."""
    blank_free = F.array_remove(F.split("_text", BLANK + "+"), "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    # Equal windows get equal hashes; two different ones of a text of a million words share a
    # 64-bit hash in fewer than one of ten million texts.
    following = ", ".join(f"get(_words, i + {k})" for k in range(1, WINDOW))
    hashes = f"""slice(
        transform(_words, (word, i) -> xxhash64(word, {following})), 1, greatest(size(_words) - {WINDOW - 1}, 0)
    )"""
    found = (
        rows.withColumn("_text", F.coalesce("text", F.lit("")))
        .withColumns({"_words": blank_free, "_lines": lines})
        .withColumn("_hashes", F.expr(hashes))
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_ellipsis_lines": F.size(F.filter("_lines", lambda line: line.rlike("(\\.\\.\\.|…)[ \\t-\\r]*$"))),
        "n_bullet_lines": F.size(F.filter("_lines", lambda line: line.rlike("^[ \\t-\\r]*[•*‣-]"))),
        "n_repeat_words": _repeated_words(),
    }
    # Filters on the counts stop at a generator. Passed on, they would count each text again for every use.
    measures = F.struct(*(value.cast("bigint").alias(name) for name, value in counts.items()))
    return found.select("id", F.inline(F.array(measures)))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text by ``rules``; returns (id, counts, ratios, ``failed``, ``kept``).

    ``failed`` names the measures out of bounds, in the order of the table,
    and ``kept`` is true if there is none. A word is a run of characters other
    than space and the control characters 9 to 13; lines without a word don't
    count. A null text counts as empty, and a ratio over no words or lines is
    0. One row comes out for each row that goes in, whatever its id; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    ratios = {
        "mean_word_length": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"),
        "stop_word_ratio": share("n_stop_words", "n_words"),
        "duplicate_line_ratio": share("n_dup_lines", "n_lines"),
        "ellipsis_line_ratio": share("n_ellipsis_lines", "n_lines"),
        "bullet_line_ratio": share("n_bullet_lines", "n_lines"),
        "repeated_word_ratio": share("n_repeat_words", "n_words"),
    }
    judged = measure_texts(rows).withColumns(ratios)
    failed = F.array_compact(F.array(*(F.when(rule.broken(), F.lit(rule.measure)) for rule in rules)))
    return (
        judged.withColumn("failed", failed.cast("array<string>"))
        .withColumn("kept", F.size("failed") == 0)
        .withColumnRenamed("id", id_col)
    )
