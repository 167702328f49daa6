"""Document quality rules as one native projection.

The rules are rows of a threshold table. ``quality_rules`` compiles them into
column expressions, so a scan evaluates all of them without leaving the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.llm.texts import documents

_SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in for was on are as by it this from or an at not "
    "der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch "
    "le la les et est de des un une du en que qui dans pour par sur pas au avec "
    "el los las y es del se por con una para su lo al como más o no"
).split()


class Rule(NamedTuple):
    """Keep a text only while ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: Bounds that ordinary prose in the four languages stays well inside.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.04, None),
    Rule("repeated_line_ratio", None, 0.3),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words_in_repeated_windows(hashes: Column, size: int) -> Column:
    """How many words lie in a window of ``size`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash of their words' hashes.
    """

    def covered(positions: Column) -> Column:
        # Positions ascend, so each window adds the words past the end of the last one.
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            positions,
            start,
            lambda seen, at: F.struct(
                (seen["words"] + at + size - F.greatest(at, seen["end"])).alias("words"),
                (at + size).alias("end"),
            ),
        )["words"]

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            covered(_let(F.sort_array(placed), repeated))
        )

    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(h) - size),
            lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))),
        )

    return _let(hashes, lambda h: F.when(F.size(h) <= size, F.lit(0)).otherwise(_let(windows(h), count)))


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count words, characters, symbols, stop words and repeats of every whole text.

    Words are runs of anything but ASCII white space. A line counts as repeated
    if it has a word and equals an earlier line. Stop words count where they stand
    in lower case, without punctuation. A null text counts as empty,
    for which every count is 0.
    """
    texts = documents(docs, id_column, text_column).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return texts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows(F.transform("words", lambda w: F.xxhash64(w)), 5)
        .cast("long")
        .alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS)))
        .cast("long")
        .alias("n_stop_words"),
    )


def quality_rules(
    docs: DataFrame, rules=RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Judge every document by length, repetition and the rules of a threshold table.

    Returns the counts of ``text_measures``; ``base_failed``, true for texts of
    under ten words or with over a fifth of their words in repeated five-word
    windows; ``failed_rules``, the measures that break their bounds; and
    ``kept``, true if nothing failed. Empty and null texts fail.
    """
    measured = text_measures(docs, id_column, text_column)
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    measures = {
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_ratio": per_word("n_stop_words"),
        "repeated_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    broken = []
    for rule in rules:
        outside = F.lit(False)
        if rule.low is not None:
            outside |= measures[rule.measure] < rule.low
        if rule.high is not None:
            outside |= measures[rule.measure] > rule.high
        broken.append(F.when(outside, F.lit(rule.measure)))
    return measured.select(
        "*",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.array_compact(F.array(*broken)).cast("array<string>").alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
