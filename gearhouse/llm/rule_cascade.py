"""Quality rules for texts, applied as a cascade that stops at the first rule a text breaks.

Each rule's cost and the share of texts it rejects are measured on a sample. The rules then run in the
order of texts rejected per second, so that cheap rules that reject much spare most texts the dear
ones. The order changes how long the job takes, not which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.staging import bounded_sample, stage

SYMBOLS = "#*$%&|<>"
#: Texts on which the rules are timed.
SAMPLE = 4000


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The words of a text: what stands between white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _covered(windows: Column) -> Column:
    """Words in those 3-word windows whose hash occurs more than once in ``windows``."""
    placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"])
                        | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))

    places = F.transform(_bound(placed, repeated), lambda x: F.array(x["k"], x["k"] + 1, x["k"] + 2))
    return F.size(F.array_distinct(F.flatten(places)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, the first one included."""
    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, k: F.xxhash64(x, F.get(w, k + 1), F.get(w, k + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    return _bound(_bound(words, windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    return _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text and the measures n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words
    of each row of ``docs``; a null text has no words."""
    plain = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    return rows.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(plain) - F.length(F.translate(plain, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _share_above(part: Column, of: Column, percent: int) -> Column:
    return 100 * part > percent * of


#: Rules that any text must keep, by name: true where a text breaks the rule.
BASE_RULES: dict[str, Callable[[], Column]] = {
    "few words": lambda: F.col("n_words") < 50,
    "repeated phrases": lambda: _share_above(F.col("n_repeat_words"), F.col("n_words"), 50),
}
#: Further signs of tables, menus, code, slogans and boilerplate. Letters are counted in the text itself.
RULES: dict[str, Callable[[], Column]] = BASE_RULES | {
    "symbols": lambda: _share_above(F.col("n_symbols"), F.col("n_words"), 10),
    "short words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "repeated lines": lambda: _share_above(F.col("n_dup_lines"), F.size(F.split("text", "\n")), 50),
    "capitals": lambda: _share_above(F.length(F.regexp_replace("text", r"\P{Lu}+", "")), F.col("word_chars"), 50),
    "few letters": lambda: _share_above(F.length(F.regexp_replace("text", r"[\p{L}\p{M}\s]+", "")), F.col("word_chars"), 50),
}


def _seconds(sample: DataFrame, rule: Column) -> tuple[float, int]:
    """(seconds, texts rejected) of a rule on the sample; the second of two runs, which needn't compile."""
    for _ in range(2):
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        seconds = time.perf_counter() - start
    return seconds, rejected


def by_rejection_per_cost(docs: DataFrame, rules: Mapping[str, Callable[[], Column]],
                          key: str = "doc_id", sample: int = SAMPLE) -> list[str]:
    """The names of ``rules``, those first that reject most texts of a sample for their time."""
    rows = stage(bounded_sample(docs, key, sample), "rule-sample")
    idle, _ = _seconds(rows, F.lit(False))
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = _seconds(rows, rule())
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def first_broken_rule(rules: Mapping[str, Callable[[], Column]], order: list[str]) -> Column:
    """The first rule in ``order`` that a row breaks, null if none; later rules aren't computed."""
    cases = F.when(rules[order[0]](), order[0])
    for name in order[1:]:
        cases = cases.when(rules[name](), name)
    return cases


def judged(docs: DataFrame, rules: Mapping[str, Callable[[], Column]] = RULES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the measures, base_failed, kept and
    broken_rule.

    ``base_failed`` tells whether one of ``BASE_RULES`` is broken and ``kept`` whether no rule is;
    both rest on the whole text. Null and empty texts have no words and fail. Rows that repeat an id
    are judged one by one, and other columns of ``docs`` are ignored.
    """
    rows = measured(docs)
    order = by_rejection_per_cost(rows, rules)
    base = [rule() for rule in BASE_RULES.values()]
    return rows.withColumn("broken_rule", first_broken_rule(rules, order)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (base[0] | base[1]).alias("base_failed"), F.col("broken_rule").isNull().alias("kept"), "broken_rule")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules on all documents."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"))
