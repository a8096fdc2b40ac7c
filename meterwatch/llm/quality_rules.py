"""Quality rules on words, symbols, stop words and lines, compiled into one projection.

A table of thresholds says which statistics of a text must lie in which range. All statistics come from
built-in functions over one split of the text, so a text is judged in the scan that reads it.

Words are runs of characters other than ``\\x20\\x09-\\x0D``. A null text has no words. Texts of under
``MIN_WORDS`` words, or of which more than half lies in three-word passages that occur twice or more,
always fail. Each row gives a row; columns besides the two named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
SPACE = " \t\n\x0b\x0c\r"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from has in is it not of on or that the this to was were with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du elle en est et il la le les pas pour que qui sur un une
    como con de del el en es la las los no para por que se su un una y
""".split()

#: By statistic: the least and the greatest value of a text that is kept.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "chars_per_word": (2.0, 15.0),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.01, None),
    "dup_line_share": (None, 0.5),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word passage that occurs twice or more, the first time included.

    Each passage becomes its hash and its position. Once these are sorted, equal passages are neighbours.
    """

    def neighbours(passages: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(passages, i)["hash"], F.lit(False))
        twice = F.filter(passages, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def passages(words: Column) -> Column:
        at = lambda i: F.get(words, i)
        passage = lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("hash"), i.alias("at"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), passage))

    return F.when(F.size(words) >= 4, let(passages(words), neighbours)).otherwise(0)


def statistics(text: Column) -> Column:
    """All statistics of a text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    stop_words = [form + end for w in sorted({*STOP_WORDS}) for form in (w, w.capitalize()) for end in ("", ",", ".")]

    def measure(v: Column) -> Column:
        return F.struct(
            F.size(v["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(v["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(v["lines"]).cast("long").alias("n_lines"),
            (F.size(v["lines"]) - F.size(F.array_distinct(v["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(v["words"]).cast("long").alias("n_repeat_words"),
            F.size(F.filter(v["words"], lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
        )

    return let(F.struct(words.alias("words"), lines.alias("lines")), measure)


def compile_thresholds(thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """Whether a row's statistics lie in all ranges; a ratio of nothing to nothing is 0."""
    ratios = {
        "chars_per_word": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stop_word_share": ("n_stop_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
    }
    passed = F.lit(True)
    for name, (least, most) in thresholds.items():
        part, whole = ratios[name]
        value = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        passed &= F.lit(True) if least is None else value >= least
        passed &= F.lit(True) if most is None else value <= most
    return passed


def judge(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, the statistics, ``base_failed`` and ``kept``."""
    found = docs.select(F.col(key), statistics(F.col(text)).alias("s")).select(key, "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_thresholds(thresholds))
