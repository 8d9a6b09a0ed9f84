"""Quality rules whose limits adapt to each language and source.

Every text gets a few measures. Mergeable quantile sketches of each measure are
built per language and source in one aggregation; a source with few texts takes
the merged sketch of its language. A text fails where a measure lies far above
the upper quartile of its own kind, so that no fixed cutoff has to fit all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import map_texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long"
_UPPER = bytes(range(65, 91))
#: Adaptive measures: what is shared out, and how much of it, as a count, any text may have by chance (one run of words twice).
SHARES = {
    "symbols": ("n_symbols", "word_chars", 0),
    "capitals": ("n_upper", "word_chars", 0),
    "marks": ("n_marks", "n_words", 0),
    "repeats": ("n_repeat_words", "n_words", 2 * WINDOW),
    "lines": ("n_dup_lines", "n_words", 0),
}
#: Stands in for the interquartile range of a source whose texts are almost alike.
LEAST_RANGE = 0.01


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that the text holds twice or more, the first one included."""
    grams = list(zip(*(words[i:] for i in range(window))))
    seen: dict[tuple, int] = {}
    twice = [i for i, g in enumerate(grams) if seen.setdefault(g, i) != i]
    if not twice:
        return 0
    marked = np.zeros(len(words) + 1, np.int64)
    for i in {*twice, *(seen[grams[i]] for i in twice)}:
        marked[i] += 1
        marked[i + window] -= 1
    return int((marked.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if line in lines:
            repeated += 1
        elif line.strip(SPACES):
            lines.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeated,
        repeated_words(words),
        len(data) - len(data.translate(None, _UPPER)),
        text.count("!") + text.count("?"),
    )


def with_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the measures of each whole text; a null text has no words and zeros throughout."""
    names = [f.split()[0] for f in MEASURES.split(", ")]
    return map_texts(docs, lambda: lambda texts: dict(zip(names, zip(*map(measure, texts)))), MEASURES, keep)


def _share(name: str) -> Column:
    part, whole, chance = SHARES[name]
    return F.when(F.col(whole) > 0, F.greatest(F.col(part) - chance, F.lit(0)) / F.col(whole)).otherwise(0.0)


def limits(measured: DataFrame, shared_weight: int = 20, reach: float = 4.0) -> DataFrame:
    """One row per language and source with the largest share that passes, for each adaptive measure.

    A limit is the upper quartile plus ``reach`` interquartile ranges. That of the
    whole language weighs as much as ``shared_weight`` texts of the source. The
    result has as many rows as there are sources, however many texts they hold.
    """
    kinds = ["lang", "source"]
    long = measured.where("n_words > 0").groupBy(*kinds)
    sketches = long.agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(_share(s)).alias(s) for s in SHARES])
    whole = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(s).alias(f"all_{s}") for s in SHARES])
    own = sketches.join(whole.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))

    def of(sketch):
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + reach * F.greatest(high - low, F.lit(LEAST_RANGE))

    def limit(s):
        return ((F.col("n") * of(s) + shared_weight * of(f"all_{s}")) / (F.col("n") + shared_weight)).alias(f"max_{s}")

    return own.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *map(limit, SHARES))


def judge(measured: DataFrame) -> DataFrame:
    """The measured rows with ``base_failed`` and ``kept``.

    Base rules fail texts under 10 words and those with over a fifth of repeated
    words; the adaptive limits fail more. Null languages and sources are kinds of
    their own.
    """
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for s in SHARES:
        within = within & F.coalesce(_share(s) <= F.col(f"max_{s}"), F.lit(True))
    judged = measured.join(limits(measured), same, "left").withColumn("base_failed", base)
    return judged.withColumn("kept", ~F.col("base_failed") & within).drop("of_lang", "of_source", *[f"max_{s}" for s in SHARES])


def keep_passing(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose text passes all rules.

    Texts travel with their measures, so no join by id is needed and repeated or
    missing ids do no harm.
    """
    renamed = docs.select(*[F.col(f"`{c}`").alias(f"__{i}") for i, c in enumerate(docs.columns)], "lang", "source", "text")
    judged = judge(with_measures(renamed, [f"__{i}" for i in range(len(docs.columns))] + ["lang", "source"]))
    return judged.where("kept").select(*[F.col(f"__{i}").alias(c) for i, c in enumerate(docs.columns)])
