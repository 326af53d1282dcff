"""Statistics of labelled documents, as models learn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.statistics import MORE_COUNTS, text_statistics

# Shares and means that do not depend on a text's length.
RATIOS = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(n_upper + n_lower, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / n_lines",
    "words_per_line": "n_words / n_lines",
    "log_words": "ln(1 + n_words)",
}
FEATURES = list(RATIOS)
# What ``with_features`` adds and ``drop_features`` removes.
PASSING = [*MORE_COUNTS, *RATIOS]


def with_features(df: DataFrame, text: Column) -> DataFrame:
    """Add the statistics of ``text`` and the features derived from them.

    They replace columns of the same names.
    """
    measured = df.withColumn("_stats", text_statistics(text))
    names = measured.schema["_stats"].dataType.names
    measured = measured.withColumns({name: F.col(f"_stats.{name}") for name in names}).drop("_stats")
    return measured.withColumns({name: F.expr(formula) for name, formula in RATIOS.items()})


def drop_features(df: DataFrame) -> DataFrame:
    """Remove what ``with_features`` added, but for the five base counts."""
    return df.drop(*PASSING)
