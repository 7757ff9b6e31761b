"""Word, symbol and repetition counts computed with only built-in Spark functions.

Each count is linear in the text length, or O(n log n) where words are sorted. Lambdas never
reference outer columns, since Spark may re-evaluate such a column for every array element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.corpus import WORD_PATTERN, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_counts(texts: DataFrame) -> DataFrame:
    """Add a `words` column and the following counts, derived from a non-null `text` column:

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters that are in `SYMBOLS`;
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = texts.withColumns({"words": words(text), "lines": lines})
    windowed = tokenized.withColumn("windows", _sorted_windows(F.col("words")))
    counts = (
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, f"[{SYMBOLS}]", "")),
        F.size("lines") - F.size(F.array_distinct("lines")),
        _count_repeated_words(F.col("windows")),
    )
    counts_by_name = {
        name: count.cast("long")
        for name, count in zip(COUNT_COLUMNS, counts, strict=True)
    }
    return windowed.withColumns(counts_by_name).drop("lines", "windows")


def _sorted_windows(word_array: Column) -> Column:
    """Return sliding word windows with their `start`, sorted so that duplicates are adjacent."""
    n_windows = F.greatest(F.size(word_array) - (WINDOW_WORDS - 1), F.lit(1))
    shifted = [
        F.slice(word_array, n + 1, n_windows).alias(f"word{n}")
        for n in range(WINDOW_WORDS)
    ]
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_windows).alias("start"))
    )


def _count_repeated_words(windows: Column) -> Column:
    def get_repeated_positions(window: Column, next_window: Column) -> Column:
        is_duplicate = F.lit(True)
        for n in range(WINDOW_WORDS):
            is_duplicate &= window[f"word{n}"] == next_window[f"word{n}"]
        positions = [
            w["start"] + n for w in (window, next_window) for n in range(WINDOW_WORDS)
        ]
        return F.when(is_duplicate, F.array(*positions)).otherwise(F.array())

    repeated_positions = F.zip_with(
        windows, F.slice(windows, 2, F.size(windows)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(repeated_positions)))
