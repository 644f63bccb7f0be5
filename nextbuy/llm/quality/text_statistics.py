"""Document-level text statistics computed with built-in Spark functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.corpus import let, text_or_empty

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "dup_line_chars",
)

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]+"
_CAPITALS = r"\p{Lu}+"
_REPEAT_WIDTH = 3


def with_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the counts below for ``text``. Null text is treated as empty.

    * ``n_words``: tokens delimited by ASCII whitespace; ``word_chars``: their total length in code points.
    * ``n_symbols``: the characters ``#*$%&|<>``; ``n_capitals``: uppercase letters.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``dup_line_chars``: their total length in code points.
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    text = text_or_empty()
    tokenised_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias(
            "lines"
        ),
        _count_matching_chars(text, _SYMBOLS).alias("n_symbols"),
        _count_matching_chars(text, _CAPITALS).alias("n_capitals"),
    )
    tokenised_df = tokenised_df.withColumns(
        {
            "runs": _sorted_trigrams(F.col("words")),
            "distinct_lines": F.array_distinct("lines"),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": _total_length("words"),
        "n_dup_lines": F.size("lines") - F.size("distinct_lines"),
        "n_repeat_words": _count_repeated_words(F.col("runs")),
        "dup_line_chars": _total_length("lines") - _total_length("distinct_lines"),
    }
    return tokenised_df.select(
        "carried.*",
        *[counts.get(name, F.col(name)).cast("bigint").alias(name) for name in COUNTS],
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))


def _total_length(array_col: str) -> Column:
    return F.length(F.array_join(array_col, ""))


def _sorted_trigrams(words: Column) -> Column:
    """Every run of three words with the place where it begins, sorted so that equal runs are neighbours."""
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WIDTH + 1, F.lit(0))
    )

    def build_trigram(word: Column, position: Column) -> Column:
        trigram = F.concat_ws(
            " ", word, *[words[position + offset] for offset in range(1, _REPEAT_WIDTH)]
        )
        return F.struct(trigram.alias("run"), position.alias("place"))

    return F.sort_array(F.transform(start_words, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(entry: Column, index: Column) -> Column:
        return (entry["run"] == F.get(trigrams, index - 1)["run"]) | (
            entry["run"] == F.get(trigrams, index + 1)["run"]
        )

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = F.transform(
            positions,
            lambda position, i: F.least(
                position - F.get(positions, i - 1), F.lit(_REPEAT_WIDTH)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda total, n: total + n)

    return let(
        F.sort_array(F.filter(trigrams, is_repeated)["place"]), count_covered_words
    )
