"""Helpers for missing strings and ``;``-delimited purchase histories. Text is never trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextbuy.config import MISSING, SEPARATOR

# Strings that spreadsheets and data tools use for missing values in CSV fields.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def fill_missing(text: Column | str) -> Column:
    """Replace null with ``NA``."""
    return F.coalesce(text, F.lit(MISSING))


def normalise_missing(text: Column) -> Column:
    """Replace nulls and exact matches of ``MISSING_MARKERS`` with ``NA``."""
    return F.when(~text.isin(*MISSING_MARKERS), text).otherwise(MISSING)


def split_history(history: Column | str) -> Column:
    """Split a history into non-empty tokens, oldest first. A null history becomes the single token ``NA``."""
    return F.array_remove(F.split(fill_missing(history), SEPARATOR), "")


def last_token(history: Column | str) -> Column:
    """Return the substring after the last separator, or the whole string if there is no separator."""
    return F.substring_index(history, SEPARATOR, -1)


def drop_last_token(history: Column | str) -> Column:
    """Return the substring before the last separator, or an empty string if there is no separator."""
    return F.left(history, F.length(history) - F.length(last_token(history)) - 1)


def repeat_token(token: Column, count: Column) -> Column:
    """Repeat ``token`` ``count`` times, joined by the separator."""
    prefix = F.repeat(F.concat(token, F.lit(SEPARATOR)), (count - 1).cast("int"))
    return F.when(count == 1, token).otherwise(F.concat(prefix, token))


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a portable folder name, otherwise its MD5 hash."""
    return F.when(text.rlike(r"\A[A-Za-z0-9_.-]{1,100}\z"), text).otherwise(F.md5(text))
