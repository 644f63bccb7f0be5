"""Line-level deduplication: remove repeated runs of lines using winnowing (Schleimer et al., 2003).

A run of consecutive lines is *significant* if it has at least ``min_lines`` lines or ``min_words`` words,
so a long paragraph qualifies but a stock phrase doesn't. A line is deleted if and only if it is part of a
significant run that also starts earlier, either in a document with a smaller id or in the same document.

1. *Select.* A window is the shortest significant run that starts or ends at a line. Its fingerprint
   is its minimum line hash. This depends only on the window's lines, so two occurrences of a
   significant run are guaranteed to select the same fingerprints.
2. *Join* the selected positions on fingerprint. This filters out most positions.
3. *Extend* each match to every window that selected it. Matches are grouped by window digest and
   compared only with the earliest occurrence, never pairwise, so even a passage that appears in a
   third of all documents costs one row per occurrence.
4. *Delete* the later occurrences, after merging their overlapping windows into maximal runs.

Lines are split on line feeds and stripped of surrounding ASCII whitespace for comparison. Blank lines
neither count towards nor interrupt a run, and are kept or deleted with the preceding line.

Edge cases: null and empty texts are returned unchanged. Texts are never truncated. A null ``doc_id``
sorts last, and texts that share an id are ordered by hash. Rows with the same id and text are
treated as one document and get the same result. Other columns pass through unchanged.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.batches import apply_text_udf
from nextbuy.llm.corpus import document_key, join_findings, let
from nextbuy.operators.skew import shuffle_hash_join, repartition_for_parallelism
from nextbuy.sources.workspace import materialize, materialize_with_cleanup

_POSITIONS_SCHEMA = "array<struct<fingerprint: bigint, extensions: array<struct<first: int, last: int, digest: bigint>>>>"
_EXTENSION_TYPE = pa.struct(
    {"first": pa.int32(), "last": pa.int32(), "digest": pa.int64()}
)
_POSITION_TYPE = pa.struct(
    {"fingerprint": pa.int64(), "extensions": pa.list_(_EXTENSION_TYPE)}
)


@dataclass(frozen=True)
class RunSettings:
    """Length thresholds for deleting a repeated run. Reaching either one is sufficient."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("min_lines and min_words must be positive")


DEFAULT_RUNS = RunSettings()


def remove_repeated_runs(
    docs: DataFrame, settings: RunSettings = DEFAULT_RUNS, report: str | None = None
) -> DataFrame:
    """Return all rows, with later occurrences of significant runs removed from ``text``.

    If ``report`` is set, a column of that name lists the deleted runs: their ``first`` and ``last`` line (0-based,
    in the original text) and ``seen_in``, the id of the document where the start of the run first occurs.
    """
    deletions = materialize_with_cleanup(
        partial(_find_repeated_runs, docs, settings), "repeated-runs"
    )
    joined = join_findings(docs, document_key(), deletions, "left")
    text = F.when(F.isnull("runs"), F.col("row.text")).otherwise(
        _delete_runs(F.col("row.text"), F.col("runs"))
    )
    row = F.col("row").withField("text", text)
    if report:
        row = row.withField(report, F.coalesce("runs", F.array()))
    return joined.select(row.alias("row")).select("row.*")


def _find_repeated_runs(docs: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the ``key`` and sorted ``runs`` of each document that has lines to delete."""
    selected = apply_text_udf(
        partial(_select_positions, settings), _POSITIONS_SCHEMA, F.col("text")
    )
    positions = materialize(
        repartition_for_parallelism(docs).select(
            document_key(), selected.alias("selected")
        ),
        "line-positions",
    )
    positions = positions.select("key", F.inline("selected"))

    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = shuffle_hash_join(
        positions,
        materialize(duplicate_fingerprints, "shared-lines"),
        ["fingerprint"],
        "semi",
    )

    extended = matches.select("key", "fingerprint", F.inline("extensions"))
    extended = materialize(extended, "line-matches").withColumn(
        "place", F.struct("key", "first")
    )
    first_seen = extended.groupBy("fingerprint", "digest").agg(
        F.min("place").alias("origin"), F.count("*").alias("n")
    )
    first_seen = materialize(first_seen.filter("n > 1").drop("n"), "first-occurrences")
    duplicates = shuffle_hash_join(
        extended, first_seen, ["fingerprint", "digest"], "inner"
    ).filter("place > origin")
    return _merge_windows(
        duplicates.select(
            "key", "first", "last", F.col("origin.key.doc_id").alias("seen_in")
        )
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent windows. There are at most two windows per line."""
    window_spec = Window.partitionBy("key").orderBy("first", "last")
    prev_max_line = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("first") > prev_max_line + 1, F.lit(True))
    with_run_ids = (
        windows.distinct()
        .withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(window_spec))
    )
    runs = with_run_ids.groupBy("key", "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min_by("seen_in", F.struct("first", "last")).alias("seen_in"),
    )
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "seen_in"))).alias("runs")
    )


def _delete_runs(text: Column, runs: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        def slice_segment(index: Column) -> Column:
            start = F.coalesce(F.get(runs, index - 1)["last"] + 1, F.lit(0))
            return F.slice(
                lines,
                start + 1,
                F.coalesce(F.get(runs, index)["first"], F.size(lines)) - start,
            )

        return F.array_join(
            F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), slice_segment)),
            "\n",
        )

    return let(F.split(text, "\n"), join_retained_lines)


def _select_positions(settings: RunSettings, texts: pa.Array) -> pa.Array:
    return pa.array(
        [winnow(text, settings) for text in texts.cast(pa.large_binary()).to_pylist()],
        pa.list_(_POSITION_TYPE),
    )


def winnow(
    text: bytes, settings: RunSettings
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Return the fingerprint of each selected line, with the windows that selected it."""
    lines = {
        line_number: stripped
        for line_number, line in enumerate(text.split(b"\n"))
        if (stripped := line.strip())
    }
    line_numbers = [*lines, text.count(b"\n") + 1]
    hashes = [xxhash.xxh3_128_digest(line) for line in lines.values()]
    word_counts = [len(line.split(None, settings.min_words)) for line in lines.values()]

    windows = set(_find_shortest_runs(word_counts, settings))
    windows.update(
        (len(word_counts) - stop, len(word_counts) - start)
        for start, stop in _find_shortest_runs(word_counts[::-1], settings)
    )
    extensions = defaultdict(list)
    for start, stop in sorted(windows):
        digest = _as_long(xxhash.xxh3_64_digest(b"".join(hashes[start:stop])))
        extensions[min(range(start, stop), key=hashes.__getitem__)].append(
            (line_numbers[start], line_numbers[stop] - 1, digest)
        )
    return [
        (_as_long(hashes[line_idx]), line_windows)
        for line_idx, line_windows in extensions.items()
    ]


def _find_shortest_runs(
    word_counts: Sequence[int], settings: RunSettings
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for the shortest significant run starting at each line."""
    stop = n_words = 0
    for start, word_count in enumerate(word_counts):
        while stop - start < settings.min_lines and n_words < settings.min_words:
            if stop == len(word_counts):
                return
            n_words += word_counts[stop]
            stop += 1
        yield start, stop
        n_words -= word_count


def _as_long(digest: bytes) -> int:
    return int.from_bytes(digest[-8:], signed=True)
