"""Binned training examples, and the Spark passes that aggregate their residuals by tree node and *cell*.

A cell is one bin of a numeric feature, or one token. Examples are stored and aggregated sparsely, so the
cost of a pass does not depend on the tokens an example lacks. Residuals are summed in fixed point, as integer
multiples of a small unit. The sums are therefore exact and independent of how the examples are partitioned.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import CATEGORICAL_COLUMNS, HISTORY_COLUMNS, MISSING, SEPARATOR
from nextbuy.models.encodings import Encodings
from nextbuy.models.trees import Condition, Tree
from nextbuy.sources.files import TempFolder
from nextbuy.sources.workspace import get_shared_folder

NUMERIC_FEATURES = ("age", *CATEGORICAL_COLUMNS)
NUM_BINS = 255
FIRST_TOKEN_CELL = len(NUMERIC_FEATURES) * NUM_BINS

_ROWS_WORTH_A_TASK = 250_000
_MAX_ROWS_PER_TASK = 4_000_000
_BYTES_BINNED_AT_ONCE = 32 << 20
_MOST_BYTES_TO_COLLECT = 64 << 20
# Row indices within a block fit in 16 bits, and its sums of 36-bit residuals are exact in a double.
_BLOCK_ROWS = 1 << 16
_RESIDUAL_BITS = 36
# Temporary arrays for this many token entries fit in the CPU cache, and their memory is reused.
_ENTRIES_PER_CHUNK = 1 << 15
_PASSES_PER_UPDATE = 12
_PASSES_PER_CHECKPOINT = 10 * _PASSES_PER_UPDATE
_GC_FREEZE_THRESHOLD = 20_000
_ALL_ROWS = slice(None)

# The path from a tree's root to a node, as (split cell, condition outcome) pairs.
Node = tuple[tuple[int, bool], ...]


class TrainSet(NamedTuple):
    """Encoded ``rows`` with their class ``counts``, and the bin ``borders`` of each numeric feature."""

    rows: DataFrame
    counts: dict[int, int]
    encodings: Encodings
    borders: list[np.ndarray]

    def condition(self, cell: int) -> Condition:
        """Convert a cell to a split condition on raw feature values."""
        if cell < FIRST_TOKEN_CELL:
            return Condition(
                NUMERIC_FEATURES[cell // NUM_BINS],
                border=float(self.borders[cell // NUM_BINS][cell % NUM_BINS]),
            )
        return Condition(
            *(
                column[cell - FIRST_TOKEN_CELL].as_py()
                for column in self.encodings.dictionary.columns
            )
        )


class Block(NamedTuple):
    """Examples of one target class, with a row of ``bins`` per numeric feature and ``margins`` per model.

    Tokens are stored in both CSC and CSR form. Examples ``holders[starts[i]:starts[i + 1]]`` contain the token of
    ``cells[i]``, and example ``r`` contains the tokens of ``cells[held[row_starts[r]:row_starts[r + 1]]]``.
    ``counts`` is the number of examples per bin, followed by the number per token.
    Blocks are stored as plain tuples because executors may not have this package installed.
    """

    target: int
    bins: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    row_starts: np.ndarray
    held: np.ndarray
    counts: np.ndarray
    margins: dict[int, np.ndarray]

    @property
    def size(self) -> int:
        """The number of examples."""
        return self.bins.shape[1]

    def holds(self, cell: int) -> np.ndarray:
        """Return a boolean mask of the examples that are above the cell's bin or contain its token."""
        if cell < FIRST_TOKEN_CELL:
            return self.bins[cell // NUM_BINS] > cell % NUM_BINS
        start, end = self.starts[self.cells.searchsorted([cell, cell + 1])]
        has_token = np.zeros(self.size, bool)
        has_token[self.holders[start:end]] = True
        return has_token

    def margins_after(
        self,
        model_id: int,
        trees: Sequence[Tree],
        get_mask: Callable[[int], np.ndarray],
        rows: np.ndarray | slice,
    ) -> np.ndarray:
        """Return a model's margins for ``rows`` after adding ``trees``, whose conditions are cell indices."""
        margins = self.margins[model_id][rows]
        split_cells = {cell for tree in trees for cell in tree.conditions}
        outcomes = {cell: get_mask(cell)[rows].view(np.uint8) for cell in split_cells}
        for tree in trees:
            margins = margins + tree.leaves.take(
                tree.leaf_numbers(outcomes, len(margins))
            )
        return margins


class BinnedExamples:
    """Context manager that caches training sets as blocks, along with the running margins of their models.

    Models are numbered consecutively across training sets. Each pass applies the few trees not yet included
    in the cached margins. Blocks are periodically checkpointed to the shared folder, which truncates their
    lineage and limits recomputation after an executor is lost.
    """

    def __init__(self, train_sets: Sequence[TrainSet], models_per_set: int):
        self._spark = train_sets[0].rows.sparkSession
        sizes = [sum(train_set.counts.values()) for train_set in train_sets]
        self.unit = 2.0 ** -min(_RESIDUAL_BITS, 62 - max(sizes).bit_length())
        self._n_cells = FIRST_TOKEN_CELL + max(
            len(train_set.encodings.dictionary) for train_set in train_sets
        )
        self._n_tasks = _n_tasks(self._spark, sum(sizes) * models_per_set)
        self._new_trees: list[list[Tree]] = [
            [] for _ in range(len(train_sets) * models_per_set)
        ]
        self._n_passes = 0
        self._folders: list[TempFolder] = []
        block_rdds = []
        for train_set, models in zip(
            train_sets, batched(range(len(self._new_trees)), models_per_set)
        ):
            partitioned = train_set.rows.repartition(
                self._n_tasks, "example_id"
            ).select(*NUMERIC_FEATURES, *HISTORY_COLUMNS, "target")
            serialize = partial(
                _serialize_blocks,
                train_set.borders,
                train_set.encodings.dictionary,
                models,
            )
            block_rdds.append(partitioned.mapInArrow(serialize, "block binary").rdd)
        self._blocks = self._spark.sparkContext.union(block_rdds).map(
            lambda row: pickle.loads(row.block)
        )

    def __enter__(self) -> "BinnedExamples":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        while self._folders:
            self._folders.pop().remove()

    def add(self, model_id: int, tree: Tree) -> None:
        """Include a tree, whose conditions are cell indices, in the model's margins for subsequent passes."""
        self._new_trees[model_id].append(tree)

    def histograms(self, nodes: Mapping[int, Sequence[Node]]) -> dict[int, np.ndarray]:
        """Compute histograms for the given nodes of each model's next tree in a single Spark job.

        The root, if requested, must come first. Each model's result is indexed by statistic (example count,
        then fixed-point sum of absolute residuals), target, node and cell.
        """
        previous_blocks = self._blocks
        try:
            if self._n_passes % _PASSES_PER_UPDATE == 0:
                self._update_margins()
            self._n_passes += 1
            partial_sums = self._blocks.mapPartitions(
                partial(
                    _compute_partition_histograms,
                    nodes,
                    self._new_trees,
                    self._n_cells,
                    self.unit,
                )
            )
            bytes_per_task = 32 * self._n_cells * sum(map(len, nodes.values()))
            fan_in = max(2, _MOST_BYTES_TO_COLLECT // bytes_per_task)
            if self._n_tasks <= fan_in:
                return reduce(_merge_histograms, partial_sums.collect())
            return partial_sums.treeReduce(
                _merge_histograms, depth=math.ceil(math.log(self._n_tasks, fan_in))
            )
        finally:
            if previous_blocks is not self._blocks:
                previous_blocks.unpersist()

    def _update_margins(self) -> None:
        blocks = self._blocks.map(partial(_update_block_margins, self._new_trees))
        if self._n_passes % _PASSES_PER_CHECKPOINT == 0:
            blocks = self._checkpoint(blocks)
        # Cache deserialized: PySpark compresses a serialized cache, which every pass would have to decompress.
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._new_trees = [[] for _ in self._new_trees]

    def _checkpoint(self, blocks: RDD) -> RDD:
        folder = TempFolder(
            self._spark, f"{get_shared_folder(self._spark)}/intermediate", "binned"
        )
        self._folders.append(folder)
        blocks.saveAsPickleFile(folder.path, batchSize=1)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return self._spark.sparkContext.pickleFile(
            folder.path, minPartitions=1
        ).coalesce(self._n_tasks)


def _n_tasks(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count that avoids tiny tasks and is a multiple of the core count once all cores are in use."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(n_rows / _ROWS_WORTH_A_TASK),
        cores * math.ceil(n_rows / (cores * _MAX_ROWS_PER_TASK)),
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_BINNED_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_blocks(
    borders: Sequence[np.ndarray],
    dictionary: pa.Table,
    models: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert a partition's examples to pickled blocks with zero margins, one block per output row."""
    for examples in _coalesce_batches(batches):
        targets = examples["target"].to_numpy()
        if (
            not np.isin(targets, (0, 1)).all()
            or not np.isfinite(examples["age"].to_numpy()).all()
        ):
            raise ValueError(
                "training needs targets of 0 or 1, and ages that are finite or null"
            )
        for target in (0, 1):
            rows = np.flatnonzero(targets == target)
            for start in range(0, len(rows), _BLOCK_ROWS):
                block = _build_block(
                    examples.take(rows[start : start + _BLOCK_ROWS]),
                    target,
                    borders,
                    dictionary,
                    models,
                )
                yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})


def _build_block(
    rows: pa.Table,
    target: int,
    borders: Sequence[np.ndarray],
    dictionary: pa.Table,
    models: Sequence[int],
) -> Block:
    bins = np.array(
        [
            edges.searchsorted(rows[name].to_numpy())
            for name, edges in zip(NUMERIC_FEATURES, borders)
        ],
        np.uint8,
    )
    entries = np.sort(
        np.concatenate(
            [
                _encode_token_entries(rows, column, dictionary)
                for column in HISTORY_COLUMNS
            ]
        )
    )
    tokens, row_indices = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], _BLOCK_ROWS
    )
    token_starts = np.flatnonzero(np.diff(tokens, prepend=-1))
    cells = FIRST_TOKEN_CELL + tokens[token_starts]
    starts = np.append(token_starts, len(tokens))
    row_indices = row_indices.astype(np.uint16)
    rows_per_token = np.diff(starts)
    row_starts = np.append(
        0, np.bincount(row_indices, minlength=len(rows)).cumsum()
    ).astype(np.uint32)
    token_indices = np.arange(len(cells), dtype=np.min_scalar_type(len(cells))).repeat(
        rows_per_token
    )[row_indices.argsort(kind="stable")]
    counts = np.concatenate(
        [
            *(np.bincount(feature_bins, minlength=NUM_BINS) for feature_bins in bins),
            rows_per_token,
        ]
    ).astype(np.uint32)
    margins = {model_id: np.zeros(len(rows)) for model_id in models}
    return Block(
        target,
        bins,
        cells,
        starts,
        row_indices,
        row_starts,
        token_indices,
        counts,
        margins,
    )


def _encode_token_entries(
    rows: pa.Table, history_column: str, dictionary: pa.Table
) -> np.ndarray:
    """Encode each occurrence of a known token as an integer that sorts by dictionary index, then by row."""
    dictionary_indices = np.flatnonzero(
        pc.equal(dictionary["feature"], history_column).to_numpy()
    )
    token_lists = pc.split_pattern(
        rows[history_column].combine_chunks().fill_null(MISSING), SEPARATOR
    )
    vocabulary = (
        dictionary["token"]
        .take(dictionary_indices)
        .combine_chunks()
        .cast(token_lists.type.value_type)
    )
    vocab_indices = (
        pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    in_vocab = vocab_indices >= 0
    return (
        dictionary_indices[vocab_indices[in_vocab]] * _BLOCK_ROWS
        + pc.list_parent_indices(token_lists).to_numpy()[in_vocab]
    )


def _update_block_margins(trees: Sequence[Sequence[Tree]], stored: tuple) -> tuple:
    block = Block(*stored)
    get_mask = cache(block.holds)
    margins = {
        model_id: block.margins_after(model_id, trees[model_id], get_mask, _ALL_ROWS)
        for model_id in block.margins
    }
    return tuple(block._replace(margins=margins))


def _freeze_gc() -> None:
    """Exclude a worker's loaded modules from post-task garbage collection, which otherwise takes longer than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _compute_partition_histograms(
    nodes: Mapping[int, Sequence[Node]],
    trees: Sequence[Sequence[Tree]],
    n_cells: int,
    unit: float,
    blocks: Iterable[tuple],
) -> Iterator[dict[int, np.ndarray]]:
    """Compute one partition's partial result for ``BinnedExamples.histograms``."""
    _freeze_gc()
    histograms = {
        model_id: np.zeros((2, 2, len(model_nodes), n_cells), np.int64)
        for model_id, model_nodes in nodes.items()
    }
    for block in map(Block._make, blocks):
        cells = np.append(np.arange(FIRST_TOKEN_CELL), block.cells)
        get_mask = cache(block.holds)
        for model_id in nodes.keys() & block.margins.keys():
            get_margins = partial(
                block.margins_after, model_id, trees[model_id], get_mask
            )
            histograms[model_id][:, block.target][
                ..., cells
            ] += _compute_block_histograms(
                block, nodes[model_id], get_mask, get_margins, unit
            )
    yield histograms


def _merge_histograms(
    some: dict[int, np.ndarray], others: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {
        model_id: histogram + others[model_id] for model_id, histogram in some.items()
    }


def _compute_residuals(target: int, margins: np.ndarray, unit: float) -> np.ndarray:
    """Return the absolute residuals ``|target - probability|`` in fixed point, as multiples of ``unit``."""
    with np.errstate(over="ignore"):
        return np.rint((1 / unit) / (1 + np.exp(margins if target else -margins)))


def _build_histogram(
    bin_indices: np.ndarray, residuals: np.ndarray, n_bins: int
) -> np.ndarray:
    bin_indices = bin_indices.astype(np.intp)
    return np.array(
        [
            np.bincount(bin_indices, weights, minlength=n_bins)
            for weights in (None, residuals)
        ]
    )


def _compute_block_histograms(
    block: Block,
    nodes: Sequence[Node],
    get_mask: Callable[[int], np.ndarray],
    get_margins: Callable[[np.ndarray | slice], np.ndarray],
    unit: float,
) -> np.ndarray:
    """Compute histograms indexed by statistic, node and block-local cell. Non-root nodes scan only their own rows."""
    path_masks = (
        (get_mask(cell) if outcome else ~get_mask(cell) for cell, outcome in node)
        for node in nodes
        if node
    )
    node_rows = [np.flatnonzero(reduce(np.logical_and, masks)) for masks in path_masks]
    if nodes[0]:
        selected_residuals = _compute_residuals(
            block.target, get_margins(np.concatenate(node_rows)), unit
        )
        histograms = []
        node_residuals = np.split(
            selected_residuals, np.cumsum([len(rows) for rows in node_rows])
        )
    else:
        all_residuals = _compute_residuals(block.target, get_margins(_ALL_ROWS), unit)
        histograms = [_compute_root_histogram(block, all_residuals)]
        node_residuals = map(all_residuals.take, node_rows)
    histograms += map(
        partial(_compute_node_histogram, block), node_rows, node_residuals
    )
    return np.stack(histograms, axis=1).astype(np.int64)


def _iter_chunk_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return index ranges into ``offsets`` that each span about ``_ENTRIES_PER_CHUNK`` entries."""
    chunk_starts = offsets.searchsorted(np.arange(0, offsets[-1], _ENTRIES_PER_CHUNK))
    return pairwise(dict.fromkeys([*chunk_starts.tolist(), len(offsets) - 1]))


def _compute_root_histogram(block: Block, residuals: np.ndarray) -> np.ndarray:
    """Compute counts and residual sums over the whole block: numeric feature bins first, then its tokens."""
    residual_sums = [
        np.bincount(bins, residuals, minlength=NUM_BINS) for bins in block.bins
    ]
    for start, end in _iter_chunk_ranges(block.starts):
        entry_residuals = residuals.take(
            block.holders[block.starts[start] : block.starts[end]]
        )
        residual_sums.append(
            np.add.reduceat(
                entry_residuals, block.starts[start:end] - block.starts[start]
            )
        )
    return np.array([block.counts, np.concatenate(residual_sums)])


def _compute_node_histogram(
    block: Block, rows: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Compute counts and residual sums over a node's ``rows``, in the same layout as the root histogram."""
    numeric_histograms = [
        _build_histogram(bins.take(rows), residuals, NUM_BINS) for bins in block.bins
    ]

    row_starts = block.row_starts.take(rows).astype(np.intp)
    tokens_per_row = block.row_starts.take(rows + 1) - row_starts
    offsets = np.append(0, tokens_per_row.cumsum())
    shifts = row_starts - offsets[:-1]
    token_histogram = np.zeros((2, len(block.cells)))
    for start, end in _iter_chunk_ranges(offsets):
        row_positions = np.arange(start, end).repeat(tokens_per_row[start:end])
        tokens = block.held.take(
            shifts.take(row_positions) + np.arange(offsets[start], offsets[end])
        )
        token_histogram += _build_histogram(
            tokens, residuals.take(row_positions), len(block.cells)
        )
    return np.concatenate([*numeric_histograms, token_histogram], axis=1)
