"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Items are range-partitioned and sorted by their key on each curve, which is then split into equal-sized windows.
A query searches the window containing its key and the neighbouring ones: those adjacent along the curve, and those
across the curve's nearest cell boundaries. The top matches from all windows are merged and ranked by exact score
(based on Liao, Lopez and Leutenegger, 2001).

The search scope (`reach`) is calibrated on the data. Brute-force search provides the ground truth for a sample of
the queries, and the cheapest scope that meets the target recall on that sample is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted_col, row_hash
from lodgelens.llm.frames import LookupTable, materialize_sample, materialize
from lodgelens.llm.hilbert import HilbertCurves
from lodgelens.llm.key_windows import Calibration, WindowDirectory, SearchScope
from lodgelens.llm.ranking import (
    MATCH_LISTS_SCHEMA,
    RANKS_SCHEMA,
    VectorBlock,
    Matches,
    select_top_k,
    search_top_k,
    coalesce_blocks,
    merge_lists,
)
from lodgelens.sources.tables import create_small_df

# The directory is sent to executors with each search and holds one key per window: at most 8 MB per curve.
MAX_WINDOWS = 1 << 20
# Approximate number of query vector components that a task replicates to windows per batch.
QUERY_BATCH_COMPONENTS = 1 << 22
SAMPLED_QUERIES_PER_TASK = 100

_ENTRY_SORT_KEY = ["curve", "key", "id"]
_ENTRY_SCHEMA = "curve int, key long, id long, vector binary"
_BLOCK_SCHEMA = (
    "curve int, first long, keys array<long>, ids array<long>, vectors binary"
)
_WINDOW_KEY = ["curve", "window"]
_WINDOW_BLOCK_SORT_KEY = [*_WINDOW_KEY, "salt", "is_query"]
_WINDOW_BLOCK_SCHEMA = "curve int, window long, ids array<long>, vectors binary"


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. Vectors are sorted along `curves` curves, and stored and scored in blocks of `block_rows`.

    The window size is the square root of the item count, capped at `window_rows` unless a curve would then
    exceed `MAX_WINDOWS`. The curves are fitted on `fit_rows` items and the search scope is calibrated on
    `probe_queries` queries, both sampled by a seeded hash. Every item is indexed and every query is answered.
    A window searched by more than `queries_per_task` queries is replicated to several tasks, which split them.
    """

    curves: int = 8
    window_rows: int = 1_024
    block_rows: int = 1_024
    fit_rows: int = 4_096
    probe_queries: int = 256
    queries_per_task: int = 1_000_000
    seed: int = 42


DEFAULT_INDEX_SETTINGS = IndexSettings()


@dataclass(frozen=True)
class CurveIndex:
    """A reusable index of materialized item blocks, each starting at position `first` on its curve."""

    blocks: DataFrame
    directory: WindowDirectory
    dimension: int
    settings: IndexSettings

    @classmethod
    def build(
        cls,
        items_df: DataFrame,
        k: int,
        settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
    ) -> CurveIndex:
        """Index non-empty `filter_valid_vectors` output into windows of at least 2 * `k` items (or all, if fewer).

        Equal keys are split across partitions and windows by id, so duplicate vectors do not cause skew.
        """
        num_items, dimension = items_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        window_rows = max(min(math.isqrt(num_items), settings.window_rows), 2 * k)
        windows = min(max(num_items // window_rows, 1), MAX_WINDOWS)
        # This many axes split the space into two to four times as many cells as there are windows.
        num_axes = windows.bit_length() + 1
        sample = _collect_sample(items_df, settings.fit_rows, settings.seed, dimension)
        curves = HilbertCurves.fit(
            sample.vectors, settings.curves, num_axes, settings.seed
        )

        entries_df = items_df.mapInArrow(
            partial(_build_index_entries, curves=curves, dimension=dimension),
            _ENTRY_SCHEMA,
        )
        sorted_df = entries_df.repartitionByRange(
            *_ENTRY_SORT_KEY
        ).sortWithinPartitions(*_ENTRY_SORT_KEY)
        blocks_df = sorted_df.mapInArrow(
            partial(_pack_blocks, block_rows=settings.block_rows), _BLOCK_SCHEMA
        )
        blocks_df = _with_curve_positions(blocks_df, num_items)
        return cls(
            blocks_df,
            WindowDirectory(
                curves,
                _collect_window_boundaries(blocks_df, num_items, windows),
                num_items,
            ),
            dimension,
            settings,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        reach: SearchScope,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return the top `k` items within `reach` on any curve for each query from `filter_valid_vectors`."""
        size_kwargs = {
            "dimension": self.dimension,
            "block_rows": self.settings.block_rows,
        }
        route_fn = partial(
            _route_queries_to_windows,
            directory=self.directory,
            reach=reach,
            **size_kwargs,
        )
        queries_df = self._trimmed(queries_df)
        queries_per_task = self.settings.queries_per_task
        fraction = min(1.0, SAMPLED_QUERIES_PER_TASK / queries_per_task)
        skewed_windows = _find_skewed_windows(
            queries_df.sample(fraction, seed=0).mapInArrow(
                route_fn, _WINDOW_BLOCK_SCHEMA
            ),
            queries_per_task * fraction,
        )
        sorted_df = _partition_by_window(
            self._cut_at_windows(),
            queries_df.mapInArrow(route_fn, _WINDOW_BLOCK_SCHEMA),
            skewed_windows,
        )
        search_fn = partial(
            _search_windows, k=k, skip_own_id=skip_own_id, **size_kwargs
        )
        return _merge_top_k(sorted_df.mapInArrow(search_fn, MATCH_LISTS_SCHEMA), k)

    def calibrate(
        self, queries_df: DataFrame, k: int, recall: float, skip_own_id: bool = True
    ) -> Calibration:
        """Find the cheapest search scope that meets the target `recall` on a sample of the non-empty `queries_df`."""
        probes = _collect_sample(
            self._trimmed(queries_df),
            self.settings.probe_queries,
            self.settings.seed,
            self.dimension,
        )
        search_fn = partial(
            _search_brute_force, probes=probes, k=k, skip_own_id=skip_own_id
        )
        ground_truth_df = _merge_top_k(
            self.blocks.filter("curve = 0").mapInArrow(search_fn, MATCH_LISTS_SCHEMA), k
        )
        positions_df = self.blocks.select(
            "curve", "first", F.posexplode("ids").alias("offset", "vec_id")
        )
        window = _window_index(
            F.expr("min(first + offset)"), self.directory.items, self.directory.windows
        )
        key_cols = ["curve", "query_id", "vec_id"]
        neighbours = (
            positions_df.join(F.broadcast(ground_truth_df), "vec_id")
            .groupBy(*key_cols)
            .agg(window.alias("window"))
            .toArrow()
        )
        neighbours = neighbours.sort_by([(name, "ascending") for name in key_cols])
        query_ids, neighbour_windows = (
            neighbours[name].to_numpy().reshape(self.settings.curves, -1)
            for name in ("query_id", "window")
        )
        return self.directory.cheapest_reach(
            probes.vectors,
            np.searchsorted(probes.ids, query_ids[0]),
            neighbour_windows,
            recall,
        )

    def _trimmed(self, queries_df: DataFrame) -> DataFrame:
        """Truncate query vectors to the index dimension, since further components do not affect scores."""
        return queries_df.withColumn("vector", F.slice("vector", 1, self.dimension))

    def _cut_at_windows(self) -> DataFrame:
        num_items = self.directory.items
        windows = self.directory.windows
        block_start = F.col("first")
        num_rows = F.size("ids")

        def get_window_offset(window: Column) -> Column:
            position = F.call_function(
                "div", window * num_items + windows - 1, F.lit(windows)
            )
            return F.least(F.greatest(position - block_start, F.lit(0)), num_rows).cast(
                "int"
            )

        start = get_window_offset(F.col("window"))
        end = get_window_offset(F.col("window") + 1)
        row_bytes = (F.length("vectors") / num_rows).cast("int")
        spanned_windows = F.sequence(
            _window_index(block_start, num_items, windows),
            _window_index(block_start + num_rows - 1, num_items, windows),
        )
        return self.blocks.withColumn("window", F.explode(spanned_windows)).select(
            *_WINDOW_KEY,
            F.slice("ids", start + 1, end - start).alias("ids"),
            F.substr("vectors", start * row_bytes + 1, (end - start) * row_bytes).alias(
                "vectors"
            ),
        )


def filter_valid_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a non-zero vector whose components are all finite."""
    values = F.col("vector")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    vectors_df = rows.select(
        quoted_col(vec_id).cast("long").alias("id"), quoted_col(vector).alias("vector")
    )
    return vectors_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists(values, lambda value: value != 0)
    )


def find_nearest_neighbours(
    items_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    skip_own_id: bool = True,
    settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` items by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Scores are exact in double precision, and ties go to the smaller id. `probe_recall` is the recall measured on
    the probe queries (at least `recall`), and `compared` is the mean number of scores computed per probe query.
    Pass `skip_own_id=False` if queries and items have unrelated ids. The result does not depend on partitioning.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or have a null or non-finite component.
    Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the best score.
    The result is empty if there are no items or no queries. Other columns are not read.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1.")
    items_df, queries_df = (
        filter_valid_vectors(df, vec_id, vector) for df in (items_df, queries_df)
    )
    if items_df.isEmpty() or queries_df.isEmpty():
        return create_small_df(
            items_df.sparkSession,
            [],
            f"{RANKS_SCHEMA}, probe_recall double, compared double",
        )
    index = CurveIndex.build(items_df, k, settings)
    calibration = index.calibrate(queries_df, k, recall, skip_own_id)
    return index.search(queries_df, k, calibration.reach, skip_own_id).withColumns(
        {
            "probe_recall": F.lit(calibration.recall),
            "compared": F.lit(calibration.compared),
        }
    )


def _with_curve_positions(blocks_df: DataFrame, num_items: int) -> DataFrame:
    """Materialize the blocks and convert `first` from an offset in its range partition to a position on its curve."""
    blocks_df = materialize(blocks_df.withColumn("part", F.spark_partition_id()))
    partition_ids, counts = zip(
        *sorted(blocks_df.groupBy("part").agg(F.sum(F.size("ids"))).collect()),
        strict=True,
    )
    partition_offsets = zip(partition_ids, accumulate(counts, initial=0), strict=False)
    offsets_df = create_small_df(
        blocks_df.sparkSession, partition_offsets, "part int, start long"
    )
    position = F.col("first") + F.col("start") - F.col("curve").cast("long") * num_items
    return (
        blocks_df.join(F.broadcast(offsets_df), "part")
        .withColumn("first", position)
        .drop("part", "start")
    )


def _window_index(position: Column, num_items: int, windows: int) -> Column:
    return F.call_function("div", position * windows, F.lit(num_items))


def _collect_window_boundaries(
    blocks_df: DataFrame, num_items: int, windows: int
) -> np.ndarray:
    entries_df = blocks_df.select(
        "curve", "first", F.posexplode("keys").alias("offset", "key")
    )
    current_window, next_window = (
        _window_index(F.expr("first + offset") + step, num_items, windows)
        for step in (0, 1)
    )
    boundaries = (
        entries_df.filter(current_window != next_window)
        .select("curve", "key")
        .toArrow()
    )
    return (
        boundaries.sort_by([("curve", "ascending"), ("key", "ascending")])["key"]
        .to_numpy()
        .reshape(-1, windows)
    )


def _find_skewed_windows(queries_df: DataFrame, queries_per_task: float) -> LookupTable:
    """Return the windows with more than `queries_per_task` routed queries, and the number of `tasks` each needs."""
    num_tasks = F.ceil(F.sum(F.size("ids")) / queries_per_task).alias("tasks")
    return LookupTable.of(
        queries_df.groupBy(*_WINDOW_KEY).agg(num_tasks).filter("tasks > 1")
    )


def _partition_by_window(
    items_df: DataFrame, queries_df: DataFrame, skewed_windows: LookupTable
) -> DataFrame:
    """Co-partition items and queries by window, salting skewed windows and sorting items before queries."""
    items_df, queries_df = (
        skewed_windows.join_to(df, _WINDOW_KEY, "left") for df in (items_df, queries_df)
    )
    num_tasks = F.coalesce("tasks", F.lit(1))
    salt_hash = F.xxhash64(F.spark_partition_id(), row_hash(queries_df))
    items_df = items_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_tasks - 1))
    ).withColumn("is_query", F.lit(False))
    queries_df = queries_df.withColumns(
        {"salt": F.pmod(salt_hash, num_tasks), "is_query": F.lit(True)}
    )
    return (
        items_df.unionByName(queries_df)
        .repartition(*_WINDOW_KEY, "salt")
        .sortWithinPartitions(*_WINDOW_BLOCK_SORT_KEY)
    )


def _merge_top_k(match_lists_df: DataFrame, k: int) -> DataFrame:
    sorted_df = match_lists_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(partial(merge_lists, k=k), RANKS_SCHEMA)


def _collect_sample(
    rows: DataFrame, size: int, seed: int, dimension: int
) -> VectorBlock:
    sample = materialize_sample(rows, size, seed).toArrow().sort_by("id")
    return VectorBlock(
        sample["id"].to_numpy(),
        _to_padded_matrix(sample["vector"].combine_chunks(), dimension).astype(
            np.float64
        ),
    )


def _to_padded_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Zero-pad vectors into a matrix. Single precision is preserved, which halves the shuffle size."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros(
        (len(vectors), dimension),
        np.float32 if values.dtype == np.float32 else np.float64,
    )
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _build_index_entries(
    batches: Iterator[pa.RecordBatch], curves: HilbertCurves, dimension: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], dimension)
        shared_cols = {
            "id": batch["id"],
            "vector": pa.array([row.tobytes() for row in vectors], pa.binary()),
        }
        for curve, keys in enumerate(curves.item_keys(vectors)):
            yield pa.record_batch(
                {
                    "curve": np.full(len(batch), curve, np.int32),
                    "key": keys,
                    **shared_cols,
                }
            )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack a sorted partition into one row per block of up to `block_rows` consecutive entries on the same curve."""
    batch_offset = 0
    for batch in batches:
        curves, keys, ids = (batch[name].to_numpy() for name in _ENTRY_SORT_KEY)
        split_points = np.union1d(
            np.flatnonzero(np.diff(curves)) + 1,
            np.arange(block_rows, len(batch), block_rows),
        )
        for indices in np.split(np.arange(len(batch)), split_points):
            position_cols = {
                "curve": curves[indices[:1]],
                "first": batch_offset + indices[:1],
            }
            vectors = b"".join(batch["vector"].take(indices).to_pylist())
            yield pa.record_batch(
                {
                    **position_cols,
                    "keys": [keys[indices]],
                    "ids": [ids[indices]],
                    "vectors": [vectors],
                }
            )
        batch_offset += len(batch)


def _route_queries_to_windows(
    batches: Iterator[pa.RecordBatch],
    directory: WindowDirectory,
    reach: SearchScope,
    dimension: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Route queries in small batches, packing those that search the same window into one row."""
    batch_size = min(
        math.ceil(QUERY_BATCH_COMPONENTS / (dimension * (reach.keys + 2 * reach.span))),
        block_rows,
    )
    for queries in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        ids, vectors = queries["id"].to_numpy(), _to_padded_matrix(
            queries["vector"], dimension
        )
        for curve, (window_ids, query_indices) in enumerate(
            directory.visits(vectors, reach)
        ):
            windows, starts = np.unique(window_ids, return_index=True)
            query_groups = np.split(query_indices, starts[1:])
            yield pa.record_batch(
                {
                    "curve": np.full(len(windows), curve, np.int32),
                    "window": windows,
                    "ids": [ids[group] for group in query_groups],
                    "vectors": [vectors[group].tobytes() for group in query_groups],
                }
            )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _unpack_block(row: pa.StructScalar, dimension: int) -> VectorBlock:
    ids = row["ids"].values.to_numpy()
    buffer = row["vectors"].as_buffer()
    component_bytes = len(buffer) // (len(ids) * dimension)
    return VectorBlock(
        ids,
        np.frombuffer(buffer, f"f{component_bytes}")
        .reshape(-1, dimension)
        .astype(np.float64),
    )


def _search_windows(
    batches: Iterator[pa.RecordBatch],
    k: int,
    skip_own_id: bool,
    dimension: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Buffer each window's items, which sort first, then stream its queries and score them against those items."""
    item_blocks = []
    for (*_, is_query), rows in groupby(
        _iter_rows(batches),
        lambda row: [row[name].as_py() for name in _WINDOW_BLOCK_SORT_KEY],
    ):
        blocks = coalesce_blocks(
            (_unpack_block(row, dimension) for row in rows), block_rows
        )
        if is_query:
            yield from (
                search_top_k(query_block, item_block, k, skip_own_id).as_lists()
                for query_block in blocks
                for item_block in item_blocks
            )
        else:
            item_blocks = list(blocks)


def _search_brute_force(
    batches: Iterator[pa.RecordBatch], probes: VectorBlock, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    top_matches = Matches()
    for row in _iter_rows(batches):
        top_matches = select_top_k(
            [
                top_matches,
                search_top_k(
                    probes, _unpack_block(row, probes.vectors.shape[1]), k, skip_own_id
                ),
            ],
            k,
        )
    yield top_matches.as_lists()
