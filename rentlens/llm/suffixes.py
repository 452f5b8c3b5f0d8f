"""Select the suffixes of a corpus at which a long maximal repeat can start, so that only those need sorting.

A window is `length` consecutive bytes of one text. A maximal repeat starts with a window that occurs several times,
not always after the same byte. Equal windows have the same minimizer (their lowest-hashed n-gram) at the same offset,
and adjacent windows usually share it. One row per minimizer therefore classifies a whole run of windows: UNIQUE if
the n-gram is selected nowhere else, INNER if it always follows the same bytes, and OPEN otherwise. A second pass
classifies the open windows individually, evaluating identical runs only once. There are no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.blocks import (
    TextBlock,
    iter_block_slices,
    concat_ranges,
    find_true_runs,
)
from rentlens.llm.corpus import self_cleaning, stored
from rentlens.operators.joins import splittable_join

# Window states. CROWDED marks a skewed open window, with more occurrences than a single task should sort.
UNIQUE, INNER, OPEN, CROWDED = range(4)
# Sentinel for the preceding byte of a suffix that shares no left extension with another, e.g. at the start of a text.
DIVERSE = 256

# The second pass uses n-grams this much shorter than a window, so the windows of a run fit in a bit mask.
_FLANK_BYTES = 15

_WINDOW_RUN_SCHEMA = "doc_id long, start long, first int, windows int, gram long"
_FRAGMENT_SCHEMA = "doc_id long, start long, content binary, states binary"
_SUFFIX_SCHEMA = "doc_id long, start long, head long, before int, suffix binary"


def find_candidate_fragments(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the fragments that may contain repeats, with their window states, as (doc_id, start, content, states)."""
    eligible_docs = docs.filter(F.octet_length("content") >= length)
    pieces = eligible_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "0L AS start", "content", "binary(NULL) AS states"
    )
    return _judged_by_window(_judged_by_gram(pieces, length), length, crowd)


def extract_suffixes(
    pieces: DataFrame, state: int, length: int, starts_per_tile: int
) -> DataFrame:
    """Return the fragment suffixes that start at a window in `state`, with that window's hash as `head`."""
    kernel = partial(
        _extract_block_suffixes,
        length=length,
        starts_per_tile=starts_per_tile,
        state=state,
    )
    return _map_fragment_blocks(
        pieces.filter(F.contains("states", F.lit(bytes([state])))),
        kernel,
        _SUFFIX_SCHEMA,
    )


@self_cleaning
def _judged_by_gram(pieces: DataFrame, length: int) -> DataFrame:
    """Classify windows grouped by minimizer and return the remaining candidate fragments."""
    kernel = partial(
        _window_runs_with_contexts, length=length, gram=length * 2 // 5 + 1
    )
    runs = stored(
        _map_fragment_blocks(pieces, kernel, f"{_WINDOW_RUN_SCHEMA}, context long"),
        "minimisers",
    )
    context = F.coalesce("context", F.xxhash64("doc_id", "start", "first"))
    open_mask = F.when(F.min(context) != F.max(context), -1).otherwise(0)
    masks = F.struct(F.lit(-1).alias("repeats"), open_mask.alias("opens")).alias(
        "masks"
    )
    gram_stats = runs.groupBy("gram").agg(F.count("*").alias("copies"), masks)
    repeated_grams = stored(
        gram_stats.filter("copies > 1").drop("copies"), "repeated-grams"
    )
    return _apply_state_masks(
        pieces, runs.join(repeated_grams.hint("shuffle_hash"), "gram"), length
    )


@self_cleaning
def _judged_by_window(pieces: DataFrame, length: int, crowd: int) -> DataFrame:
    """Classify each open window, keyed by its minimizer and flanking bytes, and return the remaining fragments."""
    flank = min(_FLANK_BYTES, length - 1)
    kernel = partial(_window_runs_with_flanks, length=length, gram=length - flank)
    runs = stored(
        _map_fragment_blocks(
            pieces,
            kernel,
            f"{_WINDOW_RUN_SCHEMA}, lead int, at_edge boolean, flanks binary",
        ),
        "stretches",
    )
    variant_columns = ["gram", "windows", "lead", "at_edge", "flanks"]
    variant_key = F.xxhash64(*variant_columns).alias("variant")
    step = F.col("step")
    variants = stored(runs.groupBy(*variant_columns).count(), "variants")
    repeated_grams = (
        variants.groupBy("gram")
        .agg(F.sum("count").alias("copies"))
        .filter("copies > 1")
    )
    variants = splittable_join(variants, repeated_grams, ["gram"], "left_semi").select(
        "*", variant_key
    )
    windows = variants.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    ).select(
        F.xxhash64(
            "gram", F.col("lead") - step, F.substring("flanks", step + 2, flank)
        ).alias("window"),
        F.when(
            ~F.col("at_edge") | (step > 0), F.hash(F.substring("flanks", step + 1, 1))
        ).alias("before"),
        F.expr("shiftleft(1, step)").alias("bit"),
        "variant",
        "count",
    )
    is_left_diverse = F.bool_or(F.col("before").isNull()) | (
        F.min("before") != F.max("before")
    )
    count = F.sum("count")
    state = (
        F.when(count == 1, UNIQUE)
        .when(~is_left_diverse, INNER)
        .when(count <= crowd, OPEN)
        .otherwise(CROWDED)
    )
    repeated = stored(
        windows.groupBy("window")
        .agg(state.alias("state"))
        .filter(F.col("state") > UNIQUE),
        "windows",
    )
    masks = F.struct(
        *(
            F.expr(f"bit_or(if(state >= {min_state}, bit, 0))")
            for min_state in (INNER, OPEN, CROWDED)
        )
    )
    variant_masks = (
        windows.join(repeated.hint("shuffle_hash"), "window")
        .groupBy("variant")
        .agg(masks.alias("masks"))
    )
    run_masks = runs.select("*", variant_key).join(
        stored(variant_masks, "masks").hint("shuffle_hash"), "variant"
    )
    return _apply_state_masks(pieces, run_masks, length)


def _apply_state_masks(
    pieces: DataFrame, run_masks: DataFrame, length: int
) -> DataFrame:
    """Apply each run's `masks`: bit i of a mask increments the state of window i, and -1 increments every window."""
    mask_list = F.collect_list(F.struct("first", "windows", "masks.*")).alias("kept")
    fragment_masks = stored(
        run_masks.groupBy("doc_id", "start").agg(mask_list), "verdicts"
    )
    joined = pieces.join(
        fragment_masks.hint("shuffle_hash"), ["doc_id", "start"], "left"
    )
    candidates = joined.filter("states IS NOT NULL OR kept IS NOT NULL")
    return _map_fragment_blocks(
        candidates, partial(_split_at_unique_windows, length=length), _FRAGMENT_SCHEMA
    )


def _map_fragment_blocks(
    pieces: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch["content"]):
                yield pa.record_batch(kernel(batch[block_slice]))

    return pieces.mapInArrow(map_batches, schema)


def _unpack_window_states(
    pieces: pa.RecordBatch, length: int
) -> tuple[TextBlock, np.ndarray]:
    """Return the fragments as a TextBlock and the window state at each position. Null states default to OPEN."""
    block = TextBlock(pieces["content"])
    if pieces["states"].null_count:
        states = np.full(len(block.data), OPEN, np.uint8)
    else:
        states = TextBlock(pieces["states"]).data.copy()
    states[concat_ranges(block.offsets[1:] - length, np.full(len(pieces), length))] = (
        UNIQUE
    )
    return block, states


def _find_window_runs(
    pieces: pa.RecordBatch, length: int, gram: int
) -> tuple[TextBlock, np.ndarray, np.ndarray, dict]:
    """Find runs of open windows that share a minimizer. Return (block, run starts, minimizer starts, run columns)."""
    block, states = _unpack_window_states(pieces, length)
    grams_per_window = length - gram + 1
    position_mask = np.uint64((1 << 32) - 1)
    min_hashes = block.rolling_hashes(gram) & ~position_mask
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    span = 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    min_positions = np.where(
        states[: len(min_hashes)] == OPEN,
        (min_hashes & position_mask).view(np.int64),
        -1,
    )
    run_bounds = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1) != 0)
    is_open = min_positions[run_bounds[:-1]] >= 0
    run_starts = run_bounds[:-1][is_open]
    run_lengths = np.diff(run_bounds)[is_open]
    gram_starts = min_positions[run_starts]
    row_indices = block.owners(run_starts)
    columns = {
        "doc_id": pieces["doc_id"].take(row_indices),
        "start": pieces["start"].take(row_indices),
        "first": (run_starts - block.offsets[row_indices]).astype(np.int32),
        "windows": run_lengths.astype(np.int32),
        "gram": block.hashes(gram_starts, gram_starts + gram).view(np.int64),
    }
    return block, run_starts, gram_starts, columns


def _window_runs_with_contexts(pieces: pa.RecordBatch, length: int, gram: int) -> dict:
    """Return window runs with a hash of the minimizer's left context, or null if the fragment has too few bytes.

    The context covers every byte that can directly precede a window containing the minimizer.
    """
    block, run_starts, gram_starts, columns = _find_window_runs(pieces, length, gram)
    context_starts = gram_starts - (length - gram + 1)
    context_hashes = block.hashes(np.maximum(context_starts, 0), gram_starts).view(
        np.int64
    )
    return columns | {
        "context": pa.array(
            context_hashes, mask=context_starts < run_starts - columns["first"]
        )
    }


def _window_runs_with_flanks(pieces: pa.RecordBatch, length: int, gram: int) -> dict:
    """Return window runs with `flanks`: the preceding byte, the `lead` bytes before the minimizer, and those after."""
    block, run_starts, gram_starts, columns = _find_window_runs(pieces, length, gram)
    sizes = columns["windows"] + (length - gram)
    positions = concat_ranges(run_starts - 1, sizes)
    positions += gram * (positions >= np.repeat(gram_starts, sizes))
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)),
        pa.py_buffer(block.data[positions]),
    ]
    flanks = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    return columns | {
        "lead": (gram_starts - run_starts).astype(np.int32),
        "at_edge": columns["first"] == 0,
        "flanks": flanks,
    }


def _split_at_unique_windows(pieces: pa.RecordBatch, length: int) -> dict:
    """Apply the state masks in the `kept` column to the open windows, then split the fragments at unique windows."""
    block, states = _unpack_window_states(pieces, length)
    states[states == OPEN] = UNIQUE
    row_indices = pc.list_parent_indices(pieces["kept"]).to_numpy()
    runs = pieces["kept"].flatten()
    run_starts, run_lengths, *masks = (field.to_numpy() for field in runs.flatten())
    bit_indices = np.minimum(concat_ranges(np.zeros_like(run_starts), run_lengths), 31)
    states[concat_ranges(block.offsets[row_indices] + run_starts, run_lengths)] = sum(
        np.repeat(mask, run_lengths) >> bit_indices & 1 for mask in masks
    )
    starts, ends = find_true_runs(states != UNIQUE)
    ends = ends + length - 1
    columns = {
        "content": _slice_bytes(block.data, starts, ends),
        "states": _slice_bytes(states, starts, ends),
    }
    return _to_document_offsets(pieces, block, starts) | columns


def _extract_block_suffixes(
    pieces: pa.RecordBatch, length: int, starts_per_tile: int, state: int
) -> dict:
    block, states = _unpack_window_states(pieces, length)
    starts = np.flatnonzero(states >= OPEN)
    row_indices = block.owners(starts)
    bounds = np.searchsorted(starts, block.offsets)
    index = np.arange(len(starts))
    ordinal = index - bounds[row_indices]
    next_tile = index + starts_per_tile - ordinal % starts_per_tile
    tile_ends = starts.take(next_tile, mode="clip") + length - 1
    ends = np.where(
        next_tile < bounds[row_indices + 1],
        tile_ends,
        block.offsets[row_indices + 1] - 1,
    )
    at_boundary = (starts == block.offsets[row_indices]) | (
        (ordinal > 0) & (ordinal % starts_per_tile == 0)
    )
    prev_bytes = np.where(at_boundary, DIVERSE, block.data[starts - 1].astype(np.int32))
    starts, ends, prev_bytes = (
        values[states[starts] == state] for values in (starts, ends, prev_bytes)
    )
    head_hashes = block.hashes(starts, starts + length).view(np.int64)
    return _to_document_offsets(pieces, block, starts) | {
        "head": head_hashes,
        "before": prev_bytes,
        "suffix": _slice_bytes(block.data, starts, ends),
    }


def _to_document_offsets(
    pieces: pa.RecordBatch, block: TextBlock, positions: np.ndarray
) -> dict:
    """Convert each block position to a doc_id and a byte offset within that document."""
    row_indices = block.owners(positions)
    offsets = (
        pieces["start"].to_numpy()[row_indices] + positions - block.offsets[row_indices]
    )
    return {"doc_id": pieces["doc_id"].take(row_indices), "start": offsets}


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
