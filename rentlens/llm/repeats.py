"""Exact-substring deduplication using the longest common prefix (LCP) interval tree of a distributed suffix array.

Candidate suffixes are partitioned by their first window and sorted. Each block is scanned once, in order, with a stack
of open LCP intervals. Every interval is right-maximal; if its suffixes are not all preceded by the same byte, it is
also left-maximal and therefore a maximal repeat. Hot windows are range-partitioned across blocks, with boundary
suffixes replicated between those blocks so that no interval is missed.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.blocks import iter_block_slices
from rentlens.llm.corpus import stored, deduplicate_by_doc_id
from rentlens.llm.suffixes import (
    CROWDED,
    DIVERSE,
    OPEN,
    find_candidate_fragments,
    extract_suffixes,
)
from rentlens.operators.joins import splittable_join

# Skew threshold: suffixes whose first window occurs more often than this are split across several tasks.
CROWD = 10_000

# Start offset that marks a suffix replicated from another block.
_BOUNDARY_SENTINEL = -1
_INTERVAL_SCHEMA = "head long, length long, repeat_id string, outermost array<struct<doc_id: long, start: long>>"
_LOCATION_TYPE = pa.struct({"doc_id": pa.int64(), "start": pa.int64()})
_INTERVAL_TYPE = pa.struct(
    {
        "head": "int64",
        "length": "int64",
        "repeat_id": "string",
        "outermost": pa.list_(_LOCATION_TYPE),
    }
)


class MaximalRepeats:
    """Finds maximal repeats of at least `min_bytes` in the UTF-8 texts of a corpus. Repeats never span documents.

    A region in which more than `starts_per_tile` repeats begin, such as periodic text, is split into overlapping
    tiles to keep the work linear. A repeat that crosses a tile boundary is then reported in overlapping parts that
    cover the same bytes.

    Null text is treated as empty, and texts are never truncated. Repeats within a document count, even if they
    overlap. Null and duplicate ids are handled by `deduplicate_by_doc_id`. Other columns are ignored, and empty
    input returns no rows.
    """

    def __init__(
        self, docs: DataFrame, min_bytes: int = 200, starts_per_tile: int = 64
    ):
        content = F.coalesce("text", F.lit("")).cast("binary").alias("content")
        self._docs = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
            "doc_id", content
        )
        fragments = find_candidate_fragments(self._docs, min_bytes, CROWD)
        regular, skewed = (
            extract_suffixes(fragments, state, min_bytes, starts_per_tile)
            for state in (OPEN, CROWDED)
        )
        self._suffixes = regular.union(skewed)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for interval_batch in batched(
                iter_maximal_intervals(_iter_suffix_rows(batches), min_bytes), 4096
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(interval_batch, _INTERVAL_TYPE)
                )

        ordered = (
            regular.repartition("head")
            .sortWithinPartitions("head", "suffix")
            .withColumn("block", F.lit(0))
        )
        intervals = ordered.mapInArrow(scan, _INTERVAL_SCHEMA)
        if not (skewed := stored(skewed, "crowded-suffixes")).isEmpty():
            partitioned = skewed.repartitionByRange(
                "suffix", "doc_id", "start"
            ).withColumn("block", F.spark_partition_id())
            partitioned = stored(partitioned, "suffix-ranges")
            blocks = partitioned.unionByName(
                _replicate_boundary_suffixes(partitioned)
            ).repartitionByRange("block")
            intervals = intervals.union(
                blocks.sortWithinPartitions("block", "suffix").mapInArrow(
                    scan, _INTERVAL_SCHEMA
                )
            )
        self._intervals = stored(intervals, "intervals")

    def occurrences(self) -> DataFrame:
        """Return every occurrence of each maximal repeat: repeat_id (MD5 of its bytes), length, doc_id and start."""
        repeats = self._intervals.select("head", "length", "repeat_id").distinct()
        lengths = repeats.groupBy("head").agg(F.collect_set("length").alias("lengths"))
        prefixes = splittable_join(self._suffixes, lengths, ["head"]).withColumn(
            "length", F.explode("lengths")
        )
        prefixes = prefixes.filter(F.col("length") <= F.octet_length("suffix"))
        hashed_prefixes = prefixes.select(
            F.md5(F.substring("suffix", 1, "length")).alias("repeat_id"),
            "length",
            "doc_id",
            "start",
        )
        return splittable_join(
            hashed_prefixes, repeats.select("repeat_id"), ["repeat_id"]
        )

    def spans(self) -> DataFrame:
        """Merge overlapping and adjacent repeats into byte ranges: doc_id, start and exclusive end."""
        locations = self._intervals.select("length", F.inline("outermost"))
        locations = locations.withColumn("end", F.col("start") + F.col("length"))
        doc_window = Window.partitionBy("doc_id").orderBy("start")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = locations.withColumn(
            "is_new", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        runs = flagged.withColumn("run", F.count_if("is_new").over(doc_window)).groupBy(
            "doc_id", "run"
        )
        return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
            "run"
        )

    def removed(self) -> DataFrame:
        """Return doc_id, n_bytes, removed `spans` and `kept` bytes per document. Removal may split a character."""
        spans_by_doc = (
            self.spans()
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        )
        docs = self._docs.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
        spans = F.coalesce("spans", F.array())
        n_bytes = F.octet_length("content").cast("long")
        docs = docs.withColumns({"spans": spans, "n_bytes": n_bytes})

        def slice_content(start: Column, end: Column) -> Column:
            # array_join only accepts strings; the cast preserves the underlying bytes.
            return F.substring(
                "content", (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        starts = F.array_prepend("spans.end", F.expr("0L"))
        ends = F.array_append("spans.start", F.col("n_bytes"))
        gaps = F.zip_with(starts, ends, slice_content)
        return docs.select(
            "doc_id",
            "n_bytes",
            "spans",
            F.array_join(gaps, "").cast("binary").alias("kept"),
        )


def _replicate_boundary_suffixes(suffixes: DataFrame) -> DataFrame:
    """Copy boundary suffixes between blocks that share a first window (`head`), setting `start` to a sentinel.

    An interval that extends into another block needs only two suffixes from either end of it: the outermost one,
    and the nearest one with a different preceding byte.
    """
    head_blocks = (
        suffixes.groupBy("head")
        .agg(F.collect_set("block").alias("blocks"))
        .filter(F.size("blocks") > 1)
    )
    head_blocks = stored(head_blocks, "split-heads")
    shared = suffixes.join(head_blocks.select("head"), "head", "left_semi")
    row = F.struct("suffix", "doc_id", "start", "before")
    bounds = shared.groupBy("head", "block", "before").agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    mins = F.sort_array(F.collect_list("first"))
    maxes = F.sort_array(F.collect_list("last"), asc=False)
    edges = bounds.groupBy("head", "block").agg(
        F.array_union(F.slice(mins, 1, 2), F.slice(maxes, 1, 2)).alias("edges")
    )
    replicas = edges.join(head_blocks, "head").withColumn(
        "block", F.explode(F.array_remove("blocks", F.col("block")))
    )
    return replicas.select("head", "block", F.inline("edges")).withColumn(
        "start", F.lit(_BOUNDARY_SENTINEL)
    )


@dataclass(slots=True)
class _LcpInterval:
    """Suffixes that share a prefix of `length` bytes.

    `once` and `twice` are bitmasks of the preceding bytes seen at least once and at least twice.
    """

    length: int
    once: int = 0
    twice: int = 0
    leaves: list[tuple] = field(default_factory=list)

    def absorb(self, once: int, twice: int = 0) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def iter_maximal_intervals(
    suffixes: Iterable[tuple], min_bytes: int
) -> Iterator[tuple]:
    """Yield (head, length, repeat_id, outermost) for the left-diverse intervals, in post-order.

    `suffixes` must be sorted (block, head, suffix, before, doc_id, start) tuples. `outermost` lists the occurrences
    not contained in a longer repeat: those in no child interval whose preceding byte no other occurrence shares.
    """
    stack = [_LcpInterval(0)]
    for row, next_row in pairwise(chain(suffixes, [(None, None)])):
        block, head, suffix, prev_byte, doc_id, start = row
        lcp = (
            _common_prefix_length(suffix, next_row[2])
            if head == next_row[1] and block == next_row[0]
            else 0
        )
        if lcp > stack[-1].length:
            stack.append(_LcpInterval(lcp))
        stack[-1].absorb(1 << prev_byte)
        if start != _BOUNDARY_SENTINEL and len(stack) > 1:
            stack[-1].leaves.append((prev_byte, (doc_id, start)))
        while stack[-1].length > lcp:
            closed = stack.pop()
            if closed.length >= min_bytes and (
                closed.once.bit_count() > 1 or closed.once >> DIVERSE
            ):
                outermost = [
                    loc
                    for byte, loc in closed.leaves
                    if byte == DIVERSE or not closed.twice >> byte & 1
                ]
                yield head, closed.length, hashlib.md5(
                    suffix[: closed.length]
                ).hexdigest(), outermost
            if stack[-1].length < lcp:
                stack.append(_LcpInterval(lcp))
            stack[-1].absorb(closed.once, closed.twice)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    if right.startswith(left):
        return len(left)
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def _iter_suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = batch.select(
            ["block", "head", "suffix", "before", "doc_id", "start"]
        ).columns
        for row_slice in iter_block_slices(batch["suffix"]):
            yield from zip(
                *(
                    column[row_slice].to_numpy(zero_copy_only=False).tolist()
                    for column in columns
                )
            )
