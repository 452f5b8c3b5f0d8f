"""Line deduplication using a suffix array over line ids, implemented with built-in DataFrame operations.

Each document is represented as the sequence of ids of its non-blank lines. A unique line cannot be part of a repeat,
so the sequences are split into segments at unique lines, and identical segments are indexed once. Prefix doubling
ranks the suffixes of the segments. The ranks from all passes give the longest common prefix (LCP) of adjacent
suffixes in the array, and an LCP interval contains all occurrences of a run.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.corpus import (
    WORD_PATTERN,
    self_cleaning,
    stored,
    deduplicate_by_doc_id,
)
from rentlens.operators.joins import splittable_join

# Running aggregates over the suffix array are computed in blocks of this many rows, then carried across blocks.
SCAN_ROWS = 1 << 16
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33
# Distinct suffixes rarely share more lines than this, so checking for rank convergence is worthwhile from here on.
_LONG_RUN_THRESHOLD = 64


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove duplicate runs of lines and return doc_id, text, n_lines, n_removed and runs.

    By default every repeated run counts, even a single short line such as a footer. An occurrence is a duplicate if
    the run also starts in a smaller doc_id or earlier in the same text, so the first occurrence of a line is always
    kept. `runs` lists the text's maximal repeated runs of any size, including first occurrences, as (zero-based
    line_no, n_lines).

    To preserve short lines, such as closing braces in code, raise both `min_lines` and `min_chars`: a run is then
    removed only if it has at least `min_lines` lines, or is a single line of at least `min_chars` characters.

    Lines are split on line feeds and compared exactly. Blank lines are kept and do not break a run. A null text
    stays null and has no lines, and texts are never truncated. Null and duplicate ids are handled by
    `deduplicate_by_doc_id`, other columns are ignored, and empty input returns no rows.
    """
    return _remove_duplicate_runs(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select("doc.*", "n_lines", "n_removed", "runs")


def without_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Deduplicate text as in `drop_repeated_runs`, preserving all input columns regardless of their names."""
    return _remove_duplicate_runs(docs, min_lines, min_chars).select("doc.*")


def _remove_duplicate_runs(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    docs = deduplicate_by_doc_id(docs)
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    joined = packed.join(
        _line_verdicts(docs, min_lines, min_chars).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    non_null_arrays = {name: F.coalesce(name, F.array()) for name in ("copies", "runs")}
    joined = joined.withColumns({"lines": F.split("doc.text", "\n"), **non_null_arrays})
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "copies"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("copies").cast("long").alias("n_removed"),
        "runs",
    )


@self_cleaning
def _line_verdicts(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the line numbers to remove (`copies`) and the maximal `runs` of each document with a repeated line."""
    run = F.struct("line_no", F.col("longest").alias("n_lines"))
    return (
        _flag_repeated_lines(docs, min_lines, min_chars)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("is_copy"), F.col("line_no"))).alias("copies"),
            F.sort_array(F.collect_list(F.when(F.col("starts_run"), run))).alias(
                "runs"
            ),
        )
    )


def _flag_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each repeated line with `starts_run`, `is_copy` and `longest`, the longest repeated run starting there."""
    lines = _segment_lines(docs, min_chars)
    location = F.struct("doc_id", "line_no")
    suffixes = lines.groupBy("segment", "offset", "line_id", "remaining")
    suffixes = _rank_suffixes(
        suffixes.agg(F.min(location).alias("earliest"), F.count("*").alias("copies"))
    )
    suffix_array = _build_suffix_array(suffixes)
    repeat_stats = _summarize_lcp_intervals(
        suffix_array,
        _build_lcp_array(suffix_array, suffixes),
        {"first_line": 1, "first_run": min_lines},
    )
    by_suffix = splittable_join(
        suffixes.select("segment", "offset", "rank"), repeat_stats, ["rank"]
    )
    annotated_lines = lines.join(by_suffix, ["segment", "offset"])

    doc_window = Window.partitionBy("doc_id").orderBy("position")
    starts_duplicate_run = (F.col("remaining") >= min_lines) & (
        location > F.col("first_run")
    )
    duplicate_run_end = F.max(
        F.when(starts_duplicate_run, F.col("position") + min_lines).otherwise(0)
    ).over(doc_window)
    is_duplicate = (duplicate_run_end > F.col("position")) | (
        F.col("is_long") & (location > F.col("first_line"))
    )
    return annotated_lines.withColumns(
        {
            "is_copy": is_duplicate,
            "starts_run": F.lag("longest", 1, 0).over(doc_window) <= F.col("longest"),
        }
    )


def _segment_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each repeated line with its segment, its offset in the segment and the number of lines `remaining`."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        is_long = (F.length(line) >= min_chars).alias("is_long")
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(
                line_no.alias("line_no"), F.unhex(F.md5(line)).alias("line_id"), is_long
            ),
        )

    non_blank_lines = F.array_compact(
        F.transform(F.split("text", "\n"), build_line_struct)
    )
    lines = docs.select(
        "doc_id", F.posexplode(non_blank_lines).alias("position", "line")
    )
    lines = stored(lines.select("doc_id", "position", "line.*"), "lines")
    repeated_ids = stored(
        lines.groupBy("line_id").count().filter("count > 1").select("line_id"),
        "repeated-lines",
    )
    island = F.col("position") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    islands = (
        lines.join(repeated_ids, "line_id", "left_semi")
        .withColumn("island", island)
        .groupBy("doc_id", "island")
    )
    segments = islands.agg(
        F.sort_array(F.collect_list(F.struct(*lines.columns[1:]))).alias("lines")
    )
    segment_hash = F.unhex(
        F.md5(
            F.array_join(
                F.transform("lines.line_id", lambda line_id: F.hex(line_id)), ""
            )
        )
    )
    hashed_segments = segments.withColumns(
        {"segment": segment_hash, "size": F.size("lines")}
    )
    exploded = hashed_segments.select(
        "doc_id", "segment", "size", F.posexplode("lines").alias("offset", "line")
    )
    remaining = (F.col("size") - F.col("offset")).alias("remaining")
    return stored(
        exploded.select("doc_id", "segment", "offset", remaining, "line.*"), "segments"
    )


def _rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling, adding `history` (entry k ranks the first 2^k lines) and the final `rank`.

    Ranks are ordered but not consecutive, and only identical suffixes share a final rank. Iteration stops once the
    prefix covers the longest segment, or early on very long segments when a pass breaks no ties.
    """
    max_length = suffixes.agg(F.max("remaining")).first()[0] or 0
    initial_cols = {
        "prefix": F.col("line_id"),
        "history": F.array().cast("array<long>"),
    }
    suffixes = suffixes.withColumns(initial_cols).drop("line_id")
    step = 1
    segment_window = Window.partitionBy("segment").orderBy("offset")
    converged = F.count_distinct(F.element_at("history", -2)) == F.count_distinct(
        "rank"
    )
    while True:
        ranks = (
            suffixes.select("prefix")
            .distinct()
            .orderBy("prefix")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        doubled_prefix = F.struct(
            F.col("rank").alias("head"),
            F.lead("rank", step, -1).over(segment_window).alias("tail"),
        )
        ranked = suffixes.drop("rank").join(ranks, "prefix")
        history = F.array_append("history", F.col("rank"))
        suffixes = stored(
            ranked.withColumns({"prefix": doubled_prefix, "history": history}),
            "suffixes",
        )
        if step >= max_length or (
            _LONG_RUN_THRESHOLD <= step < max_length / 4
            and suffixes.agg(converged).first()[0]
        ):
            return suffixes
        step *= 2


def _build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return one row per distinct suffix with `slot`, its consecutive zero-based index in sorted order."""
    partition_id = F.shiftright("rank", _ROW_BITS)
    row_index = F.col("rank") % (1 << _ROW_BITS)
    partition_sizes = suffixes.groupBy(partition_id.alias("part")).agg(
        (F.max(row_index) + 1).alias("rows")
    )
    partition_offsets = partition_sizes.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias(
            "first_slot"
        ),
    )
    representative = F.min(
        F.struct("earliest", "segment", "offset", "remaining", "history")
    )
    distinct_suffixes = suffixes.groupBy("rank").agg(
        representative.alias("example"), F.sum("copies").alias("copies")
    )
    # The offsets are small enough to broadcast: one row per shuffle partition.
    with_offsets = distinct_suffixes.withColumn("part", partition_id).join(
        F.broadcast(partition_offsets), "part"
    )
    return stored(
        with_offsets.select(
            (F.col("first_slot") + row_index).alias("slot"),
            "rank",
            "copies",
            "example.*",
        ),
        "suffix-array",
    )


def _build_lcp_array(suffix_array: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return (slot, lcp) for all slots but the first, where lcp counts leading lines shared with the previous suffix.

    Ranks that match up to pass k imply at least 2^k common lines but fewer than 2^(k+1). Both suffixes advance by
    2^k lines and are compared again, so a pair takes one iteration per set bit of its LCP.
    """
    current_cols = ["segment", "offset", "history"]
    other_cols = ["other_segment", "other_offset", "other_history"]
    predecessors = suffix_array.select(F.col("slot") + 1, *current_cols).toDF(
        "slot", *other_cols
    )
    pairs = (
        suffix_array.select("slot", *current_cols)
        .join(predecessors, "slot")
        .withColumn("lcp", F.lit(0))
    )
    n_equal_ranks = F.size(
        F.filter(
            F.zip_with("history", "other_history", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    jump = F.floor(F.pow(F.lit(2), n_equal_ranks - 1)).cast("int")
    partial_lcps = []
    while True:
        advanced_cols = {
            name: F.col(name) + F.col("jump")
            for name in ("lcp", "offset", "other_offset")
        }
        pairs = stored(
            pairs.withColumn("jump", jump)
            .withColumns(advanced_cols)
            .drop("history", "other_history"),
            "lcp",
        )
        partial_lcps.append(pairs.select("slot", "lcp"))
        if (pairs := pairs.filter("jump > 1")).isEmpty():
            return (
                reduce(DataFrame.union, partial_lcps)
                .groupBy("slot")
                .agg(F.max("lcp").alias("lcp"))
            )
        pairs = pairs.join(suffixes.select(*current_cols), current_cols[:2]).join(
            suffixes.select(*current_cols).toDF(*other_cols), other_cols[:2]
        )


def _summarize_lcp_intervals(
    suffix_array: DataFrame, lcp_array: DataFrame, depths: dict[str, int]
) -> DataFrame:
    """Return each rank's `longest` repeated run and, for each named depth, the first occurrence in its LCP interval.

    An interval contains the suffixes that share at least `depth` leading lines; a new one starts where lcp < depth.
    """
    next_lcps = lcp_array.select(
        (F.col("slot") - 1).alias("slot"), F.col("lcp").alias("next_lcp")
    )
    rows = (
        suffix_array.join(lcp_array, "slot", "left")
        .join(next_lcps, "slot", "left")
        .fillna(0, ["lcp", "next_lcp"])
    )
    longest_run = F.when(F.col("copies") > 1, F.col("remaining")).otherwise(
        F.greatest("lcp", "next_lcp")
    )
    rows = rows.withColumns(
        {"block": F.floor(F.col("slot") / SCAN_ROWS), "longest": longest_run}
    )
    rows = rows.withColumn("depth", F.explode(F.lit(sorted(set(depths.values())))))
    boundary_slot = F.when(F.col("lcp") < F.col("depth"), F.col("slot"))
    interval_start = (
        F.max(boundary_slot)
        .over(Window.partitionBy("depth", "block").orderBy("slot"))
        .alias("opened")
    )
    rows = stored(
        rows.select("depth", "block", "rank", "longest", "earliest", interval_start),
        "intervals",
    )

    preceding_window = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = rows.groupBy("depth", "block").agg(F.max("opened").alias("opened"))
    carried_starts = last_starts.select(
        "depth", "block", F.max("opened").over(preceding_window).alias("carried")
    )
    rows = rows.join(carried_starts, ["depth", "block"]).withColumn(
        "interval", F.coalesce("opened", "carried")
    )
    first_occurrences = rows.groupBy("depth", "interval").agg(
        F.min("earliest").alias("original")
    )
    depth_aggs = (
        F.min(F.when(F.col("depth") == depth, F.col("original"))).alias(name)
        for name, depth in depths.items()
    )
    return (
        splittable_join(rows, first_occurrences, ["depth", "interval"])
        .groupBy("rank", "longest")
        .agg(*depth_aggs)
    )
