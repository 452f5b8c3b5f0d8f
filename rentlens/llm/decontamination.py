"""Benchmark decontamination with a positional inverted index, using built-in DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.corpus import (
    ascii_lower,
    broadcast_if_small,
    self_cleaning,
    stored,
    deduplicate_by_doc_id,
    extract_words,
)
from rentlens.operators.joins import splittable_join

# Matches sequences of digits, lowercase ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_terms(text: Column) -> Column:
    return extract_words(ascii_lower(text), TERM_PATTERN)


class PositionalIndex:
    """An inverted index with one posting (term, doc_id, zero-based position) per word in a corpus.

    Postings keep the input partitioning, so building the index needs no shuffle and frequent terms cause no skew.
    Persist `postings` as a table to search for later benchmarks without rescanning the texts.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(cls, docs: DataFrame) -> "PositionalIndex":
        postings = docs.select(
            "doc_id",
            F.posexplode(extract_terms(F.col("text"))).alias("position", "term"),
        )
        return cls(stored(postings, "postings"))

    def search(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Find matches of distinct phrases (phrase_id, terms); return phrase_id, doc_id, start, length and distance.

        Each posting of a phrase's rarest term gives a candidate start. Every other term must occur within `slop`
        words of its expected position, and `distance` is the largest displacement (0 for an exact match). The
        second rarest term is checked first, so long posting lists are read only for the remaining documents.
        """
        terms_df = phrases_df.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        # Measure size in 32-byte rows so that term length also counts towards the broadcast threshold.
        size_in_rows = (
            terms_df.agg(F.sum(F.ceil(F.octet_length("term") / 32) + 1)).first()[0] or 0
        )
        frequencies_df = self._lists(terms_df, size_in_rows).groupBy("term").count()
        rarity_rank = F.row_number().over(
            Window.partitionBy("phrase_id").orderBy(
                F.asc_nulls_first("count"), "offset"
            )
        )
        terms_df = stored(
            splittable_join(terms_df, frequencies_df, ["term"], "left").withColumn(
                "rarity", rarity_rank
            ),
            "terms",
        )

        rarest_postings = self.postings.join(
            broadcast_if_small(terms_df.filter("rarity = 1"), size_in_rows), "term"
        )
        start = (F.col("position") - F.col("offset")).alias("start")
        candidates_df = rarest_postings.select(
            "phrase_id", "doc_id", start, "length", F.lit(0).alias("distance")
        )
        candidates_df = stored(candidates_df, "proposals")
        second_terms_df = terms_df.filter("rarity = 2")
        other_terms_df = terms_df.filter("rarity > 2")
        pair_matches_df = stored(
            _intersect_postings(
                candidates_df,
                second_terms_df,
                self._lists(second_terms_df, size_in_rows),
                slop,
                size_in_rows,
            ),
            "pairs",
        )
        doc_ids_df = pair_matches_df.select("doc_id").distinct()
        other_postings = self._lists(other_terms_df, size_in_rows).join(
            broadcast_if_small(doc_ids_df, doc_ids_df.count()), "doc_id", "left_semi"
        )
        full_matches_df = _intersect_postings(
            pair_matches_df, other_terms_df, other_postings, slop, size_in_rows
        )
        return stored(
            candidates_df.filter("length = 1")
            .union(pair_matches_df.filter("length = 2"))
            .union(full_matches_df),
            "matches",
        )

    def _lists(self, terms_df: DataFrame, size_in_rows: int) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(terms_df.select("term").distinct(), size_in_rows),
            "term",
            "left_semi",
        )


def _intersect_postings(
    candidates_df: DataFrame,
    terms_df: DataFrame,
    postings: DataFrame,
    slop: int,
    size_in_rows: int,
) -> DataFrame:
    """Keep candidates for which every given term of the phrase occurs within `slop` of its expected position."""
    required_count = F.count("*").over(Window.partitionBy("phrase_id")).alias("wanted")
    probes_df = candidates_df.join(
        broadcast_if_small(
            terms_df.select("phrase_id", "offset", "term", required_count), size_in_rows
        ),
        "phrase_id",
    )
    probes_df = probes_df.withColumn("expected", F.col("start") + F.col("offset"))
    # Bin positions to run the range join as an equi-join. Postings near a boundary also go in the adjacent bin.
    bin_size = 16 * slop + 1
    bins = F.sequence(
        F.floor((F.col("position") - slop) / bin_size),
        F.floor((F.col("position") + slop) / bin_size),
    )
    binned_df = probes_df.withColumn("page", F.floor(F.col("expected") / bin_size))
    displacement = F.abs(F.col("position") - F.col("expected"))
    term_matches_df = binned_df.join(
        postings.withColumn("page", F.explode(bins)), ["doc_id", "term", "page"]
    ).filter(displacement <= slop)
    match_keys = ["phrase_id", "doc_id", "start", "length"]
    nearest_df = term_matches_df.groupBy(*match_keys, "wanted", "offset").agg(
        F.min(F.greatest(displacement, "distance")).alias("distance")
    )
    match_counts_df = nearest_df.groupBy(*match_keys, "wanted").agg(
        F.count("*").alias("met"), F.max("distance").alias("distance")
    )
    return match_counts_df.filter("met = wanted").select(*match_keys, "distance")


def build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return (item_id, phrase_id, terms) for each `width`-word n-gram of an item; a shorter item is one n-gram."""
    items_df = benchmark.select(
        "item_id", extract_terms(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    ngrams_df = items_df.select(
        "item_id",
        F.explode(
            F.transform(starts, lambda start: F.slice("words", start, width))
        ).alias("terms"),
    )
    return ngrams_df.withColumn(
        "phrase_id", F.unhex(F.md5(F.array_join("terms", " ")))
    ).distinct()


@self_cleaning
def contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2
) -> DataFrame:
    """Return doc_id, n_words and the sorted arrays hit_positions, item_ids and near_item_ids for each document.

    hit_positions are the word positions covered by an exact benchmark n-gram match, and item_ids are the matched
    items. near_item_ids are additional items with an n-gram whose words are displaced by at most `slop` positions.

    Null text in either table has no words, and texts are never truncated. Duplicate item ids are listed once; items
    with a null id still contribute to hit_positions. Null and duplicate doc_ids are handled by `deduplicate_by_doc_id`
    and other columns are ignored. An empty benchmark produces no hits, and an empty corpus produces no rows.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    index = PositionalIndex.build(docs)
    ngrams_df = stored(build_benchmark_ngrams(benchmark, width), "windows")
    matches_df = index.search(ngrams_df.select("phrase_id", "terms").distinct(), slop)
    is_exact = F.col("distance") == 0
    hit_position = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("position")
    hits_df = (
        matches_df.filter(is_exact)
        .select("doc_id", hit_position)
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("hits"))
    )
    best_matches_df = matches_df.groupBy("doc_id", "phrase_id").agg(
        F.min("distance").alias("distance")
    )
    items_df = (
        best_matches_df.join(ngrams_df.select("phrase_id", "item_id"), "phrase_id")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("exact"),
            F.collect_set("item_id").alias("near"),
        )
    )
    word_counts_df = index.postings.select("doc_id", F.lit(1).alias("words")).union(
        docs.select("doc_id", F.lit(0))
    )
    report_df = word_counts_df.groupBy("doc_id").agg(F.sum("words").alias("n_words"))
    array_columns = {
        "hit_positions": F.col("hits"),
        "item_ids": F.col("exact"),
        "near_item_ids": F.array_except("near", "exact"),
    }
    sorted_arrays = (
        F.sort_array(F.coalesce(values, F.array())).alias(name)
        for name, values in array_columns.items()
    )
    return (
        report_df.join(hits_df, "doc_id", "left")
        .join(items_df, "doc_id", "left")
        .select("doc_id", "n_words", *sorted_arrays)
    )
