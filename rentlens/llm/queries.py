"""Predefined corpus queries. Each takes (spark, tables_dir) and applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.decontamination import contamination
from rentlens.llm.jaccard import near_duplicate_groups
from rentlens.llm.language import LanguageModel, identify_languages
from rentlens.llm.lines import drop_repeated_runs
from rentlens.llm.mixing import profile_documents, mix_corpus
from rentlens.llm.quality import evaluate_quality
from rentlens.llm.repeats import MaximalRepeats
from rentlens.llm.secret_examples import generate_synthetic_examples
from rentlens.llm.secret_scan import PATTERNS, SecretTagger, scan_secrets
from rentlens.llm.toxicity import ToxicityModel, score_toxicity
from rentlens.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls
from rentlens.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7

# Site-specific rules that take precedence over the general blocklist.
SITE_POLICY = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes rules calibrated per language on the labels."""
    evaluated = evaluate_quality(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "labels"),
    )
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *stat_cols, "base_failed", "kept", "stratum", "level", "failed_rules"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 75% Jaccard similarity threshold on five-word shingles."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more, returning each document's removed spans and a hash of the remainder."""
    return (
        MaximalRepeats(read_table(spark, tables_dir, "documents"))
        .removed()
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
            _size_as_long("spans").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
            "spans",
        )
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity, holding the labels of a third of the documents out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _in_fold(1, of=3)
    scored = score_toxicity(
        docs,
        ToxicityModel.fit(
            docs, read_table(spark, tables_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's copy count in a mix of half the tokens, balanced by source, language and topic."""
    return mix_corpus(profile_documents(read_table(spark, tables_dir, "documents")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence."""
    return drop_repeated_runs(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    matches = contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        _size_as_long("hit_positions").alias("n_hit"),
        _size_as_long("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
        _size_as_long("near_item_ids").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each page is allowed by the site policy, falling back to the blocklist."""
    return evaluate_urls(read_table(spark, tables_dir, "pages"), SITE_POLICY)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a hash of the regex matches."""
    docs = read_table(spark, tables_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(
        docs, SecretTagger.fit(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(_size_as_long(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _size_as_long(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
