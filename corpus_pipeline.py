"""Build a training mix from raw documents: language ID, line and near-duplicate removal, decontamination, mixing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, including extra ones. After the first stage, doc_id is non-null and unique. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.corpus import WORD_PATTERN, stored, deduplicate_by_doc_id
from rentlens.llm.decontamination import contamination
from rentlens.llm.jaccard import near_duplicate_groups
from rentlens.llm.language import LanguageModel
from rentlens.llm.lines import without_repeated_runs
from rentlens.llm.mixing import profile_documents, mix_corpus
from rentlens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language score, null text or no letters; fill a null lang with the prediction."""
    docs = deduplicate_by_doc_id(docs)
    prediction = LanguageModel.fit(docs).predict(spark, F.col("text"))
    scored_df = docs.select(F.struct("*").alias("doc"), prediction.alias("found"))
    labelled = F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang_pred"))
    return (
        scored_df.filter(F.col("found.score") >= MIN_LANGUAGE_SCORE)
        .select(labelled.alias("doc"))
        .select("doc.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and drop documents left with no words."""
    cleaned_df = without_repeated_runs(docs).filter(F.col("text").rlike(WORD_PATTERN))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of near duplicates."""
    return _exclude_rejected(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    contamination_df = contamination(
        docs, read_table(spark, sf_dir, "benchmark"), slop=0
    )
    return _exclude_rejected(docs, contamination_df.filter("size(hit_positions) > 0"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents sampled for the mix, with their topic, n_tokens, sampling rate and number of copies."""
    docs = deduplicate_by_doc_id(docs)
    sampled_df = (
        mix_corpus(profile_documents(docs)).filter("copies > 0").drop("source", "lang")
    )
    return docs.drop(*sampled_df.columns[1:]).join(
        sampled_df.hint("shuffle_hash"), "doc_id"
    )


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs).join(
        stored(rejected_df.select("doc_id"), "rejected"), "doc_id", "left_anti"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materialising each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
