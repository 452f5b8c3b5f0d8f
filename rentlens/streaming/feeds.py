"""Streaming ingestion and monitoring of feed pages. No watermark is set, because late pages must not be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.functions.labels import download_time
from rentlens.operators.joins import null_safe_join
from rentlens.sources.batches import BatchTable, KeyedTable
from rentlens.sources.feeds import OCCUPATION_FEED, Feed, feed_records, parse_pages
from rentlens.sources.storage import replace_table
from rentlens.streaming.sinks import start_stream

_PAGE_KEYS = ["file_name", "page_offset"]


class FeedIngest:
    """Deduplicates a feed's pages, appending their records to `table` and malformed pages to `quarantine`.

    The `seen` table stores a digest of each ingested page, so the query is stateless. Pages are deduplicated within
    each task before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = OCCUPATION_FEED):
        self.folder = folder
        self.feed = feed
        self.table = BatchTable(spark, f"{folder}/records")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.seen = BatchTable(spark, f"{folder}/seen")

    def start(
        self, pages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of (feed, file_name, page_offset, body)."""
        feed_df = pages_df.filter(F.col("feed") == self.feed.name).select(
            *_PAGE_KEYS, "body", F.sha2("body", 256).alias("digest")
        )
        return start_stream(feed_df, self._write_batch, self.folder, trigger_interval)

    def _write_batch(self, pages_df: DataFrame, batch_id: int) -> None:
        dedup_keys = [*_PAGE_KEYS, "digest"]
        pages_df = pages_df.dropDuplicates(dedup_keys)
        if prior_batch_ids := [
            stored_id for stored_id in self.seen.batches() if stored_id < batch_id
        ]:
            pages_df = null_safe_join(
                pages_df,
                self.seen.read_batches(prior_batch_ids),
                dedup_keys,
                "left_anti",
            )
        malformed_body = F.when(F.col("malformed"), F.col("body")).alias("body")
        parsed_df = parse_pages(pages_df, self.feed).select(
            *dedup_keys, "malformed", "records", malformed_body
        )
        parsed_df = replace_table(parsed_df, f"{self.folder}/parsed")
        self.table.write(batch_id, feed_records(parsed_df, self.feed, _PAGE_KEYS))
        self.quarantine.write(
            batch_id, parsed_df.filter("malformed").select(*_PAGE_KEYS, "body")
        )
        self.seen.write(batch_id, parsed_df.select(*dedup_keys))


class FeedMonitor:
    """Upserts each feed's daily volume, malformed page and late arrival metrics into `table`."""

    def __init__(
        self, spark: SparkSession, folder: str, late_after_seconds: int = 3600
    ):
        self.folder = folder
        self.late_after_seconds = late_after_seconds
        self.table = KeyedTable(spark, f"{folder}/daily", ["feed", "landed_on"])

    def start(
        self, pages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of (feed, file_name, landed_at, body)."""
        delay = F.floor(
            (F.col("landed_at") - download_time(F.col("file_name"))).cast(
                "decimal(20,6)"
            )
        ).cast("bigint")
        daily_metrics_df = (
            parse_pages(pages_df)
            .withColumn("delay", delay)
            .groupBy("feed", F.col("landed_at").cast("date").alias("landed_on"))
            .agg(
                F.count("*").alias("pages"),
                F.count_if("malformed").alias("malformed_pages"),
                F.sum("record_count").alias("records"),
                F.count_if(F.col("delay") > self.late_after_seconds).alias(
                    "late_pages"
                ),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        return start_stream(
            daily_metrics_df, self.table.upsert, self.folder, trigger_interval
        )
