"""Streaming jobs for correction messages, in which shops restate a daily sales total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_sub, datediff, lit, pmod, unix_date

from shelfcast.functions.dates import utc_date
from shelfcast.jobs.loading import open_fact_table
from shelfcast.jobs.outcome import JobResult, finish_job
from shelfcast.layout import SHOP_ITEM
from shelfcast.operators import facts
from shelfcast.sources.paths import sibling_path
from shelfcast.sources.quarantine import has_null, null_reason
from shelfcast.sources.versioned import AppendOnlyTable
from shelfcast.sources.workspace import cached
from shelfcast.streaming.runner import run_batches

_MESSAGE_ID = "message_id"


def ingest_messages(
    messages: DataFrame, output_path: str, partition_days: int = 1
) -> JobResult:
    """Deduplicate messages into `output_path`, routing incomplete ones to `<output_path>_rejected`.

    A message can be redelivered arbitrarily late, so duplicates are detected against the stored
    ids to avoid unbounded streaming state. Duplicates are exact copies, so the tables are
    partitioned by receipt date and each batch reads only its own partitions. If batches span
    months, increase `partition_days` to avoid small files; it must never change for a given table.

    Returns the union of both tables, with each message's `status` and `days_late`.
    """
    spark = messages.sparkSession
    is_incomplete = has_null(SHOP_ITEM.columns)
    received_date = utc_date("received_at")
    day_offset = pmod(unix_date(received_date), lit(partition_days))
    partition_date = date_sub(received_date, day_offset).cast("string")
    accepted = AppendOnlyTable(spark, output_path, messages.schema, partition_date)
    rejected = _open_rejected_table(
        messages, sibling_path(output_path, "rejected"), partition_date
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates([_MESSAGE_ID])) as deduped_df:
            for table, df in (
                (accepted, deduped_df.filter(~is_incomplete)),
                (rejected, _get_incomplete_messages(deduped_df)),
            ):
                existing_ids = table.read(before=batch_id, beside=df).select(
                    _MESSAGE_ID
                )
                table.append(df.join(existing_ids, _MESSAGE_ID, "left_anti"), batch_id)

    num_batches = run_batches(
        messages, sibling_path(output_path, "checkpoint"), ingest_batch
    )
    days_late = datediff(received_date, "sale_date").alias("days_late")
    columns = [_MESSAGE_ID, *SHOP_ITEM.columns, "remark"]
    ingested_dfs = [
        table.read().select(*columns, lit(status).alias("status"), days_late)
        for status, table in (("accepted", accepted), ("rejected", rejected))
    ]
    return finish_job(
        "ingest_messages", DataFrame.union(*ingested_dfs), batches=num_batches
    )


def merge_messages(messages: DataFrame, fact_path: str) -> JobResult:
    """Merge each batch of messages into the fact table and return its sparse view.

    The latest message for each day wins regardless of arrival order, so merges are idempotent.
    """
    fact_table = open_fact_table(messages.sparkSession, fact_path)
    rejected = _open_rejected_table(
        messages, sibling_path(fact_path, "rejected_stream")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected.append(_get_incomplete_messages(batch_df), batch_id)
        valid_df = batch_df.filter(~has_null(SHOP_ITEM.columns))
        fact_table.merge(facts.to_change_records(valid_df))

    num_batches = run_batches(
        messages, sibling_path(fact_path, "checkpoint"), merge_batch
    )
    return finish_job(
        "merge_messages",
        facts.get_current_sales(fact_table.read()),
        batches=num_batches,
    )


def _get_incomplete_messages(messages: DataFrame) -> DataFrame:
    required_columns = SHOP_ITEM.columns
    return messages.filter(has_null(required_columns)).withColumn(
        "reason", null_reason(required_columns)
    )


def _open_rejected_table(
    messages: DataFrame, path: str, day: Column | None = None
) -> AppendOnlyTable:
    return AppendOnlyTable(
        messages.sparkSession, path, _get_incomplete_messages(messages).schema, day
    )
