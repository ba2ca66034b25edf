"""A fake cost service for tests.

Replays the pages of each account's latest recorded fetch, including errors and malformed responses.
"""

import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.schemas import FETCH_KEY
from cloudspend.sources.pages import with_response
from cloudspend.sources.remote import Connect
from cloudspend.storage.scratch import materialize, make_scratch_path


def make_replay_service(pages_df: DataFrame) -> Connect:
    """Return a connection factory that replays each account's latest fetch by pagination token."""
    recordings_dir = make_scratch_path(pages_df.sparkSession, "recordings")
    latest_fetches_df = pages_df.groupBy("account_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_pages_df = materialize(
        null_safe_join(pages_df, latest_fetches_df, FETCH_KEY, "left_semi").distinct()
    )
    tokens_df = with_response(latest_pages_df).select(
        "account_id",
        (F.col("page_no").cast("bigint") + 1).alias("page_no"),
        F.nullif("response.NextPageToken", F.lit("")).alias("token"),
    )
    recordings_df = latest_pages_df.join(
        tokens_df, ["account_id", "page_no"], "left"
    ).withColumn("token", F.when(F.col("page_no") == 1, "").otherwise(F.col("token")))
    sort_cols = ["account_id", "page_no"]
    sorted_df = recordings_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("account_id").parquet(recordings_dir)

    def connect(account_id, role_arn):
        try:
            batches = ds.dataset(
                f"{recordings_dir}/account_id={account_id}"
            ).to_batches(batch_size=64)
        except FileNotFoundError:
            batches = []
        remaining_pages = (page for batch in batches for page in batch.to_pylist())

        def fetch(start, end, token):
            page = next(
                (page for page in remaining_pages if page["token"] == (token or "")),
                None,
            )
            if page is None:
                raise ConnectionError("no answer was recorded")
            if page["error"] is not None:
                raise ConnectionError(page["error"])
            return page["body"]

        return fetch

    return connect
