"""Clients for the partner order profit service, either live or replaying recorded responses.

Both clients only supply raw responses. The same Spark expressions in `earnmark.operators.profits`
interpret those responses and decide whether to retry.
"""

from __future__ import annotations

import math
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnmark.operators.profits import summarize_call_history, lookup_outcomes
from earnmark.runtime import stage
from earnmark.settings import Fetch, LookupPolicy
from earnmark.sources.store import Store, StoredTable

HTTP_NOT_FOUND = 404
CALL_COLUMNS = ("barcode", "call_no", "http_status", "body", "called_at")
CALL_SCHEMA = (
    "barcode string, call_no int, http_status int, body string, called_at double"
)


class ProfitService(Protocol):
    def look_up(self, barcodes_df: DataFrame) -> DataFrame:
        """Return one outcome per barcode. The barcodes must be distinct and non-null."""


def _build_call_histories(
    barcodes_df: DataFrame, calls_df: DataFrame, policy: LookupPolicy
) -> DataFrame:
    """Return the state of each lookup. An empty barcode fails without calling the service."""
    histories_df = summarize_call_history(barcodes_df.join(calls_df, "barcode", "left"))
    is_unfinished = F.expr(
        f"barcode != '' AND NOT final AND calls < {policy.max_calls}"
    )
    return histories_df.fillna({"calls": 0}).withColumn("unfinished", is_unfinished)


@dataclass(frozen=True)
class RecordedService:
    """Replays a barcode's nth recorded response for its nth call. Any further call gets a 404."""

    replies: DataFrame
    policy: LookupPolicy

    def look_up(self, barcodes_df: DataFrame) -> DataFrame:
        call_no = F.row_number().over(
            Window.partitionBy("barcode").orderBy("payload_id")
        )
        calls_df = (
            self.replies.filter("barcode != ''")
            .select("barcode", call_no.alias("call_no"), "http_status", "body")
            .filter(F.col("call_no") <= self.policy.max_calls)
        )
        finished_df = _build_call_histories(
            barcodes_df, calls_df, self.policy
        ).withColumns(
            {
                "calls": F.expr("if(unfinished, calls + 1, calls)"),
                "last_status": F.expr(f"if(unfinished, {HTTP_NOT_FOUND}, last_status)"),
            }
        )
        return lookup_outcomes(finished_df, self.policy)


@dataclass(frozen=True)
class LiveService:
    """Calls the service in rounds: a first attempt for every barcode, then each round of retries.

    Responses are checkpointed to ``journal`` every ``policy.calls_per_save`` calls, and lookups
    resume from it. An interrupted run or a lost executor repeats roughly that many calls.
    """

    fetch: Fetch
    policy: LookupPolicy
    journal: StoredTable

    def look_up(self, barcodes_df: DataFrame) -> DataFrame:
        barcodes_df = stage(barcodes_df)
        while True:
            calls_df = self.journal.read()
            histories_df = stage(
                _build_call_histories(barcodes_df, calls_df, self.policy)
            )
            pending_df = histories_df.filter("unfinished").selectExpr(
                "barcode", "calls + 1 AS call_no"
            )
            pending_count = pending_df.count()
            if pending_count == 0:
                return lookup_outcomes(histories_df, self.policy)
            last_calls_df = calls_df.groupBy("barcode").agg(
                F.max("called_at").alias("called_at")
            )
            self._call_once(
                pending_df.join(last_calls_df, "barcode", "left").fillna(0.0),
                pending_count,
            )

    def _call_once(self, pending_df: DataFrame, pending_count: int) -> None:
        fetch, policy = self.fetch, self.policy

        def fetch_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            requests = (row for pdf in pdfs for row in pdf.itertuples(index=False))
            worker_id = TaskContext.get().partitionId()
            responses = make_rate_limited_calls(requests, fetch, policy, worker_id)
            yield pd.DataFrame(responses, columns=CALL_COLUMNS, dtype=object)

        num_batches = math.ceil(pending_count / policy.calls_per_save)
        batched_df = pending_df.withColumn(
            "lot", F.pmod(F.hash("barcode"), F.lit(num_batches))
        )
        queue_table = Store(pending_df.sparkSession).table("due", partition_by=["lot"])
        queued_df = queue_table.replace(batched_df).read()
        for batch_id in range(num_batches):
            requests_df = (
                queued_df.filter(F.col("lot") == batch_id)
                .drop("lot")
                .repartition(policy.workers)
            )
            self.journal.append(requests_df.mapInPandas(fetch_partition, CALL_SCHEMA))


def make_rate_limited_calls(
    requests: Iterable[tuple[str, int, float]],
    fetch: Fetch,
    policy: LookupPolicy,
    worker_id: int,
    clock=time,
) -> Iterator[tuple]:
    """Make one worker's calls, given as (barcode, call number, time of the previous call).

    Time is divided into one slot per allowed call, and slots are assigned to workers round-robin.
    This enforces the global rate limit without any coordination between workers.
    """
    slot = -1
    for barcode, call_no, previous_call_at in requests:
        backoff = policy.wait_before(call_no) + random.uniform(0, policy.jitter_seconds)
        earliest_call_at = max(clock.time(), previous_call_at + backoff)
        slot = max(slot + 1, math.ceil(earliest_call_at * policy.calls_per_second))
        slot += (worker_id - slot) % policy.workers
        clock.sleep(max(0.0, slot / policy.calls_per_second - clock.time()))
        try:
            status, body = fetch(barcode, policy.timeout_seconds)
        except Exception as error:
            # Any exception is recorded in the journal like a timeout, and retried.
            status, body = None, repr(error)
        yield barcode, call_no, status, body, clock.time()


@dataclass(frozen=True)
class HttpFetch:
    """A `Fetch` that sends a GET request to a URL template with a ``{barcode}`` placeholder."""

    url: str

    def __call__(self, barcode: str, timeout: float) -> tuple[int, str]:
        url = self.url.replace("{barcode}", urllib.parse.quote(barcode, safe=""))
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
