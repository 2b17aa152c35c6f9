"""Fetch vendor pages on the executors and write them to a table.

A request's page count is unknown until its last page, so pages are fetched in waves, each persisted before the next
begins. Each wave is derived from the persisted ones, so a restarted job resumes without refetching them.
"""

import time
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary, prune_by_dates
from feedhouse.operators.ordered import next_available_id, number_rows
from feedhouse.schemas import TABLES, to_ddl
from feedhouse.sources.pages import REQUEST_KEY, validate_requests
from feedhouse.sources.vendor_client import (
    PAGE_PLACEHOLDER,
    FetchPolicy,
    PageRange,
    Transport,
    answers,
)
from feedhouse.sources.vendor_requests import request_text
from feedhouse.storage.scratch import materialize, temporary_tables
from feedhouse.storage.table import Table

ASKED_FOR = ["feed", "dealer_id", "request_date"]

# Page numbers are 32-bit integers, so this gives every page of a request a unique id.
_PAGE_IDS_PER_REQUEST = 1 << 31
_PAGES_PER_TRANSFER = 64
_PROGRESS = {"asked_page": "int", "last_page": "int", "has_next": "boolean"}


def _fetch_page_ranges(
    page_ranges: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    schema = StructType.fromDDL(to_ddl({**TABLES["feed_pages"], **_PROGRESS}))
    arrow_schema = to_arrow_schema(schema)
    retry_inline = not policy.backoff_seconds

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            row | response._asdict()
            for batch in batches
            for row in batch.to_pylist()
            for response in answers(
                transport,
                PageRange(*map(row.get, PageRange._fields)),
                policy.retries,
                retry_inline,
            )
        )
        for page_batch in batched(pages, _PAGES_PER_TRANSFER):
            yield pa.RecordBatch.from_pylist(list(page_batch), arrow_schema)

    return (
        page_ranges.withColumn("template", request_text(PAGE_PLACEHOLDER))
        .repartition(policy.concurrency, "batch_id", "first_page")
        .mapInArrow(fetch_partition, schema)
        .withColumn(
            "page_id", F.col("batch_id") * _PAGE_IDS_PER_REQUEST + F.col("asked_page")
        )
    )


def _get_retry_ranges(page_ranges: DataFrame, wave: DataFrame) -> DataFrame:
    """Return the unfetched remainder of each page range that hit a transient failure."""
    progress = wave.groupBy("batch_id", "last_page").agg(
        F.max("asked_page").alias("reached"), F.bool_and("has_next").alias("goes_on")
    )
    joined = page_ranges.join(progress, ["batch_id", "last_page"], "left")
    updates = {
        "first_page": F.expr("nvl(reached + 1, first_page)"),
        "failures": F.expr("nvl2(reached, 1, failures + 1)"),
    }
    return (
        joined.where("reached IS NULL OR goes_on AND reached < last_page")
        .withColumns(updates)
        .select(*page_ranges.columns)
    )


class _RequestGroup(NamedTuple):
    """A range of batch ids in a wave, with its number of ``requests`` and their maximum number of ``failures``."""

    first: int
    last: int
    requests: int
    failures: int


def _group_requests(
    page_ranges: DataFrame, first_batch_id: int, size: int
) -> list[_RequestGroup]:
    """Split a wave into groups of at most ``size`` requests, merging adjacent small groups."""
    buckets = page_ranges.groupBy(
        F.expr(f"(batch_id - {first_batch_id}) DIV {size}")
    ).agg(
        F.min("batch_id"),
        F.max("batch_id"),
        F.size(F.collect_set("batch_id")),
        F.max("failures"),
    )
    groups: list[_RequestGroup] = []
    for bucket in sorted(_RequestGroup(*row[1:]) for row in buckets.collect()):
        if groups and (merged_size := groups[-1].requests + bucket.requests) <= size:
            groups[-1] = _RequestGroup(
                groups[-1].first,
                bucket.last,
                merged_size,
                max(groups[-1].failures, bucket.failures),
            )
        else:
            groups.append(bucket)
    return groups


def _fetch_in_waves(
    requests: DataFrame,
    store_wave: Callable[[DataFrame], DataFrame],
    pages_per_task: int,
) -> None:
    """Double the pages fetched per active request until all are complete. Failed pages are retried in separate waves.

    A page range that starts past the last page costs one call, whose response is stored and later ignored.
    """
    active_requests, pages_read = requests, 0
    while not active_requests.isEmpty():
        last_page = max(2 * pages_read, pages_per_task)
        first_page_expr = f"explode(sequence({pages_read + 1}, {last_page}, {pages_per_task})) AS first_page"
        page_ranges = active_requests.selectExpr("*", first_page_expr, "0 AS failures")
        page_ranges = page_ranges.withColumn(
            "last_page", F.col("first_page") + pages_per_task - 1
        )
        waves = []
        while not waves or not page_ranges.isEmpty():
            waves.append(store_wave(page_ranges))
            page_ranges = materialize(_get_retry_ranges(page_ranges, waves[-1]))
        unfinished = (
            stack(waves)
            .groupBy("batch_id")
            .agg(F.bool_and("has_next").alias("goes_on"))
            .where("goes_on")
        )
        active_requests = materialize(
            active_requests.join(unfinished, "batch_id", "left_semi")
        )
        pages_read = last_page


def _get_unanswered_requests(requests: DataFrame, pages: Table) -> DataFrame:
    unique_requests = requests.groupBy(*ASKED_FOR).agg(
        F.min("run_order").alias("run_order")
    )
    if not pages.exists():
        return unique_requests
    pruned_pages = prune_by_dates(
        pages.read(), requests.select("request_date"), "request_date"
    )
    successful_pages = pruned_pages.join(
        validate_requests(pruned_pages).successful(), REQUEST_KEY, "left_semi"
    )
    return join_summary(
        unique_requests,
        successful_pages.select(*ASKED_FOR).distinct(),
        ASKED_FOR,
        "left_anti",
    )


def get_pending_requests(pages: Table, requests: DataFrame, label: str) -> DataFrame:
    """Return the planned requests that had no successful response in ``pages`` when ``label`` was first used.

    Requests are deduplicated, and each gets a new ``batch_id``. The ids follow ``run_order``, so downstream loads
    give precedence to the dealer listed first.
    """
    schema = {name: TABLES["feed_pages"][name] for name in ("batch_id", *ASKED_FOR)}
    request_log = Table(pages.spark, f"{pages.path}/_requests", schema)

    def assign_batch_ids() -> DataFrame:
        first_batch_id = next_available_id(
            pages.read().select("batch_id"), request_log.read().select("batch_id")
        )
        return number_rows(
            _get_unanswered_requests(requests, pages),
            "batch_id",
            ["feed", "run_order"],
            first_batch_id,
        )

    with temporary_tables(pages.spark):
        return request_log.append_once(label, assign_batch_ids).select(*schema)


def fetch_missing(
    pages: Table,
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    label: str,
) -> DataFrame:
    """Fetch, store and return the pages for :func:`get_pending_requests`, using ``policy.concurrency`` tasks.

    Tasks never wait on a failed page: it is retried in a later wave with exponential backoff.
    If the policy has no backoff, the task retries immediately, so failures add no waves.
    Each wave covers all requests and is written group by group, so more requests do not add waves or backoff delays.
    A retried Spark task refetches its pages, but only one attempt's responses are stored. Calling again with the
    same ``label`` does not refetch stored pages.
    """
    pending = get_pending_requests(pages, requests, label)
    write_counter = count()
    first_batch_id, last_batch_id = pending.selectExpr(
        "nvl(min(batch_id), 1)", "nvl(max(batch_id), 0)"
    ).first()

    def store_wave(page_ranges: DataFrame) -> DataFrame:
        groups = _group_requests(page_ranges, first_batch_id, policy.requests_per_group)

        @cache
        def back_off_once() -> None:
            if failures := max(group.failures for group in groups):
                time.sleep(policy.backoff_seconds * 2 ** (failures - 1))

        def fetch_group(group: _RequestGroup) -> DataFrame:
            back_off_once()
            return _fetch_page_ranges(
                page_ranges.where(F.col("batch_id").between(group.first, group.last)),
                transport,
                policy,
            )

        group_by_label = {f"{label}.{next(write_counter)}": group for group in groups}
        for write_label, group in group_by_label.items():
            pages.append_once(write_label, partial(fetch_group, group))
        return pages.written_under(list(group_by_label))

    with temporary_tables(pages.spark):
        _fetch_in_waves(pending, store_wave, policy.pages_per_task)
    return pages.read().where(F.col("batch_id").between(first_batch_id, last_batch_id))
