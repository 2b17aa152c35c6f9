"""History tables: string-typed Parquet archives that keep the first row received for each key.

A merge appends rows with new keys and never rewrites existing data, so its cost scales with the batch size.

A feed's history schema evolves to include every field that a vendor adds. Internal metadata columns, such as a
record's source row or page, are prefixed with ``@``; vendor fields that start with ``@`` are escaped with another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import Feed, arrival_order_columns
from feedhouse.functions.text import quoted
from feedhouse.operators.collapse import keep_first, total
from feedhouse.operators.columns import align_columns, stack, stringify
from feedhouse.operators.fields import collect_field_names, pivot_fields
from feedhouse.operators.joins import join_summary, prune_by_date_strings
from feedhouse.schemas import string_columns
from feedhouse.session import run_concurrently
from feedhouse.sources.delimited import (
    FILE_NAME,
    MODIFIED_AT,
    RECORD_NO,
    read_delimited,
)
from feedhouse.storage.layout import (
    DEALER_FOLDER,
    SHARED_FOLDER,
    MIN_ROWS_PER_BUCKET,
    TASK,
    prepare_partitioned_write,
    repartition_by_dealer,
    compute_salt_buckets,
    dealer_folder_value,
)
from feedhouse.storage.scratch import materialize, new_scratch_path, temporary_tables
from feedhouse.storage.small_files import FILE
from feedhouse.storage.table import Table
from feedhouse.warehouse.landing import cast_origin_columns
from feedhouse.warehouse.store import Run, Warehouse

_FILE_ORDER = (MODIFIED_AT, FILE_NAME, RECORD_NO)

_INTERNAL_PREFIX = "@"
_LINEAGE_COLUMNS = ("row_id", "page_id", "position", "batch_id", "staged_at")


def _union_stored_keys(
    batch_df: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Union existing keys with the batch to avoid a join. They share its shuffle and sort first by ``_arriving``."""
    incoming = batch_df.withColumn("_arriving", F.lit(True))
    return (
        incoming
        if existing is None
        else stack([incoming, align_columns(existing, string_columns(*keys))])
    )


def get_new_rows(
    batch_df: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first batch row, by ``order_by``, for each string key that is not in ``existing``.

    Key comparison is null-safe. A key column missing from ``existing`` is treated as null.
    """
    deduplicated = keep_first(
        _union_stored_keys(batch_df, existing, keys), keys, ["_arriving", *order_by]
    )
    return deduplicated.filter("_arriving").drop("_arriving")


def _resolve_extra_fields(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, run: Run
) -> list[str]:
    """Register the batch's lowercased ``extras`` field names per dealer, and return all registered names.

    A field is ignored if its name collides with a feed column or a staged table column.
    """
    reserved_cols = (
        batch_df.columns
        if "row_id" in batch_df.columns
        else ["dealer_id", *feed.staged_columns]
    )
    dealer_fields = batch_df.select(
        "dealer_id", F.explode("extras.field_name").alias("column_name")
    )
    dealer_fields = dealer_fields.withColumn(
        "column_name", F.lower("column_name")
    ).distinct()
    dealer_fields = dealer_fields.filter(~F.col("column_name").isin("", *reserved_cols))
    registry = warehouse.history_columns(feed)
    registry.append_once(
        run.label(feed),
        lambda: join_summary(
            dealer_fields, registry.read(), dealer_fields.columns, "left_anti"
        ),
    )
    return collect_field_names(registry.read(), F.array("column_name"))


def field_column(name: str) -> str:
    """Return the history column name for a lowercased vendor field, escaping the internal prefix."""
    return _INTERNAL_PREFIX + name if name.startswith(_INTERNAL_PREFIX) else name


def _to_history_rows(df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    column_mapping = {
        name: _INTERNAL_PREFIX + name if name in _LINEAGE_COLUMNS else name
        for name in df.columns
        if name != "extras"
    }
    select_exprs = [
        f"CAST({quoted(name)} AS string) AS {quoted(alias)}"
        for name, alias in column_mapping.items()
    ]
    if fields:
        df = df.withColumn(
            "_names", F.expr("transform(extras.field_name, name -> lower(name))")
        )
    return pivot_fields(
        df,
        select_exprs,
        "_names",
        "extras.field_value",
        {name: field_column(name) for name in fields},
    )


def to_feed_rows(history_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert history rows back to the feed schema, restoring lineage columns and dropping extra vendor fields."""
    lineage = [
        f"{quoted(_INTERNAL_PREFIX + name)} AS {name}"
        for name in _LINEAGE_COLUMNS
        if _INTERNAL_PREFIX + name in history_df.columns
    ]
    return cast_origin_columns(
        history_df.selectExpr(
            *lineage, *["dealer_id"] * feed.per_dealer, *feed.staged_columns
        )
    )


def filter_by_dealer_days(history_df: DataFrame, dealer_days: DataFrame) -> DataFrame:
    """Filter a partitioned history to ``dealer_days``, the materialized row counts per dealer and report date.

    Joining on the partition column lets Spark prune other dealers' partitions. Files for other days are skipped too.
    """
    # Dynamic partition pruning only applies if the other side of the join has a filter.
    lookup_keys = dealer_days.filter("count > 0").select(
        F.explode(F.array(dealer_folder_value(), F.lit(SHARED_FOLDER))).alias(
            "_folder"
        ),
        F.struct("dealer_id", "report_date").alias("_wanted"),
    )
    join_condition = F.expr(
        f"{quoted(DEALER_FOLDER)} = _folder AND struct(dealer_id, report_date) = _wanted"
    )
    return prune_by_date_strings(history_df, dealer_days, "report_date").join(
        lookup_keys, join_condition, "left_semi"
    )


def _find_skewed_dealers(dealer_days: DataFrame) -> tuple[DataFrame | None, list[str]]:
    """Return salt bucket counts for skewed dealers, and the ids of those whose largest day exceeds one bucket.

    Only on such a day can one key's duplicates overflow a bucket, so these dealers are deduplicated up front.
    """
    if dealer_days.agg(total("count")).first()[0] <= MIN_ROWS_PER_BUCKET:
        return None, []
    dealer_counts = dealer_days.groupBy("dealer_id").agg(
        F.sum("count").alias("count"), F.max("count").alias("peak")
    )
    salt_buckets = compute_salt_buckets(dealer_counts)
    return salt_buckets, [
        dealer.dealer_id or ""
        for dealer in salt_buckets.filter("peak > count / lanes").collect()
    ]


def _get_new_dealer_rows(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, run: Run, divide: bool
) -> DataFrame:
    """Return a per-dealer feed's new rows, using one shuffle for both deduplication and the partitioned write.

    Only the batch's dealer-days are compared, so one late dealer does not trigger a multi-week scan of all dealers.
    """
    history = warehouse.history(feed)
    keys = feed.history_key
    order_by = arrival_order_columns(batch_df)
    fields, dealer_days, existing = run_concurrently(
        warehouse.spark,
        lambda: (
            _resolve_extra_fields(warehouse, feed, batch_df, run)
            if "extras" in batch_df.columns
            else []
        ),
        lambda: materialize(batch_df.groupBy(*feed.history_scope).count()),
        lambda: (
            history.read().select(*keys, DEALER_FOLDER) if history.exists() else None
        ),
    )
    existing = (
        None if existing is None else filter_by_dealer_days(existing, dealer_days)
    )
    if not divide:
        new_rows = get_new_rows(batch_df, existing, keys, order_by)
        return _to_history_rows(
            new_rows.withColumn(DEALER_FOLDER, F.lit(SHARED_FOLDER)), fields
        )

    combined = _union_stored_keys(batch_df, existing, keys)
    order_by = ["_arriving", *order_by]
    salt_buckets, skewed_dealers = _find_skewed_dealers(dealer_days)
    if skewed_dealers:
        is_skewed = F.coalesce("dealer_id", F.lit("")).isin(skewed_dealers)
        combined = stack(
            [
                combined.filter(~is_skewed),
                keep_first(combined.filter(is_skewed), keys, order_by),
            ]
        )
    deduplicated = keep_first(
        repartition_by_dealer(combined, salt_buckets, keys),
        keys,
        order_by,
        [DEALER_FOLDER, TASK],
    )
    return _to_history_rows(
        deduplicated.filter("_arriving").drop("_arriving", TASK), fields
    )


def merge_history(
    warehouse: Warehouse,
    feed: Feed,
    batch_df: DataFrame | None,
    run: Run,
    divide: bool = True,
    read_back: bool = True,
) -> DataFrame | None:
    """Merge a batch into a feed's history and return the inserted rows. Does nothing if ``batch_df`` is None.

    Empty strings must already be converted to null. If ``divide`` is false, partitioning by dealer is deferred to the
    next :func:`compact`. If ``read_back`` is false, returns None, which avoids listing every dealer partition.
    """
    if batch_df is None:
        return None
    history = warehouse.history(feed)

    def build_new_rows() -> DataFrame:
        if feed.per_dealer:
            return _get_new_dealer_rows(warehouse, feed, batch_df, run, divide)
        existing = (
            prune_by_date_strings(history.read(), batch_df, *feed.history_scope)
            if history.exists()
            else None
        )
        return _to_history_rows(
            get_new_rows(
                batch_df, existing, feed.history_key, arrival_order_columns(batch_df)
            )
        )

    with temporary_tables(warehouse.spark):
        return history.append_once(run.label(feed), build_new_rows, read_back)


def file_columns(df: DataFrame) -> list[str]:
    """Return the data columns of archived file records, excluding file metadata."""
    return [name for name in df.columns if name not in _FILE_ORDER]


def archive_files(
    history: Table, paths: list[str], delimiter: str, key: Sequence[str] = ()
) -> DataFrame | None:
    """Merge delimited files into a string-typed history table and return the inserted rows.

    Deduplicates on ``key``, or on all columns if it is empty. Existing rows take precedence, then the first file by
    name, then its first row. New columns are added to the history schema. Does nothing if there are no files.
    """
    key = [name.lower() for name in key]
    records = read_delimited(
        history.spark, paths, delimiter, required=key, with_origin=True
    )
    if records is None:
        return None
    existing = history.read() if history.exists() else None
    if not key:
        key = sorted(
            {
                *file_columns(records),
                *([] if existing is None else file_columns(existing)),
            }
        ) or ["vin"]
    aligned = align_columns(records, dict(records.dtypes) | string_columns(*key))
    return history.append(
        stringify(get_new_rows(aligned, existing, key, [FILE_NAME, RECORD_NO]))
    )


def _non_null_cells(names: Column, values: Column) -> Column:
    """Return the cells with a non-empty ``name`` and ``value``, sorted so equal records match across file layouts."""
    cells = F.transform(
        names,
        lambda name, index: F.struct(
            name.alias("name"), F.get(values, index).alias("value")
        ),
    )
    return F.sort_array(
        F.filter(cells, lambda cell: (cell["name"] != "") & (cell["value"] != ""))
    ).alias("filled")


def merge_stock_lists(history: Table, converted: DataFrame) -> DataFrame:
    """Merge converted stock lists into one history with the union of their columns, and return the inserted rows.

    Columns are named by their lowercased header. The first of any duplicate names is used, and unnamed columns
    and extra cells are dropped. Records are deduplicated on all columns, keeping the one from the oldest file.
    They are compared and shuffled as arrays of non-empty cells, and pivoted to columns only on write.
    """
    with temporary_tables(history.spark):
        converted = materialize(converted)
        headers = converted.filter("record_no = 0").selectExpr(
            "path", "transform(cells, name -> lower(name)) AS header"
        )
        columns = {
            name: name for name in collect_field_names(headers, "header") if name
        }
        dedup_header_expr = "transform(header, (name, place) -> IF(array_position(header, name) > place, name, '')) AS header"
        records = converted.filter("record_no > 0").join(
            headers.selectExpr("path", dedup_header_expr), "path"
        )
        order_by = [name[1:] for name in _FILE_ORDER]
        dfs = [
            records.select(
                *order_by,
                _non_null_cells(F.col("header"), F.col("cells")),
                F.lit(True).alias("arriving"),
            )
        ]
        if history.exists():
            names = file_columns(existing := history.read())
            name_value_arrays = [
                cells.cast("array<string>")
                for cells in (F.lit(names), F.array(*map(quoted, names)))
            ]
            dfs.append(existing.select(_non_null_cells(*name_value_arrays)))
        new_rows = keep_first(stack(dfs), ["filled"], ["arriving", *order_by]).filter(
            "arriving"
        )
        lineage = [
            f"{name[1:]} AS {quoted(name)}"
            for name in (FILE_NAME, MODIFIED_AT, RECORD_NO)
        ]
        return history.append(
            stringify(
                pivot_fields(new_rows, lineage, "filled.name", "filled.value", columns)
            )
        )


def files_per_dealer(history_df: DataFrame) -> DataFrame:
    """Return the row ``count`` and number of ``files`` per dealer for a DataFrame read directly from a history."""
    with_file = (
        history_df
        if FILE in history_df.columns
        else history_df.withColumn(FILE, F.input_file_name())
    )
    per_file = with_file.groupBy("dealer_id", FILE).count()
    return per_file.groupBy("dealer_id").agg(
        F.sum("count").alias("count"), F.count("*").alias("files")
    )


def compact(history: Table) -> DataFrame:
    """Compact a dealer-partitioned history to one file per dealer, or a few for very large dealers.

    Readers see the old files until all new ones are complete. Returns :func:`files_per_dealer` from before compaction.
    The small files are read only once: rows are counted and repartitioned from a copy in a few large files.
    """
    report = Table(history.spark, new_scratch_path(history.spark, "files-per-dealer"))
    with temporary_tables(history.spark):
        history_df = materialize(history.read_whole())
        file_stats = report.replace(files_per_dealer(history_df))
        salt_buckets = compute_salt_buckets(file_stats).withColumn(
            "lanes", F.least("lanes", "files")
        )
        history.replace(
            prepare_partitioned_write(history_df.drop(FILE), salt_buckets),
            read_back=False,
        )
    return file_stats
