"""The make and model dimensions. They grow from the feeds, and names match once normalised.

The stored tables can hold a name twice, or not normalised. The lowest id then stands for it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import normalize_name
from feedhouse.operators.collapse import first_row_aggs
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordered import next_available_id, number_rows
from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.store import Run

NAME_COLUMNS = ["make", "model"]
ID_COLUMNS = ["id_car_make", "id_car_model"]

# The type code that every make and model added from a feed gets.
_CAR_TYPE = 1


def normalize_makes(makes: DataFrame) -> DataFrame:
    """``id_car_make`` and the normalised ``make`` of every stored make."""
    return makes.select("id_car_make", normalize_name("name").alias("make"))


def get_make_ids(makes: DataFrame) -> DataFrame:
    """The ``id_car_make`` that stands for each normalised ``make``."""
    return (
        normalize_makes(makes)
        .groupBy("make")
        .agg(F.min("id_car_make").alias("id_car_make"))
    )


def get_catalog_entries(makes: DataFrame, models: DataFrame) -> DataFrame:
    """Both ids and both normalised names of every model whose make exists."""
    named = models.select(
        "id_car_make", "id_car_model", normalize_name("name").alias("model")
    )
    return named.join(normalize_makes(makes), "id_car_make").select(
        *ID_COLUMNS, *NAME_COLUMNS
    )


def get_catalog_ids(makes: DataFrame, models: DataFrame) -> DataFrame:
    """Both ids of the entry that stands for each pair of normalised ``make`` and ``model``."""
    return (
        get_catalog_entries(makes, models)
        .groupBy(*NAME_COLUMNS)
        .agg(*first_row_aggs(ID_COLUMNS, "id_car_model"))
    )


def with_normalized_names(rows: DataFrame, make: str, model: str) -> DataFrame:
    """Set ``make`` and ``model`` to the normalised text of two columns."""
    return rows.withColumns(
        {"make": normalize_name(make), "model": normalize_name(model)}
    )


def with_catalog_ids(rows: DataFrame, makes: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``id_car_make`` and ``id_car_model`` by normalised ``make`` and ``model``; unknown pairs drop out.

    The catalog is stored first so that its size is known: it is broadcast while small, and joined otherwise.
    """
    return rows.join(materialize(get_catalog_ids(makes, models)), NAME_COLUMNS)


def get_distinct_names(rows: DataFrame) -> DataFrame:
    """The distinct pairs of normalised ``make`` and ``model``, each with the first batch that names it."""
    return (
        rows.filter("make IS NOT NULL")
        .groupBy(*NAME_COLUMNS)
        .agg(F.min("batch_id").alias("batch_id"))
    )


def entry_defaults(run: Run) -> dict[str, Column]:
    """The type code and audit times of a make or model that a run adds."""
    return {
        "id_car_type": F.lit(_CAR_TYPE),
        **run.stamp("date_created", "date_updated"),
    }


class CatalogAdditions(NamedTuple):
    """The rows that some feed rows add to the two dimensions, and the ``ids`` of all pairs of names in them."""

    car_make: DataFrame
    car_model: DataFrame
    ids: DataFrame


def _with_stored_ids(
    names: DataFrame, makes: DataFrame, models: DataFrame
) -> DataFrame:
    """Add both ids to the pairs of names that are stored, and the make's id if only the make is."""
    own_make = get_make_ids(makes).withColumnRenamed("id_car_make", "make_alone")
    found = join_summary(names, own_make, ["make"], "left").join(
        get_catalog_ids(makes, models), NAME_COLUMNS, "left"
    )
    return found.withColumn(
        "id_car_make", F.coalesce("id_car_make", "make_alone")
    ).drop("make_alone")


def plan_catalog_additions(
    rows: DataFrame, makes: DataFrame, models: DataFrame, vehicles: DataFrame, run: Run
) -> CatalogAdditions:
    """Give an id to each normalised ``make`` and ``model`` in the rows that the catalog lacks, in name order.

    New ids also pass those that stored models and vehicles point at, so no new entry adopts an orphan.
    """
    names, first_make_id, first_model_id = run_concurrently(
        rows.sparkSession,
        lambda: materialize(_with_stored_ids(get_distinct_names(rows), makes, models)),
        lambda: next_available_id(
            makes.select("id_car_make"), models.select("id_car_make")
        ),
        lambda: next_available_id(
            vehicles.select("model_id"),
            at_least=next_available_id(models.select("id_car_model")),
        ),
    )
    unknown_makes = (
        names.filter("id_car_make IS NULL")
        .groupBy("make")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    unknown_models = names.filter("id_car_model IS NULL AND model IS NOT NULL")
    new_makes, numbered_models = run_concurrently(
        rows.sparkSession,
        lambda: number_rows(unknown_makes, "id_car_make", ["make"], first_make_id),
        lambda: number_rows(
            unknown_models, "id_car_model", NAME_COLUMNS, first_model_id
        ),
    )
    new_models = numbered_models.join(
        new_makes.selectExpr("make", "id_car_make AS new_id"), "make", "left"
    ).selectExpr(
        *NAME_COLUMNS,
        "batch_id",
        "coalesce(id_car_make, new_id) AS id_car_make",
        "id_car_model"
    )
    return CatalogAdditions(
        car_make=new_makes.withColumnRenamed("make", "name").withColumns(
            entry_defaults(run)
        ),
        car_model=new_models.withColumnRenamed("model", "name").withColumns(
            entry_defaults(run)
        ),
        ids=names.filter("id_car_model IS NOT NULL")
        .unionByName(new_models)
        .select(*NAME_COLUMNS, *ID_COLUMNS),
    )
