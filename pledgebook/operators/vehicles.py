"""Derive each contract's vehicle from the source's entity-attribute-value (EAV) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.text import (
    clean_identifier,
    is_filled,
    normalize_name,
    null_if_empty,
    vehicle_id,
)
from pledgebook.operators.groups import first_per_group
from pledgebook.operators.joins import lookup_join

# Source system custom field ids for make and model, VIN and number plate.
MODEL_FIELD, VIN_FIELD, PLATE_FIELD = 10, 12, 15
VEHICLE_FIELDS = (MODEL_FIELD, VIN_FIELD, PLATE_FIELD)


def blank_other_texts(values: DataFrame) -> DataFrame:
    """Set ``field_value`` to null unless it holds a non-blank model, VIN or plate.

    A value may move to another field between loads, so rows cannot be filtered out before
    deduplication. Nulling keeps the long strings of other fields out of that shuffle.
    """
    is_vehicle_value = F.col("id_field").isin(*VEHICLE_FIELDS) & is_filled(
        "field_value"
    )
    return values.withColumn(
        "field_value", F.when(is_vehicle_value, F.col("field_value"))
    )


def pivot_subject_attributes(values: DataFrame) -> DataFrame:
    """Pivot attribute rows into model text, VIN, plate and a conflict flag per ``subject_id``.

    Args:
        values: Current, non-blank attribute values.
    """

    def when_field(field_id: int, column: str) -> Column:
        return F.when(F.col("id_field") == field_id, F.col(column))

    def latest_value(field_id: int) -> Column:
        return F.max_by("field_value", when_field(field_id, "id"))

    conflict_flags = [
        ~F.min(when_field(field_id, "field_value")).eqNullSafe(
            F.max(when_field(field_id, "field_value"))
        )
        for field_id in VEHICLE_FIELDS
    ]
    attributes = values.groupBy(F.col("id_obj").alias("subject_id")).agg(
        latest_value(MODEL_FIELD).alias("model_text"),
        latest_value(VIN_FIELD).alias("vin"),
        latest_value(PLATE_FIELD).alias("plate"),
        F.greatest(*conflict_flags).alias("has_conflict"),
    )
    return attributes.withColumns(
        {
            "model_text": F.trim("model_text"),
            "vin": clean_identifier("vin"),
            "plate": clean_identifier("plate"),
        }
    )


def join_subject_attributes(subjects: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return every pledged subject with its contract id and attributes, if any."""
    pledges = subjects.selectExpr("id AS subject_id", "id_contract AS contract_id")
    return pledges.join(attributes, "subject_id", "left").fillna(
        {"has_conflict": False}
    )


def with_vehicle_identity(
    contracts: DataFrame, subjects: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Add the ``subject_id``, model text, VIN, plate and ``vehicle_id`` of the first pledge.

    Attributes are joined while both sides are still partitioned by subject, so selecting the first
    pledge is the only shuffle here.
    """
    pledges = join_subject_attributes(subjects, attributes).drop("has_conflict")
    first_pledges = first_per_group(pledges, ["contract_id"], ["subject_id"])
    return contracts.join(first_pledges, "contract_id", "left").withColumn(
        "vehicle_id", vehicle_id(F.col("vin"), F.col("plate"), F.col("contract_date"))
    )


def with_make_and_model(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Split ``model_text`` into make and model by longest prefix match against catalog makes.

    Makes are grouped by their first word, which turns the prefix search into a single equi-join
    with no fan-out. Text that matches no make is marked ``unparsed`` rather than inferred.
    """
    make = F.col("make")
    normalized_text = F.col("spelled")
    makes_by_first_word = (
        catalog.select(normalize_name("make").alias("make"))
        .groupBy(F.substring_index(make, " ", 1).alias("first_word"))
        .agg(F.collect_set(make).alias("makes"))
    )
    space = F.lit(" ")
    # Matching makes are prefixes of the same text, so the lexicographic maximum is the longest.
    longest_match = F.array_max(
        F.filter(
            "makes",
            lambda name: F.concat(normalized_text, space).startswith(
                F.concat(name, space)
            ),
        )
    )
    parse_conditions = {
        "empty": normalized_text.isNull(),
        "unparsed": F.col("vehicle_make").isNull(),
    }
    normalized_vehicles = vehicles.withColumn(
        "spelled", normalize_name("model_text")
    ).withColumn("first_word", F.substring_index(normalized_text, " ", 1))
    return (
        lookup_join(
            normalized_vehicles, makes_by_first_word, ["first_word"], "contract_id"
        )
        .withColumn("vehicle_make", longest_match)
        .withColumns(
            {
                "vehicle_model": null_if_empty(
                    F.substr(normalized_text, F.length("vehicle_make") + 2)
                ),
                "parse_class": first_matching_label(parse_conditions, "parsed"),
            }
        )
        .drop("spelled", "first_word", "makes")
    )
