"""Data quality reports on the raw tables: dropped rows, unparseable values and unknown fields."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.cells import flag, is_blank
from matchlake.functions.fields import as_string, json_object, map_of_last
from matchlake.functions.text import listed_player_id
from matchlake.lake import Lake
from matchlake.models.staging import STAGING_TABLES, Field, StagingTable, unchanged
from matchlake.sources.schemas import SCHEMAS


def count_rows_by_outcome(table: StagingTable, raw_df: DataFrame) -> DataFrame:
    """Return one row counting a raw table's rejected, duplicate, conflicting and loaded rows."""
    is_valid = table.accepts()
    versions = raw_df.groupBy(*SCHEMAS[table.raw_name].names).agg(
        F.count("*").alias("copies")
    )
    key_counts = versions.groupBy(is_valid.alias("accepted"), *table.typed_key()).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions")
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    is_accepted = F.col("accepted")
    row_count = F.col("rows")
    distinct_count = F.col("versions")
    return key_counts.agg(
        F.lit(table.raw_name).alias("table_name"),
        sum_if(row_count, F.lit(True)).alias("raw_rows"),
        sum_if(row_count, ~is_accepted).alias("rejected_rows"),
        sum_if(row_count - distinct_count, is_accepted).alias("exact_repeats"),
        sum_if(distinct_count - 1, is_accepted).alias("conflicting_rows"),
        F.count_if(is_accepted).alias("loaded_rows"),
    )


def load_row_accounting(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count raw rows by load outcome: rejected, exact duplicate, conflicting version or loaded."""
    lake = Lake(spark, data_dir, **options)
    reports = [
        count_rows_by_outcome(table, lake.read(table.raw_name))
        for table in STAGING_TABLES
    ]
    return reduce(DataFrame.union, reports)


def _numeric_and_date_fields(table: StagingTable) -> list[Field]:
    return [
        field
        for field in table.fields
        if field.read not in (unchanged, flag, listed_player_id)
    ]


def count_cell_values(table: StagingTable, raw_df: DataFrame) -> DataFrame:
    """Count each raw value per numeric or date column, flagging parseable ones as ``readable``.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    fields = _numeric_and_date_fields(table)
    col_names = [field.raw_name for field in fields]
    counts = (
        raw_df.unpivot([], col_names, "column_name", "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("cells"))
    )
    # Add zero-count rows so that an empty table's columns still appear in the report.
    zero_counts = raw_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(col_names)), F.lit(None).cast("string"), F.lit(0)
    )
    parse_checks = [
        F.when(
            F.col("column_name").isin(
                [field.raw_name for field in fields if field.read is parser]
            ),
            parser(F.col("text")).isNotNull(),
        )
        for parser in dict.fromkeys(field.read for field in fields)
    ]
    return counts.union(zero_counts).select(
        F.lit(table.raw_name).alias("table_name"),
        "*",
        F.coalesce(*parse_checks).alias("readable"),
    )


def unreadable_cell_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each raw column's count of unparseable values (loaded as null) and the most common."""
    lake = Lake(spark, data_dir, **options)
    tables = [table for table in STAGING_TABLES if _numeric_and_date_fields(table)]
    counts = reduce(
        DataFrame.union,
        (count_cell_values(table, lake.read(table.raw_name)) for table in tables),
    )
    blank = is_blank(F.col("text"))
    parseable = F.col("readable")
    malformed = ~blank & ~parseable
    conditions = {
        "blank_cells": blank,
        "readable_cells": parseable,
        "unreadable_cells": malformed,
    }
    most_common = F.min(F.when(malformed, F.struct(-F.col("cells"), "text")))
    return counts.groupBy("table_name", "column_name").agg(
        *(
            F.sum(F.when(condition, F.col("cells")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        most_common["text"].alias("top_unreadable"),
    )


def profile_extra_fields(extras_df: DataFrame) -> DataFrame:
    """Profile the JSON fields in the ``extras`` column for each ``table_name``.

    A nested ``extras`` field, as in the raw teams table, is parsed as JSON and flattened.
    """
    top_level = F.map_filter("outer", lambda key, _: key != "extras")
    nested = json_object(as_string(F.col("outer")["extras"]))
    entries = F.concat(
        F.map_entries(top_level), F.coalesce(F.map_entries(nested), F.array())
    )
    fields = map_of_last(F.col("entries.key"), F.col("entries.value"))
    return (
        extras_df.where(F.col("extras") != "")
        .groupBy("table_name", "extras")
        .agg(F.count("*").alias("rows"))
        .withColumn("outer", json_object(F.col("extras")))
        .withColumn("entries", entries)
        .select("table_name", "rows", F.explode(fields).alias("field_name", "value"))
        .withColumn("value", as_string(F.col("value")))
        .groupBy("table_name", "field_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("value").alias("distinct_values"),
            F.max(F.length("value")).alias("longest_value"),
        )
    )


def extras_field_census(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile the unknown fields captured in ``extras`` as candidates to add to the schema."""
    lake = Lake(spark, data_dir, **options)
    extras_dfs = [
        lake.read(table.raw_name).select(
            F.lit(table.raw_name).alias("table_name"), "extras"
        )
        for table in STAGING_TABLES
        if "extras" in table.columns
    ]
    return profile_extra_fields(reduce(DataFrame.union, extras_dfs))
