"""Read and write single-file JSON documents with header fields and arbitrarily large arrays.

Spark sorts and serialises the array elements, one per line, and the part files are concatenated as
a byte stream. No task or Python process ever holds an entire array in memory.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from dialbook.operators.sequences import with_row_number
from dialbook.sources.files import Folder, FileSegment
from dialbook.sources.workspace import scratch_folder

DOCUMENT_FILE = "document.json"

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}
_JSON_READ_OPTIONS = {"mode": "FAILFAST"}


def write_document(entries_df: DataFrame, path: str) -> dict:
    """Write a UTF-8 JSON document to a new folder and return the layout needed to read it.

    Each input row has one non-null column. The first column is a struct of header fields, set in a
    single row. Every other column becomes an array of the same name and holds ``(rank, entry)``
    structs.
    """
    spark, (header_col, *array_cols) = entries_df.sparkSession, entries_df.columns
    schema = entries_df.select(
        header_col, *(col(name)["entry"].alias(name) for name in array_cols)
    ).schema
    entry_lines = [
        concat(lit(","), to_json(col(name)["entry"], _JSON_WRITE_OPTIONS))
        for name in array_cols
    ]
    header_line = regexp_replace(to_json(header_col, _JSON_WRITE_OPTIONS), "}$", "")
    section = coalesce(
        *(when(col(name).isNotNull(), name) for name in entries_df.columns)
    )
    array_sizes = Observation()
    with scratch_folder(spark) as scratch:
        (
            entries_df.withColumn("section", section)
            .sort("section", *(col(name)["rank"] for name in array_cols))
            .observe(array_sizes, *(count(name).alias(name) for name in array_cols))
            .select("section", coalesce(header_line, *entry_lines))
            .write.partitionBy("section")
            .text(scratch.path, compression="none")
        )

        def list_segments(name: str, offset: int) -> list[FileSegment]:
            folder = Folder(spark, f"{scratch.path}/section={name}")
            part_files = [part for part in folder.names() if part.startswith("part-")]
            return [
                FileSegment(folder, part, offset if part == part_files[0] else 0)
                for part in part_files
            ]

        content: list[str | FileSegment] = [*list_segments(header_col, offset=0)]
        for name in array_cols:
            # Replace the leading comma of the array's first element with a space.
            content += [
                f",{json.dumps(name)}:[\n ",
                *list_segments(name, offset=1),
                "]",
            ]
        Folder(spark, path).update(DOCUMENT_FILE, *content, "}\n")
    return {"schema": schema.jsonValue(), "sizes": array_sizes.get}


def read_fields(lines_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select each document's header line and parse it into a ``fields`` struct."""
    return lines_df.filter(col("value").startswith("{")).withColumn(
        "fields", _parse_fields(schema)
    )


def read_leaves(spark: SparkSession, path: str, layout: Mapping) -> DataFrame:
    """Return one ``(path, text_value, number_value)`` row per leaf. Array indices are 1-based."""
    lines_df = spark.read.text(f"{path}/{DOCUMENT_FILE}", lineSep="\n").select(
        "value",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
    )
    header, *array_fields = StructType.fromJson(layout["schema"])
    line_number, array_start = col("line"), 2
    parsed_cols = {header.name: when(line_number == 1, _parse_fields(header.dataType))}
    leaves = when(
        line_number == 1, array(*_flatten_leaves(col(header.name), header.dataType, []))
    )
    for field in array_fields:
        position = line_number - array_start
        size = layout["sizes"][field.name]
        entry = from_json(substr("value", lit(2)), field.dataType, _JSON_READ_OPTIONS)
        parsed_cols[field.name] = when(position.between(1, size), entry)
        entry_leaves = _flatten_leaves(
            col(field.name), field.dataType, [lit(field.name), position]
        )
        leaves = leaves.when(position.between(1, size), array(*entry_leaves))
        array_start += size + 1
    numbered_df = with_row_number(lines_df, ["file_block_start", "in_block"], "line")
    return numbered_df.withColumns(parsed_cols).select(inline(leaves))


def _parse_fields(schema: StructType | str) -> Column:
    return from_json(concat("value", lit("}")), schema, _JSON_READ_OPTIONS)


def _flatten_leaves(value: Column, dtype: DataType, path: list[Column]) -> list[Column]:
    if isinstance(dtype, StructType):
        nested_leaves = (
            _flatten_leaves(value[field.name], field.dataType, [*path, lit(field.name)])
            for field in dtype
        )
        return [leaf for leaves in nested_leaves for leaf in leaves]
    text, number = (
        (value, lit(None)) if isinstance(dtype, StringType) else (lit(None), value)
    )
    return [
        struct(
            concat_ws("/", *path).alias("path"),
            text.cast("string").alias("text_value"),
            number.cast("double").alias("number_value"),
        )
    ]
