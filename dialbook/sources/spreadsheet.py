"""Spreadsheet-compatible CSV files: ``;`` delimiter, header, byte-order mark and CRLF."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dialbook.functions.columns import column
from dialbook.sources.files import Folder

SEPARATOR = ";"
LINE_END = "\r\n"
BYTE_ORDER_MARK = "\ufeff"

# The low 33 bits of monotonically_increasing_id() are the zero-based row index in the partition.
_PARTITION_ROW_MASK = (1 << 33) - 1
_MAX_CONCURRENT_RENAMES = 64


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = True) -> None:
    """Write each partition to a ``.csv`` file with a header in a new folder, preserving row order.

    Nulls become empty fields and whitespace is not trimmed. Records are formatted as text because
    Spark's CSV writer, when set to CRLF, also rewrites line breaks inside quoted values.
    The text writer's file extension is not configurable, so files are then renamed concurrently.
    """
    bom = lit(BYTE_ORDER_MARK if byte_order_mark else "")
    header = concat(bom, _format_record([lit(name) for name in df.columns]))
    is_first_row = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    record = _format_record([_format_field(field) for field in df.schema])
    lines = df.select(concat_ws(LINE_END, when(is_first_row, header), record))
    lines.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep=LINE_END
    )

    folder = Folder(df.sparkSession, path)

    def finalize_file(name: str) -> None:
        if not folder.size(name):
            folder.update(
                name, df.sparkSession.range(1).select(header).first()[0] + LINE_END
            )
        folder.rename(name, name.removesuffix(".txt") + ".csv")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                finalize_file,
                [name for name in folder.names() if name.endswith(".txt")],
            )
        )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read :func:`write_csv` output as strings; fail on a header mismatch or malformed record."""
    return spark.read.option("pathGlobFilter", "*.csv").csv(
        path,
        StructType([StructField(name, StringType()) for name in columns]),
        sep=SEPARATOR,
        lineSep=LINE_END,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _format_field(field: StructField) -> Column:
    text = column(field.name).cast("string")
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        text = substring_index(text, ".", 1)
    return coalesce(text, lit(""))


def _format_record(fields: list[Column]) -> Column:
    return concat_ws(SEPARATOR, *[_quote_if_needed(field) for field in fields])


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(f'[{SEPARATOR}"\r\n]'), quoted).otherwise(text)
