"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialbook.sql import build_query
from tests.support import ARROW_TYPES, assert_same_rows

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row found rest start stop words count hash position group bag match depth tie spans "
    "_fields _copies _report _verdict _group _hash _slot _salt _winner a.b"
).split()


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiklmnostú", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(random_text(f"long {line}", 100) for line in range(4000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "ñ"),
    (5, LONG_TEXT),
    (6, random_text("repeated row", 40)),
    (6, random_text("repeated row", 40)),
    (7, random_text("shared id", 30)),
    (7, random_text("shared id too", 30)),
    (None, random_text("no id", 30)),
    (None, None),
    (-(2**63), "\x00 📱 \u00a0 İ ß"),
]


def make_df(spark, rows, ddl="doc_id long, text string"):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_matches_statement(result, name, folder):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = conn.sql(build_query(name)).to_arrow_table()
    columns = [(column, ARROW_TYPES[dtype]) for column, dtype in result.dtypes]
    assert columns == [(field.name, field.type) for field in expected.schema]
    assert_same_rows(result, [tuple(row.values()) for row in expected.to_pylist()])
