"""Synthetic documents and helpers for the corpus tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "an be con de er fa ge hi in jo ka le mi no or pa qui re st tion um ve wa".split()
)
COMMON_WORDS = "the of and to in is that for with was".split()

# Covers null and empty text, unusual whitespace, Unicode, special tokens and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  WORDS ",
    "it's we'll 'd don't '' 's",
    "a  b    c　 \n\n d\u0085 e \x1c \x1f f\x00 g",
    "ÉCOLE école İstanbul straße 12345 ３４ ½",
    "日本語のテキスト、空白なし。😀😀 👩‍👩‍👧 é",
    "line\nline\n\n \nline\r\nline",
    "before <|endoftext|> after<|endoftext|>",
    "a" * 3000 + " " * 700 + "=" * 900,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest fingerprint component component_id leads kept reason script usual n_words count size "
    "shard slot key range item item_id terms spans risky removed entity ids n_tokens score ticket "
    "row place rule verdict host token subject position faults json _lookup_digest a.b"
).split()


def generate_prose(seed, n_words=120):
    """Generate synthetic prose with a few very common words and many rare ones."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, rows):
    """Create a documents table from texts (ids from 0), (doc_id, text) or (doc_id, text, lang)."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*(*row, "en")[:3], None, row[1] and len(row[1]) or None) for row in rows
    ]
    return create_df(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, null ids, and duplicate ids and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose("long", 200_000)]))
    return rows + [
        (None, generate_prose(1)),
        (None, None),
        (3, generate_prose(2)),
        (50, generate_prose(3)),
        (50, generate_prose(3)),
    ]


def with_conflicting_columns(df):
    """Add a string column for every name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def sorted_rows(rows):
    """Return a list of tuples, or a DataFrame's rows as tuples, in a deterministic order."""
    if not isinstance(rows, list):
        rows = [tuple(record.values()) for record in records(rows)]
    return sorted(rows, key=repr)


def read_table_rows(data_dir, table_name):
    """Read a Parquet table's rows as dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
