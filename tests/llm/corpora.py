"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "...",
    "42",
    "é\u0301 \U0001f600\x00",
    "same text",
    "same text",
    "long " * 60_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row size hash count score digest offset sequence_id shard_id component_id secrets word ids".split()


def create_documents_df(spark, texts, ids=None, **columns):
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns}
    )
    return spark.createDataFrame(table).repartition(3)


def create_edge_case_documents_df(spark):
    """Create a DataFrame with the edge-case texts, a duplicate row, a null ``doc_id`` and conflicting column names."""
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "x", "no id"],
        [*range(len(EDGE_CASE_TEXTS)), EDGE_CASE_TEXTS.index("x"), None],
    )
    return docs_df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd name.1"]}
    )


def index_by_doc_id(df, *columns):
    """Collect a dict keyed by ``doc_id``, with scalar values for one column or tuples for several."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("doc_id", *columns).collect()
    }


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe da"
) -> str:
    """Generate text of random words built from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
