"""Synthetic documents for testing the text operators."""

import random
import re
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.columns import WORD

SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "embeddings": dict(vec_id="int64", embedding=pa.list_(pa.float32()), label="int32"),
    "conversations": dict(conv_id="int64", turn="int64", role="string", text="string"),
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se".split()
_VOCABULARY = [*map("".join, product(_SYLLABLES, repeat=3))] + ["the", "of", "and"] * 90

# The operators' output and intermediate column names, plus one name that requires quoting.
CONFLICTING_COLUMNS = "key size score kept rank row slot shard group host path label block stream a.b".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words)) + "."


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web", lang="en"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


# Covers nulls in every column, blank texts, a very long text, a duplicate row and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    make_document(9001, None),
    make_document(9002, ""),
    make_document(9003, " \t\n\r "),
    make_document(None, generate_text(9004)),
    make_document(9005, generate_text(9005), None, None),
    (None, None, None, None, None),
    make_document(9006, generate_text(9006, 60_000)),
    make_document(9007, generate_text(9007)),
    make_document(9007, generate_text(9007)),
    make_document(9008, generate_text(9008)),
    make_document(9008, generate_text(9009)),
    make_document(-(2**63), "Ünï çödé 😀 \x00 字 字\x0bend"),
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name].items())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
    return table


def make_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Build a DataFrame with the named table's schema, followed by `CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(
        add_conflicting_columns(make_arrow_table(table_name, rows))
    )


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write all text tables with `CONFLICTING_COLUMNS` added. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = add_conflicting_columns(make_arrow_table(name, tables.get(name, [])))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Find the connected components of a small graph by propagating labels until convergence."""
    labels, changed = list(range(num_nodes)), True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def get_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. `edges` are pairs of row indices."""
    labels = find_connected_components(len(ids), edges)
    min_id_by_label = {}
    for label, row_id in zip(labels, ids):
        if row_id is not None:
            min_id_by_label[label] = min(row_id, min_id_by_label.get(label, row_id))
    return [min_id_by_label.get(label) for label in labels]
