"""Helpers for building small, synthetic test corpora."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ne ri so tu ka le mi do pu ver tion ing er an est ort ul".split()
COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Added to every table to test for name collisions with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = "key digest kept size length node normal secrets host rule payload vector a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, duplicate rows and IDs, ties, rare characters and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (None, None),
        (None, generate_text(1, 90)),
        (4, generate_text(1, 90)),
        (None, generate_text(2, 90)),
        (5, generate_text(3, 120)),
        (5, generate_text(3, 120)),
        (6, generate_text(4, 30)),
        (6, generate_text(5, 30)),
        (-7, "One"),
        (8, "one "),
        (9, "Ünï  cödé\u00a0\u2003 漢字 😀 \x00 it's <|endoftext|> <s> \ufeff"),
        (10, "t" * 5000),
        (2**62, generate_text(6, 40_000)),
    ]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to ``folder`` as three Parquet files. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = [
                dict(zip(columns, row, strict=True))
                for row in tables.get(name, [])[part::3]
            ]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            for extra_column in CONFLICTING_COLUMN_NAMES:
                table = table.append_column(
                    extra_column, pa.array([extra_column] * len(rows), pa.string())
                )
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(COLUMNS[table_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]
