"""Builders for small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
INSULTS = ("blockhead", "nitwit", "dimwitted")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_key score document n_words length start kind to order spans node class count words rest label payload row"
).split()

_SYLLABLES = "ka lo mi ne su ta ri po ve da fu ge".split()
_FUNCTION_WORDS = "the of and to in a is".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a seeded random mix of synthetic words and function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` tuples or plain texts (IDs from 0), adding columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    conflicting_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["x"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(
        num_partitions
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts; null, negative and duplicate IDs; and duplicate rows and passages."""
    passage = generate_text(1, 45)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, f"{generate_text(2, 30)}\n{passage}\n\n{generate_text(3, 25)}"),
        (-6, f"  {passage.upper()}\t{generate_text(4, 20)} "),
        (7, passage),
        (7, passage),
        (7, f"{generate_text(5, 12)} {passage}"),
        (None, f"{passage} {generate_text(6, 30)}"),
        (None, generate_text(6, 30)),
        (None, None),
        (8, "la " * 70),
        (
            9,
            "Ünï côde İß 😀 é  x \x1c\x85 \x00 <|endoftext|> it's 12,5% a|b #1 <p>\n"
            * 3,
        ),
        (10, f"{generate_text(7, 30_000)} {passage} {generate_text(7, 25)}"),
        (11, "x" * 5000),
        (2**62, f"a line\n \n \na line\na line\r\n{generate_text(8, 40)}"),
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(20, 50)),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 40)} {INSULTS[doc_id % 2]} {generate_text(-doc_id - 99, 9)}",
            )
            for doc_id in range(50, 64)
        ),
    ]


def write_edge_case_corpus(data_dir: Path) -> str:
    rows = build_edge_case_rows()
    passage = generate_words(1, 45)
    langs = ["xx", "xx", "xx", None, "rare"]
    html = f"<p>{generate_text(9, 9000)}</p>\r\n\r\nWARC/1.1\r\n0\r\n\r\n é😀"
    return write_corpus(
        data_dir,
        documents=[
            (*row, langs[i % 5], None, len(row[1] or "")) for i, row in enumerate(rows)
        ],
        labels=[
            *((doc_id, int(doc_id > 11), int(doc_id >= 50)) for doc_id in range(64)),
            *[(None, 1, 1), (20, None, None), (21, 1, 0), (999, 0, 1)],
        ],
        benchmark=[
            *[
                (10, " ".join(passage[:14])),
                (9, ", ".join(passage[8:22])),
                (9, " ".join(passage[30:41])),
            ],
            *[
                (None, "ONE"),
                (3, "a line"),
                (4, None),
                (5, "?!"),
                (6, "la " * 12),
                (7, generate_text(21, 9)),
            ],
        ],
        pages=[
            *[
                (1, "http://a.example/", None),
                (2, None, ""),
                (3, "http://a.example/ x\r\nWARC-Type: y", html),
            ],
            *[
                (4, "u", html),
                (4, "u", html),
                (None, "u", html),
                (None, None, "alone"),
                (5, "", "é"),
                (5, "v", "e"),
            ],
        ],
    )
