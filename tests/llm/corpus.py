"""Helpers for building small synthetic test corpora."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT = pa.schema(
    {"doc_id": pa.int64(), "text": "string", "lang": "string", "source": "string"}
)
LABEL = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "score kept row identity size count copy label fold name words survives contested n_words "
    "n_tokens fingerprint text_key part rule _key _words a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def generate_text(
    seed, n_words: int, syllables: str = "ta ne ri so lu ka mi do ver an"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 17]) for i in range(0, n_words, 17))


def make_document(doc_id, text, lang="aa", source="web") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_df(spark, rows, schema: pa.Schema = DOCUMENT, partitions: int = 3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        partitions
    )


def make_edge_case_documents() -> list[dict]:
    """Build documents that cover edge cases.

    Includes nulls in every column, duplicate rows and IDs, and empty, unusual and very long texts.
    """
    shared_text = generate_text("shared", 80)
    rows = [
        make_document(n, generate_text(n, 60 + 9 * n), source=f"s{n % 4}")
        for n in range(24)
    ]
    return rows + [
        rows[3],
        rows[3],
        {**rows[4], "source": "elsewhere"},
        make_document(5, generate_text("same id", 70)),
        make_document(None, generate_text("no id", 70)),
        make_document(None, generate_text("no id either", 70), None, None),
        make_document(None, rows[6]["text"]),
        make_document(-7, rows[7]["text"].title()),
        make_document(2**63 - 1, rows[7]["text"], source=None),
        make_document(100, None),
        make_document(101, "", None),
        make_document(102, " \t\r\n\x0b\x0c"),
        make_document(103, "one"),
        make_document(104, "Two WORDS"),
        make_document(105, "12 34 #$% \x00"),
        make_document(
            106, "É é İ ı K ß 日本語 😀 x  y \x85 <|endoftext|>  it's  \n\n z "
        ),
        make_document(
            107, "é é İ ı K ß 日本語 😀 x  y \x85 <|endoftext|>  it's  \n\n z "
        ),
        make_document(108, "a" * 700),
        make_document(109, "line one\n\n \nline one\n \nline one\r\nline one"),
        make_document(110, f"{generate_text(110, 60)} {shared_text}"),
        make_document(111, f"{shared_text} {generate_text(111, 60)}"),
        make_document(112, generate_text("very long", 200_000), source="s1"),
    ]


def write_data_dir(output_dir: Path, rows: list[dict], labels: list[dict]) -> str:
    """Write the labels and a multi-file documents table that includes `CLASHING_COLUMNS`."""
    table = pa.Table.from_pylist(rows, DOCUMENT)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    (output_dir / "documents.parquet").mkdir()
    for part in range(3):
        part_path = output_dir / f"documents.parquet/{part}.parquet"
        pq.write_table(table[part::3] if rows else table, part_path)
    pq.write_table(pa.Table.from_pylist(labels, LABEL), output_dir / "labels.parquet")
    return str(output_dir)


def read_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
