"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address best bucket chunks content count document found group hash ids kept key length matches place pool range "
    "row run s score seniority spans start text_hash toxic verdict"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra shu len or ip ve da sto ul"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edge_case_texts() -> st.SearchStrategy[str]:
    """Return a Hypothesis strategy for texts with many tokenizer edge cases."""
    whitespace = [" ", "  ", "\n", "\t", "\u00a0", "\u0085", "\u3000"]
    fragments = [
        "a",
        "aa",
        "the",
        "'s",
        "'",
        ".",
        ",",
        "1",
        "é",
        "à",
        "Σ",
        "\u0301",
        "\x00",
        "<|endoftext|>",
    ]
    return st.lists(st.sampled_from(whitespace + fragments) | st.text(max_size=3)).map(
        "".join
    )


def edge_case_documents() -> list[Document]:
    """Return rows covering nulls, empty and very long texts, ties, duplicates, id conflicts and whitespace variants."""
    multiline_text = "\n".join(generate_text(seed, 6) for seed in range(100, 130))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "word"),
        (5, "WORD"),
        (-6, generate_text(1, 80)),
        (7, generate_text(1, 80)),
        (8, generate_text(2, 60)),
        (8, generate_text(2, 60)),
        (9, generate_text(3, 60)),
        (9, generate_text(4, 60)),
        (None, generate_text(2, 60)),
        (None, generate_text(5, 40)),
        (None, None),
        (10, generate_text(6, 30_000)),
        (11, "a" * 20_000),
        (12, "a" * 70 + " " + "1" * 20_000),
        (
            13,
            "Größe  naïve é İ ΣΑΣ 日本語のテキスト 🙂🙂 \n\n x\x00y \x00 \x1f it's <|endoftext|>'ll, a.b",
        ),
        (14, multiline_text),
        (1 << 62, f"{generate_text(7, 5)}\n{multiline_text}\n"),
    ]


def heavily_duplicated_documents() -> list[Document]:
    """Return a skewed corpus made up mostly of duplicates of three rows, two of which have a null id."""
    unique_rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(100)]
    return (
        unique_rows
        + [(200, generate_text(7, 20))] * 501
        + [(None, generate_text(300, 20))] * 500
        + [(None, None)] * 499
    )


def create_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for column name collisions."""
    df = spark.createDataFrame(to_arrow_table(rows))
    return df.select(
        "*", *(lit("unrelated").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_arrow_table(rows: list[Document], id_column: str = "doc_id") -> pa.Table:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def stored(data_dir: str, table_name: str = "documents", *columns: str) -> list[tuple]:
    """Read columns of a Parquet table as row tuples, defaulting to the first two (id and text)."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names[:2]))
    )
