"""Small test corpora. All text is synthetic, including the PII and the garbled passages."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.llm.brute_force import Texts
from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
_FUNCTION_WORDS = "the of and to in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "!!! ??? ...",
    "nul\0byte and\x1cseparators\x1f\x85in\xa0words too",
    "ÀÉÎ İstanbul ǅ ß Σίσυφος 東京 \U0001f600‍\U0001f525 é" * 9,
    "a" * 700,
    "ab " * 200,
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "it's we'LL <|endoftext|>x<|endoftext| 12345 ½ ٣  \n\n  end ",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English function words."""

    def generate_word(position: int) -> str:
        pseudo_word = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return (
            rng.choice(_FUNCTION_WORDS)
            if position % 4 == 1
            else pseudo_word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(num_words)))


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int = 0, size: int = 240) -> Texts:
    """Copies, near copies, shared and self-repeated passages and odd texts, under shuffled ids of both signs."""
    rng = random.Random(seed)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60).split()

    def generate_document(kind: int) -> str:
        start = rng.randrange(40)
        excerpt = " ".join(passage[start : start + rng.randint(5, 30)])
        match kind:
            case 0:
                return original
            case 1:
                return mutate_text(rng, original, rng.randint(1, 4))
            case 2:
                return f"{generate_text(rng, rng.randrange(25))} {excerpt}\n{generate_text(rng, rng.randrange(25))}"
            case 3:
                return "\t".join(
                    [generate_text(rng, rng.randint(7, 25))] * rng.randint(2, 4)
                )
            case 4:
                return " ".join(rng.choices(["x", "yé"], [9, 1], k=rng.randrange(80)))
            case _:
                return generate_text(rng, rng.randrange(120))

    texts = (
        [generate_document(n % 6) for n in range(size)]
        + EDGE_CASE_TEXTS * 2
        + [f"{generate_text(rng, 30_000)} {original}"]
    )
    return dict(
        zip(
            [2**63 - 1, -(2**63), *rng.sample(range(-1000, 1000), len(texts) - 2)],
            texts,
            strict=True,
        )
    )


def documents(spark: SparkSession, texts: Texts | list) -> DataFrame:
    """Create a multi-partition DataFrame from a dict of texts by ID, or a list whose indices become the IDs."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the three corpus tables as two Parquet files each. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = create_arrow_table(
                tables.get(name, [])[part::2], StructType.fromDDL(schema)
            )
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def build_document_rows(texts: Texts, lang: str | None = "en") -> list[tuple]:
    return [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]


def read_stored_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(corpus_dir, f"{table_name}.parquet"), columns=[*columns])
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_by_doc_id(
    df: DataFrame, num_columns: int | None = None
) -> dict[int, tuple]:
    """Map each ``doc_id`` to the first ``num_columns`` values after it, asserting that IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:][:num_columns] for row in rows}
