"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor chunk component_id count fingerprint guess index item_id kept key label lang_pred lcp line n_words "
    "place places report row rule score size spans start tokens trains windows words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x00",
    "12 34",
    "naïve café   日本語 🙂",
    "\n\nend\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ne ru sé ta vo wi zü pa do",
) -> str:
    """Generate text from random syllables, with shorter words repeating more often."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with the operators' own."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: lit("?") for name in CONFLICTING_COLUMNS})
    )


def with_edge_case_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return the documents as rows, plus an exact duplicate, a duplicate ID with null text, and a null ID."""
    non_empty_rows = [(doc_id, text) for doc_id, text in texts.items() if text]
    return [
        *texts.items(),
        non_empty_rows[0],
        (non_empty_rows[-1][0], None),
        (None, non_empty_rows[0][1]),
    ]


def make_passages_corpus(
    seed: int, n_docs: int = 60, passage_words: int = 60
) -> dict[int, str | None]:
    """Build a corpus with exact and near duplicates and periodic, long and edge-case texts; a third share a passage."""
    rng = random.Random(seed)
    shared = generate_text(rng, passage_words)
    texts = []
    for i in range(n_docs):
        fillers = [generate_text(rng, rng.randint(0, passage_words)) for _ in range(2)]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                [fillers[0], shared, fillers[1]] if i % 3 == 0 else fillers
            )
        )
    repeated = generate_text(rng, passage_words)
    texts += [
        texts[1],
        texts[3],
        texts[3],
        texts[6].replace("ka", "Ka", 1),
        f"{repeated} and {repeated}",
    ]
    texts += [
        "a " * 300,
        "b" * 400,
        "\x00" * 150,
        "\x00" * 120 + "z",
        "one two three " * 50,
    ]
    texts += [
        shared[: len(shared) // 2],
        f"{generate_text(rng, 60_000)} {repeated}",
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-50, 1 << 40, 997), len(texts)), texts))
