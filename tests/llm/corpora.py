"""Small synthetic corpora and helpers for the corpus operator tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Passthrough columns whose names collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = [
    "document",
    "doc_key",
    "text_key",
    "spans",
    "size",
    "kept",
    "score",
    "shard",
    "lines",
    "row",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " \tTwo\x0bwords\x0c\r\n",
    "a b c \x00 \x1f",
    "É é ß İ 😀 漢字 x",
]


def prose(rng: random.Random, num_words: int, vocabulary: int = 400) -> str:
    """Generate text with Zipf-like word frequencies, some accented, long or capitalised words, and occasional newlines."""
    ranks = rng.choices(
        range(vocabulary), [1 / (rank + 3) for rank in range(vocabulary)], k=num_words
    )
    words = (
        "".join("aébcoDeuxs"[int(digit)] for digit in str(rank)) * (1 + rank % 5)
        for rank in ranks
    )
    return "".join(word + rng.choice(" " * 14 + "\n\t") for word in words).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(1000)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_rows_with_duplicates(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared passages, repetitive and edge-case texts, and null and duplicate IDs."""
    rng = random.Random(seed)
    originals = [prose(rng, rng.choice([3, 8, 30, 60, 120, 300])) for _ in range(60)]
    template = prose(rng, 110)
    shared_passage = prose(rng, 90)
    texts = [
        *originals,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *rng.choices(originals, k=12),
        *(
            apply_random_edits(rng, text, rng.randint(1, 4))
            for text in rng.choices(originals, k=40)
        ),
        *(apply_random_edits(rng, template, rng.randint(0, 9)) for _ in range(70)),
        *(
            f"{prose(rng, rng.randint(0, 30))} {shared_passage} {prose(rng, rng.randint(0, 30))}"
            for _ in range(50)
        ),
        *(text.upper() for text in originals[:4]),
        "a" * 401,
        "b" * 400,
        "on and " * 150,
        "on and " * 40,
        "x" * 3000,
        f"{prose(rng, 9000)} {originals[5]} {(repeated_passage := prose(rng, 150))} {prose(rng, 50)} {repeated_passage}",
    ]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-100, 10**12), len(texts)), texts, strict=True))
    duplicate_row_text = prose(rng, 140)
    return [
        *rows,
        (-7, duplicate_row_text),
        (-7, duplicate_row_text),
        (-7, prose(rng, 70)),
        (None, template),
        (None, prose(rng, 90)),
    ]


def make_corpus_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, string ``extra_columns`` and ``COLLIDING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", *extra_columns, *COLLIDING_COLUMNS], pa.string()),
        }
    )
    records = [
        dict(zip(schema.names, [*row, *COLLIDING_COLUMNS], strict=True)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ID, text and ``columns`` as sorted tuples, asserting that the passthrough columns are preserved."""
    rows = df.select("document", *columns).toArrow().to_pylist()
    assert all(
        [row["document"][name] for name in COLLIDING_COLUMNS] == COLLIDING_COLUMNS
        for row in rows
    )
    return sort_by_id_and_text(
        (row["document"]["doc_id"], row["document"]["text"], *map(row.get, columns))
        for row in rows
    )


def sort_by_id_and_text(rows) -> list[tuple]:
    """Sort ``(doc_id, text, ...)`` tuples by ID and text, nulls last."""
    return sorted(rows, key=lambda row: (rank(row[0]), row[1] is None, row[1] or ""))


def rank(doc_id: int | None) -> float:
    """Return a sort key for ``doc_id`` that matches the operators' ordering, nulls last."""
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None, lower_case: bool = False) -> list[bytes]:
    """Split ``text`` into words. Using ``bytes`` restricts whitespace splitting and lowercasing to ASCII."""
    data = (text or "").encode()
    return (data.lower() if lower_case else data).split()


def sliding_windows(items, length: int) -> list[tuple]:
    """Return all windows of ``length`` consecutive items."""
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    """Merge consecutive ``positions`` into half-open spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]
