"""Small test corpora. All words and texts are synthetic."""

import random

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34 ...",
    "Ünï 🛫\xa0  ß\0İ",
    "a " * 300,
    "é" * 400,
    "<|endoftext|> a  <|endoftext|>\n\n b's 'll , .　 日本語 の.",
]

# Made-up placeholders for toxic words.
TOXIC_WORDS = ["grumblok", "snarfwit", "blightoad"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "score",
    "kept",
    "content",
    "bounds",
    "cut",
    "root",
    "shard",
    "key",
    "start",
    "lot",
    "label",
    "hash",
    "words",
    "first",
    "count",
    "ticket",
    "found",
    "dotted.name",
)


def generate_text(
    rng: random.Random, num_words: int, syllables="ta ri mo ken su la vi dor pe nu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def generate_toxic_text(
    rng: random.Random, num_words: int, toxic_words=TOXIC_WORDS
) -> str:
    tokens = generate_text(rng, num_words).split() + rng.choices(toxic_words, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_corpus(spark, records):
    """Build a documents DataFrame from (doc_id, text) records with optional language and source."""
    padded = [(*record, None, None)[:4] for record in records]
    return make_dataframe(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
