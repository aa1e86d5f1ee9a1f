"""Small test corpora. All text in this module is synthetic, including the garbled and junk text."""

import os
import random

from tokenizers import Tokenizer

from flightlag.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = ["ka", "lo", "mi", "ter", "su", "vén", "ba", "ri", "ñu", "zo", "pe", "ung"]

# Column names the operators use internally, for testing that input columns with the same names cause no conflicts.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "document",
    "lines",
    "dropped",
    "remaining",
    "size",
    "draw",
    "origin",
    "copies",
    "digest",
    "id",
]


def generate_text(seed, n_words, line_words=15):
    rng = random.Random(seed)
    suffixes = [""] * 8 + [",", "."]
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def perturb_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build rows covering nulls in each column, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\n\x0b\x0c\r ", None),
        (9004, "one", "b"),
        (9005, "one", "b"),
        (None, generate_text("no id", 70), "a"),
        (None, generate_text("no id either", 70), None),
        (None, None, None),
        (9006, generate_text("twice", 80), "b"),
        (9006, generate_text("twice", 80), "b"),
        (9007, generate_text("same id", 60), "a"),
        (9007, generate_text("same id, other text", 60), "c"),
        (
            -5,
            "ÄÖ 漢字 😀 \x00 <|endoftext|> é x\r\n\n" + generate_text("wide", 55),
            "é",
        ),
        (9008, generate_text("long", 12_000), "c"),
        (9009, "x" * 30_000, "c"),
    ]


def table(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with extra columns named after the operators' internal columns."""
    df = create_small_dataframe(spark, rows, schema).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(tokenizer_name, texts, eos_token_id):
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]
