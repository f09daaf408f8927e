"""Synthetic test documents: prose made of random words, spam, and edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
BLANK_TEXTS = (None, "", " \t\r\n ")


def prose(seed: int, words: int = 80, letters: str = "abcdefghij") -> str:
    """Generate one line of random words from a vocabulary determined by ``letters``."""
    vocab_rng = random.Random(letters)
    vocab = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(3, 8)))
        for _ in range(400)
    ]
    return " ".join(random.Random(seed).choices(vocab, k=words)) + "."


def junk(seed: int, words: int = 80) -> str:
    """Generate one line of spam made of uppercase keywords, numbers and symbols."""
    rng = random.Random(seed)
    spam_tokens = ("BUY", "FREE", "CLICK", "$$$", "|", "###", ">>", "WIN!!")
    return " ".join(
        f"{rng.choice(spam_tokens)}{rng.randint(0, 30) or ''}" for _ in range(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def texts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, TEXT_SCHEMA, rows)
