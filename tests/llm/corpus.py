"""Helpers for building small test corpora. All prose and junk text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "bb": "sch ung ie ver ge ü ö ä lich keit tz pf ach be zu".split(),
    "cc": "ción ado ñ ll rr os as que mente í ó ja ga bo ue".split(),
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "  two\twords\n",
    "Two words",
    "É é \u00a0 no\u00a0break\u2003space \x1c \x85 end",
    "日本語のテキスト 😀😀 \x00 nul\x00 nul",
    "12345 67890 !!!",
    "x" * 70_000,
    "x" * 70_000 + "y",
    "la " * 300,
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate sentences and lines of synthetic words, with short words occurring most often."""
    words, starts_sentence = [], True
    for position in range(n_words):
        word = "".join(
            rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 3, 4]))
        )
        ends_sentence = rng.random() < 0.12 or position == n_words - 1
        sep = (
            rng.choice([". ", ". ", ".\n"])
            if ends_sentence
            else rng.choice([" "] * 9 + [", "])
        )
        words.append((word.capitalize() if starts_sentence else word) + sep)
        starts_sentence = ends_sentence
    return "".join(words).strip()


def generate_junk(rng: random.Random, kind: str) -> str:
    words = split_words(generate_prose(rng, rng.randint(60, 200)))
    return {
        "symbols": " ".join(word + rng.choice(["###", "$$$", "***"]) for word in words),
        "shouting": " ".join(f"{word.upper()}!!" for word in words),
        "menu": " | ".join(words),
        "stuck": " ".join([words[0]] * len(words)),
        "numbers": " ".join(str(rng.randrange(10**6)) for _ in words),
    }[kind]


JUNK_KINDS = ("symbols", "shouting", "menu", "stuck", "numbers")


def perturb_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, dropped or duplicated."""
    words = split_words(text)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        replacements = [[], ["the"], [f"new{rng.randrange(10**6)}"], [words[i]] * 2]
        words[i : i + 1] = rng.choice(replacements)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )


def assign_random_ids(texts: Sequence[str | None], seed: int = 0) -> list[tuple]:
    """Pair the texts with unique, shuffled IDs, including negative and very large values."""
    ids = [-(2**62), 2**62, *range(-3, len(texts))][: len(texts)]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and temporary columns."""
    temp_cols = ["id_", "variant_", "fingerprint_", "serial_", "group_", "record_"]
    temp_cols += ["id", "row", "count", "size", "key", "rest", "lot"]
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, *temp_cols, "odd.name")}
    )
