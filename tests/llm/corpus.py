"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from vaultwright.runtime import create_local_df

SYLLABLES = "ba ko mi ru sen tal vo wen é ñu ßa".split()
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und von zu das mit auf".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   leading and trailing   ",
    "\n\n a\t\tb \r\n c \x0b\x0c \n d",
    "a   b   c　 d \x85 e \x1c f",
    "It's 2024, isn't it? We'LL pay 1,000.50 €!!",
    "<|endoftext|>",
    "a\n <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> <s> </s> <unk>",
    "Café ́x İstanbul ΟΔΟΣ ǅ ﬁ",
    "日本語のテキスト 한국어 😀👩‍👩‍👧 \U000e0001 \x00 �",
    "▁ ▁a▁  ▁ b ▁",
    "a" * 5000,
    " " * 300 + "x" + " " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row data ids start length origin weight block word_0 removed kept shard slot reference".split()


def words(count, seed, lang="en"):
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(count, seed, lang="en"):
    return " ".join(words(count, seed, lang))


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that could collide with an operator's internal columns."""
    extra_columns = {
        name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return (
        create_local_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )
