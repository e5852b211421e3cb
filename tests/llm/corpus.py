"""A small synthetic test corpus with duplicates, shared passages and edge-case rows."""

import os
import random

from pyspark.sql import functions as F

from tallystar.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 4 + ["a", "B", "é", "～", "🧰", "", None]
VOCABULARY = [f"w{n}" for n in range(300)] + [
    "The",
    "the",
    "É",
    "é",
    "🧰",
    "a,b",
    "#",
    "x\u00a0y",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size row key hash part host path rule verdict copies origin text_hash blob labels lot "
    "_piece _salt docs unwanted ids count"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "\x00 \x1f\x85\u2028",
    "same " * 40,
    "line one\nline one\n\n\nline one\r\n \n ",
]


def random_words(rng, length):
    return rng.choices(VOCABULARY, k=length)


def join_with_random_whitespace(rng, words):
    return "".join(word + rng.choice([" "] * 8 + ["\n", " \t"]) for word in words)


def make_edge_case_rows(seed=0):
    """Generate (id, text, source) tuples with unique, unordered ids."""
    rng = random.Random(seed)
    passages = [random_words(rng, length) for length in (12, 13, 14, 60)]
    texts = []
    for _ in range(25):
        words = random_words(rng, rng.choice([3, 5, 9, 10, 40, 120]))
        if rng.random() < 0.5:
            position = rng.randrange(len(words) + 1)
            words[position:position] = rng.choice(passages)
        for _ in range(rng.choice([1, 1, 2, 4, 12])):
            texts.append(join_with_random_whitespace(rng, words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    long_text = random_words(rng, 30_000)
    texts += [
        " ".join(long_text),
        " ".join(long_text[500:]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
    ]
    texts += [texts[3]] * (len(texts) // 2)
    ids = [-(2**63), 2**62, *rng.sample(range(-500, 500), len(texts) - 2)]
    return [
        (doc_id, text, rng.choice(SOURCES))
        for doc_id, text in zip(ids, texts, strict=True)
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    return create_literal_df(spark, DOCUMENTS_SCHEMA, padded_rows).repartition(
        partitions
    )


def with_clashing_columns(rows):
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
