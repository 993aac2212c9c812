"""Synthetic texts for the corpus tests and reference implementations of the operators."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from roomtide.llm.tokenizing import get_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "  leading, trailing and   inner blanks \n\n",
    "It's 'LL they'll 12345 don't!!'s <|endoftext|> x<|startoftext|>y <|endoftext|",
    "no\u00a0break\u2003spaces\u2028here\x85and\x1cthere \u00a0 \u200b",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul ǅ ß 日本語のテキスト。 🙂👍🏽 \U00020000\U0001d7d8 \u0558\U00011de0",
    "nul\x00byte \x7f \ufffd",
    "...!!! ??? 123 456",
    "x" * 20_000,
    "again and again " * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "ids",
    "shard",
    "bucket",
    "component",
    "digest",
    "count",
    "start",
    "words",
    "draw",
    "payload",
    "original",
    "host",
    "path",
    "features",
    "set",
    "best",
    "size",
]


def generate_text(seed, n_words, syllables="ka lo mi ren tu sa vi no pe da"):
    """Generate deterministic sentences of synthetic words built from the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return edge-case texts with sparse IDs, plus a duplicate row, duplicate ID and null ID."""
    rows = [((-1) ** i * i**9, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [(5, "same row"), (5, "same row"), (6, "one text"), (6, "another")]
    return [*rows, *duplicates, (None, "no id")]


def encode_with_reference_tokenizer(vocabulary, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_word_shingles(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def cluster_by_all_pairs(rows):
    shingle_sets = [
        (doc_id, get_word_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
    ]
    return find_connected_components([doc_id for doc_id, _ in rows], edges)
