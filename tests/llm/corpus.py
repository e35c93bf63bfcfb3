"""Small synthetic test corpora and reference implementations of the operators."""

import os
import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from doorstep.operators.frames import create_local_df
from tests.support import assert_same_rows

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """count n row salt keep_id kept group_size start chunk node ngram digest n_bytes
    slot shard_id depth address number draw length offset sequence_id block weight score lang_pred
    findings licenses id_range component_id named_id language rate payload width""".split()

_SYLLABLES = {
    "en": "th er an in re on st ing tion wh ea ly".split(),
    "de": "sch ein ung keit lich ver ü ß ach tz ge pf".split(),
    "fr": "eau eux ment é è oi aire elle que ç ier aux".split(),
}


def generate_text(n_words, seed, lang="en"):
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_near_duplicate(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_COLUMNS)


def add_conflicting_columns(df):
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns] + [
        "odd.name"
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def create_edge_case_documents(spark):
    """Create documents with nulls, blank and very long texts, duplicates and name collisions."""
    rows = [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n", "en", "web"),
        (4, generate_text(40, 4), "en", "web"),
        (4, generate_text(40, 4), "en", "web"),
        (5, generate_text(40, 4).upper(), None, "books"),
        (None, generate_text(40, 5), "en", "web"),
        (-(2**62), generate_text(30_000, 6, "de"), "de", None),
        (2**62, "1234 !!", "de", "books"),
    ]
    return add_conflicting_columns(create_documents_df(spark, rows))


EDGE_CASE_IDS = {1, 2, 3, 4, 5, -(2**62), 2**62}


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def reference_degrees_and_components(ids, has_edge):
    """Return each node's degree and the minimum id in its connected component, by brute force."""
    neighbours = {a: {b for b in ids if a != b and has_edge(a, b)} for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}


def assert_matches_reference_sql(df, data_dir, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def read_file_contents(directory, pattern):
    return {
        path.name: path.read_bytes() for path in sorted(Path(directory).glob(pattern))
    }
