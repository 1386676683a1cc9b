"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import os
import re
from collections.abc import Hashable, Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stocktake.sources.small import create_local_df

# Column names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row document key size start kept weight count node label root line words measures entities bucket item _group a.b"
).split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build (``doc_id``, ``text``) rows with nulls, blanks, a very long text, ties and a duplicate row."""
    rng = Random(99)
    duplicate_text = random_text(rng, 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r\x0b\x0c"),
        (-4, random_text(rng, 200_000)),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-6, duplicate_text),
        (None, random_text(rng, 55)),
        (2**62, "Ünï çode 漢字 😀   nul\x00 <|endoftext|> it's  two,\r\n\n.end "),
        (-7, "x" * 20_000),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (``doc_id``, ``text``, optional ``source``), plus columns to expose name collisions."""
    docs_df = create_local_df(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return docs_df.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    """Read (``doc_id``, ``text``, ``source``) rows from the documents table in ``data_dir``."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(name: str, text: str | None, eos_token_id: int) -> list[int]:
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_components(vertices: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    parent = {vertex: vertex for vertex in vertices}

    def find(vertex: Hashable) -> Hashable:
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {vertex: find(vertex) for vertex in parent}
