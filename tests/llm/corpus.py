"""Small test corpora. All text, including the low-quality samples, is synthetic."""

import os
import random
import re
import zlib
from collections.abc import Hashable, Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corate.sources.tables import table_path
from tests.helpers import make_df, to_tuples

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars bigint"
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on as with be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row key member keys tile root class rank ticket cell size copies shard slot offset spans "
    "edition digest result match kept n_words n_rows vector layout site weight place _range a.b"
).split() + ["two words"]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate text in which about a third of the words are stop words and the rest nearly unique."""
    rng = random.Random(seed)
    stop_words = COMMON_WORDS[lang]

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choices(
                stop_words, [1 / (rank + 1) for rank in range(len(stop_words))]
            )[0]
        return "".join(rng.choices("bdfgklmnprstaeiou", k=6)) + rng.choice(
            ["."] + [""] * 9
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def edge_case_texts() -> list[tuple]:
    """Return null, empty, blank, very long and duplicate texts, with null, negative and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Straße İstanbul 日本語 😀 no-break wide \x00 <|endoftext|> it's"),
        (6, generate_text(6, 40_000)),
        (7, generate_text(7, 90)),
        (7, generate_text(7, 90)),
        (8, generate_text(8, 70)),
        (8, generate_text(80, 70)),
        (-9, generate_text(9, 60)),
        (2**62, generate_text(10, 60)),
        (None, generate_text(11, 60)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with the conflicting columns added."""
    return with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA).repartition(3))


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as tuples."""
    return to_tuples(
        pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load an unmodified tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def to_token_ids(text: str | None, eos_id: int) -> list[int]:
    """Encode a document as token ids, followed by ``eos_id``."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [eos_id]


def checksum(token_ids: list[int]) -> int:
    """Compute the CRC-32 of token ids encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
