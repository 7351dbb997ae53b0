"""Format-preserving pseudonymization of personally identifiable information (PII).

A pseudonym depends only on the value and the secret. Equal values therefore stay equal across
documents, tasks and runs, and distinct values stay distinct, with no lookup table to build,
shuffle or protect.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.batches import ship_library
from corate.llm.columns import unpack_row, pack_row
from corate.llm.feistel import Permutation
from corate.llm.identifiers import PII_TYPES

# Every PII type contains a match for this pattern. Texts without one never leave the JVM.
PII_PREFILTER_PATTERN = r"[0-9@=:_-]|AKIA|ASIA"

_RESULT_SCHEMA = (
    "text string, pseudonyms array<struct<kind: string, start: int, length: int>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})


def pseudonymize(
    docs: DataFrame,
    secret: bytes,
    kinds: Iterable[str] = tuple(PII_TYPES),
    reverse: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` and record the replaced spans in ``pseudonyms``.

    Numbers that fail their checksum and invalid dates are left unchanged. Each span has the PII
    kind, and its start and length in code points of the output text. ``reverse`` restores the
    original values, except that month names may come back abbreviated.

    Null or empty texts are returned unchanged, with no spans. Long texts are scanned in full, in
    linear time. Rows are processed independently, so ids and duplicate rows do not matter. Other
    columns pass through, unless one is named ``pseudonyms``. Empty input returns no rows.
    """
    kinds = set(kinds)
    if not secret or not kinds or not kinds <= PII_TYPES.keys():
        raise ValueError(
            f"give a secret, and some of these kinds: {', '.join(PII_TYPES)}"
        )
    pattern = "|".join(
        f"(?P<{name}>{PII_TYPES[name].pattern})" for name in PII_TYPES if name in kinds
    )
    regex = re.compile(pattern, re.ASCII)
    permutation = Permutation(secret, -1 if reverse else 1)
    ship_library(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def replace_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                _pseudonymize_text(text, regex, permutation)
                for text in texts.to_pylist()
            ]
            yield pa.array(
                results,
                pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)}),
            )

    candidate_text = F.when(F.col("text").rlike(PII_PREFILTER_PATTERN), F.col("text"))
    pseudonymized = docs.select(
        pack_row(), replace_pii(candidate_text).alias("result")
    ).selectExpr("row", "coalesce(result.text, row.text) AS text", "result.pseudonyms")
    return unpack_row(pseudonymized, "text", "pseudonyms")


def _pseudonymize_text(
    text: str | None, regex: re.Pattern, permutation: Permutation
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the pseudonymized text (None if unchanged) and the spans of its pseudonyms."""
    spans, length_delta = [], 0

    def replace_match(match: re.Match) -> str:
        nonlocal length_delta
        pseudonym = PII_TYPES[match.lastgroup].pseudonym(match[0], permutation)
        if pseudonym != match[0]:
            spans.append(
                (match.lastgroup, match.start() + length_delta, len(pseudonym))
            )
            length_delta += len(pseudonym) - len(match[0])
        return pseudonym

    result = regex.sub(replace_match, text or "")
    return result if spans else None, spans
