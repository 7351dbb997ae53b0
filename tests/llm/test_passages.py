"""Test shuffle counts for duplicate passage detection when duplicates are too many to broadcast."""

from corate.llm import passages
from corate.llm.passages import find_duplicate_passages
from corate.llm.spans import merge_spans
from tests.helpers import assert_same_rows, make_df, shuffled_columns
from tests.llm.corpus import generate_text


def test_windows_are_shuffled_once(unbroadcast):
    rows = [
        (n, f"{generate_text(n, 30)} own{n} {generate_text(100, 120)} own{n}")
        for n in (1, 2)
    ]
    spans = find_duplicate_passages(
        make_df(unbroadcast, rows, "doc_id bigint, text string"), 50
    )
    assert len(shuffled_columns(spans)) == 1
    assert_same_rows(
        merge_spans(spans).select("doc_id", "start", "stop"), [(2, 31, 151)]
    )


def test_high_frequency_passage_needs_no_extra_shuffle(unbroadcast):
    rows = [
        (n, f"{generate_text(n, 30)} own{n} {generate_text(100, 52)} own{n}")
        for n in range(1, 41)
    ]
    spans = find_duplicate_passages(
        make_df(unbroadcast, rows, "doc_id bigint, text string"), 50
    )
    assert len(shuffled_columns(spans)) == 1
    expected = [(n, 31, 83) for n in range(2, 41)]
    assert_same_rows(merge_spans(spans).select("doc_id", "start", "stop"), expected)


def test_hot_and_rare_keys_resolve_to_min_doc_id_in_one_shuffle(unbroadcast):
    hot_key_rows = [(n, 0, 7) for n in range(5, 45)]
    single_doc_rows = [(3, n, 8) for n in range(40)]
    rows = [*hot_key_rows, *single_doc_rows, (1, 0, 9), (2, 0, 9), (1, 1, 10)]
    spans = make_df(unbroadcast, rows, "doc_id bigint, start int, digest bigint")
    annotated_df = passages._find_shared_spans(spans, how="left")
    assert len(shuffled_columns(annotated_df)) == 1
    assert_same_rows(annotated_df, [(*row, {7: 5, 9: 1}.get(row[2])) for row in rows])
