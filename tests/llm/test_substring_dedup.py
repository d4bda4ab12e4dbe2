import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from cartlake.llm import queries
from cartlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def compute_removal_masks(rows: list[dict], width: int) -> list[list[bool]]:
    """Return a boolean mask of the words to remove for each row, computed by brute force."""

    def get_ngrams(row):
        words = split_words(row["text"]) if row["doc_id"] is not None else []
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids, masks = {}, []
    for row in rows:
        for ngram in get_ngrams(row):
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, row["doc_id"]), row["doc_id"]
            )
    for row in rows:
        masks.append([False] * len(split_words(row["text"])))
        for start, ngram in enumerate(get_ngrams(row)):
            if min_doc_ids[ngram] < row["doc_id"]:
                masks[-1][start : start + width] = [True] * width
    return masks


def assert_matches_brute_force(docs_df, width):
    rows = collect_sorted_rows(remove_repeated_passages(docs_df, width))
    assert len(rows) == docs_df.count()
    for row, mask in zip(rows, compute_removal_masks(rows, width)):
        assert split_words(row["kept_text"]) == [
            word
            for word, is_removed in zip(split_words(row["text"]), mask)
            if not is_removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(mask), sum(mask))
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        assert row["removed"] == [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ]
        assert any(mask) or row["kept_text"] == row["text"]


@pytest.mark.parametrize(("width", "parts"), [(1, 2), (6, 1), (7, 5)])
def test_random_repetitive_texts_match_brute_force(spark, width, parts):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "A", "é", "abcdefghi"], k=rng.randrange(60)))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        create_documents_df(
            spark, texts, ids=rng.sample(range(-500, 500), 120), parts=parts
        ),
        width,
    )


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    rng = random.Random(2)
    passage = generate_words(rng, 60)
    texts = [
        " ".join(
            generate_words(rng, 9)
            + (passage if i % 3 == 0 else passage[:49])
            + generate_words(rng, 5)
        )
        for i in range(90)
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["\n".join(passage)] * 4
    ids = [*range(len(texts) - 4), None, 0, 2**62, 2**62]
    assert_matches_brute_force(
        with_conflicting_columns(
            create_documents_df(spark, texts, ids), "earlier", "removed", "n_words"
        ),
        50,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_sorted_rows(
        remove_repeated_passages(
            create_documents_df(spark, ["a b c", " x\n\na\tb  c y\n", "z a b c "]), 3
        )
    )
    assert [row["kept_text"] for row in rows] == ["a b c", " x\n\ny\n", "z "]


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    assert_matches_brute_force(create_documents_df(spark, [None, "", "a"]), 50)


def test_corpus_matches_brute_force_without_extra_shuffle(spark, corpus):
    result_df = queries.repeated_passages(spark, corpus)
    assert "hashpartitioning(hash" not in get_physical_plan(result_df)
    docs = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    for row, doc, mask in zip(
        collect_sorted_rows(result_df),
        docs,
        compute_removal_masks(docs, 50),
        strict=True,
    ):
        expected_text = " ".join(
            word
            for word, is_removed in zip(split_words(doc["text"]), mask)
            if not is_removed
        )
        assert (row["n_removed"], row["kept_sha256"]) == (
            sum(mask),
            hashlib.sha256(expected_text.encode()).hexdigest(),
        )
