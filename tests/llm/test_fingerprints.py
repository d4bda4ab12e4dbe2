import random
from itertools import combinations
from statistics import mean

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cartlake.llm.edit_search import group_by_edit_distance, is_within_edit_distance
from cartlake.llm.fingerprints import (
    lsh_band_keys,
    fingerprint_similarity,
    to_hex,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    collect_sorted_rows,
    find_connected_components,
    with_conflicting_columns,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def compute_similarity_to_first(spark, texts):
    fingerprints_df = with_fingerprints(create_documents_df(spark, texts))
    first_fingerprint = lit(
        collect_sorted_rows(fingerprints_df)[0]["fingerprint"]
    ).cast("array<long>")
    return [
        row["near"]
        for row in collect_sorted_rows(
            fingerprints_df.withColumn(
                "near", fingerprint_similarity(first_fingerprint, col("fingerprint"))
            )
        )
    ][1:]


@settings(max_examples=1000, deadline=None)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 9))
def test_edit_distance_check_matches_reference_implementation(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_edit_distance_threshold_is_exact_for_long_texts():
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(
            rng.choices(rng.choice(["ab", "abcdefgé😀"]), k=rng.randrange(150, 450))
        )
        shift = rng.choice([0, 5, 140])
        edited_text = apply_random_edits(
            rng,
            text[shift:] + rng.choice(["#" * 20, text[:shift]]),
            rng.randrange(1, 30),
        )
        distance = edit_distance(text, edited_text)
        assert is_within_edit_distance(
            text, edited_text, distance
        ) and not is_within_edit_distance(edited_text, text, distance - 1)


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS[:6], "z" * 9_000, "some more words"]
    ids = [*range(2 * len(texts) - 1), None]
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(
            create_documents_df(spark, texts + texts[::-1], ids, parts=5), "fingerprint"
        )
    )
    hex_values = [
        row["hex"]
        for row in collect_sorted_rows(
            fingerprints_df.withColumn("hex", to_hex(col("fingerprint")))
        )
    ]
    assert (
        hex_values == hex_values[::-1]
        and hex_values[0] == hex_values[1] == "0" * 128
        and len(set(hex_values)) == len(texts) - 1
    )
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_similarity_decreases_with_edit_distance_and_tolerates_shifts(spark):
    rng = random.Random(3)
    text = " ".join(generate_words(rng, 400))
    variants = [
        apply_random_edits(rng, text, n_edits)
        for n_edits in (0, 1, 10, 100)
        for _ in range(10)
    ]
    similarities = compute_similarity_to_first(
        spark, [text, *variants, "#" + text, " ".join(generate_words(rng, 400))]
    )
    mean_0_edits, mean_1_edit, mean_10_edits, mean_100_edits = (
        mean(similarities[start : start + 10]) for start in range(0, 40, 10)
    )
    assert (
        1 == mean_0_edits > mean_1_edit > mean_10_edits > mean_100_edits
        and mean_1_edit > 0.9
        and similarities[-2] > 0.8
        and similarities[-1] < 0.2
    )


def test_long_text_suffix_affects_similarity_proportionally(spark):
    rng = random.Random(4)
    words = generate_words(rng, 6_000)
    (similarity,) = compute_similarity_to_first(
        spark, [" ".join(words), " ".join(words[:4_000] + generate_words(rng, 2_000))]
    )
    assert 0.55 < similarity < 0.8


def test_groups_all_verified_lsh_candidates_with_high_recall(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(25):
        texts.append(" ".join(generate_words(rng, 150)))
        for n_edits in (1, 3, 12, 2, 0):
            texts.append(apply_random_edits(rng, texts[-1], n_edits))
    docs = create_documents_df(spark, texts)
    band_keys = [
        set(row["keys"])
        for row in collect_sorted_rows(
            with_fingerprints(docs).withColumn(
                "keys", lsh_band_keys(col("fingerprint"))
            )
        )
    ]
    true_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_within_edit_distance(texts[a], texts[b], 4)
    ]
    groups = dict(group_by_edit_distance(docs, max_edits=4).collect())
    assert groups == find_connected_components(
        range(len(texts)),
        [(a, b) for a, b in true_pairs if band_keys[a] & band_keys[b]],
    )
    assert mean(groups[a] == groups[b] for a, b in true_pairs) >= 0.95


def test_detects_near_duplicates_with_scattered_edits_across_text_lengths(spark):
    rng = random.Random(7)
    # The texts and their corrupted copies are synthetic test data.
    texts = [
        " ".join(generate_words(rng, n_words))
        for n_words in (15, 60, 300, 2_000, 8_000)
        for _ in range(3)
    ]
    texts.append("again " * 3_000)
    near_duplicates = [
        apply_random_edits(rng, text, max(len(text) * 8 // 100, 16)) for text in texts
    ]
    groups = collect_sorted_rows(
        group_by_edit_distance(create_documents_df(spark, texts + near_duplicates))
    )
    assert [row["group_id"] for row in groups] == [*range(len(texts))] * 2


def test_default_edit_threshold_is_ten_percent_of_longer_text(spark):
    rng = random.Random(8)
    # The texts and their corrupted copies are synthetic test data.
    a, b, c, d, e = (" ".join(generate_words(rng, 400))[:2_000] for _ in range(5))
    texts = [a, a[:1_800], b, b[:1_799], c, "#" * 200 + c[200:], d, "#" * 201 + d[201:]]
    # Both halves of the first text contain every shingle of the other two, so it comes first in their LSH buckets
    # but matches neither.
    texts += [f"{e} {e} {e}", e, e[200:]]
    groups = collect_sorted_rows(
        group_by_edit_distance(create_documents_df(spark, texts))
    )
    assert [row["group_id"] for row in groups] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 9]


def test_grouping_handles_edge_case_rows_and_empty_input(spark):
    docs = create_documents_df(
        spark, [None, "", "copy", "copy", "copy", "copy"], ids=[1, 2, 3, 4, 4, None]
    )
    groups = collect_sorted_rows(
        group_by_edit_distance(
            with_conflicting_columns(docs, "bands", "group_id"), max_edits=1
        )
    )
    assert [row["group_id"] for row in groups] == [1, 1, 3, 3, 3, None]
    assert group_by_edit_distance(create_documents_df(spark, [])).collect() == []
