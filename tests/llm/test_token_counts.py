import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from cartlake.llm import queries
from cartlake.llm.token_counts import LongestMatchAutomaton, count_tokens
from cartlake.llm.vocabulary import read_word_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def count_tokens_greedy(word: str, vocab, max_token_bytes: int = 40) -> int:
    data, start, count = f" {word}".encode(), 0, 0
    while start < len(data):
        match_ends = [
            end
            for end in range(start + 1, min(start + max_token_bytes, len(data)) + 1)
            if data[start:end] in vocab
        ]
        if not match_ends:
            return 0
        start, count = max(match_ends), count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r" ?[ab]{0,4}", fullmatch=True), max_size=14),
    st.text("ab", min_size=1, max_size=12),
)
def test_automaton_count_equals_greedy_longest_match(vocab, word):
    vocab = {piece.encode() for piece in vocab}
    assert LongestMatchAutomaton(vocab).count(word.encode()) == count_tokens_greedy(
        word, vocab
    )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocab = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    model = WordPiece({piece: token_id for token_id, piece in enumerate(vocab)})
    texts = ["abcdz abcdx", "abcd abcdy", "b ééé aé", "abcz"]
    rows = collect_sorted_rows(
        count_tokens(
            create_documents_df(spark, texts), read_word_pieces(tmp_path / "vocab.txt")
        )
    )
    tokens_per_doc = [
        [token.value for word in text.split() for token in model.tokenize(word)]
        for text in texts
    ]
    assert [(row["n_tokens"], row["n_unknown"]) for row in rows] == [
        (len(tokens), tokens.count("[UNK]")) for tokens in tokens_per_doc
    ]


def test_counts_tokens_for_edge_case_rows(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, texts, ids=[*range(len(EDGE_CASE_TEXTS)), None, None]
        ),
        "n_tokens",
    )
    for row, text in zip(
        collect_sorted_rows(count_tokens(docs_df, ranks)), texts, strict=True
    ):
        counts = [count_tokens_greedy(word, ranks) for word in split_words(text)]
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == (
            len(counts),
            sum(counts),
            0,
        )
    assert count_tokens(create_documents_df(spark, []), [b" a"]).collect() == []


def test_corpus_counts_match_brute_force(spark, ranks, corpus):
    texts = (
        pq.read_table(f"{corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    token_count_by_word = {
        word: count_tokens_greedy(word, ranks)
        for word in set(split_words(" ".join(texts)))
    }
    counts = [
        row["n_tokens"]
        for row in collect_sorted_rows(queries.word_piece_counts(spark, corpus))
    ]
    assert counts == [
        sum(map(token_count_by_word.get, split_words(text))) for text in texts
    ]
