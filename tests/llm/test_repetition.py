from collections import Counter

import pytest

from lendwheel.llm import queries
from lendwheel.llm.repetition import (
    NGRAM_LIMITS,
    RepetitionRules,
    apply_repetition_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def reference_repetition_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))

    def repeated_positions(n, include_first):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        selected_starts = (
            i for i in starts if include_first or first_index[ngrams[i]] < i
        )
        return {i + offset for i in selected_starts for offset in range(n)}

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        len("".join(split_words(line))) * (count - 1)
        for line, count in line_counts.items()
    )
    ngram_shares = {
        n: sum(len(words[i]) for i in repeated_positions(n, False)) / max(word_chars, 1)
        for n in NGRAM_LIMITS
    }
    n_repeat_words = len(repeated_positions(5, True))
    dup_line_share = dup_line_chars / max(word_chars, 1)
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    within_limits = dup_line_share <= 0.2 and all(
        ngram_shares[n] <= NGRAM_LIMITS[n] for n in ngram_shares
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
        "dup_line_share": dup_line_share,
    } | {f"dup_{n}gram_share": share for n, share in ngram_shares.items()}


def test_edge_case_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a b c d e"] * 3,
        "a " * 30_000,
        "x\n \nx\n \nx \nx\r\n\n",
        generate_text(30_000, 1),
        f"{generate_text(5, 1)} {generate_text(40, 2)} {generate_text(5, 1)}",
        f"{generate_text(5, 1)} {generate_text(39, 2)} {generate_text(5, 1)}",
        "".join(f"buy-it-now\n{generate_text(2, seed)}\n" for seed in range(20)),
    ]
    df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts], 1), "kept", "_figures"
    )
    result = apply_repetition_rules(df).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = reference_repetition_metrics(row.text) | {
            "_figures": "mine",
            "a.b`c": "mine",
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert any(not row.kept and not row.base_failed for row in result)


def test_sample_corpus_matches_reference(spark, medium_data, sample_texts):
    rows_by_id = {
        row.doc_id: row
        for row in queries.repetition_verdicts(spark, medium_data).collect()
    }
    for doc_id, text in sample_texts:
        assert rows_by_id[doc_id].asDict() == pytest.approx(
            {"doc_id": doc_id} | reference_repetition_metrics(text)
        )


def test_keeps_high_quality_documents_that_pass_base_rules(spark, medium_data):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    verdicts_df = queries.repetition_verdicts(spark, medium_data).join(
        labels_df, "doc_id"
    )
    kept_flags = [
        row.kept
        for row in verdicts_df.filter("quality = 1 AND NOT base_failed").collect()
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags) > 0


def test_supports_custom_ngram_limits(spark):
    rules = RepetitionRules(min_words=1, max_ngram_shares={2: 0.3})
    (row,) = apply_repetition_rules(
        documents(spark, [(1, "a b c a b")]), rules
    ).collect()
    assert (row.dup_2gram_share, row.base_failed, row.kept) == (0.4, False, False)
    assert apply_repetition_rules(documents(spark, [])).collect() == []
