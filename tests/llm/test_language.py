import math
import re
import zlib
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from tableprep.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    invalid_rows = [
        (100, generate_text(100), None),
        (101, None, "it"),
        (102, "123", "it"),
    ]
    return language.train_language_model(
        create_documents_df(spark, rows + invalid_rows), texts_per_language=25
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 17, 100])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    codewords = language.build_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (codewords.min(axis=0) == -1).all() and (codewords.max(axis=0) == 1).all()


def test_decoding_corrects_single_bit_errors(model):
    for lang, codeword in zip(model.languages, model.code):
        for error_mask in np.eye(len(codeword)):
            assert model.decode(codeword * (1 - 2 * error_mask))[0] == lang


def test_identifies_unseen_texts_without_using_labels(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    expected = {
        generate_text(n, 12, lang).upper(): lang
        for lang in SYLLABLES
        for n in range(500, 530)
    }
    result_df = language.identify_language(
        create_documents_df(spark, [(1, text, "xx") for text in expected]), model
    )
    assert dict(collect_rows(result_df, "text", "lang_pred")) == expected
    assert result_df.filter("ambiguous OR score NOT BETWEEN 0.5 AND 1").count() == 0


def test_scores_full_text_and_flags_ambiguous_predictions(spark, model):
    rows = [
        (1, f"{generate_text(1, 3000, 'fr')} {generate_text(2, 30_000, 'de')}"),
        (2, "这是一段中文文字" * 20),
    ]
    by_id = {
        row.doc_id: row
        for row in language.identify_language(
            create_documents_df(spark, rows), model
        ).collect()
    }
    assert (by_id[1].lang_pred, by_id[1].ambiguous, by_id[2].ambiguous) == (
        "de",
        False,
        True,
    )
    _, score, margin = model.decode((model.code[0] + model.code[1]) / 2)
    assert score < 0.51 and margin < 0.05


def test_texts_without_letters_are_undetermined_and_filtered(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (20, "12 + 30 😀")])
    )
    result_df = language.identify_language(docs_df, model)
    undetermined_df = result_df.filter("lang_pred = 'und'").select("doc_id", "score")
    assert to_multiset(undetermined_df) == to_multiset(
        (doc_id, 0.0) for doc_id in (1, 2, 3, 20)
    )
    identified_df = language.filter_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns and preserves_conflicting_columns(
        identified_df
    )
    assert identified_df.filter("doc_id IN (1, 2, 3, 20)").count() == 0
    assert identified_df.filter("doc_id IS NULL OR doc_id IN (6, 8, 9)").count() == 6


def test_handles_single_language_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(1))])
    empty_df = create_documents_df(spark, [])
    assert collect_rows(
        language.identify_language(docs_df, language.train_language_model(docs_df)),
        "lang_pred",
    ) == [("en",)]
    assert collect_rows(
        language.identify_language(docs_df, language.train_language_model(empty_df)),
        "lang_pred",
    ) == [("und",)]
    assert (
        language.identify_language(
            empty_df, language.train_language_model(docs_df)
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    held_out_df = queries.language_predictions(spark, folder).filter("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    pairs = collect_rows(labelled_df, "lang", "lang_pred")
    assert (
        sum(label == predicted for label, predicted in pairs) >= 0.98 * len(pairs) > 250
    )


def ngram_counts(text):
    normalized = b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
    padded = b" " + normalized + b"   "
    ngrams = (padded[i : i + n] for i in range(len(padded) - 3) for n in (2, 3, 4))
    return Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams
    )


def build_reference_predictor(texts_by_lang, codewords):
    """Build a non-vectorized predictor using per-bit naive Bayes and loss-weighted decoding."""
    counts_by_lang = [
        sum(map(ngram_counts, texts), Counter()) for texts in texts_by_lang
    ]
    vocab = set().union(*counts_by_lang)
    freqs_by_lang = [
        {b: counts[b] / total for b in vocab}
        for counts in counts_by_lang
        for total in [counts.total()]
    ]
    classifiers = []
    for bits in zip(*codewords):
        positives, negatives = (
            [f for f, bit in zip(freqs_by_lang, bits) if bit == sign]
            for sign in (1, -1)
        )

        def smoothed_prob(class_freqs, b):
            return 0.95 * fmean(f[b] for f in class_freqs) + 0.05 * fmean(
                f[b] for f in freqs_by_lang
            )

        log_odds = {
            b: math.log(smoothed_prob(positives, b) / smoothed_prob(negatives, b))
            for b in vocab
        }
        min_pos = min(sum(f[b] * log_odds[b] for b in vocab) for f in positives)
        max_neg = max(sum(f[b] * log_odds[b] for b in vocab) for f in negatives)
        classifiers.append(
            {
                b: (2 * log_odds[b] - min_pos - max_neg) / (min_pos - max_neg)
                for b in vocab
            }
        )

    def compute_margins(text):
        counts = ngram_counts(text)
        num_known = sum(n for b, n in counts.items() if b in vocab)
        scores = (
            sum(n * weights.get(b, 0) for b, n in counts.items())
            for weights in classifiers
        )
        return [
            max(-num_known, min(score, num_known)) / (counts.total() + 6)
            for score in scores
        ]

    def compute_loss(codeword, train_texts, text):
        is_correct = [
            [bit * margin > 0 for bit, margin in zip(codeword, compute_margins(sample))]
            for sample in train_texts
        ]
        bit_weights = [1 + sum(column) for column in zip(*is_correct)]
        return fmean(
            [
                math.exp(-bit * margin)
                for bit, margin in zip(codeword, compute_margins(text))
            ],
            bit_weights,
        )

    def predict(text):
        scores = [
            math.exp(-4 * compute_loss(codeword, texts, text))
            for codeword, texts in zip(codewords, texts_by_lang)
        ]
        return scores.index(max(scores)), max(scores) / sum(scores)

    return predict


def test_training_and_decoding_match_reference(spark):
    langs = sorted(SYLLABLES)
    texts_by_lang = [
        [generate_text(n, 1 + 3 * n, lang) for n in range(8)] for lang in langs
    ]
    train_rows = [
        (0, text, lang) for lang, texts in zip(langs, texts_by_lang) for text in texts
    ]
    test_rows = [
        (0, f"{generate_text(50, 4, a)}, {generate_text(51, 3, b)}!")
        for a in langs
        for b in langs
    ]
    result_df = language.identify_language(
        create_documents_df(spark, test_rows),
        language.train_language_model(create_documents_df(spark, train_rows)),
    )
    predict = build_reference_predictor(
        texts_by_lang, language.build_codewords(len(langs)).tolist()
    )
    for text, lang, score in collect_rows(result_df, "text", "lang_pred", "score"):
        assert (langs.index(lang), score) == pytest.approx(predict(text), abs=1e-4)


def test_exact_tie_resolves_to_first_language():
    tied_model = language.LanguageModel(
        ("a", "b"), language.build_codewords(2), None, np.ones((2, 1))
    )
    assert tied_model.decode(np.zeros(1)) == ("a", 0.5, 0.0)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in range(60)}
    labels = {n: "de" if held_out else "en" for n, held_out in is_held_out.items()}
    rows = [(n, generate_text(n, 40, label), label) for n, label in labels.items()]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.language_predictions(spark, str(tmp_path))
    assert dict(collect_rows(result_df, "doc_id", "held_out")) == is_held_out
    assert set(collect_rows(result_df, "lang_pred")) == {("en",)}
