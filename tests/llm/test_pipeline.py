from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    languages = enumerate(list(SYLLABLES) * 30, start=100)
    clean_rows = [
        (n, generate_text(n, 300, lang), lang, "web" if n % 5 else "rare")
        for n, lang in languages
    ]
    # Synthetic defects: low-quality text, a script with no labelled examples, exact and near duplicates.
    cjk_text = " ".join(chr(0x4E00 + n) * 4 for n in range(40))
    bad_rows = [
        (20, generate_text(20).upper()),
        (21, cjk_text, None),
        (300, clean_rows[0][1]),
    ]
    bad_rows.append((301, clean_rows[4][1].replace(" ", "\n").capitalize()))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *clean_rows, *bad_rows])
    )

    columns, id_counts_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id"))
        )
        if len(id_counts_by_stage) < len(corpus_pipeline.STAGES):
            assert docs_df.columns == columns and preserves_conflicting_columns(docs_df)

    after_quality, after_language, after_dedup, after_mixing, _ = id_counts_by_stage
    assert {row[0] for row in [*EDGE_CASE_ROWS, *bad_rows]} - set(after_quality) == {
        1,
        2,
        3,
        4,
        5,
        7,
        20,
    }
    assert after_quality - after_language == {21: 1}
    assert after_language - after_dedup == {300: 1, 301: 1, 9: 1, 2**63 - 1: 1}
    assert set(after_mixing) < set(after_dedup) and max(after_mixing.values()) > 2
    assert (
        Counter(
            doc_id for (doc_id,) in collect_rows(docs_df.filter("piece = 0"), "doc_id")
        )
        == after_mixing
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sample_corpus_has_high_packing_efficiency(spark, data_root):
    packed_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    lengths = [
        n for _, n in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * (len(lengths) - 1)


def test_language_filter_keeps_unlabelled_corpus_with_warning(spark, caplog):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1), None), (2, "123", None), (3, None, None)]
    )
    assert collect_rows(
        corpus_pipeline.filter_by_language(spark, docs_df, ""), "doc_id"
    ) == [(1,)]
    assert "no document has a language label" in caplog.text


def test_packing_does_not_cluster_duplicates_in_same_or_adjacent_sequences(spark):
    rows = [(n, "the " * (500 + 11 * (n % 3))) for n in range(2000)]
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, rows * 2), ""
    )
    sequences_by_doc = defaultdict(list)
    for doc_id, sequence_id in collect_rows(packed_df, "doc_id", "sequence_id"):
        sequences_by_doc[doc_id].append(sequence_id)
    num_sequences = 1 + max(map(max, sequences_by_doc.values()))
    distances = Counter(
        abs(first - second) for first, second in sequences_by_doc.values()
    )
    random_baseline = 3 * len(rows) / num_sequences
    assert distances[0] + distances[1] < 3 * random_baseline > max(distances.values())
