"""Queries that run the corpus operators with production settings on ``<table>.parquet`` files.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html;
``embeddings`` has vec_id and embedding. The ``_SQL`` constants are independent reference queries
for DuckDB, with these tables registered as views.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import (
    html_extraction,
    infilling,
    language,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    tokens,
    vector_search,
    warc,
)
from tableprep.llm.frames import text_or_empty
from tableprep.sources.scratch import materialize, new_scratch_path
from tableprep.sources.tables import read_table

NUM_SHARDS = 24
SEQUENCE_TOKENS = 2048
MIX_TEMPERATURE = 2.0
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_EVERY, NEIGHBOURS = 50, 5

INFILLED_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), spans AS (
    SELECT *, coalesce(array_to_string(units[1:a], ''), '') AS head,
        coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(units[b + 1:n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM spans
"""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and standard policy results."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ledger = materialize(quality.build_ledger(docs).drop("text"))
    base_failed = ~quality.BASE_POLICY.accepts(F.col("failed_bits"))
    evaluated = quality.apply_policy(ledger.withColumn("base_failed", base_failed))
    leading_columns = ["doc_id", *quality.METRIC_COLUMNS[:5], "base_failed", "kept"]
    return evaluated.select(
        *leading_columns,
        *[name for name in evaluated.columns if name not in leading_columns],
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.replicate_documents(
        docs, mixing.compute_repetition_rates(docs, temperature=MIX_TEMPERATURE)
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, with a third of them ``held_out`` from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance <= 2."""
    docs = read_table(spark, sf_dir, "documents")
    return simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    pages = read_table(spark, sf_dir, "pages")
    return html_extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, ordered by text hash."""
    text = text_or_empty("text")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        materialize(records),
        NUM_SHARDS,
        F.col("size"),
        key=F.col("text_hash"),
        tie=F.col("doc_id"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences and return each one's position and token id checksum."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = tokens.tokenize_into_pieces(docs, get_tokenizer_path(), SEQUENCE_TOKENS)
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisits, and read the metadata back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    records, corrupt_ranges = warc.read_archives(spark, archive_dir, payloads=False)
    if corrupt_range := corrupt_ranges.first():
        raise OSError(
            f"{corrupt_range.file} is damaged from byte {corrupt_range.start}: {corrupt_range.damage}"
        )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.resolve_revisits(records).select(*columns)


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of its output and restored text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return infilling.fill_in_middle(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_original_text(), 256).alias("restored_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vectors = vector_search.quantise_vectors(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return vector_search.search_top_k(
        vector_search.build_index(vectors), queries, NEIGHBOURS
    )
