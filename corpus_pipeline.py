"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``. Each result is materialized to shared storage before
the next stage reads it, so losing an executor only reruns some tasks of one stage.

Every stage treats null text as empty, never truncates text, and returns empty output for empty
input. Extra columns pass through unchanged until packing, regardless of their names.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import language, mixing, packing, quality, simhash, tokens
from tableprep.llm.frames import unwrap_row, wrap_row
from tableprep.llm.queries import MIX_TEMPERATURE, SEQUENCE_TOKENS, get_tokenizer_path
from tableprep.sources.scratch import materialize
from tableprep.sources.tables import read_table

logger = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard quality policy. Empty text is dropped; duplicates get the same result."""
    return quality.filter_accepted(docs, quality.STANDARD_POLICY)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified by a language model trained on the labelled rows.

    Unlabelled documents are classified too. Texts with no letters or with tied language scores are
    dropped, and duplicate rows get the same result. If no document is labelled there is no training
    data, so a warning is logged and every text containing a letter is kept.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        logger.warning(
            "no document has a language label, so none is rejected for its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_identified(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping exactly one row with the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, then shuffle. Copies keep the original id.

    A null source is treated as its own group. Within a source, rows with the same id get the same
    number of copies. Rows with a null id are sampled based on their content.
    """
    wrapped_df = wrap_row(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    rates = mixing.compute_repetition_rates(docs, temperature=MIX_TEMPERATURE)
    return unwrap_row(mixing.replicate_documents(wrapped_df, rates))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Null ids are kept, and empty text yields only the end token. Pieces of equal length are packed
    in random order. Copies are seeded by their position in the mix, so they do not cluster.
    """
    pieces_df = tokens.tokenize_into_pieces(docs, get_tokenizer_path(), SEQUENCE_TOKENS)
    packed_df = packing.pack_pieces(
        pieces_df, SEQUENCE_TOKENS, copy=F.monotonically_increasing_id()
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
