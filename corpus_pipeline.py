"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but the last return
the ``documents`` schema. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.jaccard_join import drop_near_duplicates
from milepost.llm.line_dedup import dedup_lines
from milepost.llm.mixing import mix_sources, extract_mixed_texts
from milepost.llm.packing import pack
from milepost.llm.queries import (
    SEQUENCE_TOKENS,
    grade_documents,
    read_corpus_table,
    rotating_weights,
    build_training_chunks,
)
from milepost.llm.words import WORD_PATTERN, word_count
from milepost.sources.workspace import new_scratch_path


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the ``labels`` table in ``data_dir``.

    Null and blank texts get the lowest grade in the labels. If no document is labelled, all are kept.
    """
    return _to_documents(
        grade_documents(docs, read_corpus_table(spark, data_dir, "labels")).filter(
            "keep"
        )
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with no words.

    Texts that are null or already have no words pass through. Duplicate rows get the same edits and remain duplicates.
    """
    deduped_df = dedup_lines(_to_documents(docs))
    return _to_documents(
        deduped_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(_to_documents(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights, preserving the total word count.

    A document yields one row per epoch that samples it, truncated to the sampled words; one with no words is dropped.
    Null is treated as its own source, and duplicate rows count as separate documents.
    """
    sized_df = _to_documents(docs).withColumn("size", word_count("text"))
    return _to_documents(extract_mixed_texts(mix_sources(sized_df, rotating_weights)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. Duplicate rows are packed separately.

    A null or empty text yields a chunk containing only the end-of-document token.
    """
    return pack(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each stage's output is written to a new Parquet table at ``<output_dir>/<stage>`` (in the shared directory by
    default) and read back as the next stage's input.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, data_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _to_documents(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.char_length("text").cast("bigint").alias("n_chars"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    run(SparkSession.builder.getOrCreate(), **vars(parser.parse_args()))
