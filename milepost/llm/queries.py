"""Queries that apply the corpus operators to the tables in a data directory, as functions of ``(spark, data_dir)``.

Where DuckDB can reproduce a result exactly, the reference SQL is defined next to the query and tests compare the two.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.embedding_dedup import find_embedding_duplicates
from milepost.llm.frames import stored
from milepost.llm.jaccard_join import find_jaccard_components
from milepost.llm.language import detect_language, learn_profiles
from milepost.llm.line_dedup import dedup_lines
from milepost.llm.mixing import Weights, mix_sources
from milepost.llm.packing import pack
from milepost.llm.quality import fit_quality, score_quality
from milepost.llm.tokenization import tokenize_into_chunks
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from milepost.llm.words import word_count

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, WELL_FORMED_BUT_TOXIC, CLEAN = range(3)

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1_024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93 and keep the first in each connected component."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), label_column="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier chain over two labelled categories: spam (low quality), then toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels, ["spam", "toxic"]))
    return scored.select(
        "doc_id", "is_toxic", "toxic_probability", "is_spam", "spam_probability"
    )


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents with a model fitted on their labels, setting ``keep`` for those likely to rank above junk."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, WELL_FORMED_BUT_TOXIC)
        .otherwise(CLEAN)
    )
    ratings = labels.filter("quality IS NOT NULL").select(
        "doc_id", grade.alias("grade")
    )
    return score_quality(
        docs, fit_quality(docs, ratings), min_grade=WELL_FORMED_BUT_TOXIC
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag, expected grade from 0 (junk) to 2 (clean), and non-junk probability."""
    graded = grade_documents(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return graded.select("doc_id", "keep", "expected_grade", "tail_probability")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 1 of an earlier line."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks no longer than one sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_chunks(docs, path, EOS_TOKEN_ID, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 1,024-token sequences, with a checksum in place of its token ids."""
    chunks = build_training_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def rotating_weights(sources: Sequence[str | None]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with upsampling capped at 3x."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = stored(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    return mix_sources(sizes, rotating_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents; the rest are held out."""
    is_holdout = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_holdout
    )
    predictions = detect_language(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= 0.8 over five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1:i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
