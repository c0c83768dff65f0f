"""Near-duplicate line removal by edit distance, using a deletion-neighbourhood join without UDFs.

Two lines are within k edits if and only if deleting at most one character from each, at each of k shared positions,
yields the same variant (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). The join key
hashes a variant with its positions, so all lines sharing a key are near-duplicates. Each is joined only to the earliest
one, which avoids an all-pairs join.

Generating every variant would produce two keys per character of the corpus, nearly all of them unique. Two filters
prune variants that cannot match: one drops lines that share no segment with another line, and the other drops chunks
whose surrounding context occurs in no other line. Neither filter introduces false negatives.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import (
    wrap_row,
    digest,
    document_key,
    unwrap_row,
    stored,
    working_space,
)
from milepost.sources.workspace import ScratchSpace

MAX_EDITS = 1
MIN_CHARS = 16


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line, and add ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n`` and ordered by id (nulls last), then by line number. An edit inserts, deletes or replaces
    one character. An earlier line counts as a match even if it is itself removed. Lines shorter than ``min_chars``
    match only exact duplicates, since a single edit can change their meaning. Blank lines are always kept.

    Every row is returned, with empty text if all its lines were removed. Null text stays null and has zero lines. Rows
    with the same id and text are treated as one document and get the same result; different texts with the same id are
    ordered by hash. With one edit, lines may be of any length. Each additional edit multiplies a candidate line's
    variant count by roughly its length.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    rows = wrap_row(docs, document=document_key(id_column, text_column))
    text = F.col("row")[text_column]
    texts = rows.select("document", text.alias("text"))
    with working_space(docs.sparkSession) as scratch:
        first_occurrences = scratch.table(
            _find_first_occurrences(texts, max_edits, min_chars)
        )
        candidates = scratch.table(
            _find_candidate_lines(texts, first_occurrences, scratch)
        )
        if max_edits == 1:
            candidates = _find_candidate_chunks(candidates, scratch)
        retained_lines = first_occurrences.join(
            _find_near_duplicate_lines(candidates, max_edits), "place", "anti"
        )
        retained_by_doc = stored(_collect_line_numbers(retained_lines), "kept-lines")

    with_lines = rows.join(
        retained_by_doc.hint("shuffle_hash"), "document", "left"
    ).withColumn("lines", F.split(text, "\n"))
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_is_blank(line), index))
    )
    with_indices = with_lines.withColumn(
        "numbers",
        F.sort_array(F.concat(F.coalesce("numbers", F.array()), blank_indices)),
    )
    output_columns = {
        text_column: F.array_join(
            F.transform("numbers", lambda index: F.col("lines")[index]), "\n"
        ),
        "n_lines": F.expr("coalesce(array_size(lines), 0)"),
        "n_removed": F.expr("coalesce(array_size(lines) - array_size(numbers), 0)"),
    }
    return unwrap_row(with_indices, output_columns)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\v\f\r")) == ""


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return (
        lines.select("place.*")
        .groupBy("document")
        .agg(F.collect_set("number").alias("numbers"))
    )


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the first position (``place``) and the ``segments`` of each distinct line, without shuffling text."""
    lines = texts.select(
        "document", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    )
    hashed = (
        lines.filter(~_is_blank(F.col("line")))
        .withColumn("chars", F.char_length("line"))
        .select(
            digest("line").alias("digest"),
            F.struct("document", "number").alias("place"),
            F.when(F.col("chars") >= min_chars, _hash_segments(max_edits)).alias(
                "segments"
            ),
        )
    )
    first_occurrences = hashed.groupBy("digest").agg(
        F.min("place").alias("place"), F.first("segments").alias("segments")
    )
    return first_occurrences.drop("digest")


def _hash_segments(max_edits: int) -> Column:
    """Hash a line's segments so that any two lines within ``max_edits`` share at least one hash.

    When their common variant is split into k + 1 segments, at least one is unaffected by the k edits. The number of
    deleted characters is unknown, as is how many of them precede a middle segment, so every combination is hashed.
    """
    hashes = []
    for num_deleted, segment in product(range(max_edits + 1), repeat=2):
        length = f"(chars - {num_deleted})"
        start, end = (
            f"int({boundary}L * {length} div {max_edits + 1})"
            for boundary in (segment, segment + 1)
        )
        shifts = {0: [0], max_edits: [num_deleted]}.get(segment, range(num_deleted + 1))
        for shift in shifts:
            hashes.append(
                f"xxhash64({length}, {segment}, substring(line, {start} + {shift + 1}, {end} - {start}))"
            )
    return F.array_distinct(F.array(*map(F.expr, hashes)))


def _filter_shared_keys(
    df: DataFrame, key_column: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows whose key occurs more than once.

    The shared keys are materialised because adaptive query execution only splits a skewed key when the join has no
    aggregate directly below it.
    """
    shared_keys = scratch.table(
        df.groupBy(key_column).count().filter("count > 1").select(key_column)
    )
    return df.join(shared_keys.hint("shuffle_hash"), key_column, "semi")


def _find_candidate_lines(
    texts: DataFrame, first_occurrences: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return distinct lines that share a segment with another line, each as a single ``part`` with no ``context``.

    Lines from duplicate rows are deduplicated; otherwise they would match themselves on every chunk and variant.
    """
    segments = first_occurrences.select("place", F.explode("segments").alias("segment"))
    line_numbers = scratch.table(
        _collect_line_numbers(_filter_shared_keys(segments, "segment", scratch))
    )
    with_lines = texts.join(line_numbers.hint("shuffle_hash"), "document").withColumn(
        "lines", F.split("text", "\n")
    )
    candidates = with_lines.selectExpr(
        "document",
        "inline_outer(transform(numbers, n -> (n, lines[n]))) AS (number, part)",
    )
    return candidates.selectExpr(
        "struct(document, number) AS place", "0L AS context", "part"
    ).distinct()


def _find_candidate_chunks(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the chunks that could contain a single edit, each as a ``part`` with a hash of the rest of its line.

    The chunk width is the square root of the variant's length, which balances hashing the context once per chunk
    against generating the variants within a chunk. In the original line, the chunk may be one character longer.
    """
    chunk_offsets = (
        lines.selectExpr(
            "*", "char_length(part) AS chars", "explode(array(0, 1)) AS deleted"
        )
        .selectExpr(
            "*", "chars - deleted AS length", "int(sqrt(chars - deleted)) + 1 AS width"
        )
        .selectExpr("*", "explode(sequence(0, length, width)) AS start")
    )
    chunks = scratch.table(
        chunk_offsets.selectExpr(
            "place",
            "xxhash64(length, left(part, start), substring(part, start + width + deleted + 1)) AS context",
            "substring(part, start + 1, width + deleted) AS part",
        )
    )
    return scratch.table(_filter_shared_keys(chunks, "context", scratch))


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate a join ``key`` for each way to pick ``max_edits`` positions and delete at most one character at each."""
    variants = candidates.selectExpr(
        "place", "part", "context AS key", "part AS variant", "0 AS site"
    )
    for _ in range(max_edits):
        variants = (
            variants.withColumn(
                "site", F.expr("explode(sequence(site, char_length(variant)))")
            )
            .withColumn("key", F.xxhash64("key", "site"))
            .withColumn(
                "variant",
                F.expr("explode(array(variant, overlay(variant, '', site + 1, 1)))"),
            )
        )
    return variants.select(F.xxhash64("key", "variant").alias("key"), "place", "part")


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of every line within ``max_edits`` of an earlier line.

    Comparing the ``part`` values is sufficient because the rest of the two lines is identical.
    """
    variants = _generate_deletion_variants(candidates, max_edits)
    earliest = variants.groupBy("key").agg(
        F.min(F.struct("place", "part")).alias("earliest"), F.count("*").alias("n")
    )
    candidate_pairs = variants.join(earliest.filter("n > 1"), "key").filter(
        "earliest.place < place"
    )
    return candidate_pairs.filter(
        F.levenshtein("part", "earliest.part", max_edits) >= 0
    ).select("place")
