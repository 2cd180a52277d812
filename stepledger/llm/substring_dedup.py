"""Corpus-wide substring deduplication using recompression symbols.

1. *Prefilter.* Each word window gets an anchor, a high-level symbol shared by identical windows. A global
   count marks windows whose anchor occurs once as unique, shuffling about one row per eight words.
2. *Verify.* The remaining windows are compared by 96-bit fingerprint, each owned by the first document with it.
3. *Remove.* Each document drops the windows that it does not own and are not unique, plus its own later repeats.

Both global steps are aggregations with map-side combine, and each key's result is joined back to only one document.
A passage found in a third of all documents therefore costs one row per task, and no join has a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepledger.llm.batches import flatten_list_array, flat_map_texts
from stepledger.llm.recompression import find_anchors
from stepledger.llm.tables import get_unique_doc_ids
from stepledger.llm.words import (
    TokenizedTexts,
    lengths_to_bounds,
    to_binary_array,
    combine_hashes,
    merge_spans,
    expand_ranges,
    hash_sequences,
)

_ADDED_COLUMNS_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same text. Windows are
    compared on the original input. Words are removed with their trailing whitespace; other characters are preserved.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (0-based, end-exclusive word offsets).

    Every row is returned. Null, empty and short texts are unchanged, and each text must fit in a single task.
    Rows that share an ID are not deduplicated against each other, so duplicate rows get the same result. A row
    with a null ID is compared only with itself. Other columns pass through unless they have an output column's name.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    alias_to_name = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    text_alias = next(
        alias for alias, name in alias_to_name.items() if name.lower() == "text"
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "*")
    rows = rows.toDF("doc_id", "text", *alias_to_name).drop(text_alias)

    # Both downstream passes read all of these columns so that Spark can reuse a single shuffle of the texts.
    annotated_df = rows.join(_find_unique_window_ranges(rows, window), "doc_id", "left")
    owned_fingerprints_df = (
        flat_map_texts(
            annotated_df,
            "fingerprint BIGINT, second INT, doc_id BIGINT",
            partial(_emit_fingerprint_rows, window),
        )
        .groupBy("fingerprint", "second")
        .agg(F.min("doc_id").alias("doc_id"))
        .transform(_collect_per_document, "fingerprint", "owned")
    )
    passthrough_schema = rows.drop("doc_id").schema
    deduped_df = flat_map_texts(
        annotated_df.join(owned_fingerprints_df, "doc_id", "left"),
        StructType([*passthrough_schema, *added_schema]),
        partial(_remove_duplicate_spans, window),
    )
    decoded_df = deduped_df.withColumn(text_alias, F.col("text").cast("string"))
    return decoded_df.select(
        *(F.col(alias).alias(name) for alias, name in alias_to_name.items()),
        *added_schema.names,
    )


def _find_unique_window_ranges(rows: DataFrame, window: int) -> DataFrame:
    """Return each document's ranges of windows whose anchor occurs only once in the corpus.

    Offsets are ambiguous when several rows share an ID, so all windows of those rows go on to verification.
    """
    schema = "anchor BIGINT, doc_id BIGINT, stretch BIGINT"
    return (
        flat_map_texts(
            rows.select("doc_id", "text"), schema, partial(_emit_anchor_rows, window)
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("stretch").alias("stretch"),
        )
        .filter("uses = 1")
        .transform(_collect_per_document, "stretch", "cleared")
        .join(get_unique_doc_ids(rows), "doc_id", "left_semi")
    )


def _collect_per_document(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Collect ``value`` into one array per document, bounded by the document's length.

    Repartitions first because map-side aggregation would not reduce the data.
    """
    repartitioned_df = (
        rows.filter(F.col("doc_id").isNotNull())
        .select("doc_id", value)
        .repartition("doc_id")
    )
    return repartitioned_df.groupBy("doc_id").agg(F.collect_list(value).alias(name))


def _emit_anchor_rows(window: int, batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts(batch["text"])
    anchor_hashes, range_starts, range_lengths = find_anchors(
        words.hashes(), np.flatnonzero(words.remaining() >= window), window
    )
    row_idx = words.text_of[range_starts]
    packed_ranges = (range_starts - words.bounds[row_idx]) * window + range_lengths - 1
    return {
        "anchor": anchor_hashes.view(np.int64),
        "doc_id": batch["doc_id"].take(row_idx),
        "stretch": packed_ranges,
    }


def _get_candidate_windows(
    window: int, words: TokenizedTexts, unique_ranges: pa.Array
) -> np.ndarray:
    """Return the start positions of the windows not covered by ``unique_ranges``."""
    packed_ranges, row_idx = flatten_list_array(unique_ranges)
    is_candidate = words.remaining() >= window
    is_candidate[
        expand_ranges(
            words.bounds[row_idx] + packed_ranges // window, packed_ranges % window + 1
        )
    ] = False
    return np.flatnonzero(is_candidate)


def _emit_fingerprint_rows(window: int, batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts(batch["text"])
    hashes = words.hashes()
    starts = _get_candidate_windows(window, words, batch["cleared"])
    return {
        "fingerprint": hash_sequences(hashes, starts, starts + window).view(np.int64),
        "second": hash_sequences(hashes, starts, starts + window, variant=1).astype(
            np.int32
        ),
        "doc_id": batch["doc_id"].take(words.text_of[starts]),
    }


def _remove_duplicate_spans(window: int, batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts(batch["text"])
    starts = _get_candidate_windows(window, words, batch["cleared"])
    row_idx = words.text_of[starts]
    keys, first_idx = np.unique(
        combine_hashes(
            hash_sequences(words.hashes(), starts, starts + window), row_idx
        ),
        return_index=True,
    )
    is_original = (
        np.isin(keys, combine_hashes(*flatten_list_array(batch["owned"])))
        | _is_null(batch["doc_id"])[row_idx[first_idx]]
    )
    duplicate_starts = np.delete(starts, first_idx[is_original])

    span_starts, span_ends = merge_spans(duplicate_starts, duplicate_starts + window)
    return dict(zip(batch.schema.names, batch.columns)) | {
        "text": _remove_word_spans(words, span_starts, span_ends).take(
            pa.array(np.arange(len(batch)), mask=_is_null(batch["text"]))
        ),
        "n_words": words.counts,
        "n_removed": words.total_per_text(span_starts, span_ends - span_starts),
        "removed_spans": words.span_lists(span_starts, span_ends),
    }


def _is_null(values: pa.Array) -> np.ndarray:
    return values.is_null().to_numpy(zero_copy_only=False)


def _remove_word_spans(
    words: TokenizedTexts, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans removed."""
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_bounds[words.text_of[span_starts] + 1])
        - words.starts[span_starts]
    )
    keep_mask = np.ones(words.text_bounds[-1], bool)
    keep_mask[words.text_bounds[:-1]] = False
    keep_mask[expand_ranges(words.starts[span_starts], byte_lengths)] = False
    output_lengths = (
        np.diff(words.text_bounds) - 1 - words.total_per_text(span_starts, byte_lengths)
    )
    return to_binary_array(
        words.data[: len(keep_mask)][keep_mask], lengths_to_bounds(output_lengths)
    )
