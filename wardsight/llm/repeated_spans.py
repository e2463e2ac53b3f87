"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A corpus-wide suffix sort does not fit on one machine. Instead, texts are split into segments such that any two
occurrences of a string fall in segments with the same anchor. Segments are deduplicated, with a copy count, and
partitioned by anchor. Each task finds repeated bytes by running the Burrows-Wheeler transform on batches of a few
hundred kilobytes. A skewed anchor with too many distinct segments, e.g. at the boundary of a very common passage, is
subdivided using longer anchors. An anchor whose segments are all identical needs no comparison, so its bytes are
neither fetched nor sorted.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardsight.llm.anchors import AnchorScheme
from wardsight.llm.batches import (
    Columns,
    sizes_to_offsets,
    flatten_bytes,
    map_batches,
    run_start_mask,
    iter_slices,
    to_binary_array,
)
from wardsight.llm.burrows_wheeler import find_repeats
from wardsight.llm.staging import StageStore, join_stored_columns, staging
from wardsight.llm.words import hash_words
from wardsight.sources.workspace import materialize

MIN_LENGTH = 400
LONGEST_MIN_LENGTH = 100_000

# A run of more than 50 words counts as a passage, even if it is below the minimum length in bytes.
PASSAGE_WORDS = 51

# Target batch size per transform (anchor groups stay intact), and the size above which an anchor group is subdivided.
TRANSFORM_BYTES = 150_000
MAX_ANCHOR_BYTES = 500_000

# Each refinement divides the number of candidate anchor positions by this factor.
_REFINEMENT = 16

# Inclusive range of UTF-8 continuation bytes.
_CONTINUATION_BYTES = (b"\x80", b"\xbf")

# For word-level matching, each word is encoded as one symbol: four ASCII bytes of its hash.
_WORD = re.compile(rb"\S+")
_CODE_BYTES, _CODE_MASK = 4, 0x7F7F7F7F

# Hash words in chunks small enough for their arrays to fit in the CPU cache.
_HASHING_BYTES = 2**18

# Deduplication key: segments are treated as identical if both of these 64-bit hashes match.
_SEGMENT = ["anchor", "digest"]


def _flatten_symbols(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated strings as ``width``-byte symbols, and the string offsets in symbols."""
    data, offsets = flatten_bytes(strings)
    return data.view(f"u{width}"), offsets // width


def _split_into_segments(
    strings: DataFrame, anchor_scheme: AnchorScheme, width: int
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["bytes"])
        ):
            symbols, offsets = _flatten_symbols(chunk["bytes"], width)
            row_indices, starts, ends, anchors = anchor_scheme.segments(
                symbols, offsets
            )
            content, byte_ranges = symbols.tobytes(), zip(
                (starts * width).tolist(), (ends * width).tolist()
            )
            digests = np.array(
                [xxh3_64_intdigest(content[start:end]) for start, end in byte_ranges],
                np.uint64,
            )
            yield {
                "key": chunk["key"].take(row_indices),
                "copies": chunk["copies"].take(row_indices),
                "offset": starts - offsets[row_indices],
                "length": ends - starts,
                "anchor": anchors,
                "digest": digests.view(np.int64),
            }

    key_type = strings.schema["key"].dataType.simpleString()
    return map_batches(
        strings,
        segment_batches,
        f"key {key_type}, copies long, offset int, length int, anchor long, digest long",
    )


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into batches of about ``size`` bytes, keeping each anchor in one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))
        batch_starts = anchor_starts[
            run_start_mask(
                sizes_to_offsets(pc.binary_length(rows["bytes"]).to_numpy())[
                    anchor_starts
                ]
                // size
            )
        ]
        yield from (
            rows[start:end] for start, end in zip(batch_starts, batch_starts[1:])
        )
        pending = [rows[batch_starts[-1] :]]
    yield from pending


def _filter_candidate_segments(
    batches: Iterator[pa.RecordBatch], finer: AnchorScheme, width: int
) -> Iterator[pa.RecordBatch]:
    """Keep segments with a longer anchor that recurs within their batch. Only these can contain a repeat."""
    for batch in batches:
        row_indices, _, _, anchors = finer.segments(
            *_flatten_symbols(batch["bytes"], width)
        )
        is_candidate = batch["copies"].to_numpy() > 1
        is_candidate[row_indices[pd.Index(anchors).duplicated(keep=False)]] = True
        if is_candidate.any():
            yield batch.filter(is_candidate)


def _transformed(segments: DataFrame, finer: AnchorScheme, width: int) -> DataFrame:
    """Return the ``anchor``, ``digest``, ``start`` and ``end`` of the repeated spans in each segment."""
    batch_bytes = TRANSFORM_BYTES

    def find_batch_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _batch_by_anchor(
            _filter_candidate_segments(
                _batch_by_anchor(batches, batch_bytes), finer, width
            ),
            batch_bytes,
        ):
            symbols, offsets = _flatten_symbols(batch["bytes"], width)
            row_indices, starts, ends = find_repeats(
                symbols, offsets, finer.window, batch["copies"].to_numpy()
            )
            yield {name: batch[name].take(row_indices) for name in _SEGMENT} | {
                "start": starts,
                "end": ends,
            }

    partitioned_df = (
        segments.repartition("anchor")
        .dropDuplicates(_SEGMENT)
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        partitioned_df,
        find_batch_repeats,
        "anchor long, digest long, start int, end int",
    )


def _filter_shared_anchors(stages: StageStore, segments: DataFrame) -> DataFrame:
    """Stage the segments whose anchor recurs, with its ``has_variants`` flag. Only these can contain a repeat."""
    with staging(segments.sparkSession) as temp_stages:
        segments = temp_stages.store(segments)
        has_variants = (F.min("digest") < F.max("digest")).alias("has_variants")
        anchor_counts_df = segments.groupBy("anchor").agg(
            F.sum("copies").alias("segments"), has_variants
        )
        shared_anchors_df = temp_stages.store(
            anchor_counts_df.where(F.col("segments") > 1).drop("segments")
        )
        return stages.store(segments.join(shared_anchors_df, "anchor"))


def _find_repeated_spans(
    stages: StageStore, strings: DataFrame, anchor_scheme: AnchorScheme, width: int = 1
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of possibly overlapping spans that cover all repeated windows.

    Window sizes and offsets are measured in symbols of ``width`` bytes.
    """
    segments = _filter_shared_anchors(
        stages, _split_into_segments(strings, anchor_scheme, width)
    )
    variants_df = segments.where("has_variants")
    identical_df = segments.where(~F.col("has_variants"))
    distinct_df = stages.store(
        variants_df.groupBy(*_SEGMENT, "length").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "offset")).alias("source"),
        )
    )
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        (F.sum("length") * width).alias("load")
    )
    # With only one candidate position, the anchor spans the whole window and can't be refined further.
    is_skewed = (F.col("load") > MAX_ANCHOR_BYTES) & F.lit(anchor_scheme.choices > 1)
    candidates_df, n_skewed = stages.measure(
        distinct_df.join(stages.store(anchor_sizes_df), "anchor")
        .join(strings.drop("copies"), F.col("source.key") == F.col("key"))
        .withColumn(
            "bytes",
            F.substring(
                "bytes", F.col("source.offset") * width + 1, F.col("length") * width
            ),
        )
        .select("anchor", "digest", "copies", "bytes", is_skewed.alias("is_crowded")),
        F.col("is_crowded"),
    )
    finer = AnchorScheme(
        anchor_scheme.window, max(anchor_scheme.choices // _REFINEMENT, 1)
    )
    repeats_df = _transformed(candidates_df.where(~F.col("is_crowded")), finer, width)
    if n_skewed:
        skewed_df = candidates_df.where("is_crowded").select(
            F.struct(*_SEGMENT).alias("key"), "bytes", "copies"
        )
        refined_df = _find_repeated_spans(
            stages, stages.store(skewed_df.distinct()), finer, width
        )
        repeats_df = repeats_df.union(refined_df.select("key.*", "start", "end"))

    start, end = (F.col("offset") + F.col(name) for name in ("start", "end"))
    variant_spans_df = variants_df.join(stages.store(repeats_df), _SEGMENT).select(
        "key", start.alias("start"), end.alias("end")
    )
    return variant_spans_df.union(
        identical_df.select("key", "offset", F.col("offset") + F.col("length"))
    )


def _merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into a sorted array column called ``name``."""
    key_window = Window.partitionBy("key").orderBy("start", "end")
    is_run_start = F.col("start") > F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(key_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("span")).alias(name))
    )


def _default_anchor_scheme(window: int) -> AnchorScheme:
    return AnchorScheme(window, window - window // 4)


def _find_repeated_word_spans(strings: DataFrame, min_words: int) -> DataFrame:
    """Return ``repeated_words`` for each key: the word spans covered by repeated runs of ``min_words`` words."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["bytes"], _HASHING_BYTES)
        ):
            hashes, offsets = hash_words(chunk["bytes"])
            codes = to_binary_array(hashes & _CODE_MASK, offsets)
            yield {
                "key": chunk["key"],
                "bytes": codes.cast(pa.binary()),
                "copies": chunk["copies"].cast(pa.int64()),
            }

    with staging(strings.sparkSession) as stages:
        encoded_df = stages.store(
            map_batches(strings, encode_words, "key binary, bytes binary, copies long")
        )
        return materialize(
            _merge_spans(
                _find_repeated_spans(
                    stages, encoded_df, _default_anchor_scheme(min_words), _CODE_BYTES
                ),
                "repeated_words",
            )
        )


def _find_repeated_word_byte_spans(strings: DataFrame, min_words: int) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of the byte spans covered by repeated runs of ``min_words`` words."""

    def to_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            byte_spans = {"key": [], "start": [], "end": []}
            for row in batch.to_pylist():
                words = list(_WORD.finditer(row["bytes"]))
                for span in row["repeated_words"]:
                    span_words = words[span["start"] : span["end"]]
                    for name, value in zip(
                        byte_spans,
                        (row["key"], span_words[0].start(), span_words[-1].end()),
                    ):
                        byte_spans[name].append(value)
            yield byte_spans

    word_spans_df = _find_repeated_word_spans(strings, min_words)
    with staging(strings.sparkSession) as stages:
        byte_spans_df = map_batches(
            strings.join(word_spans_df, "key"),
            to_byte_spans,
            "key binary, start int, end int",
        )
        return materialize(stages.store(byte_spans_df))


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given direction."""
    candidates = [offset + direction * distance for distance in range(4)]
    boundaries = (
        F.when(
            ~F.substring(data, candidate + 1, 1).between(*_CONTINUATION_BYTES),
            candidate,
        )
        for candidate in candidates
    )
    return F.coalesce(*boundaries, offset)


def _remove_spans(
    content: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes outside the spans into one string, which may not be valid UTF-8."""

    def slice_outside_spans(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        if whole_characters:
            starts = F.transform(
                starts, lambda start: _snap_to_char_boundary(data, start, 1)
            )
            ends = F.transform(ends, lambda end: _snap_to_char_boundary(data, end, -1))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the content to a lambda argument so it is converted once rather than once per span.
    return F.array_join(
        F.flatten(F.transform(F.array(content), slice_outside_spans)), ""
    )


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int = 0,
    mark_words: int = 0,
) -> DataFrame:
    """Find and remove all bytes covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences count, including overlapping ones and those within a single text; matches never cross text
    boundaries. With ``min_words``, repeated runs of that many words also count, regardless of their byte length or the
    ASCII whitespace between the words. Words are compared by 28-bit hashes. Both kinds of match are computed on the
    original input. Adds these columns:

    - ``repeated_spans``: the maximal repeated byte spans, as ``start`` and exclusive ``end`` offsets in the UTF-8 text.
    - ``kept_bytes``: exactly the bytes outside those spans.
    - ``kept_text``: ``kept_bytes`` as valid text, without the partial characters left at span boundaries.
    - ``repeated_words``, only with ``mark_words``: the maximal spans covered by repeated runs of that many words, as
      ``start`` and exclusive ``end`` word indices. Marking these spans does not remove them.

    A null text is treated as empty, but its ``kept_text`` stays null. Every row is returned. Duplicate rows count as
    repeats of each other, and ids may be null or non-unique. Existing columns with the output names are overwritten;
    other columns are preserved.
    """
    if not 1 <= min_length <= LONGEST_MIN_LENGTH:
        raise ValueError(f"min_length must be between 1 and {LONGEST_MIN_LENGTH}.")
    for name, n_words in (("min_words", min_words), ("mark_words", mark_words)):
        if not 0 <= n_words <= LONGEST_MIN_LENGTH // _CODE_BYTES:
            raise ValueError(
                f"{name} must be between 0 and {LONGEST_MIN_LENGTH // _CODE_BYTES}."
            )
    content = F.coalesce("text", F.lit("")).cast("binary")
    # Include the id in the join key to spread duplicate texts across partitions.
    join_key = F.unhex(
        F.md5(
            F.concat(
                F.xxhash64("doc_id").cast("string").cast("binary"), F.lit(b" "), content
            )
        )
    )

    def select_strings(min_bytes: int) -> DataFrame:
        eligible_df = documents.where(F.octet_length("text") >= min_bytes)
        return eligible_df.select(
            join_key.alias("key"), content.alias("bytes"), F.lit(1).alias("copies")
        )

    word_spans_df = (
        _find_repeated_word_spans(select_strings(2 * mark_words - 1), mark_words)
        if mark_words
        else None
    )
    word_matches_df = (
        _find_repeated_word_byte_spans(select_strings(2 * min_words - 1), min_words)
        if min_words
        else None
    )
    with staging(documents.sparkSession) as stages:
        byte_matches_df = _find_repeated_spans(
            stages, select_strings(min_length), _default_anchor_scheme(min_length)
        )
        spans_df = materialize(
            _merge_spans(
                (
                    byte_matches_df.union(word_matches_df)
                    if min_words
                    else byte_matches_df
                ),
                "repeated_spans",
            )
        )

    annotated_df = join_stored_columns(documents, join_key, spans_df).withColumn(
        "repeated_spans", F.coalesce("repeated_spans", F.array())
    )
    if mark_words:
        annotated_df = join_stored_columns(
            annotated_df, join_key, word_spans_df
        ).withColumn("repeated_words", F.coalesce("repeated_words", F.array()))
    kept_bytes = _remove_spans(content, F.col("repeated_spans")).cast("binary")
    deduplicated_text = F.make_valid_utf8(
        _remove_spans(content, F.col("repeated_spans"), whole_characters=True)
    )
    kept_text = F.when(F.size("repeated_spans") > 0, deduplicated_text).otherwise(
        F.col("text")
    )
    return annotated_df.withColumns({"kept_bytes": kept_bytes, "kept_text": kept_text})
