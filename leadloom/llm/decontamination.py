"""Detect exact and fuzzy matches of benchmark items in documents.

An item-sized window slides over each document one word at a time. Windows and items are embedded with the same random
walks, and pairs that share a sampled key become candidates; see :mod:`leadloom.llm.cgk`. Candidates are verified by
the exact edit distance between the full item and the text around the window. The item index is broadcast.

Walks rarely realign after a run of deleted or inserted words, so an item that allows k edits is also split into k + 1
segments. By the pigeonhole principle one segment stays intact, so every segment occurrence is also a candidate.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.cgk import (
    WindowHasher,
    min_substring_edit_distance,
    hasher_for_recall,
)
from leadloom.llm.columns import let, null_to_empty
from leadloom.llm.key_filter import bloom_filtered_join
from leadloom.llm.ragged import RaggedArray
from leadloom.llm.tasks import ROW_BYTES, map_values
from leadloom.llm.words import PUNCTUATION_SPLIT_TABLE, hash_words, odd_multipliers
from leadloom.operators.relational import union_all
from leadloom.workspace import materialize

# Each item is bucketed by the longest window length that fits in it. Longer items are indexed in multiple parts.
WINDOW_LENGTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 17, 20, 24, 29, 35, 42, 50, 60)
# The benchmark is indexed and broadcast in blocks of about this size.
BLOCK_BYTES = 4 * 2**20
# A phrase must occur in more than this many distinct texts to count as common, however small the corpus is.
ORDINARY_TEXTS = 100

_WINDOW_BATCH_SIZE = 512
# Longer segments are looked up by a prefix of this many words, which matches whenever the full segment does.
_SEGMENT_WORDS = 8
_PAIR_WEIGHTS = odd_multipliers(6, 2)
_MATCHES = "array<struct<item_id:long,edits:int>>"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents with a span that matches a benchmark item within ``max_edit_rate`` word edits per item word.

    Case, punctuation and whitespace are ignored, and in scripts without spaces each character is a word. All such
    matches are found; ``recall`` is the target for the random walks alone under scattered edits. Items shorter than
    ``min_words`` words require an exact match. A short item is excluded only if it is a common phrase, occurring in
    more than ``ordinary_share`` of the distinct texts and in more than ``ORDINARY_TEXTS``. The count and ids of
    excluded items are logged as a warning; a share of 1 disables exclusion. Null or wordless items match nothing.

    Null or empty texts have no matches. Each row is evaluated independently, regardless of its id or duplicates.
    Items with the same id, including null, are reported as one. Other columns in either table are ignored.
    An empty benchmark flags nothing, and an empty corpus produces an empty result.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.995
    min_words: int = 8
    block_bytes: int = BLOCK_BYTES
    ordinary_share: float = 0.01

    def __post_init__(self):
        if not (
            0 <= self.max_edit_rate <= 0.3
            and 0 < self.recall < 1
            and self.min_words > 0
        ):
            raise ValueError(
                "The edit rate must be in [0, 0.3], the recall in (0, 1), and min_words positive"
            )
        if not 0 <= self.ordinary_share <= 1:
            raise ValueError("The share that makes a phrase ordinary must be in [0, 1]")

    def find(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``matches``: the ``item_id`` and minimum ``edits`` of each matched item."""

        def keep_best_per_item(matches: Column) -> Column:
            return F.filter(
                matches,
                lambda x, i: (i == 0)
                | ~x["item_id"].eqNullSafe(F.get(matches, i - 1)["item_id"]),
            )

        results = self._search(documents, F.col("doc_id"), benchmark)
        return results.select(
            "doc_id", let(F.sort_array("matches"), keep_best_per_item).alias("matches")
        )

    def drop(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that match any benchmark item, preserving all columns."""
        results = self._search(documents, F.struct("*").alias("row"), benchmark)
        return results.where(F.size("matches") == 0).select("row.*")

    def _search(
        self, documents: DataFrame, passthrough: Column, benchmark: DataFrame
    ) -> DataFrame:
        spark, rows = documents.sparkSession, documents.select(
            passthrough, null_to_empty("text").alias("text")
        )
        items = (
            benchmark.select(F.col("item_id").cast("long"), "text")
            .where(F.col("text").isNotNull())
            .distinct()
        )
        total_bytes = (
            items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
        )
        n_blocks = math.ceil(total_bytes / self.block_bytes)

        def match_block(block: int) -> Column:
            block_items = items.where(
                F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
            ).collect()
            index = spark.sparkContext.broadcast(
                ItemIndex(self._without_ordinary_phrases(block_items, rows), self)
            )
            return map_values(
                spark, F.col("text"), lambda texts: index.value.search(texts), _MATCHES
            )

        if n_blocks == 1:
            return rows.withColumn("matches", match_block(0))
        # Search each block in a separate pass and materialize its matches, so no task holds more than one block.
        rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
        passes = [
            materialize(rows.select("digest", F.explode(match_block(i)).alias("match")))
            for i in range(n_blocks)
        ]
        matches = (
            union_all(passes)
            .groupBy("digest")
            .agg(F.collect_set("match").alias("matches"))
        )
        return bloom_filtered_join(rows, materialize(matches), "digest").withColumn(
            "matches", F.coalesce("matches", F.array())
        )

    def _without_ordinary_phrases(
        self, items: Sequence[tuple], rows: DataFrame
    ) -> Sequence[tuple]:
        """Filter out short items with a high document frequency. Scans ``rows`` once if any item is short."""
        word_counts = normalized_words([text for _, text in items]).lengths
        short_items = [
            (i, text)
            for i, (_, text) in enumerate(items)
            if 0 < word_counts[i] < self.min_words
        ]
        if not short_items:
            return items
        index = rows.sparkSession.sparkContext.broadcast(ItemIndex(short_items, self))
        matches = map_values(
            rows.sparkSession,
            F.col("text"),
            lambda texts: index.value.search(texts),
            _MATCHES,
        )
        # Also count every text under the sentinel id -1 to get the total number of distinct texts.
        occurrences = rows.select(
            F.xxhash64("text"),
            F.explode(F.array_append(matches["item_id"], -1)).alias("item"),
        )
        doc_freqs = dict(occurrences.distinct().groupBy("item").count().collect())
        max_doc_freq = max(ORDINARY_TEXTS, self.ordinary_share * doc_freqs.pop(-1, 0))
        common_indices = {i for i, count in doc_freqs.items() if count > max_doc_freq}
        if common_indices:
            ids = [items[i][0] for i in sorted(common_indices)]
            _log.warning(
                "Left out %d of %d short items as ordinary phrases: %s",
                len(ids),
                len(short_items),
                ids,
            )
        return [item for i, item in enumerate(items) if i not in common_indices]


def normalized_words(texts: Sequence[str]) -> RaggedArray:
    """Return the word hashes of each text after case folding and removing punctuation."""
    folded = pa.array([text.casefold() for text in texts], pa.large_string())
    spaced = pc.replace_substring_regex(
        folded,
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]",
        r" \1 ",
    )
    return hash_words(
        spaced.cast(pa.large_binary()).to_pylist(), PUNCTUATION_SPLIT_TABLE
    )


@dataclass(frozen=True)
class _WindowTable:
    """Inverted index from hash keys to item parts, for one window length."""

    hasher: WindowHasher
    edits: int
    keys: np.ndarray
    parts: RaggedArray
    """Posting list for each of the sorted ``keys``: part start offsets into the concatenated item words."""

    @classmethod
    def build(
        cls, hasher: WindowHasher, edits: int, words: np.ndarray, starts: np.ndarray
    ) -> _WindowTable:
        keys = np.concatenate(
            [
                hasher.keys(words, batch, batch + hasher.length)
                for batch in _iter_window_batches(starts)
            ]
        )
        order = np.argsort(keys, axis=None)
        unique_keys, counts = np.unique(keys, return_counts=True)
        postings = RaggedArray.from_lengths(
            starts[order // keys.shape[1]].astype(np.int32), counts
        )
        return cls(hasher, edits, unique_keys, postings)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window start, part start) pairs that share a key, as parallel arrays."""
        keys = self.hasher.keys(words, starts, ends)
        slots = np.searchsorted(self.keys, keys)
        windows, tables = np.nonzero(self.keys.take(slots, mode="clip") == keys)
        postings = self.parts.take(slots[windows, tables])
        pairs = np.unique(
            np.repeat(starts[windows], postings.lengths) << 32 | postings.values
        )
        return pairs >> 32, pairs & (2**32 - 1)


@dataclass(frozen=True)
class _SegmentTable:
    """Inverted index from hash keys to item segments, for one segment length."""

    length: int
    keys: np.ndarray
    parts: RaggedArray
    """Posting list for each of the sorted ``keys``: segment start offsets into the concatenated item words."""
    is_taken: np.ndarray
    """Bitmap prefilter on the low bits of the keys, which lets most windows skip the binary search."""

    @classmethod
    def build(cls, length: int, words: np.ndarray, starts: np.ndarray) -> _SegmentTable:
        keys = _ngram_hashes(words, length)[starts]
        unique_keys, counts = np.unique(keys, return_counts=True)
        bitmap = np.zeros(2 ** (64 * len(unique_keys)).bit_length(), bool)
        bitmap[unique_keys & (len(bitmap) - 1)] = True
        return cls(
            length,
            unique_keys,
            RaggedArray.from_lengths(starts[np.argsort(keys)].astype(np.int32), counts),
            bitmap,
        )

    def occurrences(
        self, words: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of exact segment matches as parallel arrays of window starts and segment starts."""
        keys = _ngram_hashes(words.values, self.length)
        starts = np.flatnonzero(self.is_taken.take(keys & (len(self.is_taken) - 1)))
        starts = starts[
            self.keys.take(np.searchsorted(self.keys, keys[starts]), mode="clip")
            == keys[starts]
        ]
        ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        for batch in _iter_window_batches(starts[starts + self.length <= ends]):
            postings = self.parts.take(np.searchsorted(self.keys, keys[batch]))
            yield np.repeat(batch, postings.lengths), postings.values


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    keys = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset, weight in enumerate(odd_multipliers(7, length)):
        keys += words[offset : offset + len(keys)] * weight
    return keys.view(np.int64)


def _iter_window_batches(starts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        starts[i : i + _WINDOW_BATCH_SIZE]
        for i in range(0, len(starts), _WINDOW_BATCH_SIZE)
    )


class ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], settings: Decontaminator
    ):
        self._ids = [item_id for item_id, _ in items]
        self._words = normalized_words([text for _, text in items])
        self._allowed = np.floor(
            self._words.lengths * settings.max_edit_rate + 1e-9
        ).astype(int)
        self._allowed[self._words.lengths < settings.min_words] = 0

        # Pigeonhole principle: at least one of an item's n parts contains at most 1/n of its edits.
        starts = defaultdict(list)
        edits = defaultdict(int)
        for start, size, max_edits in zip(
            self._words.offsets, self._words.lengths.tolist(), self._allowed.tolist()
        ):
            if size >= settings.min_words:
                n_parts = math.ceil(size / WINDOW_LENGTHS[-1])
                length = max(
                    length for length in WINDOW_LENGTHS if length <= size // n_parts
                )
                starts[length] += [
                    start + part * (size // n_parts) for part in range(n_parts)
                ]
                edits[length] = max(edits[length], max_edits // n_parts)

        self._tables = []
        self._pair_bits = max(16, (32 * len(self._words.values)).bit_length())
        self._tables_with_pair = np.zeros(2**self._pair_bits, np.uint32)
        slots = self._pair_slots(self._words.values)
        for table_index, length in enumerate(sorted(starts)):
            hasher, offsets = hasher_for_recall(
                length, edits[length], settings.recall
            ), np.array(starts[length])
            self._tables.append(
                _WindowTable.build(hasher, edits[length], self._words.values, offsets)
            )
            self._tables_with_pair[slots[offsets[:, None] + np.arange(length - 1)]] |= (
                1 << table_index
            )

        segments = defaultdict(list)
        for start, size, max_edits in zip(
            self._words.offsets, self._words.lengths.tolist(), self._allowed.tolist()
        ):
            if size:
                for segment_start, segment_end in pairwise(
                    size * i // (max_edits + 1) for i in range(max_edits + 2)
                ):
                    segments[min(segment_end - segment_start, _SEGMENT_WORDS)].append(
                        start + segment_start
                    )
        self._segments = [
            _SegmentTable.build(size, self._words.values, np.array(offsets))
            for size, offsets in segments.items()
        ]

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the id and edit distance of every matching item, for each text."""
        words = normalized_words(texts)
        matches = [[] for _ in texts]
        for (text, item), starts in self._candidates(words).items():
            pattern, max_edits = self._words[item].tolist(), int(self._allowed[item])
            spans = _merge_intervals(
                sorted(starts), before=2 * max_edits, after=len(pattern) + 2 * max_edits
            )
            edits = min(
                min_substring_edit_distance(pattern, words[text][start:end].tolist())
                for start, end in spans
            )
            if edits <= max_edits:
                matches[text].append((self._ids[item], edits))
        return matches

    def _candidates(self, words: RaggedArray) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) index pair to the item's candidate start offsets in the text, from key collisions."""
        candidates = defaultdict(set)
        for window_starts, part_starts in self._collisions(words):
            texts = np.searchsorted(words.offsets, window_starts, side="right") - 1
            items = np.searchsorted(self._words.offsets, part_starts, side="right") - 1
            starts = (window_starts - words.offsets[texts]) - (
                part_starts - self._words.offsets[items]
            )
            for text, item, start in zip(
                texts.tolist(), items.tolist(), starts.tolist()
            ):
                candidates[text, item].add(start)
        return candidates

    def _collisions(
        self, words: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        table_masks = self._tables_with_pair.take(self._pair_slots(words.values))
        for table_index, table in enumerate(self._tables):
            hits = np.flatnonzero(table_masks & np.uint32(1 << table_index))
            for starts in _iter_window_batches(
                _candidate_windows(hits, words, table.hasher.length, table.edits)
            ):
                ends = words.offsets[
                    np.searchsorted(words.offsets, starts, side="right")
                ]
                yield table.collisions(words.values, starts, ends)
        for segment_table in self._segments:
            yield from segment_table.occurrences(words)

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        bigram_hashes = words[:-1] * _PAIR_WEIGHTS[0] + words[1:] * _PAIR_WEIGHTS[1]
        return (bigram_hashes >> np.uint64(64 - self._pair_bits)).view(np.int64)


def _candidate_windows(
    hits: np.ndarray, words: RaggedArray, length: int, edits: int
) -> np.ndarray:
    """Return the start offsets of windows that pass the bigram count filter, given the positions of item bigrams.

    One edit changes at most two bigrams, so a window with too few hits cannot match any item and can be skipped
    without losing recall.
    """
    min_hits = length - 1 - 2 * edits
    if min_hits <= 0:
        return np.arange(len(words.values))
    first_hits = hits[: max(len(hits) - min_hits + 1, 0)]
    last_hits = hits[min_hits - 1 :]
    fits_window = last_hits - first_hits <= length - 2
    first_hits = first_hits[fits_window]
    last_hits = last_hits[fits_window]
    text_starts = words.offsets[
        np.searchsorted(words.offsets, last_hits + 1, side="right") - 1
    ]
    starts = first_hits[:, None] - np.arange(length - min_hits)
    return np.unique(
        starts[starts >= np.maximum(last_hits + 2 - length, text_starts)[:, None]]
    )


def _merge_intervals(positions: list[int], before: int, after: int) -> list[list[int]]:
    """Build an interval around each of the sorted ``positions`` and merge those that overlap."""
    intervals = []
    for position in positions:
        start = max(position - before, 0)
        end = max(position + after, 0)
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = end
        else:
            intervals.append([start, end])
    return intervals
