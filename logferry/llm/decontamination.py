"""Detect documents that contain benchmark test items, even if fragmented and reordered.

A *seed* is an n-gram of `min_match` tokens. Documents are joined to items on shared seeds, which
give an upper bound on how much of an item a document can cover. Candidate pairs that can reach the
threshold go through greedy string tiling, longest match first, and are scored by the fraction of
the item's tokens that the tiles cover.

The full corpus is never shuffled by seed: a fixed-size bitmap prefilters it to the seeds that may
occur in the benchmark. The benchmark itself can be of any size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.corpus import (
    KEY_SCHEMA,
    doc_key,
    join_decisions,
    select_keyed_texts,
    text,
    exclude_documents,
)
from logferry.llm.tiling import HashedTokens, greedy_tiles
from logferry.llm.words import (
    to_hash_list_array,
    tokenize_alphanumeric,
    hash_ngrams,
    split_batches_by_bytes,
)
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize

_BITS_PER_SEED = 4096
_MAX_BITMAP_WORDS = (
    2**22
)  # 32 MiB. A fuller bitmap adds false positives, never false negatives.
_TEMPLATE_ITEM_THRESHOLD = (
    8  # A seed shared by more items than this is treated as template text.
)
_ITEMS_PER_ROW = (
    1000  # Approximate limit on the items tiled against a document at a time.
)

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_LEAK_SCHEMA = (
    f"{KEY_SCHEMA}, item_id bigint, coverage double,"
    " tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Find document-item pairs where tiles of `min_match`+ tokens cover `min_coverage` of the item.

    `benchmark` has an `item_id` and a `text`. Tokens are case-insensitive runs of letters and
    digits. Returns `doc_id`, `item_id`, `coverage`, the `tiles` in token positions, and the `key`.

    Null and empty texts, and those shorter than `min_match`, match nothing on either side. Null ids
    are preserved, and duplicate rows count once. Other columns are ignored. If either table is
    empty, the result is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("A match needs a token, and the coverage must be in (0, 1]")
    distinct_items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), text()
    ).distinct()
    schema = "item_id bigint, tokens array<bigint>, seeds array<bigint>"
    hashed = distinct_items.mapInArrow(partial(_hash_items, min_match), schema)
    items = materialize(
        hashed.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    item_seeds = materialize(_build_seed_index(items, min_match, min_coverage), "seeds")

    bitmap = docs.sparkSession.sparkContext.broadcast(_build_seed_bitmap(item_seeds))
    find_seeds = partial(_find_candidate_seeds, bitmap, min_match)
    doc_seeds = materialize(
        select_keyed_texts(docs).mapInArrow(find_seeds, f"{KEY_SCHEMA}, seed bigint"),
        "hits",
    )
    shared_seeds = join_lookup(doc_seeds, item_seeds, "seed").groupBy(
        "key", "item", "n_needed"
    )
    pairs = (
        shared_seeds.agg(F.sum("n_covered").alias("n"))
        .filter("n >= n_needed")
        .select("key", "item")
    )

    item_tokens = items.select("item", F.struct("item_id", "tokens").alias("content"))
    bucket = F.pmod(
        F.xxhash64("item"), F.lit(items.count() // _ITEMS_PER_ROW + 1)
    ).alias("lot")
    bucketed = join_lookup(materialize(pairs, "pairs"), item_tokens, "item").groupBy(
        "key", bucket
    )
    candidates = materialize(
        bucketed.agg(F.collect_list("content").alias("items")), "suspects"
    )
    candidate_keys = materialize(candidates.select("key").distinct(), "keys")
    texts = join_decisions(select_keyed_texts(docs), candidate_keys)
    tile_pairs = partial(_tile_pairs, min_match, min_coverage)
    leaks = join_lookup(materialize(texts, "texts"), candidates, "key").mapInArrow(
        tile_pairs, _LEAK_SCHEMA
    )
    return leaks.distinct().select("key.doc_id", "item_id", "coverage", "tiles", "key")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report whether each row of `docs` is `contaminated`, by how many items, and its worst leak.

    The worst leak has the highest `coverage`, with ties broken by lowest `item_id`. A clean
    document has coverage 0, and null for the item and its tiles.
    """
    worst_leak = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("worst")
    leak_stats = materialize(
        leaks.groupBy("key").agg(F.count("*").alias("n_items"), worst_leak), "leaks"
    )
    return join_lookup(docs.select(doc_key()), leak_stats, "key", "left").select(
        "key.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("worst.coverage").alias("coverage"),
        "worst.item_id",
        "worst.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return the rows of `docs`, unmodified, in which `find_leaks` finds no leaks."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **settings))


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Index each `item` by `seed`, with the most tokens the seed can cover and the number a leak needs.

    A template seed would cause a many-to-many join between all documents and items that contain it.
    If an item's template text is too short to be a leak by itself, it is assumed to be covered and
    is excluded from the join.
    """
    n_needed = F.ceil(F.size("tokens") * min_coverage - 1e-9).alias("n_needed")
    seeds = items.select("item", n_needed, F.posexplode("seeds").alias("start", "seed"))
    seed_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    template_seeds = seed_counts.filter(F.col("n_items") > _TEMPLATE_ITEM_THRESHOLD)
    flagged_seeds = join_lookup(seeds, template_seeds, "seed", "left", salt_by="item")

    in_template = F.isnotnull("n_items")
    template_span = F.when(
        in_template, F.sequence("start", F.col("start") + min_match - 1)
    )
    by_item = flagged_seeds.groupBy("item", "n_needed").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(template_span)))).alias(
            "n_template"
        ),
        F.collect_list("seed").alias("all"),
        F.collect_list(F.when(~in_template, F.col("seed"))).alias("own"),
    )
    n_remaining = F.col("n_needed") - F.col("n_template")
    join_seeds = by_item.select(
        "item",
        F.when(n_remaining > 0, n_remaining)
        .otherwise(F.col("n_needed"))
        .alias("n_needed"),
        F.explode(F.when(n_remaining > 0, F.col("own")).otherwise(F.col("all"))).alias(
            "seed"
        ),
    )
    n_covered = (F.count("*") * min_match).alias("n_covered")
    return join_seeds.groupBy("item", "n_needed", "seed").agg(n_covered)


def _build_seed_bitmap(item_seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each seed's low bits."""
    n_words = min(
        2 ** (item_seeds.count() * _BITS_PER_SEED // 64).bit_length(), _MAX_BITMAP_WORDS
    )
    word_index = F.shiftrightunsigned("seed", 6).bitwiseAND(n_words - 1).alias("word")
    bits = F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits")
    nonzero_words = item_seeds.groupBy(word_index).agg(bits).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _hash_tokens(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_alphanumeric(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _hash_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        tokens = _hash_tokens(batch["text"])
        seeds = [hash_ngrams(item, min_match) for item in tokens]
        columns = [
            batch["item_id"],
            to_hash_list_array(tokens),
            to_hash_list_array(seeds),
        ]
        yield pa.record_batch(columns, names=["item_id", "tokens", "seeds"])


def _find_candidate_seeds(
    bitmap: Broadcast, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds that pass the bitmap filter."""
    for batch in split_batches_by_bytes(batches):
        words = tokenize_alphanumeric(batch["text"])
        seeds = hash_ngrams(words.hashes(), min_match)
        bitmap_words = bitmap.value[(seeds >> 6) & (len(bitmap.value) - 1)]
        starts = np.flatnonzero((bitmap_words >> (seeds & 63)) & 1)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        is_within_doc = starts + min_match <= words.bounds[rows + 1]
        hits = np.unique(
            np.stack([rows, seeds[starts].view(np.int64)])[:, is_within_doc], axis=1
        )
        yield pa.record_batch({"key": batch["key"].take(hits[0]), "seed": hits[1]})


def _tile_pairs(
    min_match: int, min_coverage: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        items = batch["items"].values
        offsets = batch["items"].offsets.to_numpy()
        leaks = []
        for row, (tokens, item_range) in enumerate(
            zip(_hash_tokens(batch["text"]), pairwise(offsets))
        ):
            doc = HashedTokens(tokens)
            for item_index in range(*item_range):
                item = (
                    items.field("tokens")[item_index].values.to_numpy().view(np.uint64)
                )
                tiles = greedy_tiles(HashedTokens(item), doc, min_match)
                coverage = sum(length for _, _, length in tiles) / len(item)
                if coverage >= min_coverage:
                    leaks.append((row, item_index, coverage, sorted(tiles)))
        if leaks:
            rows, item_indices, coverages, tilings = map(list, zip(*leaks))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "item_id": items.field("item_id").take(item_indices),
                    "coverage": coverages,
                    "tiles": pa.array(tilings, pa.list_(_TILE_TYPE)),
                }
            )
