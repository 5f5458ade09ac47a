"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window has the same word count as the benchmark item, or covers the whole text if that is shorter.
It matches the item if it contains at least ``min_percent`` of the item's distinct shingles by
weight. Shingles are IDF-weighted, so an instruction shared by all items contributes little. An item
shorter than a shingle is treated as a single shingle and matched by exact lookup.

Windows whose SimHash fingerprint is within Hamming distance ``radius`` of an item's are verified
first, which resolves complete copies. Truncated or edited copies can fall outside the radius, so an
exact fallback search uses prefix filtering to check the remaining items.

Fingerprint lookup uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints are
split into blocks, and any two within the radius differ by at most ``radius // blocks`` bits in some
block. Items are indexed under all such variants of their blocks, so one probe per block finds every
item within the radius.

The number of windows is the corpus word count times the number of distinct item sizes. Windows with
too few benchmark shingles to match any item are pruned before fingerprinting, which does not affect
the result. Only built-in DataFrame functions are used, and only candidate texts are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from whatif.llm.corpus import (
    document_key,
    fetch_texts,
    wrap_with_key,
    read_table,
    get_shuffle_partitions,
    prefiltered_join,
    text_or_empty,
)
from whatif.operators.partitioning import lookup_join, split_by_bloom_filter
from whatif.sources.literals import literal_array
from whatif.sources.scratch import materialize

FINGERPRINT_BITS = 60

# Supported counter widths. Counters are packed into longs so one addition updates several at once.
_COUNTER_WIDTHS = (10, 12, 15, 20, 30)

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = f"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_WORD_CHARS}]"


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria and search tuning options.

    The last four fields only affect performance. Benchmark lookup tables are broadcast up to
    ``max_broadcast_rows`` and shuffled otherwise. Disabling ``screen`` fingerprints every window.
    """

    shingle_words: int = 5
    min_percent: int = 80
    radius: int = 14
    blocks: int = 5
    max_broadcast_rows: int = 5_000_000
    screen: bool = True

    def __post_init__(self):
        if self.blocks < 2 or FINGERPRINT_BITS % self.blocks:
            raise ValueError(
                f"{FINGERPRINT_BITS} bits cannot be cut into {self.blocks} blocks"
            )


def _word_hashes() -> Column:
    """Tokenize ``text`` and hash each word, ignoring case, whitespace and punctuation."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _inclusive_range(last: Column) -> Column:
    return F.when(last >= 0, F.sequence(F.lit(0), last))


def _shingle_at(start: Column, width: int) -> Column:
    return F.xxhash64(*[F.col("words")[start + offset] for offset in range(width)])


def _distinct_shingles(width: int) -> Column:
    starts = _inclusive_range(F.size("words") - width)
    return F.array_distinct(F.transform(starts, lambda pos: _shingle_at(pos, width)))


def _indicator_array(positions_col: str) -> Column:
    """Convert sorted positions to a 0/1 indicator array that ends at the last position."""

    def encode_gap(pos: Column, idx: Column) -> Column:
        gap = pos - F.coalesce(F.get(positions_col, idx - 1) + 1, F.lit(0))
        return F.array_append(F.array_repeat(F.lit(0), gap), 1)

    return F.flatten(F.transform(positions_col, encode_gap))


def _window_sum(field: str, start: Column, size: Column) -> Column:
    """Sum ``field`` over a word window using the prefix sums in ``counts``."""
    sum_before = F.coalesce(F.get("counts", start - 1)[field], F.lit(0))
    return F.get("counts", start + size - 1)[field] - sum_before


class _SimHasher:
    """Computes the SimHash of any window of ``words`` in constant time using prefix sums."""

    def __init__(self, max_window_size: int):
        self.width = next(
            width for width in _COUNTER_WIDTHS if 2 * max_window_size < 1 << width
        )
        self.ones = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, self.width))

    def running_counts(
        self, df: DataFrame, keys: Sequence[str], **extra: Column
    ) -> DataFrame:
        """Return each row's ``keys`` and ``counts``, the inclusive prefix sums of word hash bits.

        ``extra`` holds additional expressions to sum, which may reference the word position ``at``.
        """
        bits = [
            F.shiftright("word", lane).bitwiseAND(self.ones)
            for lane in range(self.width)
        ]
        lanes = {f"lane_{lane}": expr for lane, expr in enumerate(bits)}
        running = (
            Window.partitionBy(*keys)
            .orderBy("at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = [
            F.sum(expr).over(running).alias(name)
            for name, expr in (lanes | extra).items()
        ]
        return (
            df.select("*", F.posexplode("words").alias("at", "word"))
            .select(*keys, F.struct("at", *sums).alias("counts"))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("counts")).alias("counts"))
        )

    def fingerprint(self, start: Column, size: Column) -> Column:
        """Return a window's SimHash: the bits set in more than half of its word hashes."""
        # Adding the bias sets a counter's top bit if and only if its count exceeds size / 2.
        bias = ((1 << (self.width - 1)) - 1 - F.shiftright(size, 1)).cast(
            "bigint"
        ) * self.ones

        def majority_bits(lane: int) -> Column:
            top_bits = F.shiftright(
                _window_sum(f"lane_{lane}", start, size) + bias, self.width - 1
            )
            return F.shiftleft(top_bits.bitwiseAND(self.ones), lane)

        return reduce(
            lambda acc, bits: acc.bitwiseOR(bits), map(majority_bits, range(self.width))
        )


def _block_join_keys(fingerprint: str, n_blocks: int) -> Column:
    """Build one join key per fingerprint block from the window ``size``, block index and bits."""
    bits = FINGERPRINT_BITS // n_blocks
    base = F.col("size").cast("bigint") * n_blocks
    values = [
        F.shiftright(fingerprint, i * bits).bitwiseAND(2**bits - 1)
        for i in range(n_blocks)
    ]
    return F.array(
        *[F.shiftleft(base + i, bits) + value for i, value in enumerate(values)]
    )


class _BenchmarkIndex:
    """Deduplicated benchmark items with their weighted shingles and Hamming index."""

    def __init__(self, benchmark: DataFrame, settings: MatchSettings):
        self.settings = settings
        deduped = benchmark.groupBy(_word_hashes()).agg(
            F.min("item_id").alias("item_id")
        )
        items = deduped.withColumns(
            {"item": F.xxhash64("words"), "size": F.size("words")}
        )
        items = materialize(items.filter(F.col("size") > 0))
        is_short = F.col("size") < settings.shingle_words
        self.items = items.filter(~is_short)
        self.short_items = (
            items.filter(is_short).withColumn("shingle", F.col("item")).drop("words")
        )
        self.short_sizes = (
            self.short_items.groupBy("size").agg(F.count("*").alias("n")).collect()
        )

        item_shingles = _distinct_shingles(settings.shingle_words)
        shingles = self.items.select("item", F.explode(item_shingles).alias("shingle"))
        # Use integer weights so that sums do not depend on summation order.
        idf = F.round(1000 * F.log1p(self.items.count() / F.count("*"))).cast("bigint")
        weights = shingles.groupBy("shingle").agg(idf.alias("weight"))
        self.shingles = materialize(lookup_join(shingles, weights, ["shingle"]))

        totals = self.shingles.groupBy("item").agg(
            F.sum("weight").alias("total"), F.max("weight").alias("heaviest")
        )
        min_hits = F.floor(
            settings.min_percent * F.col("total") / (100 * F.col("heaviest"))
        )
        totals = totals.withColumn("min_hits", F.greatest(min_hits, F.lit(1)))
        self.totals = totals.join(self.items.drop("words"), "item")
        # Safe to collect: there are at most sqrt(2 * benchmark word count) distinct sizes.
        self.sizes = (
            self.totals.groupBy("size")
            .agg(F.min("min_hits").alias("min_hits"), F.count("*").alias("n"))
            .collect()
        )
        self.longest = max((row.size for row in self.sizes), default=1)
        self.hasher = _SimHasher(self.longest)
        fingerprint = self.hasher.fingerprint(F.lit(0), F.col("size")).alias(
            "item_print"
        )
        prefix_sums = self.hasher.running_counts(self.items, ["item", "size"])
        self.prints = materialize(prefix_sums.select("item", "size", fingerprint))

    def look_up(
        self,
        df: DataFrame,
        shingles: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to a materialized table with at most one row per item and ``shingle``."""
        n_words = sum(row.size * row.n for row in self.sizes + self.short_sizes)
        if n_words <= self.settings.max_broadcast_rows:
            return df.join(F.broadcast(shingles), list(keys), how)
        candidates, _ = split_by_bloom_filter(df, shingles, "shingle")
        lookup = shingles.select(*keys).distinct() if how == "left_semi" else shingles
        return lookup_join(materialize(candidates), lookup, keys, how)

    def telling_shingles(self) -> DataFrame:
        """Return each item's prefix filter: its rarest shingles, one of which any match needs."""
        by_item = Window.partitionBy("item")
        cum_weight = F.sum("weight").over(by_item.orderBy("weight", "shingle"))
        in_prefix = 100 * cum_weight >= self.settings.min_percent * F.sum(
            "weight"
        ).over(by_item)
        flagged = self.shingles.withColumn("tells", in_prefix)
        return materialize(flagged.filter("tells").select("item", "shingle"))

    def hamming_index(self) -> DataFrame:
        """Index each item under every ``probe`` key within the per-block radius of its blocks."""
        n_blocks = self.settings.blocks
        flip_masks = [
            sum(1 << bit for bit in flipped_bits)
            for n_flips in range(self.settings.radius // n_blocks + 1)
            for flipped_bits in combinations(
                range(FINGERPRINT_BITS // n_blocks), n_flips
            )
        ]
        index = (
            self.prints.withColumn(
                "probe", F.explode(_block_join_keys("item_print", n_blocks))
            )
            .withColumn("flip", F.explode(literal_array(flip_masks, "bigint")))
            .select(
                "item",
                "item_print",
                F.col("probe").bitwiseXOR(F.col("flip")).alias("probe"),
            )
        )
        n_rows = sum(row.n for row in self.sizes) * n_blocks * len(flip_masks)
        return (
            F.broadcast(index) if n_rows <= self.settings.max_broadcast_rows else index
        )


def _build_tiles(docs: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Split documents into overlapping tiles, keeping those where a matching window may start.

    The stride is the longest item's size and each tile holds two strides of ``words``, so every
    window fits in the tile it starts in. ``hits`` flags the positions of benchmark shingles.
    """
    width = benchmark.settings.shingle_words
    stride = benchmark.longest
    words = docs.select(document_key(), _word_hashes())
    hits = words.withColumn("at", F.explode(_inclusive_range(F.size("words") - width)))
    hits = hits.select("key", "at", _shingle_at(F.col("at"), width).alias("shingle"))
    if benchmark.settings.screen:
        hits = benchmark.look_up(hits, benchmark.shingles, ["shingle"], "left_semi")

    tile_offset = F.col("at") - F.col("at") % stride
    min_hits = min((row.min_hits for row in benchmark.sizes), default=1)
    candidate_docs = materialize(
        hits.withColumn("offset", F.explode(F.array(tile_offset, tile_offset - stride)))
        .filter(F.col("offset") >= 0)
        .groupBy("key", "offset")
        .agg(F.sort_array(F.collect_set(F.col("at") - F.col("offset"))).alias("hits"))
        .filter(F.size("hits") >= min_hits)
        .groupBy("key")
        .agg(F.collect_list(F.struct("offset", "hits")).alias("tiles"))
    )
    tiles = fetch_texts(docs, candidate_docs).select("key", _word_hashes(), "tiles")
    return materialize(
        tiles.select("key", "words", F.inline("tiles"))
        .withColumn("words", F.slice("words", F.col("offset") + 1, 2 * stride))
        .withColumn("hits", _indicator_array("hits"))
        .withColumn("tile", F.monotonically_increasing_id())
    )


def _add_prefix_sums(tiles: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Return each ``tile`` with its ``offset`` and prefix sums (``counts``) of bits and hits."""
    is_hit = F.coalesce(F.get("hits", F.col("at")), F.lit(0))
    tiles = tiles.repartition(get_shuffle_partitions(tiles), "tile")
    return benchmark.hasher.running_counts(tiles, ["tile", "offset"], n_hits=is_hit)


def _generate_windows(prefix_sums: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Generate sliding windows (``start``, ``n_words``, ``print``) for each row's item ``size``.

    Windows with fewer than ``min_hits`` hits are dropped. A text shorter than the item is a single
    window. Otherwise, partial windows at the text boundaries are skipped, since each is contained
    in a full window with at least as much overlap.
    """
    start = F.col("start")
    n_words = F.col("n_words")
    length = F.size("counts")
    window_size = F.when(F.col("offset") == 0, F.least("size", length)).otherwise(
        F.col("size")
    )
    last_start = F.least(length - n_words, F.lit(benchmark.longest - 1))
    n_hits = _window_sum(
        "n_hits", start, n_words - benchmark.settings.shingle_words + 1
    )
    return (
        prefix_sums.withColumn("n_words", window_size)
        .withColumn("start", F.explode(_inclusive_range(last_start)))
        .filter(n_hits >= F.col("min_hits"))
        .withColumn("print", benchmark.hasher.fingerprint(start, n_words))
        .drop("counts")
    )


def _add_hamming_distance(pairs: DataFrame) -> DataFrame:
    """Compute the Hamming ``distance`` between the fingerprints of each window-item pair."""
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    return pairs.select("tile", "start", "n_words", "item", distance.alias("distance"))


def _find_simhash_candidates(tiles: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Return the window-item pairs whose fingerprints are within the Hamming radius."""
    sizes = literal_array(
        map(Row.asDict, benchmark.sizes), "struct<size int, min_hits int>"
    )
    pairs = (
        _generate_windows(
            _add_prefix_sums(tiles, benchmark).select("*", F.inline(sizes)), benchmark
        )
        .withColumn(
            "probe", F.explode(_block_join_keys("print", benchmark.settings.blocks))
        )
        .join(benchmark.hamming_index(), "probe")
    )
    return (
        _add_hamming_distance(pairs)
        .filter(F.col("distance") <= benchmark.settings.radius)
        .distinct()
    )


def _find_fallback_candidates(
    tiles: DataFrame, resolved: DataFrame, benchmark: _BenchmarkIndex
) -> DataFrame:
    """Pair each tile's windows with the items whose prefix filter it passes, at any distance.

    Document-item pairs (``key``, ``item``) that are already in ``resolved`` are excluded.
    """
    tile_shingles = _distinct_shingles(benchmark.settings.shingle_words)
    shingles = tiles.select("key", "tile", F.explode(tile_shingles).alias("shingle"))
    prefix_hits = benchmark.look_up(shingles, benchmark.telling_shingles(), ["shingle"])
    unresolved = prefix_hits.join(resolved, ["key", "item"], "left_anti")
    pairs = materialize(unresolved.select("tile", "item").distinct())
    items = benchmark.totals.select("item", "min_hits").join(benchmark.prints, "item")
    prefix_sums = _add_prefix_sums(tiles.join(pairs, "tile", "left_semi"), benchmark)
    tile_items = prefix_sums.join(lookup_join(pairs, items, ["item"]), "tile")
    return _add_hamming_distance(_generate_windows(tile_items, benchmark))


def _add_overlap_weight(
    candidates: DataFrame, tiles: DataFrame, benchmark: _BenchmarkIndex
) -> DataFrame:
    """Add ``held``, the total weight of the item's distinct shingles in each candidate window.

    One copy of an item produces many overlapping candidates, so they are scored in a single
    sweep-line pass. A shingle occurrence counts from the first window that contains it but not its
    previous occurrence, through the window that starts with it.
    """
    width = benchmark.settings.shingle_words
    keys = ["tile", "item", "n_words"]
    pos = F.col("at")
    last_shingle_offset = F.col("n_words") - width
    shingles = (
        candidates.groupBy(keys)
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .join(tiles.select("tile", "words"), "tile")
        .withColumn(
            "at", F.explode(F.sequence("first", F.col("last") + last_shingle_offset))
        )
        .select(*keys, pos, _shingle_at(pos, width).alias("shingle"))
    )
    prev_pos = F.lag(pos).over(Window.partitionBy(*keys, "shingle").orderBy(pos))
    enter_event = F.struct(
        F.col("enters").alias("start"), F.col("weight").alias("change")
    )
    exit_event = F.struct((pos + 1).alias("start"), (-F.col("weight")).alias("change"))
    events = (
        benchmark.look_up(shingles, benchmark.shingles, ["item", "shingle"])
        .withColumn("enters", F.greatest(prev_pos + 1, pos - last_shingle_offset))
        .select(*keys, F.inline(F.array(enter_event, exit_event)))
    )
    running = (
        Window.partitionBy(keys)
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates.unionByName(events, allowMissingColumns=True)
        .select(*candidates.columns, F.sum("change").over(running).alias("held"))
        .filter(F.col("distance").isNotNull())
    )


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, benchmark: _BenchmarkIndex
) -> DataFrame:
    """Keep candidates that reach ``min_percent``, adding document ``key`` and item ``total``."""
    scored = _add_overlap_weight(materialize(candidates), tiles, benchmark).join(
        tiles, "tile"
    )
    first_word = (F.col("offset") + F.col("start")).alias("first_word")
    spans = scored.select("key", "item", first_word, "n_words", "distance", "held")
    meets_threshold = 100 * F.col("held") >= benchmark.settings.min_percent * F.col(
        "total"
    )
    return lookup_join(materialize(spans), benchmark.totals, ["item"]).filter(
        meets_threshold
    )


def _find_short_item_matches(docs: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Find the first exact match per document ``key`` of each item shorter than a shingle."""
    sizes = literal_array([row.size for row in benchmark.short_sizes], "int")
    shingle = F.xxhash64(F.slice("words", F.col("at") + 1, F.col("size"))).alias(
        "shingle"
    )
    shingles = (
        docs.select(document_key(), _word_hashes())
        .withColumn("size", F.explode(sizes))
        .withColumn("at", F.explode(_inclusive_range(F.size("words") - F.col("size"))))
        .select("key", "at", "size", shingle)
    )
    return (
        benchmark.look_up(shingles, benchmark.short_items.drop("size"), ["shingle"])
        .groupBy("key", "item", "item_id", F.col("size").alias("n_words"))
        .agg(F.min("at").alias("first_word"))
        .withColumns({"distance": F.lit(0), "similarity": F.lit(1.0)})
        .drop("item")
    )


def _find_best_matches(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the best window for each document ``key`` and matched item."""
    benchmark = _BenchmarkIndex(items, settings)
    tiles = _build_tiles(docs, benchmark)
    simhash_matches = _verify_candidates(
        _find_simhash_candidates(tiles, benchmark), tiles, benchmark
    )
    # A full match within the radius outranks any window outside it, so it needs no fallback search.
    resolved = simhash_matches.filter(F.col("held") == F.col("total")).select(
        "key", "item"
    )
    fallback_matches = _verify_candidates(
        _find_fallback_candidates(tiles, resolved, benchmark), tiles, benchmark
    )
    similarity = (F.col("held") / F.col("total")).alias("similarity")
    window = F.struct("first_word", "n_words", "distance", similarity)
    matches = (
        simhash_matches.unionByName(fallback_matches)
        .groupBy("key", "item", "item_id")
        .agg(
            F.min_by(window, F.struct(-F.col("held"), "distance", "first_word")).alias(
                "best"
            )
        )
        .select("key", "item_id", "best.*")
    )
    if benchmark.short_sizes:
        matches = matches.unionByName(_find_short_item_matches(docs, benchmark))
    return materialize(matches)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Search whole documents (``doc_id``, ``text``) for benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, a ``contaminated`` flag and a ``matches`` array for each input row. For each
    matched item, the array gives the ``first_word`` (zero-based), ``n_words``, Hamming ``distance``
    and ``similarity`` of the most similar window. Ties are broken by distance, then by position.
    Every copy that meets the overlap threshold is found, whether verbatim, edited or truncated.

    Null and empty texts never match. Items shorter than a shingle must match word for word, and
    items with no words never match. Items with the same words are deduplicated to the smallest id.
    Ids may be null or non-unique, and duplicate rows each get the same result. Empty ``docs`` yields
    no rows, and an empty ``benchmark`` yields no matches. Other columns are ignored.
    """
    matches = _find_best_matches(docs, benchmark, settings)
    match = F.struct(*matches.drop("key").columns)
    doc_matches = matches.groupBy("key").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return prefiltered_join(
        docs.select(document_key()), materialize(doc_matches), "left"
    ).select(
        "key.doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, preserving all columns."""
    matches = _find_best_matches(docs, benchmark, settings)
    return prefiltered_join(wrap_with_key(docs), matches, "left_anti").select("row.*")


def flag_contaminated_documents(spark: SparkSession, data: str) -> DataFrame:
    """Flag ``documents`` rows that match ``benchmark``, with item count and maximum similarity."""
    results = find_benchmark_items(
        read_table(spark, data, "documents"), read_table(spark, data, "benchmark")
    )
    return results.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )
