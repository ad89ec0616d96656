"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words, ordered by ascending frequency. Sufficiently similar sets
must share one of their first few words, so only those prefixes are joined. Length, position and
bitmap filters prune nearly all candidate pairs inside the join, and the rest are verified against
the actual words. Only built-in Spark functions are used.

A line's location (``place``) consists of its document's ``id`` and a ``spot``, which packs the
document's text version into the high bits and the line number into the low bits.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from keyweave.llm.columns import WORD_PATTERN, document_key, exact_ratio, let
from keyweave.llm.jaccard import JaccardBounds
from keyweave.llm.line_sets import (
    LINE_BITS,
    build_line_sets,
    may_occur,
    split_tokens,
    line_position_columns,
)
from keyweave.llm.tables import ScratchSpace, salted_join_pairs, materialize_table
from keyweave.operators.skew import BROADCAST_MAX_BYTES, MAX_WAYS
from keyweave.session import setting, get_slice_rows

# Hot words (prefix words shared by many lines) are detected by sampling. These settings only
# affect which duplicates are resolved early; the full join handles all the others.
_HOT_WORD_SAMPLE_ONE_IN = 16
_HOT_WORD_MIN_SAMPLED = 3
_HOT_WORD_MAX_LEADERS = 1 << 16

_MAX_BYTES_PER_WANTED_LINE = 72

# Sets are mostly hashes, which do not benefit from dictionary encoding or compression.
_PLAIN_PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

# The low bits of ``size_and_position`` flag which join sides a posting belongs to, and whether its
# line is settled, i.e. already confirmed as a duplicate.
_FLAG_BITS = 3
_PROBE, _INDEX, _SETTLED = (1 << bit for bit in range(_FLAG_BITS))

_SPARK_CONF = {
    # Regardless of input size, each task opens a file per partition or emits counts for every page
    # of words, so a few large tasks are cheaper than many small ones.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # A task collecting line numbers falls back to sort-based aggregation above this many documents.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 1 << 16,
}


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Words are split on
    ASCII whitespace and are case-sensitive. An earlier line counts even if it is itself removed.

    Returns all input rows and columns, with ``text`` reduced to the retained lines. Adds
    ``n_lines`` (lines containing words), ``n_removed`` and ``removed_lines`` (zero-based),
    overwriting any input columns with those names. Blank lines are kept, so null and empty texts
    are unchanged. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash. Texts and lines
    are never truncated, and empty input returns no rows.
    """
    bounds = JaccardBounds(exact_ratio(threshold))
    texts = docs.select(document_key(), "text")
    with ExitStack() as settings:
        for name, value in _SPARK_CONF.items():
            settings.enter_context(setting(docs.sparkSession, name, value))
        retained = _find_retained_lines(texts, bounds)
    rows = docs.select(document_key(), struct("*").alias("row"))
    edit = _filter_lines(col("row.text"), coalesce("line_numbers", array()))
    # Use a shuffle hash join to avoid sorting the texts.
    joined = rows.join(retained.hint("shuffle_hash"), "document", "left")
    edited = joined.select("row", edit.alias("edit"))
    result = (
        col("row")
        .withField("text", col("edit.text"))
        .withField("n_lines", coalesce("edit.n_lines", lit(0)).cast("long"))
        .withField(
            "n_removed", coalesce(array_size("edit.removed"), lit(0)).cast("long")
        )
        .withField("removed_lines", coalesce("edit.removed", array()))
    )
    return edited.select(result.alias("row")).select("row.*")


def _find_retained_lines(texts: DataFrame, bounds: JaccardBounds) -> DataFrame:
    with ScratchSpace(texts.sparkSession, "lines") as scratch:
        with ExitStack() as cleanup:
            sets = _deduplicate_sets(build_line_sets(texts, bounds, cleanup))
            sets = scratch.table(sets, **_PLAIN_PARQUET_OPTIONS)
        leaders = scratch.table(_select_hot_word_leaders(sets))
        known_duplicates = _verify_pairs(
            _pair_with_leaders(sets, leaders, bounds), texts, bounds, scratch
        )
        pairs = _find_candidate_pairs(
            _route_postings(sets, known_duplicates, leaders, bounds), bounds
        )
        removed = known_duplicates.union(_verify_pairs(pairs, texts, bounds, scratch))
        return materialize_table(_group_retained_lines(sets, removed), "staying-lines")


@dataclass(frozen=True)
class _Posting:
    """Column accessors for the output of ``_build_postings`` under a table alias."""

    alias: str

    def __getitem__(self, name: str) -> Column:
        return col(f"{self.alias}.{name}")

    @property
    def place(self) -> Column:
        return struct(self["id"], self["spot"])

    @property
    def size(self) -> Column:
        return shiftright(self["size_and_position"], 32)

    @property
    def float_size(self) -> Column:
        """``size`` as a double, which is still exact and avoids per-pair overflow checks."""
        return self.size.cast("double")

    @property
    def position(self) -> Column:
        return shiftright(self["size_and_position"].bitwiseAND(2**32 - 1), _FLAG_BITS)

    def has(self, flag: int) -> Column:
        return self["size_and_position"].bitwiseAND(flag) != 0

    def least_unshared(self, other: "_Posting") -> Column:
        """Return a lower bound on the size of the symmetric difference of the two sets.

        Each differing bit implies at least one word that is in only one set.
        """
        half_xor = coalesce(self["half_bits"].bitwiseXOR(other["half_bits"]), lit(0))
        rest_xor = self["bits"].bitwiseXOR(other["bits"]).bitwiseXOR(half_xor)
        hamming = bit_count(half_xor).cast("double") + bit_count(rest_xor)
        return greatest(hamming, F.abs(self.float_size - other.float_size))

    def may_match(self, other: "_Posting", bounds: JaccardBounds) -> Column:
        """Apply the bitmap and length filters. The first is cheapest and rejects most pairs."""
        sizes = self.float_size, other.float_size
        hamming = bit_count(self["bits"].bitwiseXOR(other["bits"])).cast("double")
        return bounds.allows(hamming, *sizes) & bounds.allows(
            self.least_unshared(other), *sizes
        )

    def is_after(self, other: "_Posting") -> Column:
        """Check whether this line comes after ``other``, without building location structs."""
        same_id = self["id"] == other["id"]
        return (self["id"] > other["id"]) | same_id & (self["spot"] > other["spot"])

    def pair_with(self, other: "_Posting", bounds: JaccardBounds) -> list[Column]:
        """Return both locations, the ``overlap`` required for a match, and ``least_unshared``."""
        return [
            greatest(self.place, other.place).alias("later"),
            least(self.place, other.place).alias("earlier"),
            bounds.overlap(self.size, other.size).alias("overlap"),
            self.least_unshared(other).alias("unshared"),
        ]


def _version() -> Column:
    return shiftright("spot", LINE_BITS).cast("int")


def _line_no() -> Column:
    return col("spot").bitwiseAND(2**LINE_BITS - 1).cast("int")


def _aggregate_by_document(locations: DataFrame, line_numbers: Column) -> DataFrame:
    """Group line locations by ``document`` and apply the ``line_numbers`` aggregate."""
    version = _version().alias("version")
    by_document = locations.groupBy("id", version).agg(
        line_numbers.alias("line_numbers")
    )
    return by_document.select(struct("id", "version").alias("document"), "line_numbers")


def _group_retained_lines(sets: DataFrame, removed: DataFrame) -> DataFrame:
    """Collect the first line of each non-empty word set by document, excluding ``removed``."""
    non_blank = sets.filter(col("size") > 0).select(
        "id", "spot", _line_no().alias("first")
    )
    locations = non_blank.unionByName(
        removed.withColumn("removed", _line_no()), allowMissingColumns=True
    )
    # A document's lines are spread across all tasks, so map-side aggregation would not help.
    return _aggregate_by_document(
        locations.repartition("id", _version()),
        array_except(collect_list("first"), collect_list("removed")),
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate word sets, keeping the earliest location and the number of ``copies``."""
    # A numeric ordering key, unlike a struct, lets Spark aggregate without sorting.
    order_key = col("id").cast("decimal(19, 0)") * 2**61 + col("spot")
    return (
        sets.groupBy("digest", "size", "bits", "half_bits", "prefix")
        .agg(
            F.min("id").alias("id"),
            min_by("spot", order_key).alias("spot"),
            count("*").alias("copies"),
        )
        .drop("digest")
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode sets into one row per prefix word, packing size and position to keep rows small."""
    position = shiftleft(col("position").cast("long"), _FLAG_BITS)
    return (
        sets.select("*", posexplode("prefix").alias("position", "word"))
        .withColumn("size_and_position", shiftleft("size", 32).bitwiseOR(position))
        .drop("prefix")
    )


def _select_hot_word_leaders(sets: DataFrame) -> DataFrame:
    """Select the earliest sampled posting as leader for each frequent (word, prefix position).

    One leader per position prevents an early outlier from being a word's only leader. Lines with
    many exact duplicates are also selected, as they are the likely source of their near-duplicates.
    """
    posting = struct("id", "spot", "size_and_position", "bits", "half_bits")
    copies_in_sample = ceil(col("copies") / _HOT_WORD_SAMPLE_ONE_IN)
    is_sampled = xxhash64("id", "spot") % _HOT_WORD_SAMPLE_ONE_IN == 0
    is_frequent = copies_in_sample > 1
    return (
        _build_postings(sets.filter(is_sampled | is_frequent))
        .filter(
            may_occur(
                col("word"), (_HOT_WORD_MIN_SAMPLED - 1) * _HOT_WORD_SAMPLE_ONE_IN
            )
        )
        .groupBy("word", "position", is_frequent)
        .agg(
            F.sum(copies_in_sample).alias("sampled"),
            count("*").alias("sampled_sets"),
            F.min(posting).alias("first"),
        )
        .filter(col("sampled") >= _HOT_WORD_MIN_SAMPLED)
        .orderBy(desc("sampled"), "word", "position")
        .limit(_HOT_WORD_MAX_LEADERS)
        .select("word", "sampled_sets", "first.*")
    )


def _pair_with_leaders(
    sets: DataFrame, leaders: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Pair each line with the leaders of the hot words in its prefix.

    One match is enough to remove a line, so this resolves a large cluster of near-duplicates in
    linear time. Its members then do not need to be compared with each other in the full join.
    """
    line = _Posting("line")
    leader = _Posting("leader")
    # A leader's words mostly match the same lines, so two of them are enough as join keys.
    leader_index = leaders.groupBy("id", "spot", "bits", "half_bits").agg(
        F.min("size_and_position").alias("size_and_position"),
        explode(array_distinct(array(F.min("word"), F.max("word")))).alias("word"),
    )
    return (
        _build_postings(sets)
        .alias(line.alias)
        .join(broadcast(leader_index).alias(leader.alias), "word")
        .filter(line.may_match(leader, bounds) & line.is_after(leader))
        .select(line.pair_with(leader, bounds))
        .distinct()
    )


def _route_postings(
    sets: DataFrame,
    known_duplicates: DataFrame,
    leaders: DataFrame,
    bounds: JaccardBounds,
) -> DataFrame:
    """Build postings with their flags and join ``key``. Most postings are not replicated.

    Each hot word has two subkeys so that known duplicates are not compared with each other:
    unresolved lines probe all lines under the first, and known duplicates probe unresolved lines
    under the second. Heavily skewed words are also salted. Each line hashes to one salt bucket, and
    unresolved lines are replicated to all buckets.
    """
    n_salts = ceil(
        F.sum("sampled_sets")
        * _HOT_WORD_SAMPLE_ONE_IN
        / get_slice_rows(sets.sparkSession)
    )
    hot_words = leaders.groupBy("word").agg(
        least(n_salts, lit(MAX_WAYS)).alias("lanes")
    )
    flagged = sets.join(
        known_duplicates.withColumn("settled", lit(True)), ["id", "spot"], "left"
    )
    size = col("size")
    # Indexed sets only match sets at least as large. That requires more overlap, so a shorter
    # prefix is enough.
    index_prefix_length = bounds.prefix_length(size, bounds.overlap(size, size), size)

    is_hot = isnotnull("lanes")
    is_duplicate = isnotnull("settled")
    base_route = 2 * pmod(xxhash64("id", "spot"), "lanes")
    routes = (
        when(~is_hot, lit([0]))
        .when(is_duplicate, array(base_route, base_route + 1))
        .otherwise(sequence(lit(0), 2 * col("lanes") - 1))
    )
    is_second_subkey = col("route").bitwiseAND(1) == 1
    is_probe = ~is_hot | (is_duplicate == is_second_subkey)
    is_index = (col("position") < col("indexed")) & (
        ~is_hot | (col("route") == base_route) | is_second_subkey & ~is_duplicate
    )
    flags = col("size_and_position")
    for flag, is_set in {
        _PROBE: is_probe,
        _INDEX: is_index,
        _SETTLED: is_duplicate,
    }.items():
        flags = flags.bitwiseOR(when(is_set, flag).otherwise(0))
    join_key = col("word").bitwiseXOR(col("route")).alias("key")
    return (
        _build_postings(flagged.withColumn("indexed", index_prefix_length))
        .join(broadcast(hot_words), "word", "left")
        .withColumn("route", explode(routes))
        .filter(is_probe | is_index)
        .select(
            join_key,
            "bits",
            "half_bits",
            "id",
            "spot",
            flags.alias("size_and_position"),
        )
    )


def _find_candidate_pairs(postings: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return the pairs that pass all filters and whose ``later`` line is not a known duplicate."""
    longer = _Posting("longer")
    shorter = _Posting("shorter")
    shuffled = postings.repartition("key")

    def select_join_side(posting: _Posting, flag: int) -> DataFrame:
        # Spark would push a plain filter below the shuffle, preventing exchange reuse across sides.
        flag_filter = explode(when(posting.has(flag), lit([True])))
        return shuffled.alias(posting.alias).select("*", flag_filter)

    min_overlap = bounds.overlap(longer.size, shorter.size)
    longer_is_later = longer.is_after(shorter)
    return (
        select_join_side(longer, _PROBE)
        .join(select_join_side(shorter, _INDEX).hint("merge"), "key")
        .filter(
            longer.may_match(shorter, bounds)
            & (
                (shorter.size < longer.size)
                | (shorter.size == longer.size) & longer_is_later
            )
            & (
                longer.position
                < bounds.prefix_length(longer.size, min_overlap, shorter.size)
            )
            & (
                shorter.position
                < bounds.prefix_length(shorter.size, min_overlap, shorter.size)
            )
            & ~when(longer_is_later, longer.has(_SETTLED)).otherwise(
                shorter.has(_SETTLED)
            )
        )
        .groupBy(
            *longer.pair_with(shorter, bounds),
            bounds.witnesses(shorter.size).alias("witnesses"),
        )
        .count()
        .filter(col("count") >= col("witnesses"))
        .drop("witnesses", "count")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, bounds: JaccardBounds, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``later`` locations sharing at least ``overlap`` words with an ``earlier`` line."""
    pairs = scratch.table(pairs)
    locations = pairs.select(inline(array("later", "earlier")))
    lines_to_fetch = scratch.table(
        _aggregate_by_document(locations, collect_set(_line_no()))
    )
    n_lines = lines_to_fetch.agg(F.sum(F.size("line_numbers"))).first()[0] or 0
    if n_lines * _MAX_BYTES_PER_WANTED_LINE <= BROADCAST_MAX_BYTES:
        lines_to_fetch = broadcast(lines_to_fetch)
    selected_lines = let(
        split("text", "\n"),
        lambda lines: transform("line_numbers", lambda n: struct(n, get(lines, n))),
    )
    lines = scratch.table(
        texts.join(lines_to_fetch, "document")
        .select("document", inline(selected_lines).alias("line_no", "line"))
        .select(struct(*line_position_columns()).alias("place"), "line")
    )
    # Verify each line's best candidate first. Most match, so their other candidates are skipped.
    best = F.min(struct("unshared", "earlier", "overlap")).alias("best")
    best_pairs = scratch.table(
        pairs.groupBy("later").agg(best).select("later", "best.*")
    )
    matched = _filter_by_overlap(best_pairs, lines, scratch)
    remaining_pairs = scratch.table(pairs.join(matched, "later", "left_anti"))
    all_matched = matched.union(
        _filter_by_overlap(remaining_pairs, lines, scratch).distinct()
    )
    return scratch.table(all_matched.select("later.*"))


def _filter_by_overlap(
    pairs: DataFrame, lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``later`` location of each pair that meets its required overlap."""
    joined = salted_join_pairs(
        pairs, lines.toDF("earlier", "one"), lines.toDF("later", "other")
    )
    shared_words = array_remove(
        array_intersect(split_tokens("one"), split_tokens("other")), ""
    )
    results = joined.select(
        "later", (F.size(shared_words) >= col("overlap")).alias("similar")
    )
    return scratch.table(results).filter("similar").select("later")


def _filter_lines(text: Column, retained: Column) -> Column:
    """Drop non-blank lines not in ``retained``; return a ``(text, n_lines, removed)`` struct."""

    def apply_filter(lines: Column) -> Column:
        line_numbers = sequence(lit(0), array_size(lines) - 1)

        def build_result(removed: Column) -> Column:
            output_lines = transform(
                array_except(line_numbers, removed), lambda n: get(lines, n)
            )
            return struct(
                when(F.size(removed) > 0, array_join(output_lines, "\n"))
                .otherwise(text)
                .alias("text"),
                (array_size(retained) + array_size(removed)).alias("n_lines"),
                removed.alias("removed"),
            )

        removal_candidates = array_except(line_numbers, retained)
        return let(
            F.filter(removal_candidates, lambda n: get(lines, n).rlike(WORD_PATTERN)),
            build_result,
        )

    return let(split(text, "\n"), apply_filter)
