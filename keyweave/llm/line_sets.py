"""Per-line word set summaries for the set-similarity join.

Each line has a location (``id`` and ``spot``), the ``size`` and ``digest`` of its word set, its
rarest words as ``prefix``, and a bitmap ``bits`` in which each word toggles one bit. 64 bits cannot
distinguish long lines, so those also get ``half_bits``, the same bitmap over half the vocabulary.
Each word is encoded as a long with its frequency level in the top byte and its hash in the rest.

Words are counted by hash slot, so the frequency table has a fixed size. Collisions overestimate
frequencies. This can hurt performance, but any consistent word ordering gives exact results.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    expr,
    flatten,
    floor,
    get,
    lit,
    log2,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from keyweave.llm.jaccard import JaccardBounds
from keyweave.llm.tables import materialize_table
from keyweave.session import setting

# Low bits of ``spot`` that hold the line number. The high bits hold the document's text version.
LINE_BITS = 31

_SLOT_BITS = 20
# Slot counts are aggregated by page, with two 32-bit counters packed into each sum.
_PAGE_BITS = 16
_PAGE_SLOTS = 1 << (_SLOT_BITS - _PAGE_BITS)
_SUMS_PER_PAGE = _PAGE_SLOTS // 2

_ANSI_ENABLED_CONF = "spark.sql.ansi.enabled"

# A 64-bit bitmap is selective enough for lines with up to this many distinct words.
_SHORT_LINE_WORDS = 80

# Whitespace characters other than space that can occur within a line.
_OTHER_WHITESPACE = "\t\v\f\r"


def split_tokens(line_col: str) -> Column:
    """Split a line into words. Leading, trailing and repeated whitespace yields empty tokens."""
    # Searching and splitting on literal characters is several times faster than using a regex.
    # Spark also searches binary values faster than strings.
    encoded = col(line_col).cast("binary")
    has_other_space = reduce(
        or_, (contains(encoded, lit(c.encode())) for c in _OTHER_WHITESPACE)
    )
    normalized = when(
        has_other_space, regexp_replace(line_col, f"[{_OTHER_WHITESPACE}]", " ")
    )
    return split(normalized.otherwise(col(line_col)), " ")


def line_position_columns() -> list[Column]:
    """Derive the ``id`` and ``spot`` columns from the ``document`` key and ``line_no``."""
    packed_position = shiftleft(col("document.version").cast("long"), LINE_BITS) + col(
        "line_no"
    )
    return [col("document.id").alias("id"), packed_position.alias("spot")]


def build_line_sets(
    texts: DataFrame, bounds: JaccardBounds, cleanup: ExitStack | None = None
) -> DataFrame:
    """Build a word set summary for every line, given ``document`` and ``text`` columns.

    Words are read twice, for counting and for ranking. If ``cleanup`` is given, texts are tokenized
    only once and the word hashes are persisted on executor disks until the stack closes.
    """
    lines = _hash_lines(texts)
    if cleanup is not None:
        cleanup.callback(lines.persist(StorageLevel.DISK_ONLY).unpersist, blocking=True)
    # Use a scalar subquery, since a literal would add megabytes to every query plan description.
    levels = materialize_table(_build_frequency_levels(lines), "word-rarities").scalar()
    # Drop duplicate and empty tokens before the more expensive ranking step. As the input of a
    # higher-order function this would miss codegen, so a single-row explode separates the steps.
    distinct_hashes = array_remove(array_distinct("hashes"), xxhash64(lit("")))
    lines = lines.withColumn("hashes", explode(array(distinct_hashes)))
    words = col("words")
    size = F.size("words").cast("long")
    half_bits = _build_bitmap(words, lambda word: word.bitwiseAND(1))
    # Reference the lookup table only once so Spark inlines it instead of copying it into every row.
    return (
        lines.withColumn("levels", levels)
        .select("id", "spot", sort_array(transform("hashes", _rank)).alias("words"))
        .select(
            "id",
            "spot",
            xxhash64("words").alias("digest"),
            size.alias("size"),
            _build_full_bitmap(words).alias("bits"),
            when(size > _SHORT_LINE_WORDS, half_bits).alias("half_bits"),
            F.slice("words", 1, bounds.longest_prefix(size).cast("int")).alias(
                "prefix"
            ),
        )
    )


def may_occur(word: Column, min_count: int) -> Column:
    """Return false if a ranked word's frequency level rules out ``min_count`` or more occurrences."""
    return shiftright(word, 56) >= _frequency_level(lit(min_count))


def _frequency_level(count: Column) -> Column:
    return floor(2 * log2(count + 1))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's location and token ``hashes``."""
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashes = transform(split_tokens("line"), lambda token: xxhash64(token))
    return lines.select(*line_position_columns(), hashes.alias("hashes"))


def _slot_index(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 64 - _SLOT_BITS).cast("int")


def _count_pages(lines: DataFrame) -> DataFrame:
    """Return the per-slot word ``counts`` for each non-empty ``page``.

    Counts overflow at 2**32, which at worst misranks a very frequent word.
    """
    slot = _slot_index(col("hash"))
    # Sum n accumulates bits n and n + 32 of ``tally``, which count slot n of each half of the page.
    page_half = shiftright(slot, _SLOT_BITS - _PAGE_BITS - 1).bitwiseAND(1)
    bit_index = shiftleft(page_half, 5).bitwiseOR(slot.bitwiseAND(_SUMS_PER_PAGE - 1))
    increments = lines.select(explode("hashes").alias("hash")).select(
        shiftright(slot, _SLOT_BITS - _PAGE_BITS).alias("page"),
        call_function("shiftleft", expr("1L"), bit_index).alias("tally"),
    )
    sums = [
        F.sum(shiftright("tally", n).bitwiseAND(2**32 + 1))
        for n in range(_SUMS_PER_PAGE)
    ]
    counts = [
        shiftright(packed, shift).bitwiseAND(2**32 - 1)
        for shift in (0, 32)
        for packed in sums
    ]
    with setting(lines.sparkSession, _ANSI_ENABLED_CONF, "false"):
        return increments.groupBy("page").agg(array(counts).alias("counts"))


def _build_frequency_levels(lines: DataFrame) -> DataFrame:
    """Build one array of per-slot XOR masks that map a word hash's top byte to its frequency level.

    The level increases with the slot's word count.
    """
    top_byte = shiftright(shiftleft("page", 32 - _PAGE_BITS), 24)
    levels = (_frequency_level(get("counts", n)) for n in range(_PAGE_SLOTS))
    masks = array([level.bitwiseXOR(top_byte).cast("byte") for level in levels])
    pages = _count_pages(lines).select("page", masks.alias("masks"))
    zero_masks = array_repeat(lit(0).cast("byte"), _PAGE_SLOTS).alias("masks")
    empty_pages = array_except(
        sequence(lit(0), lit(2**_PAGE_BITS - 1)), collect_list("page")
    )
    entries = concat(
        collect_list(struct("page", "masks")),
        transform(empty_pages, lambda page: struct(page.alias("page"), zero_masks)),
    )
    return pages.agg(flatten(sort_array(entries)["masks"]).alias("levels"))


def _rank(word_hash: Column) -> Column:
    # Every slot has a level. The coalesce marks it non-nullable, so Spark sorts ranks as primitives.
    mask = coalesce(get("levels", _slot_index(word_hash)).cast("long"), lit(0))
    return word_hash.bitwiseXOR(shiftleft(mask, 56))


def _shift_to_word_bit(word: Column, value: Column) -> Column:
    """Shift ``value`` (0 or 1) to the word's bit position in a bitmap."""
    # shiftleft uses only the lowest six bits of the shift amount.
    return call_function("shiftleft", value, shiftright(word, 32).cast("int"))


def _build_bitmap(words: Column, get_bit: Callable[[Column], Column]) -> Column:
    return aggregate(
        words,
        expr("0L"),
        lambda acc, word: acc.bitwiseXOR(_shift_to_word_bit(word, get_bit(word))),
    )


def _build_full_bitmap(words: Column) -> Column:
    # Lambdas miss codegen, so unroll the leading words and use the lambda only for the tail.
    one = expr("1L")
    bits = _build_bitmap(
        F.slice(words, _SHORT_LINE_WORDS + 1, F.size(words)), lambda _: one
    )
    for position in range(_SHORT_LINE_WORDS):
        bits = bits.bitwiseXOR(
            coalesce(_shift_to_word_bit(get(words, position), one), lit(0))
        )
    return bits
