"""Mix sources to target weights using hash thresholds computed from histograms.

Each document gets a sampling hash (``draw``) from its id. To sample a source at, say, 1.4 times its
word count, every document is included once, and again if its hash is below a threshold. To find the
threshold, word counts are aggregated by the leading bits of the hash, then by the next bits within
the bucket where the budget is reached, and so on down to a single document. This never sorts the
documents and uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from keyweave.llm.columns import WORD_PATTERN
from keyweave.llm.tables import ScratchSpace, materialize_table
from keyweave.operators.skew import HotKeys, find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline, running_count

Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that gives the number of copies of each document for one or more budgets.

    ``thresholds`` has one row per ``budget`` and source. All budgets use the same sampling hashes,
    so the mixes are nested: a smaller mix never has more copies of a document than a larger one.
    """

    thresholds: DataFrame
    _sized: DataFrame
    _hot_sources: HotKeys

    def allocation(self) -> DataFrame:
        """Return ``copies`` and the sampled word count (``taken``) per budget and input row."""
        return self._with_copies(self._sized).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample ``docs`` for one budget, returning one row per copy, numbered by ``copy_no``."""
        hashed_docs = docs.select(
            _source_key(), _sample_hash(), struct("*").alias("row")
        )
        sampled = self._with_copies(hashed_docs).filter(
            (col("budget") == budget) & (col("copies") > 0)
        )
        copies = sampled.select(
            "row", explode(sequence(lit(1), "copies")).alias("copy_no")
        )
        numbered_row = col("row").withField("copy_no", col("copy_no"))
        return copies.select(numbered_row.alias("row")).select("row.*")

    def _with_copies(self, hashed_docs: DataFrame) -> DataFrame:
        copies = col("passes") + (col("draw") < col("threshold")).cast("long")
        joined = join_many_to_one(
            hashed_docs, self.thresholds, self._hot_sources, "draw"
        )
        return joined.withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 2,
) -> MixPlan:
    """Build a sampling plan in which each source contributes words in proportion to its weight.

    ``docs`` must also have a ``source`` column. ``weights`` is either a mapping from source to
    weight (unlisted sources get 0) or a sequence cycled over the sources in code point order, nulls
    last. Each budget is a multiple of the total word count of ``docs``. A source's target is capped
    at ``max_repeats`` times its size, and the excess is redistributed to the others by weight. Each
    source's sampled word count is within half a document of its target.

    A null source is treated as a separate source. Null and empty texts have size 0 and are sampled
    normally. Rows with the same source and id, including a null id, are sampled together. Empty
    input gives an empty mix. Other columns are ignored, and ``MixPlan.apply`` passes them through.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_repeats) < 0
    ):
        raise ValueError(
            "weights and budgets must be given, and nothing may be negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _source_key(), _sample_hash(), word_count.alias("size")
    )
    doc_sizes = materialize_table(doc_sizes, "document-sizes")
    hot_sources = find_hot_keys(doc_sizes, ["source_key"])
    with ScratchSpace(docs.sparkSession, "mixing") as scratch:
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = scratch.table(_with_weights(scratch.table(sources), weights))
        targets = _compute_targets(sources, sorted(set(budgets)), max_repeats)
        thresholds = materialize_table(
            _compute_thresholds(doc_sizes, targets, hot_sources, scratch),
            "mix-thresholds",
        )
    return MixPlan(thresholds, doc_sizes, hot_sources)


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, nulls last."""
    return coalesce(concat(lit("+"), "source"), lit("~")).alias("source_key")


def _sample_hash() -> Column:
    id_hash = xxhash64(lit("mix"), col("doc_id").cast("long"))
    return shiftrightunsigned(id_hash, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in weights])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    ranked = Timeline.few_keys(sources, [], ["source_key"]).scan(
        sources, rank=running_count()
    )
    return ranked.withColumn("weight", get(weight_array, weight_index))


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the ``target`` word count for each source and ``budget``."""
    max_words = col("source_size").cast("double") * max_repeats
    targets = [
        struct(
            lit(float(budget)).alias("budget"),
            least(
                max_words,
                col("weight") * _solve_words_per_weight(sources, budget, max_words),
            ).alias("target"),
        )
        for budget in budgets
    ]
    return sources.select("source_key", "source_size", inline(array(*targets)))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_words: Column
) -> float:
    """Find the words per unit weight that fill the budget, capping each source at ``max_words``."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * rate >= max_words
        totals = sources.agg(
            count_if(is_capped).alias("full"),
            (F.sum("source_size") * budget).alias("wanted"),
            F.sum(when(is_capped, max_words).otherwise(0.0)).alias("given"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.full <= prev_n_capped or not totals.open_weight:
            return rate
        rate = (totals.wanted - totals.given) / totals.open_weight
        prev_n_capped = totals.full


def _compute_thresholds(
    doc_sizes: DataFrame,
    targets: DataFrame,
    hot_sources: HotKeys,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add each source's full ``passes`` and its partial-pass hash ``threshold`` to ``targets``."""
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    # A boundary is the hash range, from ``low`` to ``high``, in which the target is reached.
    boundaries = targets.withColumns(
        {
            "passes": passes,
            "missing": greatest(col("target") - passes * col("source_size"), lit(0.0)),
            "low": lit(0).cast("long"),
            "high": lit(2**_SAMPLE_HASH_BITS - 1),
        }
    )
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundary_docs = join_many_to_one(
            doc_sizes, boundaries, hot_sources, "draw"
        ).filter(col("draw").between(col("low"), col("high")))
        boundaries = scratch.table(_find_boundary_buckets(boundary_docs, shift))
        if boundaries.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary = (2 * col("missing") >= col("words")).cast("long")
    has_partial_pass = col("target") > col("passes") * col("source_size")
    threshold = when(has_partial_pass, col("low") + include_boundary).otherwise(0)
    return boundaries.select(
        "source_key",
        "budget",
        "source_size",
        "target",
        "passes",
        threshold.alias("threshold"),
    )


def _find_boundary_buckets(boundary_docs: DataFrame, shift: int) -> DataFrame:
    """Narrow each boundary to the bucket where the cumulative word count reaches ``missing``."""
    passthrough_cols = ["source_key", "budget", "source_size", "target", "passes"]
    histogram = boundary_docs.groupBy(
        *passthrough_cols, "missing", shiftright("draw", shift)
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    window = Window.partitionBy("source_key", "budget").orderBy("low")
    preceding_words = F.sum("words").over(window) - col("words")
    return (
        histogram.withColumns(
            {
                "missing": col("missing") - preceding_words,
                "is_last": lead("low").over(window).isNull(),
            }
        )
        .filter(
            (col("missing") >= 0) & ((col("missing") < col("words")) | col("is_last"))
        )
        .select(*passthrough_cols, "missing", "words", "low", "high")
    )
