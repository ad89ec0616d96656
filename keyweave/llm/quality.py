"""Score document quality with a sparse rule ensemble over text statistics."""

from pyspark.sql import DataFrame

from keyweave.llm.rules import RuleEnsemble, fit_rules
from keyweave.llm.tables import sample_labelled_docs
from keyweave.llm.text_statistics import STATISTICS, text_statistics


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, penalty: float = 0.5
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents labelled 0 or 1.

    ``labels`` has ``doc_id`` and ``label``; null labels are ignored and duplicate rows count once.
    A higher ``penalty`` selects fewer rules; print the model to list them. With a single class,
    every text scores the smoothed base rate. With no labels, every text scores 0.5.
    """
    stats = text_statistics(sample_labelled_docs(docs, labels, max_examples), "label")
    sample = stats.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, sample["label"].to_numpy(), penalty=penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the text statistics for each input row.

    The score depends only on the text, and a null text is treated as empty. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return text_statistics(docs).select(
        "doc_id", model.chance().alias("score"), *STATISTICS
    )
