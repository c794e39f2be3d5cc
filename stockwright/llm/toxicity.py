"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The main features come from a lexicon learned from the same labels as the trees. To avoid target leakage, the labelled
texts are split into folds, and each text gets out-of-fold features from the lexicon version that excludes its fold.
One fold is held out from tree training for calibration.
Each near-duplicate group shares one fold and the weight of a single example, and counts once per term. This uses every
text without overfitting to the vocabulary or length of a heavily duplicated page.
"""

import warnings
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from stockwright.llm.batches import to_list_array, text_batch_slices, to_numpy
from stockwright.llm.columns import text_or_empty, unique_column_name
from stockwright.llm.labelled import min_shingle_hash, labelled_sample
from stockwright.llm.toxicity_features import (
    STRENGTHS,
    Lexicon,
    dense_features,
    term_counts,
)
from stockwright.operators.joins import union_by_name
from stockwright.sources.workspace import enable_checkpoints, materialize

FOLDS = 5
FULL_LEXICON_VERSION = FOLDS
CALIBRATION_FOLD = 0
# z-score for the one-sided 95% confidence bound on the fraction of a term's occurrences that are in toxic texts.
CONFIDENCE_Z = 1.645
# Abusive text is often repetitive, so cap term frequency to stop any single text from making a term look toxic.
MAX_TERM_FREQUENCY = 3
# Isotonic regression produces many tied scores. Blend in the raw probability at this weight to preserve the ranking.
TIE_BREAK = 0.01
BOOSTING_PARAMS = {
    "stepSize": 0.2,
    "maxBins": 128,
    "featureSubsetStrategy": "0.5",
    "weightCol": "weight",
}
MIN_GROUPS_PER_LEAF = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Without ``trees``, which need both classes to train, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_labelled: int = 40_000,
        max_terms: int = 50_000,
        rounds: int = 25,
        depth: int = 3,
        seed: int = 42,
    ) -> Self:
        """Train on the full text of at most ``max_labelled`` labelled documents; a label above 0 means toxic.

        See :func:`labelled_sample` for null and duplicate handling; empty input gives a model that scores 0. Every task
        holds the lexicon in memory, so it is capped at the ``max_terms`` strongest terms, with a warning if truncated.
        """
        sample_df = labelled_sample(
            docs, labels, label=label, key=key, text=text, limit=max_labelled
        )
        sample_df = materialize(
            sample_df.withColumn("family", min_shingle_hash("text"))
        ).withColumns(
            {
                "label": (col("label") > 0).cast("double"),
                "fold": pmod(F.hash("family"), lit(FOLDS)),
            }
        )
        is_train = col("fold") != CALIBRATION_FOLD
        group_count_expr = count_distinct(when(is_train, col("family")), "label")
        has_both_classes = count_distinct(when(is_train, col("label"))) == 2
        base_rate, num_groups, can_train = sample_df.agg(
            avg("label"), group_count_expr, has_both_classes
        ).first()
        if not can_train:
            return cls(base_rate or 0.0)

        lexicon = _learn_lexicon(sample_df, max_terms)
        features_df = materialize(
            sample_df.withColumn(
                "features", _features(lexicon, "text", col("fold"))
            ).drop("text")
        )
        # The bounded, now numeric sample fits in one partition. Sorting it makes training reproducible on any cluster.
        weight = 1 / count("*").over(Window.partitionBy("family", "label"))
        weighted_df = (
            features_df.coalesce(1)
            .withColumn("weight", weight)
            .sortWithinPartitions("family", "label", "digest")
        )
        enable_checkpoints(docs.sparkSession)
        gbt = GBTClassifier(
            maxIter=rounds, maxDepth=depth, seed=seed, **BOOSTING_PARAMS
        )
        min_leaf_fraction = min(MIN_GROUPS_PER_LEAF / (num_groups + 1), 0.49)
        gbt_model = gbt.setMinWeightFractionPerNode(min_leaf_fraction).fit(
            weighted_df.where(is_train)
        )

        holdout_df = _with_probability(
            gbt_model, weighted_df.where(~is_train), "features"
        ).select("features", "label")
        # Add the endpoints (0, 0) and (1, 1) so that the calibration curve is defined even if the fold has one class.
        endpoints_df = docs.sparkSession.range(0, 2, 1, 1).select(
            *[col("id").cast("double")] * 2
        )
        return cls(
            base_rate,
            lexicon,
            gbt_model,
            IsotonicRegression().fit(holdout_df.union(endpoints_df)),
        )

    def score(
        self, docs: DataFrame, *, text: str = "text", into: str = "toxicity"
    ) -> DataFrame:
        """Add the calibrated probability, from 0 to 1, that each row's full text is toxic.

        The score depends only on the text, so identical texts score the same. Empty and null texts are also scored,
        long texts are not truncated, and empty input gives empty output.
        """
        if self.trees is None:
            return docs.withColumn(into, lit(self.base_rate))
        raw_col = unique_column_name(docs, f"{into}_raw")
        calibrated_col = unique_column_name(docs, f"{into}_calibrated")
        features_df = docs.withColumn(
            raw_col, _features(self.lexicon, text, lit(FULL_LEXICON_VERSION))
        )
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        scored_df = calibration.transform(
            _with_probability(self.trees, features_df, raw_col)
        )
        score = (1 - TIE_BREAK) * col(calibrated_col) + TIE_BREAK * col(raw_col)
        return scored_df.withColumn(into, score).drop(raw_col, calibrated_col)


def _learn_lexicon(sample_df: DataFrame, max_terms: int) -> Lexicon:
    @arrow_udf("array<struct<term: string, uses: long>>")
    def term_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [term_counts(texts[batch]) for batch in text_batch_slices(texts)]
        )

    def compute_strength(version: int) -> Column:
        term_freq = when(col("fold") != version, least("uses", lit(MAX_TERM_FREQUENCY)))
        lower_bound = _wilson_lower_bound(
            F.sum(term_freq * col("label")), F.sum(term_freq)
        )
        return when(count_if(term_freq * col("label") > 0) > 1, lower_bound).otherwise(
            0.0
        )

    group_cols = ["family", "fold", "label"]
    exploded_terms = inline(term_counts_udf("text"))
    duplicate_groups = broadcast(
        sample_df.groupBy(*group_cols).count().where("count > 1")
    )
    singleton_df, duplicate_df = (
        sample_df.join(duplicate_groups, group_cols, how).select(
            *group_cols, exploded_terms
        )
        for how in ("left_anti", "left_semi")
    )
    terms_df = materialize(
        union_by_name(
            [
                singleton_df,
                duplicate_df.groupBy(*group_cols, "term").agg(
                    F.max("uses").alias("uses")
                ),
            ]
        )
        .groupBy("term")
        .agg(
            array(*[compute_strength(version) for version in range(FOLDS + 1)]).alias(
                "strengths"
            )
        )
        .where(array_max("strengths") >= STRENGTHS[0])
    )
    if (num_terms := terms_df.count()) > max_terms:
        warnings.warn(
            f"the lexicon keeps {max_terms} of {num_terms} terms; raise max_terms to keep all",
            stacklevel=3,
        )
    top_terms = (
        terms_df.orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    strengths = np.array([row.strengths for row in top_terms], np.float32).reshape(
        -1, FOLDS + 1
    )
    return Lexicon([row.term for row in top_terms], strengths)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = CONFIDENCE_Z * sqrt(
        zeroifnull(try_divide(successes * (trials - successes), trials))
        + CONFIDENCE_Z**2 / 4
    )
    return (successes + CONFIDENCE_Z**2 / 2 - margin) / (trials + CONFIDENCE_Z**2)


def _features(lexicon: Lexicon, text: str, lexicon_version: Column) -> Column:
    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array, versions: pa.Array) -> pa.Array:
        feature_batches = (
            dense_features(texts[batch], to_numpy(versions[batch]), lexicon)
            for batch in text_batch_slices(texts)
        )
        matrix = np.vstack(
            [np.column_stack(list(features.values())) for features in feature_batches]
        )
        return to_list_array(matrix.ravel(), np.full(*matrix.shape))

    return array_to_vector(features_udf(text_or_empty(text), lexicon_version))


def _with_probability(
    gbt_model: GBTClassificationModel, df: DataFrame, features_col: str
) -> DataFrame:
    """Replace the feature vectors in ``features_col`` with the predicted probability of the toxic class."""
    prob_col = unique_column_name(df, "probabilities")
    model = (
        gbt_model.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(prob_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return (
        model.transform(df)
        .withColumn(features_col, vector_to_array(col(prob_col))[1])
        .drop(prob_col)
    )
