"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import (
    hash_ngrams,
    hash_words,
    sanitize_text,
    with_text_columns,
    iter_word_slices,
)
from trailmill.llm.spreading import settle
from trailmill.llm.toxicity_features import ABUSIVE_WORDS, measure
from trailmill.llm.toxicity_lexicon import learn_cues
from trailmill.plans.frames import aggregate, union_all
from trailmill.plans.skew import broadcast_if_small

# Folds are assigned per near-duplicate group. Fold 0 is held out to calibrate the trees trained on the rest.
_N_FOLDS = 5
_EXAMPLES_PER_TASK = 20_000
# Isotonic regression has flat segments. Blending in the raw score preserves the trees' ranking within each.
_RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. `trees` is None if there were no training examples."""

    measure: Callable[[pa.Array], list]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        abusive_words: Sequence[str] = ABUSIVE_WORDS,
        n_trees: int = 15,
        max_depth: int = 3,
    ) -> Self:
        """Train on `docs` (`doc_id, text`) and `labels` (`doc_id, toxic`), where `toxic` is 0 or 1.

        At most `max_examples` labelled documents are sampled by id hash. Other label values, including null,
        are ignored; a document with several labels counts once and is toxic if any is 1. The lexicon combines
        `abusive_words` with the words and stems from `learn_cues`. Each example's features use an out-of-fold
        lexicon to avoid target leakage, so cues behave in training as they will on unseen texts.
        """
        doc_labels = aggregate(
            labels.where("toxic IN (0, 1)"), ["doc_id"], "int(max(toxic)) AS label"
        )
        doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        downsampled = doc_labels.where(
            f"pmod(xxhash64(doc_id), {max(doc_labels.count(), 1)}) < {max_examples}"
        )
        sampled_labels = downsampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        examples = docs.select("doc_id", sanitize_text()).join(
            broadcast_if_small(sampled_labels, max_examples), "doc_id"
        )
        examples = with_text_columns(
            examples.distinct(), _compute_near_duplicate_keys, "family BIGINT"
        )
        examples = examples.selectExpr(
            "*", f"pmod(xxhash64(family), {_N_FOLDS}) AS fold"
        )
        examples = settle(examples.sortWithinPartitions("fold"))

        # Drop near-duplicates, or many copies of one toxic text would make all its rare words look abusive.
        representatives = aggregate(
            examples, ["family", "label"], "min(doc_id) AS doc_id"
        )
        deduplicated = examples.join(
            broadcast_if_small(representatives, max_examples), "doc_id", "left_semi"
        )
        seed_words = pa.array(abusive_words, pa.string())
        lexicons = learn_cues(deduplicated.select("text", "label", "fold"), _N_FOLDS)
        *fold_featurizers, featurizer = (
            partial(measure, listed=seed_words, **lexicon._asdict())
            for lexicon in lexicons
        )
        folds = (
            _with_features(examples.where(f"fold = {fold}"), fn)
            for fold, fn in enumerate(fold_featurizers)
        )
        features_df = settle(union_all(folds).drop("text"))
        train_df = features_df.where("fold > 0")
        n_train = train_df.count()
        if not n_train:
            return cls(featurizer)
        train_df = train_df.repartition(
            n_train // _EXAMPLES_PER_TASK + 1
        ).sortWithinPartitions("doc_id")
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.2,
            minInstancesPerNode=3,
            seed=1,
        )
        trees = classifier.fit(train_df)
        return cls(
            featurizer,
            trees,
            _calibrate(_with_raw_score(features_df.where("fold = 0"), trees)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the full, untruncated `text` would be labelled toxic.

        The score depends only on the text, so identical texts score the same. Null text is treated as empty.
        All rows and other columns are preserved. A model fitted without examples scores every text 0.
        """
        if self.trees is None:
            return docs.drop("score").withColumn("score", F.lit(0.0))
        features_df = _with_features(
            docs.drop("score").select("text", F.struct("*").alias("original")),
            self.measure,
        )
        score_expr = f"least({1 - _RAW_SCORE_WEIGHT}D * calibrated + {_RAW_SCORE_WEIGHT}D * raw_score, 1D) AS score"
        return self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        ).selectExpr("original.*", score_expr)


def _calibrate(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit the calibration curve. Anchors at (0, 0) and (1, 1) prevent a flat fit on small or single-class data."""
    anchors = scored.sparkSession.sql(
        "VALUES (0D, 0), (1D, 1) AS ends(raw_score, label)"
    )
    points = scored.select(*anchors.columns).unionByName(anchors)
    return IsotonicRegression(featuresCol="raw_score", predictionCol="calibrated").fit(
        points
    )


def _compute_near_duplicate_keys(texts: pa.Array) -> list[np.ndarray]:
    """Return a key that near-duplicates usually share: the XOR of a text's min and max word 5-gram hashes."""
    keys = np.zeros(len(texts), np.int64)
    min_max = np.zeros((len(texts), 2), np.int64)
    for rows, words, _ in iter_word_slices(texts, overlap=4):
        for row, word_hashes in enumerate(
            np.split(hash_words(words.items), words.bounds[1:-1]), rows.start
        ):
            hashes = np.concatenate(
                [min_max[row], hash_ngrams(word_hashes, 5).view(np.int64)]
            )
            # A slice's trailing n-grams are truncated, so they count only if the text also ends there.
            complete_hashes = hashes[: max(len(hashes) - 4, 2)]
            keys[row], min_max[row] = hashes.min() ^ hashes.max(), (
                complete_hashes.min(),
                complete_hashes.max(),
            )
    return [keys]


def _with_features(
    docs: DataFrame, featurizer: Callable[[pa.Array], list]
) -> DataFrame:
    return with_text_columns(docs, featurizer, "features ARRAY<DOUBLE>").withColumn(
        "features", array_to_vector("features")
    )


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
