"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression scores surface features of the text: character class ratios and n-gram repetition. That evidence
is combined with a prior estimated from the other documents with the same host and path. Sites with few documents are
shrunk toward their host and the whole corpus, with the shrinkage strength estimated from how similar sites are.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from webevents.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    flatten_list_array,
    map_texts,
    offsets_to_row_indices,
)
from webevents.llm.priors import with_site_priors
from webevents.llm.steps import ROW_KEY, checkpoint_table, row_key, scratch_tables
from webevents.llm.words import hash_shingles, hash_whitespace_tokens

# ASCII character classes whose ratios are used as features. All other bytes, including lowercase, form the baseline.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
REPEAT_NGRAM_SIZES = (1, 3)
N_FEATURES = 2 * (len(CHARACTER_CLASSES) + len(REPEAT_NGRAM_SIZES) + 1)

NEWTON_ITERATIONS = 30


@dataclass(frozen=True)
class QualityModel:
    """Linear model that maps text features to the log-likelihood ratio of good versus bad quality."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    bias: float = 0.0
    base_log_odds: float = 0.0

    def evidence(self, features: Column) -> Column:
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )


def extract_document_features(
    docs: DataFrame,
    host: Column | str,
    path: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Checkpoint each row's host, path and text features, so training and scoring share one scan of the text."""
    features = map_texts(_extract_text_features, "array<double>", text_column)
    features_df = docs.select(
        row_key(id_column, text_column),
        host,
        path,
        features,
        monotonically_increasing_id(),
    )
    return checkpoint_table(
        features_df.toDF(ROW_KEY, "host", "path", "features", "serial")
    )


def train_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    most_examples: int = 50_000,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Fit the classifier on at most ``most_examples`` labelled documents, sampled by row key hash.

    Labels are 1 for good and 0 for bad; nulls are ignored and duplicates are averaged. ``l2_penalty`` is the
    regularization strength. Unless both classes are present, the model returns zero evidence for every text.
    """
    targets = (
        labels.groupBy(col(id_column).alias("id"))
        .agg(avg(col(label_column).cast("double")).alias("good"))
        .dropna()
    )
    examples = features_df.filter(size("features") > 0).join(
        targets, col(ROW_KEY)["id"] == col("id")
    )
    candidates = examples.select(xxhash64(ROW_KEY).alias("draw"), "features", "good")
    # Pre-filter by hash quantile so that each task does not send a full sample to the task that applies the limit.
    fraction = min(1.0, most_examples / max(candidates.count(), 1))
    if fraction < 1:
        candidates = candidates.filter(col("draw") <= int((2 * fraction - 1) * 2**63))
    sample = candidates.orderBy("draw").limit(most_examples).toArrow()
    return _fit_logistic_regression(
        flatten_list_array(sample["features"])[0].reshape(-1, N_FEATURES),
        sample["good"].to_numpy(),
        l2_penalty,
    )


def score_quality(
    features_df: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the quality probabilities and a ``keep`` flag for each input row.

    ``text_score`` uses only the text, ``site_prior`` uses the other documents with the same host and path, and
    ``quality_score`` combines both. A null text or one without words scores zero and does not affect the site prior.
    Rows with a null host or path are grouped as one site, and duplicate rows are counted once per occurrence.
    """
    evidence = when(size("features") > 0, model.evidence(col("features")))
    df = features_df.withColumn("evidence", evidence).drop("features")
    text_log_odds = col("evidence") + model.base_log_odds
    with scratch_tables(features_df.sparkSession) as store:
        df = store(
            df.withColumns(
                {"good": _sigmoid(text_log_odds), "bad": _sigmoid(-text_log_odds)}
            )
        )
        df = with_site_priors(df, ["host", "path"], ["good", "bad"], store)
        score = coalesce(
            _sigmoid(col("evidence") + log("prior_good") - log("prior_bad")), lit(0.0)
        )
        scored = df.select(
            col(ROW_KEY)["id"].alias(id_column),
            (score >= threshold).alias("keep"),
            score.alias("quality_score"),
            coalesce("good", lit(0.0)).alias("text_score"),
            col("prior_good").alias("site_prior"),
            ROW_KEY,
        )
        return checkpoint_table(scored)


def _extract_text_features(texts: pa.Array) -> pa.ListArray:
    """Compute character class and repetition ratios, their square roots, and length features (empty if no words)."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    (data, offsets), n_classes = flatten_to_bytes(texts), len(CHARACTER_CLASSES) + 1
    class_freqs = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    class_freqs = (
        class_freqs.reshape(-1, n_classes)[:, 1:]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words, word_offsets = hash_whitespace_tokens(texts)
    n_words = np.diff(word_offsets)
    ratios = np.column_stack(
        [
            class_freqs,
            *(
                _duplicate_fraction(*hash_shingles(words, word_offsets, n))
                for n in REPEAT_NGRAM_SIZES
            ),
        ]
    )
    features = np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(n_words), 1 / np.sqrt(1 + n_words)]
    )
    return to_list_array(
        features[n_words > 0].ravel(),
        np.concatenate([[0], np.cumsum(n_words > 0)]) * N_FEATURES,
    )


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    pairs = np.sort(
        offsets_to_row_indices(offsets) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    duplicate_counts = np.bincount(
        pairs[1:][np.diff(pairs) == 0] >> 40, minlength=len(offsets) - 1
    )
    return duplicate_counts / np.maximum(np.diff(offsets), 1)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> QualityModel:
    """Fit an L2-regularized logistic regression on standardized features using Newton's method."""
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return QualityModel(base_log_odds=base_log_odds)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (
            predicted * (1 - predicted)
        ) @ inputs + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, inputs.T @ (labels - predicted) - l2_penalty * weights
        )
    coefs = weights[:-1] / scale
    return QualityModel(
        tuple(coefs.tolist()),
        float(weights[-1] - coefs @ mean) - base_log_odds,
        base_log_odds,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
