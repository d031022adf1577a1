"""Language identification using Bayesian fusion of four signals.

The posterior P(language | document) is proportional to:

    P(text | language) P(declared | language) P(suffix | language) P(language | host)

The text likelihood comes from a naive Bayes model of byte trigrams. The reliability of the two hints, the language
declared in the markup and the URL's country-code TLD (``suffix``), is estimated from their agreement with the text
model across the corpus. The host prior is the language distribution of the host's other documents, shrunk toward the
domain and corpus distributions.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    contains,
    count,
    create_map,
    exp,
    get,
    isnotnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    size,
    trim,
    when,
    xxhash64,
)

from webevents.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_chunks,
)
from webevents.llm.priors import extract_host, with_site_priors
from webevents.llm.steps import (
    ROW_KEY,
    Store,
    join_results,
    checkpoint_table,
    row_key,
    scratch_tables,
)

UNDETERMINED = "und"

TRIGRAM_BITS = 16

# Each byte appears in three trigrams, so summing their log-likelihoods counts it three times.
CHUNK_OVERLAP = 3

# A text is undetermined if less than this fraction of its trigrams was seen in training for the top-scoring language.
MIN_KNOWN_TRIGRAM_RATIO = 0.5

# Prior accuracy of each hint, as a pseudo-count of correct hints out of ten documents.
HINT_WEIGHTS = {"declared": 9, "suffix": 7}

# Country-code TLDs whose sites are mostly in one language.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
# Match the last two labels of a host, or three under a generic second-level domain such as co.uk.
DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hashed trigram counts for each of the ``languages``. Uses half a megabyte per language."""

    languages: tuple[str, ...]
    counts: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's per-language log-likelihoods, shifted to a maximum of zero; empty if no language fits."""
        trigrams, row_indices = _hash_trigrams(texts)
        if not self.languages:
            return to_list_array(np.zeros(0), np.zeros(len(texts) + 1, int))
        smoothed = (
            self.counts
            + self.counts.sum(axis=1, keepdims=True) * 0.01 / self.counts.shape[1]
        )
        log_probs = (
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / CHUNK_OVERLAP
        )
        scores = np.column_stack(
            [np.bincount(row_indices, row[trigrams], len(texts)) for row in log_probs]
        ).astype(float)
        n_known = np.bincount(
            row_indices,
            (self.counts > 0)[scores.argmax(axis=1)[row_indices], trigrams],
            len(texts),
        )
        is_identified = (n_known > 0) & (
            n_known
            >= MIN_KNOWN_TRIGRAM_RATIO * np.bincount(row_indices, minlength=len(texts))
        )
        relative_scores = scores - scores.max(axis=1, keepdims=True)
        return to_list_array(
            relative_scores[is_identified].ravel(),
            lengths_to_offsets(is_identified) * len(self.languages),
        )


def train_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    examples_per_language: int = 2_000,
) -> LanguageModel:
    """Train a trigram model on a hash-based sample of about ``examples_per_language`` full texts per language.

    Rows with no label or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.select(
        lower(trim(label_column)).alias("lang"), col(text_column).alias("text")
    ).filter(col("lang") != "")
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    sample_fractions = create_map(
        *(
            lit(x)
            for lang, n in doc_counts.items()
            for x in (lang, examples_per_language / n)
        )
    )
    sample_hash = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)
    examples = labelled.filter(
        sample_hash < sample_fractions.cast("map<string, double>")[col("lang")]
    ).dropna()
    partial_counts = examples.mapInArrow(
        _count_trigrams, "lang string, trigram long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, language_indices = np.unique(
        totals["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
    counts[language_indices, totals["trigram"].to_numpy()] = totals["n"].to_numpy()
    return LanguageModel(tuple(languages), counts)


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language code from a page's ``html`` element, without the region; empty if none is declared."""
    return when(
        contains(html, lit("<")), lower(regexp_extract(html, HTML_LANG_PATTERN, 1))
    ).otherwise("")


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    url_or_host: Column | str,
    declared_language: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return one prediction per input row, with its id, ``language``, ``confidence`` and a ``keep`` flag.

    ``declared_language`` is a language code. Hints from it and from ``url_or_host`` are ignored if they are null or map
    to no language in the model. Rows without a host are grouped as a single host. A text that is null, has no letters
    or fits no language is labelled ``und`` with zero confidence. Ties are broken alphabetically by language. Duplicate
    rows are counted individually. ``keep`` is true if the language is in ``wanted`` (any by default) and the confidence
    is at least ``min_confidence``.
    """
    host = extract_host(url_or_host)
    languages = lit(list(model.languages)).cast("array<string>")
    language_by_tld = create_map(
        *(
            lit(x)
            for lang, tlds in TLDS_BY_LANGUAGE.items()
            for tld in tlds.split()
            for x in (tld, lang)
        )
    )
    hints = {
        "declared": lower(declared_language),
        "suffix": language_by_tld[regexp_extract(host, r"\.([a-z]{2})$", 1)],
    }
    features = docs.select(
        row_key(id_column, text_column),
        monotonically_increasing_id().alias("serial"),
        coalesce(nullif(regexp_extract(host, DOMAIN_PATTERN, 1), lit("")), host).alias(
            "domain"
        ),
        host.alias("host"),
        map_texts(model.log_likelihoods, "array<double>", text_column).alias(
            "likelihoods"
        ),
        *(
            coalesce(array_position(languages, hint) - 1, lit(-1)).alias(name)
            for name, hint in hints.items()
        ),
    )
    with scratch_tables(docs.sparkSession) as store:
        scored = store(features).withColumn("scores", col("likelihoods"))
        if len(model.languages) > 1:
            scored = _compute_log_posteriors(scored, len(model.languages), store)
        is_identified = size("scores") > 0
        max_score = array_max("scores")
        language = when(
            is_identified, languages[array_position("scores", max_score) - 1]
        ).otherwise(UNDETERMINED)
        confidence = when(is_identified, 1 / _sum_exp("scores", max_score)).otherwise(
            0.0
        )
        keep = (
            is_identified
            & (confidence >= min_confidence)
            & (wanted is None or language.isin(*wanted))
        )
        predictions = scored.select(
            col(ROW_KEY)["id"], language, confidence, keep, ROW_KEY
        )
        return checkpoint_table(
            predictions.toDF(id_column, "language", "confidence", "keep", ROW_KEY)
        )


def filter_by_language(
    docs: DataFrame,
    predictions: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the ``docs`` flagged ``keep`` in ``predictions``, with the predicted language in ``language_column``."""
    accepted = (
        predictions.filter("keep")
        .groupBy(ROW_KEY)
        .agg(F.min("language").alias("language"))
    )
    joined, result_column = join_results(
        docs, row_key(id_column, text_column), accepted
    )
    return (
        joined.filter(isnotnull(result_column))
        .withColumn(language_column, col(result_column)["language"])
        .drop(result_column)
    )


def _compute_log_posteriors(df: DataFrame, n_languages: int, store: Store) -> DataFrame:
    """Set ``scores`` to the log posterior of each language, up to a constant."""
    is_identified = size("likelihoods") > 0
    prob_columns = [f"share_{i}" for i in range(n_languages)]
    df = df.withColumn("total", _sum_exp("likelihoods", lit(0.0)))

    def get_text_probability(language_index: Column | int) -> Column:
        return when(
            is_identified, exp(get("likelihoods", language_index)) / col("total")
        )

    def estimate_hint_accuracy(hint: str) -> Column:
        agreement = get_text_probability(col(hint).cast("int"))
        return (coalesce(F.sum(agreement), lit(0.0)) + HINT_WEIGHTS[hint]) / (
            count(agreement) + 10
        )

    # A hint with accuracy p gives its language a likelihood ratio of p / ((1 - p) / (n - 1)) over any other.
    accuracies = df.agg(*map(estimate_hint_accuracy, HINT_WEIGHTS)).first()
    log_ratios = {
        hint: np.log(p * (n_languages - 1) / (1 - p))
        for hint, p in zip(HINT_WEIGHTS, accuracies)
    }

    df = df.withColumns(
        {
            prob_column: get_text_probability(i)
            for i, prob_column in enumerate(prob_columns)
        }
    )
    scores = [
        col("likelihoods")[i]
        + log(f"prior_{prob_column}")
        + sum(
            when(col(hint) == i, float(log_ratio)).otherwise(0.0)
            for hint, log_ratio in log_ratios.items()
        )
        for i, prob_column in enumerate(prob_columns)
    ]
    df = with_site_priors(df, ["domain", "host"], prob_columns, store)
    return df.withColumn(
        "scores", when(is_identified, array(*scores)).otherwise(col("likelihoods"))
    )


def _sum_exp(array_column: str, shift: Column) -> Column:
    return aggregate(array_column, lit(0.0), lambda acc, x: acc + exp(x - shift))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each trigram centred on a letter byte. Non-letter ASCII counts as a space."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    letters = np.where(
        ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80), data, 0
    ).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    centre_is_letter = letters[1:-1] > 0
    hashes = codes[centre_is_letter] * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)
    return (
        hashes.astype(np.int64),
        offsets_to_row_indices(offsets)[1:-1][centre_is_letter],
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                counts[lang] = counts.get(lang, 0) + np.bincount(
                    _hash_trigrams(texts)[0], minlength=1 << TRIGRAM_BITS
                )
    for lang, lang_counts in counts.items():
        trigrams = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            [
                pa.array([lang] * len(trigrams), pa.string()),
                trigrams,
                lang_counts[trigrams],
            ],
            ["lang", "trigram", "n"],
        )
