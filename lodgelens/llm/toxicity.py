"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Features are log-scaled n-gram counts, so an insult has
the same weight in a long text as in a short one. N-grams that are not significantly associated with the label are
the exception: they accumulate in long texts, so their counts are normalised to the mean text length.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.functions.columns import quoted_col
from lodgelens.llm.frames import (
    LookupTable,
    materialize_sample,
    pack,
    materialize,
    unpack,
)
from lodgelens.llm.workers import (
    configure_arrow_batch_size,
    apply_text_udf,
    iter_sub_batches,
    utf8_bytes,
)
from lodgelens.sources import files

TOXICITY_THRESHOLD = 0.5
WINDOW_CHARS = 1 << 18

# Unicode categories for punctuation, separators and control characters, all of which are normalised to a space.
_SEPARATOR_CATEGORIES = "PZC"
_SPACE_CODE_POINT = ord(" ")
_BMP_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B1
_PREFILTER_SHIFT = 12
# Type tag stored in the first field of a serialized MLlib vector.
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the toxicity classifier.

    Training uses at most `max_training_rows` labelled documents, sampled by a seeded hash of their ids.
    An n-gram is selected as a feature if its chi-square statistic against the label is at least `min_chi_square`
    (p is about 1e-6 by default). Non-significant n-grams pad the set to `min_features`, and `max_features` caps it.
    `smoothing` is a document pseudocount per n-gram, and `penalty` is the L2 weight relative to the summed loss.
    """

    max_training_rows: int = 50_000
    ngram_sizes: Sequence[int] = (3, 4, 5, 6)
    min_chi_square: float = 24.0
    min_features: int = 2_000
    max_features: int = 10_000
    smoothing: float = 10.0
    penalty: float = 0.5
    max_iterations: int = 60
    seed: int = 42


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes in ascending order, each with the log-odds that a single occurrence adds to `bias`.

    For texts longer than `usual_bytes`, the counts of features flagged `uncertain` are normalised to that length.
    """

    ngram_sizes: list[int]
    features: list[int]
    uncertain: list[bool]
    usual_bytes: float
    weights: list[float]
    bias: float


class NGramHasher:
    """Hashes character n-grams within word boundaries, including one space on either side of each word."""

    def __init__(self, ngram_sizes: Sequence[int]) -> None:
        self._sizes = ngram_sizes
        characters = map(chr, range(_BMP_SIZE))
        normalised = (
            (
                " "
                if unicodedata.category(char)[0] in _SEPARATOR_CATEGORIES
                else char.lower()[0]
            )
            for char in characters
        )
        self._folded = np.fromiter(map(ord, normalised), np.uint32)

    def distinct(self, text: bytes) -> np.ndarray:
        """Return the distinct n-gram hashes in the text."""
        return _sorted_unique(
            np.concatenate([_sorted_unique(hashes) for hashes in self.windows(text)])
        )

    def windows(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hashes of all n-gram occurrences, one array per window of `WINDOW_CHARS` characters."""
        padded = f" {text.decode(errors='replace')} "
        max_size = max(self._sizes)
        for start in range(0, len(padded), WINDOW_CHARS):
            code_points = np.frombuffer(
                padded[start : start + WINDOW_CHARS + max_size].encode("utf-32-le"),
                np.uint32,
            )
            code_points = np.where(
                code_points < _BMP_SIZE,
                self._folded.take(code_points, mode="clip"),
                code_points,
            )
            hashes = code_points * np.uint32(_HASH_MULTIPLIER)
            within_word = np.ones(len(code_points), bool)
            window_hashes = []
            for size in range(1, max_size + 1):
                if size > 1:
                    hashes = (
                        (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
                    ) * np.uint32(_HASH_MULTIPLIER)
                    within_word = within_word[:-1] & (
                        size == 2 or code_points[size - 2 : -1] != _SPACE_CODE_POINT
                    )
                if size in self._sizes:
                    window_hashes.append(
                        hashes[:WINDOW_CHARS][within_word[:WINDOW_CHARS]]
                    )
            yield np.concatenate(window_hashes)


class ToxicityScorer:
    """Extracts a model's n-gram features from text and scores them."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._reader = NGramHasher(model.ngram_sizes)
        self._features = np.array(model.features, np.uint32)
        self._uncertain = np.array(model.uncertain, bool)
        self._weights = np.array(model.weights)
        # Most n-grams are not features, so prefilter with a lookup table of feature hash prefixes before sorting.
        self._sieve = np.zeros(1 << (32 - _PREFILTER_SHIFT), bool)
        self._sieve[self._features >> _PREFILTER_SHIFT] = True

    def probability(self, text: bytes) -> float:
        """Return the probability that the text is toxic."""
        return math.exp(
            -np.logaddexp(0, -self._model.bias - self._terms(text)[1].sum())
        )

    def vector(self, text: bytes) -> tuple:
        """Return the text's weighted features as the fields of a sparse MLlib vector."""
        return _SPARSE_VECTOR_TYPE, len(self._features), *self._terms(text)

    def _terms(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        candidates = [
            hashes[self._sieve[hashes >> _PREFILTER_SHIFT]]
            for hashes in self._reader.windows(text)
        ]
        hashes, counts = np.unique(np.concatenate(candidates), return_counts=True)
        indices = np.searchsorted(self._features, hashes, side="right") - 1
        is_feature = self._features[indices] == hashes
        indices = indices[is_feature].astype(np.int32)
        length_scale = np.where(
            self._uncertain[indices],
            min(1, self._model.usual_bytes / max(len(text), 1)),
            1,
        )
        return (
            indices,
            np.log2(1 + counts[is_feature] * length_scale) * self._weights[indices],
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on documents labelled 0 or 1 in `labels`. Features come from the text only.

    Labels with a null id or value are ignored, and a document with conflicting labels is treated as toxic.
    Examples are deduplicated by text and label. If either class is missing, the model predicts a constant
    score: the fraction of toxic examples, smoothed with pseudocounts of one toxic and two non-toxic examples.
    """
    examples = materialize(
        _build_training_examples(docs, labels, settings, doc_id, text, label)
    )
    mean_bytes_expr = F.zeroifnull(F.avg(F.octet_length("text")))
    num_toxic, num_examples, mean_bytes = examples.agg(
        F.count_if("label"), F.count("*"), mean_bytes_expr
    ).first()
    ngrams = (
        _select_ngram_features(examples, num_toxic, num_examples - num_toxic, settings)
        if 0 < num_toxic < num_examples
        else []
    )
    nb_model = ToxicityModel(
        ngram_sizes=list(settings.ngram_sizes),
        features=[ngram.hash for ngram in ngrams],
        uncertain=[ngram.chi_square < settings.min_chi_square for ngram in ngrams],
        usual_bytes=mean_bytes,
        weights=[ngram.ratio for ngram in ngrams],
        bias=math.log((num_toxic + 1) / (num_examples - num_toxic + 2)),
    )
    if not ngrams:
        return nb_model

    feature_vector = apply_text_udf(
        F.col("text"), VectorUDT(), lambda: ToxicityScorer(nb_model).vector
    )
    training_data = examples.select(
        F.col("label").cast("double"), feature_vector.alias("features")
    )
    # Standardisation would undo the scaling by the log-count ratios.
    estimator = LogisticRegression(
        regParam=settings.penalty / num_examples,
        standardization=False,
        maxIter=settings.max_iterations,
    )
    lr_model = estimator.fit(materialize(training_data))
    return replace(
        nb_model,
        weights=(lr_model.coefficients.toArray() * nb_model.weights).tolist(),
        bias=lr_model.intercept,
    )


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add the full text's toxicity `score` (0 to 1) and `predicted`, which is 1 if `score` >= `TOXICITY_THRESHOLD`.

    Null or empty text is scored using only the model's bias. All rows are preserved, including duplicates, and
    empty input returns an empty DataFrame. Existing columns with these names are overwritten. No shuffle is required.
    """
    probability = apply_text_udf(
        quoted_col(text), "double", lambda: ToxicityScorer(model).probability
    )
    return docs.withColumns(
        {
            "score": probability,
            "predicted": (probability >= TOXICITY_THRESHOLD).cast("int"),
        }
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Filter out documents that `score` predicts to be toxic, leaving the columns unchanged."""
    return unpack(
        score(pack(docs, text=quoted_col(text)), model).filter("predicted = 0")
    )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model as a single JSON file."""
    files.write_json(spark, path, asdict(model))


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model stored by `save_model`."""
    fields = files.read_json(spark, path)
    if fields is None:
        raise MissingInputError(f"No saved toxicity model at {path}.")
    return ToxicityModel(**fields)


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings,
    doc_id: str,
    text: str,
    label: str,
) -> DataFrame:
    doc_labels = labels.select(
        quoted_col(doc_id).alias("id"), quoted_col(label).cast("boolean").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels = LookupTable.measure(
        materialize_sample(doc_labels, settings.max_training_rows, settings.seed)
    )
    labelled_docs = sampled_labels.join_to(
        docs.select(quoted_col(doc_id).alias("id"), quoted_col(text).alias("text")),
        ["id"],
    )
    return labelled_docs.select(
        "text", "label", F.md5("text").alias("digest")
    ).dropDuplicates(["digest", "label"])


def _select_ngram_features(
    examples: DataFrame, num_toxic: int, num_non_toxic: int, settings: TrainingSettings
) -> list[Row]:
    """Select n-gram features by chi-square and return them sorted by `hash`.

    `ratio` is the log ratio of an n-gram's smoothed document frequency in toxic versus non-toxic examples.
    """
    ngram_sizes = settings.ngram_sizes

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = NGramHasher(ngram_sizes)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for label in (False, True):
                for texts in iter_sub_batches(
                    [compress(batch["text"], labels == label)]
                ):
                    hashes, counts = np.unique(
                        np.concatenate(list(map(hasher.distinct, texts))),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "hash": hashes.astype(np.int64),
                            "toxic": counts * label,
                            "texts": counts,
                        }
                    )

    configure_arrow_batch_size(examples.sparkSession)
    partial_counts = examples.select(
        utf8_bytes(F.col("text")).alias("text"), "label"
    ).mapInArrow(count_doc_frequencies, "hash long, toxic long, texts long")
    prior = num_toxic / (num_toxic + num_non_toxic)
    toxic_doc_freq = F.sum("toxic")
    doc_freq = F.sum("texts")
    chi_square = F.try_divide(
        F.pow(toxic_doc_freq - doc_freq * prior, 2),
        doc_freq * (1 - doc_freq / (num_toxic + num_non_toxic)) * prior * (1 - prior),
    )
    toxic_rate = (toxic_doc_freq + settings.smoothing * prior) / num_toxic
    non_toxic_rate = (
        doc_freq - toxic_doc_freq + settings.smoothing * (1 - prior)
    ) / num_non_toxic
    top_ngrams = (
        partial_counts.groupBy("hash")
        .agg(
            chi_square.alias("chi_square"),
            F.log(toxic_rate / non_toxic_rate).alias("ratio"),
        )
        .filter("chi_square > 0")
        .orderBy(F.desc("chi_square"), "hash")
        .take(settings.max_features)
    )
    num_significant = sum(
        ngram.chi_square >= settings.min_chi_square for ngram in top_ngrams
    )
    return sorted(top_ngrams[: max(num_significant, settings.min_features)])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. Sorting is several times faster than `np.unique`'s hash table at this array size."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
