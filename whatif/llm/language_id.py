"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission scores come from its character n-grams, affixes and lexicon membership. Learned
transition scores add context, so an ambiguous word takes the language of its neighbours while real
language switches are still detected. Forward-backward computes each word's marginal probabilities,
which are averaged to predict the language of the whole text.

Labels are only available per document, so code-switched training data is synthesized by
concatenating word spans from documents in different languages.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whatif.llm.corpus import valid_utf8_text, read_table, text_or_empty
from whatif.llm.crf import forward_backward, loss_gradients
from whatif.llm.tasks import lengths_to_offsets, iter_chunks
from whatif.llm.word_features import TokenizedTexts, split_words, extract_word_features

UNDETERMINED = "und"

# Limits the broadcast model's size: each language needs 1 MB of weights at 18 feature bits.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"

_WORDS_PER_SEQUENCE = 48
_WORDS_PER_STEP = 64 * _WORDS_PER_SEQUENCE
_EMISSION_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_MIN_LEXICON_COUNT = 2

# Inference runs on chunks of about this many bytes divided by the number of languages.
_CHUNK_BUDGET = 8 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and training parameters for the language model.

    Training uses at most ``max_documents`` labelled documents, with an equal quota per language.
    Each contributes an excerpt of at most ``excerpt_chars`` from a seeded random offset. Sampled
    spans average ``mean_run_words`` words, and AdaGrad runs for ``steps`` steps.
    """

    max_documents: int = 2000
    excerpt_chars: int = 1000
    mean_run_words: int = 20
    steps: int = 150
    feature_bits: int = 18
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. ``weights`` has one row per language and one column per feature."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray
    feature_bits: int

    def features(
        self, words: TokenizedTexts
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        return extract_word_features(words, self.lexicons, self.feature_bits)

    def emissions(self, words: TokenizedTexts, features: Iterable[tuple]) -> np.ndarray:
        """Compute the emission score of each word for each language."""
        scores = np.zeros((len(self.languages), words.n_entries), np.float32)
        for entry_ids, feature_ids in features:
            for lang_scores, lang_weights in zip(scores, self.weights):
                lang_scores += np.bincount(
                    entry_ids, lang_weights[feature_ids], words.n_entries
                )
        return np.ascontiguousarray(scores.T)[words.entries]


def _sample_excerpts(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> list[tuple[str, str]]:
    """Collect a bounded sample of (language, excerpt) pairs, independent of partitioning."""
    text = text_or_empty()
    labelled_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string").alias("lang"),
        text.alias("text"),
        F.xxhash64(F.lit(settings.seed), F.col("doc_id").cast("string"), text).alias(
            "draw"
        ),
    )
    counts = labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > min(MAX_LANGUAGES, settings.max_documents):
        raise ValueError(
            f"over {min(MAX_LANGUAGES, settings.max_documents)} languages to learn"
        )
    if not counts:
        return []

    # Downsample to about twice the quota first, so a dominant language does not skew one task.
    quota = settings.max_documents // len(counts)
    rates = F.create_map(
        *[F.lit(x) for lang, n in counts for x in (lang, (2 * quota + 20) / n)]
    )
    downsampled = labelled_docs.filter(
        F.col("draw") / 2.0**64 + 0.5 <= rates[F.col("lang")]
    )
    max_offset = F.greatest(F.length("text") - settings.excerpt_chars, F.lit(0))
    start = (F.pmod("draw", max_offset + 1) + 1).cast("int")
    excerpt = F.substring(
        valid_utf8_text(), start, F.lit(settings.excerpt_chars)
    ).alias("excerpt")
    sample = (
        downsampled.select("lang", "draw", excerpt)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
    )
    return sorted(map(tuple, sample.select("lang", "excerpt").collect()))


def _build_lexicons(
    words: TokenizedTexts, labels: np.ndarray, n_languages: int
) -> list[np.ndarray]:
    hashes = words.hashes()
    counts = [
        np.bincount(words.entries[labels == label], minlength=words.n_entries)
        for label in range(n_languages)
    ]
    return [np.sort(hashes[count >= _MIN_LEXICON_COUNT]) for count in counts]


def _sample_training_batch(
    texts: Sequence[str],
    words: TokenizedTexts,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[list[str], np.ndarray]:
    """Return random word spans for one training step, and the source text index of each."""
    text_ends = np.cumsum(words.counts)
    first = rng.integers(
        len(words.entries), size=1 + _WORDS_PER_STEP // settings.mean_run_words
    )
    text_ids = np.searchsorted(text_ends, first, "right")
    lengths = rng.geometric(1 / settings.mean_run_words, len(first))
    last = np.minimum(first + lengths, text_ends[text_ids]) - 1
    return [
        texts[i][start:end]
        for i, start, end in zip(text_ids, words.starts[first], words.ends[last])
    ], text_ids


def _fit(
    excerpts: Sequence[tuple[str, str]], settings: TrainingSettings
) -> LanguageModel:
    languages = sorted({lang for lang, _ in excerpts})
    texts = [text for _, text in excerpts]
    text_labels = np.array([languages.index(lang) for lang, _ in excerpts], np.int64)
    all_words = split_words(texts)
    model = LanguageModel(
        languages,
        _build_lexicons(
            all_words, np.repeat(text_labels, all_words.counts), len(languages)
        ),
        np.zeros(
            (len(languages), (1 << settings.feature_bits) + len(languages)), np.float32
        ),
        np.zeros((len(languages), len(languages))),
        settings.feature_bits,
    )
    weight_grad_sq_sum, transition_grad_sq_sum = map(
        np.ones_like, (model.weights, model.transitions)
    )
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.steps if len(all_words.entries) else 0):
        spans, text_ids = _sample_training_batch(texts, all_words, settings, rng)
        words = split_words(spans)
        labels = np.repeat(text_labels[text_ids], words.counts)
        entry_ids, feature_ids = map(np.concatenate, zip(*model.features(words)))
        sequence_lengths = np.bincount(np.arange(len(labels)) // _WORDS_PER_SEQUENCE)
        emissions = model.emissions(words, [(entry_ids, feature_ids)])
        emission_grad, transition_grad = loss_gradients(
            emissions, model.transitions, sequence_lengths, labels
        )

        active_ids, inverse = np.unique(feature_ids, return_inverse=True)
        entry_grad = [
            np.bincount(words.entries, column, words.n_entries)
            for column in emission_grad.T
        ]
        weight_grad = np.array(
            [np.bincount(inverse, column[entry_ids]) for column in entry_grad]
        )
        weight_grad_sq_sum[:, active_ids] += weight_grad**2
        model.weights[:, active_ids] -= (
            _EMISSION_LEARNING_RATE
            * weight_grad
            / np.sqrt(weight_grad_sq_sum[:, active_ids])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] -= (
            _TRANSITION_LEARNING_RATE
            * transition_grad
            / np.sqrt(transition_grad_sq_sum)
        )
    return model


def train_language_model(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train the CRF on a bounded sample of documents (``doc_id``, ``text``, ``lang``).

    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages. ``doc_id`` is only used for sampling.
    """
    return _fit(_sample_excerpts(labelled_docs, settings), settings)


def _build_language_spans(
    words: TokenizedTexts, labels: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    """Group consecutive words with the same label into spans, per text."""
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    first = np.flatnonzero(np.diff(text_ids * len(lang_names) + labels, prepend=-1))
    last = np.append(first, len(labels))[1:] - 1
    bounds = [
        pa.array(offsets, pa.int32())
        for offsets in (words.starts[first], words.ends[last])
    ]
    fields = [*bounds, lang_names.take(labels[first])]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    span_counts = np.bincount(text_ids[first], minlength=len(words.counts))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(span_counts).astype(np.int32), spans
    )


def label_texts(model: LanguageModel, texts: Sequence[str]) -> pa.StructArray:
    """Predict ``lang_pred``, ``score`` and ``spans`` for each text in a batch."""
    words = split_words(texts if model.languages else [""] * len(texts))
    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    word_labels = np.zeros(0, np.int64)
    if (has_words := words.counts > 0).any():
        counts = words.counts[has_words]
        emissions = model.emissions(words, model.features(words))
        marginals, _ = forward_backward(emissions, model.transitions, counts)
        totals = np.add.reduceat(
            marginals, lengths_to_offsets(counts)[:-1], dtype=np.float64
        )
        text_labels[has_words] = totals.argmax(axis=1)
        scores[has_words] = (totals.max(axis=1) / totals.sum(axis=1)).round(4)
        word_labels = marginals.argmax(axis=1)
    columns = [
        lang_names.take(text_labels),
        pa.array(scores),
        _build_language_spans(words, word_labels, lang_names),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    chunk_bytes = _CHUNK_BUDGET // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        chunks = iter_chunks(texts, chunk_bytes)
        return pa.concat_arrays(
            [label_texts(local_model, chunk.to_pylist()) for chunk in chunks]
        )

    return predict(valid_utf8_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language predictions to each row, based only on its full ``text``.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken by
    name, and ``score`` is that fraction. ``spans`` lists the single-language spans as zero-based,
    end-exclusive code point offsets. Texts that are null or have no letters get ``und``, score 0
    and no spans, as do all texts if the model has no languages.

    Rows are processed independently, including duplicates. Empty input returns an empty result.
    Existing ``lang_pred``, ``score`` and ``spans`` columns are overwritten; others pass through.
    """
    predictions = docs.withColumn(
        "lang_pred", _prediction_column(docs.sparkSession, model)
    )
    fields = {
        name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "spans")
    }
    return predictions.withColumns(fields)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    The language must be in ``wanted``, which defaults to all of the model's languages. Texts that
    are null or have no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_wanted = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return predictions.filter(is_wanted & (F.col("score") >= min_score)).select("row.*")


def predict_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict the language of every row in ``documents``, training without the ``held_out`` rows.

    One fifth of the ids are held out, based on their CRC-32. A null id is treated as an empty
    string and is held out.
    """
    held_out = F.crc32(text_or_empty("doc_id").cast("binary")) % 5 == 0
    docs = read_table(spark, data, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )
