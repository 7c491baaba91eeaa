"""Score documents for toxicity and locate the offending sentences, training on document-level labels only.

A document is a bag of sentences and is toxic if any of them is (see `noisy_or`). A sentence's features (`cues`) are its
words and their prefixes, which generalize to other forms of the same stem. The model is fitted on a bounded sample of
the labelled documents. Scoring is a single shuffle-free pass over all documents that reads only the text column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    build_list_array,
    is_run_start,
    sizes_to_segment_ids,
    build_struct_array,
)
from reelmart.llm.noisy_or import (
    Bags,
    NoisyOr,
    fit_noisy_or,
    evidence_to_hazard,
    hazard_to_probability,
)
from reelmart.llm.texts import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    map_texts,
    iter_batch_slices,
    unique_column_name,
)
from reelmart.scratch import materialize

THRESHOLD = 0.3
# Per-label limits on the training sample: number of distinct texts and total bytes.
SAMPLE_DOCUMENTS = 5_000
SAMPLE_BYTES = 8 * 2**20
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio to select a feature overrepresented in toxic documents; 1 in 2000 passes by chance.
MIN_ASSOCIATION = 5.4

_SENTENCE_TERMINATORS = np.frombuffer(b".!?\n", np.uint8)
_MULTIBYTE_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿ "
_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


class Sentences:
    """Texts split into sentences. `offsets` holds each sentence's first word index, and `texts` its text index."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
        is_start = np.zeros(len(words.values) + 1, bool)
        is_start[
            np.searchsorted(
                words.starts,
                np.flatnonzero(np.isin(words.data, _SENTENCE_TERMINATORS, kind="sort")),
            )
        ] = True
        is_start[words.offsets] = True
        self.offsets = np.flatnonzero(is_start)
        self.texts = np.searchsorted(words.offsets, self.offsets[:-1], side="right") - 1
        self.forms = words.values.dictionary_encode()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `cues` lists the selected features in `noisy_or` weight order; stems end in `*`."""

    cues: pa.Array
    noisy_or: NoisyOr

    def verdict(self, text: Column, threshold: float = THRESHOLD) -> Column:
        """Return a struct of the text's `score` (0 to 1) and the `offending` sentences that each reach the threshold.

        A sentence spans from the start of its first word to the end of its last, in zero-based code points. Null and
        empty texts have no sentences and get the model's leak probability. Long texts are not truncated, and identical
        texts get identical scores.
        """
        return map_texts(
            lambda texts: self.assess(texts, threshold), _SCORE_SCHEMA, text
        )

    def assess(self, texts: pa.Array, threshold: float = THRESHOLD) -> pa.StructArray:
        """Compute the `verdict` for an in-memory array of texts."""
        sentences = Sentences(texts)
        weights = np.append(self.noisy_or.weights, 0)
        feature_ids = (
            pc.index_in(features, self.cues).fill_null(-1).to_numpy()
            for features in _extract_features(sentences.forms.dictionary)
        )
        word_weights = sum(weights[ids] for ids in feature_ids)[
            sentences.forms.indices.to_numpy()
        ]
        hazards = evidence_to_hazard(
            np.add.reduceat(word_weights, sentences.offsets[:-1])
        )
        scores = hazard_to_probability(
            self.noisy_or.leak + np.bincount(sentences.texts, hazards, len(texts))
        )

        flagged = np.flatnonzero(hazard_to_probability(hazards) >= threshold)
        words = sentences.words
        text_indices = sentences.texts[flagged]
        spans = build_struct_array(
            start=words.code_points_before(
                words.starts[sentences.offsets[flagged]], text_indices
            ),
            end=words.code_points_before(
                words.ends[sentences.offsets[flagged + 1] - 1], text_indices
            ),
            score=hazard_to_probability(hazards[flagged]),
        )
        return build_struct_array(
            score=scores, offending=build_list_array(spans, text_indices, len(texts))
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the model on documents whose `doc_id` has a `toxic` label of 0 or 1.

    Whole texts are sampled by hash, up to `sample_documents` and `sample_bytes` per label, and reweighted to the true
    class distribution. Duplicate texts count once, as toxic if any copy is labelled toxic. Null ids, texts and labels
    are ignored. Unless both classes are present, the model has no features and scores every text 0.
    """
    digest = F.xxhash64("text").alias("digest")
    doc_metadata = documents.dropna(subset="text").select(
        "doc_id", digest, F.octet_length("text").alias("size")
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    grouped = doc_metadata.join(valid_labels, "doc_id").groupBy("digest", "size")
    labelled = materialize(
        grouped.agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())

    def sample_class(label: int) -> pa.Table:
        eligible = labelled.filter(
            (F.col("toxic") == label) & (F.col("size") <= sample_bytes)
        )
        candidates = eligible.orderBy("digest").limit(sample_documents).toArrow()
        return candidates.filter(
            np.cumsum(candidates["size"].to_numpy()) <= sample_bytes
        )

    samples = [sample_class(label) for label in (0, 1)]
    if not all(map(len, samples)):
        return ToxicityModel(pa.array([], pa.string()), NoisyOr(np.zeros(0), leak=0.0))
    sample_keys = F.broadcast(
        documents.sparkSession.createDataFrame(pa.concat_tables(samples))
    )
    texts = documents.select("doc_id", digest, F.make_valid_utf8("text").alias("text"))
    train_data = (
        texts.join(sample_keys, ["doc_id", "digest"])
        .dropDuplicates(["digest"])
        .toArrow()
        .sort_by("digest")
    )
    class_weights = np.array(
        [class_counts[label] / len(sample) for label, sample in enumerate(samples)]
    )
    targets = train_data["toxic"].to_numpy()
    return fit_toxicity(
        train_data["text"].combine_chunks(),
        targets == 1,
        class_weights[targets] / class_weights.min(),
    )


def fit_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Fit the model on an in-memory array of texts."""
    vocabulary, word_to_form, word_to_sentence, sentence_to_text = _index_words(texts)
    form_ids, in_toxic_text = _deduplicate_by_context(
        word_to_form, is_toxic[sentence_to_text][word_to_sentence]
    )

    feature_names = []
    feature_ids = []
    sentence_ids = []
    expected_weights = []
    for features in _extract_features(vocabulary):
        encoded = features.dictionary_encode(null_encoding="encode")
        form_to_feature = encoded.indices.to_numpy()
        association = _log_likelihood_ratio(
            form_to_feature[form_ids], len(encoded.dictionary), in_toxic_text
        )
        is_selected = (
            association >= MIN_ASSOCIATION
        ) & encoded.dictionary.is_valid().to_numpy(zero_copy_only=False)
        # The best of n features reaches about log n by chance, so only higher ratios get a positive expected weight.
        expected_weights.append(
            np.log(np.maximum(association[is_selected] / np.log(len(features) + 2), 1))
        )
        word_indices = np.flatnonzero(is_selected[form_to_feature][word_to_form])
        feature_ids.append(
            sum(map(len, feature_names))
            + np.cumsum(is_selected)[form_to_feature[word_to_form[word_indices]]]
            - 1
        )
        sentence_ids.append(word_to_sentence[word_indices])
        feature_names.append(encoded.dictionary.filter(is_selected))

    matched_sentences, instance_ids = np.unique(
        np.concatenate(sentence_ids), return_inverse=True
    )
    bags = Bags(
        np.concatenate(feature_ids),
        instance_ids,
        sentence_to_text[matched_sentences],
        is_toxic,
        sample_weights,
    )
    model = fit_noisy_or(bags, np.concatenate(expected_weights))
    is_active = model.weights > 0
    return ToxicityModel(
        pa.concat_arrays(feature_names).filter(is_active),
        replace(model, weights=model.weights[is_active]),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose `text` scores below the threshold, with all columns unchanged."""
    verdict_col = unique_column_name(documents, "verdict")
    scored = documents.withColumn(verdict_col, model.verdict(F.col("text"), threshold))
    return scored.filter(F.col(verdict_col)["score"] < threshold).drop(verdict_col)


def _extract_features(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield one array per feature type, aligned with the vocabulary. Words too short for a stem length get null."""
    forms = pc.utf8_trim(pc.utf8_lower(vocabulary), _MULTIBYTE_PUNCTUATION).cast(
        pa.string()
    )
    yield forms
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(forms), length), stems, None)


def _index_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Build the vocabulary and the word-to-vocabulary, word-to-sentence and sentence-to-text maps, slice by slice."""
    forms, sentence_lengths, text_indices = [], [], []
    for row_slice in iter_batch_slices(texts):
        sentences = Sentences(texts[row_slice])
        forms.append(sentences.forms)
        sentence_lengths.append(np.diff(sentences.offsets))
        text_indices.append(row_slice.start + sentences.texts)
    encoded = pa.chunked_array(forms).unify_dictionaries().combine_chunks()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_segment_ids(np.concatenate(sentence_lengths)),
        np.concatenate(text_indices),
    )


def _deduplicate_by_context(
    form_ids: np.ndarray, in_toxic_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate on word, label and adjacent words, so near-duplicates and shared passages add no evidence."""
    context_hashes = (
        np.roll(form_ids, 1) * np.int64(1_000_003) + np.roll(form_ids, -1)
    ) % 2**31
    packed_keys = np.sort(
        (form_ids * np.int64(2) + in_toxic_text) << 31 | context_hashes
    )
    labelled_forms = (packed_keys[is_run_start(packed_keys)] >> 31).astype(np.int32)
    return labelled_forms // 2, labelled_forms % 2 == 1


def _log_likelihood_ratio(
    feature_ids: np.ndarray, n_features: int, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each feature's log-likelihood ratio against the base rate, or 0 unless overrepresented in toxic texts."""
    counts = np.bincount(2 * feature_ids + is_toxic, minlength=2 * n_features).reshape(
        -1, 2
    )
    expected = np.outer(
        counts.sum(axis=1), (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    )
    ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    return ratio * (counts[:, 1] > expected[:, 1])
