"""Toxicity classifier: a string-kernel support vector machine that also detects obfuscated insults.

The model is trained on labelled sentences as a multiple-instance SVM (Andrews et al., 2002): all
words of a clean sentence must lie on the clean side of the margin, and one word of a toxic
sentence, its witness, on the other. A text is scored by its two highest-scoring words, so an insult
is not diluted by a long text, and a second suspicious word raises a borderline score.

The kernel tolerates inserted characters, as in "stuupid". Words split by separators, as in
"s t u p i d" or "stu*pid", are also scored with the separators removed.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    segment_argmax,
    segment_max,
    counts_to_offsets,
    segment_sum,
)
from forgepulse.llm.corpus import read_table
from forgepulse.llm.string_kernel import MAX_WORD_LENGTH, KernelMachine, Landmarks
from forgepulse.llm.texts import (
    LETTERS,
    NON_WHITESPACE,
    Spans,
    Texts,
    iter_text_chunks,
    map_texts,
    chunk_slices,
    get_or_compute,
)
from forgepulse.llm.training import (
    Calibration,
    Sample,
    draw_sample,
    in_fold,
    build_predictions,
)

_SENTENCE_END_PATTERN = r"[.!?]\s|\n"
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")
_CLEAN_MARGIN = -1.0
# Without a cap, texts full of insults would raise the calibrated threshold above a single insult.
_CONCLUSIVE_MARGIN = 2.0
# Toxic-to-clean frequency ratio and log-likelihood ratio required for a word to be significant.
_LEAST_EXCESS, _SIGNIFICANT = 5, 8.0
# Counts are pooled by stem and capped per word form, so that no single form dominates its stem.
_STEM_LENGTHS, _USES_PER_FORM = range(4, 9), 3
_REFITS = 3
_HARD_NEGATIVES_PER_REFIT = 2000
_AUGMENTATIONS_PER_WITNESS = 3
_SVM_COST = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    calibration: Calibration

    def score(self, documents: DataFrame) -> Column:
        """Return the probability that the ``text`` of each row is toxic.

        Every word is scored, regardless of word or text length. A null text, or one without
        words, scores like a clean one. The score depends only on the text, so duplicate rows,
        null ids, extra columns and empty tables need no special handling.
        """
        calibration = self.calibration
        # Each Python worker populates its own copy of the cache and reuses it across tasks.
        broadcast_state = documents.sparkSession.sparkContext.broadcast(
            (vars(self.machine), {})
        )

        def predict_proba(texts: Texts) -> np.ndarray:
            svm_params, cache = broadcast_state.value
            return calibration(_text_margins(KernelMachine(**svm_params), texts, cache))

        return map_texts(predict_proba, F.col("text"), "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    landmarks: int = 768,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on a sample of at most ``max_rows`` texts and ``max_bytes``.

    A labelled text may contain one or more sentences. All sentences of a clean text are negatives.
    In a toxic text, the highest-scoring sentence is a positive, as is any with a word or stem that
    is significantly more common in toxic texts; the rest are ignored. Unless both classes have
    words, all texts get the same score. Without labels it is just under 0.5, so nothing is dropped.
    """
    train_set, calibration_set = draw_sample(
        documents, labels, "toxic", max_rows, max_bytes
    ).split()
    fallback_svm = KernelMachine.constant(_CLEAN_MARGIN)
    if not len(train_set):
        return ToxicityModel(fallback_svm, Calibration(0.01, 0.0))
    svm = _fit_kernel_machine(_Sentences.of(train_set), landmarks) or fallback_svm
    cache = {}
    margins = [
        _text_margins(svm, texts, cache)
        for texts in iter_text_chunks(calibration_set.texts)
    ]
    return ToxicityModel(svm, Calibration.fit(np.concatenate(margins), calibration_set))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.filter(model.score(documents) < threshold)


def held_out() -> Column:
    """Match the 20% of documents whose toxicity labels are held out for evaluation."""
    return in_fold(5, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return build_predictions(documents, model.score(documents), held_out())


@dataclass(frozen=True)
class _Sentences:
    """The sentences of a sample, with words encoded as indices into ``vocabulary``.

    Clean sentences are reduced to ``clean_uses``, each word's count of distinct contexts.
    ``accused`` holds the word ids of toxic texts in order, with offsets by sentence and by text.
    Words with a significant stem share a ``family`` id; every other word has its own. For each
    word, ``uses`` counts the family's distinct contexts in toxic texts, and ``evidence`` is the
    log-likelihood ratio for it being more common there.
    """

    vocabulary: np.ndarray
    clean_uses: np.ndarray
    accused: np.ndarray
    by_sentence: np.ndarray
    by_text: np.ndarray
    family: np.ndarray
    uses: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(cls, sample: Sample) -> "_Sentences":
        word_to_id: dict[str, int] = {}
        toxic_ids, by_sentence, by_text = _encode_words(
            sample.texts.filter(sample.labels), word_to_id
        )
        clean_ids, _, _ = _encode_words(sample.texts.filter(~sample.labels), word_to_id)
        vocabulary = np.array(list(word_to_id), np.dtypes.StringDType())
        words = pa.array(word_to_id.keys(), pa.string())
        word_to_id.clear()
        pa.default_memory_pool().release_unused()

        counts = np.stack(
            [
                _count_distinct_contexts(ids, len(vocabulary))
                for ids in (toxic_ids, clean_ids)
            ]
        )
        family_stats = _group_by_stem(words, counts)
        return cls(
            vocabulary, counts[1], toxic_ids, by_sentence, by_text, *family_stats
        )

    def witnesses(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring word ids of toxic sentences and their misclassification costs."""
        sentence_argmax = segment_argmax(scores[self.accused], self.by_sentence)
        is_significant = (
            segment_sum(self.evidence[self.accused] >= _SIGNIFICANT, self.by_sentence)
            > 0
        )
        text_argmax = segment_argmax(scores[self.accused], self.by_text)
        positions = np.union1d(
            sentence_argmax[is_significant[np.diff(self.by_sentence) > 0]], text_argmax
        )
        word_ids, sentence_counts = np.unique(
            self.accused[positions], return_counts=True
        )
        family_ids = self.family[word_ids]
        toxic_counts = self.uses[word_ids]
        support = np.minimum(
            toxic_counts, np.bincount(family_ids, sentence_counts)[family_ids]
        )
        # Down-weight families supported by only a sentence or two, which may be selected by chance.
        confidence = (support / (support + 2)) ** 2
        return word_ids, confidence / confidence.max() * (
            1 + np.log(np.minimum(toxic_counts, sentence_counts))
        )


def _group_by_stem(
    words: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's family id, toxic count and log-likelihood ratio (LLR).

    ``counts`` holds each word's counts in toxic and in clean texts. A word takes a stem's values if
    the stem's LLR is significant and higher than its own. This detects an insult with many
    inflections even if each form is too rare to be significant.
    """
    priors = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
    family_ids = np.arange(len(words))
    toxic_counts = counts[0].copy()
    llr = _log_likelihood_ratio(counts, priors)
    capped_counts = counts * np.minimum(_USES_PER_FORM / counts.sum(axis=0), 1)
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_llr = _log_likelihood_ratio(
            np.stack([np.bincount(stems, row) for row in capped_counts]), priors
        )[stems]
        use_stem = (stem_llr >= _SIGNIFICANT) & (stem_llr > llr)
        family_ids[use_stem] = family_ids.max(initial=0) + 1 + stems[use_stem]
        toxic_counts[use_stem], llr[use_stem] = (
            np.bincount(stems, counts[0])[stems[use_stem]],
            stem_llr[use_stem],
        )
    return family_ids, toxic_counts, llr


def _log_likelihood_ratio(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return the LLR of class counts against ``priors``; 0 unless overrepresented in toxic texts."""
    expected = np.outer(priors, counts.sum(axis=0))
    llr = (counts * np.log(np.where(counts > 0, counts / expected, 1))).sum(axis=0)
    return np.where(
        counts[0] > _LEAST_EXCESS * counts[1] * priors[0] / priors[1], llr, 0
    )


def _count_distinct_contexts(word_ids: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Count word occurrences with new neighbours on both sides, so duplicated text counts once."""
    bigrams = word_ids * np.int64(vocabulary_size) + np.roll(word_ids, -1)
    is_new_bigram = np.zeros(len(word_ids), bool)
    is_new_bigram[np.unique(bigrams, return_index=True)[1]] = True
    counts = np.bincount(
        word_ids[is_new_bigram & np.roll(is_new_bigram, 1)], minlength=vocabulary_size
    )
    return np.maximum(counts, np.bincount(word_ids, minlength=vocabulary_size) > 0)


def _encode_words(
    texts: pa.Array, word_to_id: dict[str, int]
) -> tuple[np.ndarray, ...]:
    """Return word ids with sentence and text offsets, adding unseen words to ``word_to_id``."""
    word_ids, sentence_sizes, text_sizes = ([np.zeros(0, np.int32)] for _ in range(3))
    for chunk in chunk_slices(texts):
        sentences = pc.split_pattern_regex(texts[chunk], _SENTENCE_END_PATTERN)
        tokens = Texts.of(sentences.flatten()).lowered().words(LETTERS)
        encoded = tokens.strings().dictionary_encode()
        dictionary_word_ids = [
            [
                word_to_id.setdefault(word, len(word_to_id))
                for word in _normalise_token(token)
            ]
            for token in _to_bytes_list(encoded.dictionary)
        ]
        token_word_ids = pa.array(dictionary_word_ids, pa.list_(pa.int32())).take(
            encoded.indices
        )
        word_ids.append(np.array(token_word_ids.flatten()))
        sentence_sizes.append(
            np.diff(token_word_ids.offsets.to_numpy()[tokens.offsets])
        )
        text_sizes.append(np.array(sentences.value_lengths()))
    by_sentence = counts_to_offsets(np.concatenate(sentence_sizes))
    return (
        np.concatenate(word_ids),
        by_sentence,
        by_sentence[counts_to_offsets(np.concatenate(text_sizes))],
    )


def _fit_kernel_machine(
    sentences: _Sentences, landmark_count: int
) -> KernelMachine | None:
    """Alternate between selecting witnesses and fitting the SVM, adding hard negatives each round.

    The most common clean words are included from the first round and weighted more heavily, since
    misclassifying just one of them would flag a large share of the corpus as toxic.
    """
    clean_counts = sentences.clean_uses
    if not len(sentences.accused) or not clean_counts.any():
        return None
    rng = np.random.default_rng(0)
    vocabulary = sentences.vocabulary
    scores = sentences.evidence
    clean_ids = rng.permutation(np.flatnonzero(clean_counts))
    candidates = clean_ids[np.argsort(-clean_counts[clean_ids], kind="stable")]
    negatives, svm = clean_ids[:0], None
    for _ in range(_REFITS):
        if svm:
            scores = svm.margins(vocabulary)
            candidates = candidates[np.argsort(-scores[candidates], kind="stable")]
        negatives = np.append(candidates[:_HARD_NEGATIVES_PER_REFIT], negatives)
        candidates = candidates[_HARD_NEGATIVES_PER_REFIT:]
        witnesses, costs = sentences.witnesses(scores)
        top_witnesses = witnesses[
            np.argsort(-costs, kind="stable")[: landmark_count // 2]
        ]
        landmark_ids = np.append(top_witnesses, rng.permutation(negatives))[
            :landmark_count
        ]
        landmarks = Landmarks.of(vocabulary[landmark_ids])

        positives = [
            variant
            for word in vocabulary[witnesses]
            for variant in _augment_spellings(word, rng)
        ]
        costs = np.repeat(costs, 1 + _AUGMENTATIONS_PER_WITNESS)
        svm = KernelMachine.fit(
            landmarks,
            landmarks.embed([*positives, *vocabulary[negatives]]),
            signs=np.repeat([1, -1], [len(positives), len(negatives)]),
            costs=_SVM_COST * np.append(costs, 1 + np.log(clean_counts[negatives])),
        )
    return svm


def _augment_spellings(word: str, rng: np.random.Generator) -> list[str]:
    """Return the word and a few variants with a random letter inserted, to keep the margin wide."""
    positions = rng.integers(1, len(word) + 1, _AUGMENTATIONS_PER_WITNESS)
    letters = rng.integers(ord("a"), ord("z") + 1, _AUGMENTATIONS_PER_WITNESS)
    return [
        word,
        *(
            word[:pos] + chr(letter) + word[pos:]
            for pos, letter in zip(positions, letters)
        ),
    ]


def _to_bytes_list(tokens: pa.Array) -> list[bytes]:
    """Convert to a list, several times faster than ``to_pylist`` as it creates no Arrow scalars."""
    return tokens.to_numpy(zero_copy_only=False).tolist()


def _normalise_token(token: bytes) -> list[str]:
    """Lowercase a token and strip non-alphanumerics; split long tokens into overlapping windows."""
    word = _NON_ALPHANUMERIC_PATTERN.sub("", token.decode(errors="replace").lower())
    if len(word) <= MAX_WORD_LENGTH:
        return [word] if word else []
    stride = MAX_WORD_LENGTH // 2
    return [
        word[start : start + MAX_WORD_LENGTH]
        for start in range(0, len(word) - stride, stride)
    ]


def _find_split_words(words: Spans) -> Spans:
    """Find runs of words separated by one or two symbols, and runs of spaced single letters."""
    data = words.data
    ends = words.ends[:-1]
    next_starts = words.starts[1:]
    gaps = next_starts - ends
    is_single_letter = words.ends - words.starts == 1
    split_by_symbol = (
        (gaps <= 2) & NON_WHITESPACE[data[ends]] & NON_WHITESPACE[data[next_starts - 1]]
    )
    split_by_space = (
        is_single_letter[:-1]
        & is_single_letter[1:]
        & (gaps == 1)
        & (data[ends] == ord(" "))
    )
    boundaries = np.flatnonzero(
        np.diff(split_by_symbol | split_by_space, prepend=False, append=False)
    )
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    by_text = np.searchsorted(run_starts, words.offsets)
    return Spans(data, words.starts[run_starts], words.ends[run_ends], by_text)


def _text_margins(svm: KernelMachine, texts: Texts, cache: dict) -> np.ndarray:
    """Return each text's highest word margin, plus the second highest if it is positive.

    A repeated word counts once, and the kernel is evaluated once per distinct word.
    """

    def compute_token_margins(tokens: list[bytes]) -> list[float]:
        normalised = list(map(_normalise_token, tokens))
        margins = svm.margins([word for parts in normalised for word in parts])
        return segment_max(
            margins, counts_to_offsets(list(map(len, normalised))), _CLEAN_MARGIN
        ).tolist()

    words = texts.lowered().words(LETTERS)
    segmented_margins = []
    for tokens in (words, _find_split_words(words)):
        encoded = tokens.strings().dictionary_encode()
        margins = np.array(
            get_or_compute(
                cache, _to_bytes_list(encoded.dictionary), compute_token_margins
            )
        )
        segmented_margins.append((margins[encoded.indices.to_numpy()], tokens.offsets))
    max_margins = _max_margin_below(
        np.full(len(texts), np.inf), segmented_margins, _CLEAN_MARGIN
    )
    return np.minimum(
        max_margins + _max_margin_below(max_margins, segmented_margins, 0.0),
        _CONCLUSIVE_MARGIN,
    )


def _max_margin_below(
    bounds: np.ndarray,
    segmented_margins: list[tuple[np.ndarray, np.ndarray]],
    floor: float,
) -> np.ndarray:
    """Return each text's highest margin strictly below its bound, with a minimum of ``floor``."""
    max_margins = np.full(len(bounds), floor)
    for margins, offsets in segmented_margins:
        masked_margins = np.where(
            margins < np.repeat(bounds, np.diff(offsets)), margins, floor
        )
        max_margins = np.maximum(
            max_margins, segment_max(masked_margins, offsets, floor)
        )
    return max_margins
