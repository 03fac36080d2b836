"""Toxicity scoring based on the density of weighted lexicon terms.

Texts and terms are normalized the same way (see `folding`), and one Aho-Corasick automaton finds
all terms and exception phrases in a single pass. The lexicon can be written by hand or learned
from labels.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from faretide.llm.arrays import Batches, rebatch_by_size, iter_strings
from faretide.llm.cuts import find_best_threshold, midpoints
from faretide.llm.documents import (
    join_by_id,
    sample_labelled_documents,
    map_batches,
    select_texts,
)
from faretide.llm.fingerprints import fingerprint_documents
from faretide.llm.folding import TextNormalizer
from faretide.scratch import materialize, scope, stores_result

# Harmless phrases that contain a common insult.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

MAX_TRAINING_ROWS = 50_000

_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_DOCS = 2
_MIN_RATE_RATIO = 8
_TOP_TERM_RATIO = 0.4
# Smoothing added to every word count, so that a single match cannot dominate a very short text.
_EXTRA_WORDS = 10
_BLOCK_BYTES = 8 << 20
# Use smaller batches: as Python strings, a text's words and stems take many times its size.
_TERM_BLOCK_BYTES = 1 << 20


@dataclasses.dataclass(frozen=True)
class Lexicon:
    """Term weights and the density threshold (weight per word) at which a text is toxic.

    A term is a word or a phrase; a trailing `*` makes it a prefix match. Matches inside one of the
    `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = 0.005

    def __post_init__(self) -> None:
        if self.threshold <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError("the threshold must be positive, and no weight negative")


class LexiconMatcher:
    """A lexicon compiled into an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        phrases = [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]
        for phrase, weight in phrases:
            if words := self._folder.words(phrase):
                for spelling in _spelling_variants(" ".join(words)):
                    pattern = (
                        f" {spelling}" if phrase.endswith("*") else f" {spelling} "
                    )
                    self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def measure(self, text: str) -> tuple[int, int, float]:
        """Return the word count, hit count and density (smoothed weight per word) of `text`.

        If several terms start at the same word, only the one with the highest weight counts.
        """
        words = self._folder.words(text)
        if not len(self._automaton):
            return len(words), 0, 0.0
        matches, exception_ends = [], {}
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                exception_ends |= dict.fromkeys(range(end - length, end), end)
            else:
                matches.append((weight, end - length, end))
        hits = {
            start: weight
            for weight, start, end in sorted(matches)
            if exception_ends.get(start, -1) < end
        }
        return len(words), len(hits), sum(hits.values()) / (len(words) + _EXTRA_WORDS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hits`, `density` and `score` for every row, regardless of id.

    The score is 0 for a text with no hits or words, 0.5 at the threshold, and approaches 1 above it.
    """

    def measure_batches(batches: Batches) -> Batches:
        matcher = LexiconMatcher(lexicon)
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            metrics = zip(*map(matcher.measure, iter_strings(batch["text"])))
            names = ["doc_id", "n_words", "n_hits", "density"]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, metrics)], names)

    schema = "doc_id long, n_words long, n_hits long, density double"
    score = col("density") / (col("density") + lexicon.threshold)
    return map_batches(select_texts(docs), measure_batches, schema).withColumn(
        "score", score
    )


@scope()
def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known: Lexicon | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> Lexicon:
    """Learn terms, weights and a threshold from `labels` (`doc_id`, `label`; 1 is toxic).

    At most `max_training_rows` labelled documents are used, with near-duplicates removed.
    Candidates are words and prefixes that are many times more frequent in toxic documents than in
    others, weighted by the log of that ratio. A candidate is kept only if it is among the
    top-scoring terms of several toxic documents.

    The terms and exceptions of `known` are kept. Nothing is added unless both labels are present.
    """
    known = known or Lexicon({})
    sample = _deduplicate_sample(
        sample_labelled_documents(docs, labels, max_training_rows, seed)
    )
    if sample.select("label").distinct().count() < 2:
        return known
    top_terms = _select_top_terms(
        sample.filter(col("label") == 1), _extract_candidate_terms(sample)
    )
    # When terms share a spelling the matcher keeps the last, so the order must be deterministic.
    learned_weights = dict(
        top_terms.orderBy(desc("toxic"), "term").select("term", "weight").collect()
    )
    lexicon = dataclasses.replace(known, weights=learned_weights | dict(known.weights))

    scored = score_toxicity(sample, lexicon).join(
        sample.select("doc_id", "label"), "doc_id"
    )
    density, label = (
        column.to_numpy() for column in scored.select("density", "label").toArrow()
    )
    thresholds = midpoints(np.unique(np.append(density, 0)))
    if not len(thresholds):
        return lexicon
    return dataclasses.replace(
        lexicon, threshold=find_best_threshold(thresholds, density, label)
    )


def _spelling_variants(normalized_term: str) -> Iterator[str]:
    """Yield a term's normalized spellings when any of its first four l's may be written as 1."""
    first, *rest = normalized_term.split("l", 4)
    for letters in itertools.product("li", repeat=len(rest)):
        yield first + "".join(letter + part for letter, part in zip(letters, rest))


@stores_result
def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates: documents whose sampled shingles mostly occur under a lower `doc_id`.

    Otherwise all the ordinary words of a heavily duplicated toxic text would look toxic.
    """
    sample = materialize(sample)
    sketches = materialize(
        fingerprint_documents(sample, k=8).select("doc_id", "sketch")
    )
    hashes = sketches.select("doc_id", explode("sketch").alias("hash"))
    first_occurrences = materialize(
        hashes.groupBy("hash").agg(F.min("doc_id").alias("first"))
    )
    overlap_ratio = avg((col("first") < col("doc_id")).cast("int")).alias("copied")
    overlaps = (
        hashes.join(first_occurrences, "hash").groupBy("doc_id").agg(overlap_ratio)
    )
    return join_by_id(sample, overlaps.filter(col("copied") > 0.5), "anti")


def _extract_candidate_terms(sample: DataFrame) -> DataFrame:
    """Return each candidate `term`, its `toxic` count and `weight`. Words count once per document."""

    def count_words(batches: Batches) -> Batches:
        normalizer = TextNormalizer()
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            counts_by_label = Counter(), Counter()
            for text, label in zip(
                iter_strings(batch["text"]), batch["label"].to_pylist()
            ):
                counts_by_label[label].update(set(normalizer.words(text)))
            for label, counts in enumerate(counts_by_label):
                if counts:
                    labels = np.full(len(counts), label)
                    yield pa.record_batch(
                        {"word": [*counts], "label": labels, "n": [*counts.values()]}
                    )

    toxic = col("toxic")
    clean = col("clean")
    word = col("word")
    n_toxic = F.sum(col("n") * col("label"))
    word_counts = materialize(
        map_batches(sample, count_words, "word string, label long, n long")
        .groupBy(word)
        .agg(n_toxic.alias("toxic"), (F.sum("n") - n_toxic).alias("clean"))
    )
    (prior_odds,) = word_counts.agg(try_divide(F.sum(toxic), F.sum(clean))).first()
    stems = [
        when(F.length(word) >= n, concat(word.substr(1, n), lit("*")))
        for n in _STEM_LENGTHS
    ]
    rate_ratio = try_divide(toxic, (clean + 1) * prior_odds)
    return materialize(
        word_counts.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((toxic >= _MIN_TOXIC_DOCS) & (rate_ratio >= _MIN_RATE_RATIO))
        .select("term", toxic, log(rate_ratio).alias("weight"))
    )


def _select_top_terms(toxic_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep candidates whose evidence score is close to the maximum in several toxic documents."""

    def extract_terms(batches: Batches) -> Batches:
        normalizer = TextNormalizer()
        for batch in rebatch_by_size(batches, _TERM_BLOCK_BYTES):
            terms_per_doc = []
            for text in iter_strings(batch["text"]):
                words = set(normalizer.words(text))
                stems = {
                    f"{word[:n]}*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
                terms_per_doc.append([*words, *stems])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "terms": pa.array(terms_per_doc, pa.list_(pa.string())),
                }
            )

    occurrences = materialize(
        map_batches(toxic_docs, extract_terms, "doc_id long, terms array<string>")
        .select("doc_id", explode("terms").alias("term"))
        .join(candidates.select("term", "weight"), "term")
    )
    evidence = materialize(
        occurrences.groupBy("term").agg(
            (count("*") * F.max("weight")).alias("evidence")
        )
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("doc_id"))
    votes = (
        occurrences.join(evidence, "term")
        .withColumn("leads", col("evidence") >= _TOP_TERM_RATIO * max_evidence)
        .groupBy("term")
        .agg(count_if("leads").alias("votes"))
    )
    return candidates.join(
        votes.filter(col("votes") >= _MIN_TOXIC_DOCS), "term", "semi"
    )
