"""Learn an insult lexicon from documents labelled toxic or clean."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, chunks, map_batches, map_column
from tallygrid.llm.toxicity.lexicon import (
    SEED_INSULTS,
    STEM_LENGTHS,
    WILDCARD,
    extract_distinct_words,
    get_matching_terms,
)
from tallygrid.plans.scratch import write_table

# A candidate's precision must close at least this fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.7
# Minimum log-likelihood ratio against the hypothesis that a term is independent of the label.
_MIN_SIGNIFICANCE = 8.0
_MIN_DOCUMENTS = 2
_MIN_WORDS_PER_STEM = 3
# Noisy-OR probabilities of a toxic label with no insult, and of one insult causing that label.
_LEAK, _CAUSE = 0.01, 0.25
_MIN_GAIN = 0.7


def learn_insults(labelled_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the seed insults and up to ``max_terms`` learned terms, weighted by precision.

    ``labelled_df`` is a bounded DataFrame with ``text`` and a boolean ``toxic`` column. Candidates
    are words and stems significantly associated with toxic documents. Rare words in a heavily
    duplicated toxic document also pass that test, so a candidate must explain labels that
    previously selected terms do not. A word that matches a selected stem but also appears in clean
    documents gets its own weight.
    """
    word_counts_df = write_table(
        map_batches(
            labelled_df, _count_documents, "word STRING, toxic LONG, clean LONG"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    seeds, learned = SEED_INSULTS.split(), {}
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if total_toxic and total_clean:
        candidates_df = _rank_candidate_terms(
            word_counts_df, total_toxic / (total_toxic + total_clean)
        ).limit(max_terms)
        candidate_counts = {
            term: counts
            for term, *counts in candidates_df.collect()
            if term not in seeds
        }
        learned = {
            term: candidate_counts[term]
            for term in _select_terms_greedily(labelled_df, seeds, candidate_counts)
        }
    has_learned_stem = F.exists(
        _build_matching_terms(), lambda term: term.isin(list(learned))
    )
    ambiguous_df = word_counts_df.filter("clean > 0").filter(
        F.col("word").isin(seeds) | has_learned_stem
    )
    ambiguous_df = ambiguous_df.orderBy(F.desc("clean"), "word").limit(max_terms)
    learned |= {word: counts for word, *counts in ambiguous_df.collect()}
    weights = {
        term: (toxic + 1) / (toxic + clean + 1)
        for term, (toxic, clean) in learned.items()
    }
    return dict.fromkeys(seeds, 1.0) | weights


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunks(batches, "text", 4 << 20):
        toxic_counts, clean_counts = Counter(), Counter()
        for text, is_toxic in zip(
            chunk["text"].to_pylist(), chunk["toxic"].to_pylist()
        ):
            (toxic_counts if is_toxic else clean_counts).update(
                extract_distinct_words(text)
            )
        yield list(toxic_counts), list(toxic_counts.values()), [0] * len(toxic_counts)
        yield list(clean_counts), [0] * len(clean_counts), list(clean_counts.values())


def _build_matching_terms() -> Column:
    """Build an array of the terms matching ``word``, with nulls for inapplicable stem lengths."""
    word = F.col("word")
    stems = (F.concat(word.substr(1, n), F.lit(WILDCARD)) for n in STEM_LENGTHS)
    return F.array(
        word, *(F.when(F.length(word) > n, s) for n, s in zip(STEM_LENGTHS, stems))
    )


def _rank_candidate_terms(word_counts_df: DataFrame, base_rate: float) -> DataFrame:
    """Return ``term, toxic, clean`` by descending significance, summing word counts per stem."""
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    clean_log_ratio = F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    significance = toxic * F.log(precision / base_rate) + clean_log_ratio
    n_forms = F.count_if(toxic > 0).alias("forms")
    return (
        word_counts_df.select(
            F.explode(_build_matching_terms()).alias("term"), toxic, clean
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"), n_forms)
        .filter(
            ~F.col("term").endswith(WILDCARD) | (F.col("forms") >= _MIN_WORDS_PER_STEM)
        )
        .filter(precision >= base_rate + _MIN_LIFT * (1 - base_rate))
        .filter(significance >= _MIN_SIGNIFICANCE)
        .drop("forms")
        .orderBy(significance.desc(), F.length("term").desc(), "term")
    )


def _select_terms_greedily(
    labelled_df: DataFrame, seeds: list[str], candidate_counts: dict[str, list[int]]
) -> Iterator[str]:
    """Starting from the seeds, repeatedly yield the term with the best noisy-OR likelihood gain."""
    terms = [*seeds, *candidate_counts]
    doc_idx, word_idx, term_idx = _index_term_matches(
        labelled_df.filter("toxic").select("text"), terms
    )
    pair_keys, pair_idx = np.unique(
        doc_idx * len(terms) + term_idx, return_inverse=True
    )
    pair_doc_idx, pair_term_idx = np.divmod(pair_keys, len(terms))
    costs = -np.log(1 - _CAUSE) * np.array(
        [np.inf] * len(seeds) + [c for _, c in candidate_counts.values()]
    )
    costs[np.bincount(pair_term_idx, minlength=len(terms)) < _MIN_DOCUMENTS] = np.inf

    # Count each word once, even if several selected terms match it.
    is_covered = np.isin(word_idx, word_idx[term_idx < len(seeds)])
    is_first_match = np.diff(word_idx, prepend=-1) > 0
    while True:
        match_counts = np.bincount(doc_idx, is_covered & is_first_match)[pair_doc_idx]
        p_clean = (1 - _LEAK) * (1 - _CAUSE) ** match_counts
        p_clean_with_term = p_clean * (1 - _CAUSE) ** np.bincount(pair_idx, ~is_covered)
        pair_gains = np.log1p(-p_clean_with_term) - np.log1p(-p_clean)
        gains = np.bincount(pair_term_idx, pair_gains, len(terms)) - costs
        if gains.max() < _MIN_GAIN:
            return
        is_covered |= np.isin(word_idx, word_idx[term_idx == gains.argmax()])
        yield terms[gains.argmax()]


def _index_term_matches(
    texts_df: DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document, word and term indices for each term match on a document's distinct words."""
    term_to_idx = {term: idx for idx, term in enumerate(terms)}

    def find_matches(text: str) -> list[list[int]]:
        matches = (
            [term_to_idx[t] for t in get_matching_terms(w) if t in term_to_idx]
            for w in extract_distinct_words(text)
        )
        return sorted(filter(None, matches))

    matches_df = map_column(
        texts_df,
        "text",
        lambda chunk: [list(map(find_matches, chunk.to_pylist()))],
        "words ARRAY<ARRAY<INT>>",
    )
    doc_matches = matches_df.toArrow()["words"].combine_chunks()
    word_matches = doc_matches.flatten()
    word_idx = word_matches.value_parent_indices().to_numpy()
    return (
        doc_matches.value_parent_indices().to_numpy()[word_idx],
        word_idx,
        word_matches.flatten().to_numpy(),
    )
