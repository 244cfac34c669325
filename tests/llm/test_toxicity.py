"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random
import zlib
from itertools import product

import pytest

from tallygrid.llm.queries import read_table, toxicity_scores
from tallygrid.llm.toxicity import grammar
from tallygrid.llm.toxicity.grammar import Tag
from tallygrid.llm.toxicity.lexicon import ClauseScorer
from tallygrid.llm.toxicity.model import ToxicityModel
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.samples import SYLLABLES, documents, make_edge_case_rows, generate_prose

LABEL_SCHEMA = "doc_id LONG, toxic INT"
TOXIC_TEXTS = [
    "You are an idiot.",
    "No, you moron!",
    "I will kill you.",
    "Du bist ein Trottel",
    "Morons and losers everywhere.",
    'She said "hello". You are scum.',
    f"{generate_prose(0, 20_000)} You IDIOT",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He said that you are an idiot.",
    'The sign read "Go away. You are an idiot".',
    "We will kill the process.",
    "It was a stupid mistake.",
    "Your skill at idioms is stupendous.",
]


def enumerate_paths(transducer, symbols, state=0):
    """Return the output and weight of every transducer path for the input symbols."""
    if not symbols:
        return [((), transducer.final_weights[state])]
    return [
        ((arc.output, *suffix), arc.weight * weight)
        for arc in transducer.arcs[state][symbols[0]]
        for suffix, weight in enumerate_paths(transducer, symbols[1:], arc.target)
    ]


def test_composed_transducer_weights_match_sequential_application():
    stages = [
        grammar.build_insult_transducer(),
        grammar.build_threat_transducer(),
        grammar.target(),
    ]
    stages += [
        grammar.build_negation_transducer(),
        grammar.build_reported_speech_transducer(),
    ]
    rng, accepted_count = random.Random(0), 0
    for _ in range(200):
        tags = rng.choices(list(Tag)[: Tag.PAUSE], k=rng.randint(1, 6))
        lattice = [[(Tag.OTHER, 1.0), (tag, 0.7)] for tag in tags]
        expected = 0.0
        for path in product(*lattice):
            symbols, weights = zip(*path)
            outputs = [(symbols, 0.7 ** weights.count(0.7))]
            for stage in stages:
                outputs = [
                    (out, w * v)
                    for text, w in outputs
                    for out, v in enumerate_paths(stage, text)
                ]
            expected += sum(weight for _, weight in outputs)
        assert grammar.abusive_clause().weigh(lattice) == pytest.approx(expected)
        accepted_count += expected > 0
    assert 50 < accepted_count < 150


def test_clause_scores_depend_on_context():
    scorer = ClauseScorer({"fool*": 1.0, "foolproof": 0.0})
    matches = list(
        scorer.matches("Fools; you fools! Not fools. It is foolproof.\nA fool")
    )
    assert matches == [("fools", 1.0), ("you fools", 4.0), ("not fools", 0.05)]


def test_grammar_distinguishes_abuse_from_mentions_without_labels(spark):
    rows = [*enumerate([*TOXIC_TEXTS, *NON_TOXIC_TEXTS], 100), *make_edge_case_rows()]
    docs_df = documents(spark, rows, "score", "key", "row")
    model = ToxicityModel.fit(
        docs_df, spark.createDataFrame([(100, None), (None, 1)], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()
    scores = model.score(docs_df).collect()
    assert len(scores) == len(rows)
    assert all(
        0 < row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert sorted(row.doc_id for row in scores if row.predicted) == [
        *range(100, 100 + len(TOXIC_TEXTS))
    ]
    assert collect_sorted_rows(model.keep_clean(docs_df)) == [
        row for row in collect_sorted_rows(docs_df) if row[1] not in TOXIC_TEXTS
    ]
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_toxic_documents_are_dropped_in_one_scan_without_a_join(spark, sample_dir):
    plan = get_executed_plan(
        ToxicityModel().keep_clean(read_table(spark, sample_dir, "documents"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        0,
        0,
    )
    assert ToxicityModel().keep_clean(documents(spark, [])).isEmpty()


def test_fit_learns_new_insults_but_ignores_benign_words_in_near_duplicates(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed):
        insults = (f"zorg{rng.choice(SYLLABLES)}" for _ in range(8))
        return f"{generate_prose(seed)} {'. '.join(insults)}"

    texts = [generate_prose(n) for n in range(200)] + [
        generate_toxic_text(n) for n in range(200, 220)
    ]
    texts += [f"{generate_toxic_text(220)} bystander" for _ in range(6)]
    texts += [generate_prose(n) + " blarg" for n in range(9)]
    labels_df = spark.createDataFrame(
        [(n, int(n >= 200)) for n in range(len(texts))] * 2, LABEL_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    assert set(model.insults) - set(ToxicityModel().insults) == {"zorg*", "blarg"}
    unseen_df = documents(
        spark, enumerate(["you zorgish thing", "a bystander", generate_prose(999)])
    )
    assert collect_sorted_rows(
        model.score(unseen_df).select("doc_id", "predicted")
    ) == [(0, 1), (1, 0), (2, 0)]


def test_held_out_labels_are_predicted(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    rows = toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    pairs = [(row.toxic, row.predicted) for row in rows if row.held_out]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.9
