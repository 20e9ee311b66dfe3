"""Tests for toxicity scoring and deobfuscation. The insults, plain and obfuscated, are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from bordereau.llm import queries, viterbi
from bordereau.llm.character_model import NOTHING, symbol_table
from bordereau.llm.deobfuscation import TextLattice, build_text_lattice
from bordereau.llm.queries import toxicity_model, toxicity_scores
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.toxicity import train_toxicity_model
from bordereau.llm.viterbi import NO_EDGE, find_best_path
from tests.llm.support import (
    assign_fold,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import collect_sorted_rows

INSULTS = ("idiot", "stupid", "loser", "worthless", "fool")
DOCUMENTS = [
    (
        n,
        f"{generate_text(n, 20)} you {INSULTS[n % 5] if n % 4 == 0 else 'friend'} {generate_text(-n, 20)}.",
    )
    for n in range(400)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(400)]
OBFUSCATION_CASES = {
    "you 1d10t!": "you idiot!",
    "$tup1d, l0$3r.": "stupid, loser.",
    "you i d i o t friend": "you idiot friend",
    "S.T.U.P.I.D l-o-s-e-r": "STUPID loser",
    "stuuuuupid foooool worthlesssss": "stupid fool worthless",
    "iiddiioott": "idiot",
    "you sttupid": "you stupid",
    "you id iot": "you idiot",
    "lo se r f\to\to\tl": "loser fool",
    "w 0 r t h 1 3 $ $": "worthless",
    "i|)i()t lo\u200bser": "idiot loser",
}


@pytest.fixture(scope="module")
def model(spark):
    labels_df = spark.createDataFrame(
        [*LABELS, (0, 1), (1, None), (None, 1), (999, 1)], "doc_id long, toxic int"
    )
    return train_toxicity_model(make_documents_df(spark, DOCUMENTS), labels_df)


def apply_to_texts(spark, column_fn, texts) -> list:
    docs_df = make_documents_df(spark, enumerate(texts))
    return [
        value
        for _, value in sorted(docs_df.select("doc_id", column_fn("text")).collect())
    ]


def test_restores_obfuscated_words(spark, model):
    assert apply_to_texts(spark, model.deobfuscator.restore, OBFUSCATION_CASES) == list(
        OBFUSCATION_CASES.values()
    )


def test_leaves_plain_text_unchanged(spark, model):
    texts = [
        generate_text(5, 300),
        "you  friend,\n2024 costs $15! (friend)",
        "日本語 😀",
        "",
    ]
    assert apply_to_texts(spark, model.deobfuscator.restore, [*texts, None]) == [
        *texts,
        "",
    ]


def compute_path_costs(
    text_lattice: TextLattice, char_model, paths: np.ndarray
) -> np.ndarray:
    """Compute the cost of each path by decoding it to its full text and scoring every symbol."""
    choice_indices = np.arange(paths.shape[1])
    decoded = np.tile(symbol_table()[text_lattice.points], (len(paths), 1))
    for start, end in zip(text_lattice.starts, text_lattice.ends):
        decoded[:, start:end] = NOTHING
    decoded[:, text_lattice.starts] = text_lattice.lattice.symbols[
        choice_indices, paths
    ]
    contexts = np.zeros(len(paths), int)
    costs = text_lattice.lattice.costs[choice_indices, paths].sum(axis=1)
    for symbols in decoded.T:
        contexts, step_costs = char_model.advance(contexts, symbols)
        costs += step_costs
    return costs


@pytest.mark.parametrize("seed", range(40))
def test_viterbi_finds_minimum_cost_path(model, seed):
    rng = random.Random(seed)
    char_model = model.deobfuscator.model.value
    fragments = [
        "1",
        "0",
        "$",
        " ",
        " ",
        ". ",
        ",",
        "()",
        "o",
        "o",
        "d",
        "id",
        "stu",
        "loser",
        "é",
    ]
    text_lattice = build_text_lattice(
        RaggedArray.of_bytes(
            ["".join(rng.choices(fragments, k=size)).encode() for size in (10, 0, 3)]
        )
    )
    paths = np.array(
        list(
            product(
                *(
                    np.flatnonzero(costs != NO_EDGE)
                    for costs in text_lattice.lattice.costs
                )
            )
        )
    )
    best_path = find_best_path(text_lattice.lattice, char_model)
    assert (
        compute_path_costs(text_lattice, char_model, best_path[None])
        == compute_path_costs(text_lattice, char_model, paths).min()
    )
    assert best_path.tolist() in paths.tolist()


def test_blockwise_decoding_of_long_chain_matches_single_block_cost(model, monkeypatch):
    char_model = model.deobfuscator.model.value
    text = " ".join(generate_text(4, 300).replace(" ", "").replace("e", "3"))
    text_lattice = build_text_lattice(RaggedArray.of_bytes([text.encode()]))
    blockwise_path = find_best_path(text_lattice.lattice, char_model)
    assert len(blockwise_path) > 5 * viterbi.BLOCK_CHOICES
    monkeypatch.setattr(viterbi, "BLOCK_CHOICES", len(blockwise_path))
    assert (
        len(
            set(
                compute_path_costs(
                    text_lattice,
                    char_model,
                    np.stack(
                        [
                            blockwise_path,
                            find_best_path(text_lattice.lattice, char_model),
                        ]
                    ),
                )
            )
        )
        == 1
    )


def test_obfuscated_insults_score_same_as_plain_insults(spark, model):
    scores = apply_to_texts(spark, model.score, OBFUSCATION_CASES)
    assert (
        scores == apply_to_texts(spark, model.score, OBFUSCATION_CASES.values())
        and min(scores) > 0.5
    )


def test_surrounding_clean_text_does_not_dilute_insult_score(spark, model):
    long_text = generate_text(3, 300_000)
    clean_score, toxic_score, insult_only_score = apply_to_texts(
        spark,
        model.score,
        [long_text, f"{long_text} you idiot {long_text}", "you idiot"],
    )
    assert clean_score < 0.1 and toxic_score >= insult_only_score > 0.5


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = apply_to_texts(
        spark, model.score, [text for _, text in make_edge_case_documents()]
    )
    assert (
        len(scores) == len(make_edge_case_documents())
        and 0 < scores[0] == scores[1] == min(scores)
        and max(scores) < 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    flipped_labels = [
        (doc_id, toxic if assign_fold(doc_id, 5) else 1 - toxic)
        for doc_id, toxic in LABELS
    ]
    baseline_df, flipped_df = (
        toxicity_scores(spark, corpus(DOCUMENTS, labels=labels))
        for labels in (LABELS, flipped_labels)
    )
    assert dict(collect_sorted_rows(baseline_df, "doc_id", "score")) == pytest.approx(
        dict(collect_sorted_rows(flipped_df, "doc_id", "score"))
    )


def test_predicts_non_toxic_without_labels(spark, corpus):
    assert collect_sorted_rows(
        toxicity_scores(spark, corpus(make_edge_case_documents())), "predicted"
    ) == [(0,)] * len(make_edge_case_documents())


@pytest.fixture(scope="module")
def sample_model(spark, sample_folder):
    return toxicity_model(spark, str(sample_folder / "sf0.1"))


@pytest.mark.parametrize(
    "disguise",
    [
        lambda word: word[:2] + word[1:],
        lambda word: f"{word[:2]} {word[2:]}",
        lambda word: " ".join(word[i : i + 2] for i in range(0, len(word), 2)),
        "\t".join,
    ],
    ids=["one doubled letter", "split once", "split into pairs", "spaced by tabs"],
)
def test_sample_model_detects_lightly_obfuscated_insults(spark, sample_model, disguise):
    insults = "trash pathetic idiot worthless disgusting stupid clown loser scum moron".split()
    assert (
        np.mean(
            np.array(apply_to_texts(spark, sample_model.score, map(disguise, insults)))
            >= 0.5
        )
        >= 0.9
    )


def test_held_out_precision_and_recall_on_sample_data(
    spark, sample_folder, sample_model, monkeypatch
):
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: sample_model)
    source = str(sample_folder / "sf0.1")
    rows = toxicity_scores(spark, source).collect()
    labels = dict(read_rows(source, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    prediction_label_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = map(
        prediction_label_pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) > 0.9
        and true_positives / (true_positives + false_negatives) > 0.9
    )
