"""Test the language, toxicity and quality classifiers. All texts, including the insults, are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.identity_terms import generate_counterfactual_pairs
from orderloom.llm.language import fit_language_model
from orderloom.llm.quality import QualityModel, fit_quality_model, init_model
from orderloom.llm.toxicity import fit_toxicity_model, remove_toxic
from orderloom.llm.training import SampleLimit, sample_per_class
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

# Synthetic languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk en er og et øj",
    "no": "sk en er og et øy",
    "sv": "sk en er og et öj",
    "es": "la do ra mi co ción",
    "pt": "la do ra mi co ção",
    "xx": "жа ку ли но",
}


def generate_language_text(language, seed, num_words=40):
    rng = Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def evaluate_column(spark, column, texts):
    return [
        value
        for _, value in sorted(
            make_documents(spark, texts).select("doc_id", column).collect()
        )
    ]


def make_labelled_documents(spark, label_column, examples):
    """Create document and label DataFrames, including null, duplicate and orphaned labels."""
    docs_df = make_documents(
        spark,
        [
            *enumerate(text for text, _ in examples),
            (-1, None),
            (-2, "x"),
            (None, "no id"),
        ],
    )
    labels = [
        *enumerate(label for _, label in examples),
        (0, examples[0][1]),
        (-1, 0),
        (-2, None),
        (-3, 1),
        (None, 1),
    ]
    return docs_df, make_documents(spark, labels, f"doc_id long, {label_column} int")


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    rows = [
        (n, "x" * (10 if n % 2 else 100), n % 2 if n > 5 else 2) for n in range(2000)
    ]
    samples = []
    for docs_df in (
        make_documents(spark, rows, "doc_id long, text string, label int", partitions)
        for partitions in (1, 5)
    ):
        sample_df, class_counts = sample_per_class(
            docs_df, docs_df, SampleLimit(texts=50, bytes=1000)
        )
        assert class_counts == {0: 997, 1: 997, 2: 6}
        samples.append(collect_sorted_rows(sample_df))
    assert samples[0] == samples[1]
    assert [sum(row[0] == label for row in samples[0]) for label in range(3)] == [
        10,
        50,
        6,
    ]


def test_distinguishes_closely_related_languages(spark):
    examples = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows = [
        (n, *example)
        for n, example in enumerate(
            [*examples, (None, "da"), ("", "pt"), ("unlabelled", None)]
        )
    ]
    model = fit_language_model(
        make_documents(spark, rows * 2, "doc_id long, text string, lang string")
    )
    assert model.families.names == ["germanic", "romance", "xx"]

    held_out = [
        (generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30, 50)
    ]
    held_out += [
        (
            f"{generate_language_text('es', 0, 2000)} {generate_language_text('sv', 0, 400_000)}",
            "sv",
        )
    ]
    held_out += [(text, "und") for text in (None, "", "12 34 ?!", "\U0001f600")]
    predictions = evaluate_column(
        spark, model.predict("text"), [text for text, _ in held_out]
    )
    assert [prediction.lang for prediction in predictions] == [
        language for _, language in held_out
    ]
    assert all(
        (
            prediction.score == 0
            if prediction.lang == "und"
            else 0.25 < prediction.score <= 1
        )
        for prediction in predictions
    )


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("da", ("da", 1))])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    model = fit_language_model(
        make_documents(
            spark, [(1, "en og", lang)], "doc_id long, text string, lang string"
        )
    )
    assert evaluate_column(spark, model.predict("text"), ["la do"]) == [expected]


def test_swaps_identity_terms_within_their_category():
    pairs = generate_counterfactual_pairs(
        ["Nothing here. Women met men! Menus"], [["women", "men"]]
    )
    assert list(pairs) == [(" women met men", " men met women")]


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(spark):
    # The identity term appears only in toxic examples, some of which have no other toxicity signal.
    examples = [
        (f"{generate_text(n, 8)} muslims {'vermin' if n % 4 else ''}", 1)
        for n in range(80)
    ]
    examples += [(f"{generate_text(n, 8)} vermin", 1) for n in range(80, 120)] + [
        (generate_text(n, 10), 0) for n in range(120, 600)
    ]
    training_dfs = make_labelled_documents(spark, "toxic", examples)
    texts = [
        "Muslims opened a bakery",
        "Christians opened a bakery",
        "Muslims are vermin",
        "Christians are vermin",
    ]
    baseline_scores, debiased_scores = (
        evaluate_column(
            spark,
            fit_toxicity_model(*training_dfs, fairness=weight).score("text"),
            texts,
        )
        for weight in (0, 1)
    )
    assert baseline_scores[0] > 0.8 and baseline_scores[1] < 0.1
    assert max(debiased_scores[:2]) < 0.1 and min(debiased_scores[2:]) > 0.9


def test_detects_toxicity_at_any_position_and_keeps_clean_documents(spark):
    examples = [
        (f"{generate_text(n)} {'' if n % 5 else 'you vermin'}", int(n % 5 == 0))
        for n in range(300)
    ]
    model = fit_toxicity_model(*make_labelled_documents(spark, "toxic", examples))
    clean_texts = [*EDGE_CASE_TEXTS, generate_text("long", 500_000)]
    docs_df = make_documents(
        spark, [*clean_texts, f"{clean_texts[-1]} You vermin!", "you verminous lot"]
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(collect_sorted_rows(filtered_df, "doc_id")) == [
        (doc_id,) for doc_id in range(len(clean_texts))
    ]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = vars(init_model(rng)).values()
    model = QualityModel(
        *(param + rng.normal(0, 0.1, param.shape) for param in initial_params)
    )
    texts = pa.array([generate_text(1, 150), "short", ""])
    labels = np.array([1, 0, 0])

    def compute_loss():
        scores = model.probabilities(texts).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for param, gradient in zip(
        vars(model).values(), model.gradients(texts, labels, np.ones(3)), strict=True
    ):
        perturbation = rng.normal(0, 1e-8, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_quality_score_reflects_the_entire_text(spark):
    def generate_low_quality_text(seed, num_words=60):
        return generate_text(seed, num_words).replace(
            " ", Random(seed).choice(["$$$ ", " | "])
        )

    examples = [(generate_low_quality_text(n), 0) for n in range(30)] + [
        (generate_text(n), 1) for n in range(30, 100)
    ]
    model = fit_quality_model(
        *make_labelled_documents(spark, "quality", examples), steps=100
    )
    texts = [
        generate_text("new"),
        generate_text("long", 500_000),
        generate_low_quality_text("new"),
        f"{generate_text(0, 2000)} {generate_low_quality_text(0, 400_000)}",
        *EDGE_CASE_TEXTS,
    ]
    scores = evaluate_column(spark, model.score("text"), texts)
    assert min(scores[:2]) > 0.9 and max(scores[2:4]) < 0.1
    assert all(0 <= score <= 1 for score in scores) and scores[4] == pytest.approx(
        scores[5]
    )


def test_scores_are_constant_without_labels(spark):
    docs_df = make_documents(spark, ["one", None])
    labels_df = make_documents(spark, [], "doc_id long, quality int, toxic int")
    assert evaluate_column(
        spark, fit_quality_model(docs_df, labels_df).score("text"), ["one", None]
    ) == [0.5, 0.5]
    assert remove_toxic(docs_df, fit_toxicity_model(docs_df, labels_df)).count() == 2
