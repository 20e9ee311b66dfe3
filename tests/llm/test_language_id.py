from collections import Counter, defaultdict

import numpy as np

from bordereau.llm.grams import gram_hash, hash_ngrams
from bordereau.llm.language_id import (
    NGRAM_ORDERS,
    FREQUENCY_THRESHOLDS,
    train_language_identifier,
)
from bordereau.llm.queries import language_predictions
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.words import extract_letter_words
from tests.llm.support import (
    assign_fold,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import collect_sorted_rows

# Eleven synthetic languages, enough to split the mask lookup into two chunks.
SYLLABLES = {
    f"x{consonant}": [consonant + vowel for vowel in "aeiouäя"]
    for consonant in "bdfgklmnprs"
}
TRAINING_ROWS = [
    (generate_text(seed, 200, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(3 + (lang == "xk"))
]


def train_identifier(spark, **options):
    rows = [
        *TRAINING_ROWS,
        (generate_text(0, 500, SYLLABLES["xb"]), None),
        (None, "xk"),
    ]
    return train_language_identifier(
        spark.createDataFrame(rows, "text string, lang string"), **options
    )


def predict_languages(spark, identifier, texts) -> list[tuple]:
    docs = make_documents_df(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            docs.select("doc_id", identifier.identify("text"))
        )
    ]


def test_ngrams_come_from_lowercased_space_padded_words():
    words, occurrences = extract_letter_words(
        RaggedArray.of_bytes(["Ab, 12 é-ab".encode()])
    )
    expected = [
        gram_hash(ngram)
        for ngram in [" a", "ab", "b ", " ab", "ab "] * 2 + [" é", "é ", " é "]
    ]
    assert sorted(
        hash_ngrams(words, (2, 3)).spell_out(occurrences).values.tolist()
    ) == sorted(expected)


def test_identifies_every_language_and_handles_edge_cases(spark):
    identifier = train_identifier(spark)
    short_texts = [generate_text(77, 8, syllables) for syllables in SYLLABLES.values()]
    assert [
        lang for lang, _ in predict_languages(spark, identifier, short_texts)
    ] == list(SYLLABLES)
    texts_without_letters = [None, "", " \n", "123 + 456!", "\u0301"]
    assert predict_languages(spark, identifier, [*texts_without_letters, "語"]) == [
        ("und", 0)
    ] * 5 + [("xk", 0)]
    long_mixed_text = (
        generate_text(1, 5_000, SYLLABLES["xb"])
        + " "
        + generate_text(1, 20_000, SYLLABLES["xs"])
    )
    assert predict_languages(spark, identifier, [long_mixed_text])[0][0] == "xs"


def test_corrects_for_false_positives_in_saturated_filter(spark):
    filters = train_identifier(spark, max_table_bytes=512 * 11).filters.value
    words, occurrences = extract_letter_words(
        RaggedArray.of_bytes(
            [generate_text(0, 5_000, list(map(chr, range(0x4E00, 0x5000)))).encode()]
        )
    )
    num_ngrams = len(hash_ngrams(words, NGRAM_ORDERS).spell_out(occurrences).values)
    assert filters.false_positives[:, 0].min() > 0.3
    assert abs(filters.corrected_hits(words, occurrences)).max() < 0.1 * num_ngrams


def extract_ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in text.split()]
    return [
        word[start : start + order]
        for word in padded_words
        for order in NGRAM_ORDERS
        for start in range(len(word) - order + 1)
    ]


def test_masks_and_predictions_match_exact_sets(spark):
    counts = defaultdict(Counter)
    for text, lang in TRAINING_ROWS:
        counts[lang].update(extract_ngrams(text))
    identifier = train_identifier(spark)
    languages = identifier.filters.value.languages
    ngrams = sorted(set().union(*counts.values()))
    frequencies = np.array(
        [[counts[lang][ngram] for lang in languages] for ngram in ngrams], float
    )
    frequencies /= frequencies.sum(axis=0)
    exact_masks = sum(
        ((frequencies > 0) & (frequencies >= threshold)) << bit
        for bit, threshold in enumerate(FREQUENCY_THRESHOLDS)
    )
    masks = identifier.filters.value.masks(np.uint64(list(map(gram_hash, ngrams))))
    assert (masks & exact_masks == exact_masks).all() and (
        masks != exact_masks
    ).mean() < 0.02

    syllable_lists = list(SYLLABLES.values())
    mixed_texts = [
        f"{generate_text(n, 30, syllable_lists[n % 11])} {generate_text(n, 15 + 30 * (n % 2), syllable_lists[n // 4])}"
        for n in range(44)
    ]
    hits = [
        np.bitwise_count(
            exact_masks[[ngrams.index(ngram) for ngram in extract_ngrams(text)]]
        ).sum(axis=0)
        for text in mixed_texts
    ]
    assert [lang for lang, _ in predict_languages(spark, identifier, mixed_texts)] == [
        languages[row.argmax()] for row in hits
    ]


def test_distinguishes_languages_with_fully_overlapping_ngrams(spark):
    text_by_lang = {
        lang: generate_text(1, 30_000, SYLLABLES[lang]) for lang in ("xb", "xd")
    }
    rows = [(text_by_lang[lang], lang) for lang in text_by_lang] * 20 + [
        (text_by_lang["xb"], "xd"),
        (text_by_lang["xd"], "xb"),
    ]
    identifier = train_language_identifier(
        spark.createDataFrame(rows, "text string, lang string")
    )
    assert [
        lang
        for lang, _ in predict_languages(
            spark,
            identifier,
            [generate_text(2, 9, SYLLABLES[lang]) for lang in text_by_lang],
        )
    ] == list(text_by_lang)


def test_supports_hundreds_of_languages(spark):
    texts = [chr(0x4E00 + n) * 3 for n in range(300)]
    identifier = train_language_identifier(
        make_documents_df(spark, enumerate(texts)).withColumnRenamed("doc_id", "lang")
    )
    assert [lang for lang, _ in predict_languages(spark, identifier, texts)] == list(
        map(str, range(300))
    )


def test_training_excludes_held_out_and_unlabelled_rows(spark, corpus):
    rows = [
        (
            doc_id,
            text,
            "secret" if doc_id is None or assign_fold(doc_id, 3) == 1 else None,
        )
        for doc_id, text in make_edge_case_documents()
    ]
    assert collect_sorted_rows(
        language_predictions(spark, corpus(rows)), "lang_pred", "score"
    ) == [("und", 0)] * len(rows)


def test_held_out_accuracy_on_sample(spark, sample):
    labels = dict(read_rows(sample, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, sample).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
