"""Tests for Kneser-Ney scoring against a reference implementation, and for quality classification."""

from collections import Counter, defaultdict
from math import log

import pytest

from tallyhall.llm import corpus, gram_shards, kneser_ney
from tallyhall.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    score_perplexity,
    train_kneser_ney,
)
from tallyhall.llm.quality import classify_quality
from tallyhall.llm.sampling import bounded_sample
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LABEL_SCHEMA,
    make_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_table,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order, longest_loop):
        self.order = order
        self.longest_loop = longest_loop
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if can_estimate
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[size - 1] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context)][min(count, 3)]
                    for count in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def numbered(self, words):
        run_lengths = dict.fromkeys(range(1, self.longest_loop + 1), 0)
        for i, word in enumerate(words):
            run_lengths = {
                lag: (length + 1) * (i >= lag and words[i - lag] == word)
                for lag, length in run_lengths.items()
            }
            yield word, max([0, *(length - lag for lag, length in run_lengths.items())])

    def grams(self, text):
        tokens = [
            *["<s>"] * (self.order - 1),
            *self.numbered((text or "").encode().lower().split()),
            "</s>",
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.totals[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        ngrams = self.grams(text)
        return len(ngrams), sum(
            log(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )


@pytest.mark.parametrize(
    ("order", "texts", "longest_loop"), [(3, 120, 0), (2, 1, 0), (3, 120, 4)]
)
def test_sharded_join_scores_match_reference_on_edge_cases(
    spark, order, texts, longest_loop
):
    trusted = [generate_text(seed, 3 + seed) for seed in range(texts)]
    reference = ReferenceKneserNey(trusted, order, longest_loop)
    vocabulary = [*reference.followers[()], b"unknown"]
    assert sum(
        reference.probability(((b"ka", 0),) * (order - 1), word) for word in vocabulary
    ) == pytest.approx(1)

    training_df = make_documents_df(spark, enumerate([*trusted, trusted[0], None, ""]))
    model = train_kneser_ney(training_df, order, longest_loop=longest_loop)
    repetitive_texts = [
        "ka ka",
        "ka",
        "ka ka ka ka to",
        "ka to " * 9,
        "ka to ka",
        "ka ka to " * 5,
        "ka to mi ne su " * 4,
    ]
    rows = [
        *enumerate(repetitive_texts),
        *((seed, generate_text(seed, 90).title()) for seed in range(100, 140)),
        *make_edge_case_rows(),
    ]
    scores_df = score_perplexity(
        make_documents_df(spark, rows), model, grams_per_shard=2000, frequent_slots=16
    )
    expected = sort_rows((doc_id, *reference.score(text)) for doc_id, text in set(rows))
    assert collect_sorted_rows(scores_df, "doc_id", "n_tokens", "log_prob") == [
        (*row[:2], pytest.approx(row[2])) for row in expected
    ]


def assert_scores_match_reference(spark, model, reference, rows):
    actual = collect_sorted_rows(
        score_perplexity(make_documents_df(spark, rows), model),
        "doc_id",
        "n_tokens",
        "log_prob",
    )
    expected = sort_rows((doc_id, *reference.score(text)) for doc_id, text in set(rows))
    assert actual == [(*row[:2], pytest.approx(row[2])) for row in expected]


def test_training_uses_all_texts_labelled_good_regardless_of_count_or_length(spark):
    padding = "x" * 400
    good_rows = list(
        enumerate(
            [
                *(
                    f"{generate_text(seed, 4)} {padding} {seed}"
                    for seed in range(21_000)
                ),
                f"{padding} ka " * 2500,
            ]
        )
    )
    other_rows = [
        (30_000, generate_text(30_000, 50)),
        (30_001, generate_text(30_001, 50)),
        (None, generate_text(30_002, 50)),
    ]
    labels = make_table(
        LABEL_SCHEMA,
        [*((doc_id, 1) for doc_id, _ in good_rows), (0, 1), (30_000, 0), (None, 1)],
    )
    model = corpus.build_quality_model(
        make_documents_df(spark, good_rows + other_rows), spark.createDataFrame(labels)
    )
    assert model.training.count() == len(good_rows)
    assert_scores_match_reference(
        spark,
        model,
        ReferenceKneserNey([text for _, text in good_rows], 3, 4),
        good_rows[::500] + other_rows,
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_with_split_words_replicated_shards_and_multiple_passes(
    spark, monkeypatch, order
):
    monkeypatch.setattr(gram_shards, "TEXT_BYTES_PER_PASS", 20_000)
    monkeypatch.setattr(gram_shards, "TEXT_BYTES_PER_COPY", 3_000)
    trusted = [generate_text(seed, 3 + seed) for seed in range(120)]
    model = train_kneser_ney(
        make_documents_df(spark, enumerate(trusted)), order, tokens_per_shard=1200
    )
    assert model.shards.layout.shards == 7 and len(model.shards.layout.split) > 1
    rows = [
        *((seed, generate_text(seed, 90)) for seed in range(100, 160)),
        (1, None),
        (2, "ka unknown to ka"),
        (2, "ka"),
    ]
    assert_scores_match_reference(
        spark, model, ReferenceKneserNey(trusted, order, 4), [*rows, rows[0]]
    )


def test_each_text_yields_two_partial_sum_rows_regardless_of_shards_and_passes(
    spark, monkeypatch
):
    original_by_owner = kneser_ney._by_owner
    row_counts = []

    def record_row_count(partial_sums_df):
        row_counts.append(partial_sums_df.count())
        return original_by_owner(partial_sums_df)

    trusted = [generate_text(seed, 60) for seed in range(60)]
    rows = [(seed, generate_text(seed, 90)) for seed in range(100, 160)]
    model = train_kneser_ney(
        make_documents_df(spark, enumerate(trusted)), tokens_per_shard=1200
    )
    monkeypatch.setattr(gram_shards, "TEXT_BYTES_PER_PASS", 10_000)
    monkeypatch.setattr(kneser_ney, "_by_owner", record_row_count)
    scores_df = score_perplexity(
        make_documents_df(spark, rows), model, grams_per_shard=200, frequent_slots=16
    )
    assert row_counts == [2 * len(rows)]
    reference_score = ReferenceKneserNey(trusted, 3, 4).score
    assert collect_sorted_rows(scores_df, "doc_id", "log_prob") == [
        (doc_id, pytest.approx(reference_score(text)[1])) for doc_id, text in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_rejects_low_quality_and_keeps_clean_text_including_low_resource_language(
    spark,
):
    trusted = [
        (
            seed,
            generate_text(seed, 150, "xb" if seed < 4 else "xa"),
            "xb" if seed < 4 else "xa",
        )
        for seed in range(200)
    ]
    languages = enumerate(["xa", "xb", None] * 90, 1000)
    clean = [
        (seed, generate_text(seed, 2 + seed % 200, lang or "xa"), lang)
        for seed, lang in languages
    ]
    duplicates = [(doc_id, clean[100][1], "xb") for doc_id in range(2000, 2300)]
    # Simulate low-quality documents by corrupting clean text.
    low_quality = [
        (seed, generate_text(seed, 100).replace(" ", "$$$ "), lang)
        for seed, lang in enumerate(["xa", None] * 8, 3000)
    ]
    blank = [(4000, None, "xa"), (4001, " ", "other")]
    model = train_kneser_ney(make_documents_df(spark, trusted))
    classified_df = classify_quality(
        make_documents_df(spark, trusted + clean + duplicates + low_quality + blank),
        model,
    )
    rows = collect_sorted_rows(
        classified_df, "doc_id", "keep", "lang", "cutoff", "bucket"
    )
    assert [row[0] for row in rows if not row[1]] == [
        row[0] for row in low_quality + blank
    ]
    cutoffs = {row[2]: row[3] for row in rows}
    assert len(set(cutoffs.values())) == 4 and cutoffs["other"] is None
    bucket_counts = Counter(
        row[4] for row in rows if row[2] == "xb" and 1000 <= row[0] < 2000
    )
    assert all(27 <= bucket_counts[name] <= 33 for name in ("head", "middle", "tail"))


@pytest.mark.parametrize("original", ["trusted", "typical", "junk"])
def test_large_near_duplicate_cluster_does_not_affect_classification(spark, original):
    trusted = [(seed, generate_text(seed, 400), "xa") for seed in range(30)]
    clean = [
        (
            seed,
            f"{generate_text(seed, 200)} {generate_text(seed, seed % 40, 'xb')}",
            "xa",
        )
        for seed in range(1000, 1300)
    ]
    # Simulate low-quality documents by corrupting clean text.
    low_quality = [
        (seed, generate_text(seed, 400).replace(" ", "$$$ "), "xa")
        for seed in range(2000, 2010)
    ]
    text = {"trusted": trusted, "typical": clean, "junk": low_quality}[original][5][1]
    near_duplicates = [
        (seed, replace_words(text, 1, seed), "xa") for seed in range(3000, 3700)
    ]
    model = train_kneser_ney(make_documents_df(spark, trusted))
    classified_df = classify_quality(
        make_documents_df(spark, clean + low_quality + near_duplicates), model
    )
    assert collect_sorted_rows(
        classified_df.filter("doc_id < 3000 AND NOT keep"), "doc_id"
    ) == [row[:1] for row in low_quality]


def test_rejects_low_quality_when_most_texts_overlap_training_data(spark):
    trusted = [(seed, generate_text(seed, 400), "xa") for seed in range(30)]
    overlapping = [
        (
            seed,
            f"{generate_text(seed % 30, seed % 7 * 60)} {generate_text(seed, 100)}",
            "xa",
        )
        for seed in range(1000, 1300)
    ]
    # Simulate low-quality documents by corrupting clean text.
    low_quality = [
        (seed, generate_text(seed, 400).replace(" ", "$$$ "), "xa")
        for seed in range(2000, 2010)
    ]
    classified_df = classify_quality(
        make_documents_df(spark, overlapping + low_quality),
        train_kneser_ney(make_documents_df(spark, trusted)),
    )
    assert collect_sorted_rows(classified_df.filter("NOT keep"), "doc_id") == [
        row[:1] for row in low_quality
    ]


def test_rejects_degenerate_repetition_and_keeps_natural_repetition(spark):
    trusted = [(seed, generate_text(seed, 400), "xa") for seed in range(30)]
    clean = [(seed, generate_text(seed, 200), "xa") for seed in range(1000, 1100)]
    natural_repeats = [
        (1100, f"{generate_text(1100, 200)} ka ka ka ka ka", "xa"),
        (1101, f"{generate_text(1101, 40)}\n" * 5, "xa"),
    ]
    # Simulate low-quality documents by repeating common words.
    repetitive_texts = [
        "ka " * 200,
        "ka to " * 100,
        "to mi ka ne " * 50,
        "".join(f"{word} " * 20 for word in generate_text(1, 9).split()),
    ]
    low_quality = [
        (doc_id, text, "xa") for doc_id, text in enumerate(repetitive_texts, 2000)
    ]
    classified_df = classify_quality(
        make_documents_df(spark, clean + natural_repeats + low_quality),
        train_kneser_ney(make_documents_df(spark, trusted)),
    )
    assert collect_sorted_rows(classified_df.filter("NOT keep"), "doc_id") == [
        row[:1] for row in low_quality
    ]


def test_bounded_sample_respects_limits_and_ignores_duplicates_and_row_order(spark):
    rows = [(seed, generate_text(seed, 20)) for seed in range(300)]
    count_limited = collect_sorted_rows(
        bounded_sample(make_documents_df(spark, rows), 50, 10**6)
    )
    size_limited = collect_sorted_rows(
        bounded_sample(make_documents_df(spark, rows[::-1] * 2), 50, 2000)
    )
    assert len(count_limited) == 50 and set(size_limited) < set(count_limited)
    assert 1800 < sum(len(text) for (text,) in size_limited) <= 2000
