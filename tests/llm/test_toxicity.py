import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import jobs
from reelmart.llm.corpus import read_labels
from reelmart.llm.fuzzy_lexicon import FuzzyLexicon
from reelmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import to_multiset, make_df, collect_records

# All insults and example sentences are synthetic test data.
MODEL = ToxicityModel(dict.fromkeys(["grumbler", "snork", "oaf"], 1.0))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def nearest_misspelled_stem(word, stems):
    matches = []
    for stem in stems:
        for end in range(len(word) + 1):
            missing_last_char = word[end : end + 1] != stem[-1]
            edits = edit_distance(word[:end], stem[:-1]) + missing_last_char
            if edits <= (len(stem) - missing_last_char) // 5:
                matches.append((edits, f"{stem}*"))
    return min(
        matches, key=lambda match: (match[0], -len(match[1]), match[1]), default=None
    )


def score_texts(spark, texts, model=MODEL):
    docs = with_conflicting_columns(make_documents_df(spark, texts), "score", "HITS")
    return collect_records(score_toxicity(docs, model).orderBy("doc_id"))


@given(
    st.sets(st.text("ab", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abc", max_size=12)),
)
@settings(deadline=None)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms, max_edits=2)
    for word in (
        *words,
        *(term[1:] for term in terms),
        *(f"c{term}c" for term in terms),
    ):
        distances = ((edit_distance(word, term), term) for term in terms)
        assert lexicon.nearest(word) == min(
            (pair for pair in distances if pair[0] <= len(pair[1]) // 5), default=None
        )


@given(
    st.sets(st.text("ab", min_size=1, max_size=12), max_size=8),
    st.lists(st.text("abc", max_size=12)),
)
@settings(deadline=None)
def test_word_matches_longest_prefix_stem(stems, words):
    lexicon = FuzzyLexicon([f"{stem}*" for stem in stems], max_edits=2)
    for word in (
        *words,
        *stems,
        *(f"{stem}cab" for stem in stems),
        *(f"c{stem[1:-1]}" for stem in stems),
    ):
        longest = max(filter(word.startswith, stems), key=len, default=None)
        assert lexicon.nearest(word) == (
            (0, f"{longest}*") if longest else nearest_misspelled_stem(word, stems)
        )


def test_misspelled_stem_matches_with_any_suffix():
    lexicon = FuzzyLexicon(["grumbl*", "snork*", "oaf*"], max_edits=1)
    assert {
        lexicon.nearest(word)
        for word in ("grimbling", "grmbled", "gruumbles", "grumbking")
    } == {(1, "grumbl*")}
    assert [lexicon.nearest(word) for word in ("snarkish", "snoring", "oakish")] == [
        (1, "snork*"),
        None,
        None,
    ]


def test_match_precedence_is_exact_then_stem_then_fuzzy():
    lexicon = FuzzyLexicon(["grumbler", "grumbl*"], max_edits=1)
    matches = [
        lexicon.nearest(word)
        for word in ("grumbler", "grumblers", "grumbeler", "grimbling")
    ]
    assert matches == [(0, "grumbler"), (0, "grumbl*"), (1, "grumbler"), (1, "grumbl*")]


def test_detects_misspelled_and_obfuscated_terms(spark):
    (row,) = score_texts(
        spark, ["GRUMBLER, grumbeler gr*mbler sn0rk snoooork oaf! oak loaf snorkels"]
    )
    assert [(hit["position"], hit["term"], hit["edits"]) for hit in row["hits"]] == [
        (0, "grumbler", 0),
        (1, "grumbler", 1),
        (2, "grumbler", 1),
        (3, "snork", 0),
        (4, "snork", 0),
        (5, "oaf", 0),
    ]


def test_abuse_scores_above_mention_and_quotation(spark):
    quoted_text = "it read “go away you snork” on the wall"
    texts = [
        "you utter snork",
        "what a snork",
        "the word snork is rude",
        quoted_text,
        "hi",
    ]
    abuse, plain, mention, quotation, clean = (
        row["score"] for row in score_texts(spark, texts)
    )
    assert abuse > plain > jobs.TOXICITY_THRESHOLD > mention > quotation > clean


def test_terms_outside_quotes_are_not_discounted(spark):
    after, before, plain = score_texts(
        spark, ['"fine" snork', 'snork "fine"', "fine snork"]
    )
    assert after["score"] == before["score"] == plain["score"]


def test_edge_case_texts_score_as_clean_and_long_text_is_not_truncated(spark):
    *edge_rows, long_row = score_texts(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(0, 200_000) + " you grumbler",
        ],
    )
    assert len({row["score"] for row in edge_rows}) == 1
    assert [hit["position"] for hit in long_row["hits"]] == [200_001]


def test_fit_learns_terms_but_not_lookalikes_or_words_from_duplicates(spark):
    toxic = [f"{generate_text(seed, 60)} grumbler" for seed in range(30)] + [
        "grumbler bystander"
    ] * 40
    clean = [f"{generate_text(seed, 60)} crumbler" for seed in range(100, 400)]
    labels = [(7 * i, int(i < len(toxic))) for i in range(len(toxic + clean))] + [
        (None, 1),
        (0, None),
    ]
    model = fit_toxicity(
        make_documents_df(spark, toxic + clean),
        make_df(spark, "doc_id long, label int", labels),
    )
    assert [term for term, weight in model.terms.items() if weight > 0.99] == [
        "grumbler"
    ]
    assert "crumbler" in model.lookalikes
    assert [
        len(row["hits"])
        for row in score_texts(spark, ["crumbler bystander", "grumblr"], model)
    ] == [0, 1]


def test_fit_learns_stem_from_rare_inflections_but_not_from_one_frequent_word(spark):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "dnrst"]
    toxic = [
        f"{generate_text(seed, 60)} snork{suffix} grumbler"
        for seed, suffix in enumerate(suffixes)
    ]
    clean = [generate_text(seed, 60) for seed in range(100, 400)] + [
        "snorkel",
        "a snorkel",
    ]
    labels = [(7 * i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    model = fit_toxicity(
        make_documents_df(spark, toxic + clean),
        make_df(spark, "doc_id long, label int", labels),
    )
    rows = score_texts(spark, ["snorkish", "snorkel", "snore", "grumpy"], model)
    assert [[hit["term"] for hit in row["hits"]] for row in rows] == [
        ["snork*"],
        [],
        [],
        [],
    ]


def test_fit_learns_predictive_term_alongside_stronger_terms_but_not_words_from_near_duplicates(
    spark,
):
    stronger_terms = "grumbler snork oaf dolt"
    toxic = [
        f"{generate_text(seed, 60)} {stronger_terms}" + " wazzock" * (seed < 10)
        for seed in range(30)
    ]
    toxic += [
        f"{generate_text(50, 60)} {stronger_terms} bystander {generate_text(seed, 1)}"
        for seed in range(60, 72)
    ]
    clean = [generate_text(seed, 60) for seed in range(100, 400)]
    label_rows = [(7 * i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    docs = make_documents_df(spark, toxic + clean)
    labels = make_df(spark, "doc_id long, label int", label_rows)
    insult, benign = score_texts(
        spark, ["you wazzock", "you bystander"], fit_toxicity(docs, labels)
    )
    assert insult["score"] > jobs.TOXICITY_THRESHOLD and not benign["hits"]
    without_weak_terms = fit_toxicity(
        docs, labels, terms_per_document=0, max_weak_terms=0
    )
    assert set(without_weak_terms.terms) == {*stronger_terms.split(), "wazzock"}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(7 * i).encode()) % 4 == 2 for i in range(200)]
    texts = [
        generate_text(i, 40) + " snork" * is_held_out
        for i, is_held_out in enumerate(held_out)
    ]
    labels = [(7 * i, 1, int(is_held_out)) for i, is_held_out in enumerate(held_out)]
    rows = collect_records(
        jobs.toxicity_scores(spark, write_corpus(tmp_path, texts, labels)).orderBy(
            "doc_id"
        )
    )
    assert [row["held_out"] for row in rows] == held_out
    assert not any(row["predicted"] for row in rows)


def test_classifies_held_out_documents_accurately(spark, large_sample):
    predictions = jobs.toxicity_scores(spark, large_sample).filter("held_out")
    confusion = to_multiset(
        predictions.join(read_labels(spark, large_sample, "toxic"), "doc_id").select(
            "label", "predicted"
        )
    )
    assert (
        confusion[1, 1]
        >= 0.9 * (confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0
    )
