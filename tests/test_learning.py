"""Evaluate the models on held-out titles."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from reelstar.learning.genre_model import genre_prediction
from reelstar.learning.naive_bayes import classify
from reelstar.learning.rating_model import rating_prediction
from reelstar.learning.runtime_model import runtime_imputation
from reelstar.sources.tables import SCHEMAS
from tests.support import (
    DuckDBReference,
    assert_rows,
    make_df,
    collect_sorted,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def exact(medium_dir):
    return DuckDBReference(medium_dir)


def check_and_collect_outcomes(result_df, actuals):
    """Check the labels and the split; return train labels, test outcomes and all predictions."""
    rows = collect_sorted(result_df)
    assert [(row[0], row[2]) for row in rows] == sorted(actuals.items())
    for tconst, split, actual, _ in rows:
        labelled_split = "test" if tconst[-1] in "05" else "train"
        assert split == ("unlabelled" if actual is None else labelled_split)
    train = [actual for _, split, actual, _ in rows if split == "train"]
    return (
        train,
        [row[2:] for row in rows if row[1] == "test"],
        [row[3] for row in rows],
    )


def test_runtime_imputation_beats_median_baseline(spark, medium_dir, exact):
    runtimes = exact.rows("gold_dim_title", "tconst, runtime_minutes")
    actuals = {tconst: runtime if runtime > 0 else None for tconst, runtime in runtimes}
    train, test, predictions = check_and_collect_outcomes(
        runtime_imputation(spark, medium_dir), actuals
    )
    baseline = statistics.median(train)
    assert len(test) >= 150 and min(predictions) >= 1
    error = statistics.median(abs(actual - pred) for actual, pred in test)
    assert error <= 0.6 * statistics.median(
        abs(actual - baseline) for actual, _ in test
    )


def test_genre_prediction_beats_majority_class_baseline(spark, medium_dir, exact):
    titles = dict(exact.rows("gold_dim_title", "title_key, tconst"))
    links = sorted(exact.rows("genre_links"), reverse=True)
    primary_genres = {
        titles[title]: genre for title, genre, order, _ in links if order == 0
    }
    actuals = dict.fromkeys(titles.values()) | primary_genres
    train, test, predictions = check_and_collect_outcomes(
        genre_prediction(spark, medium_dir), actuals
    )
    majority_class = statistics.mode(train)
    assert len(test) >= 500 and set(predictions) <= set(train)
    accuracy_gain = statistics.mean(
        (actual == pred) - (actual == majority_class) for actual, pred in test
    )
    assert accuracy_gain >= 0.15


@pytest.mark.parametrize(
    ("model", "table", "column", "value"),
    [
        (rating_prediction, "title_ratings", 1, "1.0"),
        (runtime_imputation, "title_basics", 7, "999"),
        (genre_prediction, "title_basics", 8, "Invented"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, data_dir, tmp_path, model, table, column, value
):
    tables = {name: read_table_rows(data_dir, name)[::-1] for name in SCHEMAS}
    tables[table] = [
        (
            (*row[:column], value, *row[column + 1 :])
            if (row[0] or "").endswith(("0", "5"))
            else row
        )
        for row in tables[table]
    ]
    before_df = model(spark, data_dir)
    after_df = model(spark, write_tables(tmp_path, **tables))
    assert [row[::3] for row in collect_sorted(after_df)] == [
        row[::3] for row in collect_sorted(before_df)
    ]


def test_classify_distinguishes_classes_across_multiple_blocks(spark):
    examples = [(n, f"class{n % 70}" if n < 700 else None) for n in range(771)] + [
        (-1, "class9")
    ]
    predictions_df = classify(
        make_df(spark, examples, "id int, label string"),
        make_df(spark, [(n, n % 70) for n in range(770)], "id int, feature int"),
        "id",
    )
    expected = [(n, f"class{n % 70}") for n in range(700, 770)] + [(770, "class9")]
    assert_rows(
        predictions_df.filter("label IS NULL").select("id", "predicted"), expected
    )


def features_by_title(reference):
    """Return the sets of people, genres and regions for each title."""
    titles = dict(reference.rows("gold_dim_title", "title_key, tconst"))
    people = dict(reference.rows("gold_dim_name", "name_key, nconst"))
    features = {tconst: (set(), set(), set()) for tconst in titles.values()}
    for table in ("gold_dim_principals", "gold_bridge_title_crew"):
        for title, person in reference.rows(table, "title_key, name_key"):
            features[titles[title]][0].add(people[person])
    for title, genre in reference.rows("genre_links", "title_key, genre_name"):
        features[titles[title]][1].add(f"genre {genre}")
    for tconst, region in reference.rows("resolved_akas", "title_id, region_code"):
        if region != "Unknown":
            features[tconst][2].add(f"region {region}")
    return features


def weighted_jaccard_matrix(features):
    """Return the sorted titles and their pairwise weighted Jaccard similarities (zero diagonal)."""
    titles = sorted(features)
    inverted_index = defaultdict(list)
    for index, title in enumerate(titles):
        for feature in set().union(*features[title]):
            inverted_index[feature].append(index)
    intersection = np.zeros((len(titles), len(titles)))
    for indices in inverted_index.values():
        intersection[np.ix_(indices, indices)] += math.ceil(
            math.log1p(len(titles) / len(indices)) * 1000
        )
    totals = intersection.diagonal().copy()
    np.fill_diagonal(intersection, 0)
    return titles, intersection / np.maximum(totals[:, None] + totals - intersection, 1)
