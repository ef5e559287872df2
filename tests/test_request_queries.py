"""Brute-force checks of request-serving and neighbor-evaluation queries on synthetic films."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from cartreel.cli import main
from cartreel.operators.rating_model import RatingModel
from cartreel.queries import recommendations, streams
from cartreel.session import TASK_ENTRIES_KEY
from cartreel.sources.scratch import outputs_under
from cartreel.sources.tables import read_table
from tests.films import (
    STOP_WORDS,
    make_edge_case_descriptions,
    make_synthetic_ratings,
    reference_cosine_scores,
    term_counts,
)
from tests.support import assert_same_rows, tuples, write_tables

TEXTS = dict(enumerate(make_edge_case_descriptions().values()))
NEIGHBORS = {
    film: list(reference_cosine_scores(TEXTS[film], TEXTS).items())[1:31]
    for film in TEXTS
}
GENRES = {
    film: {["Drama", "Farce", ""][film % 3], "Noir" * (film % 2)} - {""}
    for film in TEXTS
}
VOTES = {film: (float(min(film, 50)), 9.5 - film % 7) for film in TEXTS}
RATINGS = make_synthetic_ratings()
FIRST_ITEM, USER = 2**33, RATINGS[-1][0]

EARLY = datetime(2025, 1, 15)
LATE = datetime(2025, 1, 16)
MATCHED_REQUESTS = [
    (1, USER, 0, EARLY),
    (2, None, 12, EARLY),
    (3, 5, 3, LATE),
    (4, USER, 0, LATE),
]
UNMATCHED_REQUESTS = [(5, USER, "film 0", EARLY), (6, None, None, LATE)]
REQUESTS = [
    (request_id, user, f"Film {seed}", ts)
    for request_id, user, seed, ts in MATCHED_REQUESTS
] + UNMATCHED_REQUESTS
EXPECTED_SIMILAR_TITLES = [
    (request_id, rank, seed, film, f"Film {film}", score)
    for request_id, _, seed, _ in MATCHED_REQUESTS
    for rank, (film, score) in enumerate(NEIGHBORS[seed][:10], 1)
]


def write_films(folder, texts, **tables) -> str:
    def make_row(film):
        genres = str([{"id": 1, "name": name} for name in sorted(GENRES[film]) * 2])
        return (
            film,
            str(film),
            f"Film {film}",
            texts[film],
            None,
            genres,
            None,
            *VOTES[film],
        )

    tables["film_links"] = [(FIRST_ITEM + film, str(film)) for film in texts]
    return write_tables(
        folder, film_metadata=map(make_row, texts), stop_words=zip(STOP_WORDS), **tables
    )


def chart(films) -> list[tuple[int, float]]:
    min_votes = np.quantile([VOTES[film][0] for film in films], 0.95)
    mean = fmean(int(VOTES[film][1]) for film in films)
    qualified = ((film, *VOTES[film]) for film in films if VOTES[film][0] >= min_votes)
    weighted = [
        (film, float((v * r + min_votes * mean) / (v + min_votes)))
        for film, v, r in qualified
    ]
    return sorted(weighted, key=lambda entry: -round(entry[1], 9))[:10]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {"ratings": RATINGS, "title_requests": REQUESTS * 2}
    return write_films(tmp_path_factory.mktemp("films"), TEXTS, **tables)


@pytest.fixture(scope="module")
def served(spark, folder, tmp_path_factory):
    """Run the serving job and return its store directory and output rows."""
    store_dir = tmp_path_factory.mktemp("stores")
    with outputs_under(str(store_dir)):
        return store_dir, tuples(recommendations.serve_stored_models_job(spark, folder))


@pytest.fixture(scope="module")
def estimate(spark, served):
    """Return a function giving the stored model's unclipped prediction for a user and film."""
    model = RatingModel.load(spark, f"{served[0]}/model")
    params = defaultdict(lambda: (0.0, np.zeros(model.settings.rank)))
    params.update({row[:2]: row[4:] for row in tuples(model.rows())})

    def predict_unclipped(user, film):
        (user_bias, p), (item_bias, q) = (
            params["user", user],
            params["item", FIRST_ITEM + film],
        )
        return float(model.mean + user_bias + item_bias + np.dot(p, q))

    return predict_unclipped


def expected_recommendations(estimate, user, seed) -> list[tuple[int, float]]:
    candidates = [
        (film, min(max(estimate(user, film), 1.0), 5.0))
        for film, _ in NEIGHBORS[seed][:25]
    ]
    return sorted(candidates, key=lambda entry: -round(entry[1], 9))[:10]


def test_streaming_similar_titles_match_brute_force(spark, folder):
    films = {
        request_id: [film for film, _ in NEIGHBORS[seed][:10]]
        for request_id, _, seed, _ in MATCHED_REQUESTS
    }
    expected = [
        (n, seed, films[n], [f"Film {f}" for f in films[n]])
        for n, _, seed, _ in MATCHED_REQUESTS
    ]
    expected += [(request_id, None, [], []) for request_id, *_ in UNMATCHED_REQUESTS]
    assert_same_rows(streams.stream_similar_titles(spark, folder), expected)


def test_each_request_is_served_once_from_stored_models(served, estimate):
    expected = [
        (
            request_id,
            rank,
            1 if ts == EARLY else 2,
            user,
            seed,
            *NEIGHBORS[seed][rank - 1],
            *entry,
        )
        for request_id, user, seed, ts in MATCHED_REQUESTS
        for rank, entry in enumerate(expected_recommendations(estimate, user, seed), 1)
    ]
    assert_same_rows(served[1], expected)


def test_cli_serves_requests_using_only_stored_models(
    spark, folder, served, estimate, tmp_path
):
    store_dir = served[0]
    files_before = sorted(served[0].rglob("*"))
    common_args = [
        f"--requests={folder}/title_requests.parquet",
        f"--output={tmp_path}",
    ]
    main(["similar", f"--neighbors={store_dir}/neighbors", *common_args])
    main(
        [
            "hybrid",
            f"--neighbors={store_dir}/neighbors",
            f"--model={store_dir}/model",
            *common_args,
        ]
    )
    assert sorted(store_dir.rglob("*")) == files_before
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/similar_titles").drop("run"),
        EXPECTED_SIMILAR_TITLES,
    )
    hybrid_df = spark.read.parquet(f"{tmp_path}/hybrid_recommendations").filter(
        "request_id = 1"
    )
    assert_same_rows(
        hybrid_df.select("catalog_id", "est"),
        expected_recommendations(estimate, USER, 0),
    )
    with pytest.raises(ValueError, match="30 neighbors"):
        main(["similar", f"--neighbors={store_dir}/neighbors", "--k=31", *common_args])
    with pytest.raises(SystemExit, match="--model"):
        main(["hybrid", f"--neighbors={store_dir}/neighbors", *common_args])


def test_requests_fall_back_to_rating_model_then_chart(spark, folder, estimate):
    rated = {item - FIRST_ITEM for user, item, *_ in RATINGS if user == USER}
    top_predicted = sorted(
        set(range(50)) - rated, key=lambda film: -estimate(USER, film)
    )[:10]
    recs = {
        (5, "taste"): top_predicted,
        (6, "chart"): [film for film, _ in chart(TEXTS)],
    }
    for request_id, user, seed, _ in MATCHED_REQUESTS:
        recs[request_id, "hybrid"] = [
            film for film, _ in expected_recommendations(estimate, user, seed)
        ]
    expected = [
        (request_id, rank, film, f"Film {film}", source)
        for (request_id, source), films in recs.items()
        for rank, film in enumerate(films, 1)
    ]
    assert_same_rows(recommendations.fallback_recommendations(spark, folder), expected)


def test_varied_titles_return_ten_other_families_despite_large_series(spark, tmp_path):
    rng = random.Random(0)

    def random_words(count):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(count))

    series_text = random_words(12)
    texts = {
        film: f"{series_text if film < 35 else random_words(film)} {random_words(2)} story"
        for film in range(60)
    }
    texts |= {58: "", 59: texts[57]}
    family_ids = {
        film: 0 if film < 35 else 57 if film == 59 else film for film in texts
    }
    expected, seeds = [], [7, 40, 58, 59]
    for seed in seeds:
        best_by_family = {}
        for film, score in reference_cosine_scores(texts[seed], texts).items():
            if family_ids[film] != family_ids[seed]:
                best_by_family.setdefault(
                    family_ids[film], (film, f"Film {film}", score)
                )
        expected += [
            (seed, i + 1, seed, *entry)
            for i, entry in enumerate([*best_by_family.values()][:10])
        ]
    requests = [(seed, None, f"Film {seed}") for seed in seeds]
    session = spark.newSession()
    session.conf.set(TASK_ENTRIES_KEY, "400")
    folder = write_films(tmp_path, texts, title_requests=requests)
    assert_same_rows(recommendations.varied_similar_titles(session, folder), expected)


def test_exposure_aggregates_similar_titles_output(spark, folder):
    request_counts = Counter(seed for _, _, seed, _ in MATCHED_REQUESTS)
    expected = []
    for film in TEXTS:
        film_rows = [row for row in EXPECTED_SIMILAR_TITLES if row[3] == film]
        zero_score_count = sum(row[5] == 0 for row in film_rows)
        best_rank = min((row[1] for row in film_rows), default=None)
        expected.append(
            (
                film,
                request_counts[film],
                len(film_rows),
                zero_score_count,
                best_rank,
                len(film_rows) / len(EXPECTED_SIMILAR_TITLES),
            )
        )
    assert_same_rows(recommendations.recommendation_exposure(spark, folder), expected)


def test_unrated_film_estimates_are_weighted_means_of_neighbor_ratings(spark, folder):
    means = {
        f: fmean(row[2] for row in RATINGS if row[1] == FIRST_ITEM + f)
        for f in range(50)
    }
    expected = []
    for film in range(50, 60):
        rated_neighbors = [
            (means[f], score)
            for f, score in NEIGHBORS[film]
            if score > 0 and f in means
        ]
        expected.append((film, len(rated_neighbors), fmean(*zip(*rated_neighbors))))
    assert_same_rows(recommendations.unrated_film_estimates(spark, folder), expected)
