"""End-to-end CLI job tests and brute-force checks of factor-based recommendations."""

import csv
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartreel.cli import main
from cartreel.operators.rating_model import FACTORS_SCHEMA, ModelSettings, RatingModel
from cartreel.queries import recommendations
from tests.films import (
    make_edge_case_descriptions,
    make_synthetic_ratings,
    reference_cosine_scores,
)
from tests.support import assert_same_rows, make_df, tuples, write_tables


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header.split(), *rows])
    return str(path)


def test_basket_job_appends_second_run_from_csv(spark, tmp_path, capsys):
    rows = [
        (member, "21-07-2015", item) for member in range(5) for item in ("jam", "tea ")
    ]
    rows += [(member, "2015-07-22", "milk") for member in range(15)] + [(9, "", "salt")]
    purchases = write_csv(
        tmp_path / "in.csv", "Member_number Date itemDescription", rows
    )
    for lift in ("3", "4.5"):
        main(
            [
                "baskets",
                "--purchases",
                purchases,
                "--output",
                str(tmp_path),
                "--min-lift",
                lift,
            ]
        )
    assert capsys.readouterr().out.count("[jam, tea ]") == 1

    def read_report(name):
        return tuples(spark.read.parquet(f"{tmp_path}/{name}").drop("run"))

    assert read_report("rules") == [
        (["jam", "tea "], ["jam"], ["tea "], 5, 0.25, 1.0, 4.0)
    ]
    assert read_report("totals") == [(4, 20)] * 2
    assert read_report("missing_values").count(("purchase_date", 26, 1, True)) == 2
    assert (1, "milk", 15) in read_report("best_sellers")
    assert len(read_report("basket_preview")) == 20


def test_csv_flag_reads_any_directory_with_custom_date_format(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    write_csv(
        tmp_path / "drop/day",
        "Member_number Date itemDescription",
        [(1, "03/04/24", "tea")],
    )
    options = ["--csv", "--date-format=dd/MM/yy", "--single-line=purchases"]
    main(["baskets", f"--purchases={tmp_path}/drop", f"--output={tmp_path}", *options])
    assert (
        spark.read.parquet(f"{tmp_path}/basket_preview").first().purchase_date.month
        == 4
    )


def test_hybrid_job_reranks_shared_candidates_per_user(spark, tmp_path):
    texts = make_edge_case_descriptions()
    ratings = make_synthetic_ratings()
    item_ids = {film: 2**33 + i for i, film in enumerate(texts)}
    seed = next(iter(texts))
    users = [ratings[0][0], ratings[-1][0], None]
    requests = [
        (request_id, user, f"Film {seed}") for request_id, user in enumerate(users)
    ]
    tables = {
        "metadata": (
            "id title overview",
            [(f, f"Film {f}", text) for f, text in texts.items()],
        ),
        "links": ("tmdbId movieId", item_ids.items()),
        "ratings": ("userId movieId rating timestamp", ratings),
        "requests": (
            "request_id user_id title",
            [*requests, *requests, (9, 1, "No such film")],
        ),
        "stop-words": ("word", [["the"], ["and"]]),
    }
    paths = [
        f"--{n}={write_csv(tmp_path / f'{n}.csv', *table)}"
        for n, table in tables.items()
    ]
    main(["hybrid", *paths, "--output", str(tmp_path), "--folds", "2"])

    model = RatingModel.load(spark, f"{tmp_path}/rating_model")
    params = defaultdict(lambda: (0.0, np.zeros(model.settings.rank)))
    params.update({row[:2]: row[4:] for row in tuples(model.rows())})
    candidates = list(reference_cosine_scores(texts[seed], texts))[1:26]
    expected = []
    for request_id, user, _ in requests:
        estimates = {}
        for film in candidates:
            (user_bias, p), (item_bias, q) = (
                params["user", user],
                params["item", item_ids[film]],
            )
            score = model.mean + user_bias + item_bias + np.dot(p, q)
            estimates[film] = float(np.clip(score, 1, 5))
        top = sorted(candidates, key=lambda film: -round(estimates[film], 9))[:10]
        expected += [
            (request_id, rank, film, estimates[film])
            for rank, film in enumerate(top, 1)
        ]
    actual = spark.read.parquet(f"{tmp_path}/hybrid_recommendations")
    assert_same_rows(actual.select("request_id", "rank", "catalog_id", "est"), expected)
    assert [row[2] for row in expected[:10]] != [row[2] for row in expected[10:20]]
    assert spark.read.parquet(f"{tmp_path}/cross_validation").count() == 2
    assert spark.read.parquet(f"{tmp_path}/text_model_shape").first().films == len(
        texts
    )


@pytest.fixture
def fixed_model(spark):
    users = [(1, 1, 1.0, [1.0, 0.0]), (2, 1, 0.0, [0.0, 1.0])]
    factors = {10: [2.0, 0.0], 11: [1.0, 0.0], 12: [0.0, 0.0], 13: [-3.0, 4.0]}
    items = [(item, 1, 0.5, vector) for item, vector in factors.items()]
    factor_dfs = (make_df(spark, rows, FACTORS_SCHEMA) for rows in (users, items))
    return RatingModel(3.0, *factor_dfs, ModelSettings(rank=2))


def test_member_recommendations_use_past_purchases_of_similar_members(spark, tmp_path):
    rng, rows, purchased = random.Random(0), [], set()
    for member in range(300):
        *train_items, test_item = rng.sample(
            [f"aisle {member % 10} no. {i}" for i in range(5)], 5
        )
        rows += [(member, "2024-09-30", item) for item in train_items]
        rows += [
            (member, "2024-10-01", test_item),
            (member, "2024-10-01", "only later"),
        ]
        purchased |= {(member, item) for item in train_items}
    folder = write_tables(
        tmp_path / "all", purchases=[*rows, (None, "2024-01-01", "stray")]
    )
    actual = recommendations.member_product_recommendations(spark, folder).toArrow()
    recs = actual.to_pandas()
    assert len(recs) == 3000 and not {"only later", "stray"} & set(recs["item"])
    assert not purchased & set(zip(recs.member_id, recs["item"]))
    assert recs[recs["rank"] == 1].bought_later.mean() > 0.7

    past = write_tables(
        tmp_path / "past", purchases=[row for row in rows if row[1] < "2024-10"]
    )
    past_recs = recommendations.member_product_recommendations(spark, past).drop(
        "bought_later"
    )
    assert_same_rows(past_recs, actual.drop_columns("bought_later"), 1e-6)


def test_comparison_selects_rating_model_when_only_user_preferences_matter(
    spark, tmp_path
):
    texts = list(make_edge_case_descriptions(50).values())
    ratings = make_synthetic_ratings()
    folder = write_tables(
        tmp_path,
        film_metadata=[
            (
                film,
                str(film),
                f"Film {film}",
                text,
                None,
                None,
                None,
                100.0,
                9 - film / 10,
            )
            for film, text in enumerate(texts)
        ],
        film_links=[(2**33 + film, f"{film}.0") for film in range(50)] + [(5, None)],
        ratings=[*ratings, (None, 2**33, 5.0, ratings[0][3]), (1, 2**33, 5.0, None)],
        title_requests=[
            (1, None, "Film 3"),
            (2, ratings[0][0], "?"),
            (3, 1, None),
            (4, 1, ""),
        ],
    )
    report = (
        recommendations.compare_recommenders(spark, folder)
        .toPandas()
        .set_index("recommender")
    )
    assert list(report[report.chosen].index) == ["rating_model"]
    expected_shares = {"text": 0.25, "hybrid": 0.25, "rating_model": 0.25, "chart": 1.0}
    assert report.request_share.to_dict() == expected_shares

    rated, liked = defaultdict(set), defaultdict(set)
    for user, item, rating, timestamp in ratings:
        if timestamp.month < 10:
            rated[user].add(item - 2**33)
        elif rating >= 4:
            liked[user].add(item - 2**33)
    recs = {user: set(sorted(set(range(50)) - rated[user])[:10]) for user in liked}
    overlaps = [len(a & b) / 10 for a, b in combinations(recs.values(), 2)]
    chart_metrics = report.loc["chart"]
    assert set(report.users) == {len(liked)}
    assert chart_metrics.hits == sum(len(recs[user] & liked[user]) for user in liked)
    assert chart_metrics.coverage == len(set().union(*recs.values())) / 50
    assert chart_metrics.personalization == pytest.approx(1 - np.mean(overlaps))
