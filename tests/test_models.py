"""Tests for the ML models, with both sufficient and insufficient training data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from aidloom.analysis import models
from aidloom.queries import estimates
from tests.support.compare import table_rows
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def tables(test_data) -> str:
    return str(test_data / "sf0.01")


def collect_category_counts(data_dir: str, group_col: str) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for row in table_rows(data_dir, "activity_sectors"):
        if row["vocabulary"] in (None, "1") and row["code"] is not None:
            counts[row[group_col]][row["code"][:3]] += 1
    return counts


def test_sectors_are_predicted_for_held_out_activities(spark, tables):
    rows = estimates.predict_sectors(spark, tables).collect()
    titles = {
        row["_link_activity"]: row["title_narrative"] or ""
        for row in table_rows(tables, "activities")
    }
    labels = {
        link: min(counts)
        for link, counts in collect_category_counts(tables, "_link_activity").items()
        if len(counts) == 1
    }
    assert {row[0]: row.label for row in rows} == {
        link: labels.get(link) for link in titles
    }
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.role == "train"
    }
    assert len({(titles[row[0]], row.predicted) for row in rows}) == len(
        set(titles.values())
    )
    assert all(0 <= row.confidence <= 1 for row in rows)
    held_out = [row for row in rows if row.role == "test" and titles[row[0]]]
    assert all(row[0][-1] in "05" for row in held_out)
    assert np.mean([row.predicted == row.label for row in held_out]) >= 0.65


def test_classifier_uses_rare_tokens_without_label_leakage(spark):
    titles = {f"{n}{digit}": f"common word{n}" for n in range(1, 41) for digit in "15"}
    activities_df = make_df(
        spark,
        "activities",
        [{"_link_activity": k, "title_narrative": v} for k, v in titles.items()],
    )

    def predict(held_out_code: str) -> dict:
        codes = {
            link: (
                held_out_code if link[-1] == "5" else ("111", "222")[int(link[:-1]) % 2]
            )
            for link in titles
        }
        sectors_df = make_df(
            spark,
            "activity_sectors",
            [{"_link_activity": k, "code": v} for k, v in codes.items()],
        )
        return {
            row[0]: row[3:]
            for row in models.predict_sectors(activities_df, sectors_df)[0].collect()
        }

    predictions = predict("111")
    assert predictions == predict("999")
    assert (
        np.mean(
            [
                prediction[0] == ("111", "222")[int(link[:-1]) % 2]
                for link, prediction in predictions.items()
            ]
        )
        > 0.9
    )


def test_predictions_are_null_without_training_data(spark):
    activities_df = make_df(
        spark, "activities", [{"_link_activity": "5", "title_narrative": "Wells"}]
    )
    sectors_df = make_df(
        spark, "activity_sectors", [{"_link_activity": "5", "code": "14030"}]
    )
    predictions_df, accuracy = models.predict_sectors(activities_df, sectors_df)
    assert (
        predictions_df.collect() == [("5", "140", "test", None, 0.0)]
        and accuracy is None
    )


def test_clusters_explain_variance_in_publisher_profiles(spark, tables):
    rows = estimates.cluster_publishers(spark, tables).collect()
    category_counts = collect_category_counts(tables, "prefix")
    categories = sorted(set().union(*category_counts.values()))
    profiles = np.array(
        [
            [
                category_counts[row.prefix][category] / row.sector_rows
                for category in categories
            ]
            for row in rows
        ]
    )
    clusters = np.array([row.cluster for row in rows])
    assert len(rows) == len(category_counts) and set(clusters) <= set(range(5))
    for row, profile in zip(rows, profiles):
        assert row.main_category == categories[profile.argmax()]
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - profiles[clusters == row.cluster].mean(axis=0))
        )
    assert (
        sum(row.distance**2 for row in rows)
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_identical_profiles_are_assigned_to_same_cluster(spark):
    sectors_df = make_df(
        spark,
        "activity_sectors",
        [{"prefix": prefix, "code": "111"} for prefix in "aab"],
    )
    rows = models.cluster_publishers(sectors_df).collect()
    assert len(rows) == 2 and len({(row.cluster, row.distance) for row in rows}) == 1
