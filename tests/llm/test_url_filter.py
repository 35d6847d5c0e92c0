"""Tests for URL rules and the boosted trees that classify unmatched URLs. All URLs are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from logwright.llm.boosting import fit_trees
from logwright.llm.plans import URL_RULES
from logwright.llm.url_filter import (
    apply_rules,
    entropy,
    create_rule_table,
    train_url_model,
)
from tests.support import arrow_table, values


def make_pages(spark, rows):
    df = spark.createDataFrame(
        arrow_table({"page_id": "bigint", "url": "string"}, rows)
    )
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("host", "rule", "verdict", "score", "suffix", "features")
        }
    )


def test_longest_matching_rule_takes_precedence(spark, like_a_cluster):
    expected = {
        "https://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://org/": ("org", "/", "org/", "allow"),
        "http://a.com/de/\nhttp://b.org/": (
            "a.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "block"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.org:80/": ("É.org:80", "/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules_df = create_rule_table(spark, [*URL_RULES, ("block", "com/fr/")])
    actual = values(apply_rules(make_pages(spark, enumerate(expected)), rules_df))
    assert actual == [
        (page_id, url, *row) for page_id, (url, row) in enumerate(expected.items())
    ]


def test_entropy(spark):
    result_df = spark.range(1).select(
        *[entropy(F.lit(text)) for text in ("", "aaaa", "abab", "a😀cd", "aabc")]
    )
    assert values(result_df) == [(0, 0, 1, 2, 1.5)]


def test_trees_learn_feature_interaction(spark):
    rng = Random(1)
    points = [
        [rng.random(), float(rng.randrange(3)), rng.random()] for _ in range(3000)
    ]
    rows = [(point, (point[0] > 0.3) != (point[1] == 2)) for point in points]
    train_df, test_df = (
        spark.createDataFrame(split, ["features", "label"])
        for split in (rows[500:], rows[:500])
    )
    is_correct = (fit_trees(train_df, trees=4).probability() > 0.5) == F.col("label")
    assert test_df.filter(is_correct).count() > 0.97 * 500


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark):
    rng = Random(2)

    def make_url(domain):
        path = "/".join(
            rng.choices(["news", "about", "docs", "team", "2024"], k=rng.randint(1, 4))
        )
        return f"https://{rng.choice(['www', 'blog', 'shop'])}.{domain}/{path}"

    url_factories = [
        (
            lambda: make_url(rng.choice(["good.example", "fine.test", "nice.example"])),
            "allow",
        ),
        (lambda: make_url("evil.example"), "block"),
        (lambda: f"http://{rng.getrandbits(60):x}.test/go", "block"),
        (
            lambda: make_url("good.example")
            + "?"
            + "&".join(f"p{n}={rng.random()}" for n in range(4)),
            "block",
        ),
    ]
    rows = [
        (factory(), verdict)
        for factory, verdict in rng.choices(url_factories, [3, 1, 1, 1], k=2000)
    ]
    model = train_url_model(
        spark.createDataFrame(rows[400:], "url string, verdict string"),
        max_examples=800,
        trees=5,
    )
    scored_df = model.judge(
        apply_rules(
            make_pages(spark, enumerate(url for url, _ in rows[:400])),
            create_rule_table(spark, []),
        )
    )
    assert (
        sum(
            verdict == rows[page_id][1]
            for page_id, verdict in values(scored_df, "page_id", "verdict")
        )
        > 0.97 * 400
    )


@pytest.mark.parametrize(
    "rules, unruled",
    [([], "allow"), ([("block", "test")], "block"), ([("allow", "test/")], "allow")],
)
def test_classifies_edge_case_rows_with_single_class_or_no_labels(
    spark, rules, unruled
):
    rows = [
        (1, None),
        (None, ""),
        *[(2, "http://a.test/")] * 2,
        (2, "http://b.example/" + "x1/" * 50_000),
    ]
    labeled_df = apply_rules(make_pages(spark, rows), create_rule_table(spark, rules))
    actual = values(train_url_model(labeled_df).judge(labeled_df), "page_id", "verdict")
    assert Counter(actual) == Counter((page_id, unruled) for page_id, _ in rows)


def test_empty_input_returns_no_rows(spark):
    labeled_df = apply_rules(make_pages(spark, []), create_rule_table(spark, URL_RULES))
    assert train_url_model(labeled_df).judge(labeled_df).isEmpty()
