"""Tests for URL filtering. The URLs are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bordereau.llm import url_filter
from bordereau.llm.corpus import read_corpus_table
from bordereau.llm.queries import URL_VERDICTS_SQL, url_verdicts
from bordereau.llm.url_filter import UrlFilter, create_rule_table
from tests.llm.support import CONFLICTING_COLUMNS, run_sql
from tests.support import assert_same_rows, collect_sorted_rows

URL_CASES = {
    "https://WWW.Example.COM/en/a?x=/b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://NET/fr/\nÉ": ("net", "/fr/\nÉ", "net/fr/", "block"),
    "ftp://É.net./es/": ("É.net.", "/es/", None, "allow"),
    ":///es/": ("", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"h://{'a.' * 50_000}net/es{'/b' * 50_000}": (
        f"{'a.' * 50_000}net",
        f"/es{'/b' * 50_000}",
        "net/es/",
        "block",
    ),
}


def match_rules_by_brute_force(
    host: str, path: str, rules: list[tuple]
) -> tuple[str | None, str]:
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return (max(matches)[3], max(matches)[2]) if matches else (None, "block")


def test_sample_data_matches_reference_sql_without_python_udfs_or_cross_join(
    spark, sample
):
    verdicts_df = url_verdicts(spark, sample)
    assert_same_rows(
        collect_sorted_rows(verdicts_df), run_sql(sample, URL_VERDICTS_SQL)
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [prefix" in plan and not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop|html", plan
    )


def test_edge_case_urls_get_expected_verdicts(spark, corpus):
    verdicts = collect_sorted_rows(
        url_verdicts(spark, corpus(pages=enumerate(URL_CASES)))
    )
    assert [row[1:] for row in verdicts] == list(URL_CASES.values())


@pytest.mark.parametrize(
    "limits", [(10**6, 10**6), (0, 10**6), (0, 0)], ids=["rules", "prefixes", "nothing"]
)
def test_handles_prefix_collisions_and_hot_keys_with_each_broadcast_strategy(
    strained_spark, corpus, monkeypatch, limits
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULES", limits[0])
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_PREFIXES", limits[1])
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "c", "d"], k=rng.randint(1, 3))
        )
        return host, ("/" + "".join(rng.choices("/xé", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(200)
    ]
    page_rows = [
        (rng.choice([None, n]), *generate_host_and_path()) for n in range(600)
    ] + [(1, *rules[0][1:])] * 300
    source = corpus(
        pages=[(page_id, f"http://{host}{path}") for page_id, host, path in page_rows]
    )
    pages_df = read_corpus_table(strained_spark, source, "pages").repartition(3)
    pages_df = pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
    unnormalised_rules = [
        (verdict, host.replace("a", "A"), path or None) for verdict, host, path in rules
    ]
    ignored_rules = [(None, "c", "/"), ("allow", None, "")]
    rules_df = strained_spark.createDataFrame(
        unnormalised_rules + ignored_rules, ["verdict", "host", "path"]
    )
    assert_same_rows(
        collect_sorted_rows(
            UrlFilter(rules_df, default="block", prefix_bytes=1).judge(pages_df)
        ),
        [(*row, *match_rules_by_brute_force(*row[1:], rules)) for row in page_rows],
    )


def test_empty_rule_table_gives_every_page_default_verdict(spark, corpus):
    pages_df = read_corpus_table(
        spark, corpus(pages=[(1, "http://a.com/")] * 2), "pages"
    )
    assert (
        collect_sorted_rows(UrlFilter(create_rule_table(spark, [])).judge(pages_df))
        == [(1, "a.com", "/", None, "allow")] * 2
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        UrlFilter(create_rule_table(spark, [("deny", "com", "/")]))
