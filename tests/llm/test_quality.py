import random

import pytest

from slumpcast.llm import queries, queries_sql
from slumpcast.llm.quality import evaluate_hosts, judge_documents, keep_good_documents
from tests.llm.corpora import generate_text, run_sql, read_rows
from tests.support import assert_same_table, create_df, collect_sorted


def test_quality_verdicts_match_sql(spark, any_corpus):
    expected = run_sql(any_corpus, queries_sql.QUALITY_VERDICTS)
    assert_same_table(queries.quality_verdicts(spark, any_corpus).toArrow(), expected)


def test_keeps_documents_labelled_good_and_drops_most_labelled_bad(spark, sample_data):
    verdicts = queries.quality_verdicts(spark, sample_data).collect()
    labels = dict(read_rows(sample_data, "labels", "doc_id", "quality"))
    good_outcomes = [
        row.kept or row.base_failed for row in verdicts if labels.get(row.doc_id) == 1
    ]
    bad_outcomes = [row.kept for row in verdicts if labels.get(row.doc_id) == 0]
    assert all(good_outcomes) and sum(bad_outcomes) < 0.1 * len(bad_outcomes)


def test_value_exactly_at_threshold_passes(spark):
    def make_words(start, end):
        return " ".join(f"w{n}" for n in range(start, end))

    cases = {
        make_words(0, 20): [],
        make_words(0, 19): ["short"],
        f"{make_words(0, 51)} {make_words(0, 9)}": [],
        f"{make_words(0, 50)} {make_words(0, 9)}": ["repetitive"],
        make_words(0, 20) + "##": [],
        make_words(0, 20) + "###": ["symbols"],
        make_words(0, 20) + "\nx" * 3: [],
        make_words(0, 20) + "\nx" * 4: ["duplicate_lines"],
        generate_text(0, 20, "abcdefg").upper(): ["capitals"],
    }
    rows = [(doc_id, text, None) for doc_id, text in enumerate(cases)]
    verdicts_df = judge_documents(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    assert [
        rules for _, rules in collect_sorted(verdicts_df, "doc_id", "failed_rules")
    ] == list(cases.values())


def test_drops_all_pages_of_failing_host_unless_host_is_small(spark, at_any_size):
    # Synthetic hosts, mapped to their (passing, failing) page counts.
    hosts = {f"ok{n}.example": (18, 2) for n in range(20)}
    hosts |= {"spam.example": (10, 50), "small.example": (1, 2)}
    rows = [(0, generate_text("hostless", 30), None, "hostless")]
    for host, (n_good, n_bad) in hosts.items():
        for n in range(n_good + n_bad):
            url = f"https://{['www.' + host, host.upper()][n % 2]}/{n}"
            rows.append(
                (len(rows), generate_text(url, 30 if n < n_good else 3), url, host)
            )
    docs_df = create_df(
        spark, "doc_id long, text string, url string, host string", rows
    )
    counts_by_host = dict(
        keep_good_documents(docs_df, "url").groupBy("host").count().collect()
    )
    expected = {
        host: n_good for host, (n_good, _) in hosts.items() if host != "spam.example"
    }
    assert counts_by_host == expected | {"hostless": 1}


def test_fitted_prior_approximates_true_beta_prior(spark):
    rng = random.Random(0)
    rows = [("one page", True)]
    for host in range(1000):
        failure_rate = rng.betavariate(2, 8)
        rows += [
            (str(host), rng.random() < failure_rate) for _ in range(rng.randint(5, 40))
        ]
    verdicts_df = evaluate_hosts(
        create_df(spark, "host string, failed boolean", rows), 0.5
    )
    single_page_host = verdicts_df.filter("host = 'one page'").first()
    assert single_page_host.host_failure_rate == pytest.approx(
        (1 + 2) / (1 + 2 + 8), abs=0.02
    )
