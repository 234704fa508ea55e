"""Test the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from mailscope.plans.registry import discover_jobs

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(name):
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def get_mail_shuffle_columns(plan):
    """Return the input columns of each mail shuffle, ignoring lookup table shuffles."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*source_mail.*)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "decode_bodies",
        "extract_urls",
        "resolve_short_urls",
        "clean_links",
        "anchor_mismatch",
    ],
)
def test_bodies_are_decoded_once_before_a_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("unbase64(") == 1
    (shuffle_columns,) = get_mail_shuffle_columns(plan)
    assert "payload" not in shuffle_columns


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("parse_envelopes", "data:"),
        ("extract_urls", "headers:"),
        ("failed_fetches", "payload:"),
        ("match_indicators", "list_urls:"),
        ("top_hosts_per_mailbox", "email_address:"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


def test_filters_do_not_reparse_landing_json(plan_of):
    plan_nodes = plan_of("distinct_records").split("\n\n")
    assert sum("from_json(" in node for node in plan_nodes) == 1


def test_top_hosts_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_hosts_per_mailbox"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["exact_url_matches", "ip_range_matches", "lookalike_domains", "alert_audit"],
)
def test_matching_uses_equi_joins_without_python_udfs_or_forced_broadcasts(
    plan_of, name
):
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan_of(name))
