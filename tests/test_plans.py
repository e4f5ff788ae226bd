"""Plan shape: built-in jobs keep rows on the JVM, never pair all rows, and prune scans."""

from __future__ import annotations

import pytest

from tests.conftest import sf_dir
from troupe.cli import RESULTS
from troupe.plans import catalog, feed, quality
from troupe.streaming import messages

# Jobs whose plans legitimately hold Python (a per-task summary) or Spark ML stages.
PYTHON_IN_TASKS = {"approx_heavy_words"}
ITERATIVE_OR_MODEL = {"costar_components", "separation_from_person", "post_topic_clusters", "word_vectors"}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(RESULTS) - ITERATIVE_OR_MODEL))
def test_no_python_rows_or_all_pairs(spark, name):
    plan = _plan(RESULTS[name](spark, sf_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"
    if name not in PYTHON_IN_TASKS:
        assert "MapInPandas" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(catalog.film_credits(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<name:string,cast_ids:array<string>>" in plan
    assert "storyline" not in plan
    plan = _plan(feed.author_window_chars(spark, sf_dir("sf0.001")))
    assert "lang" not in plan and "received_at" not in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(catalog.film_credits(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(cast_ids)]" in plan
    assert "IsNotNull(name)" in plan


def test_top_k_plans_limit_before_moving_rows(spark):
    from troupe.plans import corpus, roster

    base = sf_dir("sf0.001")
    assert "TakeOrderedAndProject" in _plan(corpus.top_words(spark, base))
    assert "TakeOrderedAndProject" in _plan(roster.most_prolific(spark, base, view="roster_plan_check"))
    per_book = _plan(corpus.top_words_per_book(spark, base))
    assert "WindowGroupLimit" in per_book and "Partial" in per_book


def test_window_ranking_reuses_the_window_exchange(spark):
    plan = _plan(feed.author_activity(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("query", [feed.author_activity, feed.account_activity])
def test_messages_are_copied_to_their_windows_after_the_shuffle(spark, monkeypatch, query):
    for task_rows in (messages.TASK_ROWS, 100):
        monkeypatch.setattr(messages, "TASK_ROWS", task_rows)
        plan = _plan(query(spark, sf_dir("sf0.001")))
        assert plan.count("Exchange ") == 2 and "Generate explode" in plan.partition("Exchange ")[0]


@pytest.mark.parametrize("query", [quality.performers_without_credits, catalog.people_in_both_catalogs])
def test_one_sided_joins_reduce_the_looked_up_side(spark, query):
    """A performer in a tenth of all casts reaches the join as one row."""
    lines = query(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().split("\n")
    at = next(i for i, line in enumerate(lines) if "Join LeftAnti" in line or "Join LeftSemi" in line)
    indent = lines[at].index("Join")
    right = next(line for line in lines[at + 1 :] if line[indent:].startswith("+- "))
    assert "Aggregate" in right
