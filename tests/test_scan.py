"""The page scan's tables agree with each other and come from one scoring of every snippet."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from nudgescope.plans import scan
from nudgescope.plans.pages import page_snippets
from nudgescope.sources.exports import read_table


@pytest.fixture(scope="module")
def all_snippets(spark, small_dir):
    return scan.scan_all_snippets(spark, small_dir).collect()


def test_all_snippets_are_listed_and_ranked(spark, small_dir, all_snippets):
    snippets = {(r["page_id"], r["pos"]): r["snippet"] for r in page_snippets(spark, small_dir).collect()}
    assert {r["label"] for r in all_snippets} == {0, 1}
    assert all(snippets[r["page_id"], r["pos"]] == r["snippet"] and 0.5 <= r["confidence"] <= 1 for r in all_snippets)
    # Only flagged snippets can be missing.
    scored = {(r["page_id"], r["pos"]): r for r in scan.scored_snippets(spark, small_dir).where("snippet is not null").collect()}
    assert set(scored) == set(snippets)
    missing = set(snippets) - {(r["page_id"], r["pos"]) for r in all_snippets}
    assert missing == {k for k, r in scored.items() if r["label"] == 1 and r["reason"]}
    pages = defaultdict(list)
    for r in all_snippets:
        pages[r["page_id"]].append(r)
    for rows in pages.values():
        rows.sort(key=lambda r: (-r["label"], -r["confidence"], r["pos"]))
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_flags_are_the_sure_ones_of_all_snippets(spark, small_dir, all_snippets):
    flags = scan.score_snippets(spark, small_dir, threshold=0.65).collect()
    assert {(r["page_id"], r["pos"], r["rank"]) for r in flags} == {
        (r["page_id"], r["pos"], r["rank"]) for r in all_snippets if r["label"] == 1 and r["confidence"] >= 0.65}
    top = scan.top_flags(spark, small_dir, limit=2).collect()
    assert {(r["page_id"], r["pos"]) for r in top} == {(r["page_id"], r["pos"]) for r in flags if r["rank"] <= 2}
    shown = scan.scan_pages(spark, small_dir).collect()
    assert {(r["page_id"], r["rank"], r["snippet"]) for r in shown} == {
        (r["page_id"], r["rank"], r["snippet"]) for r in flags if r["rank"] <= 10}


def test_switched_off_rules_let_flags_back_in(spark, small_dir):
    some = lambda **rules: {(r["page_id"], r["pos"]) for r in scan.score_snippets(spark, small_dir, **rules).collect()}
    everything = some(price=False, product=False, low_context=False, benign=False)
    assert some() <= some(benign=False) <= everything
    flagged = scan.scored_snippets(spark, small_dir).where("label = 1").collect()
    assert everything == {(r["page_id"], r["pos"]) for r in flagged}


def test_summary_and_history_add_up(spark, small_dir):
    summary = {r["page_id"]: r for r in scan.scan_summary(spark, small_dir).collect()}
    pages = {r["page_id"]: r for r in read_table(spark, small_dir, "crawled_pages").collect()}
    assert set(summary) == set(pages)
    for r in summary.values():
        assert (r["n_shown"], r["needs_review"]) == (min(r["n_flags"], 10), r["n_flags"] > 0)
        assert r["status"] == "ok" or r["n_snippets"] == 0
    weeks = defaultdict(lambda: [0, 0, 0, 0])
    for page_id, r in summary.items():
        day = pages[page_id]["fetched_at"].astimezone(datetime.timezone.utc).date()
        week = weeks[pages[page_id]["host"], day - datetime.timedelta(days=day.weekday())]
        for i, n in enumerate((1, r["needs_review"], r["n_snippets"], r["n_flags"])):
            week[i] += n
    history = scan.scan_history(spark, small_dir).collect()
    assert {(r["host"], r["week_start"]): [r["n_pages"], r["n_review"], r["n_snippets"], r["n_flags"]] for r in history} == weeks
    assert all(r["flagged_share"] == (r["n_flags"] / r["n_snippets"] if r["n_snippets"] else None) for r in history)


def test_scores_are_stored_once(spark, small_dir, monkeypatch):
    scan.scored_snippets(spark, small_dir)
    monkeypatch.setattr(scan, "score_pages", None)
    assert scan.scan_pages(spark, small_dir).count() and scan.scan_summary(spark, small_dir).count()
