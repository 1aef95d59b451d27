"""Tests for the number of iterations needed to compute the retry attempts of blocked erasures."""

from unittest.mock import Mock

from fallow.operators import retries
from tests.test_chains import assert_attempts_match_reference


def make_layered_dependencies(width, depth):
    """Build a graph in which each node depends on every node in the previous layer."""
    return {
        node: set(range(max(0, (node // width - 1) * width), node // width * width))
        for node in range(width * depth)
    }


def test_wide_and_deep_graph_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(retries, "_summarize", Mock(wraps=retries._summarize))
    assert_attempts_match_reference(spark, make_layered_dependencies(width=9, depth=64))
    assert retries._summarize.call_count <= 8


def test_converges_when_nodes_exceed_lookahead_width_limit(spark, monkeypatch):
    monkeypatch.setattr(retries, "_LEAST_WIDTH_LIMIT", 2)
    monkeypatch.setattr(retries, "_LOOK_AHEAD_ROWS", 0)
    assert_attempts_match_reference(
        spark,
        make_layered_dependencies(width=3, depth=3)
        | {20: {8, 21}, 21: {0, 7}, 22: {22, 0}},
    )
