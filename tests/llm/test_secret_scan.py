"""Test the secret scanner's CRF inference against brute force. All credentials here are fake."""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import crf

FAKE_SECRET = "Zq8vT2mKx91LrB7dNw4YhC6sGe03JpUa5fXo"


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(3)
    for length in list(range(6)) * 5:
        emissions, transitions = rng.normal(size=(length, 3)), rng.normal(size=(3, 3))
        path_scores = {
            tags: emissions[range(length), list(tags)].sum()
            + transitions[[crf.OUTSIDE, *tags], [*tags, crf.OUTSIDE]].sum()
            for tags in itertools.product(range(3), repeat=length)
        }
        assert tuple(crf.viterbi(emissions, transitions)) == max(
            path_scores, key=path_scores.get
        )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(6)
    emissions = rng.normal(size=(5, 1, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[0, 0] = [0, -1e4, -1e4]
    tag_weights = np.zeros((5, 3))
    transition_weights = np.zeros((3, 3))
    for path in map(list, itertools.product(range(3), repeat=5)):
        weight = np.exp(
            emissions[range(5), 0, path].sum() + transitions[path[:-1], path[1:]].sum()
        )
        tag_weights[range(5), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    tag_marginals, transition_counts = crf._forward_backward(emissions, transitions)
    assert tag_marginals[:, 0] == pytest.approx(tag_weights / tag_weights[0].sum())
    assert transition_counts == pytest.approx(transition_weights / tag_weights[0].sum())
