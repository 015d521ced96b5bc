"""Test model family comparison and hyperparameter search."""

import json
import random
from dataclasses import replace

import pytest
from py4j.protocol import Py4JError
from hearthmark.models.dataset import Dataset
from hearthmark.models.families import Candidate
from hearthmark.models.trees import TreeTrainer
from hearthmark.models.validation import FoldResult, Trainer
from hearthmark.sources.tables import load
from tests.support import read_csv


class FakeTrainer:
    """Trainer stub that scores every fold as max_depth / 100 and records each candidate's fold count."""

    def __init__(self):
        self.folds_run = {}

    def cross_validate(self, candidates, num_folds):
        self.folds_run |= dict.fromkeys(candidates, num_folds)
        return [
            (FoldResult(candidate.settings["max_depth"] / 100),) * num_folds
            for candidate in candidates
        ]


def test_cross_validation_propagates_cluster_errors(spark, awkward, monkeypatch):
    def raise_job_cancelled(*_):
        raise Py4JError("The job was cancelled")

    monkeypatch.setattr(TreeTrainer, "predict_fold_at_sizes", raise_job_cancelled)
    with pytest.raises(Py4JError):
        Trainer(
            Dataset.whole(load(spark, awkward, "listings"), "listing_id")
        ).cross_validate([Candidate.of("decision_tree")])
