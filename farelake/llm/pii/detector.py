"""PII classifier that scores candidates with boosted trees and filters them by a calibrated threshold per kind."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import Self

import numpy as np

from farelake.llm.pii.boosting import (
    BoostedTrees,
    platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from farelake.llm.pii.candidates import describe, find_candidate_spans
from farelake.llm.pii.examples import Example, generate_synthetic_examples
from farelake.llm.pii.patterns import KINDS, Span

_CANDIDATES_PER_BATCH = 4096
_HOLD_OUT_ONE_IN = 4


@dataclass(frozen=True)
class Detector:
    """A boosted tree classifier with Platt scaling coefficients and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls,
        examples: Iterable[Example],
        precision: float = 0.97,
        max_examples: int = 50_000,
    ) -> Self:
        """Train on at most ``max_examples`` lines labelled with ground-truth spans.

        A candidate is positive if it exactly matches a ground-truth span. Every fourth line is held out to
        calibrate the scores and to find the thresholds that reach ``precision``.
        """
        candidates = [
            (
                describe(line, span),
                span in true_spans,
                span.kind,
                line_idx % _HOLD_OUT_ONE_IN == 0,
            )
            for line_idx, (line, true_spans) in enumerate(
                islice(examples, max_examples)
            )
            for span in find_candidate_spans(line)
        ]
        if len({(label, held_out) for _, label, _, held_out in candidates}) < 4:
            raise ValueError(
                "too few examples: training and calibration each need right and wrong candidates"
            )
        features, labels, kinds, held_out = map(np.array, zip(*candidates))
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margin, labels, kinds = (
            trees.margin(features[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        slope, intercept = platt_scaling(margin, labels)
        probs = sigmoid(slope * margin + intercept)
        thresholds = {
            kind: threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def select(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return each line's candidates that meet their threshold, sorted by descending probability."""
        accepted: list[list[tuple[float, Span]]] = [[] for _ in lines]
        candidates = (
            (line_idx, span)
            for line_idx, line in enumerate(lines)
            for span in find_candidate_spans(line)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            margin = self.trees.margin(
                np.array([describe(lines[line_idx], span) for line_idx, span in batch])
            )
            for (line_idx, span), prob in zip(
                batch, sigmoid(self.slope * margin + self.intercept).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    accepted[line_idx].append((-prob, span))
        return [[span for _, span in sorted(scored_spans)] for scored_spans in accepted]


@cache
def default_detector() -> Detector:
    """Return a detector trained on 8,000 synthetic lines. Training is deterministic and takes a few seconds."""
    return Detector.train(generate_synthetic_examples(8000))
