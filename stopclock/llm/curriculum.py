"""Allocate a training run's token budget across sources and over time.

A schedule lists a source's weights at evenly spaced times from the start of training to its end, with linear
interpolation between them; a single weight is a constant schedule. Its integral is the source's overall weight.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Schedule = Sequence[float]


class Phase(NamedTuple):
    """An interval with cumulative demand `before + rate * t + slope * t^2 / 2`, for one source and for all sources."""

    before: float
    rate: float
    slope: float
    all_before: float
    all_rate: float
    all_slope: float


class Demand(NamedTuple):
    """A source's target token count and the phases in which its demand is non-zero."""

    target: float
    phases: list[Phase]


def compute_demands(
    schedules: Sequence[Schedule], limits: Sequence[float], budget: float
) -> list[Demand]:
    """Allocate `budget` tokens by schedule integral, and distribute each share over time according to its schedule."""
    if not all(
        len(schedule) and all(0 <= weight < np.inf for weight in schedule)
        for schedule in schedules
    ):
        raise ValueError(
            "A schedule needs at least one weight, and weights must be finite and not negative."
        )
    schedule_times = [
        np.linspace(0, 1, len(schedule)).round(12) for schedule in schedules
    ]
    times = np.unique(np.concatenate([[0.0, 1.0], *schedule_times]))
    rates = np.array(
        [np.interp(times, *knots) for knots in zip(schedule_times, schedules)]
    ).reshape(-1, len(times))
    weights = np.trapezoid(rates, times)
    targets = allocate_capped_shares(weights, np.array(limits, float), budget)

    rates *= np.divide(targets, weights, out=np.zeros_like(targets), where=weights > 0)[
        :, None
    ]
    phase_tokens = (rates[:, :-1] + rates[:, 1:]) / 2 * np.diff(times)
    cumulative_tokens = np.cumulative_sum(phase_tokens, axis=1, include_initial=True)
    coefficients = np.stack(
        [cumulative_tokens[:, :-1], rates[:, :-1], np.diff(rates) / np.diff(times)],
        axis=2,
    )
    phases = np.concatenate(
        [coefficients, np.broadcast_to(coefficients.sum(axis=0), coefficients.shape)],
        axis=2,
    )
    return [
        Demand(
            target,
            [Phase(*phase) for phase in source_phases[source_tokens > 0].tolist()],
        )
        for target, source_phases, source_tokens in zip(
            targets.tolist(), phases, phase_tokens
        )
    ]


def allocate_capped_shares(
    weights: np.ndarray, limits: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess to uncapped shares until none exceeds its limit."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (budget - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = shares > limits
        if not exceeds_limit.any():
            break
        shares[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return shares
