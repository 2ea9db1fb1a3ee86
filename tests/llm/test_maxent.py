import pickle
from dataclasses import replace

import numpy as np

from fareloom.llm import maxent
from fareloom.llm.maxent import MaxEnt


def test_weights_stay_cache_line_aligned_after_copy_and_pickle():
    model = MaxEnt.untrained(np.ones(500), 20_000)
    for instance in (model, replace(model), pickle.loads(pickle.dumps(model))):
        assert (
            instance.weights.ctypes.data % 64 == instance.shares.ctypes.data % 64 == 0
        )
    assert not np.shares_memory(model.weights, replace(model).weights)


def test_training_step_matches_reference_weight_update():
    rng = np.random.default_rng(1)
    history = rng.integers(50, size=(maxent.CONTEXT_LENGTH, 90_000), dtype=np.int32)
    outcomes = rng.integers(2000, size=90_000)
    model = MaxEnt.with_weights(
        rng.uniform(1, 9, 2000),
        rng.normal(size=(len(maxent.TEMPLATES), 5000, maxent.WIDTH)),
    )
    observed_counts, expected_counts = np.full(
        (2, *model.weights.shape), maxent.PRIOR_STRENGTH
    )
    for _, rows, slots, odds in model._choices(history, outcomes):
        for template, row in enumerate(rows):
            np.add.at(observed_counts[template], (row, slots % maxent.WIDTH), 1)
            np.add.at(
                expected_counts[template], row, odds / odds.sum(axis=1, keepdims=True)
            )
    reference_weights = model.weights + maxent.LEARNING_RATE * np.log(
        observed_counts / expected_counts
    )
    assert model.learn([(history, outcomes)]) == 90_000
    np.testing.assert_allclose(model.weights, reference_weights, atol=1e-5)
