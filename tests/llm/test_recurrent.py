"""The recurrent network's gradients and likelihoods against plain evaluation."""

import numpy as np

from feira.llm.recurrent import KNOWN, UNITS, Network


def made_up_network():
    network = Network()
    network.w = {k: x.astype(np.float64) * 3 for k, x in network.w.items()}
    return network


def test_gradients_equal_finite_differences():
    draw = np.random.default_rng(1)
    network = made_up_network()
    given, wanted = draw.integers(0, KNOWN + 1, (2, 5, 6))
    begin = np.zeros((5, UNITS))

    def loss():
        state, states = begin, []
        for words in given.T:
            state = network.step(state, words)[0]
            states.append(state)
        return -network.log_likelihood(np.concatenate(states), wanted.T.reshape(-1))[0].mean()

    slopes = {k: np.zeros_like(x) for k, x in network.w.items()}
    network._window(begin, given, wanted, slopes)
    for name, slope in slopes.items():
        weights = network.w[name].reshape(-1)
        for at in np.argsort(-np.abs(slope.reshape(-1)))[:4]:
            kept = weights[at]
            weights[at] = kept + 1e-5
            more = loss()
            weights[at] = kept - 1e-5
            less = loss()
            weights[at] = kept
            assert np.isclose(slope.reshape(-1)[at], (more - less) / 2e-5, rtol=1e-3)


def test_probabilities_of_all_next_words_sum_to_one():
    network = made_up_network()
    state = np.random.default_rng(2).normal(size=(1, UNITS))
    logs = network.log_likelihood(np.repeat(state, KNOWN + 1, axis=0), np.arange(KNOWN + 1))[0]
    assert np.isclose(np.exp(logs).sum(), 1, atol=1e-4)


def test_texts_side_by_side_score_as_alone():
    draw = np.random.default_rng(3)
    network = made_up_network()
    sizes = [1, 40, 7, 7, 300]
    words = draw.integers(0, KNOWN + 1, sum(sizes))
    first = np.concatenate([[0], np.cumsum(sizes)])
    alone = [network.score(words[a:b], np.array([0, b - a]), 5)[0] for a, b in zip(first[:-1], first[1:], strict=True)]
    assert np.allclose(network.score(words, first, 5), alone)
