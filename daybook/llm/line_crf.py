"""A linear-chain conditional random field (CRF) that labels lines as content or boilerplate."""

from dataclasses import dataclass

import numpy as np

from daybook.llm.fitting import minimise

# Heuristic feature weights used before training; positive values favour content. All but the first
# four features are fractions of the line's words or bytes.
RULE_WEIGHTS = {
    "bias": 1.0,
    "log_words": 0.3,
    "ends_sentence": 1.5,
    "seen_before": -3.0,
    "capitals": -6.0,
    "symbols": -18.0,
    "digits": -3.0,
    "separator_words": -8.0,
    "echoed_words": -8.0,
    "repeated_words": -1.5,
}
_RULE_TRANSITIONS = ((0.5, -0.5), (-0.5, 0.5))

_CHAIN_LINES, _RUN_LINES = 16, 4
_RULE_STRENGTH = 1.0


@dataclass(frozen=True)
class LineCrf:
    """Content feature weights and ``[from][to]`` transition scores over (boilerplate, content)."""

    weights: tuple[float, ...] = tuple(RULE_WEIGHTS.values())
    transitions: tuple[tuple[float, float], ...] = _RULE_TRANSITIONS

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of content lines by Viterbi decoding each text delimited by ``offsets``."""
        emissions = (features @ np.array(self.weights)).tolist()
        labels = np.zeros(len(emissions), bool)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if end > start:
                labels[start:end] = self._best_path(emissions[start:end])
        return labels

    def trained(self, features: np.ndarray, labels: np.ndarray) -> "LineCrf":
        """Fit a new CRF by MAP estimation, with a Gaussian prior centred on this model.

        All lines of a document share its label, so no document contains a state change. Short runs
        of lines are therefore shuffled into synthetic training sequences that do.
        """
        shuffled_runs = np.random.default_rng(0).permutation(len(labels) // _RUN_LINES)
        line_indices = (
            shuffled_runs[:, None] * _RUN_LINES + np.arange(_RUN_LINES)
        ).ravel()
        chains = (
            line_indices[: len(line_indices) - len(line_indices) % _CHAIN_LINES]
            .reshape(-1, _CHAIN_LINES)
            .T
        )
        inputs = features[chains]
        states = labels[chains].astype(int)
        if len(np.unique(states)) < 2:
            return self
        transition_counts = np.bincount(
            (2 * states[:-1] + states[1:]).ravel(), minlength=4
        )
        observed = np.concatenate([np.tensordot(states, inputs), transition_counts])
        prior = np.concatenate([self.weights, np.ravel(self.transitions)])

        def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, content_probs, expected_transitions = _forward_backward(
                inputs @ theta[:-4], theta[-4:]
            )
            expected = np.concatenate(
                [np.tensordot(content_probs, inputs), expected_transitions]
            )
            penalty_gradient = _RULE_STRENGTH * (theta - prior)
            loss = log_z - observed @ theta + penalty_gradient @ (theta - prior) / 2
            return (
                loss / states.size,
                (expected - observed + penalty_gradient) / states.size,
            )

        theta = minimise(objective, prior, rate=0.1).tolist()
        return LineCrf(tuple(theta[:-4]), (tuple(theta[-4:-2]), tuple(theta[-2:])))

    def _best_path(self, emissions: list[float]) -> list[bool]:
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transitions
        )
        boilerplate_score = 0.0
        content_score = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_boilerplate = (
                boilerplate_score + stay_boilerplate,
                content_score + leave_content,
            )
            to_content = (
                boilerplate_score + enter_content,
                content_score + stay_content,
            )
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + emission
        path = [content_score >= boilerplate_score]
        for previous_states in reversed(backpointers):
            path.append(previous_states[path[-1]])
        return path[::-1]


def _forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> tuple:
    """Return log Z, P(content) and expected transition counts for (line, chain) emission scores."""
    transition_matrix = transitions.reshape(2, 2)
    scores = np.stack([np.zeros_like(emissions), emissions], axis=-1)
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for line in range(1, len(scores)):
        prev_scores = forward[line - 1]
        next_scores = scores[-line] + backward[-line]
        forward[line] += np.logaddexp(
            prev_scores[:, :1] + transition_matrix[0],
            prev_scores[:, 1:] + transition_matrix[1],
        )
        backward[-line - 1] = np.logaddexp(
            next_scores[:, :1] + transition_matrix[:, 0],
            next_scores[:, 1:] + transition_matrix[:, 1],
        )
    log_z = np.logaddexp(*forward[-1].T)
    suffix_scores = scores[1:] + backward[1:] - log_z[:, None]
    pairwise_marginals = np.exp(
        forward[:-1, :, :, None] + transition_matrix + suffix_scores[:, :, None, :]
    )
    content_probs = np.exp(forward[..., 1] + backward[..., 1] - log_z)
    return log_z.sum(), content_probs, pairwise_marginals.sum(axis=(0, 1)).ravel()
