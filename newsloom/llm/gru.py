"""A bidirectional GRU that labels every byte of a text.

See Cho et al., "Learning phrase representations using RNN encoder-decoder", 2014. Inputs
are token matrices with one column per sequence. The forward and backward weights are stacked,
so that one step advances both directions. Gates use (1 + tanh x) / 2, which equals sigmoid(2x)
and cannot overflow.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Token used to pad a sequence after its last byte.
PADDING = 256

_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """GRU weights. ``recurrent`` stacks the update gate, reset gate and candidate state rows."""

    embeddings: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Create a randomly initialized network with ``hidden_size`` units per direction."""
        weights = (
            rng.normal(0, 0.5, (2, PADDING + 1, 3 * hidden_size)),
            rng.normal(0, hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)),
            rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size)),
            np.zeros((num_classes, 1)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, sequence)."""
        return self._read_out(
            (step.state for step in self._steps(tokens)), tokens.shape
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate the mean cross-entropy over non-padding positions through time."""
        steps = list(self._steps(tokens))
        states = np.array([step.state for step in steps])
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._read_out(states, tokens.shape)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        mask = tokens != PADDING
        d_logits *= (mask / mask.sum())[:, None]
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_outputs = self.output.mT @ d_logits
        d_inputs, d_hidden_projs = [], []
        d_state = np.zeros_like(states[0])
        for step, prev_state, d_output in zip(
            steps[::-1], prev_states[::-1], d_outputs[::-1]
        ):
            d_state = d_state + d_output
            d_activation = d_state * (1 - step.update)
            d_candidate = d_activation * (1 - step.candidate**2)
            d_update = 2 * d_activation * step.update * (prev_state - step.candidate)
            d_candidate_proj = d_candidate * step.reset
            d_reset = 2 * d_candidate_proj * (1 - step.reset) * step.recalled
            d_inputs.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_hidden_projs.append(
                np.concatenate([d_update, d_reset, d_candidate_proj], axis=1)
            )
            d_state = d_state * step.update + self.recurrent.mT @ d_hidden_projs[-1]

        indices = _embedding_indices(tokens).ravel()
        unit_grads = np.moveaxis(d_inputs[::-1], 2, 0)
        d_embeddings = [
            np.bincount(indices, grad.ravel(), 2 * (PADDING + 1)) for grad in unit_grads
        ]
        return Network(
            np.transpose(d_embeddings).reshape(self.embeddings.shape),
            (np.array(d_hidden_projs[::-1]) @ prev_states.mT).sum(axis=0),
            (d_logits @ states.mT).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _steps(self, tokens: np.ndarray) -> Iterator["_Step"]:
        hidden_size = self.recurrent.shape[2]
        embedding_table = self.embeddings.reshape(-1, 3 * hidden_size)
        state = np.zeros((2, hidden_size, tokens.shape[1]), embedding_table.dtype)
        for indices in _embedding_indices(tokens):
            input_proj = embedding_table.take(indices, axis=0).mT
            hidden_proj = self.recurrent @ state
            gates = hidden_proj[:, : 2 * hidden_size]
            gates += input_proj[:, : 2 * hidden_size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = reset * hidden_proj[:, 2 * hidden_size :]
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = candidate + update * (state - candidate)
            yield _Step(
                update, reset, hidden_proj[:, 2 * hidden_size :], candidate, state
            )

    def _read_out(
        self, states: Iterable[np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        logits = np.tile(self.bias, (shape[0], 1, shape[1]))
        for position, state in enumerate(states):
            forward, backward = self.output @ state
            logits[position] += forward
            logits[-1 - position] += backward
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


class _Step(NamedTuple):
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _embedding_indices(tokens: np.ndarray) -> np.ndarray:
    """Return indices into the stacked embeddings, with shape (step, direction, sequence)."""
    return np.stack([tokens, tokens[::-1] + PADDING + 1], axis=1)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: np.ndarray,
) -> None:
    """Train in place on (tokens, labels) batches, taking one Adam step per learning rate."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        gradients = network.gradients(*batch)
        norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient = gradient / max(norm / _MAX_GRADIENT_NORM, 1)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
