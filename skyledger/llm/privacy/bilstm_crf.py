"""NumPy implementation of a bidirectional LSTM with a linear-chain CRF output layer.

Arrays have shape (time, batch, ...), or (time, direction, batch, ...) inside the LSTM,
so a single matrix multiplication advances both directions for the whole batch.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

_FORBIDDEN_SCORE = -30.0


@dataclass(frozen=True)
class BiLstmCrf:
    """BiLSTM-CRF weights. Embeddings are added directly to the input, forget, output and candidate pre-activations."""

    embedding: np.ndarray
    recurrence: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transition: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        hidden_size: int,
        allowed: np.ndarray,
        rng: np.random.Generator,
    ) -> Self:
        """Initialise a model with random weights. Tag ``j`` can follow tag ``i`` only if ``allowed[i, j]``."""
        embedding = rng.normal(0, 0.3, (2, vocab_size, 4 * hidden_size))
        embedding[..., hidden_size : 2 * hidden_size] += 1
        recurrence = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, hidden_size, 4 * hidden_size)
        )
        emission = rng.normal(0, 0.1, (2 * hidden_size, len(allowed)))
        weights = (
            embedding,
            recurrence,
            emission,
            np.zeros(len(allowed)),
            np.where(allowed, 0, _FORBIDDEN_SCORE),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Train in place, taking one Adam step per (tokens, tags) batch at the corresponding learning rate."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            gradients = list(vars(self.loss_and_gradients(*batch)[1]).values())
            grad_norm = sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                clipped_grad = gradient / max(grad_norm, 1)
                m += 0.1 * (clipped_grad - m)
                v += 0.01 * (clipped_grad**2 - v)
                weight -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding."""
        scores = self._features(self._run(tokens)[0]) @ self.emission + self.bias
        for previous, current in zip(scores, scores[1:]):
            current += (previous.T[:, :, None] + self.transition[:, None]).max(axis=0)
        tags = np.empty(tokens.shape, np.int64)
        tags[-1] = scores[-1].argmax(axis=1)
        for t in reversed(range(len(tokens) - 1)):
            tags[t] = (scores[t] + self.transition.T[tags[t + 1]]).argmax(axis=1)
        return tags

    def loss_and_gradients(
        self, tokens: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Self]:
        """Return the negative log-likelihood of the tags, summed over the batch, and the weight gradients."""
        hidden_states, tape = self._run(tokens, keep_tape=True)
        features = self._features(hidden_states)
        loss, d_scores, d_transition = _crf_loss(
            features @ self.emission + self.bias, self.transition, tags
        )
        d_scores = d_scores.astype(features.dtype)
        d_forward, d_backward = np.split(d_scores @ self.emission.T, 2, axis=-1)
        d_gates = self._run_backwards(
            np.stack([d_forward, d_backward[::-1]], axis=1), tape
        )

        def compute_weight_grads(
            inputs: np.ndarray, d_outputs: np.ndarray
        ) -> np.ndarray:
            return np.stack(
                [
                    np.tensordot(inputs[:, i], d_outputs[:, i], ((0, 1), (0, 1)))
                    for i in range(2)
                ]
            )

        one_hot = np.eye(self.embedding.shape[1], dtype=features.dtype)[
            _stack_bidirectional(tokens)
        ]
        return loss, type(self)(
            compute_weight_grads(one_hot, d_gates),
            compute_weight_grads(hidden_states[:-1], d_gates[1:]),
            np.tensordot(features, d_scores, ((0, 1), (0, 1))),
            d_scores.sum(axis=(0, 1)),
            d_transition,
        )

    def _run(
        self, tokens: np.ndarray, keep_tape: bool = False
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Run the forward pass, returning the hidden states and any activations saved for backpropagation.

        Each direction's hidden states are in that direction's own time order.
        """
        size = self.recurrence.shape[1]
        directions = np.arange(2)[:, None]
        hidden = cell = np.zeros((2, tokens.shape[1], size), self.recurrence.dtype)
        hidden_states, tape = [], []
        for step_tokens in _stack_bidirectional(tokens):
            activations = np.tanh(
                self.embedding[directions, step_tokens] + hidden @ self.recurrence
            )
            # (1 + tanh(x)) / 2 equals sigmoid(2x), so a single tanh call computes all gates.
            gates, candidate = (1 + activations[..., : 3 * size]) / 2, activations[
                ..., 3 * size :
            ]
            i_gate, f_gate, o_gate = (
                gates[..., start : start + size] for start in (0, size, 2 * size)
            )
            prev_cell = cell
            cell = f_gate * cell + i_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden_states.append(hidden := o_gate * cell_tanh)
            if keep_tape:
                tape.append(
                    (
                        activations,
                        i_gate,
                        f_gate,
                        o_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        return np.stack(hidden_states), tape

    def _run_backwards(
        self, d_outputs: np.ndarray, tape: list[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Backpropagate through time, from hidden state gradients to gate pre-activation gradients."""
        d_gates, d_recurrent, d_cell = [], 0, 0
        transposed = self.recurrence.transpose(0, 2, 1).copy()
        for d_out, (
            activations,
            i_gate,
            f_gate,
            o_gate,
            candidate,
            prev_cell,
            cell_tanh,
        ) in zip(d_outputs[::-1], tape[::-1]):
            d_hidden = d_out + d_recurrent
            d_cell = d_cell + d_hidden * o_gate * (1 - cell_tanh**2)
            d_activations = [
                d_cell * candidate / 2,
                d_cell * prev_cell / 2,
                d_hidden * cell_tanh / 2,
                d_cell * i_gate,
            ]
            d_gates.append(
                np.concatenate(d_activations, axis=-1) * (1 - activations**2)
            )
            d_recurrent = d_gates[-1] @ transposed
            d_cell = d_cell * f_gate
        return np.stack(d_gates[::-1])

    @staticmethod
    def _features(hidden_states: np.ndarray) -> np.ndarray:
        return np.concatenate([hidden_states[:, 0], hidden_states[::-1, 1]], axis=-1)


def _stack_bidirectional(tokens: np.ndarray) -> np.ndarray:
    return np.stack([tokens, tokens[::-1]], axis=1)


def _crf_loss(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its gradients with respect to the emission and transition scores.

    The gradients are expected minus observed counts, computed with the forward-backward algorithm.
    """
    scores = (scores - scores.max(axis=-1, keepdims=True)).astype(np.float64)
    potentials = np.exp(scores)
    exp_trans = np.exp(transition.astype(np.float64))
    gold = np.eye(len(transition))[tags]
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty((*tags.shape, 1))
    for t in range(len(tags)):
        if t:
            forward[t] *= forward[t - 1] @ exp_trans
        scales[t] = forward[t].sum(axis=-1, keepdims=True)
        forward[t] /= scales[t]
    potentials /= scales
    for t in reversed(range(1, len(tags))):
        backward[t - 1] = (potentials[t] * backward[t]) @ exp_trans.T

    time_batch_axes = ((0, 1), (0, 1))
    expected_transitions = exp_trans * np.tensordot(
        forward[:-1], (potentials * backward)[1:], time_batch_axes
    )
    gold_transitions = np.tensordot(gold[:-1], gold[1:], time_batch_axes)
    loss = (
        np.log(scales).sum()
        - (gold * scores).sum()
        - (gold_transitions * transition).sum()
    )
    return loss, forward * backward - gold, expected_transitions - gold_transitions
