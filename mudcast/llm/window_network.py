"""A small neural network that predicts the class of a masked token from its surrounding context window."""

import math

import numpy as np

from mudcast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids

TOKENS_PER_STEP = 1 << 10
DENSE_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
SQUARED_GRAD_DECAY = 0.99


class WindowNetwork:
    """Concatenated context embeddings, followed by one tanh hidden layer and a softmax over the classes.

    All weights are stored in one flat vector so that replicas are easy to average. The network is initialized to
    predict the class frequencies. The id after the last vocabulary token is used to pad both ends of a text.
    """

    def __init__(
        self,
        counts: np.ndarray,
        classes: np.ndarray,
        radius: int,
        embedding: int,
        hidden: int,
        seed: int,
    ):
        class_counts = np.bincount(classes, counts) + 1
        self.classes, self.radius = classes, radius
        self.shapes = [
            (len(counts) + 1, embedding),
            (2 * radius * embedding, hidden),
            (hidden,),
            (hidden, len(class_counts)),
            (len(class_counts),),
        ]
        self.weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        embeddings, hidden_weights, _, output_weights, output_bias = self._parts(
            self.weights
        )
        rng = np.random.default_rng(seed)
        for param, std in (
            (embeddings, 0.1),
            (hidden_weights, len(hidden_weights) ** -0.5),
            (output_weights, 0.1 * hidden**-0.5),
        ):
            param[:] = rng.normal(0, std, param.shape)
        output_bias[:] = np.log(class_counts / class_counts.sum())
        # Scale down the learning rate for tokens that occur many times per step.
        occurrences_per_step = (
            2 * radius * TOKENS_PER_STEP * np.append(counts / counts.sum(), 1)
        )
        self.rates = (
            EMBEDDING_LEARNING_RATE / np.sqrt(1 + occurrences_per_step)
        ).astype(np.float32)

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        offsets = sizes_to_offsets(list(map(math.prod, self.shapes)))
        return [
            param.reshape(shape)
            for param, shape in zip(np.split(weights, offsets[1:-1]), self.shapes)
        ]

    def contexts(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each token's context window, excluding the token itself. ``counts`` gives the tokens per text."""
        positions = np.arange(len(tokens)) + self.radius * (
            sizes_to_segment_ids(counts) + 1
        )
        padded = np.full(
            len(tokens) + self.radius * (len(counts) + 1), len(self.classes), np.int32
        )
        padded[positions] = tokens
        return np.stack(
            [
                padded[positions + shift]
                for shift in range(-self.radius, self.radius + 1)
                if shift
            ],
            axis=1,
        )

    @staticmethod
    def _forward(
        params: list[np.ndarray], contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = params
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ hidden_weights + hidden_bias)
        probs = hidden @ output_weights
        probs += output_bias
        np.exp(probs.clip(-30, 30, out=probs), out=probs)
        probs /= probs @ np.ones((len(output_bias), 1), np.float32)
        return inputs, hidden, probs

    def log_chances(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token's class given its context."""
        params = self._parts(self.weights)
        targets = self.classes[tokens]
        target_probs = np.zeros(len(tokens))
        for start in range(0, len(tokens), TOKENS_PER_STEP):
            batch_slice = slice(start, start + TOKENS_PER_STEP)
            probs = self._forward(params, contexts[batch_slice])[2]
            target_probs[batch_slice] = probs[
                np.arange(len(probs)), targets[batch_slice]
            ]
        return np.log(target_probs)

    def gradients(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy for the context embeddings, then for each dense parameter."""
        params = self._parts(weights)
        inputs, hidden, output_grad = self._forward(params, contexts)
        output_grad[np.arange(len(tokens)), self.classes[tokens]] -= 1
        hidden_grad = (output_grad @ params[3].T) * (1 - hidden * hidden)
        ones = np.ones(len(tokens), np.float32)
        embedding_grad = (hidden_grad @ params[1].T).reshape(contexts.size, -1)
        return [
            embedding_grad,
            inputs.T @ hidden_grad,
            ones @ hidden_grad,
            hidden.T @ output_grad,
            ones @ output_grad,
        ]

    def replica(self, seed: int) -> "Replica":
        """Create a copy of the weights for one task to train."""
        return Replica(self, seed)


class Replica:
    """A trainable copy of a network's weights, using SGD for the embeddings and RMSProp for the dense parameters."""

    def __init__(self, network: WindowNetwork, seed: int):
        self.network = network
        self.weights = network.weights.copy()
        self.tokens = 0
        self.table, self.dense = np.split(self.weights, [math.prod(network.shapes[0])])
        self.squares = np.zeros_like(self.dense)
        self.steps = 0
        self.random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, tokens: np.ndarray) -> None:
        """Train for one pass over the tokens in shuffled mini-batches."""
        order = self.random.permutation(len(tokens))
        embedding_dim = self.network.shapes[0][1]
        for start in range(0, len(order), TOKENS_PER_STEP):
            batch_indices = order[start : start + TOKENS_PER_STEP]
            batch_contexts = contexts.take(batch_indices, axis=0)
            embedding_grad, *dense_grads = self.network.gradients(
                self.weights, batch_contexts, tokens[batch_indices]
            )
            embedding_grad *= self.network.rates.take(batch_contexts).reshape(-1, 1)
            np.subtract.at(
                self.table,
                (
                    batch_contexts.reshape(-1, 1) * embedding_dim
                    + np.arange(embedding_dim)
                ).ravel(),
                embedding_grad.ravel(),
            )

            gradient = (
                np.concatenate([grad.ravel() for grad in dense_grads]) / TOKENS_PER_STEP
            )
            self.steps += 1
            self.squares += (gradient * gradient - self.squares) * max(
                1 - SQUARED_GRAD_DECAY, 1 / self.steps
            )
            self.dense -= (
                DENSE_LEARNING_RATE
                / math.sqrt(1 + self.steps / 20)
                * gradient
                / (np.sqrt(self.squares) + 1e-4)
            )
        self.tokens += len(tokens)
