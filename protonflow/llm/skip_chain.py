"""A skip-chain conditional random field (CRF) for token tagging (Sutton and McCallum, 2004).

Each token is a variable with a BIO label: outside (O), or the beginning (B) or inside (I) of an
entity type. Chain edges connect adjacent tokens, with different potentials across a hyphen or slash
than across a space. Skip edges connect identical and similar tokens at any distance within a text,
so evidence from "Dr. Okafor" also labels a bare "OKAFOR" pages later. The graph has cycles, so both
inference and the training gradient use marginals from loopy belief propagation.

Once a token is predicted to be an entity, similar tokens are connected in a star centred on the
most confident mention, so repetition alone never produces an entity. Skip edges only reward
agreement with the centre, so a repeated mention never weakens a prediction either.

Many tokens have the same known features and chain edges. Their scores and initial messages are
identical, so they are computed once per group of equivalent tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from protonflow.llm.arrays import RowGroups, lengths_to_offsets, changes, distinct
from protonflow.llm.texts import slice_by_weight
from protonflow.llm.token_features import APART, TokenContexts, Tokenizer, Tokens

# A token keeps sending messages while its belief changes by more than this.
_TOLERANCE = 1e-3
_MAX_ROUNDS = 50
_SENDERS_AT_ONCE = 2**16
# Clip scores to avoid overflow in products; a label is effectively certain at this value.
_LARGEST_SCORE = 150
_MIN_TEXTS_PER_FEATURE = 3
_BATCH_CHARS, _MIN_STEPS = 2**15, 150
_LEARNING_RATE = 0.2
# Priors: every feature favours the O label, and identical tokens favour the same entity type.
_PRIOR_WEIGHT, _PRIOR_COUPLING = 0.6, 18.0


class Span(NamedTuple):
    """An entity span covering the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


class TaggingResult(NamedTuple):
    """The entity spans of each text, and whether belief propagation converged for it."""

    spans: list[list[Span]]
    converged: np.ndarray


class SkipEdges(NamedTuple):
    """Skip edge endpoints, whether they are similar rather than identical, and the entity type."""

    centre: np.ndarray
    repeat: np.ndarray
    similar: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class SkipChain:
    """A skip-chain CRF. Label 0 is O, followed by B and I for each entity type in ``kinds``."""

    kinds: Sequence[str]
    word_classes: Mapping[str, Sequence[str]]
    features: np.ndarray
    weights: (
        np.ndarray
    )  # Indexed by (feature, label). The last row is for unknown features.
    transitions: np.ndarray  # Indexed by (chain edge type, left label, right label).
    couplings: (
        np.ndarray
    )  # Indexed by (identical or similar, entity type). Non-negative.

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        word_classes: Mapping[str, Sequence[str]],
        epochs: int = 3,
        l2: float = 0.05,
    ) -> SkipChain:
        """Maximise the approximate likelihood of the annotations using mini-batch Adam."""
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        batch_slices = list(
            slice_by_weight(
                np.array([len(text) + 1 for text in texts], np.int64), _BATCH_CHARS
            )
        )
        batches = list(
            map(Tokenizer(word_classes), (texts[rows] for rows in batch_slices))
        )
        labels = [
            _spans_to_labels(tokens, spans[rows], kinds)
            for tokens, rows in zip(batches, batch_slices)
        ]
        features = _select_frequent_features(batches)
        n_labels = 2 * len(kinds) + 1
        parameters = [
            np.tile(_PRIOR_WEIGHT * np.eye(1, n_labels), (len(features) + 1, 1)),
            _estimate_transition_priors(batches, labels, n_labels),
            np.outer([_PRIOR_COUPLING, 0.0], np.ones(len(kinds))),
        ]
        model = cls(kinds, word_classes, features, *parameters)
        if not kinds:
            return model

        feature_ids = [
            np.array(list(model._rows_of(tokens.contexts())), np.int32)
            for tokens in batches
        ]
        examples = list(zip(batches, feature_ids, labels))
        adam_states = [np.zeros((3, *param.shape)) for param in parameters]
        n_steps = max(epochs * len(examples), _MIN_STEPS)
        for step in range(1, n_steps + 1):
            gradients = model._gradients(*examples[step % len(examples)])
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
            for param, (total_update, moment1, moment2), gradient in zip(
                parameters, adam_states, gradients
            ):
                gradient -= l2 / len(examples) * total_update
                moment1 += max(0.2, 1 / step) * (gradient - moment1)
                moment2 += max(0.05, 1 / step) * (gradient**2 - moment2)
                update = learning_rate * moment1 / np.sqrt(moment2 + 0.1)
                total_update += update
                param += update
            model.couplings.clip(0, out=model.couplings)
        return model

    def tag(self, texts: Sequence[str]) -> TaggingResult:
        """Predict spans from each token's most likely type. Ties go to O, then the first type."""
        tokens = self._tokenizer(texts)
        field = self._field(tokens, *self._scores_by_group(tokens.contexts()))
        kind_ids = _most_likely_kinds(field.beliefs)
        tagged = np.flatnonzero(kind_ids)
        p_begin, p_inside = (
            field.beliefs[tagged, 2 * kind_ids[tagged] - offset] for offset in (1, 0)
        )
        continues_span = (p_inside > p_begin) & (
            kind_ids[tagged] == kind_ids[tagged - 1]
        )
        spans: list[list[Span]] = [[] for _ in texts]
        columns = (
            tokens.text[tagged],
            kind_ids[tagged],
            tokens.start[tagged],
            tokens.end[tagged],
            continues_span,
        )
        for text_id, kind_id, start, end, is_continuation in np.column_stack(
            columns
        ).tolist():
            start = spans[text_id].pop().start if is_continuation else start
            spans[text_id].append(Span(self.kinds[kind_id - 1], start, end))
        return TaggingResult(
            spans, ~np.isin(np.arange(len(texts)), field.unsettled_texts)
        )

    def potentials(self) -> np.ndarray:
        """Return pairwise potentials per edge type, including ``APART``. Impossible pairs are 0."""
        n_labels = self.weights.shape[1]
        apart = np.broadcast_to(
            _unconstrained_label_mask(n_labels), (1, n_labels, n_labels)
        )
        return np.concatenate([np.exp(self.transitions), apart])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer(self.word_classes)

    @cached_property
    def _known_features(self) -> pd.Index:
        return pd.Index(self.features)

    def _field(
        self,
        tokens: Tokens,
        scores: np.ndarray,
        groups: RowGroups,
        labels: np.ndarray | None = None,
    ) -> Field:
        return Field(
            tokens, scores, self.potentials(), np.expm1(self.couplings), labels, groups
        )

    def _scores_by_group(self, contexts: TokenContexts) -> tuple[np.ndarray, RowGroups]:
        groups = contexts.alike(self._known_features)
        return self._scores(self._rows_of(contexts.take(groups.example))), groups

    def _scores(self, feature_ids: Iterable[np.ndarray]) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        return sum(weights.take(ids, axis=0, mode="wrap") for ids in feature_ids)

    def _rows_of(self, contexts: TokenContexts) -> Iterator[np.ndarray]:
        return map(self._known_features.get_indexer, contexts.features())

    def _gradients(
        self, tokens: Tokens, feature_ids: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return observed minus expected counts for the weights, transitions and couplings."""
        field = self._field(
            tokens, self._scores(feature_ids), _singleton_groups(tokens), labels
        )
        one_hot = np.eye(self.weights.shape[1])[labels]
        active = np.flatnonzero(
            field.beliefs[np.arange(len(labels)), labels] < 1 - 1e-5
        )
        errors = (one_hot - field.beliefs)[active].T
        weight_rows = feature_ids[:, active].ravel() % len(self.weights)
        weight_gradient = np.column_stack(
            [
                np.bincount(
                    weight_rows, np.tile(error, len(feature_ids)), len(self.weights)
                )
                for error in errors
            ]
        ).astype(float)
        weight_gradient[-1] = 0
        return [
            weight_gradient,
            field.chain_errors(one_hot),
            field.skip_errors(_sum_per_kind(one_hot)),
        ]


class Field:
    """Loopy belief propagation over a batch of tokenised texts, run on construction.

    Only tokens whose belief changed resend messages, so ordinary words cost about one sweep. In
    training, the gold ``labels`` determine which tokens get skip edges; otherwise a repeated
    mention without context would teach the model that names need no contextual cue. ``scores`` has
    one row per token, or one per group of equivalent tokens if ``groups`` is given.
    """

    def __init__(
        self,
        tokens: Tokens,
        scores: np.ndarray,
        potentials: np.ndarray,
        gains: np.ndarray,
        labels: np.ndarray | None = None,
        groups: RowGroups | None = None,
    ) -> None:
        self._potentials, self._gains = potentials, gains
        self._group, representatives = groups or _singleton_groups(tokens)
        self._edge = np.append(tokens.edge, APART)
        self._own = _scores_to_odds(scores)
        # Initialise messages as if every neighbour had the O label.
        left = potentials[:, 0, :]
        right = potentials[:, :, 0]
        self.beliefs = _normalise_odds(
            self._own
            * left[self._edge[representatives]]
            * right[self._edge[representatives + 1]]
        ).take(self._group, axis=0)
        self._with_skips = self._own.take(self._group, axis=0)
        self._from_left = left.take(self._edge[:-1], axis=0)
        self._from_right = right.take(self._edge[1:], axis=0)
        n_tokens = len(tokens.text)
        first_batch, *other_batches = np.array_split(
            np.arange(n_tokens), n_tokens // _SENDERS_AT_ONCE + 1
        )
        for senders in (
            self._first_sweep(len(first_batch), representatives),
            *other_batches,
        ):
            self._along_chains(senders)

        self._skips = np.zeros((4, 0), np.int64)
        self._skip_messages = np.zeros((2, 0))
        one_hot = np.eye(scores.shape[1])
        changed = np.flatnonzero(self.beliefs[:, 0] < 0.5 if labels is None else labels)
        for _ in range(_MAX_ROUNDS):
            if not len(changed):
                break
            evidence = (
                self.beliefs[changed] if labels is None else one_hot[labels[changed]]
            )
            is_entity = evidence[:, 0] < 0.5
            self._add_stars(
                tokens,
                changed[is_entity],
                _sum_per_kind(evidence[is_entity]).argmax(axis=1),
            )
            changed = self._along_skips(
                np.isin(tokens.text[self.skips.centre], tokens.text[changed])
            )
            changed = np.concatenate([changed, *self._along_chains(changed)])
        self.unsettled_texts = tokens.text[changed]

    @property
    def skips(self) -> SkipEdges:
        return SkipEdges(*self._skips)

    def chain_errors(self, one_hot: np.ndarray) -> np.ndarray:
        """Return observed minus expected label pair counts for each chain edge type."""
        errors = []
        for edge_type, potential in enumerate(self._potentials[:APART]):
            right = np.flatnonzero(self._edge == edge_type)
            left_odds = _product(right - 1, self._with_skips, self._from_left)
            right_odds = _product(right, self._with_skips, self._from_right)
            left_odds /= _row_sums((left_odds @ potential) * right_odds)[:, None]
            errors.append(
                one_hot[right - 1].T @ one_hot[right]
                - potential * (left_odds.T @ right_odds)
            )
        return np.array(errors)

    def skip_errors(self, true_kinds: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts of endpoint agreement for each skip edge type."""
        centre, repeat, similar, kind = self.skips
        p_both = self._cavities().prod(axis=0)
        gain = self._gains[similar, kind]
        observed = true_kinds[centre, kind] * true_kinds[repeat, kind]
        errors = np.zeros(self._gains.shape)
        np.add.at(
            errors,
            (similar, kind),
            observed - p_both * (1 + gain) / (1 + p_both * gain),
        )
        return errors

    def _add_stars(
        self, tokens: Tokens, candidates: np.ndarray, kinds: np.ndarray
    ) -> None:
        stems = tokens.stem[candidates]
        order = np.lexsort((candidates, self.beliefs[candidates, 0], stems))
        centres = order[changes(stems[order])]
        has_star = np.isin(stems[centres], tokens.stem[self.skips.centre])
        centres = centres[~has_star & (stems[centres] > 0)]
        star_ids = pd.Index(stems[centres]).get_indexer(tokens.stem)
        star_ids[candidates[centres]] = -1
        repeat = np.flatnonzero(star_ids >= 0)
        edge_centres = centres[star_ids[star_ids >= 0]]
        similar = tokens.word[candidates[edge_centres]] != tokens.word[repeat]
        new_edges = SkipEdges(
            candidates[edge_centres], repeat, similar, kinds[edge_centres]
        )
        self._skips = np.hstack([self._skips, new_edges])
        self._skip_messages = np.hstack(
            [self._skip_messages, np.zeros((2, len(repeat)))]
        )

    def _first_sweep(self, n_senders: int, representatives: np.ndarray) -> np.ndarray:
        """Send messages both ways from the first ``n_senders`` tokens; return the changed tokens.

        No messages have been passed yet, so each token reuses those of its group's representative.
        """
        affected = slice(n_senders + 1)
        group_ids = self._group[affected]
        beliefs = self.beliefs[affected]
        representatives = representatives[: group_ids.max(initial=0) + 1]
        to_right = np.tile(self._potentials[APART, 0, :], (len(representatives), 1))
        to_left = np.tile(self._potentials[APART, :, 0], (len(representatives), 1))
        for direction, messages in ((1, to_right), (-1, to_left)):
            has_edge = self._edges_of(representatives, direction) != APART
            messages[has_edge] = self._chain_messages(
                representatives[has_edge], direction
            )
        from_left = self._from_left[affected]
        from_right = self._from_right[affected]
        from_left[1:] = to_right.take(group_ids[:-1], axis=0)
        from_right[: n_senders - 1] = to_left.take(group_ids[1:n_senders], axis=0)

        new_beliefs = _normalise_odds(
            self._with_skips[affected] * from_left * from_right
        )
        changed = _beliefs_differ(new_beliefs, beliefs)
        beliefs[:] = new_beliefs
        return np.flatnonzero(changed)

    def _along_chains(self, senders: np.ndarray) -> list[np.ndarray]:
        """Pass chain messages until convergence, and return the changed tokens of each sweep."""
        sweeps = []
        while len(senders):
            receivers = []
            for direction, messages in ((1, self._from_left), (-1, self._from_right)):
                source = senders[self._edges_of(senders, direction) != APART]
                messages[source + direction] = self._chain_messages(source, direction)
                receivers.append(source + direction)
            senders = self._update_beliefs(distinct(np.concatenate(receivers))[0])
            sweeps.append(senders)
        return sweeps

    def _edges_of(self, tokens: np.ndarray, direction: int) -> np.ndarray:
        """Return the edge type to each token's right (``direction`` 1) or left (-1) neighbour."""
        return self._edge[tokens + max(direction, 0)]

    def _chain_messages(self, senders: np.ndarray, direction: int) -> np.ndarray:
        incoming = self._from_left if direction > 0 else self._from_right
        potentials = (
            self._potentials if direction > 0 else self._potentials.transpose(0, 2, 1)
        )
        candidates = _product(senders, self._with_skips, incoming) @ np.hstack(
            potentials
        )
        selected = np.arange(len(senders)) * len(potentials) + self._edges_of(
            senders, direction
        )
        return _normalise_odds(
            candidates.reshape(-1, incoming.shape[1]).take(selected, axis=0)
        )

    def _along_skips(self, edge_mask: np.ndarray) -> np.ndarray:
        """Pass messages (log factors for the entity type) both ways on the selected skip edges."""
        endpoints, (*_, similar, kind) = self._skips[:2], self.skips
        new_messages = np.log1p(self._gains[similar, kind] * self._cavities()[::-1])
        self._skip_messages[:, edge_mask] = new_messages[:, edge_mask]
        factors = np.exp(np.minimum(self._received(), _LARGEST_SCORE))
        for label in (2 * kind + 1, 2 * kind + 2):
            self._with_skips[endpoints, label] = (
                self._own[self._group[endpoints], label] * factors
            )
        return self._update_beliefs(distinct(endpoints[:, edge_mask].ravel())[0])

    def _received(self) -> np.ndarray:
        """Return the sum of incoming skip messages at both endpoints of each skip edge."""
        endpoints = self._skips[:2]
        return np.bincount(endpoints.ravel(), self._skip_messages.ravel())[endpoints]

    def _cavities(self) -> np.ndarray:
        """Return each endpoint's probability of its edge's entity type, excluding that edge."""
        endpoints = self._skips[:2]
        kind = self.skips.kind[:, None]
        odds = self._own.take(self._group[endpoints], axis=0)
        for messages in (self._from_left, self._from_right):
            odds *= messages.take(endpoints, axis=0)
        kind_mask = (np.arange(odds.shape[2]) - 1) // 2 == kind
        other_factors = np.exp(
            np.minimum(self._received() - self._skip_messages, _LARGEST_SCORE)
        )
        kind_odds = (odds * kind_mask).sum(axis=2) * other_factors
        return kind_odds / (kind_odds + (odds * ~kind_mask).sum(axis=2))

    def _update_beliefs(self, tokens: np.ndarray) -> np.ndarray:
        """Recompute beliefs for ``tokens``, and return the tokens whose belief changed."""
        new_beliefs = _normalise_odds(
            _product(tokens, self._with_skips, self._from_left, self._from_right)
        )
        changed = _beliefs_differ(new_beliefs, self.beliefs.take(tokens, axis=0))
        self.beliefs[tokens] = new_beliefs
        return tokens[changed]


def _select_frequent_features(batches: Sequence[Tokens]) -> np.ndarray:
    unique_per_text = [np.zeros(0, np.uint64)]
    for tokens in batches:
        for hashes in tokens.contexts().features():
            unique_per_text.append(
                hashes[~pd.Index(hashes + tokens.text.view(np.uint64)).duplicated()]
            )
    features, doc_frequency = distinct(np.concatenate(unique_per_text))
    return features[doc_frequency >= _MIN_TEXTS_PER_FEATURE]


def _estimate_transition_priors(
    batches: Sequence[Tokens], labels: Sequence[np.ndarray], n_labels: int
) -> np.ndarray:
    """Estimate log priors from how often each entity type continues across each edge type."""
    counts = np.zeros((APART + 1, n_labels, n_labels))
    for tokens, batch_labels in zip(batches, labels):
        np.add.at(counts, (tokens.edge, np.roll(batch_labels, 1), batch_labels), 1)
    priors = np.tile(
        _unconstrained_label_mask(n_labels).astype(float), (APART, n_labels, 1)
    )
    for inside in range(2, n_labels, 2):
        next_label_counts = counts[:APART, inside - 1] + counts[:APART, inside]
        continuation_rate = next_label_counts[:, inside] / np.maximum(
            next_label_counts.sum(axis=1), 1
        )
        priors[:, inside - 1, inside] = priors[:, inside, inside] = continuation_rate
    return np.log(priors, out=np.full(priors.shape, -np.inf), where=priors > 0)


def _unconstrained_label_mask(n_labels: int) -> np.ndarray:
    return np.array([label == 0 or label % 2 == 1 for label in range(n_labels)])


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    labels = np.zeros(len(tokens.text), np.int64)
    offsets = lengths_to_offsets(np.bincount(tokens.text, minlength=len(spans)))
    for text_id, text_spans in enumerate(spans):
        starts = tokens.start[offsets[text_id] : offsets[text_id + 1]]
        for kind, start, end in text_spans:
            span_tokens = np.arange(
                *offsets[text_id] + np.searchsorted(starts, [start, end])
            )
            labels[span_tokens] = 2 * kinds.index(kind) + 1
            labels[span_tokens[1:]] += tokens.edge[span_tokens[1:]] != APART
    return labels


def _singleton_groups(tokens: Tokens) -> RowGroups:
    indices = np.arange(len(tokens.text))
    return RowGroups(indices, indices)


def _scores_to_odds(scores: np.ndarray) -> np.ndarray:
    log_odds = np.clip(scores - scores[:, :1], -_LARGEST_SCORE, _LARGEST_SCORE)
    return np.exp(log_odds, dtype=np.float64)


def _most_likely_kinds(beliefs: np.ndarray) -> np.ndarray:
    kinds = np.zeros(len(beliefs), np.int64)
    # Skip tokens where O holds a clear majority of the probability: no entity type can exceed it.
    candidates = np.flatnonzero(beliefs[:, 0] < 0.6)
    probs = beliefs[candidates]
    kinds[candidates] = np.column_stack([probs[:, 0], _sum_per_kind(probs)]).argmax(
        axis=1
    )
    return kinds


def _beliefs_differ(new_beliefs: np.ndarray, old_beliefs: np.ndarray) -> np.ndarray:
    return _row_sums(abs(new_beliefs - old_beliefs)) > _TOLERANCE


def _sum_per_kind(probs: np.ndarray) -> np.ndarray:
    return probs[:, 1::2] + probs[:, 2::2]


def _product(rows: np.ndarray, first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    product = first.take(rows, axis=0)
    for other in others:
        product *= other.take(rows, axis=0)
    return product


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    # For rows this short, a matrix-vector product is many times faster than sum(axis=1).
    return matrix @ np.ones(matrix.shape[1])


def _normalise_odds(odds: np.ndarray) -> np.ndarray:
    odds *= (1 / _row_sums(odds))[:, None]
    return odds
