"""Score document quality by weak supervision, using only DataFrame functions.

Each rule is a labelling function that votes for a document, against it, or abstains. Expectation-maximisation
estimates each rule's accuracy from the agreement between rules across the corpus, without ground-truth labels.
Documents are then scored by their posterior probability of being good, so that one noisy vote does not drop them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.columns import index_range, let, null_to_empty
from leadloom.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The model is fitted on counts per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Priors, and their weight as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_SHARE = 0.5
PRIOR_WEIGHT = 10
# Clamp accuracies so that no rule is treated as worse than random or as perfect.
ACCURACY_RANGE = (0.5, 0.99)
MAX_ITERATIONS = 500

_PLAIN_WORD = (
    r"""^["'(¿¡\p{Pi}]?\p{L}[\p{L}\p{M}'’-]*+["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]?$"""
)
_LINE_END = r"""[.!?。！？]["')\p{Pf}]?\s*$"""


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates over :func:`text_signals`. It abstains if neither holds."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        """Return -1 (against), 1 (in favour) or 0 (abstain)."""
        return (
            F.when(F.expr(self.against), -1)
            .when(F.expr(self.in_favour), 1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.92 * word_chars"),
    Rule("plain_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * n_letters"),
    Rule("digits", "n_digits > 0.25 * word_chars"),
    Rule("sentences", "n_sentences < 0.005 * n_words OR n_sentences > 0.5 * n_words"),
    Rule(
        "line_ends", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.95 * n_lines"
    ),
    Rule("short_lines", "n_words < 4 * n_lines"),
    Rule("repeated_lines", "n_dup_lines > 0.4 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
)


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals counted over the full ``text``. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a repeated trigram. ``n_odd_words`` counts words that are not just letters with ordinary prose punctuation.
    """
    text = null_to_empty(text)

    def count_matches(column: Column, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def compute_signals(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        non_lowercase = parts["unusual"]
        word_chars = parts["word_chars"]
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(non_lowercase, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": word_chars - count_matches(non_lowercase, r"[^\p{L}\p{M}]"),
            "n_capitals": count_matches(non_lowercase, r"\p{Lu}"),
            "n_digits": count_matches(non_lowercase, r"\p{N}"),
            "n_sentences": count_matches(non_lowercase, "[.!?。！？]"),
            "n_odd_words": F.size(
                F.filter(words, lambda word: ~word.rlike(_PLAIN_WORD))
            ),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.right(F.rtrim(line), F.lit(3)).rlike(_LINE_END),
                )
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def build_text_parts(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
            # Strip lowercase letters and whitespace so that the repeated regex scans run on a much shorter string.
            F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("unusual"),
        )

    return let(
        let(F.regexp_extract_all(text, F.lit(r"\S+"), 0), build_text_parts),
        compute_signals,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting the trigrams makes duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("place"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            prev_phrase = F.get(trigrams, index - 1)["phrase"]
            next_phrase = F.get(trigrams, index + 1)["phrase"]
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        positions = F.transform(
            F.filter(trigrams, is_repeated),
            lambda x: F.sequence(x["place"], x["place"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(F.transform(index_range(F.size(words) - 2), build_trigram)),
        count_covered_words,
    )


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the document count for each vote pattern."""
        model = cls(PRIOR_GOOD_SHARE, (PRIOR_ACCURACY,) * n_rules)
        for _ in range(MAX_ITERATIONS):
            previous = model
            model = model._improved(sorted(pattern_counts.items()))
            if (
                math.dist(
                    (previous.good_share, *previous.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < 1e-9
            ):
                break
        return model

    def _improved(
        self, pattern_counts: list[tuple[tuple[int, ...], int]]
    ) -> LabelModel:
        n_docs = PRIOR_WEIGHT
        n_good = PRIOR_WEIGHT * PRIOR_GOOD_SHARE
        n_votes = [PRIOR_WEIGHT] * len(self.accuracies)
        n_correct = [PRIOR_WEIGHT * PRIOR_ACCURACY] * len(self.accuracies)
        for votes, count in pattern_counts:
            posterior = 1 / (1 + math.exp(-self.log_odds(votes)))
            n_docs = n_docs + count
            n_good = n_good + count * posterior
            for rule_index, vote in enumerate(votes):
                if vote:
                    n_votes[rule_index] += count
                    n_correct[rule_index] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
        low, high = ACCURACY_RANGE
        return LabelModel(
            n_good / n_docs,
            tuple(min(max(hits / n, low), high) for hits, n in zip(n_correct, n_votes)),
        )

    def log_odds(self, votes: Sequence):
        """Return the posterior log odds that a document is good, given its votes as numbers or as columns."""
        return _logit(self.good_share) + sum(
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model for ``rules`` on all rows of ``signals``."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"There can be at most {MAX_RULES} rules")
    pattern_counts = (
        signals.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    return LabelModel.fit(
        {tuple(votes): count for *votes, count in pattern_counts}, len(rules)
    )


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, signals, ``base_failed``, ``kept``, ``quality_probability`` and ``votes``.

    Texts with under 50 words (including null and empty ones), or with over half their words in repeated trigrams,
    are marked ``base_failed`` and never kept. The rest are kept if their posterior is at least ``min_probability``.
    Each row is scored on its own text regardless of id, and duplicate rows all count in the fit. Other columns are
    ignored. Empty input produces empty output.
    """
    return _judge(documents, F.col("doc_id"), rules, min_probability)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns. No text is shuffled."""
    return (
        _judge(documents, F.struct("*").alias("row"), rules, min_probability)
        .where("kept")
        .select("row.*")
    )


def _judge(
    documents: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    min_probability: float,
) -> DataFrame:
    signals = materialize(
        documents.select(
            passthrough_col, F.inline(F.array(text_signals(F.col("text"))))
        )
    )
    votes = [rule.vote() for rule in rules]
    probability = 1 / (1 + F.exp(-fit_label_model(signals, rules).log_odds(votes)))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "quality_probability": probability,
            "votes": F.struct(
                *[vote.alias(rule.name) for rule, vote in zip(rules, votes)]
            ),
        }
    )
