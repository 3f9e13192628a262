"""Score document quality with weak supervision, using only built-in Spark functions.

Each rule votes good or bad, or abstains. No labels are needed: expectation-maximisation estimates each rule's
accuracy from the agreement between rules across the corpus (Dawid and Skene 1979; Ratner et al. 2016). Documents
are then filtered on their posterior probability of being good, so a single noisy rule can't veto a document.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.llm.frames import columns_except, text_or_empty
from linegauge.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# n rules produce at most 3 ** n vote patterns, and only the pattern counts are collected to the driver.
MAX_RULES = 12

# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by at this are from or have not
    der die das und ist von zu den mit nicht ein eine im auf für dem des sich als auch
    le la les de et un une du en est que qui dans pour pas au sur par
    el los las y del se por con para no es su al lo
""".split()

# An alphabetic word, not all caps, with ordinary quotes and punctuation. Java's \s matches only ASCII whitespace.
_PLAIN_WORD_PATTERN = r"""["'(«„“¿¡]?(?!\p{Lu}{2})\p{L}[\p{L}\p{M}'’-]*+["')»“”]?[.,;:!?]?["')»“”]?(?!\S)"""


@dataclass(frozen=True)
class Rule:
    """A labelling function: votes bad if ``bad`` is true, else good if ``good`` is true, and otherwise abstains.

    Both are SQL predicates over the columns added by :func:`with_text_metrics`.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column expression."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# The absence of a defect is not positive evidence: rules vote good only on signs of natural prose.
RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("letterless", bad="n_letterless_words > 0.3 * n_words"),
    Rule("capitals", bad="n_capital_words > 0.4 * n_words"),
    Rule("punctuation_runs", bad="n_punctuation_runs > 0.1 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    Rule("echoes", bad="n_echoes > 0.2 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(
        "prose",
        bad="n_plain_words - n_echoes < 0.6 * n_words",
        good="n_plain_words - n_echoes >= 0.75 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_function_words < 0.03 * n_words",
        good="n_function_words >= 0.1 * n_words",
    ),
    Rule("variety", bad="n_distinct_words < 2 * sqrt(n_words)"),
)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _window_hashes(words: Column, window_size: int = REPEAT_WINDOW) -> Column:
    """Hash each sliding window of ``window_size`` words (a power of two) by combining the hashes of its halves."""
    if window_size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = window_size // 2

    def combine_halves(hashes: Column) -> Column:
        left, right = (
            F.slice(hashes, start, F.size(hashes) - half) for start in (1, half + 1)
        )
        return F.zip_with(
            left, right, lambda x, y: F.shiftrightunsigned(x, half).bitwiseXOR(y)
        )

    return _let(_window_hashes(words, half), combine_halves)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Compare windows as text if any hashes match."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        increments = F.transform(
            offsets,
            lambda start, i: F.least(
                start - F.get(offsets, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def make_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_window(start)).alias("words"), start.alias("start")
        )

    may_repeat = (F.size(words) > REPEAT_WINDOW) & (
        F.size(F.array_distinct(_window_hashes(words))) < F.size(starts)
    )
    exact_count = _let(
        _let(F.sort_array(F.transform(starts, make_entry)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(may_repeat, exact_count).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _text_metrics(
    words: Column, lines: Column, non_plain_words: Column
) -> dict[str, Column]:
    """Build the metric columns. Only ``non_plain_words`` can contain symbols, and good texts have few to scan."""
    non_plain_text = F.concat_ws(" ", non_plain_words)

    def is_repeat(word: Column, i: Column) -> Column:
        return word.eqNullSafe(F.get(words, i - 1))

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_matches(non_plain_text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_echoes": F.size(F.filter(words, is_repeat)),
        "n_letterless_words": F.size(
            F.filter(non_plain_words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_plain_words": F.size(words) - F.size(non_plain_words),
        "n_capital_words": _count_matches(non_plain_text, r"\p{Lu}{2,}+"),
        "n_function_words": F.size(
            F.filter(
                words, lambda word, i: word.isin(FUNCTION_WORDS) & ~is_repeat(word, i)
            )
        ),
        "n_punctuation_runs": _count_matches(non_plain_text, "[!?#*$%&]{2,}+"),
    }


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the rules. Words are split on ASCII whitespace, and lines on line feeds.

    - ``n_words``, ``n_distinct_words``, and ``word_chars`` (code points in words);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words in 8-grams that occur more than once, including the first occurrence);
    - ``n_echoes`` (words that repeat the previous word);
    - ``n_symbols`` (the characters ``#*$%&|<>``) and ``n_punctuation_runs`` (such as ``!!``);
    - ``n_plain_words`` (letters with ordinary punctuation), ``n_letterless_words``, ``n_capital_words``, and
      ``n_function_words`` (excluding consecutive repeats).
    """

    def compute_metrics(tokens: Column) -> Column:
        counts = _text_metrics(tokens["words"], tokens["lines"], tokens["odd_words"])
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_text(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        # The first lookahead is only a fast path that lets the most common words skip the slower second one.
        non_plain = F.regexp_extract_all(
            F.concat(F.lit(" "), text),
            F.lit(rf"\s(?![a-z]++\s)(?!{_PLAIN_WORD_PATTERN})(\S+)"),
        )
        return F.struct(
            words.alias("words"), lines.alias("lines"), non_plain.alias("odd_words")
        )

    metrics = F.inline(
        F.transform(F.transform(F.array(text_or_empty()), split_text), compute_metrics)
    )
    return docs.select(*columns_except(docs, docs.select(metrics).columns), metrics)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it doesn't abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    def _log_odds(self, votes: Sequence) -> float | Column:
        """Return the posterior log-odds. Rules no better than chance get zero weight rather than being inverted."""
        weights = [max(_logit(accuracy), 0.0) for accuracy in self.accuracies.values()]
        return sum(
            (vote * weight for vote, weight in zip(votes, weights, strict=True)),
            _logit(self.good_share),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its struct of votes."""
        return 1 / (
            1 + F.exp(-self._log_odds([votes[name] for name in self.accuracies]))
        )

    @classmethod
    def fit(
        cls,
        votes: DataFrame,
        prior_accuracy: float = 0.8,
        prior_votes: float = 10,
        max_iter: int = 500,
    ) -> "LabelModel":
        """Fit the model on all rows of ``votes``, which has one column per rule.

        Each estimate is smoothed with ``prior_votes`` pseudo-counts at ``prior_accuracy``. This prior determines
        which class is the good one, and is the only information available for a rule that always abstains.
        """
        if not 0 < len(votes.columns) <= MAX_RULES:
            raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
        patterns = sorted(
            (tuple(row[:-1]), row[-1])
            for row in votes.groupBy(*columns_except(votes)).count().collect()
        )

        def smoothed_mean(outcomes: list[tuple[float, int]]) -> float:
            expected = sum(probability * count for probability, count in outcomes)
            return (expected + prior_accuracy * prior_votes) / (
                sum(count for _, count in outcomes) + prior_votes
            )

        model = cls(prior_accuracy, dict.fromkeys(votes.columns, prior_accuracy))
        for _ in range(max_iter):
            posteriors = [
                (row, 1 / (1 + math.exp(-model._log_odds(row))), count)
                for row, count in patterns
            ]
            accuracies = {
                name: smoothed_mean(
                    [
                        (p if row[i] == GOOD else 1 - p, count)
                        for row, p, count in posteriors
                        if row[i]
                    ]
                )
                for i, name in enumerate(votes.columns)
            }
            max_delta = max(
                abs(accuracies[name] - old) for name, old in model.accuracies.items()
            )
            model = cls(
                smoothed_mean([(p, count) for _, p, count in posteriors]), accuracies
            )
            if max_delta < 1e-7:
                break
        return model


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the :func:`with_text_metrics` columns, the rules' ``votes``, ``quality_probability`` and two flags.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or with over 30% of their
    words in repeated windows. These are never kept and are excluded from model fitting. ``kept`` is true for other
    texts with a probability of at least ``min_probability``. Rows are not deduplicated before fitting.

    The rows and their metrics are materialized in the checkpoint directory before fitting, so texts are read once
    and never shuffled. If ``keep_text`` is false, ``text`` is dropped from both that copy and the result.
    """
    votes = F.struct(*[rule.vote().alias(rule.name) for rule in rules])
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    docs_with_votes = with_text_metrics(docs).withColumns(
        {"votes": votes, "base_failed": base_failed}
    )
    docs_with_votes = materialize(
        docs_with_votes if keep_text else docs_with_votes.drop("text")
    )
    model = LabelModel.fit(
        docs_with_votes.filter(~F.col("base_failed")).select("votes.*")
    )
    scored = docs_with_votes.withColumn(
        "quality_probability", model.probability(F.col("votes"))
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
