"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules only decides how much work that
takes. Each rule's cost and share of rejections are measured on a sample, and the rules that reject most
for their cost go first; later rules never see what an earlier one rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X

#: Words of a text over which its distinct words are counted at a time.
STRETCH = 1000
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_STARTS = (np.arange(256) & 0xC0) != 0x80
_UPPER, _ASCII_LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = _ASCII_LETTERS[65:91] = _ASCII_LETTERS[97:123] = True


class Measures:
    """Counts over one text, each computed when it is first asked for."""

    def __init__(self, view: np.ndarray):
        self.view = view

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return X.spans(~X.SPACES[self.view])

    @cached_property
    def n_words(self) -> int:
        return len(self.words[0])

    @cached_property
    def hashes(self) -> np.ndarray:
        return X.span_hashes(self.view, *self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return int(np.count_nonzero(_STARTS[self.view] & ~X.SPACES[self.view]))

    @cached_property
    def n_symbols(self) -> int:
        return int(np.count_nonzero(SYMBOLS[self.view]))

    @cached_property
    def lines(self) -> np.ndarray:
        """Hashes of the lines that have a word."""
        starts, ends = X.spans(self.view != 10)
        inked = np.concatenate(([0], np.cumsum(~X.SPACES[self.view])))
        full = inked[ends] > inked[starts]
        return X.span_hashes(self.view, starts[full], ends[full])

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(np.unique(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds more than once."""
        windows = X.shingle_hashes(self.hashes, 3)
        _, group, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.zeros(self.n_words + 2, bool)
        for i in range(3):
            again[i:i + len(windows)] |= times[group] > 1
        return int(np.count_nonzero(again))

    @cached_property
    def distinct_share(self) -> float:
        """Share of distinct words, the mean over stretches of ``STRETCH`` words, so that long texts are measured like short ones."""
        starts = [*range(0, self.n_words - STRETCH, STRETCH), max(0, self.n_words - STRETCH)]
        distinct = [len(np.unique(self.hashes[start:start + STRETCH])) for start in starts]
        return sum(distinct) / len(starts) / max(1, min(self.n_words, STRETCH))

    @cached_property
    def upper_share(self) -> float:
        return np.count_nonzero(_UPPER[self.view]) / max(1, np.count_nonzero(_ASCII_LETTERS[self.view]))


#: Each rule is true for a text to reject.
RULES: dict[str, Callable[[Measures], bool]] = {
    "short": lambda m: m.n_words < 50,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: m.n_symbols > 0.3 * m.n_words,
    "repeated_lines": lambda m: m.n_dup_lines > 0.5 * len(m.lines),
    "odd_word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words,
    "few_distinct_words": lambda m: m.distinct_share < 0.1,
    "shouting": lambda m: m.upper_share > 0.5,
}


def rule_order(docs: DataFrame, rules: dict = RULES, sample: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample`` documents from all over the table, where they are stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for view in X.utf8_views(batch.column(0)):
                for name, rule in rules.items():
                    measures, begin = Measures(view), time.perf_counter()
                    rejected[name] += bool(rule(measures))
                    spent[name] += time.perf_counter() - begin
        yield pa.RecordBatch.from_arrays([pa.array(list(rules)), pa.array(list(spent.values())), pa.array(list(rejected.values()))], names=["rule", "s", "n"])

    share = min(1.0, sample / max(1, docs.count()))
    found = docs.select("text").sample(share, seed=1).mapInArrow(run, "rule string, s double, n long") \
        .groupBy("rule").agg((F.sum("n") / F.greatest(F.sum("s"), F.lit(1e-9))).alias("worth")).collect()
    worth = {row.rule: row.worth for row in found}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def quality_rules(docs: DataFrame, keep: tuple = ("doc_id",), measures: tuple = (), rules: dict = RULES) -> DataFrame:
    """The ``keep`` columns of every row with the named ``measures`` (long) and ``kept``, false if any rule rejects the text.

    The verdict does not depend on the order of the rules. Null and empty texts have no words and are
    rejected as short; repeated rows get equal verdicts.
    """
    order = [rules[name] for name in rule_order(docs, rules)]

    def judge(column: pa.Array) -> list[pa.Array]:
        texts = [Measures(view) for view in X.utf8_views(column)]
        kept = pa.array([not any(rule(m) for rule in order) for m in texts])
        return [*[pa.array([getattr(m, name) for m in texts], pa.int64()) for name in measures], kept]

    return X.add_columns(docs, list(keep), judge, ", ".join([*[f"{name} long" for name in measures], "kept boolean"]))
