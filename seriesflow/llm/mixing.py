"""Sampling a corpus so that its tokens meet target shares in several respects at once.

Tokens are summed by cell, a combination of the values that targets name. Iterative
proportional fitting then scales the cells' sampling probabilities until the expected
tokens have the target shares of every margin, and each document is drawn with its cell's
probability.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for every value that a target doesn't name, and for null.
OTHERS = "(others)"

Targets = Mapping[str, Mapping[str, float]]


def word_count(text: str = "text") -> Column:
    """Words of a text, in place of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("bigint")


def topic(text: str = "text") -> Column:
    """What a text carries besides prose: legal notices, ways to get in touch, or neither."""
    return (F.when(F.contains(text, F.lit("Copyright")) | F.contains(text, F.lit("Licen")), "legal")
            .when(F.contains(text, F.lit("@")) | F.contains(text, F.lit("http")), "contact")
            .otherwise("general"))


def rake(tokens: np.ndarray, shares: list[np.ndarray], keep: float, rounds: int = 500) -> np.ndarray:
    """Sampling probabilities of cells.

    ``tokens`` has one axis per margin and ``shares`` the targets along each. In all,
    ``keep`` of the tokens are expected. Probabilities end at 1: where a margin's target
    needs more tokens than there are, all of them are taken.
    """
    wanted, chances = keep * tokens.sum(), np.full(tokens.shape, float(keep))
    for _ in range(rounds):
        before = chances
        for axis, share in enumerate(shares):
            rest = tuple(k for k in range(tokens.ndim) if k != axis)
            now = (chances * tokens).sum(axis=rest)
            factor = np.divide(share * wanted, now, out=np.ones(len(share)), where=now > 0)
            shape = [-1 if k == axis else 1 for k in range(tokens.ndim)]
            chances = np.minimum(1.0, chances * factor.reshape(shape))
        if np.abs(chances - before).max() < 1e-9:
            break
    return chances


def sampling_chances(documents: DataFrame, targets: Targets, tokens: str, keep: float) -> list[tuple]:
    """A row per cell: its values in the order of ``targets``, and its probability.

    There are as many cells as combinations of named values, however many documents.
    """
    values = [[*shares, OTHERS] for shares in targets.values()]
    cells = [named(column, shares).alias(f"margin_{k}") for k, (column, shares) in enumerate(targets.items())]
    sums = documents.groupBy(*cells).agg(F.sum(tokens).alias("tokens")).collect()
    table = np.zeros([len(v) for v in values])
    for row in sums:
        table[tuple(v.index(x) for v, x in zip(values, row))] = row["tokens"] or 0
    shares = [with_others(list(s.values()), np.moveaxis(table, axis, 0).reshape(len(s) + 1, -1).sum(axis=1))
              for axis, s in enumerate(targets.values())]
    chances = rake(table, shares, keep)
    return [(*cell, float(chances[at])) for cell, at in
            zip(itertools.product(*values), itertools.product(*map(range, table.shape)))]


def with_others(shares: list[float], tokens: np.ndarray) -> np.ndarray:
    """Target shares of the named values, and last that of all others.

    ``tokens`` has the tokens there are of each. If the named shares leave nothing, the
    others keep the share that they have, and the named ones divide the rest.
    """
    left = 1 - sum(shares)
    if left > 1e-9:
        return np.array([*shares, left])
    others = tokens[-1] / max(1, tokens.sum())
    return np.array([*(share * (1 - others) for share in shares), others])


def named(column: str, shares: Mapping[str, float]) -> Column:
    """The column's value if a target names it, else OTHERS."""
    value = F.col(column).cast("string")
    return F.when(value.isin(list(shares)), value).otherwise(F.lit(OTHERS))


def with_chance(documents: DataFrame, targets: Targets, tokens: str, keep: float = 0.5,
                chance: str = "chance") -> DataFrame:
    """Adds each document's sampling probability, in a column of the name ``chance``.

    ``targets`` has for each column the shares of some of its values, which add up to 1 at
    most; what is left goes to all other values, null included, in the proportions they
    have. If nothing is left, they keep their share of the tokens; a value is left out by
    naming it with a share of 0. ``tokens`` is a column of token counts. A column named ``chance`` is replaced.
    """
    known = {cell[:-1]: cell[-1] for cell in sampling_chances(documents, targets, tokens, keep)}
    key = F.concat_ws("\x1f", *[named(column, shares) for column, shares in targets.items()])
    lookup = F.create_map(*[F.lit(x) for cell, p in known.items() for x in ("\x1f".join(cell), p)])
    return documents.withColumn(chance, lookup[key])


def drawn(chance: str, key: str = "doc_id", seed: int = 17) -> Column:
    """Whether a row is in the sample; the same for equal keys, in every run."""
    uniform = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return uniform < F.col(chance)
