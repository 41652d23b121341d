"""Effects of several causes on a target, told apart by one least-squares fit with a constant for each series."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailycast.spec import SERIES_KEYS


def series_effects(rows: DataFrame, terms: dict[str, Column], target: str, series_keys: tuple[str, ...] = SERIES_KEYS) -> dict[str, float | None]:
    """The coefficient of each term; None where the rows don't determine it.

    Subtracting every series' own means removes its constant from the fit, so only the products of the terms are summed over
    all rows, however many series there are. A term is undetermined if it is constant within every series or a combination
    of others."""
    names = list(terms)
    columns = {f"x{i}": terms[name].cast("double") for i, name in enumerate(names)} | {"y": F.col(target).cast("double")}
    plain = rows.select(*series_keys, *(c.alias(name) for name, c in columns.items())).dropna(subset=list(columns))
    own = Window.partitionBy(*series_keys)
    centred = plain.select(*columns, *((F.col(c) - F.avg(c).over(own)).alias(f"{c}_c") for c in columns))
    size = len(names)
    pairs = list(itertools.combinations_with_replacement(range(size), 2))
    sums = centred.agg(
        *(F.sum(F.col(f"x{i}_c") * F.col(f"x{j}_c")) for i, j in pairs),
        *(F.sum(F.col(f"x{i}_c") * F.col("y_c")) for i in range(size)), *(F.sum(F.col(f"x{i}") * F.col(f"x{i}")) for i in range(size)),
    ).first()
    if sums[0] is None:
        return dict.fromkeys(names)
    gram = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        gram[i, j] = gram[j, i] = value
    product, raw = np.array(sums[len(pairs) : len(pairs) + size]), np.array(sums[len(pairs) + size :])
    scale = np.sqrt(np.diag(gram))
    varies = np.flatnonzero(np.diag(gram) > 1e-12 * raw)
    values, vectors = np.linalg.eigh(gram[np.ix_(varies, varies)] / np.outer(scale[varies], scale[varies]))
    free = values <= 1e-9
    fit = vectors[:, ~free] @ ((vectors[:, ~free].T @ (product[varies] / scale[varies])) / values[~free]) / scale[varies]
    determined = (np.abs(vectors[:, free]) < 1e-5).all(axis=1)
    found = {int(i): float(e) for i, e, known in zip(varies, fit, determined) if known}
    return {name: found.get(i) for i, name in enumerate(names)}
